"""Exports, snapshots, the manifest and the outbox: replacement, reruns and failures."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldwatch.plans import exports, messages
from fieldwatch.plans.exports import export_parquet
from fieldwatch.plans.outbox import append_new_messages


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_export_replaces_only_after_success(spark, scratch):
    prefix = f"{scratch}/out/roster"
    first = spark.createDataFrame([("a",), ("a",), ("b",)], "extid string")
    assert rows(export_parquet(first, prefix)) == Counter({("a",): 2, ("b",): 1})
    failing = spark.range(3).select(F.when(F.col("id") < 2, F.lit("x"))
                                    .otherwise(F.raise_error(F.lit("boom"))).alias("extid"))
    with pytest.raises(Exception):
        export_parquet(failing, prefix)
    assert rows(spark.read.parquet(prefix)) == Counter({("a",): 2, ("b",): 1})
    second = spark.createDataFrame([("c",)], "extid string")
    assert rows(export_parquet(second, prefix)) == Counter({("c",): 1})
    assert spark.read.parquet(prefix).schema.simpleString() == "struct<extid:string>"


def test_consent_export_rerun_gives_same_rows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    a = rows(exports.consent_aging_export(spark, folder, f"{scratch}/aging"))
    b = rows(exports.consent_aging_export(spark, folder, f"{scratch}/aging"))
    assert a == b and sum(a.values()) > 0
    files = [f for f in spark.read.parquet(f"{scratch}/aging").inputFiles()]
    assert files and all(".snappy.parquet" in f for f in files)


def test_snapshot_rerun_replaces_only_its_day(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    hist = f"{scratch}/hist"
    day1 = rows(exports.metadata_snapshot_write(spark, folder, hist, "2024-01-30"))
    exports.metadata_snapshot_write(spark, folder, hist, "2024-01-31")
    again = rows(exports.metadata_snapshot_write(spark, folder, hist, "2024-01-31"))
    n = spark.read.parquet(f"{data_dir}/sf0.001/participants.parquet").count()
    assert sum(again.values()) == n
    whole = spark.read.parquet(hist)
    assert whole.count() == 2 * n
    assert rows(exports.metadata_snapshot_write(spark, folder, hist, "2024-01-30")) == day1


def test_manifest_export_reports_written_rows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    report = exports.manifest_export(spark, folder, f"{scratch}/dwh").orderBy("position").collect()
    manifest = spark.read.parquet(f"{folder}/export_manifest.parquet").orderBy("position").collect()
    assert [r.position for r in report] == [m.position for m in manifest]
    for r in report:
        assert spark.read.parquet(f"{scratch}/dwh/{r.prefix.strip('/')}").count() == r.row_count


def test_manifest_stops_at_first_failing_entry(spark, data_dir, scratch):
    folder = f"{scratch}/tables"
    spark.read.parquet(f"{data_dir}/sf0.001/participants.parquet").write.parquet(f"{folder}/participants.parquet")
    for name in ("form_rows", "member_rows", "anomaly_detections", "anomaly_resolutions", "form_files",
                 "icf_snapshots", "run_histories", "status_changes", "restored_rows"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([
        (1, "ok", "a/", "SELECT extid FROM participants"),
        (2, "broken", "b/", "SELECT no_such_column FROM participants"),
        (3, "later", "c/", "SELECT 1 AS x")], "position int, name string, prefix string, query string"
    ).write.parquet(f"{folder}/export_manifest.parquet")
    with pytest.raises(Exception):
        exports.manifest_export(spark, folder, f"{scratch}/dwh")
    assert spark.read.parquet(f"{scratch}/dwh/a").count() > 0
    from fieldwatch.sources import storage
    assert not storage.exists(spark, f"{scratch}/dwh/c")


def test_outbox_appends_each_key_once(spark, scratch):
    box = f"{scratch}/outbox"
    msg = spark.createDataFrame([("k1", "digests", '{"text":"a"}')], "message_key string, channel string, payload string")
    append_new_messages(msg, box)
    append_new_messages(msg, box)
    both = msg.unionByName(spark.createDataFrame([("k2", "alerts", "{}")], msg.schema))
    out = append_new_messages(both, box)
    assert sorted(r.message_key for r in out.collect()) == ["k1", "k2"]
    assert spark.read.parquet(box).count() == 2


def test_digests_are_deterministic_json_queued_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    box = f"{scratch}/outbox"
    first = messages.form_submission_digest(spark, folder, outbox=box).collect()
    again = messages.form_submission_digest(spark, folder, outbox=f"{scratch}/other").collect()
    messages.form_submission_digest(spark, folder, outbox=box)
    assert first[0].payload == again[0].payload and first[0].message_key == "form_digest:2024-01-25"
    text = json.loads(first[0].payload)["text"]
    assert text.startswith("*2024-01-25 Daily Form Updates (with submissions past 7 days):*")
    assert text.count("```") == 2
    summary = spark.read.parquet(f"{folder}/form_rows.parquet")
    anomaly = messages.anomaly_digest(spark, folder, outbox=box).first()
    body = json.loads(anomaly.payload)["text"]
    assert body.startswith("*2024-01-25 Daily Anomalies Updates:*")
    assert "Total anomalies: " in body and body.count("```") == 6
    assert spark.read.parquet(box).count() == 2
    assert summary.count() > 0


def test_detection_ledger_is_written_and_stable(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    a = rows(exports.anomaly_detection_rules(spark, folder, f"{scratch}/ledger"))
    b = rows(exports.anomaly_detection_rules(spark, folder, f"{scratch}/ledger"))
    assert a == b
    ids = [k[1] for k in a]
    assert len(ids) == len(set(ids))


def test_history_lookup_prunes_partitions(spark, data_dir, scratch):
    from fieldwatch.operators import consent
    from fieldwatch.operators.snapshots import read_history, write_snapshot

    snaps = spark.read.parquet(f"{data_dir}/sf0.001/icf_snapshots.parquet")
    hist = f"{scratch}/icf_hist"
    days = [r.run_date for r in snaps.select("run_date").distinct().orderBy("run_date").limit(3).collect()]
    for day in days:
        write_snapshot(snaps.where(F.col("run_date") == day).drop("run_date"), hist, day)
    history = read_history(spark, hist, snaps.drop("run_date").schema)
    looked = consent.icf_snapshot_lookup(history, days[1:2])
    plan = looked._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "run_date" in partition_filters and days[1] in partition_filters
    expected = consent.icf_snapshot_lookup(snaps, days[1:2])
    assert rows(looked) == rows(expected)
