"""Parquet exports, the SQL export manifest and daily table snapshots.

An export replaces a folder of Snappy Parquet files.  The new result is written
to a staging folder first and swapped in only when the write has finished, so a
failed run leaves the previous export readable.  The previous export is moved to
``<parent>/_previous/<name>.<run id>`` rather than deleted; remove old copies
with the storage's own retention rules.  The swap is two renames: in the short
moment between them the prefix does not exist, so a reader then finds no
export rather than a partial one.  If the second rename fails, the previous
export is put back; a run that dies right between them leaves it under
``_previous/`` and the complete new one under ``_staging/``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from fieldwatch.operators import anomaly_periods, consent, snapshots, three_way_merge
from fieldwatch.session import work_path
from fieldwatch.sources import storage
from fieldwatch.sources.tables import MONITORING_TABLES, load, register_views


def export_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Snappy Parquet to ``prefix``, replacing the old export once complete.

    Returns the export as read back from ``prefix``.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    parent, name = storage.parent_and_name(prefix)
    staging = f"{parent}/_staging/{name}.{run}"
    df.write.option("compression", "snappy").parquet(staging)
    previous = f"{parent}/_previous/{name}.{run}"
    replaces = storage.exists(spark, prefix)
    if replaces:
        storage.rename(spark, prefix, previous)
    try:
        storage.rename(spark, staging, prefix)
    except Exception:
        if replaces:
            storage.rename(spark, previous, prefix)
        raise
    return spark.read.parquet(prefix)


def consent_aging_export(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Nightly export of all aged open consent-form issues."""
    prefix = prefix or work_path(spark, "exports", "consent_aging")
    return export_parquet(consent.consent_aging(load(spark, folder, "icf_snapshots")), prefix)


def roster_export(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Export of the roster's participant ids, one row per roster row."""
    prefix = prefix or work_path(spark, "exports", "participant_roster")
    return export_parquet(load(spark, folder, "participants").select("extid"), prefix)


MANIFEST_REPORT = StructType([
    StructField("position", IntegerType()), StructField("name", StringType()),
    StructField("prefix", StringType()), StructField("row_count", LongType())])


def manifest_export(spark: SparkSession, folder: str, output_root: str | None = None,
                    tables=MONITORING_TABLES) -> DataFrame:
    """Run each SQL entry of the export manifest in position order and export its result.

    Tables are visible to the SQL under their own names.  Entry prefixes are
    relative to ``output_root``.  The first failing entry stops the job with its
    error; earlier exports stay written.  Returns one row per entry with the
    number of rows written.  The manifest itself is configuration (a handful of
    rows), so it is read to the driver to drive the loop.
    """
    output_root = (output_root or work_path(spark, "exports", "manifest")).rstrip("/")
    register_views(spark, folder, tables)
    entries = load(spark, folder, "export_manifest").orderBy("position").collect()
    report = []
    for entry in entries:
        written = export_parquet(spark.sql(entry["query"]), f"{output_root}/{entry['prefix'].strip('/')}")
        report.append((entry["position"], entry["name"], entry["prefix"], written.count()))
    return spark.createDataFrame(report, MANIFEST_REPORT)


PARTICIPANT_COLUMNS = ("extid", "hhid", "cluster", "starting_safety_status", "starting_efficacy_status",
                       "enrolled_date")


def metadata_snapshot_write(spark: SparkSession, folder: str, history_path: str | None = None,
                            run_date: str = "2024-01-31") -> DataFrame:
    """Add the roster as the ``run_date`` partition of a history table; a rerun replaces it.

    Returns that partition read back (only its own files are read).
    """
    history_path = history_path or work_path(spark, "history", "participants_hist")
    roster = load(spark, folder, "participants").select(*PARTICIPANT_COLUMNS)
    snapshots.write_snapshot(roster, history_path, run_date)
    history = snapshots.read_history(spark, history_path, roster.schema)
    return snapshots.snapshot_lookup(history, [run_date], PARTICIPANT_COLUMNS)


def backup_recovery_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge old and recovered submissions by key and write the merged table."""
    from fieldwatch.operators.recovery import backup_recovery_merge as merge

    merged = merge(load(spark, folder, "form_rows"), load(spark, folder, "restored_rows"))
    return export_parquet(merged, output or work_path(spark, "exports", "recovered_submissions"))


def anomaly_detection_rules(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Detect anomalies in the cleaned submissions and write the detection ledger."""
    from fieldwatch.operators.cleaning import clean_submissions
    from fieldwatch.operators.detection import detect_anomalies

    clean = clean_submissions(load(spark, folder, "form_rows"))
    detected = detect_anomalies(clean, load(spark, folder, "member_rows"), load(spark, folder, "participants"))
    return export_parquet(detected, ledger or work_path(spark, "ledgers", "anomalies_detection"))


def clean_form_history(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Write the history of all submissions: each version with the time it was valid."""
    from fieldwatch.operators.submissions import form_history

    return export_parquet(form_history(load(spark, folder, "form_rows")), prefix or work_path(spark, "form_history"))


def metadata_build(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Rebuild the participant table from the roster and the latest submissions."""
    from fieldwatch.operators.metadata import participant_metadata

    built = participant_metadata(*[load(spark, folder, t) for t in ("participants", "member_rows", "form_rows")])
    return export_parquet(built, prefix or work_path(spark, "metadata"))


def recovery_three_way_merge(spark: SparkSession, folder: str, output: str | None = None,
                             backup_at: str = three_way_merge.DEFAULT_BACKUP_AT) -> DataFrame:
    """Merge the edits of the old and the replacement server since the backup, and write the merged table."""
    merged = three_way_merge.three_way_merge(load(spark, folder, "form_rows"), load(spark, folder, "restored_rows"), backup_at)
    return export_parquet(merged, output or work_path(spark, "exports", "merged_submissions"))


def anomaly_counts_any_period(spark: SparkSession, folder: str, summaries: str | None = None,
                              periods=anomaly_periods.DEFAULT_PERIODS) -> DataFrame:
    """Store the daily summaries of both ledgers, and count anomalies per period and form from them."""
    daily = anomaly_periods.daily_summaries(load(spark, folder, "anomaly_detections"), load(spark, folder, "anomaly_resolutions"))
    stored = export_parquet(daily, summaries or work_path(spark, "exports", "anomaly_days"))
    return anomaly_periods.counts_in_periods(stored, periods)
