"""Stream jobs read a table alike, be it a single file or a folder of files.  The events and submissions are made up."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldwatch.plans import streams

HISTORIES = """execution_arn string, state_machine_arn string, fetched_at timestamp, events array<struct<id: bigint,
previous_event_id: bigint, type: string, timestamp: timestamp, state_entered: struct<name: string, input: string>,
state_exited: struct<name: string, output: string>, task_failed: struct<error: string, cause: string>>>"""


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.UTC) + dt.timedelta(hours=hour)


def tables() -> dict[str, pa.Table]:
    events = [{"id": f"e{n}", "source": "aws.states", "detail_type": "Step Functions Execution Status Change", "region": "eu",
               "time": at(15 * n), "received_at": at(15 * n + 1),
               "detail": {"executionArn": f"run{n}", "stateMachineArn": "arn:form-batch", "status": "FAILED" if n % 2 else "SUCCEEDED",
                          "startDate": 1_700_000_000_000 + n, "stopDate": 1_700_000_100_000 + n}} for n in range(12)]
    forms = [{"path": "a" if n % 3 else "b", "key": f"k{n % 9}", "todays_date": f"2024-01-0{n % 4 + 1}", "submission_date": at(n),
              "wid": "w", "hhid": "h", "fields_json": "{}"} for n in range(12)]
    return {"status_changes": pa.Table.from_pylist(events), "form_rows": pa.Table.from_pylist(forms)}


@pytest.mark.parametrize("job", [
    "clean_form_refresh_stream",
    "failed_status_stream",
    "failure_alert_stream",
    "failure_bursts_stream",
    "run_status_hourly_stream",
    "run_status_latest_stream",
    "status_event_dedup_stream",
    "submission_counts_refresh",
])
def test_table_of_several_files(spark, scratch, tmp_path, job):
    for name, rows in tables().items():
        (tmp_path / f"many/{name}.parquet").mkdir(parents=True)
        (tmp_path / "one").mkdir(exist_ok=True)
        pq.write_table(rows, f"{scratch}/one/{name}.parquet")
        for part in range(3):
            pq.write_table(rows.slice(4 * part, 4), f"{scratch}/many/{name}.parquet/part-{part}.parquet")
    for folder in ("one", "many"):
        spark.createDataFrame([], HISTORIES).write.parquet(f"{scratch}/{folder}/run_histories.parquet")
    one, many = (getattr(streams, job)(spark, f"{scratch}/{folder}") for folder in ("one", "many"))
    assert one.count() > 1
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
