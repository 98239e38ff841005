"""Every query with reference SQL returns the same rows and columns as DuckDB does."""

from __future__ import annotations

import pytest

from fieldwatch.plans import exports, messages, monitoring, streams
from fieldwatch.plans.sql import reference_sql

from .comparison import diff, duckdb_rows, spark_rows

MODULES = (monitoring, exports, messages, streams)
# Jobs that write need explicit output locations in tests.
WRITE_OPTIONS = {
    "consent_aging_export": lambda d: {"prefix": f"{d}/export"},
    "roster_export": lambda d: {"prefix": f"{d}/export"},
    "metadata_snapshot_write": lambda d: {"history_path": f"{d}/hist"},
    "backup_recovery_merge": lambda d: {"output": f"{d}/merged"},
    "failed_status_stream": lambda d: {"output": f"{d}/out", "checkpoint": f"{d}/ckpt"},
    "status_event_dedup_stream": lambda d: {"table": f"{d}/out", "checkpoint": f"{d}/ckpt"},
    "run_status_latest_stream": lambda d: {"table": f"{d}/out", "checkpoint": f"{d}/ckpt"},
    "run_status_hourly_stream": lambda d: {"table": f"{d}/out", "checkpoint": f"{d}/ckpt"},
    "anomaly_counts_any_period": lambda d: {"summaries": f"{d}/days"},
    "failure_bursts_stream": lambda d: {"table": f"{d}/out", "checkpoint": f"{d}/ckpt"},
    "submission_counts_refresh": lambda d: {"table": f"{d}/out", "checkpoint": f"{d}/ckpt"},
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, scratch, name, scale):
    folder = f"{data_dir}/{scale}"
    options = WRITE_OPTIONS.get(name, lambda d: {})(scratch)
    df = job(name)(spark, folder, **options)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
