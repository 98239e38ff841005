"""Loading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The study's own tables, each stored as <folder>/<name>.parquet.
MONITORING_TABLES = (
    "form_files", "form_rows", "member_rows", "participants", "icf_snapshots",
    "anomaly_detections", "anomaly_resolutions", "run_histories", "status_changes",
    "export_manifest", "restored_rows",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=MONITORING_TABLES) -> list[str]:
    """Expose tables as temporary views under their own names, for SQL entries."""
    for name in names:
        load(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
