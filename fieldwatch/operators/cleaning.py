"""Cleaning raw form submissions into the cleaned form rows.

The cleaning keeps one row per submission key, the latest version by receipt
time, and records how many copies and distinct versions the key had.  Visit
dates are typed, missing-value tokens become null, and a visit dated after its
server receipt (a device clock running ahead) is flagged.  The reductions are
aggregations with map-side combining, so a key sent many times stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import utc_date, visit_date
from fieldwatch.functions.text import file_stem, null_tokens

VERSION_ORDER = ("submission_date", "todays_date", "fields_json", "path", "wid", "hhid")

CLEAN_COLUMNS = ("path", "fid", "key", "visit_date", "submission_date", "wid", "hhid", "fields_json",
                 "copies", "versions", "clock_ahead")


def clean_submissions(rows: DataFrame) -> DataFrame:
    """One cleaned row per key with copies, versions and a device-clock flag.

    Rows are counted per version first, so copies collapse on the mappers and a key with very many
    versions is spread over tasks; then each key keeps its latest version.
    """
    versions = rows.groupBy("key", *VERSION_ORDER).agg(F.count(F.lit(1)).alias("n"))
    merged = versions.groupBy("key").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"), F.max(F.struct(*VERSION_ORDER)).alias("v"))
    visit = visit_date("v.todays_date")
    return merged.select(
        F.col("v.path").alias("path"), file_stem("v.path").alias("fid"), "key",
        visit.alias("visit_date"), F.col("v.submission_date").alias("submission_date"),
        null_tokens(F.trim("v.wid")).alias("wid"), null_tokens(F.trim("v.hhid")).alias("hhid"),
        F.col("v.fields_json").alias("fields_json"), "copies",
        "versions",
        F.coalesce(visit > utc_date("v.submission_date"), F.lit(False)).alias("clock_ahead"))
