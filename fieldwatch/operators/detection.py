"""Rule-based anomaly detection over cleaned submissions and member rows.

Each rule is a condition on cleaned rows (or member rows joined to their
parents) that emits ledger rows shaped like the detection ledger.  The anomaly
id is the rule name and the row key, so rerunning detection gives the same ids
and a resolution recorded against an id stays attached to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import MICROS_PER_DAY, day_start_micros, utc_date
from fieldwatch.functions.text import file_stem
from fieldwatch.session import shared_dir

LEDGER_COLUMNS = ("form_id", "resolution_id", "anomalies_id", "anomalies_reports_to_wid",
                  "anomalies_description", "created_date")


def _hits(*rules: tuple[str, Column, Column]) -> Column:
    """One struct (rule, description) for every (rule, condition, description) that holds for a row."""
    found = [F.when(condition, F.struct(F.lit(rule).alias("rule"), description.alias("description")))
             for rule, condition, description in rules]
    return F.inline(F.filter(F.array(*found), lambda hit: hit.isNotNull()))


def detect_anomalies(clean: DataFrame, members: DataFrame, participants: DataFrame,
                     late_days: int = 2) -> DataFrame:
    """Ledger rows for every rule hit: missing or future visit dates, late uploads,
    changed resubmissions, and member ids missing or unknown to the roster."""
    shared_dir(clean.sparkSession)
    # Read by the row rules and by the members' join, so the short columns are stored once.
    clean = clean.select("key", "fid", "wid", "submission_date", "visit_date", "clock_ahead", "versions").checkpoint()
    lag = F.unix_micros("submission_date") - day_start_micros("visit_date")
    of_rows = clean.select("key", F.col("fid").alias("form"), "wid", "submission_date", _hits(
        ("missing_visit_date", F.col("visit_date").isNull(), F.lit("visit date missing or not a date")),
        ("visit_after_receipt", F.col("clock_ahead"),
         F.concat(F.lit("visit date "), F.col("visit_date").cast("string"), F.lit(" after receipt"))),
        ("late_upload", lag > F.lit(late_days * MICROS_PER_DAY),
         F.concat(F.lit("received "), F.floor(lag / F.lit(MICROS_PER_DAY)).cast("string"),
                  F.lit(" days after the visit"))),
        ("changed_resubmission", F.col("versions") > 1,
         F.concat(F.col("versions").cast("string"), F.lit(" differing versions of the submission")))))
    parents = clean.select(F.col("key").alias("parent_key"), "wid", "submission_date")
    roster = participants.select("extid").distinct().withColumn("enrolled", F.lit(True))
    of_members = (members.select("path", "key", "parent_key", "extid").distinct()
                  .join(parents, "parent_key").join(roster, "extid", "left")
                  .select("key", file_stem("path").alias("form"), "wid", "submission_date", _hits(
                      ("missing_extid", F.col("extid").isNull(), F.lit("member has no participant id")),
                      ("unknown_extid", F.col("extid").isNotNull() & F.col("enrolled").isNull(),
                       F.concat(F.lit("participant id "), F.col("extid"), F.lit(" not in the roster"))))))
    return of_rows.unionByName(of_members).select(
        F.col("form").alias("form_id"), F.concat_ws(":", "rule", "key").alias("resolution_id"),
        F.col("rule").alias("anomalies_id"), F.col("wid").alias("anomalies_reports_to_wid"),
        F.col("description").alias("anomalies_description"),
        F.date_format(utc_date("submission_date"), "yyyy-MM-dd").alias("created_date"))
