"""The participant table: what is known today about every enrolled person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import visit_date
from fieldwatch.functions.text import file_stem
from fieldwatch.operators.versions import best_rows


def _person(extid: str) -> Column:
    """Ids are typed with stray spaces and in lower case."""
    return F.upper(F.trim(F.col(extid))).alias("extid")


def participant_metadata(participants: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per enrolled person: household, cluster, study statuses, visits and consent.

    Visits are the latest versions of submissions that list the person.  ``consent`` is the last answer that
    any of them gives, and null if none does.  Of repeated roster rows the one enrolled last counts.
    """
    roster = best_rows(
        participants.select(_person("extid"), "hhid", "cluster", "starting_safety_status", "starting_efficacy_status",
                            "enrolled_date").where("extid != ''"),
        ["extid"], ["enrolled_date", "hhid", "cluster", "starting_safety_status", "starting_efficacy_status"])
    answer = F.get_json_object("fields_json", "$.consent")
    latest = best_rows(
        rows.select("key", "submission_date", "path", visit_date("todays_date").alias("visit"),
                    F.when(answer.isin("yes", "no"), answer).alias("consent")),
        ["key"], ["submission_date", "visit", "path", "consent"])
    listed = members.select(F.col("parent_key").alias("key"), _person("extid")).where("extid != ''").distinct()
    last = F.struct("visit", "submission_date", "key")
    seen = listed.join(latest, "key").groupBy("extid").agg(
        F.count(F.lit(1)).alias("visits"), F.max("visit").alias("last_visit"),
        F.max_by(file_stem("path"), last).alias("last_form"),
        F.max_by("consent", F.when(F.col("consent").isNotNull(), last)).alias("consent"))
    return roster.join(seen, "extid", "left").withColumn("visits", F.coalesce("visits", F.lit(0)))
