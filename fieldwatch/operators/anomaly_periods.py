"""Distinct anomalies in any range of days, answered from small daily summaries.

An anomaly may be listed on several days, so daily counts cannot be added up.  The summaries therefore count
anomalies by the day they are listed on and the day they were listed before.  In a range of days, an anomaly has
exactly one listing whose earlier one lies before the range; counting those counts each anomaly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import iso_date
from fieldwatch.operators.anomalies import EXCLUDED_FORMS

Day = str | dt.date
DEFAULT_PERIODS = (("2023-10-01", "2024-01-31"), ("2023-12-15", "2024-01-14"), ("2024-01-19", "2024-01-25"),
                   ("2024-01-25", "2024-01-25"))


def daily_summaries(detected: DataFrame, resolved: DataFrame, exclude=EXCLUDED_FORMS) -> DataFrame:
    """Per form, day and earlier day: the detected and the resolved anomalies listed on the day and, before it, last on the earlier one.

    The table grows with forms and days, not with anomalies.  Rows without an existing ISO date or an id don't count.
    """
    def listings(ledger: DataFrame, day: str, ledger_name: str) -> DataFrame:
        return ledger.select(F.lit(ledger_name).alias("ledger"), "form_id", "resolution_id", iso_date(day).alias("day"))

    both = listings(detected, "created_date", "detected").unionByName(listings(resolved, "resolved_date", "resolved"))
    days = (both.where(~F.col("form_id").isin(*exclude) & F.col("resolution_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("ledger", "form_id", "resolution_id").agg(F.sort_array(F.collect_set("day")).alias("days")))
    pairs = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i - 1).alias("earlier")))
    return (days.select("ledger", "form_id", F.inline(pairs)).groupBy("form_id", "day", "earlier")
            .agg(F.count_if(F.col("ledger") == "detected").alias("anomalies"),
                 F.count_if(F.col("ledger") == "resolved").alias("resolved")))


def counts_in_periods(summaries: DataFrame, periods: Iterable[tuple[Day, Day]] = DEFAULT_PERIODS) -> DataFrame:
    """Distinct anomalies detected and resolved per period (first and last day, both included) and form."""
    asked = F.array(*[F.struct(F.lit(str(first)).cast("date").alias("first_day"), F.lit(str(last)).cast("date").alias("last_day"))
                      for first, last in dict.fromkeys(periods)])
    counted = F.filter(asked, lambda p: F.col("day").between(p["first_day"], p["last_day"])
                       & (F.col("earlier").isNull() | (F.col("earlier") < p["first_day"])))
    return (summaries.select("form_id", "anomalies", "resolved", F.inline(counted))
            .groupBy("first_day", "last_day", "form_id")
            .agg(F.sum("anomalies").alias("anomalies"), F.sum("resolved").alias("resolved")))
