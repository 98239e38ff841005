"""Anomaly ledger summaries: completion per form, burn rate, top lists, backlog.

An anomaly is identified by its ``resolution_id``; the detection ledger may list
one anomaly on several rows, so every count here is a count of distinct ids.
Distinct counts are planned by Spark as two aggregations (first by group and id,
then by group) with map-side partial aggregation, so a form or worker that holds
a large share of the rows does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.text import percent_text

# Demography forms left out of the completion table and the burn rate.
EXCLUDED_FORMS = ("v0demography", "v0demography-repeat_individual")


def distinct_ids(ledger: DataFrame, key: str, name: str, id_col: str = "resolution_id") -> DataFrame:
    """Distinct non-null ids per non-null key; a key whose ids are all null counts 0."""
    return (ledger.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct(id_col).alias(name)))


def _kept_forms(exclude) -> Column:
    return F.col("form_id").isNotNull() & ~F.col("form_id").isin(*exclude)


def anomaly_completion(detected: DataFrame, resolved: DataFrame, exclude=EXCLUDED_FORMS) -> DataFrame:
    """Per form with detections: anomalies, resolved (null if none) and completion text.

    completion = 100 * (resolved / (anomalies + resolved)); '0.0%' when resolved is
    null or the sum is 0.  The two ledgers are summarised before the join.
    """
    det = distinct_ids(detected.where(_kept_forms(exclude)), "form_id", "anomalies")
    res = distinct_ids(resolved.where(_kept_forms(exclude)), "form_id", "resolved")
    share = F.lit(100.0) * F.try_divide(F.col("resolved").cast("double"),
                                        (F.col("anomalies") + F.col("resolved")).cast("double"))
    return (det.join(res, "form_id", "left")
            .select("form_id", "anomalies", "resolved",
                    F.coalesce(percent_text(share), F.lit("0.0%")).alias("completion")))


def anomaly_burn_rate(detected: DataFrame, resolved: DataFrame, exclude=EXCLUDED_FORMS) -> DataFrame:
    """One row: summed per-form distinct counts of both ledgers and the burn rate.

    burn_rate = (100 * resolved) / (anomalies + resolved), null when the sum is 0.
    Forms with resolutions only count towards ``resolved``.
    """
    det = distinct_ids(detected.where(_kept_forms(exclude)), "form_id", "n").select(
        F.col("n").alias("a"), F.lit(0).cast("long").alias("r"))
    res = distinct_ids(resolved.where(_kept_forms(exclude)), "form_id", "n").select(
        F.lit(0).cast("long").alias("a"), F.col("n").alias("r"))
    totals = det.unionByName(res).agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("anomalies"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("resolved"))
    rate = F.try_divide((F.lit(100) * F.col("resolved")).cast("double"),
                        (F.col("anomalies") + F.col("resolved")).cast("double"))
    return totals.select("anomalies", "resolved", percent_text(rate).alias("burn_rate"))


def top_by_distinct(ledger: DataFrame, key: str, k: int = 10, name: str = "anomalies") -> DataFrame:
    """The k keys with most distinct ids, ranked 1..k; ties by key ascending.

    Each partition keeps only its own top k before the single final ranking step.
    """
    order = Window.orderBy(F.col(name).desc(), F.col(key).asc())
    return (distinct_ids(ledger, key, name)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("rank", key, name))


def top_anomaly_types(detected: DataFrame, k: int = 10) -> DataFrame:
    """Anomaly types with most distinct anomalies, over all forms."""
    return top_by_distinct(detected, "anomalies_id", k)


def top_anomaly_workers(detected: DataFrame, k: int = 10) -> DataFrame:
    """Workers to whom most distinct anomalies are reported, over all forms."""
    return top_by_distinct(detected, "anomalies_reports_to_wid", k)


def unresolved_anomalies(detected: DataFrame, resolved: DataFrame) -> DataFrame:
    """Detected anomaly ids that no resolution row names, with forms, first date and rows.

    Detections are summarised per id first; the summary and the distinct resolved
    ids are both partitioned by id, so the anti join adds no further shuffle.
    """
    summary = (detected.where(F.col("resolution_id").isNotNull())
               .groupBy("resolution_id")
               .agg(F.sort_array(F.collect_set("form_id")).alias("forms"),
                    F.min("created_date").alias("first_created"),
                    F.count(F.lit(1)).alias("rows")))
    done = resolved.where(F.col("resolution_id").isNotNull()).select("resolution_id").distinct()
    return summary.join(done, "resolution_id", "left_anti")


def anomaly_daily_flow(detected: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per day: ids first detected that day and ids first resolved that day."""
    first_detected = (detected.where(F.col("resolution_id").isNotNull())
                      .groupBy("resolution_id").agg(F.min("created_date").alias("day"))
                      .where(F.col("day").isNotNull())
                      .select("day", F.lit(1).alias("d"), F.lit(0).alias("r")))
    first_resolved = (resolved.where(F.col("resolution_id").isNotNull())
                      .groupBy("resolution_id").agg(F.min("resolved_date").alias("day"))
                      .where(F.col("day").isNotNull())
                      .select("day", F.lit(0).alias("d"), F.lit(1).alias("r")))
    return (first_detected.unionByName(first_resolved)
            .groupBy("day")
            .agg(F.sum("d").cast("long").alias("detected"), F.sum("r").cast("long").alias("resolved")))


def worker_anomaly_rate(rows: DataFrame, detected: DataFrame) -> DataFrame:
    """Per worker: submissions, distinct anomalies reported to them, anomalies per 100."""
    subs = rows.where(F.col("wid").isNotNull()).groupBy("wid").agg(F.count(F.lit(1)).alias("submissions"))
    anoms = distinct_ids(detected, "anomalies_reports_to_wid", "anomalies").withColumnRenamed(
        "anomalies_reports_to_wid", "wid")
    joined = subs.join(anoms, "wid", "full_outer")
    submissions = F.coalesce(F.col("submissions"), F.lit(0)).cast("long")
    anomalies = F.coalesce(F.col("anomalies"), F.lit(0)).cast("long")
    return joined.select(
        "wid", submissions.alias("submissions"), anomalies.alias("anomalies"),
        F.when(submissions > 0, F.lit(100.0) * anomalies / submissions).alias("per_100"))


def anomaly_resolution_times(detected: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per form: anomalies resolved, and mean and longest days from first detection to first resolution.

    An anomaly counts for the smallest form id among its detection rows; its
    detection day is its earliest ISO ``created_date`` and its resolution day its
    earliest ISO ``resolved_date``.  Anomalies lacking either day are left out.
    """
    from fieldwatch.functions.dates import iso_date

    first_seen = (detected.where(F.col("resolution_id").isNotNull())
                  .groupBy("resolution_id")
                  .agg(F.min("form_id").alias("form_id"), F.min(iso_date("created_date")).alias("seen")))
    first_done = (resolved.where(F.col("resolution_id").isNotNull())
                  .groupBy("resolution_id").agg(F.min(iso_date("resolved_date")).alias("done")))
    days = F.datediff("done", "seen")
    return (first_seen.join(first_done, "resolution_id")
            .where(F.col("seen").isNotNull() & F.col("done").isNotNull())
            .groupBy("form_id")
            .agg(F.count(F.lit(1)).alias("resolved"), F.avg(days).alias("avg_days"),
                 F.max(days).cast("long").alias("max_days")))
