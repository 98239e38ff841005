"""Consent-form (ICF) issue aging over daily snapshots.

Each snapshot row can match several issue rules.  The rules are evaluated as one
array of candidate structs per row and unpacked with ``inline``, so the whole
job is a single scan with no shuffle (six ``UNION ALL`` branches would scan the
snapshots six times).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.dates import iso_date
from fieldwatch.operators.snapshots import snapshot_lookup

# Open-issue rules: (metric, source, condition, anchor date column).
ISSUE_RULES = (
    ("Safety ICF Unresolved", "Safety ICF",
     "safety_icf_status = 'Rectification'", "safety_verification_date"),
    ("Efficacy ICF Unresolved", "Efficacy ICF",
     "efficacy_icf_status = 'Rectification' AND efficacy_status IS NOT NULL", "efficacy_verification_date"),
    ("Safety ICF Unverified", "Safety ICF",
     "safety_icf_status IS NULL AND safety_date IS NOT NULL", "safety_date"),
    ("Efficacy ICF Unverified", "Efficacy ICF",
     "efficacy_icf_status IS NULL AND efficacy_status IS NOT NULL AND efficacy_date IS NOT NULL", "efficacy_date"),
    ("Safety ICF Missing", "Safety ICF",
     "safety_icf_status = 'Lost-Not Found'", "safety_date"),
    ("Efficacy ICF Missing (Lost-Not Found)", "Efficacy ICF",
     "efficacy_icf_status = 'Lost-Not Found' AND efficacy_status IS NOT NULL", "efficacy_date"),
)

# Aging labels, first match wins: (metric, age above, label).  This is the study's
# original list, in which the two efficacy 20-day arms carry safety labels.
AGING_BUCKETS = (
    ("Efficacy ICF Unverified", 30, "Efficacy ICF Missing (Unverified >30 days)"),
    ("Safety ICF Unverified", 30, "Safety ICF Missing (Unverified >30 days)"),
    ("Efficacy ICF Unverified", 20, "Safety ICF Unverified >20days"),
    ("Safety ICF Unverified", 20, "Safety ICF Unverified >20days"),
    ("Efficacy ICF Unresolved", 20, "Safety ICF Unresolved >20days"),
    ("Safety ICF Unresolved", 20, "Safety ICF Unresolved >20days"),
)

# The same list with efficacy arms carrying efficacy labels.
CORRECTED_AGING_BUCKETS = (
    ("Efficacy ICF Unverified", 30, "Efficacy ICF Missing (Unverified >30 days)"),
    ("Safety ICF Unverified", 30, "Safety ICF Missing (Unverified >30 days)"),
    ("Efficacy ICF Unverified", 20, "Efficacy ICF Unverified >20days"),
    ("Safety ICF Unverified", 20, "Safety ICF Unverified >20days"),
    ("Efficacy ICF Unresolved", 20, "Efficacy ICF Unresolved >20days"),
    ("Safety ICF Unresolved", 20, "Safety ICF Unresolved >20days"),
)

AGED_COLUMNS = ("run_date", "metric", "metric_aging_group", "source", "extid", "age")


def aging_label(buckets=AGING_BUCKETS) -> Column:
    """First matching bucket's label for (metric, age); null age matches nothing."""
    label = None
    for metric, above, text in buckets:
        cond = (F.col("metric") == metric) & (F.col("age") > above)
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return label if label is not None else F.lit(None).cast("string")


def consent_aging(snapshots: DataFrame, rules=ISSUE_RULES, buckets=AGING_BUCKETS) -> DataFrame:
    """One row per snapshot row and matching rule: run_date, metric, label, source, extid, age.

    age is the number of days from the anchor date to run_date, null when the
    anchor is not an ISO date.
    """
    candidates = F.array(*[
        F.when(F.expr(cond), F.struct(F.lit(metric).alias("metric"), F.lit(source).alias("source"),
                                      F.col(anchor).alias("anchor")))
        for metric, source, cond, anchor in rules
    ])
    issues = snapshots.select(
        iso_date("run_date").alias("run_date"), "extid",
        F.inline(F.filter(candidates, lambda c: c.isNotNull())))
    aged = issues.withColumn("age", F.datediff("run_date", iso_date("anchor")).cast("long"))
    return aged.select("run_date", "metric", aging_label(buckets).alias("metric_aging_group"),
                       "source", "extid", "age")


def consent_aging_latest(snapshots: DataFrame, rules=ISSUE_RULES, buckets=AGING_BUCKETS) -> DataFrame:
    """consent_aging restricted to the greatest snapshot day in the table.

    The latest day is read first (one aggregate over the ``run_date`` column; a
    single value reaches the driver).  Strict ISO text orders like the dates it
    names, so the rows are then selected by text equality on ``run_date``: the
    filter reaches the Parquet scan, where row-group statistics skip earlier
    days of a history written day by day, and prunes partitions of a history
    partitioned by run_date.
    """
    latest = snapshots.select(
        F.max(F.when(iso_date("run_date").isNotNull(), F.col("run_date")))).first()[0]
    if latest is None:
        return consent_aging(snapshots.where(F.lit(False)), rules, buckets)
    return consent_aging(snapshots.where(F.col("run_date") == latest), rules, buckets)


def consent_aging_counts(aged: DataFrame) -> DataFrame:
    """Issue rows and distinct participants per (run_date, metric, aging label)."""
    return (aged.groupBy("run_date", "metric", "metric_aging_group")
            .agg(F.count(F.lit(1)).alias("issues"), F.count_distinct("extid").alias("participants")))


def icf_snapshot_lookup(snapshots: DataFrame, run_dates=("2024-01-05", "2024-01-06")) -> DataFrame:
    """Rows of the chosen snapshot days (exact text): visit and starting status.

    On a flat table the day filter is pushed into the Parquet scan; on a history
    partitioned by run_date it prunes partitions.
    """
    return snapshot_lookup(snapshots, run_dates, ["extid", "most_recent_visit", "starting_safety_status"])


# Status fields compared between consecutive snapshots: (field label, column).
TRANSITION_FIELDS = (("safety", "safety_icf_status"), ("efficacy", "efficacy_icf_status"))


def icf_status_transitions(snapshots: DataFrame, fields=TRANSITION_FIELDS) -> DataFrame:
    """Status changes between a participant's consecutive snapshot days.

    The sets of values a participant has on a day (null included) are compared
    with those of the previous day the participant appears; every differing pair
    gives a row.  Rows are first reduced to one per (extid, day), so the window
    sorts at most one row per snapshot day for each participant.
    """
    per_day = (snapshots
               .select("extid", iso_date("run_date").alias("run_date"),
                       *[F.col(c) for _, c in fields])
               .groupBy("extid", "run_date")
               .agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(label) for label, c in fields]))
    w = Window.partitionBy("extid").orderBy("run_date")
    with_prev = per_day.select(
        "extid", "run_date", F.lag("run_date").over(w).alias("previous_run_date"),
        *[F.col(label) for label, _ in fields],
        *[F.lag(label).over(w).alias(f"prev_{label}") for label, _ in fields])

    def changes(label: str) -> Column:
        return F.flatten(F.transform(
            F.col(f"prev_{label}"),
            lambda p: F.transform(
                F.filter(F.col(label), lambda c: ~c["v"].eqNullSafe(p["v"])),
                lambda c: F.struct(F.lit(label).alias("field"), p["v"].alias("old_status"),
                                   c["v"].alias("new_status")))))

    all_changes = F.concat(*[changes(label) for label, _ in fields])
    return (with_prev.where(F.col("previous_run_date").isNotNull())
            .select("extid", "run_date", "previous_run_date", F.inline(all_changes)))


def consent_issue_spans(aged: DataFrame, snapshot_days: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive snapshot days on which a participant has the same open issue.

    Days are consecutive in the snapshot calendar (``snapshot_days``, one
    ``run_date`` per snapshot day; by default the days present in ``aged``), so a
    day without any snapshot does not break a span.  Each span
    gives extid, metric, first_day, last_day, snapshots (days in the span) and
    open_days (calendar days from first to last, inclusive), the classic
    gaps-and-islands numbering: calendar position minus position within the
    participant's issue days is constant along a span.  The calendar holds one
    row per snapshot day, so its numbering window is small.
    """
    days = snapshot_days if snapshot_days is not None else aged.select("run_date")
    calendar = days.select("run_date").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("run_date")))
    issue_days = aged.select("extid", "metric", "run_date").distinct().join(calendar, "run_date")
    w = Window.partitionBy("extid", "metric").orderBy("run_date")
    islands = issue_days.withColumn("island", F.col("day_no") - F.row_number().over(w))
    return (islands.groupBy("extid", "metric", "island")
            .agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("extid", "metric", "first_day", "last_day", "snapshots",
                    (F.datediff("last_day", "first_day") + 1).cast("long").alias("open_days")))


def consent_verification_lag(snapshots: DataFrame) -> DataFrame:
    """Per snapshot day and form: verified consents and the days from consent to verification."""
    def lag(form: str, applies: Column) -> Column:
        consent, verified = iso_date(f"{form}_date"), iso_date(f"{form}_verification_date")
        counted = applies & (F.col(f"{form}_icf_status") == "Verified") & consent.isNotNull() & verified.isNotNull()
        return F.when(counted, F.struct(F.lit(form).alias("form"), consent.alias("consent"), verified.alias("verified")))

    both = F.array_compact(F.array(lag("safety", F.lit(True)), lag("efficacy", F.col("efficacy_status").isNotNull())))
    days = F.datediff("verified", "consent")
    return (snapshots.select("run_date", "extid", F.inline(both)).distinct()
            .groupBy("run_date", "form")
            .agg(F.count(F.lit(1)).alias("verified"), F.avg(days).alias("avg_days"),
                 F.percentile(days, F.lit(0.5)).alias("median_days"), F.max(days).cast("bigint").alias("max_days")))
