"""Merging submissions recovered from a replacement server with the old copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order that picks the kept copy of a key: greatest first, nulls lowest.
KEEP_ORDER = ("submission_date", "todays_date", "fields_json", "path", "wid", "hhid")
# Columns compared between the two kept copies, in report order.
COMPARED = ("path", "todays_date", "submission_date", "wid", "hhid", "fields_json")
MERGED_COLUMNS = ("key", "path", "todays_date", "submission_date", "wid", "hhid", "fields_json", "review_state")


def latest_per_key(rows: DataFrame, order=KEEP_ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` (struct ordering puts nulls lowest).

    Remaining columns break full ties so the choice is deterministic.  The max is
    a partial aggregate, so a key repeated many times is reduced map-side.
    """
    rest = [c for c in rows.columns if c != "key" and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("r")
    return rows.groupBy("key").agg(best).select("key", *[F.col(f"r.{c}") for c in (*order, *rest)])


def backup_recovery_merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer merge by key; the whole new copy wins where present; origin says which side.

    Both sides are reduced per key first; those aggregates are hash-partitioned on
    key, so the full outer join needs no further shuffle.
    """
    o = latest_per_key(old).withColumn("review_state", F.lit(None).cast("string"))
    n = latest_per_key(new)
    cols = [c for c in MERGED_COLUMNS if c != "key"]
    joined = (o.select("key", F.struct(*cols).alias("o"))
              .join(n.select("key", F.struct(*cols).alias("n")), "key", "full_outer"))
    kept = F.when(F.col("n").isNotNull(), F.col("n")).otherwise(F.col("o"))
    origin = (F.when(F.col("o").isNotNull() & F.col("n").isNotNull(), "both")
              .when(F.col("n").isNotNull(), "new").otherwise("old"))
    return joined.select("key", kept.alias("k"), origin.alias("origin")).select(
        "key", *[F.col(f"k.{c}").alias(c) for c in cols], "origin")


def recovery_conflicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys on both sides whose kept copies differ, with the names of differing columns."""
    o = latest_per_key(old).select("key", F.struct(*COMPARED).alias("o"))
    n = latest_per_key(new).select("key", F.struct(*COMPARED).alias("n"))
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in COMPARED]))
    return (o.join(n, "key").select("key", diffs.alias("changed"))
            .where(F.size("changed") > 0))
