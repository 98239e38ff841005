"""Merging the submissions of two servers field by field, against the backup that both started from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.dates import epoch_micros, to_utc_datetime
from fieldwatch.operators.recovery import KEEP_ORDER
from fieldwatch.operators.submissions import json_objects

DEFAULT_BACKUP_AT = "2024-01-25 21:00:00"
MERGED_FIELDS = ("path", "todays_date", "wid", "hhid")
SIDES = ("base", "old", "new")


def _merged(v: Column) -> Column:
    """The side that changed the base's value; the new one if both did."""
    return F.when(~v["old"].eqNullSafe(v["base"]) & v["new"].eqNullSafe(v["base"]), v["old"]).otherwise(v["new"])


def _conflict(v: Column) -> Column:
    """Both sides changed the value, and not to the same one."""
    return ~(v["old"].eqNullSafe(v["base"]) | v["new"].eqNullSafe(v["base"]) | v["old"].eqNullSafe(v["new"]))


def _versions(old: DataFrame, new: DataFrame, backup_at: str | dt.datetime) -> DataFrame:
    """Per key the version that counts on each side, found in one aggregation over all rows."""
    at_backup = F.unix_micros("submission_date") <= epoch_micros(to_utc_datetime(backup_at))
    row = F.struct(*KEEP_ORDER, "review_state")
    old_rows = old.withColumn("review_state", F.lit(None).cast("string")).select(
        "key", F.when(at_backup, row).alias("base"), row.alias("old"))
    new_rows = new.select("key", row.alias("new"))
    return (old_rows.unionByName(new_rows, allowMissingColumns=True)
            .groupBy("key").agg(*[F.max(side).alias(side) for side in SIDES]))


def _aligned_answers(rows: DataFrame) -> DataFrame:
    """Add ``answers``: per answer name, in order, its value on each side.

    The answers of all sides are sorted together, so the values of one name stand side by side, and the work
    grows with the number of answers only.
    """
    def listed(number: int, side: str) -> Column:
        found = F.col(f"{side}_found")
        entries = F.transform(F.map_entries(found[0]), lambda e, i: F.struct(
            e["key"].alias("name"), F.lit(number).alias("side"), i.alias("place"), e["value"].alias("value")))
        return F.when(F.size(found) == 1, entries)

    def at(i: Column, step: int) -> Column:
        return F.get("listed", i + step)

    def value(x: Column, i: Column, number: int) -> Column:
        found = F.when(x["side"] == number, x["value"])
        for step in range(1, len(SIDES)):
            found = found.when((at(i, step)["name"] == x["name"]) & (at(i, step)["side"] == number), at(i, step)["value"])
        return found

    def same(x: Column, y: Column, *parts: str) -> Column:
        equal = F.lit(True)
        for part in parts:
            equal = equal & x[part].eqNullSafe(y[part])
        return equal

    parsed = rows.select("*", *[json_objects(F.col(side)["fields_json"]).alias(f"{side}_found") for side in SIDES])
    sides = F.array_compact(F.array(*[listed(n, side) for n, side in enumerate(SIDES)]))
    everything = parsed.select(*rows.columns, F.sort_array(F.flatten(sides)).alias("listed"))
    # Of a name given twice in one object, the last value counts.
    single = everything.withColumn("listed", F.filter("listed", lambda x, i: ~same(x, at(i, 1), "name", "side")))
    first = F.transform("listed", lambda x, i: F.when(
        (i == 0) | ~same(x, F.get("listed", i - 1), "name"),
        F.struct(x["name"].alias("name"), *[value(x, i, n).alias(side) for n, side in enumerate(SIDES)])))
    return single.select(*rows.columns, F.array_compact(first).alias("answers"))


def three_way_merge(old: DataFrame, new: DataFrame, backup_at: str | dt.datetime = DEFAULT_BACKUP_AT) -> DataFrame:
    """One row per submission with the edits of both servers since the backup, and the conflicts between them.

    A field that one server changed takes that server's value.  If both changed it, the new server's value is
    kept and both are listed as a conflict, unless they are equal.  A submission on one server only is kept as it is.
    Numbers and nested answers are given as compact JSON.  Answers that are null or missing are the same; text that is not exactly one JSON object holds no answers.
    """
    # A side that lacks the submission agrees with the other one.
    versions = _versions(old, new, backup_at).select(
        "key", "base", F.coalesce("old", "new").alias("old"), F.coalesce("new", "old").alias("new"))
    fields = [F.struct(F.lit(f).alias("name"), *[F.col(s)[f].alias(s) for s in SIDES]) for f in MERGED_FIELDS]
    merged = _aligned_answers(versions)
    answers = F.filter(F.transform("answers", lambda v: F.struct(v["name"].alias("name"), _merged(v).alias("value"))),
                       lambda a: a["value"].isNotNull())
    named = F.transform("answers", lambda v: F.struct(
        F.concat(F.lit("answers."), v["name"]).alias("name"), *[v[s].alias(s) for s in SIDES]))
    conflicts = F.transform(F.filter(F.concat(F.array(*fields), named), _conflict),
                            lambda v: F.struct(v["name"].alias("field"), v["old"].alias("old"), v["new"].alias("new")))
    column = dict(zip(MERGED_FIELDS, map(_merged, fields)))
    return merged.select(
        "key", column["path"].alias("path"), column["todays_date"].alias("todays_date"),
        F.greatest("old.submission_date", "new.submission_date").alias("submission_date"),
        column["wid"].alias("wid"), column["hhid"].alias("hhid"), F.col("new.review_state").alias("review_state"),
        answers.alias("answers"), F.sort_array(conflicts).alias("conflicts"))
