"""Person ids that were mistyped when a household member was listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_id(extid: Column | str) -> Column:
    """An id without spaces at its ends, a-z as A-Z; null for an empty one."""
    return F.nullif(F.translate(F.trim(extid), LOWER, UPPER), F.lit(""))


def one_edit_keys(text: Column | str, whole: int, shortened: int) -> Column:
    """Keys that two different texts share exactly if one edit leads from one to the other.

    A key is the text with one character left out, together with its place: two texts that share one differ at that
    place only.  For inserted characters the whole text meets shortened ones; the two tables number these
    kinds the other way round, so that whole never meets whole.
    """
    text = F.col(text) if isinstance(text, str) else text
    places = F.sequence(F.lit(1), F.char_length(text))

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))

    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("rest")))
    left_out = F.transform(places, lambda i: F.struct(F.lit(shortened).alias("place"), without(i).alias("rest")))
    return F.array_distinct(F.concat(
        replaced, left_out, F.array(F.struct(F.lit(whole).alias("place"), text.alias("rest")))))


def extid_typo_matches(members: DataFrame, participants: DataFrame) -> DataFrame:
    """Member ids that the roster doesn't know, with each roster id one edit away and how often they are listed.

    Both sides are indexed by their ids with characters left out, so only ids that match are ever paired.  The index
    is many times larger than the table it comes from, by whose size Spark would choose to broadcast it.
    """
    roster = participants.select(plain_id("extid").alias("roster_extid")).where("roster_extid is not null").distinct()
    unknown = (members.select(plain_id("extid").alias("extid")).where("extid is not null")
               .groupBy("extid").agg(F.count(F.lit(1)).alias("listings"))
               .join(roster.hint("merge"), F.col("extid") == F.col("roster_extid"), "left_anti"))
    return (unknown.select("extid", "listings", F.inline(one_edit_keys("extid", -1, -2)))
            .join(roster.select("roster_extid", F.inline(one_edit_keys("roster_extid", -2, -1))).hint("merge"), ["place", "rest"])
            .select("extid", "roster_extid", "listings").distinct())
