"""Questions about the form files of all sites, read as records with their own columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHOLE = r"-?(?:0|[1-9][0-9]{0,17})"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _fits(column: str, pattern: str) -> Column:
    return F.col(column).rlike(rf"\A(?:{pattern})\z")


def schema_catalog(records: DataFrame) -> DataFrame:
    """Columns of each form over all its files: how many files have it, values given, and the narrowest type.

    Codes with leading zeros are text.  A column without values is text too.
    """
    cells = records.where("kind != 'surplus'").select("fid", "kind", F.inline("fields"))
    is_date = F.substring("value", 1, 10).try_cast("date").isNotNull()
    types = {"bigint": _fits("value", WHOLE), "double": _fits("value", rf"{WHOLE}(?:\.[0-9]+)?"),
             "date": _fits("value", DATE) & is_date, "timestamp": _fits("value", f"{DATE}(?:{TIME})?") & is_date}
    counted = cells.groupBy("fid", F.col("name").alias("column")).agg(
        F.count_if(F.col("kind") == "header").alias("files"), F.count("value").alias("filled"),
        *[F.count_if(fits).alias(name) for name, fits in types.items()])
    narrowest = F.coalesce(*[F.when((F.col("filled") > 0) & (F.col(t) == F.col("filled")), t) for t in types],
                           F.lit("string"))
    return counted.select("fid", "column", "files", "filled", narrowest.alias("type"))


def _field(name: str) -> Column:
    return F.get(F.filter("fields", lambda f: f["name"] == name), F.lit(0))["value"].alias(name)


def household_moves(records: DataFrame) -> DataFrame:
    """Households of every person who was listed in two or more, with the first and last visit there.

    ``overlaps`` tells whether the days between these visits share one with another household of the person:
    somebody who moved has no overlap, somebody enrolled twice does.
    """
    rows = records.where("kind = 'record'").withColumn("site", F.substring_index("path", "/", 1))
    visits = (rows.where(~F.col("path").contains("-repeat"))
              .select("site", _field("key"), _field("hhid"), _field("todays_date"))
              .where(_fits("todays_date", f"{DATE}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?"))
              .select("site", "key", "hhid", F.substring("todays_date", 1, 10).try_cast("date").alias("day"))
              .dropna().distinct())
    person = F.translate(F.trim(_field("extid")), ascii_lowercase, ascii_uppercase)
    members = (rows.where(F.col("path").contains("-repeat"))
               .select("site", _field("parent_key").alias("key"), person.alias("extid"))
               .where("key is not null and extid != ''").distinct())
    stays = (members.join(visits, ["site", "key"]).select("extid", "hhid", "day").distinct()
             .groupBy("extid", "hhid").agg(F.min("day").alias("first_visit"), F.max("day").alias("last_visit"),
                                           F.count(F.lit(1)).alias("visits")))
    in_order = Window.partitionBy("extid").orderBy("first_visit", "hhid")
    before = F.max("last_visit").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("first_visit")
    after = F.lead("first_visit").over(in_order) <= F.col("last_visit")
    return (stays.withColumns({"overlaps": F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)),
                               "households": F.count(F.lit(1)).over(Window.partitionBy("extid"))})
            .where("households > 1").drop("households")
            .select("extid", "hhid", "first_visit", "last_visit", "visits", "overlaps"))
