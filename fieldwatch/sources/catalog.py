"""Exposing cleaned form files as queryable tables.

Every main form file and repeat-group file becomes a temporary view with its
own columns: the fixed submission columns plus one string column per answer
field found in the file's JSON answers.  Field names are gathered with one
distributed aggregation (distinct (file, field) pairs), so only the list of
fields per file, not the rows, reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.functions.text import file_stem

FORM_COLUMNS = ("key", "todays_date", "submission_date", "wid", "hhid")
MEMBER_COLUMNS = ("key", "parent_key", "extid", "member_no")


def _identifier(text: str) -> str:
    name = re.sub(r"[^0-9A-Za-z_]", "_", text).strip("_").lower()
    return name if name and not name[0].isdigit() else f"t_{name}"


def _fields(rows: DataFrame, json_col: str) -> DataFrame:
    keys = rows.select("path", F.explode(F.json_object_keys(json_col)).alias("field")).distinct()
    return keys.groupBy("path").agg(F.sort_array(F.collect_list("field")).alias("fields"))


def _view(rows: DataFrame, path: str, fixed, json_col: str, fields: list[str]) -> DataFrame:
    answers = F.from_json(json_col, "map<string,string>")
    taken = {c.lower() for c in fixed} | {"path"}
    extra = []
    for f in fields:
        name = _identifier(f)
        while name in taken:
            name += "_"
        taken.add(name)
        extra.append(answers[f].alias(name))
    return rows.where(F.col("path") == path).select("path", *fixed, *extra)


def load_form_tables(spark: SparkSession, files: DataFrame, rows: DataFrame, members: DataFrame,
                     prefix: str = "clean-form/") -> DataFrame:
    """Register one temporary view per cleaned CSV file; returns the list of tables.

    Columns of the result: table, path, kind ('form' or 'repeat'), columns, rows.
    Two files with the same stem get their folder name as a prefix.  Field names
    and row counts are computed in one distributed pass and arrive with the
    (small) per-file layout, so the returned listing needs no further job.
    """
    listed = files.where(F.col("path").startswith(prefix) & F.lower("path").endswith(".csv")).select(
        "path", file_stem("path").alias("stem"),
        F.when(F.col("path").contains("-repeat_"), "repeat").otherwise("form").alias("kind"))
    fields = _fields(rows, "fields_json").unionByName(_fields(members, "details_json"))
    counts = rows.groupBy("path").count().unionByName(members.groupBy("path").count())
    layout = listed.join(fields, "path", "left").join(counts, "path", "left").orderBy("path").collect()
    stems = {}
    for r in layout:
        stems.setdefault(r["stem"], []).append(r["path"])
    tables, used = [], set()
    for r in layout:
        same = len(stems[r["stem"]]) > 1
        folder = r["path"][len(prefix):].split("/")[0] if same else ""
        name = _identifier(f"{folder}__{r['stem']}" if same else r["stem"])
        while name in used:   # files whose names differ only in signs or case
            name += "_"
        used.add(name)
        if r["kind"] == "repeat":
            view = _view(members, r["path"], MEMBER_COLUMNS, "details_json", r["fields"] or [])
        else:
            view = _view(rows, r["path"], FORM_COLUMNS, "fields_json", r["fields"] or [])
        view.createOrReplaceTempView(name)
        tables.append((name, r["path"], r["kind"], view.columns, r["count"] or 0))
    return spark.createDataFrame(tables, "table string, path string, kind string, columns array<string>, rows bigint")
