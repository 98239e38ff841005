"""Reading form files from a file store: listing and CSV parsing.

Forms differ in their columns, and one CSV read over many files matches
columns by position, so files are grouped by header and each group is read
with one native CSV scan; the groups are stacked by column name.  Quoted
newlines need ``multiLine``, which makes each file one task.  Tokens that mean
a missing answer are turned into null after the read, because the CSV reader
accepts a single null token.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that pandas-style readers treat as a missing value in form CSVs.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>", "-NaN", "-nan", "n/a")


def list_store_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: path relative to root, size_bytes, last_modified.

    Only file metadata is read (the ``content`` column of the binary file source
    is never selected).
    """
    root = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", "length", "modificationTime"))
    return listing.select(_relative(F.col("path"), root).alias("path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("last_modified"))


def _relative(path: Column, root: str) -> Column:
    """A full file URI made relative to ``root`` (scheme and authority ignored)."""
    return F.regexp_replace(path, r"^.*?" + re.escape(root.split(":", 1)[-1].lstrip("/")) + "/", "")


def first_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The first line of each file, read in one job; files without one are left out."""
    lines = (spark.read.text([f"{root}/{p}" for p in paths])
             .select(_relative(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("line"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n")))
    return lines.where("block = 0").groupBy("path").agg(F.min_by("line", "n").alias("line"))


def column_names(header: str) -> tuple[str, ...]:
    """Names in a header line; an unnamed column is called by its place, and a repeated name gets it added."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    return tuple(f"_c{i}" if not n else f"{n}{i}" if names.count(n) > 1 else n for i, n in enumerate(names))


def read_csv_files(spark: SparkSession, root: str, paths: list[str], na_tokens=NA_TOKENS) -> DataFrame:
    """Rows of the given CSV files (relative paths), all columns as text, with a ``path`` column.

    Files are grouped by their header; each group is one CSV scan.  Columns a
    file lacks are null.  An empty list of paths, or empty files, give an empty frame.
    """
    if not paths:
        return spark.createDataFrame([], "path string")
    root = root.rstrip("/")
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in first_lines(spark, root, paths).collect():
        groups.setdefault(column_names(r.line), []).append(r.path)
    frames = []
    for header, members in groups.items():
        full = [f"{root}/{p}" for p in members]
        df = reader.schema(", ".join(f"`{c}` string" for c in header) ).csv(full)
        cells = [F.when(~F.col(f"`{c}`").isin(*na_tokens), F.col(f"`{c}`")).alias(c) for c in header]
        frames.append(df.select(_relative(F.col("_metadata.file_path"), root).alias("path"), *cells))
    if not frames:
        return spark.createDataFrame([], "path string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
