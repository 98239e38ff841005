"""Aligned plain-text tables for chat messages, built inside Spark.

A report table is small (one line per form, or a top-ten list), so it is
gathered into one row with a global aggregation and laid out with array
functions: each column is as wide as its longest cell or header, columns are two
spaces apart, text is left-aligned, numbers right-aligned, and null is blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def text_table(df: DataFrame, columns: list[str], sort_keys: list[Column]) -> DataFrame:
    """One row with column ``table``: ``columns`` of ``df`` laid out as text.

    Rows appear in ascending order of ``sort_keys`` (negate a number for
    descending order).
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    keyed = F.struct(
        *[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("cells"),
    )
    gathered = df.agg(F.sort_array(F.collect_list(keyed)).alias("rows"))

    def cell_length(i: int):
        return lambda r: F.length(r["cells"][i])

    widths = [
        F.greatest(F.lit(len(c)), F.coalesce(F.array_max(F.transform("rows", cell_length(i))), F.lit(0)))
        for i, c in enumerate(columns)
    ]

    def pad(text: Column, i: int) -> Column:
        return F.lpad(text, widths[i], " ") if columns[i] in numeric else F.rpad(text, widths[i], " ")

    header = F.concat_ws("  ", *[pad(F.lit(c), i) for i, c in enumerate(columns)])
    rule = F.concat_ws("  ", *[F.repeat(F.lit("-"), widths[i]) for i in range(len(columns))])
    lines = F.transform("rows", lambda r: F.rtrim(
        F.concat_ws("  ", *[pad(r["cells"][i], i) for i in range(len(columns))])))
    return gathered.select(
        F.array_join(F.concat(F.array(F.rtrim(header), rule), lines), "\n").alias("table")
    )
