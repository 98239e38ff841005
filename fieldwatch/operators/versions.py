"""Choosing one of several versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_rows(rows: DataFrame, keys: Sequence[str], rank: Sequence[str | Column], least: bool = False) -> DataFrame:
    """Per key the row of greatest (or least) ``rank``, compared part by part with nulls lowest."""
    values = [c for c in rows.columns if c not in keys]
    ranked = F.struct(*[(F.col(r) if isinstance(r, str) else r).alias(f"rank{i}") for i, r in enumerate(rank)],
                      F.struct(*values).alias("row"))
    return (rows.groupBy(*keys).agg((F.min if least else F.max)(ranked)["row"].alias("row"))
            .select(*[c if c in keys else F.col("row")[c].alias(c) for c in rows.columns]))
