"""Mixing sources to target weights with weighted sampling without replacement.

A source whose target exceeds its size is first repeated whole.  The rest of
its target is a sample: every document draws an exponential key divided by its quality
weight, and the documents with the smallest keys are taken until the words suffice.
Prefix sums are taken over ranges of keys first and over documents only in the one
range where the target is reached, so a source of any size is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.session import shared_dir

KEY_RANGES = 4096


def sample_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential sampling key: -ln(u) / quality, with u in (0, 1) drawn from the id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and divide ``share`` times
    all words by them.  No target exceeds ``cap`` times its source; the excess goes to the others.
    The common words-per-weight level is found by lifting it past the sources that fill up first.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")).alias("weight"))
    most = F.col("source_size") * F.lit(float(cap))
    by_full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (weighed.withColumn("full_at", most / F.col("weight"))
              .withColumn("filled", F.coalesce(F.sum(most).over(by_full.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("level", (F.col("words") - F.col("filled")) / F.col("open_weight")))
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(most, F.coalesce(level * F.col("weight"), most)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                cap: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has doc_id, source, size (words) and quality (a positive sampling weight around
    1; null counts as 1); other columns are ignored.  Returns one row per document: doc_id, source,
    size, source_size, target (of the source) and taken.  ``taken`` is a multiple of ``size``,
    except for the document where the source reaches its target: of that one only the first
    words are taken.  A null size counts as 0, and documents without words take nothing.  Ties between
    keys go to the smaller id; rows that repeat an id share its fate.  The result depends on the
    rows and ``seed`` alone.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    quality = F.coalesce(F.col("quality").cast("double"), F.lit(1.0))
    rows = (docs.select("doc_id", "source", F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
                        sample_key(F.col("doc_id"), quality, seed).alias("key"))
            # 1 - exp(-key) is uniform for quality 1, which fills the ranges evenly.
            .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
            .checkpoint())
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (source_targets(sizes, weights, share, cap)
               .withColumn("repeats", repeats)
               .withColumn("rest", F.round("target").cast("bigint") - F.col("repeats") * F.col("source_size")))

    def of_source(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join on the source, where null equals null, and on further keys."""
        right = right.withColumnRenamed("source", "its_source")
        for k in keys:
            right = right.withColumnRenamed(k, f"its_{k}")
        on = F.col("source").eqNullSafe(F.col("its_source"))
        for k in keys:
            on = on & (F.col(k) == F.col(f"its_{k}"))
        return left.join(right, on, how).drop("its_source", *[f"its_{k}" for k in keys])

    before = F.sum("words").over(Window.partitionBy("source").orderBy("key_range")) - F.col("words")
    last_range = (of_source(ranges.withColumn("before", before), targets.select("source", "rest"))
                  .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
                  .select("source", "key_range", "before", "rest"))
    so_far = F.sum("size").over(Window.partitionBy("source", "key_range").orderBy("key", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0))
    edge = (of_source(rows, last_range, "key_range")
            .withColumn("reached", F.col("before") + so_far)
            .where((F.col("reached") >= F.col("rest")) & (F.col("reached") - F.col("size") < F.col("rest")))
            .select("source", F.struct("key", "doc_id").alias("edge"),
                    (F.col("rest") - F.col("reached") + F.col("size")).alias("edge_words")))
    place = F.struct("key", "doc_id")
    sampled = (F.when(place < F.col("edge"), F.col("size"))
               .when(place == F.col("edge"), F.col("edge_words")).otherwise(0))
    plan = of_source(targets, edge, how="left").select(
        "source", "source_size", "target", "repeats", "edge", "edge_words").checkpoint()
    return of_source(rows, plan).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + sampled).cast("bigint").alias("taken"))
