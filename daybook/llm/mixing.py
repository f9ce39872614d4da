"""Mixing sources to target weights with hash thresholds.

Every source gets a target size from its weight.  Which of its documents the
mix takes is decided by comparing a hash of the document with one threshold per
source, so no sort is needed and a larger budget always contains a smaller one.
The thresholds come from histograms: sizes are summed by source and leading
hash bits, and only the bucket in which a budget ends is split by further bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.common import WORD_PATTERN, fresh_name, saved

HASH_BITS = 60
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Target size of each source, from rows of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn.  All
    targets sum to ``share`` times all sizes; no target exceeds ``cap`` times
    its source's size, and what a capped source leaves is shared by the others
    by weight.  With sources ordered by size per weight, the capped ones come
    first, so running sums find the common level in one pass.
    """
    everything = Window.partitionBy()
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("w", F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1))
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        weighted.withColumn("most", F.lit(float(cap)) * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("w"))
        .withColumn("left", F.lit(float(share)) * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("w").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    found = F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.least("most", F.coalesce(found * F.col("w"), F.col("most"))).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it, and the hash below which a document is
    taken once more."""
    state = targets.select(
        "key", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
    ).select("*", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"),
             F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("below"),
             F.lit(False).alias("done"), F.lit(0).cast("long").alias("threshold"))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        open_sources = state.where(~F.col("done")).select("key", "prefix", "below", "budget")
        buckets = (
            sized.join(open_sources, "key")
            .where(F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))
            .groupBy("key", "below", "budget", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("held"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        )
        running = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        boundary = (
            buckets.withColumn("start", F.col("below") + F.coalesce(F.sum("held").over(running), F.lit(0)))
            .where((F.col("start") <= F.col("budget")) & (F.col("budget") < F.col("start") + F.col("held")))
            .select("key", "bucket", "start", "held", "first", "last")
        )
        single = F.col("first") == F.col("last")
        nearer = F.col("budget") - F.col("start") >= F.col("held") / 2
        state = saved(
            state.join(boundary, "key", "left").select(
                "key", "source_size", "target", "passes", "budget",
                F.coalesce("bucket", "prefix").alias("prefix"), F.coalesce("start", "below").alias("below"),
                (F.col("done") | F.col("bucket").isNull() | single).alias("done"),
                F.when(F.col("bucket").isNull(), F.col("threshold"))
                .when(single & nearer, F.col("first") + 1).otherwise(F.col("first")).alias("threshold"),
            ).coalesce(1), "mix-thresholds")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("key", "source_size", "target", "passes", "threshold")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, cap: float = 2.0, *,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                output: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``output``: ``size`` (words), the
    source's ``source_size`` and ``target``, and ``copies``, how often the mix
    takes the document.

    A source's copies add up to its target but for less than one document.  A
    null text has size 0, a null source is a source of its own, an empty table
    gives an empty result.  Rows equal in id and text share a hash and are
    taken alike.  Should ``docs`` have a column named like ``output``, the new
    one gets underscores added.
    """
    key, hashed, size = (fresh_name(docs, n) for n in ("mix_key", "mix_hash", "mix_size"))
    output = fresh_name(docs, output)
    keyed = docs.withColumns({
        key: F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("")),
        hashed: F.shiftright(F.xxhash64(id_column, text_column), 64 - HASH_BITS).bitwiseAND(F.lit((1 << HASH_BITS) - 1)),
    })
    sized = saved(
        keyed.select(F.col(key).alias("key"), F.col(hashed).alias("hash"), F.col(source_column).alias("source"),
                     word_count(F.col(text_column)).alias("size")), "mix-sizes")
    sizes = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, cap).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).coalesce(1), "mix-targets")
    chosen = _thresholds(sized.select("key", "hash", "size"), targets)
    limits = chosen.select(F.col("key").alias(key), F.struct(
        "source_size", "target", "passes", "threshold").alias(size))
    limit = F.col(size)
    return keyed.join(limits, key).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(word_count(F.col(text_column)).alias("size"), limit["source_size"].alias("source_size"),
                 limit["target"].alias("target"),
                 (limit["passes"] + (F.col(hashed) < limit["threshold"]).cast("long")).alias("copies")).alias(output))
