"""Mixing sources to target weights with a curriculum that changes over the training run.

Every source has a weight schedule over training time. Its integral, scaled to the source's target,
says how many words of the source are used up to any time. A document starts where the words before
it in its source run out, so inverting the integral gives the document a training position, and
sorting by position gives the order in which training reads the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplytrail.llm.text import join_same, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """``source, source_size, weight, target``: words to take from every source.

    Sources in code-point order, null last, get the weights in turn and share ``total_share`` of
    all words. No target exceeds ``max_passes`` times its source; what is cut off goes to the
    others by weight. With sources in order of the level (cap / weight) at which they fill up,
    the common level is the first that the words left over by the earlier ones cannot exceed, so
    running sums over the sources replace repeated sharing. This works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    cap = (F.col("source_size") * max_passes).cast("double")
    full_at = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        per_source.withColumn("rank", rank)
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(everything) * total_share)
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / F.sum("weight").over(rest),
        )
        # The level holds from the first source that it does not fill.
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return filled.select("source", "source_size", "rank", "weight", target.alias("target"))


def plan_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """How often each document is read in training, and when.

    Returns ``doc_id, text_hash, size, source_size, target, passes, taken, positions``: the first
    whole ``passes`` over a source use all its documents, the last one those up to the target; a
    document on the border is taken if more than half of it is wanted, so a source misses its
    target by half a document at most. ``positions`` are training times from 0 to 1, one a pass.

    The schedule's weight at time t is 1 + slope * (2t - 1), with a slope of 1/2 for the first
    source of a weight cycle (it comes late), 0 for the second and -1/2 for the third (it comes
    early).

    Documents are dealt in hash order, so reruns agree. The running size inside a source is summed
    in blocks of that order, first within a block and then over the blocks; the number of blocks is
    the square root of the number of documents, which keeps both steps small even if one source
    holds most of the corpus. Null texts have size 0 and are never taken; null sources form a
    source; repeated rows are separate documents; an empty table gives an empty result.
    """
    n_blocks = max(1, math.isqrt(docs.count()))
    order = F.xxhash64("doc_id", "text_hash")
    sizes = docs.select(
        "doc_id",
        F.col("source").alias("source"),
        F.xxhash64("text").alias("text_hash"),
        word_count(F.col("text")).alias("size"),
    ).withColumn("order", order)
    sizes = sizes.withColumn("block", F.pmod(F.shiftrightunsigned("order", 16), F.lit(n_blocks)))

    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier_blocks = (
        Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    targets = source_targets(blocks.withColumnRenamed("block_size", "size"), weights, total_share, max_passes)
    offsets = blocks.withColumn("offset", F.coalesce(F.sum("block_size").over(earlier_blocks), F.lit(0)))
    offsets = join_same(offsets, targets, ["source"]).select(
        "source", "block", "offset", "source_size", "rank", "target"
    )

    earlier = (
        Window.partitionBy("source", "block")
        .orderBy("order", "doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dealt = sizes.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    dealt = join_same(dealt, offsets, ["source", "block"]).select(
        "doc_id",
        "text_hash",
        "size",
        "source_size",
        "target",
        (F.col("rank") % len(weights)).alias("phase"),
        (F.col("offset") + F.col("within")).alias("start"),
    )
    middle = F.col("start") + F.col("size") / 2
    passes = F.when(F.col("size") == 0, 0).otherwise(
        F.least(
            F.lit(max_passes),
            F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size"))),
        )
    )
    slope = F.element_at(F.array(F.lit(0.5), F.lit(0.0), F.lit(-0.5)), (F.col("phase") % 3 + 1).cast("int"))

    def position(repeat):
        used = F.least(
            F.lit(1.0), (F.col("start") + repeat * F.col("source_size")) / F.col("target")
        )
        # The words used by time t are (1 - slope) t + slope t^2 of the target; this solves for t.
        flat = 1 - F.col("slope")
        return (2 * used) / (flat + F.sqrt(flat * flat + 4 * F.col("slope") * used))

    planned = dealt.withColumn("passes", passes.cast("int")).withColumn("slope", slope)
    return planned.select(
        "doc_id",
        "text_hash",
        "size",
        "source_size",
        "target",
        "passes",
        (F.col("size") * F.col("passes")).alias("taken"),
        F.when(
            F.col("passes") > 0,
            F.transform(F.sequence(F.lit(0), F.col("passes") - 1), position),
        )
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents in training order, each as often as the plan takes it; same columns.

    Rows that repeat a document's id and text are next to each other in the plan and share the
    earlier one's positions.
    """
    plan = plan_mixture(docs, **settings).where("passes > 0")
    plan = plan.groupBy("doc_id", "text_hash").agg(F.min("positions").alias("positions"))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    placed = join_same(keyed, plan, ["doc_id", "text_hash"]).select(
        "doc", F.explode("positions").alias("position")
    )
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")
