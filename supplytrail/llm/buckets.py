"""Groups of candidate partners in pieces of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024


def members_in_chunks(keyed: DataFrame, keys: list[str], item: str, chunk: int = CHUNK) -> DataFrame:
    """One ``members`` array for every bucket with two items or more, of bounded length.

    ``keyed`` has the bucket's key columns and an item, which is a struct. A bucket above ``chunk``
    items is dealt into parts by hash, and every two of its parts come together in one row, so all
    pairs of items of a bucket meet in some row while no row holds more than about ``2 * chunk``
    items. The row has the keys, the numbers of its two parts as ``low`` and ``high``, and ``whole``,
    which tells whether it holds its bucket alone; every member has its ``part``.
    """
    sizes = keyed.groupBy(*keys).agg(F.count("*").alias("n_items")).where("n_items > 1")
    parts = F.ceil(F.col("n_items") / chunk).cast("int")
    dealt = keyed.join(sizes, keys).withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
    # An item joins each of the other parts; the pair of parts names the row.
    other = F.explode(
        F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
        )
    )
    return (
        dealt.withColumn("other", other)
        .withColumn(item, F.col(item).withField("part", F.col("part")))
        .groupBy(*keys, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(item).alias("members"), (F.max("parts") == 1).alias("whole"))
        .where(F.size("members") > 1)
        .select(*keys, "low", "high", "members", "whole")
    )
