"""First-in, first-out allocation of dispensed quantity to purchase lots, per item.

Running sums are computed in three levels so that neither a hot item nor a hot item-day is one
serial task: rows get a running sum within a block of ids of one item and day; block totals are
prefix-summed within the day (a day has few blocks); day totals are prefix-summed per item (an
item has at most one row per calendar day); each row then adds the offsets of its day and block.

The lot-exhaustion lookup ("first dispensing whose running total reaches the lot's end") is a
range join. The running maximum of the dispensing total per day is monotone, so each day that
raises it owns the interval ``(previous maximum, new maximum]``; a lot's end falls in exactly
one interval. Intervals and lots are routed to value buckets sized per item, and the equi-join on
(item, bucket) only compares a lot with the few intervals of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail.functions.columns import EXACT, exact

ITEM = "insumo_codigo"
DAY = "fecha"
TIE = "id"
# Ids per block: the unit of serial work inside one item and day.
ID_BLOCK = 1 << 20


def running_totals(rows: DataFrame, quantity: str = "cantidad") -> tuple[DataFrame, DataFrame]:
    """Inclusive running sum of quantity per item in (date, id) order, and the per-day table.

    Returns ``(rows + _q, _cum)`` and ``(item, day, _day_total, _day_max, _offset)`` where
    ``_offset`` is the item's total before the day and ``_day_max`` the largest within-day sum.
    """
    zero = F.lit(0).cast(EXACT)
    q = rows.withColumn("_q", exact(quantity)).withColumn(
        "_blk", F.floor(F.col(TIE) / F.lit(ID_BLOCK))
    )
    within = (
        Window.partitionBy(ITEM, DAY, "_blk")
        .orderBy(TIE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    q = q.withColumn("_within", F.sum("_q").over(within))
    blocks = q.groupBy(ITEM, DAY, "_blk").agg(
        F.sum("_q").alias("_blk_total"), F.max("_within").alias("_blk_max")
    )
    earlier_blocks = (
        Window.partitionBy(ITEM, DAY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn(
        "_blk_offset", F.coalesce(F.sum("_blk_total").over(earlier_blocks), zero)
    )
    days = blocks.groupBy(ITEM, DAY).agg(
        F.sum("_blk_total").alias("_day_total"),
        F.max(F.col("_blk_offset") + F.col("_blk_max")).alias("_day_max"),
    )
    earlier_days = (
        Window.partitionBy(ITEM).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.withColumn("_offset", F.coalesce(F.sum("_day_total").over(earlier_days), zero))
    base = blocks.join(days.select(ITEM, DAY, "_offset"), on=[ITEM, DAY]).select(
        ITEM, DAY, "_blk", (F.col("_offset") + F.col("_blk_offset")).alias("_base")
    )
    out = q.join(base, on=[ITEM, DAY, "_blk"]).withColumn(
        "_cum", F.col("_base") + F.col("_within")
    )
    return out, days


def _bucket(value: Column, width: Column, buckets: Column) -> Column:
    raw = F.floor(value.cast("double") / width)
    return F.least(F.greatest(raw, F.lit(0)), buckets).cast("long")


def fifo_lots(purchases: DataFrame, dispensings: DataFrame) -> DataFrame:
    """One row per purchase lot: how much of it was consumed, what remains, when it ran out.

    Lot i spans ``(S_i, E_i]`` of the item's cumulative purchases in (date, id) order. With T the
    item's total dispensed, ``consumed = min(E_i, max(S_i, T)) - S_i``. ``exhausted_on`` is the
    date of the first dispensing whose running total reaches ``E_i``; null if none does or the
    lot is empty. Negative quantities count as they are.
    """
    lots, _ = running_totals(purchases.select(TIE, ITEM, DAY, "cantidad"))
    lots = lots.select(
        TIE,
        ITEM,
        DAY,
        "cantidad",
        F.col("_cum").alias("_end"),
        (F.col("_cum") - F.col("_q")).alias("_start"),
    )

    _, days = running_totals(dispensings.select(TIE, ITEM, DAY, "cantidad"))
    upto = Window.partitionBy(ITEM).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    by_day = Window.partitionBy(ITEM).orderBy(DAY)
    marks = days.select(
        ITEM,
        DAY,
        "_day_total",
        F.max(F.col("_offset") + F.col("_day_max")).over(upto).alias("_hi"),
    ).withColumn("_lo", F.lag("_hi").over(by_day))
    intervals = marks.where(F.col("_lo").isNull() | (F.col("_hi") > F.col("_lo")))

    per_item = intervals.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("_buckets"), F.max("_hi").alias("_top")
    )
    totals = days.groupBy(ITEM).agg(F.sum("_day_total").alias("_total"))
    width = (
        F.when(F.col("_top") > 0, F.col("_top").cast("double") / F.col("_buckets")).otherwise(
            F.lit(1.0)
        )
    )
    per_item = per_item.select(ITEM, "_buckets", width.alias("_width"))

    routed = intervals.join(per_item, on=ITEM).select(
        ITEM,
        F.col(DAY).alias("_exhausted_on"),
        "_lo",
        "_hi",
        F.explode(
            F.sequence(
                F.when(F.col("_lo").isNull(), F.lit(0).cast("long")).otherwise(
                    _bucket(F.col("_lo"), F.col("_width"), F.col("_buckets"))
                ),
                _bucket(F.col("_hi"), F.col("_width"), F.col("_buckets")),
            )
        ).alias("_b"),
    )

    keyed = lots.join(per_item, on=ITEM, how="left").withColumn(
        "_b", _bucket(F.col("_end"), F.col("_width"), F.col("_buckets"))
    )
    inside = (F.col("_lo").isNull() | (F.col("_end") > F.col("_lo"))) & (
        F.col("_end") <= F.col("_hi")
    )
    found = keyed.alias("l").join(
        routed.alias("r"),
        on=[F.col("l." + ITEM) == F.col("r." + ITEM), F.col("l._b") == F.col("r._b"), inside],
        how="left",
    ).select("l.*", F.col("r._exhausted_on").alias("_exhausted_on"))

    total = F.coalesce(F.col("_total"), F.lit(0).cast(EXACT))
    consumed = F.least(F.col("_end"), F.greatest(F.col("_start"), total)) - F.col("_start")
    return found.join(totals, on=ITEM, how="left").select(
        F.col(TIE).alias("id"),
        ITEM,
        DAY,
        F.col("cantidad").cast("double").alias("cantidad"),
        consumed.cast("double").alias("consumed"),
        (exact("cantidad") - consumed).cast("double").alias("remaining"),
        F.when(exact("cantidad") != 0, F.col("_exhausted_on")).alias("exhausted_on"),
    )
