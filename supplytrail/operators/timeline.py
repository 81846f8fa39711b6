"""The monthly indicators as they stood after each day's loads.

The history is read once. Each id gives the days on which its current version changed, with what the
change took from one month and added to another; summed up to a day, these give that day's totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import exact, month_start, utc_date
from supplytrail.operators.gap import stack_indicators, union_stages
from supplytrail.specs import GapSpec


def changes_by_day(raw: DataFrame) -> DataFrame:
    """``day, periodo, quantity, rows``: what each day's loads changed in the current rows."""
    version = F.struct(specs.CURSOR, specs.INGESTED_AT, month_start("fecha").alias("periodo"), exact("cantidad").alias("q"))
    newest = raw.groupBy(specs.KEY, utc_date(specs.INGESTED_AT).alias("day")).agg(F.max(version).alias("version"))
    days = Window.partitionBy(specs.KEY).orderBy("day")
    now = F.max("version").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("version").over(days.rowsBetween(Window.unboundedPreceding, -1))
    steps = newest.select("day", now.alias("now"), before.alias("before"))

    def step(of: str, sign: int) -> Column:
        return F.struct(F.col(of)["periodo"].alias("periodo"), (F.col(of)["q"] * sign).alias("q"), F.lit(sign).alias("n"))

    both = F.array(step("now", 1), F.when(F.col("before").isNotNull(), step("before", -1)))
    return (
        steps.where(~F.col("now").eqNullSafe(F.col("before")))
        .select("day", F.inline(F.array_compact(both)))
        .groupBy("day", "periodo")
        .agg(F.sum("q").alias("quantity"), F.sum("n").alias("rows"))
    )


def indicator_history(raws: dict[str, DataFrame], gap: GapSpec = specs.GAP) -> DataFrame:
    """``as_of, indicador, periodo, numerador, denominador, valor`` for every day with a load.

    ``raws`` holds the raw history of each source table. Equals the indicators built from the rows
    loaded up to the end of that day (UTC).
    """
    changes = union_stages(
        [changes_by_day(raws[s.table.name]).withColumn("stage", F.lit(s.stage)) for s in specs.STAGES]
    )
    quantities = [
        F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("quantity"))), F.lit(0)).alias(name)
        for stage, name in gap.quantity_columns.items()
    ]
    # From here on, rows are counted in months and days of loading.
    steps = changes.groupBy("periodo", "day").agg(F.sum("rows").alias("rows"), *quantities)
    names = ["rows", *gap.quantity_columns.values()]
    upto = Window.partitionBy("periodo").orderBy("day")
    totals = steps.select(
        "periodo",
        "day",
        F.lead("day", 1, date.max).over(upto).alias("until"),
        *[F.sum(name).over(upto).alias(name) for name in names],
    )
    loads = union_stages([raw.select(utc_date(specs.INGESTED_AT).alias("day")) for raw in raws.values()])
    days = F.broadcast(loads.agg(F.collect_set("day").alias("days")))
    valid = F.filter("days", lambda day: (day >= F.col("day")) & (day < F.col("until")))
    standing = totals.where("rows > 0").join(days, F.lit(True)).withColumn("as_of", F.explode(valid))
    doubles = standing.select(
        F.struct("as_of", "periodo").alias("periodo"),
        *[F.col(name).cast("double").alias(name) for name in gap.quantity_columns.values()],
    )
    return stack_indicators(doubles).select(
        "periodo.as_of", "indicador", "periodo.periodo", "numerador", "denominador", "valor"
    )
