"""Monitoring estimates, forecasts and anomaly scores.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``): both merge partial sketches per partition, so
their memory is fixed per group whatever the data volume. None of them feeds a verdict; the
reconciliation check always counts exactly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplytrail.functions.columns import exact, is_blank, month_start
from supplytrail.operators.reports import month_index

# Relative standard deviation of the distinct-count sketches; 0.5% keeps the estimate well within
# 2% of the exact count with a 64K-register sketch per group.
ID_SKETCH_RSD = 0.005
PATIENT_SKETCH_RSD = 0.01
# Quantile summary accuracy: rank error of about 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_ids(raws: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per raw table: exact row count and estimated distinct ids, in one job."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, ID_SKETCH_RSD).alias("ids_est"),
        ).select(F.lit(name).alias("table_name"), "rows", "ids_est")
        for name, df in raws.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_patients(charts: DataFrame) -> DataFrame:
    """Per month: charted rows with a chart number and the estimated distinct patients."""
    named = charts.where(~is_blank("nro_historia"))
    return named.groupBy(month_start("fecha").alias("periodo")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nro_historia", PATIENT_SKETCH_RSD).alias("patients_est"),
    )


def quantity_quantiles(dispensings: DataFrame) -> DataFrame:
    """Per item: exact row count and approximate median and 95th percentile of quantity."""
    q = F.percentile_approx("cantidad", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        dispensings.groupBy("insumo_codigo")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "insumo_codigo",
            "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
        )
    )


def heavy_hitters(dispensings: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Items with at least ``threshold`` of all lines, with their share.

    Items are few next to lines, so the per-item counts are exact (partial aggregation keeps
    the shuffle to one row per item per partition). The small per-item table is cached and the
    grand total is summed from it, so the lines are aggregated once.
    """
    counts = dispensings.groupBy("insumo_codigo").agg(F.count(F.lit(1)).alias("_n")).persist()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return counts.select("insumo_codigo", F.lit(0.0).alias("share_est")).limit(0)
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= F.lit(threshold)).select(
        "insumo_codigo", share.alias("share_est")
    )


def dispensing_forecast(
    dispensings: DataFrame, horizon: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast of the next months' dispensed quantity per item from a linear trend.

    The trend is a least-squares line over all months from the item's first one to the latest
    month of the table, counting months without dispensing as 0. Months after ``as_of`` are typing
    errors in the business date and are left out. Months are densified per item with a ``sequence``
    as long as the item's history in months, not a join with a calendar.
    Forecasts are floored at 0. ``recent_avg`` is the mean of the last three months.
    """
    # One row per item and month: small, cached so the latest month and the fit share one pass.
    monthly = (
        dispensings.groupBy("insumo_codigo", month_start("fecha").alias("periodo"))
        .agg(F.sum(exact("cantidad")).cast("double").alias("qty"))
        .where(F.lit(True) if as_of is None else F.col("periodo") <= F.lit(as_of))
        .persist()
    )
    end = monthly.agg(F.max("periodo").alias("_end")).first()["_end"]
    if end is None:
        return monthly.select(
            "insumo_codigo",
            F.col("periodo"),
            F.lit(0.0).alias("forecast_cantidad"),
            F.lit(0.0).alias("trend_per_month"),
            F.lit(0.0).alias("recent_avg"),
        ).limit(0)
    end_lit = F.lit(end)
    first = monthly.groupBy("insumo_codigo").agg(F.min("periodo").alias("_first"))
    grid = first.select(
        "insumo_codigo",
        F.explode(F.sequence("_first", end_lit, F.expr("INTERVAL 1 MONTH"))).alias("periodo"),
    )
    series = grid.join(monthly, on=["insumo_codigo", "periodo"], how="left").select(
        "insumo_codigo",
        (month_index("periodo") - month_index(end_lit)).alias("_x"),
        F.coalesce("qty", F.lit(0.0)).alias("_y"),
    )
    fit = series.groupBy("insumo_codigo").agg(
        F.coalesce(F.regr_slope("_y", "_x"), F.lit(0.0)).alias("trend_per_month"),
        F.coalesce(F.regr_intercept("_y", "_x"), F.avg("_y")).alias("_level"),
        F.avg(F.when(F.col("_x") > -3, F.col("_y"))).alias("recent_avg"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    return fit.select("*", ahead).select(
        "insumo_codigo",
        F.add_months(end_lit, F.col("_h")).alias("periodo"),
        F.greatest(
            F.col("_level") + F.col("trend_per_month") * F.col("_h"), F.lit(0.0)
        ).alias("forecast_cantidad"),
        "trend_per_month",
        "recent_avg",
    )


def gap_anomalies(gap: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each item-month by how far its capture ratios stray from the item's usual ones.

    For months with dispensing, the charted and billed shares of the dispensed quantity are
    compared with the item's mean and standard deviation over all its months (a window over at
    most one row per month). The score is the larger absolute z-score; ``flagged`` marks scores
    at or above ``threshold``.
    """
    rows = gap.where(F.col("qty_entrega") != 0).select(
        "insumo_codigo",
        "periodo",
        "motivo",
        (F.col("qty_hc") / F.col("qty_entrega")).alias("ratio_hc"),
        (F.col("qty_facturacion") / F.col("qty_entrega")).alias("ratio_facturacion"),
    )
    item = Window.partitionBy("insumo_codigo")

    def z(c: str):
        sd = F.stddev_pop(c).over(item)
        return F.when(sd > 0, (F.col(c) - F.avg(c).over(item)) / sd).otherwise(F.lit(0.0))

    scored = rows.select(
        "*", z("ratio_hc").alias("z_hc"), z("ratio_facturacion").alias("z_facturacion")
    )
    score = F.greatest(F.abs("z_hc"), F.abs("z_facturacion"))
    return scored.select(
        "*", score.alias("score"), (score >= F.lit(threshold)).alias("flagged")
    )
