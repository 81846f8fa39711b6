"""Analyst reports over the marts and the current source rows.

Each report is one grouped aggregation or one window over small per-item groups (an item has at
most one gap row per month), so every one of them partitions by its grouping key and relies on
partial aggregation before the shuffle to absorb hot items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import (
    MICROS_PER_DAY,
    code_key,
    exact,
    exact_sum,
    is_blank,
    month_start,
    safe_ratio,
    utc_date,
)
from supplytrail.operators.gap import pseudonymize



def broken() -> Column:
    """A gap row whose trail is not complete."""
    return F.col("motivo") != F.lit("completo")


def month_index(periodo: str | Column = "periodo") -> Column:
    """Months since year 0, so consecutive calendar months differ by exactly 1."""
    c = F.col(periodo) if isinstance(periodo, str) else periodo
    return F.year(c) * 12 + F.month(c)


# -- documented analyst queries ------------------------------------------------------------------
def gap_report(gap: DataFrame) -> DataFrame:
    """Per item-month: the reason with dispensed and charted quantity."""
    return gap.select("insumo_codigo", "periodo", "motivo", "qty_entrega", "qty_hc")


def indicator_report(indicators: DataFrame) -> DataFrame:
    """Each indicator per month with its value and written definition."""
    return indicators.select("indicador", "periodo", "valor", "definicion")


def events_by_stage(events: DataFrame) -> DataFrame:
    return events.groupBy("stage").agg(F.count(F.lit(1)).alias("events"))


def gaps_by_reason(gap: DataFrame) -> DataFrame:
    return gap.groupBy("motivo").agg(F.count(F.lit(1)).alias("item_months"))


def stage_control_total(events: DataFrame, stage: str) -> DataFrame:
    """Total quantity and event count of one stage; one row even when the stage is empty."""
    return (
        events.where(F.col("stage") == stage)
        .agg(exact_sum("cantidad").alias("total_cantidad"), F.count(F.lit(1)).alias("events"))
        .select(F.lit(stage).alias("stage"), "total_cantidad", "events")
    )


# -- gap mart reports ----------------------------------------------------------------------------
def stock_balance(gap: DataFrame) -> DataFrame:
    """Running purchased-minus-dispensed balance per item over its months."""
    w = (
        Window.partitionBy("insumo_codigo")
        .orderBy("periodo")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    change = exact("qty_compra") - exact("qty_entrega")
    return gap.select(
        "insumo_codigo",
        "periodo",
        "qty_compra",
        "qty_entrega",
        F.sum(change).over(w).cast("double").alias("running_balance"),
    )


def negative_stock_items(gap: DataFrame) -> DataFrame:
    """Items whose cumulative dispensing ran ahead of cumulative purchases in some month.

    A negative running balance means stock left the pharmacy that the purchase record does not
    account for (missing purchases or receipts, or a code written differently). One row per such
    item: the first month below zero, the lowest balance and its month (earliest on ties), and
    how many months ended below zero.
    """
    balance = stock_balance(gap).where(F.col("running_balance") < 0)
    lowest = Window.partitionBy("insumo_codigo").orderBy("running_balance", "periodo")
    item = Window.partitionBy("insumo_codigo")
    return (
        balance.select(
            "insumo_codigo",
            "periodo",
            "running_balance",
            F.row_number().over(lowest).alias("_r"),
            F.min("periodo").over(item).alias("first_negative"),
            F.count(F.lit(1)).over(item).alias("negative_months"),
        )
        .where("_r = 1")
        .select(
            "insumo_codigo",
            "first_negative",
            F.col("running_balance").alias("lowest_balance"),
            F.col("periodo").alias("lowest_month"),
            "negative_months",
        )
    )


def item_coverage(gap: DataFrame) -> DataFrame:
    """Per item over all months: totals, coverage ratios and number of complete months."""
    totals = gap.groupBy("insumo_codigo").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("motivo") == "completo").alias("complete_months"),
        exact_sum("qty_entrega").alias("qty_entrega"),
        exact_sum("qty_hc").alias("qty_hc"),
        exact_sum("qty_facturacion").alias("qty_facturacion"),
    )
    return totals.select(
        "*",
        safe_ratio("qty_hc", "qty_entrega").alias("cobertura_hc"),
        safe_ratio("qty_facturacion", "qty_entrega").alias("cobertura_facturacion"),
    )


def gap_streaks(gap: DataFrame) -> DataFrame:
    """Per item, the longest run of consecutive broken months (earliest on ties).

    Islands of consecutive months are found with the difference between the month index and
    the row number over the item's broken months, so no self-join is needed.
    """
    bad = gap.where(broken()).select("insumo_codigo", "periodo", month_index().alias("_m"))
    by_item = Window.partitionBy("insumo_codigo").orderBy("_m")
    islands = (
        bad.withColumn("_island", F.col("_m") - F.row_number().over(by_item))
        .groupBy("insumo_codigo", "_island")
        .agg(
            F.count(F.lit(1)).cast("int").alias("longest"),
            F.min("periodo").alias("streak_start"),
            F.max("periodo").alias("streak_end"),
        )
    )
    best = Window.partitionBy("insumo_codigo").orderBy(F.desc("longest"), "streak_start")
    totals = Window.partitionBy("insumo_codigo")
    return (
        islands.withColumn("_rank", F.row_number().over(best))
        .withColumn("broken_months", F.sum("longest").over(totals).cast("bigint"))
        .where("_rank = 1")
        .select("insumo_codigo", "longest", "streak_start", "streak_end", "broken_months")
    )


def top_gap_items(gap: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k items with the largest absolute dispensed-minus-charted difference.

    ``row_number() <= k`` is planned with a per-partition group limit before the shuffle, so
    each month sends at most k rows per input partition.
    """
    w = Window.partitionBy("periodo").orderBy(
        F.abs("delta_entrega_hc").desc(), F.col("insumo_codigo").asc()
    )
    return (
        gap.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("periodo", "rank", "insumo_codigo", "delta_entrega_hc", "motivo")
    )


def reason_transitions(gap: DataFrame) -> DataFrame:
    """How often an item moves from one reason to another between consecutive calendar months."""
    w = Window.partitionBy("insumo_codigo").orderBy("_m")
    pairs = (
        gap.select("insumo_codigo", "motivo", month_index().alias("_m"))
        .select(
            "insumo_codigo",
            F.lag("motivo").over(w).alias("from_motivo"),
            F.col("motivo").alias("to_motivo"),
            (F.col("_m") - F.lag("_m").over(w)).alias("_step"),
        )
        .where(F.col("_step") == 1)
    )
    return pairs.groupBy("from_motivo", "to_motivo").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("insumo_codigo").alias("items"),
    )


def overbilling_report(gap: DataFrame, tolerance: float = specs.GAP.tolerance) -> DataFrame:
    """Item-months billed for more than was dispensed, with the excess."""
    excess = exact("qty_facturacion") - exact("qty_entrega")
    return gap.where(excess > F.lit(tolerance)).select(
        "insumo_codigo",
        "periodo",
        "qty_entrega",
        "qty_facturacion",
        excess.cast("double").alias("excess"),
        "motivo",
    )


def gap_rollup_by_family(gap: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quantities by item family and month, with month totals and a grand total.

    The catalog holds one row per item code and does not grow with event volume; Spark
    broadcasts it when its measured size is under the broadcast threshold. ``rollup(periodo,
    familia)`` yields exactly the three levels in one aggregation.
    """
    families = catalog.select(F.col("codigo").alias("insumo_codigo"), "familia")
    tagged = gap.join(families, on="insumo_codigo", how="left").withColumn(
        "familia", F.coalesce("familia", F.lit("sin_catalogo"))
    )
    rolled = tagged.rollup("periodo", "familia").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("item_months"),
        exact_sum("qty_entrega").alias("qty_entrega"),
        exact_sum("qty_hc").alias("qty_hc"),
        exact_sum("qty_facturacion").alias("qty_facturacion"),
    )
    level = (
        F.when(F.col("_gid") == 0, "family_month")
        .when(F.col("_gid") == 1, "month")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "familia",
        "periodo",
        "item_months",
        "qty_entrega",
        "qty_hc",
        "qty_facturacion",
    )


def monthly_reason_pivot(gap: DataFrame) -> DataFrame:
    """One row per month with a count per reason and the month's total, in one aggregation."""
    return gap.groupBy("periodo").agg(
        *[F.count_if(F.col("motivo") == r).alias(r) for r in specs.REASONS],
        F.count(F.lit(1)).alias("items"),
    )


# -- reports over current source rows ------------------------------------------------------------
def ward_consumption(dispensings: DataFrame) -> DataFrame:
    """Monthly dispensed quantity per receiving ward; wards group exactly as stored."""
    return (
        dispensings.withColumn("periodo", month_start("fecha"))
        .groupBy("sector_destino", "periodo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("insumo_codigo").alias("items"),
            exact_sum("cantidad").alias("cantidad"),
        )
    )


def supplier_purchases(purchases: DataFrame) -> DataFrame:
    """Monthly purchase lines, distinct orders, distinct items and quantity per supplier."""
    return (
        purchases.withColumn("periodo", month_start("fecha"))
        .groupBy("proveedor", "periodo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("nro_comprobante").alias("orders"),
            F.count_distinct("insumo_codigo").alias("items"),
            exact_sum("cantidad").alias("cantidad"),
        )
    )


def insurer_billing(billing: DataFrame) -> DataFrame:
    """Monthly billed quantity per insurer, with credit notes kept apart from charges."""
    q = exact("cantidad")
    billed = F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("double")
    credited = F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0)).cast("double")
    return (
        billing.withColumn("periodo", month_start("fecha"))
        .groupBy("obra_social", "periodo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("nro_factura").alias("invoices"),
            billed.alias("billed"),
            credited.alias("credited"),
            F.coalesce(F.sum(q), F.lit(0)).cast("double").alias("net"),
        )
    )


def clinician_charting(charts: DataFrame) -> DataFrame:
    """Monthly entries, quantity and distinct patients per clinician."""
    patient = F.when(~is_blank("nro_historia"), F.col("nro_historia"))
    return (
        charts.withColumn("periodo", month_start("fecha"))
        .groupBy("profesional", "periodo")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            exact_sum("cantidad").alias("cantidad"),
            F.count_distinct(patient).alias("patients"),
        )
    )


def patient_item_usage(spark: SparkSession, charts: DataFrame, pepper: str) -> DataFrame:
    """Charted quantity and first and last date per pseudonymized patient and item.

    Only the peppered hash of the chart number leaves this function; the pepper travels as data,
    so it is not printed in query plans. A blank pepper is refused before any job starts.
    """
    named = charts.where(~is_blank("nro_historia"))
    hashed = pseudonymize(spark, named, "nro_historia", "on", pepper)
    return hashed.groupBy(F.col("nro_historia").alias("paciente_ref"), "insumo_codigo").agg(
        F.count(F.lit(1)).alias("entries"),
        exact_sum("cantidad").alias("cantidad"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )


def late_entries_report(current_by_stage: dict[str, DataFrame], days: int = 7) -> DataFrame:
    """Per stage and month: rows entered or changed more than ``days`` after their business date."""
    frames = []
    for stage, rows in current_by_stage.items():
        frames.append(
            rows.select(
                F.lit(stage).alias("stage"),
                month_start("fecha").alias("periodo"),
                "cantidad",
                "fecha",
                specs.CURSOR,
            )
        )
    events = frames[0]
    for f in frames[1:]:
        events = events.unionByName(f)
    due = (F.unix_date("fecha").cast("long") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    late = F.unix_micros(specs.CURSOR) > due
    delay = F.datediff(utc_date(specs.CURSOR), F.col("fecha"))
    return events.groupBy("stage", "periodo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        exact_sum(F.when(late, F.col("cantidad"))).alias("late_cantidad"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def item_label_conflicts(current_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item key forms written in more than one way, or not in the catalog.

    Rows are first reduced to distinct exact (code, name, unit) labels with their row counts, so
    the Unicode normalization runs once per distinct code rather than once per row.
    """
    labels = current_rows.groupBy("insumo_codigo", "insumo_nombre", "unidad").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = catalog.select(F.col("codigo").alias("insumo_codigo"), F.lit(True).alias("_known"))
    codes = (
        labels.select("insumo_codigo")
        .distinct()
        .join(known, on="insumo_codigo", how="left")
        .select(
            "insumo_codigo",
            code_key("insumo_codigo").alias("code_key"),
            F.coalesce("_known", F.lit(False)).alias("_known"),
        )
    )
    grouped = labels.join(codes, on="insumo_codigo").groupBy("code_key").agg(
        F.count_distinct("insumo_codigo").alias("codes"),
        F.count_distinct("insumo_nombre").alias("names"),
        F.count_distinct("unidad").alias("units"),
        F.bool_or("_known").alias("in_catalog"),
        F.sum("_n").alias("rows"),
    )
    return grouped.where(
        (F.col("codes") > 1) | (F.col("names") > 1) | (F.col("units") > 1) | ~F.col("in_catalog")
    )


def audit_sample(events: DataFrame, rate: float, seed: int, key: str = "evento_id") -> DataFrame:
    """Each event kept independently with probability ``rate``, repeatably for a seed.

    The draw is a hash of the event key and the seed, so it does not depend on partitioning,
    row order or retries, and a lost task recomputes the same sample.
    """
    span = 1 << 53
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(span)).cast("double") / F.lit(
        float(span)
    )
    return events.where(draw < F.lit(rate))
