"""The traceability transforms: stage conforming, the event chain, the gap mart and indicators.

The four stages are lined up per item and month with one union and one grouped aggregation of
conditional sums. That acts as a full outer join of the four stages on (item, month) but needs a
single shuffle, and partial aggregation before it absorbs a hot item.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import (
    EXACT,
    event_key,
    exact,
    month_start,
    peppered_hash,
    safe_ratio,
    trace_key,
)
from supplytrail.sources.warehouse import ts_lit
from supplytrail.specs import GapSpec, IndicatorSpec, StageSpec

PRIVACY_ON = ("1", "true", "yes", "on")


def privacy_enabled(switch: str | None) -> bool:
    """The pseudonymization switch: on for 1, true, yes or on, after trimming and lower-casing."""
    return switch is not None and switch.strip().lower() in PRIVACY_ON


def checked_pepper(pepper: str | None) -> str:
    """The trimmed pepper; a blank one is refused before any job starts."""
    value = (pepper or "").strip()
    if not value:
        raise ValueError("pseudonymization is on but the pepper is blank")
    return value


def conform_stage(
    current: DataFrame, stage: StageSpec, patient: Column | None = None
) -> DataFrame:
    """Map the current rows of one source table to the shared event shape.

    ``patient`` replaces the patient reference of the stage that carries one (the hashed form when
    pseudonymization is on); stages without a patient column get ``''``.
    """
    if stage.patient_column is None:
        patient_ref = F.lit("")
    else:
        patient_ref = patient if patient is not None else F.col(stage.patient_column)
    return current.select(
        event_key(stage.key_prefix, specs.KEY).alias("evento_id"),
        trace_key("insumo_codigo", "fecha").alias("trazabilidad_id"),
        F.lit(stage.stage).alias("stage"),
        "insumo_codigo",
        "insumo_nombre",
        "fecha",
        F.col("cantidad").cast("double").alias("cantidad"),
        "unidad",
        F.col(stage.document_column).alias("documento"),
        F.lit(stage.table.name).alias("origen_tabla"),
        F.col(specs.KEY).cast("bigint").alias("origen_id"),
        patient_ref.cast("string").alias("paciente_ref"),
    )


def union_stages(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of conformed stages, by column name."""
    return reduce(DataFrame.unionByName, frames)


def with_pepper(spark: SparkSession, df: DataFrame, pepper: str) -> DataFrame:
    """Attach the pepper as data from a one-row frame, so it never appears as a plan literal.

    The one-row side is broadcast; it adds one column to each row and nothing more.
    """
    pepper_row = spark.createDataFrame([(pepper,)], "_pepper string")
    return df.join(F.broadcast(pepper_row), how="inner", on=F.lit(True))


def pseudonymize(
    spark: SparkSession, df: DataFrame, column: str, enabled: str | None, pepper: str | None
) -> DataFrame:
    """Replace ``column`` by its peppered SHA-256 when the switch is on; copy it otherwise.

    With the switch on, a blank pepper is refused before any job starts. Null stays null and
    empty or blank values are hashed as they are.
    """
    if not privacy_enabled(enabled):
        return df
    peppered = with_pepper(spark, df, checked_pepper(pepper))
    return peppered.withColumn(column, peppered_hash(column, "_pepper")).drop("_pepper")


def event_chain(
    spark: SparkSession,
    current_by_stage: dict[str, DataFrame],
    built_at: datetime,
    stages: tuple[StageSpec, ...] = specs.STAGES,
    privacy: str | None = None,
    pepper: str | None = None,
) -> DataFrame:
    """The event mart: every current row of every stage in one shape, with trace keys.

    With privacy on, the patient chart number of the charting stage becomes the lower-case hex
    SHA-256 of the number followed by the pepper; null stays null and other stages keep ''.
    """
    if privacy_enabled(privacy):
        checked_pepper(pepper)
    frames = []
    for stage in stages:
        rows = current_by_stage[stage.stage]
        if stage.patient_column is not None:
            rows = pseudonymize(spark, rows, stage.patient_column, privacy, pepper)
        frames.append(conform_stage(rows, stage))
    return union_stages(frames).withColumn("_built_at", ts_lit(built_at))


def stage_quantities(current_by_stage: dict[str, DataFrame]) -> DataFrame:
    """Narrow per-stage rows for the gap mart: item, month, name, stage and exact quantity."""
    frames = [
        rows.select(
            "insumo_codigo",
            month_start("fecha").alias("periodo"),
            "insumo_nombre",
            F.lit(stage).alias("stage"),
            exact("cantidad").alias("_qty"),
        )
        for stage, rows in current_by_stage.items()
    ]
    return union_stages(frames)


def stage_totals(events: DataFrame, gap: GapSpec = specs.GAP) -> DataFrame:
    """Per item and month: an exact conditional sum per stage (0 when absent), smallest name.

    Input rows carry ``insumo_codigo, periodo, insumo_nombre, stage, _qty``. Codes group exactly as
    stored and names compare by code point, so the result repeats run after run.
    """
    zero = F.lit(0).cast(EXACT)
    sums = [
        F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("_qty"))), zero).alias(out)
        for stage, out in gap.quantity_columns.items()
    ]
    return events.groupBy("insumo_codigo", "periodo").agg(
        F.min("insumo_nombre").alias("insumo_nombre"), *sums
    )


def stage_deltas(totals: DataFrame, gap: GapSpec = specs.GAP) -> DataFrame:
    """Signed differences between stages: purchased - dispensed, dispensed - charted and
    dispensed - billed, computed on the exact sums."""
    q = gap.quantity_columns
    bought, given = F.col(q[gap.purchased]), F.col(q[gap.dispensed])
    charted, billed = F.col(q[gap.charted]), F.col(q[gap.billed])
    return totals.withColumns(
        {
            "delta_compra_entrega": bought - given,
            "delta_entrega_hc": given - charted,
            "delta_entrega_facturacion": given - billed,
        }
    )


def gap_reason(gap: GapSpec = specs.GAP) -> Column:
    """The reason a trail breaks; the first rule that holds wins. Purchases play no part."""
    q = gap.quantity_columns
    given = F.col(q[gap.dispensed])
    charted, billed = F.col(q[gap.charted]), F.col(q[gap.billed])
    tol = F.lit(gap.tolerance)
    return (
        F.when(given == 0, "sin_entrega")
        .when((charted == 0) & (billed == 0), "no_registrado_hc_ni_facturacion")
        .when(charted == 0, "no_registrado_hc")
        .when(billed == 0, "no_registrado_facturacion")
        .when((F.abs(charted - given) > tol) | (F.abs(billed - given) > tol), "discrepancia")
        .otherwise("completo")
    )


def classify_gap(totals: DataFrame, gap: GapSpec = specs.GAP) -> DataFrame:
    """Stage differences and reason per item and month, as doubles in the mart's column order."""
    quantities = list(gap.quantity_columns.values())
    deltas = ["delta_compra_entrega", "delta_entrega_hc", "delta_entrega_facturacion"]
    return stage_deltas(totals, gap).select(
        "insumo_codigo",
        "insumo_nombre",
        "periodo",
        *[F.col(c).cast("double").alias(c) for c in quantities + deltas],
        gap_reason(gap).alias("motivo"),
    )


def traceability_gap(
    current_by_stage: dict[str, DataFrame], gap: GapSpec = specs.GAP
) -> DataFrame:
    """The gap mart without build time: quantities, differences and reason per item and month."""
    return classify_gap(stage_totals(stage_quantities(current_by_stage), gap), gap)


def gap_from_events(events: DataFrame, gap: GapSpec = specs.GAP) -> DataFrame:
    """The gap mart without build time, from the rows of the event mart."""
    quantities = events.select(
        "insumo_codigo",
        month_start("fecha").alias("periodo"),
        "insumo_nombre",
        "stage",
        exact("cantidad").alias("_qty"),
    )
    return classify_gap(stage_totals(quantities, gap), gap)


def period_totals(gap_rows: DataFrame, measures: list[str]) -> DataFrame:
    """Per month, the exact sum of each measure over all items (units are mixed)."""
    return gap_rows.groupBy("periodo").agg(
        *[F.sum(exact(m)).cast("double").alias(m) for m in measures]
    )


def stack_indicators(
    totals: DataFrame, indicators: tuple[IndicatorSpec, ...] = specs.INDICATORS
) -> DataFrame:
    """Indicators in long form from one row of totals per month, unpivoted with ``inline``.

    Ratios are of sums, not capped, and 0 when the denominator is 0.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(i.name).alias("indicador"),
                F.col(i.numerator).alias("numerador"),
                F.col(i.denominator).alias("denominador"),
                F.lit(i.definition).alias("definicion"),
            )
            for i in indicators
        ]
    )
    return totals.select("periodo", F.inline(rows)).select(
        "indicador",
        "periodo",
        "numerador",
        "denominador",
        safe_ratio("numerador", "denominador").alias("valor"),
        "definicion",
    )


def coverage_indicators(
    gap_rows: DataFrame, indicators: tuple[IndicatorSpec, ...] = specs.INDICATORS
) -> DataFrame:
    """Monthly ratio indicators with numerator, denominator and definition.

    The gap mart is scanned once: every measure is summed in one grouped aggregation and the
    indicators are then unpivoted.
    """
    measures = sorted({m for i in indicators for m in (i.numerator, i.denominator)})
    return stack_indicators(period_totals(gap_rows, measures), indicators)
