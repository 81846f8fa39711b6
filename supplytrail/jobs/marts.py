"""Jobs that build, publish and compare the three marts.

The SQL constants state, in DuckDB's dialect over the same tables, what each job returns. Tests
run them next to the Spark jobs and compare the results row for row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.jobs.common import (
    PREVIOUS_RUN_MOMENT,
    REPORT_MOMENT,
    SNAPSHOT_TIME,
    empty_warehouse,
    raws,
)
from supplytrail.operators.compare import diff_versions
from supplytrail.plans import marts as plan
from supplytrail.plans.publish import publish_mart as publish
from supplytrail.sources.warehouse import Warehouse

# The pepper in the SQL statements that check pseudonymized jobs; jobs have none of their own.
STATEMENT_PEPPER = "pepper"


def _current(raw: str, extra_filter: str = "") -> str:
    where = f"WHERE {extra_filter}" if extra_filter else ""
    return (
        f"(SELECT * FROM {raw} {where} QUALIFY row_number() OVER "
        f"(PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1)"
    )


def _gap_sql(extra_filter: str = "", built_at: bool = True) -> str:
    parts = []
    for stage in specs.STAGES:
        parts.append(
            f"SELECT insumo_codigo, CAST(date_trunc('month', fecha) AS DATE) AS periodo, "
            f"insumo_nombre, '{stage.stage}' AS stage, CAST(cantidad AS DECIMAL(30,10)) AS q "
            f"FROM {_current(stage.table.raw_name, extra_filter)}"
        )
    union = "\n    UNION ALL ".join(parts)
    built = ", TIMESTAMPTZ '2027-01-01 06:00:00+00' AS _built_at" if built_at else ""
    return f"""
WITH ev AS (
    {union}
), t AS (
    SELECT insumo_codigo, periodo, min(insumo_nombre) AS insumo_nombre,
        coalesce(sum(q) FILTER (WHERE stage = 'compra'), 0) AS qc,
        coalesce(sum(q) FILTER (WHERE stage = 'entrega_farmacia'), 0) AS qe,
        coalesce(sum(q) FILTER (WHERE stage = 'hc'), 0) AS qh,
        coalesce(sum(q) FILTER (WHERE stage = 'facturacion'), 0) AS qf
    FROM ev GROUP BY insumo_codigo, periodo
)
SELECT insumo_codigo, insumo_nombre, periodo,
    CAST(qc AS DOUBLE) AS qty_compra, CAST(qe AS DOUBLE) AS qty_entrega,
    CAST(qh AS DOUBLE) AS qty_hc, CAST(qf AS DOUBLE) AS qty_facturacion,
    CAST(qc - qe AS DOUBLE) AS delta_compra_entrega,
    CAST(qe - qh AS DOUBLE) AS delta_entrega_hc,
    CAST(qe - qf AS DOUBLE) AS delta_entrega_facturacion,
    CASE WHEN qe = 0 THEN 'sin_entrega'
         WHEN qh = 0 AND qf = 0 THEN 'no_registrado_hc_ni_facturacion'
         WHEN qh = 0 THEN 'no_registrado_hc'
         WHEN qf = 0 THEN 'no_registrado_facturacion'
         WHEN abs(qh - qe) > 0.001 OR abs(qf - qe) > 0.001 THEN 'discrepancia'
         ELSE 'completo' END AS motivo{built}
FROM t
"""


def _events_sql(extra_filter: str = "", patient: str = "nro_historia") -> str:
    parts = []
    for stage in specs.STAGES:
        ref = patient if stage.patient_column else "''"
        parts.append(
            f"SELECT '{stage.key_prefix}' || CAST(id AS VARCHAR) AS evento_id, "
            f"insumo_codigo || '-' || strftime(fecha, '%Y-%m') AS trazabilidad_id, "
            f"'{stage.stage}' AS stage, insumo_codigo, insumo_nombre, fecha, "
            f"CAST(cantidad AS DOUBLE) AS cantidad, unidad, {stage.document_column} AS documento, "
            f"'{stage.table.name}' AS origen_tabla, CAST(id AS BIGINT) AS origen_id, "
            f"{ref} AS paciente_ref, TIMESTAMPTZ '2027-01-01 06:00:00+00' AS _built_at "
            f"FROM {_current(stage.table.raw_name, extra_filter)}"
        )
    return "\nUNION ALL ".join(parts)


TRACEABILITY_GAP_SQL = _gap_sql()
GAP_ROWS_SQL = _gap_sql(built_at=False)
EVENT_CHAIN_SQL = _events_sql()
PSEUDONYMIZED_EVENT_CHAIN_SQL = _events_sql(
    patient=f"sha256(nro_historia || '{STATEMENT_PEPPER}')"
)
GAP_AS_OF_SQL = _gap_sql("_ingested_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'", built_at=False)
COVERAGE_INDICATORS_SQL = f"""
WITH gap AS ({TRACEABILITY_GAP_SQL}),
m AS (
    SELECT periodo,
        CAST(sum(CAST(qty_hc AS DECIMAL(30,10))) AS DOUBLE) AS hc,
        CAST(sum(CAST(qty_facturacion AS DECIMAL(30,10))) AS DOUBLE) AS fac,
        CAST(sum(CAST(qty_entrega AS DECIMAL(30,10))) AS DOUBLE) AS ent
    FROM gap GROUP BY periodo
), l AS (
    SELECT 'cobertura_hc' AS indicador, periodo, hc AS numerador, ent AS denominador,
        '{specs.INDICATORS[0].definition}' AS definicion FROM m
    UNION ALL
    SELECT 'cobertura_facturacion', periodo, fac, ent, '{specs.INDICATORS[1].definition}' FROM m
)
SELECT indicador, periodo, numerador, denominador,
    CASE WHEN denominador = 0 THEN 0.0 ELSE numerador / denominador END AS valor,
    definicion, TIMESTAMPTZ '2027-01-01 06:00:00+00' AS _built_at
FROM l
"""


def _publish_and_read(
    spark: SparkSession, warehouse: Warehouse, name: str, built: DataFrame, schema
) -> DataFrame:
    publish(spark, warehouse, name, built)
    return warehouse.read_mart(spark, name, schema)


def build_event_chain(
    spark: SparkSession, tables_dir: str, built_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build and publish ``insumo_evento`` from the raw histories; returns the published rows."""
    built = plan.build_event_chain(spark, raws(spark, tables_dir), built_at)
    wh = empty_warehouse(spark, "event-chain")
    return _publish_and_read(spark, wh, specs.MART_EVENTS, built, specs.EVENT_SCHEMA)


def pseudonymize_event_chain(
    spark: SparkSession,
    tables_dir: str,
    pepper: str,
    privacy: str = "on",
    built_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """The event mart with chart numbers replaced by a peppered SHA-256, published atomically."""
    built = plan.build_event_chain(
        spark, raws(spark, tables_dir), built_at, privacy=privacy, pepper=pepper
    )
    wh = empty_warehouse(spark, "event-chain-private")
    return _publish_and_read(spark, wh, specs.MART_EVENTS, built, specs.EVENT_SCHEMA)


def build_traceability_gap(
    spark: SparkSession, tables_dir: str, built_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build and publish ``trazabilidad_gap``; returns the published rows."""
    built = plan.build_traceability_gap(raws(spark, tables_dir), built_at)
    wh = empty_warehouse(spark, "gap")
    return _publish_and_read(spark, wh, specs.MART_GAP, built, specs.GAP_SCHEMA)


def build_coverage_indicators(
    spark: SparkSession, tables_dir: str, built_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the gap mart, then the monthly indicators from one scan of it; both are published."""
    wh = empty_warehouse(spark, "indicators")
    gap = _publish_and_read(
        spark,
        wh,
        specs.MART_GAP,
        plan.build_traceability_gap(raws(spark, tables_dir), built_at),
        specs.GAP_SCHEMA,
    )
    built = plan.build_coverage_indicators(gap, built_at)
    return _publish_and_read(spark, wh, specs.MART_INDICATORS, built, specs.INDICATOR_SCHEMA)


def gap_as_of(spark: SparkSession, tables_dir: str, moment: datetime = REPORT_MOMENT) -> DataFrame:
    """The gap mart as the warehouse saw it at ``moment``: only rows loaded by then count."""
    return plan.gap_rows(plan.as_of(raws(spark, tables_dir), moment))


def publish_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gap mart and publish it as a new version; returns the mart name and row count."""
    wh = empty_warehouse(spark, "publish")
    built = plan.build_traceability_gap(raws(spark, tables_dir), SNAPSHOT_TIME)
    return publish(spark, wh, specs.MART_GAP, built)


def mart_version_diff(
    spark: SparkSession, tables_dir: str, previous: datetime = PREVIOUS_RUN_MOMENT
) -> DataFrame:
    """Events added, removed or changed between the event mart of an earlier run and today's."""
    history = raws(spark, tables_dir)
    old = plan.build_event_chain(spark, plan.as_of(history, previous), SNAPSHOT_TIME)
    new = plan.build_event_chain(spark, history, SNAPSHOT_TIME)
    return diff_versions(old, new, "evento_id", list(specs.EVENT_COLUMNS[1:]))


def _version_diff_sql() -> str:
    old = _events_sql("_ingested_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'")
    new = _events_sql()
    cols = list(specs.EVENT_COLUMNS[1:])
    differs = ", ".join(
        f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols
    )
    return f"""WITH o AS ({old}), n AS ({new}), j AS (
    SELECT coalesce(o.evento_id, n.evento_id) AS evento_id,
        o.evento_id IS NULL AS added, n.evento_id IS NULL AS removed,
        concat_ws(',', {differs}) AS cols
    FROM o FULL OUTER JOIN n ON o.evento_id = n.evento_id
)
SELECT evento_id,
    CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN added OR removed THEN NULL ELSE cols END AS columns_changed
FROM j WHERE added OR removed OR cols <> ''"""


MART_VERSION_DIFF_SQL = _version_diff_sql()
