"""Load jobs: incremental, full snapshot, hash capture, backfill, restart, export, daily run.

Each job attaches the given raw histories and logs read-only and writes everything it adds (raw
batches, archive, quarantine, log rows, marts) to a fresh run folder, then returns what it wrote,
read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.jobs.common import (
    SNAPSHOT_TIME,
    attached_warehouse,
    batch_id_for,
    empty_warehouse,
    tables,
)
from supplytrail.operators.versions import latest_version
from supplytrail.plans import archive as A
from supplytrail.plans import loads as L
from supplytrail.plans.refresh import RUN_SUMMARY_SCHEMA, RunOptions
from supplytrail.plans.refresh import refresh_warehouse as run_refresh
from supplytrail.sources.tables import empty_frame, read_parquet, source_scan


def _written(spark: SparkSession, result: L.LoadResult, spec: specs.TableSpec) -> DataFrame:
    if result.archive_path is None:
        return empty_frame(spark, spec.raw_schema)
    return read_parquet(spark, result.archive_path, spec.raw_schema)


def incremental_load(
    spark: SparkSession,
    tables_dir: str,
    table: str = "compras",
    at: datetime = SNAPSHOT_TIME,
    batch_id: str | None = None,
) -> DataFrame:
    """Load one table's rows changed since its watermark; returns the rows appended to raw."""
    spec = specs.TABLES_BY_NAME[table]
    wh = attached_warehouse(spark, tables_dir, f"load-{table}")
    bid = batch_id or batch_id_for(table, at)
    result = L.incremental_load(spark, wh, source_scan(spark, tables_dir, spec), spec, at, bid)
    return _written(spark, result, spec)


def full_snapshot_load(
    spark: SparkSession,
    tables_dir: str,
    table: str = "compras",
    at: datetime = SNAPSHOT_TIME,
    batch_id: str | None = None,
) -> DataFrame:
    """Load every valid row of a table as one batch; returns the rows appended to raw."""
    spec = specs.TABLES_BY_NAME[table]
    wh = attached_warehouse(spark, tables_dir, f"snapshot-{table}")
    bid = batch_id or batch_id_for(table, at)
    result = L.full_snapshot_load(spark, wh, source_scan(spark, tables_dir, spec), spec, at, bid)
    return _written(spark, result, spec)


def hash_change_capture(
    spark: SparkSession,
    tables_dir: str,
    table: str = "compras",
    at: datetime = SNAPSHOT_TIME,
    batch_id: str | None = None,
) -> DataFrame:
    """New and changed rows of a table compared with raw's current versions, appended to raw."""
    spec = specs.TABLES_BY_NAME[table]
    wh = attached_warehouse(spark, tables_dir, f"capture-{table}")
    bid = batch_id or batch_id_for(table, at)
    return L.hash_change_capture(spark, wh, source_scan(spark, tables_dir, spec), spec, at, bid)


def history_backfill(
    spark: SparkSession,
    tables_dir: str,
    table: str = "compras",
    first_load: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load a table's whole history into an empty warehouse in monthly windows; returns raw."""
    spec = specs.TABLES_BY_NAME[table]
    wh = empty_warehouse(spark, f"backfill-{table}")
    L.history_backfill(
        spark, wh, source_scan(spark, tables_dir, spec), spec, first_load, batch_id_for
    )
    return wh.raw(spark, spec)


def load_restart_after_stop(
    spark: SparkSession,
    tables_dir: str,
    table: str = "compras",
    at: datetime = SNAPSHOT_TIME,
    batch_id: str | None = None,
) -> DataFrame:
    """Resume loading from the last written log row; returns the current version of every id."""
    spec = specs.TABLES_BY_NAME[table]
    wh = attached_warehouse(spark, tables_dir, f"restart-{table}")
    bid = batch_id or batch_id_for(table, at)
    L.incremental_load(spark, wh, source_scan(spark, tables_dir, spec), spec, at, bid)
    return latest_version(wh.raw(spark, spec)).select(
        specs.KEY, specs.CURSOR, "insumo_codigo", "fecha", "cantidad"
    )


def archive_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four raw histories as the Parquet archive; one row per exported batch."""
    ts = tables(spark, tables_dir)
    wh = empty_warehouse(spark, "archive-export")
    out = None
    for spec in specs.SOURCE_TABLES:
        rows = A.export_archive(spark, wh, ts.raw(spec), spec)
        out = rows if out is None else out.unionByName(rows)
    return out


def refresh_warehouse(
    spark: SparkSession, tables_dir: str, at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """The daily run over the given tables; one summary row per source table."""
    ts = tables(spark, tables_dir)
    wh = attached_warehouse(spark, tables_dir, "daily-run")
    sources = {t.name: ts.source(t) for t in specs.SOURCE_TABLES}
    batch_ids = {t.name: batch_id_for(t.name, at) for t in specs.SOURCE_TABLES}
    summary = run_refresh(spark, wh, sources, at, batch_ids, RunOptions(fail_when_blocked=False))
    # The summary is tiny; store it with the run so the result does not recompute the run.
    path = wh.path("state", "run_summary")
    summary.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(RUN_SUMMARY_SCHEMA).parquet(path).select(
        "table_name",
        "rows_loaded",
        "watermark",
        "source_rows",
        "raw_distinct_ids",
        "severity",
        F.col("marts_published"),
    )


def _valid(where: str = "true") -> str:
    return (
        "id IS NOT NULL AND insumo_codigo IS NOT NULL AND fecha IS NOT NULL "
        f"AND cantidad IS NOT NULL AND updated_at IS NOT NULL AND ({where})"
    )


def _wm(table: str) -> str:
    return (
        f"coalesce((SELECT arg_max(watermark, (last_ingested_at, watermark)) FROM ingest_state "
        f"WHERE table_name = '{table}'), TIMESTAMPTZ '1970-01-01 00:00:00+00')"
    )


def _as_raw(table: str, where: str, batch_id: str) -> str:
    spec = specs.TABLES_BY_NAME[table]
    own = ", ".join(spec.own_columns)
    return (
        f"SELECT id, insumo_codigo, insumo_nombre, fecha, CAST(cantidad AS DOUBLE) AS cantidad, "
        f"unidad, {own}, updated_at, TIMESTAMPTZ '2027-01-01 06:00:00+00' AS _ingested_at, "
        f"'{batch_id}' AS _batch_id FROM {table} WHERE {_valid(where)}"
    )


_COMPRAS_BATCH = batch_id_for("compras", SNAPSHOT_TIME)

INCREMENTAL_LOAD_SQL = _as_raw("compras", f"updated_at > {_wm('compras')}", _COMPRAS_BATCH)
FULL_SNAPSHOT_LOAD_SQL = _as_raw("compras", "true", _COMPRAS_BATCH)

HASH_CHANGE_CAPTURE_SQL = f"""WITH cur AS (
    SELECT * FROM raw_compras QUALIFY row_number() OVER
        (PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1
), src AS ({_as_raw("compras", "true", _COMPRAS_BATCH)})
SELECT src.*, CASE WHEN cur.id IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM src LEFT JOIN cur ON src.id = cur.id
WHERE cur.id IS NULL
   OR src.insumo_codigo IS DISTINCT FROM cur.insumo_codigo
   OR src.insumo_nombre IS DISTINCT FROM cur.insumo_nombre
   OR src.fecha IS DISTINCT FROM cur.fecha
   OR src.cantidad IS DISTINCT FROM cur.cantidad
   OR src.unidad IS DISTINCT FROM cur.unidad
   OR src.proveedor IS DISTINCT FROM cur.proveedor
   OR src.nro_comprobante IS DISTINCT FROM cur.nro_comprobante"""

LOAD_RESTART_AFTER_STOP_SQL = f"""WITH h AS (
    SELECT id, updated_at, insumo_codigo, fecha, cantidad, _ingested_at FROM raw_compras
    UNION ALL
    SELECT id, updated_at, insumo_codigo, fecha, CAST(cantidad AS DOUBLE),
        TIMESTAMPTZ '2027-01-01 06:00:00+00'
    FROM compras WHERE {_valid(f"updated_at > {_wm('compras')}")}
)
SELECT id, updated_at, insumo_codigo, fecha, cantidad FROM h
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1"""

ARCHIVE_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS table_name, _batch_id AS batch_id, min(_ingested_at) AS ingested_at,
    'source/{t.name}/' || strftime(timezone('UTC', min(_ingested_at)), '%Y/%m/%Y-%m-%d') || '_'
        || _batch_id AS path,
    count(*) AS rows
FROM {t.raw_name} GROUP BY _batch_id"""
    for t in specs.SOURCE_TABLES
)


def _refresh_sql() -> str:
    parts = []
    for t in specs.SOURCE_TABLES:
        batch = batch_id_for(t.name, SNAPSHOT_TIME)
        parts.append(
            f"""SELECT '{t.name}' AS table_name, w0,
    (SELECT count(*) FROM {t.name} WHERE {_valid("updated_at > w0")}) AS rows_loaded,
    greatest(w0, coalesce((SELECT max(updated_at) FROM {t.name} WHERE {_valid("updated_at > w0")}),
        w0)) AS watermark,
    (SELECT count(DISTINCT id) FROM (
        SELECT id FROM {t.raw_name} UNION ALL
        SELECT id FROM {t.name} WHERE {_valid("updated_at > w0")})) AS raw_distinct_ids,
    '{batch}' AS batch
FROM (SELECT {_wm(t.name)} AS w0)"""
        )
    union = " UNION ALL ".join(parts)
    counts = " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, updated_at FROM {t.name}" for t in specs.SOURCE_TABLES
    )
    return f"""WITH r AS ({union}), s AS ({counts}),
c AS (
    SELECT r.table_name, r.rows_loaded, r.watermark,
        (SELECT count(*) FROM s WHERE s.table_name = r.table_name AND s.updated_at <= r.watermark)
            AS source_rows,
        r.raw_distinct_ids
    FROM r
), v AS (
    SELECT *, CASE WHEN raw_distinct_ids < source_rows THEN 'ERROR'
        WHEN raw_distinct_ids > source_rows THEN 'WARN' ELSE 'OK' END AS severity
    FROM c
)
SELECT table_name, rows_loaded, watermark, source_rows, raw_distinct_ids, severity,
    (SELECT count(*) FROM v WHERE severity = 'ERROR') = 0 AS marts_published
FROM v"""


REFRESH_WAREHOUSE_SQL = _refresh_sql()
