"""Jobs over the raw history and the load logs: versions, changes, watermarks and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.jobs.common import empty_warehouse, raws, tables
from supplytrail.jobs.marts import _current
from supplytrail.operators import logs
from supplytrail.operators import versions as V
from supplytrail.plans.loads import merge_batches_in_order

SOURCE_NAMES = [t.name for t in specs.SOURCE_TABLES]

LATEST_VERSION_SQL = f"SELECT * FROM {_current('raw_entregas_farmacia')}"


def latest_version(
    spark: SparkSession, tables_dir: str, table: str = "entregas_farmacia"
) -> DataFrame:
    """Current row of every id of one raw history: newest change, then newest load."""
    return V.latest_version(tables(spark, tables_dir).raw(specs.TABLES_BY_NAME[table]))


VERSION_HISTORY_SQL = """WITH v AS (
    SELECT id, updated_at, arg_max(cantidad, _ingested_at) AS cantidad,
        arg_max(fecha, _ingested_at) AS fecha,
        arg_max(insumo_codigo, _ingested_at) AS insumo_codigo,
        min(_ingested_at) AS first_ingested_at, count(DISTINCT _batch_id) AS loads
    FROM raw_compras GROUP BY id, updated_at
)
SELECT id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
    first_ingested_at, loads, cantidad, fecha, insumo_codigo
FROM v"""


def version_history(spark: SparkSession, tables_dir: str, table: str = "compras") -> DataFrame:
    """Validity interval of every distinct version of each row, for as-of questions."""
    return V.version_history(tables(spark, tables_dir).raw(specs.TABLES_BY_NAME[table]))


def change_log(spark: SparkSession, tables_dir: str, table: str = "compras") -> DataFrame:
    """Fields that changed between consecutive versions of each row."""
    spec = specs.TABLES_BY_NAME[table]
    return V.change_log(tables(spark, tables_dir).raw(spec), spec.compared_columns)


def merge_current_state(
    spark: SparkSession, tables_dir: str, table: str = "hc_registros"
) -> DataFrame:
    """Upsert the raw batches in load order into a stored current-state table and return it."""
    spec = specs.TABLES_BY_NAME[table]
    wh = empty_warehouse(spark, "current-state")
    raw = tables(spark, tables_dir).raw(spec)
    return merge_batches_in_order(spark, wh, raw, spec, f"current_{table}")


WATERMARK_LOOKUP_SQL = """WITH t(table_name) AS (
    VALUES ('compras'), ('entregas_farmacia'), ('hc_registros'), ('facturacion')
), s AS (
    SELECT table_name,
        arg_max(watermark, (last_ingested_at, watermark)) AS watermark,
        arg_max(last_batch_id, (last_ingested_at, watermark)) AS last_batch_id,
        max(watermark) AS top
    FROM ingest_state GROUP BY table_name
)
SELECT t.table_name, coalesce(s.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark,
    s.last_batch_id, coalesce(s.watermark < s.top, false) AS rewound
FROM t LEFT JOIN s USING (table_name)"""


def watermark_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current extraction watermark per source table, from the most recently written log row."""
    return logs.watermark_lookup(spark, tables(spark, tables_dir).ingest_state(), SOURCE_NAMES)


def watermark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log per table in write order, with rewinds and hours between loads."""
    return logs.watermark_history(tables(spark, tables_dir).ingest_state())


RECENT_ROW_COUNTS_SQL = """SELECT * FROM source_row_counts
ORDER BY captured_at DESC, table_name ASC LIMIT 10"""


def recent_row_counts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest source count snapshots."""
    return logs.recent_row_counts(tables(spark, tables_dir).source_row_counts(), n)


def source_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each source table's size from one capture to the next."""
    return logs.source_growth(tables(spark, tables_dir).source_row_counts())


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from source change to load, per table and load."""
    return logs.load_latency(raws(spark, tables_dir))


def replayed_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions delivered again by later loads and rows stored twice by one load, per batch."""
    state = tables(spark, tables_dir).ingest_state()
    return logs.replayed_rows_report(raws(spark, tables_dir), state)


def batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load-log row against its raw rows, plus batches stored without a log row."""
    return logs.batch_audit(raws(spark, tables_dir), tables(spark, tables_dir).ingest_state())


_RAW_SHARED = (
    "id, insumo_codigo, insumo_nombre, fecha, cantidad, unidad, updated_at, _ingested_at, _batch_id"
)


def _raw_union(columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, {columns} FROM {t.raw_name}" for t in specs.SOURCE_TABLES
    )


CHANGE_LOG_SQL = """WITH v AS (
    SELECT id, updated_at,
        arg_max(insumo_codigo, _ingested_at) AS insumo_codigo,
        arg_max(insumo_nombre, _ingested_at) AS insumo_nombre,
        arg_max(fecha, _ingested_at) AS fecha,
        arg_max(cantidad, _ingested_at) AS cantidad,
        arg_max(unidad, _ingested_at) AS unidad,
        arg_max(proveedor, _ingested_at) AS proveedor,
        arg_max(nro_comprobante, _ingested_at) AS nro_comprobante
    FROM raw_compras GROUP BY id, updated_at
), t AS (
    SELECT id, updated_at,
        row_number() OVER w AS n,
        insumo_codigo, lag(insumo_codigo) OVER w AS p_insumo_codigo,
        insumo_nombre, lag(insumo_nombre) OVER w AS p_insumo_nombre,
        strftime(fecha, '%Y-%m-%d') AS fecha, strftime(lag(fecha) OVER w, '%Y-%m-%d') AS p_fecha,
        CAST(CAST(cantidad AS DECIMAL(20,2)) AS VARCHAR) AS cantidad,
        CAST(CAST(lag(cantidad) OVER w AS DECIMAL(20,2)) AS VARCHAR) AS p_cantidad,
        cantidad AS q, lag(cantidad) OVER w AS p_q,
        unidad, lag(unidad) OVER w AS p_unidad,
        proveedor, lag(proveedor) OVER w AS p_proveedor,
        nro_comprobante, lag(nro_comprobante) OVER w AS p_nro_comprobante
    FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
)
SELECT id, updated_at, column_name, old_value, new_value FROM (
    SELECT id, updated_at, 'insumo_codigo' AS column_name, p_insumo_codigo AS old_value,
        insumo_codigo AS new_value, insumo_codigo IS DISTINCT FROM p_insumo_codigo AS d
        FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'insumo_nombre', p_insumo_nombre, insumo_nombre,
        insumo_nombre IS DISTINCT FROM p_insumo_nombre FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'fecha', p_fecha, fecha, fecha IS DISTINCT FROM p_fecha
        FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'cantidad', p_cantidad, cantidad, q IS DISTINCT FROM p_q
        FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'unidad', p_unidad, unidad, unidad IS DISTINCT FROM p_unidad
        FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'proveedor', p_proveedor, proveedor,
        proveedor IS DISTINCT FROM p_proveedor FROM t WHERE n > 1
    UNION ALL SELECT id, updated_at, 'nro_comprobante', p_nro_comprobante, nro_comprobante,
        nro_comprobante IS DISTINCT FROM p_nro_comprobante FROM t WHERE n > 1
) WHERE d"""

MERGE_CURRENT_STATE_SQL = f"SELECT * FROM {_current('raw_hc_registros')}"

WATERMARK_HISTORY_SQL = """WITH s AS (SELECT DISTINCT * FROM ingest_state)
SELECT table_name, last_ingested_at, last_batch_id, watermark,
    lag(watermark) OVER w AS prev_watermark,
    watermark < lag(watermark) OVER w AS rewind,
    (epoch_us(last_ingested_at) - epoch_us(lag(last_ingested_at) OVER w)) / 3600000000.0
        AS hours_since_prev
FROM s WINDOW w AS (PARTITION BY table_name ORDER BY last_ingested_at, watermark, last_batch_id)"""

SOURCE_GROWTH_SQL = """WITH r AS (
    SELECT DISTINCT table_name, captured_at, row_count FROM source_row_counts
), c AS (
    SELECT table_name, captured_at, max(row_count) AS cnt FROM r GROUP BY table_name, captured_at
),
p AS (
    SELECT table_name, captured_at,
        lag(cnt) OVER (PARTITION BY table_name ORDER BY captured_at) AS prev_count
    FROM c
)
SELECT r.table_name, r.captured_at, r.row_count, p.prev_count,
    r.row_count - p.prev_count AS change, r.row_count - p.prev_count < 0 AS shrank
FROM r JOIN p USING (table_name, captured_at)"""

LOAD_LATENCY_SQL = f"""WITH r AS (
    SELECT DISTINCT * FROM ({_raw_union(_RAW_SHARED)})
), h AS (
    SELECT table_name, _batch_id AS batch_id,
        (epoch_us(_ingested_at) - epoch_us(updated_at)) / 3600000000.0 AS hours
    FROM r
)
SELECT table_name, batch_id, count(*) AS rows, min(hours) AS min_hours, max(hours) AS max_hours,
    avg(hours) AS avg_hours, count(*) FILTER (WHERE hours > 48) AS late_rows
FROM h GROUP BY table_name, batch_id"""

REPLAYED_ROWS_REPORT_SQL = f"""WITH r AS ({_raw_union("id, updated_at, _ingested_at, _batch_id")}),
f AS (SELECT table_name, id, updated_at, min(_ingested_at) AS first_load FROM r GROUP BY ALL),
b AS (
    SELECT r.table_name, r._batch_id AS batch_id, count(*) AS rows,
        count(*) FILTER (WHERE r._ingested_at > f.first_load) AS replayed_versions,
        count(*) - count(DISTINCT (r.id, r.updated_at)) AS exact_copies
    FROM r JOIN f USING (table_name, id, updated_at) GROUP BY r.table_name, r._batch_id
)
SELECT b.*, EXISTS (
    SELECT 1 FROM ingest_state s WHERE s.table_name = b.table_name AND s.last_batch_id = b.batch_id
) AS logged
FROM b"""

BATCH_AUDIT_SQL = f"""WITH r AS (
    SELECT table_name, _batch_id AS batch_id, count(*) AS raw_rows,
        max(updated_at) AS max_updated_at
    FROM ({_raw_union("updated_at, _batch_id")}) GROUP BY ALL
), l AS (
    SELECT table_name, last_batch_id AS batch_id, sum(rows_inserted) AS logged_rows,
        max(watermark) AS watermark
    FROM ingest_state GROUP BY ALL
)
SELECT coalesce(l.table_name, r.table_name) AS table_name,
    coalesce(l.batch_id, r.batch_id) AS batch_id,
    CAST(l.logged_rows AS BIGINT) AS logged_rows, coalesce(r.raw_rows, 0) AS raw_rows,
    r.max_updated_at, l.watermark,
    CASE WHEN l.batch_id IS NULL THEN 'unlogged'
         WHEN coalesce(r.raw_rows, 0) = 0 THEN 'empty'
         WHEN l.logged_rows <> r.raw_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN r ON l.table_name = r.table_name AND l.batch_id = r.batch_id"""
