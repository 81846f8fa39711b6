"""Quality jobs: validation, reconciliation, the gate, key-level detail and table counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.jobs.common import SNAPSHOT_TIME, attached_warehouse, batch_id_for, tables
from supplytrail.operators import logs
from supplytrail.operators import quality as Q
from supplytrail.plans.loads import quarantine_invalid
from supplytrail.sources.tables import TableSet
from supplytrail.sources.warehouse import from_micros, ts_lit

SOURCE_NAMES = [t.name for t in specs.SOURCE_TABLES]


def watermarks(spark: SparkSession, ts: TableSet, names: list[str]) -> dict[str, datetime]:
    """Current watermark per table, collected as microseconds (a handful of rows)."""
    rows = (
        logs.watermark_lookup(spark, ts.ingest_state(), names)
        .select("table_name", F.unix_micros("watermark").alias("w"))
        .collect()
    )
    return {r["table_name"]: from_micros(r["w"]) for r in rows}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


RECONCILE_SOURCE_RAW_SQL = " UNION ALL ".join(
    f"""(WITH w AS (
    SELECT coalesce((SELECT arg_max(watermark, (last_ingested_at, watermark)) FROM ingest_state
        WHERE table_name = '{t.name}'), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS wm
), c AS (
    SELECT (SELECT count(*) FROM {t.name}, w WHERE updated_at <= w.wm) AS source_rows,
        (SELECT count(DISTINCT id) FROM {t.raw_name}) AS raw_distinct_ids
)
SELECT '{t.name}' AS table_name, w.wm AS watermark, source_rows, raw_distinct_ids,
    raw_distinct_ids - source_rows AS difference,
    CASE WHEN raw_distinct_ids < source_rows THEN 'ERROR'
         WHEN raw_distinct_ids > source_rows THEN 'WARN' ELSE 'OK' END AS severity,
    raw_distinct_ids = source_rows AS passed
FROM w, c)"""
    for t in specs.SOURCE_TABLES
)


def reconcile_source_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: source rows up to the watermark against distinct ids in raw, with a verdict."""
    ts = tables(spark, tables_dir)
    wms = watermarks(spark, ts, SOURCE_NAMES)
    return _union(
        [Q.reconcile(t.name, ts.source(t), ts.raw(t), wms[t.name]) for t in specs.SOURCE_TABLES]
    )


QUALITY_GATE_SQL = f"""WITH r AS ({RECONCILE_SOURCE_RAW_SQL})
SELECT count(*) FILTER (WHERE severity = 'ERROR') AS error_tables,
    count(*) FILTER (WHERE severity = 'WARN') AS warn_tables,
    count(*) FILTER (WHERE severity = 'ERROR') = 0 AS proceed
FROM r"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mart rebuild may run, from the four reconciliation results."""
    return Q.quality_gate(reconcile_source_raw(spark, tables_dir))


def key_level_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids behind the reconciliation verdict, in both directions."""
    ts = tables(spark, tables_dir)
    wms = watermarks(spark, ts, SOURCE_NAMES)
    return _union(
        [Q.missing_keys(t.name, ts.source(t), ts.raw(t), wms[t.name]) for t in specs.SOURCE_TABLES]
    )


def stale_update_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source changes at or below the watermark that raw never received."""
    ts = tables(spark, tables_dir)
    wms = watermarks(spark, ts, SOURCE_NAMES)
    return _union(
        [Q.stale_updates(t.name, ts.source(t), ts.raw(t), wms[t.name]) for t in specs.SOURCE_TABLES]
    )


DEFAULT_EXPECTATIONS: list[tuple[str, int | None]] = [
    (name, None) for t in specs.SOURCE_TABLES for name in (t.name, t.raw_name)
]


def expect_counts(
    spark: SparkSession,
    tables_dir: str,
    expectations: list[tuple[str, int | None]] | None = None,
) -> DataFrame:
    """Each table against an exact row count, or against being non-empty."""
    ts = tables(spark, tables_dir)
    wanted = expectations or DEFAULT_EXPECTATIONS
    counts = {name: ts.count_rows(name) for name, _ in wanted}
    return Q.expect_counts(spark, counts, wanted)


def validate_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row that breaks the declared schema or misses a required column.

    The rows are stored in full in the quarantine; the report is read from there.
    """
    ts = tables(spark, tables_dir)
    wh = attached_warehouse(spark, tables_dir, "validation")
    reports = []
    for spec in specs.SOURCE_TABLES:
        batch_id = batch_id_for(spec.name, SNAPSHOT_TIME)
        quarantine_invalid(wh, spec, ts.source(spec), batch_id, SNAPSHOT_TIME)
        reports.append(
            wh.quarantine(spark, spec).select(
                F.col("_table_name").alias("table_name"),
                specs.KEY,
                F.col("_reason").alias("reason"),
                specs.CURSOR,
            )
        )
    return _union(reports)


def source_counts_snapshot(
    spark: SparkSession, tables_dir: str, captured_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Row count of each source table under one capture time, appended to the count log."""
    ts = tables(spark, tables_dir)
    snapshot = Q.source_counts_snapshot(
        {t.name: ts.source(t) for t in specs.SOURCE_TABLES}, captured_at
    )
    wh = attached_warehouse(spark, tables_dir, "source-counts")
    wh.append_source_counts(snapshot)
    return wh.source_row_counts(spark).where(F.col("captured_at") == ts_lit(captured_at))


def _watermark_cte(table: str) -> str:
    return (
        f"coalesce((SELECT arg_max(watermark, (last_ingested_at, watermark)) FROM ingest_state "
        f"WHERE table_name = '{table}'), TIMESTAMPTZ '1970-01-01 00:00:00+00')"
    )


KEY_LEVEL_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS table_name, id, 'missing_in_raw' AS issue, updated_at FROM {t.name}
WHERE updated_at <= {_watermark_cte(t.name)} AND id NOT IN (SELECT id FROM {t.raw_name})
UNION ALL
SELECT '{t.name}', id, 'missing_in_source', max(updated_at) FROM {t.raw_name}
WHERE id NOT IN (SELECT id FROM {t.name}) GROUP BY id"""
    for t in specs.SOURCE_TABLES
)

STALE_UPDATE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS table_name, s.id, s.updated_at AS source_updated_at,
    r.raw_updated_at
FROM {t.name} s JOIN (SELECT id, max(updated_at) AS raw_updated_at FROM {t.raw_name} GROUP BY id) r
    ON s.id = r.id
WHERE s.updated_at <= {_watermark_cte(t.name)} AND s.updated_at > r.raw_updated_at"""
    for t in specs.SOURCE_TABLES
)

VALIDATE_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS table_name, id, reason, updated_at FROM (
    SELECT id, updated_at, unnest([
        CASE WHEN id IS NULL THEN 'null_id' END,
        CASE WHEN insumo_codigo IS NULL THEN 'null_insumo_codigo' END,
        CASE WHEN fecha IS NULL THEN 'null_fecha' END,
        CASE WHEN cantidad IS NULL THEN 'null_cantidad' END,
        CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
        CASE WHEN abs(cantidad) >= 10000000000 THEN 'bad_cantidad' END
    ]) AS reason FROM {t.name}
) WHERE reason IS NOT NULL"""
    for t in specs.SOURCE_TABLES
)

EXPECT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS expected, "
    f"count(*) > 0 AS passed FROM {name}"
    for name, _ in DEFAULT_EXPECTATIONS
)

SOURCE_COUNTS_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT TIMESTAMPTZ '2027-01-01 06:00:00+00' AS captured_at, '{t.name}' AS table_name, "
    f"count(*) AS row_count FROM {t.name}"
    for t in specs.SOURCE_TABLES
)
