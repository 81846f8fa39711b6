"""Jobs that repair a warehouse and bring it back from its archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.jobs.common import SNAPSHOT_TIME, attached_warehouse, batch_id_for, tables
from supplytrail.plans import recovery
from supplytrail.plans.refresh import rebuild_marts
from supplytrail.sources.warehouse import Warehouse


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every source change that the daily cursor missed, then rebuild and publish the marts."""
    found = tables(spark, tables_dir)
    warehouse = attached_warehouse(spark, tables_dir, "repair")
    sources = {t.name: found.source(t) for t in specs.SOURCE_TABLES}
    loaded = recovery.repair(spark, warehouse, sources, SNAPSHOT_TIME, batch_id_for)
    rebuild_marts(spark, warehouse, SNAPSHOT_TIME)
    return recovery.with_published_totals(spark, warehouse, loaded)


def restore_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Restore raw history, load log and marts of a warehouse that has only its archive left."""
    restored = [recovery.restore_table(spark, warehouse, spec) for spec in specs.SOURCE_TABLES]
    rebuild_marts(spark, warehouse, SNAPSHOT_TIME)
    return recovery.with_published_totals(spark, warehouse, reduce(DataFrame.unionByName, restored))


def _valid(table: str) -> str:
    return f"SELECT * FROM {table} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in specs.REQUIRED_COLUMNS)


def _repaired_sql(t: specs.TableSpec) -> str:
    columns = "id, CAST(cantidad AS DECIMAL(30,10)) AS q, updated_at"
    return f"""SELECT * FROM (
    WITH stored AS (SELECT id, max(updated_at) AS newest FROM {t.raw_name} GROUP BY id),
    missed AS (SELECT s.*, newest IS NULL AS is_new FROM ({_valid(t.name)}) s LEFT JOIN stored USING (id)
        WHERE newest IS NULL OR updated_at > newest),
    now AS (SELECT * FROM (
            SELECT {columns}, _ingested_at AS loaded FROM {t.raw_name}
            UNION ALL SELECT {columns}, TIMESTAMPTZ '2027-01-01 06:00:00+00' FROM missed)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded DESC) = 1)
    SELECT '{t.name}' AS table_name,
        (SELECT count(*) FROM missed WHERE is_new) AS loaded_new,
        (SELECT count(*) FROM missed WHERE NOT is_new) AS loaded_updates,
        (SELECT count(*) FROM {t.name}) - (SELECT count(*) FROM ({_valid(t.name)})) AS unloadable,
        (SELECT count(*) FROM now) AS events, (SELECT CAST(sum(q) AS DOUBLE) FROM now) AS cantidad)"""


def _restored_sql(t: specs.TableSpec) -> str:
    return f"""SELECT '{t.name}' AS table_name, count(DISTINCT _batch_id) AS batches, count(*) AS raw_rows,
    max(updated_at) AS watermark, count(DISTINCT id) AS events,
    (SELECT CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) FROM (SELECT * FROM {t.raw_name}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1)) AS cantidad
FROM {t.raw_name}"""


REPAIR_WAREHOUSE_SQL = " UNION ALL ".join(_repaired_sql(t) for t in specs.SOURCE_TABLES)
RESTORE_WAREHOUSE_SQL = " UNION ALL ".join(_restored_sql(t) for t in specs.SOURCE_TABLES)
