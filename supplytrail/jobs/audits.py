"""Audit jobs over the source tables, their raw histories and the rows that loads refused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.jobs.common import empty_warehouse, raws, tables
from supplytrail.operators import audits, timeline
from supplytrail.operators.versions import latest_version


def backfill_signoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded history against the source tables as a trusted report, month by month.

    Every differing id is stored with the values of both sides, to be looked up before signing.
    """
    found = tables(spark, tables_dir)
    warehouse = empty_warehouse(spark, "signoff")
    parts = []
    for spec in specs.SOURCE_TABLES:
        report, loaded = found.source(spec), latest_version(found.raw(spec))
        path = warehouse.path("reports", "differing_ids", spec.name)
        differing = audits.differing_ids(report, loaded)
        differing.write.parquet(path)
        stored = spark.read.schema(differing.schema).parquet(path)
        parts.append(audits.signoff(spec.name, report, loaded, stored))
    return reduce(DataFrame.unionByName, parts)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per table, load and reason, with those refused before and corrected since."""
    found = tables(spark, tables_dir)
    parts = []
    for spec in specs.SOURCE_TABLES:
        fields = [
            T.StructField(f.name, T.DecimalType(18, 2)) if f.name == "cantidad" else f for f in spec.raw_schema.fields
        ]
        rejected = found.read(f"rejected_{spec.name}", T.StructType(fields))
        parts.append(audits.quarantine_report(spec.name, rejected, found.raw(spec)))
    return reduce(DataFrame.unionByName, parts)


def source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every source column can be used for when deciding how to load its table."""
    found = tables(spark, tables_dir)
    return reduce(
        DataFrame.unionByName,
        [audits.source_inventory(spec, found.source(spec), found.raw(spec)) for spec in specs.SOURCE_TABLES],
    )


def indicator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage indicators of every month after each day's loads, to see when they settle."""
    return timeline.indicator_history(raws(spark, tables_dir))


def _signoff_sql(t: specs.TableSpec) -> str:
    month = "CAST(date_trunc('month', fecha) AS DATE)"
    values = "insumo_codigo AS i, fecha, CAST(cantidad AS DECIMAL(20,2)) AS c"
    return f"""SELECT '{t.name}' AS table_name, periodo,
    count(*) FILTER (WHERE side = 's') AS report_rows, count(*) FILTER (WHERE side = 'r') AS raw_rows,
    coalesce(CAST(sum(q) FILTER (WHERE side = 's') AS DOUBLE), 0) AS report_cantidad,
    coalesce(CAST(sum(q) FILTER (WHERE side = 'r') AS DOUBLE), 0) AS raw_cantidad,
    count(DISTINCT id) FILTER (WHERE side = 'd') AS differing_ids,
    count(DISTINCT id) FILTER (WHERE side = 'd') = 0 AS agreed
FROM (
    WITH r AS (SELECT * FROM {t.raw_name} QUALIFY row_number() OVER
            (PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1),
    d AS (SELECT coalesce(a.id, b.id) AS id, a.id AS a_id, b.id AS b_id, a.fecha AS a_fecha, b.fecha AS b_fecha
        FROM (SELECT id, {values} FROM {t.name}) a FULL JOIN (SELECT id, {values} FROM r) b ON a.id = b.id
        WHERE a.id IS NULL OR b.id IS NULL OR a.i IS DISTINCT FROM b.i OR a.fecha IS DISTINCT FROM b.fecha
            OR a.c IS DISTINCT FROM b.c)
    SELECT 's' AS side, id, {month} AS periodo, CAST(cantidad AS DECIMAL(30,10)) AS q FROM {t.name}
    UNION ALL SELECT 'r', id, {month}, CAST(cantidad AS DECIMAL(30,10)) FROM r
    UNION ALL SELECT 'd', id, CAST(date_trunc('month', a_fecha) AS DATE), 0 FROM d WHERE a_id IS NOT NULL
    UNION ALL SELECT 'd', id, CAST(date_trunc('month', b_fecha) AS DATE), 0 FROM d WHERE b_id IS NOT NULL
) GROUP BY periodo"""


def _quarantine_sql(t: specs.TableSpec) -> str:
    faults = [f"SELECT *, 'null_{c}' AS reason FROM x WHERE {c} IS NULL" for c in specs.REQUIRED_COLUMNS]
    faults.append("SELECT *, 'bad_cantidad' FROM x WHERE abs(cantidad) >= 10000000000")
    return f"""SELECT * FROM (
    WITH x AS (SELECT DISTINCT * FROM rejected_{t.name}), y AS ({" UNION ALL ".join(faults)})
    SELECT '{t.name}' AS table_name, _batch_id AS batch_id, reason, min(_ingested_at) AS ingested_at,
        count(*) AS rows,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM x WHERE x.id = y.id AND x.updated_at = y.updated_at
            AND x._ingested_at < y._ingested_at)) AS repeated,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {t.raw_name} r WHERE r.id = y.id
            AND r.updated_at > y.updated_at)) AS corrected
    FROM y GROUP BY _batch_id, reason)"""


def _inventory_sql(t: specs.TableSpec, column: str) -> str:
    others = ", ".join(t.columns)
    return f"""SELECT '{t.name}' AS table_name, '{column}' AS column_name,
    (SELECT count(*) FROM {t.name}) AS row_count,
    (SELECT count(*) - count({column}) FROM {t.name}) AS nulls,
    (SELECT count(DISTINCT {column}) FROM {t.name}) AS distinct_values,
    (SELECT count(*) = count(DISTINCT {column}) FROM {t.name}) AS is_key,
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT id, {column} AS v FROM {t.raw_name})
        GROUP BY id HAVING count(*) > 1)) AS overwritten_ids,
    (SELECT count(*) FROM (SELECT v0, v FROM (SELECT DISTINCT id AS v0, {column} AS v, row({others}) AS w
        FROM {t.raw_name}) GROUP BY v0, v HAVING count(*) > 1)) = 0 AS tracks_changes,
    (SELECT count(DISTINCT id) FROM {t.raw_name} WHERE id NOT IN (SELECT id FROM {t.name})) AS deleted_ids"""


def _history_sql() -> str:
    days = " UNION ".join(
        f"SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS as_of FROM {t.raw_name}" for t in specs.SOURCE_TABLES
    )
    current = " UNION ALL ".join(
        f"""SELECT * FROM (SELECT as_of, '{s.stage}' AS stage, CAST(date_trunc('month', fecha) AS DATE) AS periodo,
            CAST(cantidad AS DECIMAL(30,10)) AS q
        FROM d JOIN {s.table.raw_name} ON CAST(timezone('UTC', _ingested_at) AS DATE) <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updated_at DESC, _ingested_at DESC) = 1)"""
        for s in specs.STAGES
    )
    rows = " UNION ALL ".join(
        f"""SELECT as_of, '{name}' AS indicador, periodo, CAST({num} AS DOUBLE) AS numerador,
        CAST(e AS DOUBLE) AS denominador, CASE WHEN e = 0 THEN 0 ELSE CAST({num} AS DOUBLE) / CAST(e AS DOUBLE) END
        AS valor FROM m"""
        for name, num in (("cobertura_hc", "h"), ("cobertura_facturacion", "f"))
    )
    return f"""WITH d AS ({days}), c AS ({current}), m AS (SELECT as_of, periodo,
    coalesce(sum(q) FILTER (WHERE stage = 'entrega_farmacia'), 0) AS e,
    coalesce(sum(q) FILTER (WHERE stage = 'hc'), 0) AS h,
    coalesce(sum(q) FILTER (WHERE stage = 'facturacion'), 0) AS f FROM c GROUP BY as_of, periodo)
{rows}"""


BACKFILL_SIGNOFF_SQL = " UNION ALL ".join(_signoff_sql(t) for t in specs.SOURCE_TABLES)
QUARANTINE_REPORT_SQL = " UNION ALL ".join(_quarantine_sql(t) for t in specs.SOURCE_TABLES)
SOURCE_INVENTORY_SQL = " UNION ALL ".join(_inventory_sql(t, c) for t in specs.SOURCE_TABLES for c in t.columns)
INDICATOR_HISTORY_SQL = _history_sql()
