"""Jobs that follow single deliveries, and the events behind broken item-months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import month_start
from supplytrail.jobs.common import SNAPSHOT_TIME, empty_warehouse, raws
from supplytrail.jobs.marts import EVENT_CHAIN_SQL, TRACEABILITY_GAP_SQL
from supplytrail.operators import trails
from supplytrail.operators.gap import gap_from_events
from supplytrail.operators.versions import latest_version
from supplytrail.plans import marts as plan
from supplytrail.plans.publish import publish_mart


def _current(spark: SparkSession, tables_dir: str, *tables: specs.TableSpec) -> list[DataFrame]:
    history = raws(spark, tables_dir)
    return [latest_version(history[table.name]) for table in tables]


def match_event_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dispensing with its charted and billed record, to name the deliveries that lack one."""
    return trails.match_trails(*_current(spark, tables_dir, specs.ENTREGAS, specs.HC, specs.FACTURACION))


def recall_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wards and patients that the goods of each purchase went to, to follow up a recall."""
    return trails.recall_trace(*_current(spark, tables_dir, specs.COMPRAS, specs.ENTREGAS, specs.HC))


def broken_trail_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the item-months whose trail is broken, filed by month for auditors.

    The event mart is published by month too. A filter on ``periodo`` reads that month's files only.
    """
    warehouse = empty_warehouse(spark, "broken-trails")
    built = plan.build_event_chain(spark, raws(spark, tables_dir), SNAPSHOT_TIME)
    publish_mart(spark, warehouse, specs.MART_EVENTS, built, by_month="fecha")
    events = warehouse.read_mart(spark, specs.MART_EVENTS, specs.EVENT_SCHEMA)
    broken = gap_from_events(events).where(F.col("motivo") != "completo")
    found = events.withColumn("periodo", month_start("fecha")).join(
        broken.select("insumo_codigo", "periodo", "motivo"), ["insumo_codigo", "periodo"]
    )
    columns = ("insumo_codigo", "motivo", "evento_id", "stage", "fecha", "cantidad", "unidad", "documento")
    filed = warehouse.path("reports", "broken_trail_events")
    (
        found.select("periodo", *columns)
        .repartitionByRange("periodo", "insumo_codigo", "evento_id")
        .sortWithinPartitions("periodo", "insumo_codigo", "evento_id")
        .write.partitionBy("periodo")
        .parquet(filed)
    )
    schema = "periodo date, " + ", ".join(f"{c} {found.schema[c].dataType.simpleString()}" for c in columns)
    return spark.read.schema(schema).parquet(filed).select("periodo", *columns)


def _current_sql(table: specs.TableSpec) -> str:
    return (
        f"SELECT * FROM {table.raw_name} QUALIFY row_number() OVER "
        "(PARTITION BY id ORDER BY updated_at DESC, _ingested_at DESC) = 1"
    )


def _pairs_sql(side: str) -> str:
    """The statements that pair dispensings with the rows of ``side``, a round each."""
    steps, paired = [], []
    for at, keys in enumerate(("fecha, cantidad", "fecha", "date_trunc('month', fecha), cantidad")):
        left = [
            f"""SELECT id, row(insumo_codigo, {keys}) AS k, row_number() OVER
                (PARTITION BY insumo_codigo, {keys} ORDER BY id) AS n FROM {rows}
            WHERE true {"".join(f" AND id NOT IN (SELECT {column} FROM {p})" for p in paired)}"""
            for rows, column in (("entrega", "e"), (side, "o"))
        ]
        steps.append(f"{side}{at} AS (SELECT a.id AS e, b.id AS o FROM ({left[0]}) a JOIN ({left[1]}) b USING (k, n))")
        paired.append(f"{side}{at}")
    union = " UNION ALL ".join(f"SELECT * FROM {p}" for p in paired)
    return ", ".join([*steps, f"{side}_pairs AS ({union})"])


MATCH_EVENT_TRAILS_SQL = f"""WITH entrega AS ({_current_sql(specs.ENTREGAS)}),
hc AS ({_current_sql(specs.HC)}), fac AS ({_current_sql(specs.FACTURACION)}),
{_pairs_sql("hc")}, {_pairs_sql("fac")},
m AS (
    SELECT e.id AS entrega_id, h.id AS hc_id, f.id AS facturacion_id, e.insumo_codigo, e.fecha, e.cantidad,
        h.cantidad AS hc_cantidad, f.cantidad AS facturacion_cantidad
    FROM entrega e LEFT JOIN hc_pairs hp ON hp.e = e.id LEFT JOIN hc h ON h.id = hp.o
        LEFT JOIN fac_pairs fp ON fp.e = e.id LEFT JOIN fac f ON f.id = fp.o
    UNION ALL SELECT NULL, id, NULL, insumo_codigo, fecha, NULL, cantidad, NULL FROM hc
        WHERE id NOT IN (SELECT o FROM hc_pairs)
    UNION ALL SELECT NULL, NULL, id, insumo_codigo, fecha, NULL, NULL, cantidad FROM fac
        WHERE id NOT IN (SELECT o FROM fac_pairs)
)
SELECT *, CASE WHEN entrega_id IS NULL THEN 'sin_entrega'
    WHEN hc_id IS NULL AND facturacion_id IS NULL THEN 'no_registrado_hc_ni_facturacion'
    WHEN hc_id IS NULL THEN 'no_registrado_hc'
    WHEN facturacion_id IS NULL THEN 'no_registrado_facturacion'
    WHEN abs(CAST(hc_cantidad AS DECIMAL(30,10)) - CAST(cantidad AS DECIMAL(30,10))) > 0.001
        OR abs(CAST(facturacion_cantidad AS DECIMAL(30,10)) - CAST(cantidad AS DECIMAL(30,10))) > 0.001
        THEN 'discrepancia'
    ELSE 'completo' END AS motivo
FROM m"""


def _spans_sql(rows: str) -> str:
    return (
        f"SELECT *, sum(CAST(cantidad AS DECIMAL(30,10))) OVER (PARTITION BY insumo_codigo ORDER BY fecha, id "
        f"ROWS UNBOUNDED PRECEDING) AS high, high - CAST(cantidad AS DECIMAL(30,10)) AS low "
        f"FROM {rows} WHERE cantidad > 0"
    )


RECALL_TRACE_SQL = f"""WITH entrega AS ({_current_sql(specs.ENTREGAS)}),
hc AS ({_current_sql(specs.HC)}), compra AS ({_current_sql(specs.COMPRAS)}), {_pairs_sql("hc")},
lots AS ({_spans_sql("compra")}), uses AS ({_spans_sql("entrega")}),
bought AS (SELECT insumo_codigo, max(high) AS total FROM lots GROUP BY insumo_codigo),
parts AS (
    SELECT l.id AS compra_id, u.id AS entrega_id, least(l.high, u.high) - greatest(l.low, u.low) AS q
    FROM lots l JOIN uses u ON l.insumo_codigo = u.insumo_codigo AND l.low < u.high AND u.low < l.high
    UNION ALL
    SELECT NULL, u.id, u.high - greatest(u.low, coalesce(total, 0))
    FROM uses u LEFT JOIN bought USING (insumo_codigo) WHERE u.high > coalesce(total, 0)
)
SELECT compra_id, entrega_id, e.insumo_codigo, CAST(q AS DOUBLE) AS cantidad, c.proveedor, c.nro_comprobante,
    e.fecha, e.sector_destino, h.id AS hc_id, h.nro_historia
FROM parts JOIN entrega e ON e.id = entrega_id LEFT JOIN compra c ON c.id = compra_id
    LEFT JOIN hc_pairs p ON p.e = entrega_id LEFT JOIN hc h ON h.id = p.o"""

BROKEN_TRAIL_EVENTS_SQL = f"""SELECT g.periodo, e.insumo_codigo, g.motivo, e.evento_id, e.stage, e.fecha,
    e.cantidad, e.unidad, e.documento
FROM ({EVENT_CHAIN_SQL}) e JOIN ({TRACEABILITY_GAP_SQL}) g
    ON e.insumo_codigo = g.insumo_codigo AND CAST(date_trunc('month', e.fecha) AS DATE) = g.periodo
WHERE g.motivo <> 'completo'"""
