"""Streaming jobs. Each drains what the given tables hold (``availableNow``) and returns the
result read back from the stream's sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.jobs.common import attached_warehouse, empty_warehouse
from supplytrail.sources.tables import table_path, table_stream
from supplytrail.specs import TableSpec
from supplytrail.streaming import gap_totals as G
from supplytrail.streaming import lateness as LT
from supplytrail.streaming import raw_ingest as RI


def _raw_stream(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    return table_stream(spark, table_path(tables_dir, spec.raw_name), spec.raw_schema)


def stream_raw_ingest(
    spark: SparkSession, tables_dir: str, table: str = "entregas_farmacia"
) -> DataFrame:
    """Ingest a source table's change rows as a stream; returns the rows appended to raw."""
    spec = specs.TABLES_BY_NAME[table]
    wh = attached_warehouse(spark, tables_dir, f"stream-{table}")
    stream = table_stream(spark, table_path(tables_dir, table), spec.source_schema)
    RI.start_raw_ingest(spark, wh, stream, spec, f"ingest_{table}").awaitTermination()
    return RI.appended_rows(spark, wh, spec)


def stream_gap_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap figures maintained from streams of the four raw histories."""
    wh = empty_warehouse(spark, "stream-gap")
    streams = {t.name: _raw_stream(spark, tables_dir, t) for t in specs.SOURCE_TABLES}
    G.start_gap_totals(spark, wh, G.stage_versions(streams), "gap_totals").awaitTermination()
    return G.gap_from_totals(G.GapStore(spark, wh, "gap_totals").totals())


def stream_dispensing_with_lateness(
    spark: SparkSession, tables_dir: str, lateness_days: int = 7
) -> DataFrame:
    """Dispensed quantity per item and closed month from a stream, with late changes dropped."""
    wh = empty_warehouse(spark, "stream-dispensing")
    stream = _raw_stream(spark, tables_dir, specs.ENTREGAS)
    name = "monthly_dispensing"
    LT.start_monthly_dispensing(spark, wh, stream, name).awaitTermination()
    return LT.closed_months(spark, wh, name, lateness_days)
