"""Bringing a warehouse back in order: missed changes, a lost history, and a check of what is stored.

Nothing here changes or deletes stored raw rows. Each step can be repeated after a stop: batches
replace only their own files, and log rows are written once per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import exact, month_start
from supplytrail.operators.ingest import changed_since
from supplytrail.operators.quality import count_tables, valid_rows
from supplytrail.plans.loads import (
    LoadResult,
    quarantine_invalid,
    store_batch,
    to_raw_shape,
    unused_batch_id,
    watermark_of,
)
from supplytrail.sources.warehouse import Warehouse
from supplytrail.specs import TableSpec

MARTS = {
    specs.MART_EVENTS: specs.EVENT_SCHEMA,
    specs.MART_GAP: specs.GAP_SCHEMA,
    specs.MART_INDICATORS: specs.INDICATOR_SCHEMA,
}


class VerificationFailed(RuntimeError):
    """Raised when stored tables are missing or do not fit together; the report is stored first."""


def missed_changes(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Valid source rows that raw lacks, with ``is_new`` for ids it has never seen.

    The others are newer than every stored version of their id. No watermark is looked at, so rows
    committed late are found too.
    """
    newest = raw.groupBy(specs.KEY).agg(F.max(specs.CURSOR).alias("_stored"))
    rows = valid_rows(source).join(newest, specs.KEY, "left").withColumn("is_new", F.col("_stored").isNull())
    return rows.where(F.col("is_new") | (F.col(specs.CURSOR) > F.col("_stored"))).drop("_stored")


def load_missed_changes(
    spark: SparkSession, warehouse: Warehouse, source: DataFrame, spec: TableSpec, at: datetime, batch_id: str
) -> DataFrame:
    """Load what the watermark passed by, as a batch like any other.

    Returns one row: ``table_name, loaded_new, loaded_updates, unloadable``, the last for source rows
    that cannot be loaded and went to the quarantine. The watermark never falls.
    """
    batch_id = unused_batch_id(spark, warehouse, spec, batch_id)
    quarantine_invalid(warehouse, spec, source, batch_id, at)
    missed = missed_changes(source, warehouse.raw(spark, spec)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new, updates = missed.agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).first()
        if new + updates:
            batch = to_raw_shape(missed, spec, batch_id, at)
            store_batch(spark, warehouse, spec, batch, batch_id, at, watermark_of(spark, warehouse, spec.name), True)
    finally:
        missed.unpersist()
    refused = source.count() - valid_rows(source).count()
    columns = "table_name string, loaded_new long, loaded_updates long, unloadable long"
    return spark.createDataFrame([(spec.name, new, updates, refused)], columns)


def published_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``table_name, events, cantidad``: what readers of the event mart see of each source table."""
    events = warehouse.read_mart(spark, specs.MART_EVENTS, specs.EVENT_SCHEMA)
    return events.groupBy(F.col("origen_tabla").alias("table_name")).agg(
        F.count("*").alias("events"), F.sum(exact("cantidad")).cast("double").alias("cantidad")
    )


def with_published_totals(spark: SparkSession, warehouse: Warehouse, tables: DataFrame) -> DataFrame:
    """Rows per ``table_name`` with the table's published events, 0 for a table without any."""
    joined = tables.join(published_totals(spark, warehouse), "table_name", "left")
    return joined.withColumns(
        {"events": F.coalesce("events", F.lit(0).cast("long")), "cantidad": F.coalesce("cantidad", F.lit(0.0))}
    )


def restore_table(spark: SparkSession, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Fill a table's raw history and load log from the warehouse's archive.

    Every archived batch comes back with its id, load time and exact copies, also one that was never
    logged. Its log row carries the newest change up to that load, so the next load goes on from
    there. Returns ``table_name, batches, raw_rows, watermark``.
    """
    archived = warehouse.read_archive(spark, spec)
    # Ranges keep the number of files near the number of batches and split a large batch.
    warehouse.append_raw(archived.repartitionByRange(specs.BATCH_ID, specs.KEY), spec)
    raw = warehouse.raw(spark, spec)
    so_far = Window.partitionBy("table_name").orderBy("last_ingested_at", "last_batch_id")
    log = (
        raw.groupBy(F.col(specs.BATCH_ID).alias("last_batch_id"))
        .agg(
            F.max(specs.CURSOR).alias("newest"),
            F.max(specs.INGESTED_AT).alias("last_ingested_at"),
            F.count("*").alias("rows_inserted"),
        )
        .withColumn("table_name", F.lit(spec.name))
        .withColumn("watermark", F.max("newest").over(so_far))
    )
    logged = warehouse.ingest_state(spark).select("table_name", "last_batch_id")
    warehouse.append_state(log.join(logged, ["table_name", "last_batch_id"], "left_anti"))
    return raw.agg(
        F.count_distinct(specs.BATCH_ID).alias("batches"),
        F.count("*").alias("raw_rows"),
        F.max(specs.CURSOR).alias("watermark"),
    ).select(F.lit(spec.name).alias("table_name"), "*")


def verify_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Row counts of the eleven stored tables against what they should be.

    ``table_name, row_count, expected, passed``. The archive must hold as many rows as raw, the event
    mart one per id, the gap mart one per item and month of the events, and the indicators one per
    month of the gap mart each. A missing table has no rows and does not stop the other checks. The
    report is stored; then the run fails if any check did.
    """
    stored, expected = {}, {}
    marts = {name: warehouse.read_mart(spark, name, schema) for name, schema in MARTS.items()}
    for spec in specs.SOURCE_TABLES:
        stored[f"raw.{spec.name}"] = expected[f"archive.{spec.name}"] = warehouse.raw(spark, spec)
        stored[f"archive.{spec.name}"] = warehouse.read_archive(spark, spec)
    stored |= {f"marts.{name}": rows for name, rows in marts.items()}
    ids = [warehouse.raw(spark, s).select(F.lit(s.name), specs.KEY).distinct() for s in specs.SOURCE_TABLES]
    expected[f"marts.{specs.MART_EVENTS}"] = reduce(DataFrame.union, ids)
    events = marts[specs.MART_EVENTS].select("insumo_codigo", month_start("fecha").alias("periodo"))
    expected[f"marts.{specs.MART_GAP}"] = events.distinct()
    each = F.explode(F.array(*[F.lit(i.name) for i in specs.INDICATORS]))
    expected[f"marts.{specs.MART_INDICATORS}"] = marts[specs.MART_GAP].select("periodo").distinct().select("*", each)
    wanted = count_tables(expected).withColumnRenamed("row_count", "expected")
    fits = F.coalesce(F.col("row_count") == F.col("expected"), F.col("expected").isNull())
    report = (
        count_tables(stored)
        .join(wanted, "table_name", "left")
        .select("table_name", "row_count", "expected", ((F.col("row_count") > 0) & fits).alias("passed"))
    )
    path = warehouse.path("state", "verifications", uuid.uuid4().hex)
    report.coalesce(1).write.parquet(path)
    kept = spark.read.schema(report.schema).parquet(path)
    failed = sorted(row["table_name"] for row in kept.where(~F.col("passed")).collect())
    if failed:
        raise VerificationFailed(f"{', '.join(failed)}; see {path}")
    return kept


def add_source_column(
    spark: SparkSession, warehouse: Warehouse, source: DataFrame, spec: TableSpec, at: datetime, batch_id: str
) -> LoadResult:
    """Fill a column that ``spec`` has and the stored raw rows lack.

    Stored files stay as they are and read as null there. Every valid source row up to the watermark
    is loaded again as one batch, which is newer than all others, so the latest versions carry the
    column; newer changes are left to the next load, as the watermark stays.
    """
    watermark = watermark_of(spark, warehouse, spec.name)
    batch_id = unused_batch_id(spark, warehouse, spec, batch_id)
    # Rows without a change time are reported too.
    known = source.where(F.coalesce(~changed_since(watermark), F.lit(True)))
    quarantine_invalid(warehouse, spec, known, batch_id, at)
    batch = to_raw_shape(valid_rows(known), spec, batch_id, at)
    if batch.isEmpty():
        return LoadResult(spec.name, 0, batch_id, None, watermark)
    return store_batch(spark, warehouse, spec, batch, batch_id, at, watermark, True)


def repair(
    spark: SparkSession,
    warehouse: Warehouse,
    sources: dict[str, DataFrame],
    at: datetime,
    batch_id_for: Callable[[str, datetime], str],
) -> DataFrame:
    """Load the missed changes of every source table; one row for each, as ``load_missed_changes``."""
    parts = [
        load_missed_changes(spark, warehouse, sources[s.name], s, at, batch_id_for(s.name, at))
        for s in specs.SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
