"""Loading source tables into the warehouse: incremental, full snapshot, hash capture, backfill.

Every load follows the same order, so a stop at any point leaves the warehouse consistent:

1. rows that cannot be loaded are quarantined with their reason;
2. the batch is written once to the archive;
3. the archive batch is read back and appended to raw, so archive and raw hold the same rows
   even when the source changes while the load runs;
4. only then is the load-log row written. A load stopped before this step is repeated from the
   previous watermark; repeated rows are absorbed by the latest-version rule downstream.

Only watermarks and counts travel through the Spark driver, as microseconds since the epoch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.functions.columns import utc_date
from supplytrail.operators.ingest import (
    changed_since,
    incremental_extract,
    normalize_types,
    stamp_lineage,
    watermark_advance,
)
from supplytrail.operators.logs import current_watermarks
from supplytrail.operators.quality import rejected_rows, valid_rows
from supplytrail.operators.versions import latest_version
from supplytrail.plans.archive import StagedBatches
from supplytrail.plans.current_state import CurrentStateStore
from supplytrail.sources.tables import read_parquet
from supplytrail.sources.warehouse import (
    Warehouse,
    archive_dir,
    from_micros,
    ts_lit,
    utc_micros,
)
from supplytrail.specs import TableSpec

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class LoadResult:
    """What one table's load did: rows appended, batch, archive path and watermark after it."""

    table: str
    rows: int
    batch_id: str
    archive_path: str | None
    watermark: datetime


def watermark_of(spark: SparkSession, warehouse: Warehouse, table: str) -> datetime:
    """Watermark of the table's most recently written load-log row, or 1970-01-01 UTC."""
    row = (
        current_watermarks(warehouse.ingest_state(spark).where(F.col("table_name") == table))
        .select(F.unix_micros("watermark").alias("w"))
        .first()
    )
    return EPOCH if row is None or row["w"] is None else from_micros(row["w"])


def to_raw_shape(rows: DataFrame, spec: TableSpec, batch_id: str, at: datetime) -> DataFrame:
    """Source rows in raw form: declared columns, quantity as double, then load time and batch."""
    return stamp_lineage(normalize_types(rows, spec), batch_id, at)


@dataclass(frozen=True)
class Archived:
    """A batch written to the archive: where, how many rows, and its largest ``updated_at``."""

    batch_id: str
    at: datetime
    path: str
    rows: int
    max_cursor: datetime | None


def archive_batch(
    warehouse: Warehouse,
    spec: TableSpec,
    batch: DataFrame,
    batch_id: str,
    at: datetime,
    replace: bool = False,
) -> Archived:
    """Write a batch to the archive, observing its row count and largest ``updated_at``.

    The statistics are collected while writing, so the batch is read from the source once.
    """
    seen = Observation(f"batch_{spec.name}_{batch_id}")
    observed = batch.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.max(F.unix_micros(specs.CURSOR)).alias("max_cursor"),
    )
    path = warehouse.write_archive(observed, spec, batch_id, at, replace=replace)
    stats = seen.get
    top = stats["max_cursor"]
    top = None if top is None else from_micros(int(top))
    return Archived(batch_id, at, path, int(stats["rows"]), top)


def commit_batches(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: TableSpec,
    archived: list[Archived],
    previous_watermark: datetime | None,
) -> list[LoadResult]:
    """Append archived batches to raw (read back from the archive), then write their log rows.

    Log rows come last and in batch order, each with the greater of the previous watermark and
    the batch's largest ``updated_at``. ``previous_watermark`` of None writes no log row (for
    captures without a cursor).
    """
    if not archived:
        return []
    stored = spark.read.schema(spec.raw_schema).parquet(*[a.path for a in archived])
    warehouse.append_raw(stored, spec)
    results, state_rows = [], []
    wm = previous_watermark or EPOCH
    for a in archived:
        if previous_watermark is not None:
            wm = watermark_advance(wm, a.max_cursor)
        state_rows.append((spec.name, wm, a.batch_id, a.at, a.rows))
        results.append(LoadResult(spec.name, a.rows, a.batch_id, a.path, wm))
    if previous_watermark is not None:
        warehouse.append_state(spark.createDataFrame(state_rows, specs.INGEST_STATE_SCHEMA))
    return results


def store_batch(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: TableSpec,
    batch: DataFrame,
    batch_id: str,
    at: datetime,
    previous_watermark: datetime | None,
    replace_archive: bool = False,
) -> LoadResult:
    """Archive a non-empty batch, append it to raw from the archive, then log it."""
    archived = archive_batch(warehouse, spec, batch, batch_id, at, replace_archive)
    return commit_batches(spark, warehouse, spec, [archived], previous_watermark)[0]


def quarantine_invalid(
    warehouse: Warehouse, spec: TableSpec, candidates: DataFrame, batch_id: str, at: datetime
) -> None:
    """Store the rows that cannot be loaded, with their reason.

    A row stays at the source until it is mended, so later loads meet it again; what the
    quarantine holds already is not stored a second time.
    """
    row = F.struct(*spec.columns, "_reason").alias("_row")
    held = warehouse.quarantine(candidates.sparkSession, spec).select(row)
    rejected = rejected_rows(candidates, spec.name, at).select("*", row)
    fresh = rejected.join(held, on="_row", how="left_anti")
    if not fresh.isEmpty():
        warehouse.append_quarantine(fresh, spec, batch_id)


def unused_batch_id(
    spark: SparkSession, warehouse: Warehouse, spec: TableSpec, batch_id: str
) -> str:
    """The given batch id, or one derived from it if the warehouse already holds rows under it.

    Raw rows are never deleted, so a load that is repeated with an id and finds more rows at the
    source is a batch of its own.
    """
    free, attempt = batch_id, 1
    while warehouse.has_batch(spark, spec, free):
        free = uuid.uuid5(uuid.NAMESPACE_OID, f"{batch_id} {attempt}").hex
        attempt += 1
    return free


def incremental_load(
    spark: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    spec: TableSpec,
    at: datetime,
    batch_id: str,
    upper: datetime | None = None,
) -> LoadResult:
    """Load the rows changed since the table's watermark: strictly above it, never at or below.

    ``upper`` bounds the batch from above (inclusive); a backfill uses it to cut windows, and a
    parallel database read uses it to fix one snapshot for all partitions. The cursor filter is
    a plain comparison with a literal, so it reaches the source as a pushed filter.
    """
    wm = watermark_of(spark, warehouse, spec.name)
    batch_id = unused_batch_id(spark, warehouse, spec, batch_id)
    # Rows without a cursor can never be extracted; they are reported with the changed rows.
    # The delta is read from the source once and cached for the checks and the archive write.
    delta = source.where(changed_since(wm, upper) | F.col(specs.CURSOR).isNull()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        quarantine_invalid(warehouse, spec, delta, batch_id, at)
        batch = to_raw_shape(valid_rows(delta), spec, batch_id, at)
        if batch.isEmpty():
            return LoadResult(spec.name, 0, batch_id, None, wm)
        # An archive folder left by an attempt that stopped before its raw rows is replaced.
        return store_batch(spark, warehouse, spec, batch, batch_id, at, wm, replace_archive=True)
    finally:
        delta.unpersist()


def full_snapshot_load(
    spark: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    spec: TableSpec,
    at: datetime,
    batch_id: str,
) -> LoadResult:
    """Load every valid row as one batch, ignoring the watermark, for tables without a cursor.

    Each run appends a full copy; the latest-version rule absorbs the repeats downstream.
    """
    batch_id = unused_batch_id(spark, warehouse, spec, batch_id)
    quarantine_invalid(warehouse, spec, source, batch_id, at)
    batch = to_raw_shape(valid_rows(source), spec, batch_id, at)
    if batch.isEmpty():
        return LoadResult(spec.name, 0, batch_id, None, watermark_of(spark, warehouse, spec.name))
    return store_batch(spark, warehouse, spec, batch, batch_id, at, EPOCH, replace_archive=True)


def changed_rows(source: DataFrame, raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid source rows whose id is new or whose business columns differ from raw's current row.

    One join on the id (ids are unique on both sides after the latest-version step). Null equals
    null, text compares byte for byte, quantities compare as doubles and ``updated_at`` is ignored.
    """
    current = latest_version(raw).select(
        specs.KEY,
        *[F.col(c).alias(f"_cur_{c}") for c in spec.compared_columns],
        F.lit(True).alias("_known"),
    )
    valid = valid_rows(source).withColumn("cantidad", F.col("cantidad").cast("double"))
    joined = valid.join(current, on=specs.KEY, how="left")
    differs = None
    for c in spec.compared_columns:
        d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        differs = d if differs is None else (differs | d)
    kind = F.when(F.col("_known").isNull(), "new").when(differs, "changed")
    return joined.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).select(
        *spec.columns, "change_kind"
    )


def hash_change_capture(
    spark: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    spec: TableSpec,
    at: datetime,
    batch_id: str,
) -> DataFrame:
    """Capture new and changed rows of a table overwritten in place, and append them to raw.

    Returns the captured rows in raw form with ``change_kind``. The capture is archived and
    appended like any batch; there is no cursor, so no watermark is logged.
    """
    batch_id = unused_batch_id(spark, warehouse, spec, batch_id)
    quarantine_invalid(warehouse, spec, source, batch_id, at)
    captured = changed_rows(source, warehouse.raw(spark, spec), spec)
    staged = captured.select(
        *[F.col(c) for c in spec.columns],
        ts_lit(at).alias(specs.INGESTED_AT),
        F.lit(batch_id).alias(specs.BATCH_ID),
        "change_kind",
    )
    # Materialize the capture once: it is both appended to raw and returned to the caller.
    capture_path = warehouse.path("captures", spec.name, batch_id)
    staged.write.mode("overwrite").option("compression", "zstd").parquet(capture_path)
    schema = T.StructType(
        list(spec.raw_schema.fields) + [T.StructField("change_kind", T.StringType(), True)]
    )
    kept = read_parquet(spark, capture_path, schema)
    if not kept.isEmpty():
        rows = kept.drop("change_kind")
        store_batch(spark, warehouse, spec, rows, batch_id, at, None, replace_archive=True)
    return kept


def window_start(cursor: str = specs.CURSOR) -> F.Column:
    """First day of the monthly window ``(start, end]`` a change falls in.

    A change exactly at midnight on the first of a month closes the previous month's window, so
    the month is taken one microsecond earlier.
    """
    return F.trunc(utc_date(F.timestamp_micros(F.unix_micros(cursor) - F.lit(1))), "month")


def history_backfill(
    spark: SparkSession,
    warehouse: Warehouse,
    source: DataFrame,
    spec: TableSpec,
    first_load: datetime,
    batch_id_for,
) -> list[LoadResult]:
    """Load a table's whole history in monthly windows of ``updated_at``, oldest first.

    Each non-empty window is its own batch with its own load time and log row, whose watermark is
    the window's largest ``updated_at``. One job writes all windows, so the source is scanned as
    often for ten years as for one. A restart continues after the last written watermark. A window
    stopped before its log row is loaded again under the same id, which replaces its own rows; a
    window continued above a logged watermark is a batch with an id of its own.
    """
    quarantine_invalid(warehouse, spec, source, batch_id_for(spec.name, first_load), first_load)
    watermark = watermark_of(spark, warehouse, spec.name)
    valid = valid_rows(source).withColumn("_window", window_start())
    # At most one value per month of history.
    starts = sorted(r[0] for r in valid.select("_window").distinct().collect())
    windows = []
    for i, month in enumerate(starts):
        at = first_load + timedelta(seconds=i)
        batch_id = batch_id_for(spec.name, at)
        if watermark > datetime(month.year, month.month, 1, tzinfo=timezone.utc):
            batch_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{batch_id} {utc_micros(watermark)}").hex
        windows.append((month, batch_id, utc_micros(at)))
    if not windows:
        return []
    named = spark.createDataFrame(windows, f"_window date, {specs.BATCH_ID} string, _at bigint")
    pending = incremental_extract(valid, watermark).join(named, on="_window")
    batches = pending.withColumns(
        {"cantidad": F.col("cantidad").cast("double"), specs.INGESTED_AT: F.timestamp_micros("_at")}
    )
    with StagedBatches(spark, warehouse, batches, spec) as staged:
        archived = []
        for written in staged.summary():
            batch_id, at = written["batch_id"], from_micros(written["at"])
            path = warehouse.path("archive", archive_dir(spec.name, batch_id, at))
            if not staged.move(batch_id, path):
                # Left by an attempt that stopped before its log row.
                warehouse.write_archive(staged.batch(batch_id), spec, batch_id, at, replace=True)
            newest = from_micros(written["newest"])
            archived.append(Archived(batch_id, at, path, written["rows"], newest))
        return commit_batches(spark, warehouse, spec, archived, watermark)


def merge_batches_in_order(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: DataFrame,
    spec: TableSpec,
    name: str,
) -> DataFrame:
    """Keep a current-state table by upserting the raw batches in load order.

    The batches before the newest load fill the table in one pass; the newest one is merged into
    it as every later load will be. The rule is idempotent, so merging a batch twice or out of
    order changes nothing.
    """
    store = CurrentStateStore(
        spark, warehouse.path("current", name), spec.raw_schema, [specs.KEY]
    ).create()
    newest = raw.agg(F.max(F.unix_micros(specs.INGESTED_AT)).alias("m")).first()["m"]
    if newest is None:
        store.upsert(raw, 1)
        return store.read()
    is_newest = F.col(specs.INGESTED_AT).eqNullSafe(ts_lit(from_micros(newest)))
    store.upsert(raw.where(~is_newest), 1)
    store.upsert(raw.where(is_newest), 2)
    return store.read()
