"""Atomic publishing of marts on plain Parquet.

A build is written whole to a new version folder that no reader knows about. Only after the write
has committed is one row appended to the mart's publish log; readers resolve the mart through the
newest log row, so they see either the previous complete version or the new one. A failed build
never reaches the log, and earlier versions stay in place for readers that are still scanning
them. One writer per mart is assumed, as with a scheduled daily run.

A version is a list of folders. A whole rebuild is one folder; a month-partitioned mart refreshed
in place lists the folders of its untouched months from the previous version next to the newly
written folders of the touched months, so only touched months are rewritten.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import month_bucket
from supplytrail.operators.ingest import cluster_rows
from supplytrail.sources.warehouse import MAX_RECORDS_PER_FILE, PUBLISH_LOG_SCHEMA, Warehouse

MONTH_PARTITION = "_month"


def write_partitioned(
    rows: DataFrame,
    path: str,
    column: str,
    sort_keys: tuple[str, ...] = (),
    spread: bool = False,
) -> tuple[int, dict[int, str]]:
    """Write rows partitioned by an integer column, one task per partition value.

    With ``spread``, a partition too large for one task is split by size over several. Ranges would
    compute all rows twice, as their bounds come from a first pass.

    Returns the row count and the folder of every partition value written. Both are observed
    while writing, so no listing of the written folders is needed afterwards.
    """
    seen = Observation(f"partitioned_{abs(hash(path))}")
    observed = rows.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.collect_set(column).alias("values")
    )
    out = observed.hint("rebalance", column) if spread else observed.repartition(column)
    if sort_keys:
        out = cluster_rows(out, sort_keys)
    (
        out.write.mode("errorifexists")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(column)
        .parquet(path)
    )
    stats = seen.get
    folders = {int(v): f"{path}/{column}={int(v)}" for v in (stats["values"] or [])}
    return int(stats["rows"]), folders


def _write(
    built: DataFrame, path: str, sort_keys: tuple[str, ...], by_month: str | None, spread: bool = False
) -> tuple[int, dict[int, str]]:
    if by_month is not None:
        # One task per month folder keeps a folder to a single file, where a month is small (one row
        # per item at most).
        with_month = built.withColumn(MONTH_PARTITION, month_bucket(by_month))
        return write_partitioned(with_month, path, MONTH_PARTITION, sort_keys, spread)
    counted = Observation(f"publish_{abs(hash(path))}")
    out = built.observe(counted, F.count(F.lit(1)).alias("rows"))
    if sort_keys:
        out = cluster_rows(out, sort_keys)
    (
        out.write.mode("errorifexists")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(path)
    )
    return int(counted.get["rows"]), {}


def partition_folders(spark: SparkSession, paths: list[str], column: str) -> dict[int, str]:
    """Folders of an integer partition column below ``paths``.

    Paths that already name partition folders (as the logs of partitioned versions do) are read
    from their names; other paths are listed.
    """
    leaf = re.compile(r"^(.*/" + re.escape(column) + r"=(-?\d+))/?$")
    named = [leaf.match(p) for p in paths]
    if paths and all(named):
        return {int(m.group(2)): m.group(1) for m in named}
    pattern = re.compile(r"^(.*/" + re.escape(column) + r"=(-?\d+))/[^/]+$")
    found: dict[int, str] = {}
    if not paths:
        return found
    try:
        # A declared one-column schema: listing the files needs no footer to be read.
        files = spark.read.schema("_listing int").parquet(*paths).inputFiles()
    except AnalysisException as exc:
        # A version written from an empty frame holds no data files, hence no folders.
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return found
        raise
    for f in files:
        m = pattern.match(f)
        if m:
            found[int(m.group(2))] = m.group(1)
    return found


def month_folders(spark: SparkSession, paths: list[str]) -> dict[int, str]:
    """Month folders of a month-partitioned version, from its file listing (no data is read)."""
    return partition_folders(spark, paths, MONTH_PARTITION)


def _log(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    version: str,
    paths: list[str],
    rows: int,
    at: datetime,
) -> DataFrame:
    log_row = spark.createDataFrame([(name, version, paths, rows, at)], PUBLISH_LOG_SCHEMA)
    log_row.coalesce(1).write.mode("append").parquet(warehouse.path("marts", name, "_published"))
    warehouse.mark_published(name)
    return spark.createDataFrame([(name, rows)], "mart string, row_count bigint")


def publish_mart(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    built: DataFrame,
    sort_keys: tuple[str, ...] | None = None,
    by_month: str | None = None,
) -> DataFrame:
    """Write ``built`` aside as a new version of mart ``name`` and switch readers to it.

    Returns one row: the mart name and the row count of the new version. The count is observed
    while writing, so the build is computed once. ``by_month`` names a date column to partition
    the version by month, which later allows month-level refreshes.
    """
    published_at = datetime.now(timezone.utc)
    version, path = warehouse.new_version(name, published_at)
    keys = sort_keys if sort_keys is not None else specs.MART_SORT.get(name, ())
    rows, months = _write(built, path, keys, by_month, spread=name == specs.MART_EVENTS)
    # A month-partitioned version is logged as its month folders, so a later month-level
    # refresh knows them without listing files.
    folders = [p for _, p in sorted(months.items())] if by_month is not None else [path]
    return _log(spark, warehouse, name, version, folders, rows, published_at)


def publish_months(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    rebuilt: DataFrame,
    touched_months: set[int],
    by_month: str,
    sort_keys: tuple[str, ...] | None = None,
) -> DataFrame:
    """Publish a new version that rewrites only ``touched_months`` of a month-partitioned mart.

    ``rebuilt`` holds the complete new rows of the touched months. Untouched months keep the
    previous version's folders; a touched month left without rows disappears.
    """
    published_at = datetime.now(timezone.utc)
    version, path = warehouse.new_version(name, published_at)
    keys = sort_keys if sort_keys is not None else specs.MART_SORT.get(name, ())
    previous = month_folders(spark, warehouse.current_mart_paths(spark, name) or [])
    kept = {m: p for m, p in previous.items() if m not in touched_months}
    written, fresh = _write(rebuilt, path, keys, by_month)
    folders = [p for _, p in sorted({**kept, **fresh}.items())]
    schema = rebuilt.schema
    total = written
    if kept:
        total += spark.read.schema(schema).parquet(*kept.values()).count()
    return _log(spark, warehouse, name, version, folders, total, published_at)


def published_versions(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """Published versions of a mart, newest first. Unfinished builds are never listed."""
    return warehouse.publish_log(spark, name).orderBy(F.desc("published_at"), F.desc("version"))
