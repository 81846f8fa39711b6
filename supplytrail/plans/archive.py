"""The Parquet archive: export of the raw history, audit against raw, and restore checks.

The archive files each batch under ``source/<table>/<yyyy>/<mm>/<yyyy-mm-dd>_<batch>`` by the UTC
date of its load. Any number of batches is written by one job, partitioned by batch into a folder
of its own, and every finished batch folder is then moved to its archive path. A batch is in the
archive whole or not at all, and an existing path is never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.sources.tables import read_parquet
from supplytrail.sources.warehouse import (
    BATCH_PARTITION,
    MAX_RECORDS_PER_FILE,
    Warehouse,
    archive_dir,
    from_micros,
    read_archive_tree,
)
from supplytrail.specs import TableSpec


class StagedBatches:
    """Raw rows of many batches, written by one job with a folder for each batch.

    Range partitioning on (batch, id) spreads a large batch over many tasks and packs small ones
    into few files. Leaving the ``with`` block removes the folder this object made.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, rows: DataFrame, spec: TableSpec):
        self.spark = spark
        self.warehouse = warehouse
        self.spec = spec
        self.path = warehouse.path("staging", f"{spec.name}-{uuid.uuid4().hex}")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        (
            rows.select(*spec.raw_columns)
            .withColumn(BATCH_PARTITION, F.col(specs.BATCH_ID))
            .repartitionByRange(BATCH_PARTITION, specs.KEY)
            .sortWithinPartitions(BATCH_PARTITION, specs.CURSOR, specs.KEY)
            .write.mode("errorifexists")
            .option("compression", "zstd")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(BATCH_PARTITION)
            .parquet(self.path)
        )

    def _at(self, path: str):
        place = self._hadoop.Path(path)
        return place.getFileSystem(self._conf), place

    def summary(self) -> list:
        """Per batch in load order: id, load time, newest change (microseconds) and rows."""
        return (
            self.spark.read.schema(self.spec.raw_schema)
            .parquet(self.path)
            .groupBy(F.col(specs.BATCH_ID).alias("batch_id"))
            .agg(
                F.unix_micros(F.min(specs.INGESTED_AT)).alias("at"),
                F.unix_micros(F.max(specs.CURSOR)).alias("newest"),
                F.count(F.lit(1)).alias("rows"),
            )
            .orderBy("at")
            .collect()
        )

    def batch(self, batch_id: str) -> DataFrame:
        folder = f"{self.path}/{BATCH_PARTITION}={batch_id}"
        return read_parquet(self.spark, folder, self.spec.raw_schema)

    def move(self, batch_id: str, target: str) -> bool:
        """Move a batch to its final folder; False, without a change, if that exists."""
        files, place = self._at(target)
        if files.exists(place):
            return False
        files.mkdirs(place.getParent())
        if not files.rename(self._hadoop.Path(f"{self.path}/{BATCH_PARTITION}={batch_id}"), place):
            raise OSError(f"could not move batch {batch_id} to {target}")
        self.warehouse.mark_written(self.warehouse.path("archive", "source", self.spec.name))
        return True

    def __enter__(self) -> StagedBatches:
        return self

    def __exit__(self, *_) -> None:
        files, place = self._at(self.path)
        files.delete(place, True)


def export_archive(
    spark: SparkSession, warehouse: Warehouse, raw: DataFrame, spec: TableSpec
) -> DataFrame:
    """Write the raw batches of a table that the archive lacks; existing paths stay as they are.

    Returns one row per batch of raw: table, batch id, load time (the batch's smallest), relative
    path and row count (exact duplicates included).
    """
    batches = (
        raw.groupBy(F.col(specs.BATCH_ID).alias("batch_id"))
        .agg(
            F.unix_micros(F.min(specs.INGESTED_AT)).alias("at"),
            F.count(F.lit(1)).alias("rows"),
        )
        .collect()
    )
    exported = [
        (spec.name, b["batch_id"], at, archive_dir(spec.name, b["batch_id"], at), b["rows"])
        for b in batches
        for at in [from_micros(b["at"])]
    ]
    archived = warehouse.read_archive(spark, spec).select(specs.BATCH_ID).distinct()
    known = {r[0] for r in archived.collect()}
    absent = [(batch_id, path) for _, batch_id, _, path, _ in exported if batch_id not in known]
    if absent:
        new = [(batch_id,) for batch_id, _ in absent]
        ids = spark.createDataFrame(new, f"{specs.BATCH_ID} string")
        rows = raw.join(ids, on=specs.BATCH_ID, how="left_semi") if known else raw
        with StagedBatches(spark, warehouse, rows, spec) as staged:
            for batch_id, path in absent:
                staged.move(batch_id, warehouse.path("archive", path))
    return spark.createDataFrame(
        exported,
        "table_name string, batch_id string, ingested_at timestamp, path string, rows bigint",
    )


def archive_audit(archives: dict[str, DataFrame], raws: dict[str, DataFrame]) -> DataFrame:
    """Per table and batch: archived rows against raw rows, with a status.

    Both sides are counted per batch (exact duplicates included) and full-outer joined on
    (table, batch), a join of two small per-batch tables.
    """
    def per_batch(frames: dict[str, DataFrame], out: str) -> DataFrame:
        parts = [
            df.groupBy(F.col(specs.BATCH_ID).alias("batch_id"))
            .agg(F.count(F.lit(1)).alias(out))
            .withColumn("table_name", F.lit(name))
            for name, df in frames.items()
        ]
        result = parts[0]
        for p in parts[1:]:
            result = result.unionByName(p)
        return result

    joined = per_batch(archives, "archive_rows").join(
        per_batch(raws, "raw_rows"), on=["table_name", "batch_id"], how="full_outer"
    )
    a = F.coalesce("archive_rows", F.lit(0).cast("bigint"))
    r = F.coalesce("raw_rows", F.lit(0).cast("bigint"))
    status = (
        F.when(a == 0, "missing_in_archive")
        .when(r == 0, "missing_in_raw")
        .when(a != r, "count_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "table_name",
        "batch_id",
        a.alias("archive_rows"),
        r.alias("raw_rows"),
        status.alias("status"),
    )


def multiset_difference(restored: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """Row values whose number of copies differs between a restored table and the live one.

    Both sides are tagged and grouped once by every column (grouping treats null as equal to
    null), so the comparison is one aggregation, not a join on eleven nullable columns.
    """
    tagged = restored.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_r")).unionByName(
        live.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("_a").alias("_a"), F.sum("_r").alias("_r"))
    diff = F.col("_a") - F.col("_r")
    return counts.where(diff != 0).select(
        *columns,
        F.when(diff > 0, "archive_only").otherwise("raw_only").alias("side"),
        F.abs(diff).cast("bigint").alias("copies"),
    )


def restore_and_compare(
    spark: SparkSession, warehouse: Warehouse, archive_root: str, live: DataFrame, spec: TableSpec
) -> DataFrame:
    """Restore a table's raw history from the archive into its own folder and diff it with raw."""
    restored_path = warehouse.path("restored", f"{spec.raw_name}-{uuid.uuid4().hex}")
    read_archive_tree(spark, f"{archive_root}/source/{spec.name}", spec).write.mode(
        "errorifexists"
    ).option("compression", "zstd").parquet(restored_path)
    restored = read_parquet(spark, restored_path, spec.raw_schema)
    return multiset_difference(restored, live, spec.raw_columns)
