"""A stored current-state table: the newest version per key, upserted batch by batch.

Every upsert appends only the versions of its batch that became current, each next to the version
it replaced, so the rows written follow the batch and not the table. Readers take the newest
version per key over all folders. Once there are many folders, the next upsert also writes their
merged state as one folder, ordered by key. A commit log row per upsert names the folders, so
readers switch in one step, a stopped upsert changes nothing, and merging the same batch again
leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.sources.tables import empty_frame, read_parquet

# Folders a table may consist of before they are merged into one.
MAX_FOLDERS = 50

LOG_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def newest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc(specs.CURSOR), F.desc(specs.INGESTED_AT))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


class CurrentStateStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: list[str],
        max_folders: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.max_folders = max_folders

    def create(self) -> CurrentStateStore:
        """Create the empty commit log."""
        empty_frame(self.spark, LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_commits")
        return self

    def last_commit(self):
        log = read_parquet(self.spark, f"{self.root}/_commits", LOG_SCHEMA, missing_ok=True)
        return log.orderBy(F.desc("sequence")).first()

    def folders(self) -> list[str]:
        last = self.last_commit()
        return [] if last is None else list(last["paths"])

    def _versions(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return newest_per_key(self._versions(self.folders()), self.keys)

    def changes(self, batch: DataFrame, folders: list[str]) -> DataFrame:
        """The versions of a batch that become current, each with the one it replaces.

        ``replaced`` is null for a new key. Keys are compared as structs, so null equals null.
        """
        columns = self.schema.fieldNames()
        key = F.struct(*self.keys).alias("_key")
        incoming = newest_per_key(batch.select(*columns), self.keys).select("*", key)
        if not folders:
            return incoming.drop("_key").withColumn("replaced", F.lit(None).cast(self.schema))
        held = self._versions(folders).select("*", key).join(
            batch.select(key), on="_key", how="left_semi"
        )
        held = newest_per_key(held, self.keys).select(
            "_key", F.struct(*columns).alias("replaced")
        )
        order = (specs.CURSOR, specs.INGESTED_AT)
        newer = F.struct(*order) > F.struct(*[F.col(f"replaced.{c}").alias(c) for c in order])
        return (
            incoming.join(held, on="_key", how="left")
            .where(F.col("replaced").isNull() | newer)
            .drop("_key")
        )

    def stage(
        self,
        batch: DataFrame,
        folders: list[str],
        version: str,
        accept: Callable[[DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, list[str]]:
        """Write the changes of a batch aside; nothing is visible until ``commit``.

        Returns the written changes and the folders of the new state. ``accept`` may leave out
        changes before they are written.
        """
        changes = self.changes(batch, folders)
        if accept is not None:
            changes = accept(changes)
        if not folders:
            # The first fill is ordered by key, so later look-ups skip most of its files.
            changes = changes.repartitionByRange(*self.keys)
        target = f"{self.root}/{version}"
        schema = changes.schema
        changes.sortWithinPartitions(*self.keys).write.mode("errorifexists").option(
            "compression", "zstd"
        ).parquet(target)
        state = [*folders, target]
        if len(state) > self.max_folders:
            merged = f"{target}-merged"
            newest_per_key(self._versions(state), self.keys).repartitionByRange(
                *self.keys
            ).sortWithinPartitions(*self.keys).write.mode("errorifexists").option(
                "compression", "zstd"
            ).parquet(merged)
            state = [merged]
        return self.spark.read.schema(schema).parquet(target), state

    def commit(self, sequence: int, folders: list[str]) -> None:
        row = self.spark.createDataFrame(
            [(sequence, folders, datetime.now(timezone.utc))], LOG_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def upsert(self, batch: DataFrame, sequence: int) -> None:
        """Merge a batch and switch readers to the result; a sequence already committed is
        skipped, so a repeated call after a stop does nothing twice."""
        last = self.last_commit()
        if last is not None and last["sequence"] >= sequence:
            return
        version = f"s{sequence:012d}_{uuid.uuid4().hex[:8]}"
        _, folders = self.stage(batch, [] if last is None else list(last["paths"]), version)
        self.commit(sequence, folders)
