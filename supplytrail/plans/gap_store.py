"""Incremental maintenance of the item-month gap figures from batches of raw versions.

Versions arrive in any order and in batches of any size (a daily load, a streaming
micro-batch). A version counts only while it is its id's current version; when a
newer one arrives, the older one's contribution is withdrawn, even if the update moved the row
to another item or month. Two stored tables make this incremental:

* ``current``: the current version per (stage, id) in a current-state table;
* ``totals``: signed changes per item, month and item name: the exact quantity of each stage and
  the number of events. Their sum is the state, so a batch only appends; the name of an item is
  the smallest one that still has events.

Each batch writes its new folders aside and then appends one commit row naming the folders of
both tables and the batch's sequence number. A re-run sequence (after a restart) finds its commit
and does nothing; a batch that stopped before its commit left no visible change. So nothing is
counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplytrail import specs
from supplytrail.functions.columns import EXACT, exact, month_bucket, month_start
from supplytrail.operators.gap import classify_gap
from supplytrail.plans.current_state import MAX_FOLDERS, CurrentStateStore
from supplytrail.sources.tables import empty_frame, read_parquet
from supplytrail.sources.warehouse import Warehouse

STAGE_QTY = specs.GAP.quantity_columns
ITEM_MONTH = ["insumo_codigo", "periodo"]

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("insumo_codigo", T.StringType()),
        T.StructField("insumo_nombre", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("cantidad", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("insumo_codigo", T.StringType()),
        T.StructField("periodo", T.DateType()),
        T.StructField("insumo_nombre", T.StringType()),
        *[T.StructField(c, EXACT) for c in STAGE_QTY.values()],
        T.StructField("events", T.LongType()),
    ]
)
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("current_paths", T.ArrayType(T.StringType())),
        T.StructField("totals_paths", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def stage_versions(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw rows of the given stages (static or streaming) in one narrow shape with a stage label."""
    parts = [
        raws[s.table.name].select(
            F.lit(s.stage).alias("stage"),
            "id",
            "insumo_codigo",
            "insumo_nombre",
            "fecha",
            "cantidad",
            "updated_at",
            "_ingested_at",
        )
        for s in specs.STAGES
        if s.table.name in raws
    ]
    return reduce(DataFrame.unionByName, parts)


def contribution(versions: DataFrame, sign: int) -> DataFrame:
    """What versions add to the totals of their item and month, or take from them."""
    zero = F.lit(0).cast(EXACT)
    quantities = [
        (F.when(F.col("stage") == stage, exact("cantidad")).otherwise(zero) * sign)
        .cast(EXACT)
        .alias(column)
        for stage, column in STAGE_QTY.items()
    ]
    return versions.select(
        "insumo_codigo",
        month_start("fecha").alias("periodo"),
        "insumo_nombre",
        *quantities,
        F.lit(sign).cast("long").alias("events"),
    )


def summed(changes: DataFrame) -> DataFrame:
    """Signed changes added up per item, month and name."""
    measures = [*STAGE_QTY.values(), "events"]
    types = {f.name: f.dataType for f in TOTALS_SCHEMA}
    return changes.groupBy(*ITEM_MONTH, "insumo_nombre").agg(
        *[F.sum(m).cast(types[m]).alias(m) for m in measures]
    )


class GapStore:
    """The stored current versions and item-month totals, with their commit log."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        name: str,
        max_folders: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.root = warehouse.path("gap_stores", name)
        self.max_folders = max_folders
        self.current = CurrentStateStore(
            spark, f"{self.root}/current", VERSION_SCHEMA, ["stage", "id"], max_folders
        )

    def create(self) -> GapStore:
        """Create the empty commit log, so the first micro-batch finds it."""
        empty_frame(self.spark, COMMIT_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        return self

    def last_commit(self):
        log = read_parquet(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA, missing_ok=True)
        return log.orderBy(F.desc("epoch")).first()

    def _changes(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(*paths)

    def totals(self, months: set[int] | None = None) -> DataFrame:
        """Quantities, events and smallest live name per item and month.

        With ``months`` (yyyymm), only theirs; files are ordered by month, so the scan skips
        the others.
        """
        last = self.last_commit()
        changes = self._changes([] if last is None else list(last["totals_paths"]))
        if months is not None:
            changes = changes.where(
                F.col("periodo").isin([date(m // 100, m % 100, 1) for m in months])
            )
        live = F.when(F.col("events") > 0, F.col("insumo_nombre"))
        return (
            summed(changes)
            .groupBy(*ITEM_MONTH)
            .agg(
                F.min(live).alias("insumo_nombre"),
                *[F.sum(c).cast(EXACT).alias(c) for c in STAGE_QTY.values()],
                F.sum("events").alias("events"),
            )
            .where(F.col("events") > 0)
        )

    def apply(
        self,
        batch: DataFrame,
        epoch: int,
        accept: Callable[[DataFrame], DataFrame] | None = None,
    ) -> set[int]:
        """Fold a batch of versions in; returns the months (yyyymm) whose totals changed.

        ``accept`` may leave out changes, given as new versions with the ones they replace.
        """
        last = self.last_commit()
        if last is not None and last["epoch"] >= epoch:
            return set()  # already committed before a restart
        current_paths = [] if last is None else list(last["current_paths"])
        totals_paths = [] if last is None else list(last["totals_paths"])
        version = f"e{epoch:012d}_{uuid.uuid4().hex[:8]}"
        changes, current_paths = self.current.stage(batch, current_paths, version, accept)

        replaced = changes.where(F.col("replaced").isNotNull()).select("replaced.*")
        added = summed(contribution(changes, 1).unionByName(contribution(replaced, -1)))
        target = f"{self.root}/totals/{version}"
        self._write_totals(added, target)
        fresh = self._changes([target]).select(month_bucket("periodo").alias("m")).distinct()
        months = {r["m"] for r in fresh.collect() if r["m"] is not None}
        totals_paths.append(target)
        if len(totals_paths) > self.max_folders:
            merged = f"{target}-merged"
            self._write_totals(summed(self._changes(totals_paths)).where("events <> 0"), merged)
            totals_paths = [merged]
        commit = self.spark.createDataFrame(
            [(epoch, current_paths, totals_paths, datetime.now(timezone.utc))], COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return months

    def _write_totals(self, rows: DataFrame, path: str) -> None:
        rows.sortWithinPartitions("periodo").write.mode("errorifexists").option(
            "compression", "zstd"
        ).parquet(path)


def gap_from_totals(totals: DataFrame) -> DataFrame:
    """Gap rows from the stored totals: name, quantities, their differences and the reason."""
    return classify_gap(totals)
