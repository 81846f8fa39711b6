"""Reports over the load log, the source count log and the batches in the raw history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import hours_between
from supplytrail.sources.warehouse import ts_lit

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def table_list(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "table_name string")


def current_watermarks(state: DataFrame) -> DataFrame:
    """Per table in the load log: the watermark of the most recently written row.

    "Most recent" is the greatest ``last_ingested_at``, then the greatest watermark. That row
    wins even when an older watermark was written later on purpose (a rewind).
    """
    order = F.struct("last_ingested_at", "watermark")
    return state.groupBy("table_name").agg(
        F.max_by("watermark", order).alias("watermark"),
        F.max_by("last_batch_id", order).alias("last_batch_id"),
        F.max("watermark").alias("_highest"),
    )


def watermark_lookup(spark: SparkSession, state: DataFrame, tables: list[str]) -> DataFrame:
    """Extraction watermark per named table; 1970-01-01 UTC for a table never loaded."""
    found = current_watermarks(state)
    return table_list(spark, tables).join(found, on="table_name", how="left").select(
        "table_name",
        F.coalesce("watermark", ts_lit(EPOCH)).alias("watermark"),
        "last_batch_id",
        F.coalesce(F.col("watermark") < F.col("_highest"), F.lit(False)).alias("rewound"),
    )


def watermark_history(state: DataFrame) -> DataFrame:
    """The load log per table in write order, flagging rewinds and the time between loads.

    The first row of a table has no previous row, so its previous watermark, rewind flag and
    hours since the previous load are null.
    """
    rows = state.dropDuplicates()
    w = Window.partitionBy("table_name").orderBy("last_ingested_at", "watermark", "last_batch_id")
    prev_wm = F.lag("watermark").over(w)
    prev_at = F.lag("last_ingested_at").over(w)
    return rows.select(
        "table_name",
        "last_ingested_at",
        "last_batch_id",
        "watermark",
        prev_wm.alias("prev_watermark"),
        (F.col("watermark") < prev_wm).alias("rewind"),
        hours_between(F.col("last_ingested_at"), prev_at).alias("hours_since_prev"),
    )


def recent_row_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    """The newest n count snapshots; planned as a single top-n, not a full sort."""
    return counts.orderBy(F.desc("captured_at"), F.asc("table_name")).limit(n)


def source_growth(counts: DataFrame) -> DataFrame:
    """Change of each table's size since its previous capture, flagging shrinkage.

    Repeated log rows count once. When one capture logged two different counts, both rows stay
    and both are compared with the previous capture, whose count is its largest one.
    """
    rows = counts.dropDuplicates(["table_name", "captured_at", "row_count"])
    per_capture = rows.groupBy("table_name", "captured_at").agg(
        F.max("row_count").alias("_count_at")
    )
    w = Window.partitionBy("table_name").orderBy("captured_at")
    previous = per_capture.select(
        "table_name", "captured_at", F.lag("_count_at").over(w).alias("prev_count")
    )
    change = F.col("row_count") - F.col("prev_count")
    return rows.join(previous, on=["table_name", "captured_at"]).select(
        "table_name",
        "captured_at",
        "row_count",
        "prev_count",
        change.alias("change"),
        (change < 0).alias("shrank"),
    )


def load_latency(raws: dict[str, DataFrame], late_hours: float = 48.0) -> DataFrame:
    """Per table and load: how long changes waited before the load picked them up.

    A load stores one row per id, so rows repeated under one batch and id are exact copies of a
    chunk stored twice and count once.
    """
    frames = []
    for name, raw in raws.items():
        wait = hours_between(specs.INGESTED_AT, specs.CURSOR)
        frames.append(
            raw.dropDuplicates([specs.BATCH_ID, specs.KEY]).select(
                F.lit(name).alias("table_name"),
                F.col(specs.BATCH_ID).alias("batch_id"),
                wait.alias("_h"),
            )
        )
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_h").alias("min_hours"),
        F.max("_h").alias("max_hours"),
        F.avg("_h").alias("avg_hours"),
        F.count_if(F.col("_h") > F.lit(late_hours)).alias("late_rows"),
    )


def logged_batches(state: DataFrame) -> DataFrame:
    return state.select("table_name", F.col("last_batch_id").alias("batch_id")).distinct()


def replayed_rows_report(raws: dict[str, DataFrame], state: DataFrame) -> DataFrame:
    """Per table and batch: rows, versions already stored by an earlier load, and exact copies.

    Rows are first collapsed per (batch, id, updated_at) with partial aggregation, so a large
    group of copies shrinks before it moves; the earliest load of each version is then found over
    those collapsed rows (one per load that stored the version).
    """
    frames = [
        raw.groupBy(
            F.lit(name).alias("table_name"),
            F.col(specs.BATCH_ID).alias("batch_id"),
            specs.KEY,
            specs.CURSOR,
        ).agg(F.count(F.lit(1)).alias("_n"), F.min(specs.INGESTED_AT).alias("_at"))
        for name, raw in raws.items()
    ]
    per_version = frames[0]
    for f in frames[1:]:
        per_version = per_version.unionByName(f)
    first_load = F.min("_at").over(Window.partitionBy("table_name", specs.KEY, specs.CURSOR))
    marked = per_version.withColumn("_replayed", F.col("_at") > first_load)
    per_batch = marked.groupBy("table_name", "batch_id").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_replayed"), F.col("_n"))), F.lit(0)).alias(
            "replayed_versions"
        ),
        F.count(F.lit(1)).alias("_versions"),
    )
    logged = logged_batches(state).withColumn("logged", F.lit(True))
    return per_batch.join(logged, on=["table_name", "batch_id"], how="left").select(
        "table_name",
        "batch_id",
        "rows",
        F.col("replayed_versions").cast("bigint").alias("replayed_versions"),
        (F.col("rows") - F.col("_versions")).alias("exact_copies"),
        F.coalesce("logged", F.lit(False)).alias("logged"),
    )


def batch_audit(raws: dict[str, DataFrame], state: DataFrame) -> DataFrame:
    """Each load-log row against the raw rows of its batch, and batches stored without one."""
    frames = [
        raw.groupBy(F.col(specs.BATCH_ID).alias("batch_id")).agg(
            F.count(F.lit(1)).alias("raw_rows"), F.max(specs.CURSOR).alias("max_updated_at")
        ).withColumn("table_name", F.lit(name))
        for name, raw in raws.items()
    ]
    stored = frames[0]
    for f in frames[1:]:
        stored = stored.unionByName(f)
    logged = state.groupBy("table_name", F.col("last_batch_id").alias("batch_id")).agg(
        F.sum("rows_inserted").alias("logged_rows"),
        F.max("watermark").alias("watermark"),
        F.lit(True).alias("_logged"),
    )
    joined = logged.join(stored, on=["table_name", "batch_id"], how="full_outer")
    raw_rows = F.coalesce("raw_rows", F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("_logged").isNull(), "unlogged")
        .when(raw_rows == 0, "empty")
        .when(F.col("logged_rows") != raw_rows, "mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "table_name",
        "batch_id",
        "logged_rows",
        raw_rows.alias("raw_rows"),
        "max_updated_at",
        "watermark",
        status.alias("status"),
    )
