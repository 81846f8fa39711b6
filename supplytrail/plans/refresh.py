"""The daily run and the incremental gap refresh.

``refresh_warehouse`` snapshots the source sizes, loads the four tables, reconciles each against
raw, gates on the result and rebuilds the three marts, each published whole. Only counts,
watermarks and verdicts reach the Spark driver.

``refresh_gap_months`` folds new raw rows into a gap store, which withdraws the contribution of
each replaced version (an update can move a row to another month or item), and publishes a
version that rewrites only the months touched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.operators.gap import checked_pepper, gap_from_events, privacy_enabled
from supplytrail.operators.quality import quality_gate, reconcile, source_counts_snapshot
from supplytrail.plans import marts as plan
from supplytrail.plans.gap_store import GapStore, gap_from_totals, stage_versions
from supplytrail.plans.loads import EPOCH, incremental_load
from supplytrail.plans.publish import publish_mart, publish_months
from supplytrail.sources.warehouse import Warehouse, from_micros, ts_lit

RUN_SUMMARY_SCHEMA = (
    "table_name string, rows_loaded bigint, watermark timestamp, source_rows bigint, "
    "raw_distinct_ids bigint, severity string, marts_published boolean"
)


CHECKS_SCHEMA = (
    "table_name string, watermark timestamp, source_rows bigint, raw_distinct_ids bigint, "
    "difference bigint, severity string, passed boolean, checked_at timestamp, "
    "run_id string"
)


class RunBlocked(RuntimeError):
    """Raised when the quality gate stops a run; the published marts were left unchanged."""


@dataclass(frozen=True)
class RunOptions:
    privacy: str | None = None
    pepper: str | None = None
    fail_when_blocked: bool = True


def newest_changes(sources: dict[str, DataFrame]) -> dict[str, datetime]:
    """The newest ``updated_at`` of every source table, the epoch for one without any."""
    parts = [
        rows.agg(F.max(F.unix_micros(specs.CURSOR)).alias("newest")).withColumn("name", F.lit(name))
        for name, rows in sources.items()
    ]
    found = reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: EPOCH if r["newest"] is None else from_micros(r["newest"]) for r in found}


def rebuild_marts(
    spark: SparkSession, warehouse: Warehouse, at: datetime, options: RunOptions = RunOptions()
) -> None:
    """Build the three marts from the whole raw history and publish each when it is complete."""
    history = {s.name: warehouse.raw(spark, s) for s in specs.SOURCE_TABLES}
    events = plan.build_event_chain(spark, history, at, options.privacy, options.pepper)
    publish_mart(spark, warehouse, specs.MART_EVENTS, events, by_month="fecha")
    published_events = warehouse.read_mart(spark, specs.MART_EVENTS, specs.EVENT_SCHEMA)
    gap = gap_from_events(published_events).withColumn("_built_at", ts_lit(at))
    publish_mart(spark, warehouse, specs.MART_GAP, gap, by_month="periodo")
    published_gap = warehouse.read_mart(spark, specs.MART_GAP, specs.GAP_SCHEMA)
    indicators = plan.build_coverage_indicators(published_gap, at)
    publish_mart(spark, warehouse, specs.MART_INDICATORS, indicators)


def refresh_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    sources: dict[str, DataFrame],
    at: datetime,
    batch_ids: dict[str, str],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """The daily run. Returns one summary row per source table.

    Marts are rebuilt from the whole raw history even when nothing new arrived, and only when no
    table reconciles with an ERROR; otherwise the previous marts stay published and the run
    raises after recording its checks, unless ``fail_when_blocked`` is off.
    """
    if privacy_enabled(options.privacy):
        # Refuse a blank pepper before any job starts.
        checked_pepper(options.pepper)

    warehouse.append_source_counts(source_counts_snapshot(sources, at))
    # Partitions of a database are read at different moments. A change made after this point waits
    # for the next run, so no partition moves the watermark past a change another one missed.
    newest = newest_changes(sources)
    loaded = {}
    for spec in specs.SOURCE_TABLES:
        loaded[spec.name] = incremental_load(
            spark,
            warehouse,
            sources[spec.name],
            spec,
            at,
            batch_ids[spec.name],
            upper=newest[spec.name],
        )

    checks = None
    for spec in specs.SOURCE_TABLES:
        one = reconcile(
            spec.name, sources[spec.name], warehouse.raw(spark, spec), loaded[spec.name].watermark
        )
        checks = one if checks is None else checks.unionByName(one)
    # A run repeated at the same time is judged by its own checks.
    run_id = uuid.uuid4().hex
    checks_path = warehouse.path("state", "quality_checks")
    checks.withColumn("checked_at", ts_lit(at)).withColumn("run_id", F.lit(run_id)).coalesce(
        1
    ).write.mode("append").parquet(checks_path)
    recorded = (
        spark.read.schema(CHECKS_SCHEMA).parquet(checks_path).where(F.col("run_id") == run_id)
    )
    gate = quality_gate(recorded).first()
    proceed = bool(gate["proceed"])

    if proceed:
        rebuild_marts(spark, warehouse, at, options)
    elif options.fail_when_blocked:
        raise RunBlocked(f"{gate['error_tables']} table(s) failed reconciliation")

    rows = spark.createDataFrame(
        [(name, r.rows) for name, r in loaded.items()], "table_name string, rows_loaded bigint"
    )
    return rows.join(recorded, on="table_name").select(
        "table_name",
        "rows_loaded",
        "watermark",
        "source_rows",
        "raw_distinct_ids",
        "severity",
        F.lit(proceed).alias("marts_published"),
    )


def refresh_gap_months(
    spark: SparkSession,
    warehouse: Warehouse,
    store: GapStore,
    batches: dict[str, DataFrame],
    built_at: datetime,
    sequence: int,
) -> DataFrame:
    """Fold new raw batches into the gap store and republish only the months they touched.

    The store withdraws the contribution of every version a batch replaces (also when the update
    moved the row to another month or item) and adds the new one, so the touched months are those
    of the new rows and of the versions they replaced. Their gap rows are rebuilt from the stored
    totals of those months alone; untouched months keep their published folders. The result
    equals a full rebuild over all rows. Work is proportional to the batch and the touched months.
    """
    months = store.apply(stage_versions(batches), sequence)
    rebuilt = gap_from_totals(store.totals(months)).withColumn(
        "_built_at", ts_lit(built_at)
    )
    return publish_months(spark, warehouse, specs.MART_GAP, rebuilt, months, by_month="periodo")
