"""Row-level steps of a load: cursor filter, declared types, lineage columns, write order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.sources.warehouse import ts_lit
from supplytrail.specs import TableSpec


def changed_since(
    watermark: datetime, upper: datetime | None = None, cursor: str = specs.CURSOR
) -> Column:
    """Changed strictly after the watermark, and at or before ``upper`` when given."""
    changed = F.col(cursor) > ts_lit(watermark)
    if upper is not None:
        changed = changed & (F.col(cursor) <= ts_lit(upper))
    return changed


def incremental_extract(
    source: DataFrame,
    watermark: datetime,
    upper: datetime | None = None,
    cursor: str = specs.CURSOR,
) -> DataFrame:
    """Rows changed strictly after the watermark (and at or before ``upper`` when given).

    A plain comparison with a literal, so the filter reaches the Parquet scan or the database
    query as a pushed filter. Rows at or below the watermark are never taken.
    """
    return source.where(changed_since(watermark, upper, cursor))


def normalize_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in order, with the two-decimal quantity stored as a double."""
    return rows.select(
        *[F.col(c).cast("double").alias(c) if c == "cantidad" else F.col(c) for c in spec.columns]
    )


def stamp_lineage(rows: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """Add the load time and batch id, constant for the whole batch."""
    return rows.withColumns(
        {specs.INGESTED_AT: ts_lit(at), specs.BATCH_ID: F.lit(batch_id)}
    )


def watermark_advance(previous: datetime, batch_max: datetime | None) -> datetime:
    """The watermark after a batch: the greater of the previous one and the batch's newest
    change. The batch's newest change is observed while the batch is written."""
    return previous if batch_max is None else max(previous, batch_max)


def cluster_rows(rows: DataFrame, sort_keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Order rows within each write task, so files carry tight min/max statistics per key."""
    return rows.sortWithinPartitions(*sort_keys)
