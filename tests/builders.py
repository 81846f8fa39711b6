"""Small hand-made rows for tests: source rows, raw versions and stage frames.

All codes, names, chart numbers and clinicians here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.specs import TableSpec

UTC = timezone.utc
T0 = datetime(2026, 8, 1, 12, 0, tzinfo=UTC)


def ts(days: float = 0, base: datetime = T0) -> datetime:
    return base + timedelta(days=days)


def source_rows(
    spark: SparkSession, spec: TableSpec, rows: list[tuple]
) -> DataFrame:
    """Rows given as (id, code, name, fecha, cantidad, unidad, own1, own2, updated_at)."""
    fixed = [
        r[:4] + ((None if r[4] is None else Decimal(str(r[4]))),) + r[5:] for r in rows
    ]
    return spark.createDataFrame(fixed, spec.source_schema)


def raw_rows(spark: SparkSession, spec: TableSpec, rows: list[tuple]) -> DataFrame:
    """Rows given as (id, code, name, fecha, cantidad, unidad, own1, own2, updated_at,
    ingested_at, batch_id)."""
    return spark.createDataFrame(
        [r[:4] + (None if r[4] is None else float(r[4]),) + r[5:] for r in rows], spec.raw_schema
    )


def raw_version(
    rid: int,
    code: str,
    fecha: date,
    qty: float,
    updated: datetime,
    loaded: datetime,
    batch: str = "b1",
    name: str = "Insumo",
    own=("x", "y"),
    unit: str = "unidad",
) -> tuple:
    return (rid, code, name, fecha, qty, unit, own[0], own[1], updated, loaded, batch)


def empty_raws(spark: SparkSession) -> dict[str, DataFrame]:
    return {t.name: spark.createDataFrame([], t.raw_schema) for t in specs.SOURCE_TABLES}
