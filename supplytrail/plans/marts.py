"""Mart builds from the raw history: event chain, traceability gap and coverage indicators.

Each build starts from the current version of every id (``latest_version``) and only then applies
stage mapping, grouping or filters, so updates that move a row to another month or item and
replays of old batches are counted once, where they now belong.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.operators.gap import coverage_indicators, event_chain, traceability_gap
from supplytrail.operators.versions import latest_version, loaded_as_of
from supplytrail.sources.warehouse import ts_lit
from supplytrail.specs import StageSpec


def current_by_stage(
    raws: dict[str, DataFrame], stages: tuple[StageSpec, ...] = specs.STAGES
) -> dict[str, DataFrame]:
    """Current rows of each stage's raw table, keyed by stage label."""
    return {s.stage: latest_version(raws[s.table.name]) for s in stages}


def as_of(raws: dict[str, DataFrame], moment: datetime | None) -> dict[str, DataFrame]:
    """The raw histories restricted to rows loaded at or before ``moment`` (all rows if None)."""
    if moment is None:
        return raws
    return {name: loaded_as_of(df, moment) for name, df in raws.items()}


def build_event_chain(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    built_at: datetime,
    privacy: str | None = None,
    pepper: str | None = None,
) -> DataFrame:
    """``insumo_evento``: one event per current source row of the four stages."""
    return event_chain(spark, current_by_stage(raws), built_at, privacy=privacy, pepper=pepper)


def gap_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Gap rows without build time, over the current rows of the given histories."""
    return traceability_gap(current_by_stage(raws))


def build_traceability_gap(raws: dict[str, DataFrame], built_at: datetime) -> DataFrame:
    """``trazabilidad_gap``: per item and month, stage quantities, differences and reason."""
    return gap_rows(raws).withColumn("_built_at", ts_lit(built_at))


def build_coverage_indicators(gap: DataFrame, built_at: datetime) -> DataFrame:
    """``indicador_cobertura``: monthly charted and billed shares of the dispensed quantity."""
    return coverage_indicators(gap).withColumn("_built_at", ts_lit(built_at))
