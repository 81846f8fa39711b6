"""Versions of source rows in the append-only raw history.

The raw history holds one row per load that saw an id: updates add versions and replays repeat a
version under a later load. The *current* row of an id is the one with the highest ``updated_at``,
then the highest ``_ingested_at``; rows equal in both are exact copies of one load's row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.sources.warehouse import ts_lit


def newest_first(cursor: str = specs.CURSOR, loaded: str = specs.INGESTED_AT) -> list[Column]:
    return [F.col(cursor).desc(), F.col(loaded).desc()]


def latest_version(
    raw: DataFrame,
    key: str = specs.KEY,
    cursor: str = specs.CURSOR,
    loaded: str = specs.INGESTED_AT,
) -> DataFrame:
    """One row per id: newest change, then newest load. Replays and exact copies count once.

    ``row_number() == 1`` lets Spark put a per-partition group limit before the shuffle on the id,
    so a heavily replayed id is cut down map-side. Any date or item filter must come after this
    step, because an update can move a row to another month or item.
    """
    w = Window.partitionBy(key).orderBy(*newest_first(cursor, loaded))
    return raw.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def loaded_as_of(raw: DataFrame, moment: datetime, loaded: str = specs.INGESTED_AT) -> DataFrame:
    """The history as it stood at ``moment``: only rows loaded at or before it."""
    return raw.where(F.col(loaded) <= ts_lit(moment))


def versions(raw: DataFrame, columns: list[str], key: str = specs.KEY) -> DataFrame:
    """One row per distinct (id, updated_at) with the columns of its newest load.

    Also reports when the version was first loaded and by how many distinct loads.
    """
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(specs.INGESTED_AT))
    return (
        raw.groupBy(key, specs.CURSOR)
        .agg(
            chosen.alias("_row"),
            F.min(specs.INGESTED_AT).alias("first_ingested_at"),
            F.count_distinct(specs.BATCH_ID).alias("loads"),
        )
        .select(key, specs.CURSOR, "first_ingested_at", "loads", "_row.*")
    )


def version_history(raw: DataFrame, key: str = specs.KEY) -> DataFrame:
    """Validity interval of every version: valid until the next version of the same id."""
    v = versions(raw, ["cantidad", "fecha", "insumo_codigo"], key)
    w = Window.partitionBy(key).orderBy(specs.CURSOR)
    valid_to = F.lead(specs.CURSOR).over(w)
    return v.select(
        key,
        F.col(specs.CURSOR).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "first_ingested_at",
        "loads",
        "cantidad",
        "fecha",
        "insumo_codigo",
    )


def _as_text(c: str, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if dtype == "quantity":
        return F.col(c).cast("decimal(20,2)").cast("string")
    return F.col(c)


def change_log(raw: DataFrame, tracked: list[str], key: str = specs.KEY) -> DataFrame:
    """One row per (id, version, column) whose value differs from the id's previous version.

    Null against a value is a change, null against null is not, and text compares byte for byte.
    Values are rendered as text: dates as yyyy-MM-dd and quantities with two decimals.
    """
    v = versions(raw, tracked, key)
    w = Window.partitionBy(key).orderBy(specs.CURSOR)
    kinds = {
        c: ("date" if c == "fecha" else "quantity" if c == "cantidad" else "text") for c in tracked
    }
    prev = v.select(
        key,
        specs.CURSOR,
        F.row_number().over(w).alias("_n"),
        *[F.col(c) for c in tracked],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    ).where("_n > 1")
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(f"_prev_{c}", kinds[c]).alias("old_value"),
                _as_text(c, kinds[c]).alias("new_value"),
                (~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).alias("_changed"),
            )
            for c in tracked
        ]
    )
    return (
        prev.select(key, specs.CURSOR, F.inline(changes))
        .where("_changed")
        .drop("_changed")
    )


def merge_winners(current: DataFrame, batch: DataFrame, key: str = specs.KEY) -> DataFrame:
    """Upsert a batch into a current-state table: new ids are inserted, older versions replaced.

    A batch row wins when its ``updated_at`` is greater, or equal with a greater or equal
    ``_ingested_at``. Merging the same batch twice changes nothing, and merging batches in any
    grouping gives the same table as merging them one by one in load order.
    """
    return latest_version(current.unionByName(batch), key)
