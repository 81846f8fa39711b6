"""Audits of loaded data: sign-off against a trusted report, rejected rows, and source columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import exact, month_start
from supplytrail.operators.quality import rejection_reasons
from supplytrail.specs import TableSpec

COMPARED = ("insumo_codigo", "fecha", "cantidad")


def differing_ids(report: DataFrame, loaded: DataFrame) -> DataFrame:
    """``id, report, raw``: ids that one side lacks or holds with other values, with both sides'
    item, date and quantity (at two decimals). Null equals null; text compares byte for byte."""
    sides = []
    for rows, name in ((report, "report"), (loaded, "raw")):
        values = [F.col(c).cast("decimal(20,2)").alias(c) if c == "cantidad" else F.col(c) for c in COMPARED]
        sides.append(rows.select(specs.KEY, F.struct(*values).alias(name)))
    joined = sides[0].join(sides[1], specs.KEY, "full_outer")
    return joined.where(~F.col("report").eqNullSafe(F.col("raw")))


def signoff(table: str, report: DataFrame, loaded: DataFrame, differing: DataFrame) -> DataFrame:
    """Rows, quantities and differing ids per month of a table, for a trusted report and the loaded
    current rows. An id that moved between months differs in both."""

    def of_side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(month_start("fecha").alias("periodo")).agg(
            F.count("*").alias(f"{name}_rows"), F.sum(exact("cantidad")).alias(f"{name}_cantidad")
        )

    months = F.array_distinct(
        F.array_compact(
            F.array(
                *[
                    F.when(F.col(side).isNotNull(), F.struct(month_start(f"{side}.fecha").alias("periodo")))
                    for side in ("report", "raw")
                ]
            )
        )
    )
    moved = (
        differing.select(specs.KEY, F.inline(months))
        .groupBy("periodo")
        .agg(F.count_distinct(specs.KEY).alias("differing_ids"))
    )
    parts = of_side(report, "report").unionByName(of_side(loaded, "raw"), allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return (
        parts.unionByName(moved, allowMissingColumns=True)
        .groupBy("periodo")
        .agg(
            total("report_rows").alias("report_rows"),
            total("raw_rows").alias("raw_rows"),
            total("report_cantidad").cast("double").alias("report_cantidad"),
            total("raw_cantidad").cast("double").alias("raw_cantidad"),
            total("differing_ids").alias("differing_ids"),
        )
        .select(F.lit(table).alias("table_name"), "*", (F.col("differing_ids") == 0).alias("agreed"))
    )


def quarantine_report(table: str, rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected rows of a table per load and reason: how many, how many of those an earlier load had
    refused already, and how many were loaded later in a newer version.

    Exact copies count once; a row with two faults counts under both.
    """
    seen = Window.partitionBy(specs.KEY, specs.CURSOR)
    newest = raw.groupBy(specs.KEY).agg(F.max(specs.CURSOR).alias("loaded"))
    rows = (
        rejected.distinct()
        .withColumn("repeated", F.min(specs.INGESTED_AT).over(seen) < F.col(specs.INGESTED_AT))
        .join(newest, specs.KEY, "left")
        .withColumn("corrected", F.col("loaded") > F.col(specs.CURSOR))
        .withColumn("reason", F.explode(rejection_reasons(rejected)))
    )
    return (
        rows.groupBy(F.col(specs.BATCH_ID).alias("batch_id"), "reason")
        .agg(
            F.min(specs.INGESTED_AT).alias("ingested_at"),
            F.count("*").alias("rows"),
            F.count_if("repeated").alias("repeated"),
            F.count_if("corrected").alias("corrected"),
        )
        .select(F.lit(table).alias("table_name"), "*")
    )


def source_inventory(spec: TableSpec, source: DataFrame, raw: DataFrame) -> DataFrame:
    """Per source column: gaps and distinct values now, and how its values changed in the history.

    ``overwritten_ids`` counts ids whose stored versions hold several values, null included;
    ``tracks_changes`` tells whether every stored change of a row shows in this column.
    """

    def as_text(name: str) -> Column:
        # Instants as numbers: their text form can be ambiguous where clocks change.
        value = F.unix_micros(name) if name == specs.CURSOR else F.col(name)
        return value.cast("string").alias("value")

    def by_column(values: dict[str, Column]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value) for c, value in values.items()]))

    now = (
        source.select(by_column({c: as_text(c) for c in spec.columns}))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("copies"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
    )
    # The few distinct versions of an id; a struct keeps null among the values.
    versions = raw.select(*spec.columns).distinct().groupBy(F.col(specs.KEY).alias("_id"))
    values = versions.agg(
        F.count("*").alias("versions"),
        *[F.size(F.collect_set(F.struct(c))).cast("long").alias(c) for c in spec.columns],
    )
    changes = (
        values.select("versions", by_column({c: F.col(c).alias("held") for c in spec.columns}))
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("held") > 1).alias("overwritten_ids"),
            F.bool_and(F.col("held") == F.col("versions")).alias("tracks_changes"),
        )
    )
    gone = (
        raw.select(specs.KEY)
        .distinct()
        .join(source.select(specs.KEY), specs.KEY, "left_anti")
        .agg(F.count("*").alias("deleted_ids"))
    )
    deleted = gone.select("deleted_ids", F.explode(F.array(*map(F.lit, spec.columns))).alias("column_name"))
    every = deleted.join(now, "column_name", "left").join(changes, "column_name", "left")
    zero = F.lit(0).cast("long")
    return every.select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "nulls", "distinct_values")],
        F.coalesce((F.col("nulls") == 0) & (F.col("distinct_values") == F.col("row_count")), F.lit(True)).alias(
            "is_key"
        ),
        F.coalesce("overwritten_ids", zero).alias("overwritten_ids"),
        F.coalesce("tracks_changes", F.lit(True)).alias("tracks_changes"),
        "deleted_ids",
    )
