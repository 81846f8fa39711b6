"""Data-quality checks: source validation, reconciliation, the quality gate and key-level detail.

Reconciliation compares counts, as the nightly check does: how many source rows sit at or below
the watermark against how many distinct ids raw holds. The key-level reports list the ids behind
a verdict, since a missing row and a deleted row cancel out in the counts.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.sources.warehouse import ts_lit

QUANTITY_TYPE = "decimal(12,2)"


def rejection_reasons(source: DataFrame) -> F.Column:
    """Array of the rules a source row fails: ``null_<column>`` or ``bad_cantidad``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in specs.REQUIRED_COLUMNS]
    checks.append(F.when(F.col("cantidad").isNotNull() & ~fits_quantity(), F.lit("bad_cantidad")))
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def fits_quantity() -> F.Column:
    """Whether the quantity is set and keeps its value in the declared type; never null."""
    q = F.col("cantidad")
    return F.coalesce(q.try_cast(QUANTITY_TYPE) == q, F.lit(False))


def loadable() -> F.Column:
    """Whether a source row passes every rule; never null.

    The same rules as ``rejection_reasons`` as plain conditions, which the scan can apply itself.
    """
    return reduce(and_, [F.col(c).isNotNull() for c in specs.REQUIRED_COLUMNS]) & fits_quantity()


def valid_rows(source: DataFrame) -> DataFrame:
    """Source rows that can be loaded."""
    return source.where(loadable())


def rejected_rows(source: DataFrame, table: str, at: datetime) -> DataFrame:
    """Source rows that cannot be loaded, in full, one row per failed rule, with the load time.

    The quantity becomes text, since it may fit no declared type.
    """
    reasons = F.explode(rejection_reasons(source)).alias("_reason")
    return source.where(~loadable()).select("*", reasons).withColumn("cantidad", F.col("cantidad").cast("string")).select(
        "*",
        F.lit(table).alias("_table_name"),
        ts_lit(at).alias("_quarantined_at"),
    )


def count_to_watermark(source: DataFrame, watermark: datetime) -> DataFrame:
    """One row: source rows changed at or below the watermark (null cursors not counted)."""
    return source.agg(
        F.count_if(F.col(specs.CURSOR) <= ts_lit(watermark)).alias("source_rows")
    )


def distinct_keys(raw: DataFrame, key: str = specs.KEY) -> DataFrame:
    """One row: the exact number of distinct ids across all versions and loads."""
    return raw.agg(F.count_distinct(key).alias("raw_distinct_ids"))


def reconcile(
    table: str, source: DataFrame, raw: DataFrame, watermark: datetime
) -> DataFrame:
    """Source rows at or below the watermark against distinct ids in raw, for one table.

    Fewer ids in raw is an ERROR (rows were lost), more is a WARN (ids deleted at the source).
    The exact distinct count is required, since an estimate would turn a single missing row into
    noise. The two counts are partial aggregates of each side, stacked and combined in one final
    aggregation, so no join is needed.
    """
    wm = ts_lit(watermark)
    none = F.lit(None).cast("bigint")
    src = count_to_watermark(source, watermark).select(
        "source_rows", none.alias("raw_distinct_ids")
    )
    ids = distinct_keys(raw).select(none.alias("source_rows"), "raw_distinct_ids")
    both = src.unionByName(ids).agg(
        F.max("source_rows").alias("source_rows"),
        F.max("raw_distinct_ids").alias("raw_distinct_ids"),
    )
    diff = F.col("raw_distinct_ids") - F.col("source_rows")
    severity = F.when(diff < 0, "ERROR").when(diff > 0, "WARN").otherwise("OK")
    return both.select(
        F.lit(table).alias("table_name"),
        wm.alias("watermark"),
        "source_rows",
        "raw_distinct_ids",
        diff.alias("difference"),
        severity.alias("severity"),
        (severity == "OK").alias("passed"),
    )


def quality_gate(checks: DataFrame) -> DataFrame:
    """Whether the mart rebuild may run: any ERROR blocks it, warnings do not."""
    return checks.agg(
        F.count_if(F.col("severity") == "ERROR").alias("error_tables"),
        F.count_if(F.col("severity") == "WARN").alias("warn_tables"),
    ).withColumn("proceed", F.col("error_tables") == 0)


def missing_keys(
    table: str, source: DataFrame, raw: DataFrame, watermark: datetime
) -> DataFrame:
    """Ids behind a reconciliation verdict: those without a partner in one full join on the id."""
    stored = raw.groupBy(specs.KEY).agg(F.max(specs.CURSOR).alias("_stored")).withColumn("_in_raw", F.lit(True))
    given = source.select(specs.KEY, specs.CURSOR, F.lit(True).alias("_in_source"))
    lost = F.col("_in_raw").isNull() & (F.col(specs.CURSOR) <= ts_lit(watermark))
    gone = F.col("_in_source").isNull()
    return (
        given.join(stored, on=specs.KEY, how="full_outer")
        .where(lost | gone)
        .select(
            F.lit(table).alias("table_name"),
            specs.KEY,
            F.when(gone, "missing_in_source").otherwise("missing_in_raw").alias("issue"),
            F.when(gone, F.col("_stored")).otherwise(F.col(specs.CURSOR)).alias(specs.CURSOR),
        )
    )


def stale_updates(
    table: str, source: DataFrame, raw: DataFrame, watermark: datetime
) -> DataFrame:
    """Source rows changed at or below the watermark after the newest version raw holds.

    Such a change was committed after the load that passed its timestamp, so the cursor alone
    will never pick it up.
    """
    newest = raw.groupBy(specs.KEY).agg(F.max(specs.CURSOR).alias("raw_updated_at"))
    return (
        source.where(F.col(specs.CURSOR) <= ts_lit(watermark))
        .select(specs.KEY, F.col(specs.CURSOR).alias("source_updated_at"))
        .join(newest, on=specs.KEY, how="inner")
        .where(F.col("source_updated_at") > F.col("raw_updated_at"))
        .select(F.lit(table).alias("table_name"), specs.KEY, "source_updated_at", "raw_updated_at")
    )


def expect_counts(
    spark: SparkSession, counts: dict[str, int | None], expected: list[tuple[str, int | None]]
) -> DataFrame:
    """Each expectation against a table's row count; a missing table counts 0 rows.

    ``counts`` holds the measured row counts (None for a missing table); an expectation of None
    means "at least one row".
    """
    rows = []
    for name, want in expected:
        n = counts.get(name) or 0
        passed = (n == want) if want is not None else (n > 0)
        rows.append((name, n, want, passed))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, expected bigint, passed boolean"
    )


def count_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables in one job, as (table_name, row_count)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_counts_snapshot(sources: dict[str, DataFrame], captured_at: datetime) -> DataFrame:
    """Row count of every source table under one capture time, every row counted."""
    return count_tables(sources).select(
        ts_lit(captured_at).alias("captured_at"), "table_name", "row_count"
    )
