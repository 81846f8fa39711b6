"""Plan shape: pushed filters, pruned columns, map-side limits and no Python in hot paths."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from builders import source_rows
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.jobs.common import raws, tables
from supplytrail.jobs.trails import recall_trace
from supplytrail.operators.quality import loadable, missing_keys, rejection_reasons, valid_rows
from supplytrail.operators.versions import latest_version
from supplytrail.plans import marts as plan
from supplytrail.sources.tables import TableSet
from supplytrail.sources.warehouse import ts_lit


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf001):
    src = tables(spark, sf001).source(specs.COMPRAS)
    delta = src.where(src.updated_at > ts_lit(datetime(2026, 12, 1, tzinfo=timezone.utc)))
    text = plan_text(delta)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in text


def test_the_checks_of_required_columns_reach_the_scan(spark, sf001):
    text = plan_text(valid_rows(tables(spark, sf001).source(specs.COMPRAS)))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(insumo_codigo)" in text
    assert "lambdafunction" not in text


def test_a_row_is_loadable_exactly_without_a_reason_against_it(spark):
    row = "struct(id, 'A' AS insumo_codigo, DATE'2026-08-01' AS fecha, cantidad, TIMESTAMP'2026-08-01' AS updated_at)"
    values = "(1L, 2.5D), (null, 2.5D), (3L, null), (4L, double('NaN')), (5L, 0.001D), (6L, 1e12D), (null, null)"
    rows = spark.sql(f"SELECT inline(array({row})) FROM VALUES {values} AS t(id, cantidad)")
    judged = rows.select("id", "cantidad", loadable().alias("fits"), F.size(rejection_reasons(rows)).alias("reasons"))
    assert all(r["fits"] == (r["reasons"] == 0) for r in judged.collect())
    assert [r["id"] for r in judged.where("fits").collect()] == [1]


def test_gap_plan_prunes_and_stays_in_the_jvm(spark, sf001):
    gap = plan.gap_rows(raws(spark, sf001))
    text = plan_text(gap)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "proveedor" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan_text(latest_version(tables(spark, sf001).raw(specs.COMPRAS)))


def test_top_items_limit_before_shuffle(spark, sf001):
    from supplytrail.operators.reports import top_gap_items

    text = plan_text(top_gap_items(plan.gap_rows(raws(spark, sf001))))
    assert "WindowGroupLimit" in text


def test_gap_aggregation_is_partial_before_its_shuffle(spark, sf001):
    """A hot item is pre-aggregated in every input partition before rows move."""
    plan_string = plan_text(plan.gap_rows(raws(spark, sf001)))
    final, _, partial = plan_string.partition("Exchange hashpartitioning(insumo_codigo")
    assert "Aggregate" in partial.split("Exchange")[0]
    assert "Aggregate" in final


def test_ids_of_source_and_raw_are_shuffled_once_each(spark, sf001):
    given = tables(spark, sf001)
    missing = missing_keys("compras", given.source(specs.COMPRAS), given.raw(specs.COMPRAS), datetime.now(timezone.utc))
    assert plan_text(missing).count("Exchange hashpartitioning(id") == 2


def test_a_recall_trace_sorts_ids_without_their_texts(spark, sf001):
    text = plan_text(recall_trace(spark, sf001))
    sorted_rows = re.findall(r"struct\(([^)]*)\) AS (?:lot|use)#", text)
    assert sorted_rows and not [row for row in sorted_rows if "proveedor" in row or "sector_destino" in row]


def test_a_renamed_column_is_an_error(spark, scratch):
    path = f"{scratch}/compras.parquet"
    source_rows(spark, specs.COMPRAS, []).withColumnRenamed("cantidad", "qty").write.parquet(path)
    with pytest.raises(ValueError, match="cantidad"):
        TableSet(spark, scratch).source(specs.COMPRAS)
