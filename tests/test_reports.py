"""Reports on a few made-up rows, against results worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from builders import raw_rows, raw_version, source_rows, ts

from supplytrail import specs
from supplytrail.operators import logs, quality, reports

GAP = (
    "insumo_codigo string, periodo date, motivo string, qty_compra double, qty_entrega double, "
    "qty_hc double, qty_facturacion double, delta_entrega_hc double"
)


def month(number: int, year: int = 2026) -> date:
    return date(year, number, 1)


def rows_of(df, *names: str) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(*names or df.columns).collect()), key=str)


@pytest.fixture(scope="module")
def gap(spark):
    """Item A has no row for April; item B runs over the end of a year."""
    rows = [
        ("A", month(1), "completo", 10.0, 4.0, 4.0, 4.0, 0.0),
        ("A", month(2), "sin_hc", 0.0, 8.5, 0.0, 9.0, 8.5),
        ("A", month(3), "sin_hc", 1.0, 1.0, 0.0, 0.0, 1.0),
        ("A", month(5), "sin_hc", 5.0, 1.0, 0.0, 1.0, 1.0),
        ("B", month(12, 2025), "sin_entrega", 0.0, 0.0, 3.0, 0.0, -3.0),
        ("B", month(1), "sin_hc", 0.0, 2.0, 0.0, 0.0, 2.0),
        ("B", month(2), "completo", 2.0, 9.0, 0.5, 9.0, 8.5),
    ]
    return spark.createDataFrame(rows, GAP)


def test_stock_balance_runs_over_the_months_of_an_item(gap):
    found = reports.stock_balance(gap).orderBy("insumo_codigo", "periodo").collect()
    assert [(r["insumo_codigo"], r["running_balance"]) for r in found] == [
        ("A", 6.0),
        ("A", -2.5),
        ("A", -2.5),
        ("A", 1.5),
        ("B", 0.0),
        ("B", -2.0),
        ("B", -9.0),
    ]


def test_negative_stock_names_the_earliest_lowest_month(gap):
    assert rows_of(reports.negative_stock_items(gap)) == [
        ("A", month(2), -2.5, month(2), 2),
        ("B", month(1), -9.0, month(2), 2),
    ]


def test_a_missing_month_ends_a_streak_and_a_new_year_does_not(gap):
    assert rows_of(reports.gap_streaks(gap)) == [
        ("A", 2, month(2), month(3), 3),
        ("B", 2, month(12, 2025), month(1), 2),
    ]


def test_reasons_move_between_neighbouring_months_only(gap):
    assert rows_of(reports.reason_transitions(gap)) == [
        ("completo", "sin_hc", 1, 1),
        ("sin_entrega", "sin_hc", 1, 1),
        ("sin_hc", "completo", 1, 1),
        ("sin_hc", "sin_hc", 1, 1),
    ]


def test_item_coverage_divides_totals(gap):
    names = ["insumo_codigo", "months", "complete_months", "qty_entrega", "qty_hc", "cobertura_hc"]
    (a, b) = rows_of(reports.item_coverage(gap), *names)
    assert a[:5] == ("A", 4, 1, 14.5, 4.0) and a[5] == pytest.approx(4 / 14.5, abs=1e-4)
    assert b[:5] == ("B", 3, 1, 11.0, 3.5) and b[5] == pytest.approx(3.5 / 11, abs=1e-4)


def test_top_items_of_a_month_break_ties_by_code(gap):
    top = reports.top_gap_items(gap, k=1).where("periodo = date'2026-02-01'")
    assert rows_of(top, "rank", "insumo_codigo", "delta_entrega_hc") == [(1, "A", 8.5)]


def test_overbilling_lists_the_excess(gap):
    assert rows_of(reports.overbilling_report(gap), "insumo_codigo", "periodo", "excess") == [("A", month(2), 0.5)]


@pytest.fixture(scope="module")
def raw(spark):
    """b1 stored id 1 twice, b2 (never logged) replayed it, b3 brought a newer version and a new id."""
    old, new, day = ts(0), ts(2), date(2026, 8, 1)
    rows = [
        raw_version(1, "A", day, 1, old, ts(1), "b1"),
        raw_version(1, "A", day, 1, old, ts(1), "b1"),
        raw_version(2, "A", day, 5, old, ts(1), "b1"),
        raw_version(1, "A", day, 1, old, ts(2), "b2"),
        raw_version(1, "A", day, 2, new, ts(3), "b3"),
        raw_version(3, "A", day, 7, new, ts(3), "b3"),
    ]
    return raw_rows(spark, specs.COMPRAS, rows)


@pytest.fixture(scope="module")
def load_log(spark):
    rows = [
        ("compras", ts(0), "b1", ts(1), 3),
        ("compras", ts(2), "b3", ts(3), 9),
        ("compras", ts(2), "b4", ts(4), 0),
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, watermark timestamp, last_batch_id string, last_ingested_at timestamp, rows_inserted long",
    )


def test_replays_and_copies_are_told_apart(raw, load_log):
    found = logs.replayed_rows_report({"compras": raw}, load_log)
    assert rows_of(found, "batch_id", "rows", "replayed_versions", "exact_copies", "logged") == [
        ("b1", 3, 0, 1, True),
        ("b2", 1, 1, 0, False),
        ("b3", 2, 0, 0, True),
    ]


def test_batch_audit_compares_the_log_with_stored_rows(raw, load_log):
    found = logs.batch_audit({"compras": raw}, load_log)
    assert rows_of(found, "batch_id", "logged_rows", "raw_rows", "status") == [
        ("b1", 3, 3, "ok"),
        ("b2", None, 1, "unlogged"),
        ("b3", 9, 2, "mismatch"),
        ("b4", 0, 0, "empty"),
    ]


def test_keys_and_updates_that_loads_missed(spark, raw):
    """Id 2 changed below the watermark after its load, 3 was deleted, 4 came late, 5 is still to load."""
    day = date(2026, 8, 1)
    changes = {1: ts(2), 2: ts(1), 4: ts(1), 5: ts(2) + timedelta(seconds=1)}
    source = source_rows(
        spark, specs.COMPRAS, [(i, "A", "Insumo", day, 1, "unidad", "x", "y", at) for i, at in changes.items()]
    )
    missing = quality.missing_keys("compras", source, raw, ts(2))
    assert rows_of(missing, "id", "issue") == [(3, "missing_in_source"), (4, "missing_in_raw")]
    assert rows_of(quality.stale_updates("compras", source, raw, ts(2)), "table_name", "id") == [("compras", 2)]
    check = quality.reconcile("compras", source, raw, ts(2))
    assert rows_of(check, "source_rows", "raw_distinct_ids", "difference", "severity") == [(3, 3, 0, "OK")]
