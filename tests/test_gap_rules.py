"""Gap reasons, exact sums and indicators on hand-made rows, including the small hospital seed."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from builders import raw_rows, raw_version

from supplytrail import specs
from supplytrail.operators.gap import coverage_indicators
from supplytrail.plans import marts as plan

UTC = timezone.utc
LOADED = datetime(2026, 9, 1, 9, 0, tzinfo=UTC)


def _raws(spark, per_stage: dict[str, list[tuple]]) -> dict:
    out = {}
    for stage in specs.STAGES:
        out[stage.table.name] = raw_rows(spark, stage.table, per_stage.get(stage.stage, []))
    return out


def _rows(code: str, quantities: list[float], start_id: int) -> list[tuple]:
    day = date(2026, 8, 10)
    return [
        raw_version(start_id + i, code, day, q, LOADED - timedelta(days=1), LOADED)
        for i, q in enumerate(quantities)
    ]


EDGE_CASES = [
    # purchased, dispensed, charted, billed, expected reason
    ([], [], [5], [], "sin_entrega"),
    ([10], [10], [], [], "no_registrado_hc_ni_facturacion"),
    ([10], [10], [], [7], "no_registrado_hc"),
    ([10], [10], [10], [], "no_registrado_facturacion"),
    ([10], [10], [10], [12], "discrepancia"),
    ([], [10], [10], [10], "completo"),
    ([10], [10], [10.0005], [10], "completo"),
    ([10], [0.1, 0.2, -0.3], [], [], "sin_entrega"),
]


def test_every_reason(spark):
    per_stage = {s.stage: [] for s in specs.STAGES}
    expected = {}
    for n, (bought, given, charted, billed, reason) in enumerate(EDGE_CASES):
        code = f"EDGE-{n}"
        expected[code] = reason
        stages = ("compra", "entrega_farmacia", "hc", "facturacion")
        for stage, qs in zip(stages, (bought, given, charted, billed)):
            per_stage[stage] += _rows(code, qs, 1000 * n + 100 * len(per_stage[stage]) + 1)
    gap = plan.gap_rows(_raws(spark, per_stage)).collect()
    got = {r["insumo_codigo"]: r["motivo"] for r in gap}
    assert got == expected
    over = next(r for r in gap if r["insumo_codigo"] == "EDGE-4")
    assert over["delta_entrega_facturacion"] == -2.0
    exact_zero = next(r for r in gap if r["insumo_codigo"] == "EDGE-7")
    assert exact_zero["qty_entrega"] == 0.0


def test_over_billing_coverage_is_not_capped(spark):
    per_stage = {
        "entrega_farmacia": _rows("OVER", [10], 1),
        "hc": _rows("OVER", [10], 1),
        "facturacion": _rows("OVER", [12], 1),
    }
    ind = coverage_indicators(plan.gap_rows(_raws(spark, per_stage)))
    values = {r["indicador"]: r["valor"] for r in ind.collect()}
    assert values == {"cobertura_hc": 1.0, "cobertura_facturacion": pytest.approx(1.2)}


def test_two_names_for_one_item_keep_the_smallest(spark):
    rows = _rows("NAMED", [1, 2], 1)
    rows[0] = rows[0][:2] + ("zeta",) + rows[0][3:]
    rows[1] = rows[1][:2] + ("Alfa",) + rows[1][3:]
    gap = plan.gap_rows(_raws(spark, {"compra": rows})).collect()
    assert [r["insumo_nombre"] for r in gap] == ["Alfa"]


# Two wards' worth of three items over two months. All values are made up for the test, and the
# expected results are worked out by hand from this table: (item, month, day, stage, quantity).
TRAIL = [
    ("GUA-M", 3, 2, "compras", 90),
    ("GUA-M", 3, 9, "entregas_farmacia", 25),
    ("GUA-M", 3, 19, "entregas_farmacia", 15),
    ("GUA-M", 3, 9, "hc_registros", 25),
    ("GUA-M", 3, 19, "hc_registros", 15),
    ("GUA-M", 3, 30, "facturacion", 40),
    ("GUA-M", 4, 7, "entregas_farmacia", 10),
    ("VEN-10", 3, 5, "compras", 30),
    ("VEN-10", 4, 8, "entregas_farmacia", 12),
    ("VEN-10", 4, 8, "hc_registros", 9),
    ("VEN-10", 4, 28, "facturacion", 12),
    ("SON-14", 4, 14, "entregas_farmacia", 3),
    ("SON-14", 4, 15, "facturacion", 3),
]


def test_marts_of_a_small_hospital(spark):
    rows = {table.name: [] for table in specs.SOURCE_TABLES}
    for n, (item, month, day, table, quantity) in enumerate(TRAIL, start=1):
        on = date(2025, month, day)
        changed = datetime(2025, month, day, 20, tzinfo=UTC)
        rows[table].append(
            (n, item, item, on, quantity, "unidad", "uno", "dos", changed, LOADED, "b1")
        )
    raws = {name: raw_rows(spark, specs.TABLES_BY_NAME[name], given) for name, given in rows.items()}
    built = datetime(2025, 5, 2, 7, tzinfo=UTC)
    assert plan.build_event_chain(spark, raws, built).count() == len(TRAIL)
    fields = ("qty_compra", "qty_entrega", "qty_hc", "qty_facturacion", "motivo")
    gap = {
        (r["insumo_codigo"], r["periodo"].month): tuple(r[f] for f in fields)
        for r in plan.gap_rows(raws).collect()
    }
    assert gap == {
        ("GUA-M", 3): (90, 40, 40, 40, "completo"),
        ("GUA-M", 4): (0, 10, 0, 0, "no_registrado_hc_ni_facturacion"),
        ("VEN-10", 3): (30, 0, 0, 0, "sin_entrega"),
        ("VEN-10", 4): (0, 12, 9, 12, "discrepancia"),
        ("SON-14", 4): (0, 3, 0, 3, "no_registrado_hc"),
    }
    indicators = plan.build_coverage_indicators(plan.gap_rows(raws), built).collect()
    assert {
        (r["indicador"], r["periodo"].month): (r["numerador"], r["denominador"], r["valor"])
        for r in indicators
    } == {
        ("cobertura_hc", 3): (40, 40, 1),
        ("cobertura_facturacion", 3): (40, 40, 1),
        ("cobertura_hc", 4): (9, 25, pytest.approx(0.36)),
        ("cobertura_facturacion", 4): (15, 25, pytest.approx(0.6)),
    }
