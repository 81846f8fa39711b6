"""Repairing, restoring and verifying warehouses over small hand-made tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from builders import raw_rows, raw_version, source_rows, ts

from supplytrail import specs
from supplytrail.jobs import recovery as jobs
from supplytrail.jobs.common import batch_id_for
from supplytrail.operators import audits, trails
from supplytrail.plans import archive as A
from supplytrail.plans import recovery
from supplytrail.plans.loads import incremental_load, watermark_of
from supplytrail.sources.warehouse import Warehouse

AT = datetime(2026, 9, 1, tzinfo=timezone.utc)
DAY = date(2026, 8, 3)


def source(rid, updated, qty=5, code="ITM-1"):
    return (rid, code, "Guante", DAY, qty, "unidad", "x", "y", updated)


def stored_rows(spark, wh, spec):
    return sorted(map(str, wh.raw(spark, spec).collect()))


def test_repair_loads_what_the_cursor_missed_and_nothing_twice(spark, scratch):
    spec, wh = specs.COMPRAS, Warehouse(scratch)
    first = source_rows(spark, spec, [source(1, ts(5)), source(2, ts(5))])
    incremental_load(spark, wh, first, spec, AT, "b1")
    # Committed late: a new id, an update and an older change, all below the watermark but for one.
    now = source_rows(
        spark, spec, [source(1, ts(6), 9), source(2, ts(4)), source(3, ts(1)), source(4, ts(1), None)]
    )
    columns = ("loaded_new", "loaded_updates", "unloadable")
    found = recovery.load_missed_changes(spark, wh, now, spec, AT + timedelta(days=1), "b2").first()
    assert [found[c] for c in columns] == [1, 1, 1]
    assert watermark_of(spark, wh, spec.name) == ts(6)
    before = stored_rows(spark, wh, spec)
    again = recovery.load_missed_changes(spark, wh, now, spec, AT + timedelta(days=2), "b3").first()
    assert [again[c] for c in columns] == [0, 0, 1]
    assert stored_rows(spark, wh, spec) == before
    assert wh.quarantine(spark, spec).count() == 1


def test_repair_of_old_changes_keeps_the_watermark(spark, scratch):
    spec, wh = specs.COMPRAS, Warehouse(scratch)
    incremental_load(spark, wh, source_rows(spark, spec, [source(1, ts(5))]), spec, AT, "b1")
    late = source_rows(spark, spec, [source(1, ts(5)), source(2, ts(1))])
    recovery.load_missed_changes(spark, wh, late, spec, AT + timedelta(days=1), "b2")
    assert watermark_of(spark, wh, spec.name) == ts(5)


def filled_archive(spark, root):
    """An archive of two batches per table, one row stored twice."""
    wh = Warehouse(root)
    given = {}
    for spec in specs.SOURCE_TABLES:
        rows = [raw_version(i, "ITM-1", DAY, i, ts(i), AT + timedelta(days=i % 2), f"b{i % 2}") for i in range(1, 6)]
        given[spec.name] = raw_rows(spark, spec, [*rows, rows[0]])
        A.export_archive(spark, wh, given[spec.name], spec)
    return wh, given


def test_restore_can_be_stopped_and_repeated(spark, scratch):
    wh, given = filled_archive(spark, scratch)
    # A first attempt that stopped after two tables.
    for spec in specs.SOURCE_TABLES[:2]:
        recovery.restore_table(spark, wh, spec).collect()
    found = {row["table_name"]: row for row in jobs.restore_warehouse(spark, wh).collect()}
    for spec in specs.SOURCE_TABLES:
        assert stored_rows(spark, wh, spec) == sorted(map(str, given[spec.name].collect()))
        row = found[spec.name]
        assert (row["batches"], row["raw_rows"], row["events"], row["cantidad"]) == (2, 6, 5, 15.0)
        assert watermark_of(spark, wh, spec.name) == ts(5)
        assert wh.ingest_state(spark).where(f"table_name = '{spec.name}'").count() == 2
    assert all(row["passed"] for row in recovery.verify_warehouse(spark, wh).collect())


def test_verification_reports_every_table_and_then_fails(spark, scratch):
    wh, _ = filled_archive(spark, scratch)
    recovery.restore_table(spark, wh, specs.COMPRAS).collect()
    with pytest.raises(recovery.VerificationFailed) as failure:
        recovery.verify_warehouse(spark, wh)
    report = {r["table_name"]: r for r in spark.read.parquet(str(failure.value).split("see ")[1]).collect()}
    assert len(report) == 11
    assert report["raw.compras"]["passed"] and report["archive.compras"]["passed"]
    assert not report["raw.hc_registros"]["passed"] and report["raw.hc_registros"]["row_count"] == 0
    assert not report["marts.insumo_evento"]["passed"]


def test_a_new_column_fills_old_rows_without_rewriting_them(spark, scratch):
    spec, wh = specs.FACTURACION, Warehouse(scratch)
    narrow = specs.TableSpec(spec.name, ("nro_factura",))
    old = source_rows(spark, spec, [source(1, ts(1)), source(2, ts(2))]).drop("obra_social")
    incremental_load(spark, wh, old, narrow, AT, "b1")
    files = set(wh.raw(spark, narrow).inputFiles())
    # Id 2 is gone, id 3 changed after the watermark, id 4 was committed late.
    now = source_rows(spark, spec, [source(1, ts(1)), source(3, ts(9)), source(4, ts(1)), source(5, ts(1), None)])
    later = AT + timedelta(days=1)
    loaded = recovery.add_source_column(spark, wh, now, spec, later, batch_id_for(spec.name, later))
    assert loaded.rows == 2 and loaded.watermark == ts(2)
    assert files <= set(wh.raw(spark, spec).inputFiles())
    insurers = {(r["id"], r["_batch_id"] == "b1"): r["obra_social"] for r in wh.raw(spark, spec).collect()}
    assert insurers == {(1, True): None, (2, True): None, (1, False): "y", (4, False): "y"}
    assert wh.quarantine(spark, spec).count() == 1


def test_deliveries_pair_in_three_rounds(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "id long, insumo_codigo string, fecha date, cantidad double")

    other_day = date(2026, 8, 20)
    given = rows((1, "A", DAY, 2.0), (2, "A", DAY, 2.0), (3, "A", DAY, 7.0), (4, "A", other_day, 9.0), (5, "a", DAY, 2.0))
    # Same day and quantity, then same day, then same month and quantity; the last finds no partner.
    charted = rows((10, "A", DAY, 2.0), (11, "A", DAY, 4.0), (12, "A", DAY, 9.0), (13, "B", DAY, 2.0))
    pairs = trails.pair_records(given, charted).collect()
    found = {(r["one"] and r["one"]["id"], r["other"] and r["other"]["id"]) for r in pairs}
    assert found == {(1, 10), (2, 11), (3, 12), (4, None), (5, None), (None, 13)}


def test_a_busy_item_is_traced_in_sections(spark, monkeypatch):
    def rows(quantities, first):
        return spark.createDataFrame(
            [(first + i, "A", DAY + timedelta(days=i // 7), float(q)) for i, q in enumerate(quantities)],
            "id long, insumo_codigo string, fecha date, cantidad double",
        )

    lots, uses = [3, 40, 1, 1, 0.25, 500, 8] * 4, [5.5, 0.5, 7, 2] * 150
    found = {}
    for size in (4, 10_000):
        monkeypatch.setattr(trails, "LOTS_AT_ONCE", size)
        parts = trails.shared_quantities(
            trails.spans(rows(lots, 0), "lot", ["id"]), trails.spans(rows(uses, 1000), "use", ["id"])
        )
        totals = parts.groupBy("lot.id", "use.id").sum("quantity").collect()
        found[size] = {(r[0], r[1]): float(r[2]) for r in totals}
    assert found[4] == found[10_000]
    by_use = {}
    for (_, use), quantity in found[4].items():
        by_use[use] = by_use.get(use, 0) + quantity
    assert by_use == {1000 + i: float(q) for i, q in enumerate(uses)}


def test_signoff_counts_an_id_that_moved_in_both_months(spark):
    columns = "id long, insumo_codigo string, fecha date, cantidad double"
    report = spark.createDataFrame([(1, "A", DAY, 1.0), (2, None, DAY, 2.0), (3, "A", None, None)], columns)
    loaded = spark.createDataFrame([(1, "A", date(2026, 9, 1), 1.0), (2, None, DAY, 2.001)], columns)
    months = audits.signoff("t", report, loaded, audits.differing_ids(report, loaded)).collect()
    found = {r["periodo"]: (r["report_rows"], r["raw_rows"], r["differing_ids"], r["agreed"]) for r in months}
    assert found == {
        date(2026, 8, 1): (2, 1, 1, False), date(2026, 9, 1): (0, 1, 1, False), None: (1, 0, 1, False)
    }
