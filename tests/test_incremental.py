"""Incremental state: the current-state table and the month-level gap refresh."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from builders import raw_rows, raw_version
from oracle import rows

from supplytrail import specs
from supplytrail.operators.versions import latest_version
from supplytrail.plans import marts as plan
from supplytrail.plans.current_state import CurrentStateStore
from supplytrail.plans.gap_store import GapStore, gap_from_totals, stage_versions
from supplytrail.plans.publish import publish_mart
from supplytrail.plans.refresh import refresh_gap_months
from supplytrail.sources.warehouse import Warehouse

UTC = timezone.utc
A = datetime(2026, 9, 1, tzinfo=UTC)


def _v(i, day, qty, batch, shift=0, code="ITM-1"):
    at = A + timedelta(days=shift)
    return raw_version(i, code, date(2026, 8, day), qty, at, at, batch)


def _stored_rows(spark, folders):
    return {folder: spark.read.parquet(folder).count() for folder in folders}


def test_current_state_upserts(spark, scratch):
    spec = specs.HC
    store = CurrentStateStore(spark, f"{scratch}/cur", spec.raw_schema, ["id"]).create()
    first = raw_rows(spark, spec, [_v(i, 1, i, "b1") for i in range(1, 41)])
    newer = raw_rows(spark, spec, [_v(3, 2, 99, "b2", shift=1), _v(50, 2, 5, "b2", shift=1)])
    older = raw_rows(spark, spec, [_v(4, 2, 77, "b0", shift=-1)])
    for sequence, batch in enumerate([first, newer, older, newer], start=1):
        store.upsert(batch, sequence)
    store.upsert(newer, 4)
    # The rows written follow the batch: replays and older versions write none.
    assert list(_stored_rows(spark, store.folders()).values()) == [40, 2, 0, 0]
    everything = first.unionByName(newer).unionByName(older)
    want = sorted(rows(latest_version(everything).toPandas()))
    assert sorted(rows(store.read().toPandas())) == want
    # Reopened with a lower limit, the folders are merged and every id still has one row.
    again = CurrentStateStore(spark, f"{scratch}/cur", spec.raw_schema, ["id"], max_folders=2)
    again.upsert(raw_rows(spark, spec, [_v(1, 3, 7, "b3", shift=2)]), 5)
    assert list(_stored_rows(spark, again.folders()).values()) == [41]
    assert {r["id"]: r["cantidad"] for r in again.read().collect()}[1] == 7


def test_gap_totals_with_missing_names_and_merged_folders(spark, scratch):
    store = GapStore(spark, Warehouse(scratch, fresh=True), "gap", max_folders=2).create()
    delivered = []
    for sequence, name in enumerate([None, "Venda", None, "Gasa"], start=1):
        at = A + timedelta(days=sequence)
        day = date(2026, 8, sequence)
        batch = [
            raw_version(1, "ITM-1", day, sequence, at, at, f"b{sequence}", name=name),
            raw_version(10 + sequence, "ITM-2", day, 1, at, at, f"b{sequence}", name=name),
        ]
        delivered += batch
        part = {specs.ENTREGAS.name: raw_rows(spark, specs.ENTREGAS, batch)}
        store.apply(stage_versions(part), sequence)
    everything = {t.name: raw_rows(spark, t, []) for t in specs.SOURCE_TABLES}
    everything[specs.ENTREGAS.name] = raw_rows(spark, specs.ENTREGAS, delivered)
    got = gap_from_totals(store.totals()).toPandas()
    assert sorted(rows(got)) == sorted(rows(plan.gap_rows(everything).toPandas()))
    assert set(got["insumo_nombre"]) == {"Gasa"}


def test_gap_refresh_matches_full_rebuild(spark, scratch):
    wh = Warehouse(scratch, fresh=True)
    empty = {t.name: raw_rows(spark, t, []) for t in specs.SOURCE_TABLES}
    before = dict(empty)
    before["entregas_farmacia"] = raw_rows(
        spark,
        specs.ENTREGAS,
        [_v(1, 5, 3, "b1"), _v(2, 6, 4, "b1"), _v(3, 7, 5, "b1", code="ITM-2")],
    )
    before["compras"] = raw_rows(spark, specs.COMPRAS, [_v(1, 3, 10, "b1")])
    prior = plan.build_traceability_gap(before, A)
    publish_mart(spark, wh, specs.MART_GAP, prior, by_month="periodo")
    # The new batch moves dispensing 1 to another item and September, and adds one row.
    later = A + timedelta(days=2)
    moved = raw_version(1, "ITM-3", date(2026, 9, 2), 3, later, later, "b2")
    added = raw_version(9, "ITM-1", date(2026, 8, 9), 1, later, later, "b2")
    batches = dict(empty)
    batches["entregas_farmacia"] = raw_rows(spark, specs.ENTREGAS, [moved, added])
    store = GapStore(spark, wh, "gap").create()
    store.apply(stage_versions(before), 1)
    refresh_gap_months(spark, wh, store, batches, A, 2)
    got = wh.read_mart(spark, specs.MART_GAP, specs.GAP_SCHEMA)
    after = {k: before[k].unionByName(batches[k]) for k in before}
    want = plan.build_traceability_gap(after, A)
    assert sorted(rows(got.toPandas())) == sorted(rows(want.toPandas()))
