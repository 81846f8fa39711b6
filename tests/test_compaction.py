"""Merging raw files: no row is lost or repeated, whatever happens around the merge."""

from __future__ import annotations

from datetime import date

import pytest
from builders import raw_rows, raw_version, ts

from supplytrail import specs
from supplytrail.plans import compaction
from supplytrail.sources.warehouse import Warehouse

SPEC = specs.COMPRAS
JULY, AUGUST = date(2026, 7, 9), date(2026, 8, 3)


def load(spark, wh, number, days=(JULY, AUGUST), ids=(3, 1, 2)):
    rows = [raw_version(i, "ITM-1", day, 1, ts(number), ts(number), f"b {number}") for i in ids for day in days]
    # One row twice, as a repeated delivery leaves it.
    wh.append_raw(raw_rows(spark, SPEC, [*rows, rows[0]]), SPEC)


def stored(spark, wh):
    return sorted(map(str, wh.raw(spark, SPEC).collect()))


@pytest.mark.parametrize("by_business_month", [True, False])
def test_merged_months_hold_the_same_rows_in_order(spark, scratch, by_business_month):
    wh = Warehouse(f"{scratch}/a b", by_business_month=by_business_month)
    for number in range(3):
        load(spark, wh, number)
    before = stored(spark, wh)
    report = {r["periodo"].month: r for r in compaction.compact_raw_history(spark, wh).collect()}
    assert stored(spark, wh) == before
    assert [report[7][c] for c in ("table_name", "row_count", "batches", "files_after")] == ["compras", 12, 3, 1]
    assert [report[8][c] for c in ("row_count", "batches", "files_after")] == [9, 3, 1]
    assert report[7]["files_before"] >= 3
    for file in wh.raw_files(spark, SPEC):
        keys = [(r["id"], r["_ingested_at"]) for r in wh.read_raw_files(spark, SPEC, [file]).collect()]
        assert keys == sorted(keys)
    files = wh.raw_files(spark, SPEC)
    assert compaction.merge_raw_files(spark, wh, SPEC) == 0
    assert wh.raw_files(spark, SPEC) == files


def test_loads_go_on_after_a_merge(spark, scratch):
    wh = Warehouse(scratch, by_business_month=True)
    for number in range(2):
        load(spark, wh, number)
    compaction.merge_raw_files(spark, wh, SPEC)
    load(spark, wh, 2, days=[AUGUST])
    rows = stored(spark, wh)
    assert len(rows) == 2 * 7 + 4 and wh.has_batch(spark, SPEC, "b 2") and wh.has_batch(spark, SPEC, "b 0")
    assert compaction.merge_raw_files(spark, wh, SPEC) == 1
    assert stored(spark, wh) == rows and len(wh.raw_files(spark, SPEC)) == 2


def test_a_stopped_merge_changes_nothing_for_readers(spark, scratch, monkeypatch):
    wh = Warehouse(scratch, by_business_month=True)
    for number in range(2):
        load(spark, wh, number)
    compaction.merge_raw_files(spark, wh, SPEC)
    load(spark, wh, 2)
    rows, files = stored(spark, wh), wh.raw_files(spark, SPEC)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        # The new files are written, the log row is not.
        patched.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(InterruptedError):
            compaction.merge_raw_files(spark, wh, SPEC)
    assert stored(spark, wh) == rows and wh.raw_files(spark, SPEC) == files
    compaction.merge_raw_files(spark, wh, SPEC)
    assert stored(spark, wh) == rows and len(wh.raw_files(spark, SPEC)) == 2


def test_a_large_month_is_merged_into_several_ordered_files(spark, scratch):
    wh = Warehouse(scratch, by_business_month=True)
    for number in range(3):
        load(spark, wh, number, days=[AUGUST], ids=range(40))
    rows = stored(spark, wh)
    compaction.merge_raw_files(spark, wh, SPEC, file_bytes=4000)
    files = wh.raw_files(spark, SPEC)
    assert stored(spark, wh) == rows and len(files) > 1
    ids = [[r["id"] for r in wh.read_raw_files(spark, SPEC, [file]).collect()] for file in files]
    spans = sorted((found[0], found[-1]) for found in ids)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert compaction.merge_raw_files(spark, wh, SPEC, file_bytes=4000) == 0


def test_an_empty_warehouse_has_nothing_to_merge(spark, scratch):
    assert compaction.compact_raw_history(spark, Warehouse(scratch)).count() == 0
    assert compaction.compact_raw_history(spark, Warehouse(scratch).ensure_tables(spark)).count() == 0
