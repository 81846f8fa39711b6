"""Load scenarios on a small warehouse in a scratch folder."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from builders import source_rows
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.jobs import quality
from supplytrail.operators.versions import latest_version
from supplytrail.plans import loads as L
from supplytrail.plans.archive import export_archive
from supplytrail.plans.refresh import RunBlocked, RunOptions, refresh_warehouse
from supplytrail.sources.warehouse import Warehouse

UTC = timezone.utc
RUN1 = datetime(2026, 9, 1, 9, tzinfo=UTC)
RUN2 = datetime(2026, 9, 2, 9, tzinfo=UTC)
RUN3 = datetime(2026, 9, 3, 9, tzinfo=UTC)


def _row(rid, code, day, qty, updated, own=("a", "b")):
    return (rid, code, f"Insumo {code}", day, qty, "unidad", own[0], own[1], updated)


def small_sources(spark, extra: dict | None = None):
    """Three rows per table, plus optional extra rows per table; all values are made up."""
    base = datetime(2026, 8, 20, 10, tzinfo=UTC)
    rows = {}
    for k, spec in enumerate(specs.SOURCE_TABLES):
        rows[spec.name] = [
            _row(10 * k + i, f"ITM-{i}", date(2026, 8, 10 + i), 5 + i, base + timedelta(hours=i))
            for i in range(1, 4)
        ] + (extra or {}).get(spec.name, [])
    return {name: source_rows(spark, specs.TABLES_BY_NAME[name], r) for name, r in rows.items()}


def run(spark, wh, sources, at, **kw):
    ids = {t.name: f"{t.name}-{at:%Y%m%d}" for t in specs.SOURCE_TABLES}
    summary = refresh_warehouse(spark, wh, sources, at, ids, RunOptions(**kw))
    return {r["table_name"]: r for r in summary.collect()}


def control_total(spark, wh):
    events = wh.read_mart(spark, specs.MART_EVENTS, specs.EVENT_SCHEMA).where("stage = 'compra'")
    row = events.agg(F.sum("cantidad").alias("t"), F.count(F.lit(1)).alias("n")).first()
    return row["t"], row["n"]


def test_first_run_rerun_update_delete(spark, scratch):
    wh = Warehouse(scratch)
    first = run(spark, wh, small_sources(spark), RUN1)
    assert {r["rows_loaded"] for r in first.values()} == {3}
    assert {r["severity"] for r in first.values()} == {"OK"}
    assert all(r["marts_published"] for r in first.values())
    assert wh.read_mart(spark, specs.MART_GAP, specs.GAP_SCHEMA).count() > 0
    total, events = control_total(spark, wh)

    again = run(spark, wh, small_sources(spark), RUN2)
    assert {r["rows_loaded"] for r in again.values()} == {0}
    assert wh.raw(spark, specs.COMPRAS).count() == 3
    assert control_total(spark, wh) == (total, events)

    # Purchase 1 gains one unit with a newer change time.
    changed = small_sources(spark)
    changed["compras"] = changed["compras"].withColumn(
        "cantidad", F.when(F.col("id") == 1, F.col("cantidad") + 1).otherwise(F.col("cantidad"))
    ).withColumn(
        "updated_at",
        F.when(F.col("id") == 1, F.lit(datetime(2026, 9, 2, 12, tzinfo=UTC))).otherwise(
            F.col("updated_at")
        ),
    )
    third = run(spark, wh, changed, RUN3)
    assert third["compras"]["rows_loaded"] == 1
    assert wh.raw(spark, specs.COMPRAS).where("id = 1").count() == 2
    assert control_total(spark, wh) == (total + 1, events)

    # The highest billing id is deleted at the source: a warning, marts still published.
    gone = small_sources(spark)
    gone["facturacion"] = gone["facturacion"].where("id <> 33")
    gone["compras"] = changed["compras"]
    fourth = run(spark, wh, gone, datetime(2026, 9, 4, 9, tzinfo=UTC))
    assert fourth["facturacion"]["severity"] == "WARN"
    billing = fourth["facturacion"]
    assert (billing["source_rows"], billing["raw_distinct_ids"]) == (2, 3)
    assert all(r["marts_published"] for r in fourth.values())


def test_late_commit_blocks_marts(spark, scratch):
    wh = Warehouse(scratch)
    run(spark, wh, small_sources(spark), RUN1)
    before = wh.current_mart_paths(spark, specs.MART_GAP)
    # A purchase committed late: its change time is below the watermark, so it is never
    # extracted and raw holds fewer ids than the source.
    late = _row(99, "ITM-9", date(2026, 8, 1), 1, datetime(2026, 8, 1, tzinfo=UTC))
    sources = small_sources(spark, {"compras": [late]})
    with pytest.raises(RunBlocked):
        run(spark, wh, sources, RUN2)
    assert wh.current_mart_paths(spark, specs.MART_GAP) == before
    summary = run(spark, wh, sources, RUN3, fail_when_blocked=False)
    assert summary["compras"]["severity"] == "ERROR"
    assert not any(r["marts_published"] for r in summary.values())
    # Once the late row is gone, a run at the same time passes on its own checks.
    repaired = run(spark, wh, small_sources(spark), RUN3)
    assert len(repaired) == 4
    assert all(r["marts_published"] for r in repaired.values())


def test_boundary_rewind_and_empty(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    first = L.incremental_load(spark, wh, src, spec, RUN1, "b1")
    assert first.rows == 3
    top = first.watermark
    # A row exactly at the watermark is not extracted; one just above it is.
    at_mark = _row(50, "ITM-5", date(2026, 8, 20), 1, top)
    above = _row(51, "ITM-5", date(2026, 8, 20), 1, top + timedelta(microseconds=1))
    more = src.unionByName(source_rows(spark, spec, [at_mark, above]))
    second = L.incremental_load(spark, wh, more, spec, RUN2, "b2")
    assert second.rows == 1
    # An empty delta writes nothing.
    third = L.incremental_load(spark, wh, more, spec, RUN3, "b3")
    assert third.rows == 0 and third.archive_path is None
    assert wh.ingest_state(spark).count() == 2
    # A later log row with an older watermark rewinds the cursor: rows above it come again.
    rewind = spark.createDataFrame(
        [("compras", datetime(2026, 8, 1, tzinfo=UTC), "manual", RUN3, 0)],
        specs.INGEST_STATE_SCHEMA,
    )
    wh.append_state(rewind)
    again = L.incremental_load(spark, wh, more, spec, RUN3 + timedelta(hours=1), "b4")
    assert again.rows == 5
    current = latest_version(wh.raw(spark, spec))
    assert current.count() == 5


def test_stop_before_log_row_is_replayed(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    # The load stops after archive and raw, before its log row.
    batch = L.to_raw_shape(src, spec, "stopped", RUN1)
    archived = L.archive_batch(wh, spec, batch, "stopped", RUN1)
    L.commit_batches(spark, wh, spec, [archived], None)
    assert wh.ingest_state(spark).count() == 0
    resumed = L.incremental_load(spark, wh, src, spec, RUN2, "resumed")
    assert resumed.rows == 3
    raw = wh.raw(spark, spec)
    assert raw.count() == 6
    current = latest_version(raw).select("id", "cantidad").collect()
    assert sorted((r["id"], r["cantidad"]) for r in current) == [(1, 6.0), (2, 7.0), (3, 8.0)]


def test_invalid_rows_are_quarantined(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    bad = [
        _row(70, None, date(2026, 8, 1), 1, RUN1 - timedelta(days=1)),
        _row(71, "ITM-1", None, 1, RUN1 - timedelta(days=1)),
        _row(72, "ITM-1", date(2026, 8, 1), None, RUN1 - timedelta(days=1)),
        _row(73, "ITM-1", date(2026, 8, 1), 1, None),
    ]
    src = small_sources(spark, {"compras": bad})["compras"]
    result = L.incremental_load(spark, wh, src, spec, RUN1, "b1")
    assert result.rows == 3
    reasons = {(r["id"], r["_reason"]) for r in wh.quarantine(spark, spec).collect()}
    assert reasons == {
        (70, "null_insumo_codigo"),
        (71, "null_fecha"),
        (72, "null_cantidad"),
        (73, "null_updated_at"),
    }
    assert wh.raw(spark, spec).where("id >= 70").count() == 0
    # The rows are still at the source the next day, but are stored once.
    L.incremental_load(spark, wh, src, spec, RUN2, "b2")
    assert wh.quarantine(spark, spec).count() == 4


def test_a_quantity_too_large_for_its_type_is_reported(spark, scratch):
    for table, given in small_sources(spark).items():
        wide = given.withColumn("cantidad", F.col("cantidad").cast("decimal(20,2)"))
        if table == "compras":
            wide = wide.withColumn(
                "cantidad", F.when(F.col("id") == 2, F.lit(10**12)).otherwise(F.col("cantidad"))
            )
        wide.write.parquet(f"{scratch}/{table}.parquet")
    report = quality.validate_source_rows(spark, scratch).collect()
    assert [(r["table_name"], r["id"], r["reason"]) for r in report] == [
        ("compras", 2, "bad_cantidad")
    ]


def test_a_second_export_adds_only_new_batches(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    first = L.to_raw_shape(src, spec, "first", RUN1)
    second = L.to_raw_shape(src.where("id = 1"), spec, "second", RUN2)
    assert export_archive(spark, wh, first, spec).count() == 1
    before = set(wh.read_archive(spark, spec).inputFiles())
    exported = export_archive(spark, wh, first.unionByName(second), spec)
    assert {(r["batch_id"], r["rows"]) for r in exported.collect()} == {("first", 3), ("second", 1)}
    assert before < set(wh.read_archive(spark, spec).inputFiles())
    [path] = [r["path"] for r in exported.collect() if r["batch_id"] == "second"]
    assert spark.read.parquet(wh.path("archive", path)).count() == 1
    assert os.listdir(f"{scratch}/staging") == []


def test_backfill_resumes_after_stop(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    rows = [
        _row(
            i, f"ITM-{i % 3}", date(2026, 1 + i % 6, 5), i,
            datetime(2026, 1 + i % 6, 6, i, tzinfo=UTC),
        )
        for i in range(1, 19)
    ]
    # One change exactly at midnight on the first of a month belongs to the previous window.
    rows.append(_row(40, "ITM-1", date(2026, 3, 1), 1, datetime(2026, 3, 1, tzinfo=UTC)))
    src = source_rows(spark, spec, rows)

    def ids(table, at):
        return f"{table}-{at:%Y%m%d%H%M%S}"

    stopped = src.where(F.col("updated_at") <= F.lit(datetime(2026, 3, 1, tzinfo=UTC)))
    L.history_backfill(spark, wh, stopped, spec, RUN1, ids)
    L.history_backfill(spark, wh, src, spec, RUN1, ids)
    raw = wh.raw(spark, spec)
    assert raw.count() == 19
    assert raw.select("id").distinct().count() == 19
    state = wh.ingest_state(spark).orderBy("last_ingested_at").collect()
    assert len(state) == len({r["last_batch_id"] for r in state}) == 6
    assert state[-1]["watermark"].replace(tzinfo=UTC) == datetime(2026, 6, 6, 17, tzinfo=UTC)


def test_hash_capture_and_full_snapshot(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    L.full_snapshot_load(spark, wh, src, spec, RUN1, "full1")
    changed = src.withColumn(
        "unidad", F.when(F.col("id") == 2, F.lit("caja")).otherwise(F.col("unidad"))
    ).unionByName(source_rows(spark, spec, [_row(9, "ITM-9", date(2026, 8, 1), 2, RUN1)]))
    captured = L.hash_change_capture(spark, wh, changed, spec, RUN2, "hash1")
    assert {(r["id"], r["change_kind"]) for r in captured.collect()} == {(2, "changed"), (9, "new")}
    assert wh.raw(spark, spec).count() == 5
    again = L.full_snapshot_load(spark, wh, changed, spec, RUN3, "full2")
    assert again.rows == 4
    assert latest_version(wh.raw(spark, spec)).count() == 4


def test_retry_under_the_same_batch_id(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    # The first attempt wrote its archive folder and stopped before raw and the log row.
    L.archive_batch(wh, spec, L.to_raw_shape(src, spec, "same", RUN1), "same", RUN1)
    again = L.incremental_load(spark, wh, src, spec, RUN1, "same")
    assert again.rows == 3
    assert wh.raw(spark, spec).count() == 3
    assert wh.read_archive(spark, spec).count() == 3


def test_repeated_load_after_the_source_grew_keeps_all_rows(spark, scratch):
    spec = specs.COMPRAS
    src = small_sources(spark)["compras"]
    late = [_row(60 + i, "ITM-6", date(2026, 8, 21), 1, RUN1 - timedelta(hours=i)) for i in (1, 2)]
    grown = src.unionByName(source_rows(spark, spec, late))
    wh = Warehouse(f"{scratch}/changes")
    L.incremental_load(spark, wh, src, spec, RUN1, "same")
    assert L.incremental_load(spark, wh, grown, spec, RUN1, "same").rows == 2
    assert wh.raw(spark, spec).count() == wh.read_archive(spark, spec).count() == 5
    wh = Warehouse(f"{scratch}/snapshots")
    L.full_snapshot_load(spark, wh, src, spec, RUN1, "same")
    L.full_snapshot_load(spark, wh, grown, spec, RUN1, "same")
    assert wh.raw(spark, spec).count() == wh.read_archive(spark, spec).count() == 8


def test_backfill_continued_inside_a_month_keeps_all_rows(spark, scratch):
    wh = Warehouse(scratch)
    spec = specs.COMPRAS
    march = [
        _row(i, "ITM-1", date(2026, 3, 1), i, datetime(2026, 3, i, 12, tzinfo=UTC))
        for i in range(1, 21)
    ]

    def ids(table, at):
        return f"{table}-{at:%Y%m%d%H%M%S}"

    L.history_backfill(spark, wh, source_rows(spark, spec, march[:10]), spec, RUN1, ids)
    L.history_backfill(spark, wh, source_rows(spark, spec, march), spec, RUN1, ids)
    assert wh.raw(spark, spec).count() == wh.read_archive(spark, spec).count() == 20


def test_blank_pepper_stops_the_run_before_any_write(spark, scratch):
    wh = Warehouse(scratch, fresh=True)
    with pytest.raises(ValueError):
        run(spark, wh, small_sources(spark), RUN1, privacy="on", pepper="   ")
    assert wh.ingest_state(spark).count() == 0
    assert wh.source_row_counts(spark).count() == 0
