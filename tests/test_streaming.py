"""Streams: exactly-once raw ingest across restarts, and gap totals with withdrawals."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from builders import raw_rows, raw_version, source_rows
from oracle import rows

from supplytrail import specs
from supplytrail.plans import marts as plan
from supplytrail.sources.tables import table_stream
from supplytrail.sources.warehouse import Warehouse
from supplytrail.streaming import gap_totals as G
from supplytrail.streaming import lateness as LT
from supplytrail.streaming import raw_ingest as RI

UTC = timezone.utc
T = datetime(2026, 8, 1, tzinfo=UTC)


def _src(i, updated, code="ITM-1"):
    return (i, code, "Insumo", date(2026, 8, 1), 2, "unidad", "guardia", "R-1", updated)


def test_raw_ingest_exactly_once_across_restarts(spark, scratch):
    spec = specs.ENTREGAS
    wh = Warehouse(f"{scratch}/wh")
    # The log says rows up to T are loaded; rows at or below it must never be ingested.
    wh.append_state(spark.createDataFrame([(spec.name, T, "old", T, 1)], specs.INGEST_STATE_SCHEMA))
    folder = f"{scratch}/incoming"
    parts = [
        [_src(1, T - timedelta(hours=1)), _src(2, T + timedelta(hours=1))],
        [_src(3, T + timedelta(hours=2)), _src(4, None)],
        [_src(5, T + timedelta(hours=3), code=None)],
    ]
    for n, part in enumerate(parts[:2]):
        source_rows(spark, spec, part).coalesce(1).write.parquet(f"{folder}/part{n}")

    def stream():
        return table_stream(spark, folder + "/*", spec.source_schema, files_per_batch=1)

    RI.start_raw_ingest(spark, wh, stream(), spec, "ingest").awaitTermination()
    # The stream stops; more files arrive; it restarts from its checkpoint.
    arriving = parts[2] + [_src(6, T + timedelta(hours=4))]
    source_rows(spark, spec, arriving).coalesce(1).write.parquet(
        f"{folder}/part2"
    )
    RI.start_raw_ingest(spark, wh, stream(), spec, "ingest").awaitTermination()
    RI.start_raw_ingest(spark, wh, stream(), spec, "ingest").awaitTermination()
    loaded = sorted(r["id"] for r in RI.appended_rows(spark, wh, spec).collect())
    assert loaded == [2, 3, 6]
    quarantined = {(r["id"], r["_reason"]) for r in wh.quarantine(spark, spec).collect()}
    assert quarantined == {(4, "null_updated_at"), (5, "null_insumo_codigo")}
    logged = wh.ingest_state(spark).where("last_batch_id <> 'old'")
    assert logged.count() == logged.select("last_batch_id").distinct().count() == 3


def test_a_table_streams_alike_as_a_file_and_as_a_folder(spark, scratch):
    spec = specs.ENTREGAS
    rows_given = source_rows(spark, spec, [_src(i, T + timedelta(hours=i)) for i in range(1, 9)])
    rows_given.coalesce(1).write.parquet(f"{scratch}/one")
    rows_given.repartition(4).write.parquet(f"{scratch}/many.parquet")
    [single] = spark.read.parquet(f"{scratch}/one").inputFiles()
    for n, path in enumerate([single, f"{scratch}/many.parquet"]):
        wh = Warehouse(f"{scratch}/wh{n}")
        stream = table_stream(spark, path, spec.source_schema, files_per_batch=1)
        RI.start_raw_ingest(spark, wh, stream, spec, f"ingest{n}").awaitTermination()
        assert RI.appended_rows(spark, wh, spec).count() == 8


def test_gap_totals_withdraw_replaced_versions(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    a, b = datetime(2026, 9, 1, tzinfo=UTC), datetime(2026, 9, 2, tzinfo=UTC)
    # Id 1 moves from August to September and to another item; the newer version arrives first.
    given = [
        [raw_version(1, "ITM-B", date(2026, 9, 3), 4, b, b, "b2", name="Beta")],
        [
            raw_version(1, "ITM-A", date(2026, 8, 3), 3, a, a, "b1", name="Alfa"),
            raw_version(2, "ITM-A", date(2026, 8, 4), 5, a, a, "b1", name="alfa"),
        ],
        [raw_version(2, "ITM-A", date(2026, 8, 4), 6, b, b, "b2", name="Zeta")],
        [raw_version(2, "ITM-A", date(2026, 8, 4), 6, b, b, "b2", name="Zeta")],
    ]
    folders = {t.name: f"{scratch}/{t.raw_name}" for t in specs.SOURCE_TABLES}
    for n, part in enumerate(given):
        target = f"{folders['entregas_farmacia']}/p{n}"
        raw_rows(spark, specs.ENTREGAS, part).coalesce(1).write.parquet(target)
    for t in specs.SOURCE_TABLES:
        if t is not specs.ENTREGAS:
            raw_rows(spark, t, []).coalesce(1).write.parquet(f"{folders[t.name]}/p0")

    def streams():
        return {
            t.name: spark.readStream.schema(t.raw_schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(folders[t.name] + "/*")
            for t in specs.SOURCE_TABLES
        }

    G.start_gap_totals(spark, wh, G.stage_versions(streams()), "gap").awaitTermination()
    G.start_gap_totals(spark, wh, G.stage_versions(streams()), "gap").awaitTermination()
    got = rows(G.gap_from_totals(G.GapStore(spark, wh, "gap").totals()).toPandas())
    everything = {t.name: raw_rows(spark, t, []) for t in specs.SOURCE_TABLES}
    delivered = [r for part in given for r in part]
    everything["entregas_farmacia"] = raw_rows(spark, specs.ENTREGAS, delivered)
    want = rows(plan.gap_rows(everything).toPandas())
    assert sorted(got) == sorted(want)
    assert {(r[0], r[1]) for r in got} == {("ITM-A", "Zeta"), ("ITM-B", "Beta")}


def test_dispensing_counts_current_versions_of_closed_months(spark, scratch):
    wh = Warehouse(scratch)
    loaded = datetime(2026, 9, 1, tzinfo=UTC)

    def version(rid, on, quantity, change):
        at = loaded + timedelta(hours=change)
        return raw_version(rid, "ITM-1", on, quantity, at, at, f"b{change}")

    june, july, august = date(2026, 6, 10), date(2026, 7, 10), date(2026, 8, 25)
    batches = [
        [version(1, june, 5, 1), version(2, june, 7, 1), version(3, july, 11, 1)],
        # June is still open: 10 July is within the bound. Row 1 is corrected, row 2 moves to July.
        [version(1, june, 6, 2), version(2, july, 7, 2), version(4, august, 1, 2)],
        # June and July are closed now, so neither a late row nor a correction changes them.
        [version(5, june, 100, 3), version(3, july, 100, 3), version(4, august, 2, 3)],
    ]
    # The same rows count alike whatever the order and size of the batches they come in.
    everything = [[row for batch in batches for row in batch]]
    for n, order in enumerate([batches, batches[::-1], everything]):
        for batch in order:
            given = raw_rows(spark, specs.ENTREGAS, batch)
            for _ in range(2):
                LT.fold_dispensings(wh, f"closing{n}", given)
        got = {
            r["periodo"]: (r["lines"], r["cantidad"])
            for r in LT.closed_months(spark, wh, f"closing{n}", 20).collect()
        }
        assert got == {date(2026, 6, 1): (1, 6.0), date(2026, 7, 1): (2, 18.0)}
