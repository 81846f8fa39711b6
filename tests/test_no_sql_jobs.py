"""Jobs whose result SQL cannot state exactly, checked against direct computations."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
from builders import raw_rows, raw_version

from supplytrail import specs
from supplytrail.operators import approx
from supplytrail.plans import archive as A
from supplytrail.sources.warehouse import Warehouse, read_archive_tree
from supplytrail.streaming import lateness as LT

UTC = timezone.utc
A0 = datetime(2026, 9, 1, tzinfo=UTC)


def test_late_rows_are_dropped_after_the_bound(spark, scratch):
    spec = specs.ENTREGAS
    folder = f"{scratch}/raw"
    loads = [A0 + timedelta(days=n) for n in range(4)]
    on_time = [raw_version(i, "ITM-1", date(2026, 8, i), 1, A0, loads[0]) for i in range(1, 21)]
    # August is open until a later load, though this one brings dates beyond it.
    close = [
        raw_version(98, "ITM-1", date(2026, 8, 15), 5, A0, loads[1]),
        raw_version(96, "ITM-1", date(2026, 9, 30), 1, A0, loads[1]),
    ]
    # Arrives after a load closed August: it is dropped.
    late = [raw_version(99, "ITM-1", date(2026, 8, 2), 50, A0, loads[2])]
    later = [raw_version(97, "ITM-1", date(2026, 10, 1), 1, A0, loads[3])]
    # The order of the files plays no part.
    for n, part in enumerate([late, later, on_time, close]):
        raw_rows(spark, spec, part).coalesce(1).write.parquet(f"{folder}/p{n}")
    reader = spark.readStream.schema(spec.raw_schema).option("maxFilesPerTrigger", 1)
    wh = Warehouse(f"{scratch}/wh")
    LT.start_monthly_dispensing(spark, wh, reader.parquet(folder + "/*"), "monthly").awaitTermination()
    months = {r["periodo"]: r for r in LT.closed_months(spark, wh, "monthly", 7).collect()}
    # September is not over at the bound, 2026-09-24.
    assert set(months) == {date(2026, 8, 1)}
    august = months[date(2026, 8, 1)]
    assert august["cantidad"] == 25.0 and august["lines"] == 21


def test_forecast_matches_least_squares(spark):
    rows = []
    # Month offset -> quantity; month 4 has no dispensing.
    monthly = {0: 10.0, 1: 12.0, 2: 15.0, 3: 15.0, 5: 20.0}
    for k, qty in monthly.items():
        day = date(2026, 1 + k, 10)
        rows.append(raw_version(k + 1, "ITM-F", day, qty, A0, A0))
    df = raw_rows(spark, specs.ENTREGAS, rows)
    got = approx.dispensing_forecast(df, horizon=2).orderBy("periodo").collect()
    x = np.arange(-5, 1)
    y = np.array([monthly.get(k, 0.0) for k in range(6)])
    slope, intercept = np.polyfit(x, y, 1)
    assert [r["periodo"] for r in got] == [date(2026, 7, 1), date(2026, 8, 1)]
    for h, r in enumerate(got, start=1):
        assert abs(r["forecast_cantidad"] - max(0.0, intercept + slope * h)) < 1e-9
        assert abs(r["trend_per_month"] - slope) < 1e-9
    assert abs(got[0]["recent_avg"] - np.mean(y[-3:])) < 1e-9


def test_anomaly_scores_match_z_scores(spark):
    ratios = [1.0, 1.0, 1.0, 1.0, 0.2]
    data = [
        ("ITM-Z", date(2026, m + 1, 1), 10.0, 10.0 * r, 10.0, "x") for m, r in enumerate(ratios)
    ]
    gap = spark.createDataFrame(
        data, "insumo_codigo string, periodo date, qty_entrega double, qty_hc double, "
        "qty_facturacion double, motivo string"
    )
    got = {r["periodo"].month: r for r in approx.gap_anomalies(gap, threshold=1.5).collect()}
    s = pd.Series(ratios)
    z = (s - s.mean()) / s.std(ddof=0)
    for m in range(5):
        assert abs(got[m + 1]["z_hc"] - z[m]) < 1e-9
    assert [m for m, r in got.items() if r["flagged"]] == [5]


def test_archive_round_trip(spark, scratch):
    spec = specs.FACTURACION
    at = [A0 + timedelta(days=d) for d in range(3)]
    rows = [
        raw_version(i, "ITM-1", date(2026, 8, 1), i, at[i % 3], at[i % 3], f"b{i % 3}")
        for i in range(12)
    ]
    rows.append(rows[0])  # a chunk stored twice: exact copies must survive the round trip
    raw = raw_rows(spark, spec, rows)
    wh = Warehouse(scratch)
    exported = A.export_archive(spark, wh, raw, spec).collect()
    assert sorted(r["rows"] for r in exported) == [4, 4, 5]
    assert {r["path"] for r in exported} == {
        f"source/facturacion/2026/09/2026-09-0{d + 1}_b{d}" for d in range(3)
    }
    archive = read_archive_tree(spark, wh.path("archive", "source", spec.name), spec)
    audit = A.archive_audit({spec.name: archive}, {spec.name: raw}).collect()
    assert {r["status"] for r in audit} == {"ok"}
    assert A.restore_and_compare(spark, wh, wh.path("archive"), raw, spec).count() == 0
