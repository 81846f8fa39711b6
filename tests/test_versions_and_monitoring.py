"""Version rules on hand-made rows, and the monitoring estimates within their stated error."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

from builders import raw_rows, raw_version
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.jobs import reports
from supplytrail.jobs.common import tables
from supplytrail.operators import versions as V

UTC = timezone.utc
A = datetime(2026, 9, 1, tzinfo=UTC)
DAY = timedelta(days=1)


def test_latest_version_rules(spark):
    rows = [
        raw_version(1, "ITM-1", date(2026, 8, 1), 1, A, A, "b1"),
        raw_version(1, "ITM-2", date(2026, 9, 1), 2, A + DAY, A + DAY, "b2"),
        # A replay of the newer version under a later load, and an exact copy of a chunk.
        raw_version(1, "ITM-2", date(2026, 9, 1), 2, A + DAY, A + 2 * DAY, "b3"),
        raw_version(2, "ITM-1", date(2026, 8, 1), 5, A, A, "b1"),
        raw_version(2, "ITM-1", date(2026, 8, 1), 5, A, A, "b1"),
    ]
    raw = raw_rows(spark, specs.COMPRAS, rows)
    current = {r["id"]: r for r in V.latest_version(raw).collect()}
    assert current[1]["insumo_codigo"] == "ITM-2" and current[1]["_batch_id"] == "b3"
    assert current[2]["cantidad"] == 5
    history = sorted(V.version_history(raw).collect(), key=lambda r: (r["id"], r["valid_from"]))
    assert [(r["id"], r["is_current"], r["loads"]) for r in history] == [
        (1, False, 1),
        (1, True, 2),
        (2, True, 1),
    ]
    changes = V.change_log(raw, specs.COMPRAS.compared_columns).collect()
    assert {(r["column_name"], r["old_value"], r["new_value"]) for r in changes} == {
        ("insumo_codigo", "ITM-1", "ITM-2"),
        ("fecha", "2026-08-01", "2026-09-01"),
        ("cantidad", "1.00", "2.00"),
    }


def test_audit_sample_is_repeatable(spark, sf001):
    one = reports.audit_sample(spark, sf001, seed=3)
    two = reports.audit_sample(spark, sf001, seed=3)
    ids = sorted(r["evento_id"] for r in one.collect())
    assert ids == sorted(r["evento_id"] for r in two.collect())
    events = reports._events(spark, sf001)
    per_stage = {r["stage"]: r["count"] for r in events.groupBy("stage").count().collect()}
    for stage, n in per_stage.items():
        k = one.where(F.col("stage") == stage).count()
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_estimates_within_bounds(spark, sf001):
    ts = tables(spark, sf001)
    est = {r["table_name"]: r for r in reports.approx_distinct_ids(spark, sf001).collect()}
    for t in specs.SOURCE_TABLES:
        exact = ts.raw(t).select("id").distinct().count()
        assert abs(est[t.raw_name]["ids_est"] - exact) <= 0.02 * exact
    current = V.latest_version(ts.raw(specs.HC)).where(F.trim("nro_historia") != "")
    truth = {
        r["p"]: r["n"]
        for r in current.groupBy(F.trunc("fecha", "month").alias("p"))
        .agg(F.count_distinct("nro_historia").alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_patients(spark, sf001).collect():
        n = truth[r["periodo"]]
        assert abs(r["patients_est"] - n) <= (2 if n < 40 else 0.05 * n)
    found = reports.heavy_hitter_items(spark, sf001).collect()
    hitters = {r["insumo_codigo"]: r["share_est"] for r in found}
    assert hitters and all(v >= 0.01 for v in hitters.values())
    q = reports.approx_quantity_quantiles(spark, sf001).collect()
    current = V.latest_version(ts.raw(specs.ENTREGAS))
    dispensed = current.select("insumo_codigo", "cantidad").toPandas()
    for r in q:
        values = sorted(dispensed[dispensed.insumo_codigo == r["insumo_codigo"]].cantidad)
        n = len(values)
        for qv, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
