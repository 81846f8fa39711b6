"""First-in, first-out lot consumption against a direct per-item computation."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Row

from supplytrail.operators.fifo import fifo_lots


def brute_force(purchases: list[Row], dispensings: list[Row]) -> dict[int, tuple]:
    out = {}
    items = {p.insumo_codigo for p in purchases}
    def in_order(rows, item):
        return sorted((r for r in rows if r.insumo_codigo == item), key=lambda r: (r.fecha, r.id))

    for item in items:
        lots, gives = in_order(purchases, item), in_order(dispensings, item)
        running, sums = Decimal(0), []
        for d in gives:
            running += Decimal(str(d.cantidad))
            sums.append((running, d.fecha))
        total = running
        end = Decimal(0)
        for p in lots:
            start = end
            end = start + Decimal(str(p.cantidad))
            consumed = min(end, max(start, total)) - start
            hit = next((f for s, f in sums if s >= end), None)
            remaining = Decimal(str(p.cantidad)) - consumed
            out[p.id] = (float(consumed), float(remaining), None if p.cantidad == 0 else hit)
    return out


def test_matches_direct_allocation(spark):
    rng = random.Random(7)
    base = date(2026, 1, 1)
    purchases, dispensings = [], []
    for n in range(120):
        item = f"I{rng.randint(0, 3)}"
        qty = rng.choice([0, 5, 10, 20, 7.5, -3])
        rid = n + (n % 2) * (3 << 20)
        day = base + timedelta(days=rng.randint(0, 40))
        purchases.append(Row(id=rid, insumo_codigo=item, fecha=day, cantidad=float(qty)))
    for n in range(400):
        item = f"I{rng.randint(0, 3)}"
        qty = rng.choice([1, 2, 3, 0.5, -1])
        # Ids spread over several id blocks, so one item-day spans blocks too.
        rid = 1000 + n + (n % 3) * (1 << 20)
        day = base + timedelta(days=rng.randint(0, 60))
        dispensings.append(Row(id=rid, insumo_codigo=item, fecha=day, cantidad=float(qty)))
    schema = "id bigint, insumo_codigo string, fecha date, cantidad double"
    lots = spark.createDataFrame(purchases, schema)
    got = fifo_lots(lots, spark.createDataFrame(dispensings, schema))
    expected = brute_force(purchases, dispensings)
    rows = got.collect()
    assert len(rows) == len(purchases)
    for r in rows:
        consumed, remaining, exhausted = expected[r["id"]]
        assert abs(r["consumed"] - consumed) < 1e-9, r
        assert abs(r["remaining"] - remaining) < 1e-9, r
        assert r["exhausted_on"] == exhausted, r


def test_item_without_dispensing(spark):
    schema = "id bigint, insumo_codigo string, fecha date, cantidad double"
    lots = spark.createDataFrame([(1, "X", date(2026, 1, 1), 4.0)], schema)
    none = spark.createDataFrame([], schema)
    row = fifo_lots(lots, none).first()
    assert (row["consumed"], row["remaining"], row["exhausted_on"]) == (0.0, 4.0, None)
