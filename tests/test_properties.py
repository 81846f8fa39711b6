"""Properties: any split of the history into batches, in any order and with replays, gives the
same gap figures, and stage totals are conserved."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta, timezone

from builders import raw_rows, raw_version
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import rows

from supplytrail import specs
from supplytrail.plans import marts as plan
from supplytrail.plans.gap_store import GapStore, gap_from_totals, stage_versions
from supplytrail.sources.warehouse import Warehouse

UTC = timezone.utc
T0 = datetime(2026, 9, 1, tzinfo=UTC)

version = st.tuples(
    st.integers(1, 4),  # id
    st.sampled_from(["ITM-A", "ITM-B"]),
    st.integers(1, 2),  # month of fecha
    st.sampled_from([1.0, 2.5, -1.0, 0.0]),
    st.integers(0, 3),  # change time, in days
    st.sampled_from(list(specs.STAGE_BY_LABEL)),
)


def _frames(spark, versions, batch_of):
    per_stage = {s.stage: [] for s in specs.STAGES}
    for n, (rid, code, month, qty, day, stage) in enumerate(versions):
        changed = T0 + timedelta(days=day)
        loaded = changed + timedelta(hours=1 + batch_of[n])
        per_stage[stage].append(
            raw_version(rid, code, date(2026, month, 5), qty, changed, loaded, f"b{batch_of[n]}")
        )
    return {
        s.table.name: raw_rows(spark, s.table, per_stage[s.stage]) for s in specs.STAGES
    }


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    versions=st.lists(version, min_size=1, max_size=8, unique_by=lambda v: (v[0], v[4], v[5])),
    batches=st.integers(1, 3),
    seed=st.randoms(use_true_random=False),
)
def test_batches_in_any_order_give_the_same_gap(spark, versions, batches, seed):
    batch_of = [seed.randrange(batches) for _ in versions]
    everything = _frames(spark, versions, batch_of)
    want = sorted(rows(plan.gap_rows(everything).toPandas()))

    store = GapStore(spark, Warehouse(tempfile.mkdtemp(prefix="prop-")), "gap").create()
    order = list(range(batches))
    seed.shuffle(order)
    # Every batch is delivered, in a random order, and the first one is replayed at the end.
    for sequence, b in enumerate(order + order[:1], start=1):
        part = {
            name: df.where(df[specs.BATCH_ID] == f"b{b}") for name, df in everything.items()
        }
        store.apply(stage_versions(part), sequence)
    got = sorted(rows(gap_from_totals(store.totals()).toPandas()))
    assert got == want
    # Stage totals are conserved: the gap sums equal the sums over current rows per stage.
    current = plan.current_by_stage(everything)
    for stage, column in specs.GAP.quantity_columns.items():
        total = sum(r[0] or 0 for r in current[stage].select("cantidad").collect())
        index = list(specs.GAP_COLUMNS).index(column)
        assert abs(sum(r[index] for r in got) - total) < 1e-9
