"""Atomic publishing, and pseudonymization of chart numbers."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

import pytest
from builders import raw_rows, raw_version
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.operators.gap import checked_pepper, privacy_enabled
from supplytrail.operators.reports import patient_item_usage
from supplytrail.plans import marts as plan
from supplytrail.plans.publish import publish_mart, published_versions
from supplytrail.sources.warehouse import Warehouse

UTC = timezone.utc
AT = datetime(2026, 9, 1, tzinfo=UTC)


def test_publish_switches_whole_versions(spark, scratch):
    wh = Warehouse(scratch)
    assert wh.read_mart(spark, "m", specs.GAP_SCHEMA).count() == 0
    first = spark.range(5).select(F.col("id").alias("x"))
    assert publish_mart(spark, wh, "m", first, ("x",)).first()["row_count"] == 5
    second = spark.range(7).select(F.col("id").alias("x"))
    publish_mart(spark, wh, "m", second, ("x",))
    assert spark.read.parquet(*wh.current_mart_paths(spark, "m")).count() == 7
    # A build that fails while writing leaves the published version as it was.
    broken = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x")
    )
    with pytest.raises(Exception):
        publish_mart(spark, wh, "m", broken, ("x",))
    assert spark.read.parquet(*wh.current_mart_paths(spark, "m")).count() == 7
    assert published_versions(spark, wh, "m").count() == 2


def test_every_row_of_the_event_mart_is_built_once(spark, scratch):
    built = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(row):
        built.add(1)
        return row

    days = F.date_add(F.lit(date(2026, 1, 1)), F.col("id").cast("int")).alias("fecha")
    item, stage = F.lit("GUA-M").alias("insumo_codigo"), F.lit("hc").alias("stage")
    events = spark.range(100).select(item, days, stage, counted("id").alias("origen_id"))
    wh = Warehouse(scratch)
    publish_mart(spark, wh, specs.MART_EVENTS, events, by_month="fecha")
    assert built.value == 100
    stored = spark.read.parquet(*wh.current_mart_paths(spark, specs.MART_EVENTS))
    assert sorted(r["origen_id"] for r in stored.collect()) == list(range(100))


def test_hash_vector_and_switch():
    assert privacy_enabled(" Yes ") and privacy_enabled("1") and privacy_enabled("ON")
    assert not privacy_enabled("no") and not privacy_enabled(None) and not privacy_enabled("")
    with pytest.raises(ValueError):
        checked_pepper("   ")
    assert checked_pepper(" pepper ") == "pepper"


def _charts(spark):
    # Chart numbers and clinicians are made up for the test.
    rows = [
        raw_version(1, "GUA-M", date(2026, 8, 3), 12, AT, AT, own=("HIST-1001", "Dra. Prueba")),
        raw_version(2, "GUA-M", date(2026, 8, 4), 12, AT, AT, own=("", "Dr. Prueba")),
        raw_version(3, "GUA-M", date(2026, 8, 5), 12, AT, AT, own=(None, "Dr. Prueba")),
    ]
    raws = {t.name: raw_rows(spark, t, []) for t in specs.SOURCE_TABLES}
    raws["hc_registros"] = raw_rows(spark, specs.HC, rows)
    return raws


def test_pseudonymized_chain(spark):
    secret = "s3cr3t-pepper-value"
    raws = _charts(spark)
    events = plan.build_event_chain(spark, raws, AT, privacy="true", pepper=f"  {secret} ")
    refs = {r["origen_id"]: r["paciente_ref"] for r in events.collect()}
    assert refs[1] == hashlib.sha256(f"HIST-1001{secret}".encode()).hexdigest()
    assert refs[2] == hashlib.sha256(secret.encode()).hexdigest()
    assert refs[3] is None
    vector = plan.build_event_chain(spark, _charts(spark), AT, privacy="on", pepper="pepper")
    got = vector.where("origen_id = 1").first()["paciente_ref"]
    assert got == "f5e9ef7d78b06690bd78159b3e8ae6e5ba2e7b5f5defea280417f5feb5ceae4d"
    plain = plan.build_event_chain(spark, raws, AT)
    assert plain.where("origen_id = 1").first()["paciente_ref"] == "HIST-1001"
    with pytest.raises(ValueError):
        plan.build_event_chain(spark, raws, AT, privacy="yes", pepper=" ")


def test_pepper_stays_out_of_plans(spark, capsys):
    secret = "pepper-not-in-plans-42"
    events = plan.build_event_chain(spark, _charts(spark), AT, privacy="on", pepper=secret)
    events.explain("extended")
    usage = patient_item_usage(spark, plan.current_by_stage(_charts(spark))["hc"], secret)
    usage.explain("extended")
    printed = capsys.readouterr().out
    assert "paciente_ref" in printed or "sha2" in printed
    assert secret not in printed
    assert "HIST-1001" not in {r["paciente_ref"] for r in usage.collect()}


def test_analyst_views(spark, scratch):
    wh = Warehouse(scratch, fresh=True)
    publish_mart(spark, wh, specs.MART_GAP, plan.build_traceability_gap(_charts(spark), AT))
    names = wh.register_views(spark)
    assert specs.MART_GAP in names and "raw_hc_registros" in names
    got = spark.sql(
        "SELECT insumo_codigo, motivo, qty_entrega, qty_hc FROM trazabilidad_gap"
    ).collect()
    assert [(r["insumo_codigo"], r["motivo"]) for r in got] == [("GUA-M", "sin_entrega")]
