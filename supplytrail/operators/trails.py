"""Single deliveries followed through the stages: charting, billing, and the purchase they came from.

The source systems share no key, so records are paired by item, day and quantity. Pairing keeps one
row per record or pair through all rounds: a round numbers the open records of both sides inside
their group and merges those with the same number. Every round is one shuffle, and no record is
compared with more than one other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplytrail import specs
from supplytrail.functions.columns import exact, month_start
from supplytrail.operators.fifo import running_totals

# What two records must share, round by round, besides the item.
ROUNDS = (("fecha", "cantidad"), ("fecha",), ("month", "cantidad"))
RECORD = ("id", "fecha", "cantidad")
# Purchases and dispensings of one item that are sorted together.
LOTS_AT_ONCE = 4096


def pair_records(one: DataFrame, other: DataFrame, one_extra=(), other_extra=()) -> DataFrame:
    """``insumo_codigo, one, other``: every record of both sides once, in pairs where they match.

    ``one`` and ``other`` are structs of id, date, quantity and the extra columns, null for a record
    without a partner. Inside a group, records pair up in order of their ids.
    """
    sides = []
    for rows, extra in ((one, one_extra), (other, other_extra)):
        sides.append(rows.select("insumo_codigo", F.struct(*RECORD, *extra).alias("record")))
    missing = [F.lit(None).cast(side.schema["record"].dataType) for side in sides]
    rows = (
        sides[0]
        .select("insumo_codigo", F.col("record").alias("one"), missing[1].alias("other"))
        .unionByName(sides[1].select("insumo_codigo", missing[0].alias("one"), F.col("record").alias("other")))
    )
    for shared in ROUNDS:
        rows = _pair_round(rows, shared)
    return rows


def _pair_round(rows: DataFrame, shared: tuple[str, ...]) -> DataFrame:
    is_open = F.col("one").isNull() | F.col("other").isNull()

    def of_either(name: str) -> Column:
        return F.coalesce(F.col("one")[name], F.col("other")[name])

    values = {"fecha": of_either("fecha"), "month": month_start(of_either("fecha")), "cantidad": of_either("cantidad")}
    group = ["insumo_codigo", "open", *shared]
    keyed = rows.select("insumo_codigo", "one", "other", is_open.alias("open"), *[values[c].alias(c) for c in shared])
    upto = Window.partitionBy(*group).orderBy(of_either("id")).rowsBetween(Window.unboundedPreceding, 0)
    # Counted per side; a pair made earlier keeps to itself under its own id.
    number = (
        F.when(~F.col("open"), F.col("one.id"))
        .when(F.col("one").isNotNull(), F.count("one").over(upto))
        .otherwise(F.count("other").over(upto))
    )
    return (
        keyed.withColumn("number", number)
        .groupBy(*group, "number")
        .agg(F.max("one").alias("one"), F.max("other").alias("other"))
        .select("insumo_codigo", "one", "other")
    )


def match_trails(
    dispensed: DataFrame, charted: DataFrame, billed: DataFrame, tolerance: float = specs.GAP.tolerance
) -> DataFrame:
    """Every dispensing with its charted and billed record, and every record without a dispensing.

    The inputs hold current rows. ``motivo`` names the first reason that breaks the trail.
    """

    def keyed(pairs: DataFrame, name: str) -> DataFrame:
        # Records without a dispensing carry a key of their own, so they neither meet nor pile up.
        kind = F.when(F.col("one").isNotNull(), "entrega").otherwise(name)
        return pairs.select(
            kind.alias("kind"),
            F.coalesce("one.id", "other.id").alias("key"),
            F.struct("insumo_codigo", "one", "other").alias(name),
        )

    both = keyed(pair_records(dispensed, charted), "hc").join(
        keyed(pair_records(dispensed, billed), "facturacion"), ["kind", "key"], "full_outer"
    )
    given = F.col("hc.one")
    hc, bill = F.col("hc.other"), F.col("facturacion.other")

    def differs(record: Column) -> Column:
        return F.abs(exact(record["cantidad"]) - exact(given["cantidad"])) > F.lit(tolerance)

    reason = (
        F.when(given.isNull(), "sin_entrega")
        .when(hc.isNull() & bill.isNull(), "no_registrado_hc_ni_facturacion")
        .when(hc.isNull(), "no_registrado_hc")
        .when(bill.isNull(), "no_registrado_facturacion")
        .when(differs(hc) | differs(bill), "discrepancia")
        .otherwise("completo")
    )
    return both.select(
        given["id"].alias("entrega_id"),
        hc["id"].alias("hc_id"),
        bill["id"].alias("facturacion_id"),
        F.coalesce("hc.insumo_codigo", "facturacion.insumo_codigo").alias("insumo_codigo"),
        F.coalesce(given["fecha"], hc["fecha"], bill["fecha"]).alias("fecha"),
        given["cantidad"].alias("cantidad"),
        hc["cantidad"].alias("hc_cantidad"),
        bill["cantidad"].alias("facturacion_cantidad"),
        reason.alias("motivo"),
    )


def spans(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """``insumo_codigo, low, high, <name>``: the stretch of the item's running total a row covers."""
    totals, _ = running_totals(rows)
    return totals.select(
        "insumo_codigo",
        (F.col("_cum") - F.col("_q")).alias("low"),
        F.col("_cum").alias("high"),
        F.struct(*columns).alias(name),
    )


def shared_quantities(lots: DataFrame, uses: DataFrame) -> DataFrame:
    """``insumo_codigo, lot, use, quantity`` for every stretch covered by a use, its lot null beyond
    the last one.

    An item's running total is cut into sections, so that a busy item is not one task. Inside a
    section the ends of both sides are sorted together: up to each end, the stretch belongs to the
    nearest lot and the nearest use that reach it.
    """
    none = {name: F.lit(None).cast(rows.schema[name].dataType) for name, rows in (("lot", lots), ("use", uses))}
    both = lots.withColumn("use", none["use"]).unionByName(uses.withColumn("lot", none["lot"]))
    sizes = both.groupBy("insumo_codigo").agg(
        F.greatest(
            F.ceil(F.max("high") / (F.floor(F.count("*") / LOTS_AT_ONCE) + 1)), F.lit(1)
        ).cast("decimal(20,0)").alias("width")
    )
    # A row that ends exactly at a section's end does not reach into the next one.
    first = F.floor(F.col("low") / F.col("width")).cast("long")
    last = F.greatest(F.ceil(F.col("high") / F.col("width")).cast("long") - 1, first)
    cut = both.join(sizes, "insumo_codigo").select("*", F.explode(F.sequence(first, last)).alias("section"))
    start = (F.col("section") * F.col("width")).cast("decimal(30,10)")
    ends = cut.select(
        "insumo_codigo", "section", "lot", "use", start.alias("start"),
        F.least(F.col("high"), start + F.col("width")).cast("decimal(30,10)").alias("end"),
    )
    section = Window.partitionBy("insumo_codigo", "section")
    reaching = section.orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ends.withColumns(
            {
                "lot": F.last("lot", ignorenulls=True).over(reaching),
                "use": F.last("use", ignorenulls=True).over(reaching),
            }
        )
        .withColumn("before", F.coalesce(F.lead("end").over(section.orderBy(F.desc("end"))), "start"))
        .where((F.col("end") > F.col("before")) & F.col("use").isNotNull())
        .select("insumo_codigo", "lot", "use", (F.col("end") - F.col("before")).alias("quantity"))
    )


def recall_trace(purchased: DataFrame, dispensed: DataFrame, charted: DataFrame) -> DataFrame:
    """Which purchases each dispensing drew on, first in, first out, with its ward and patient.

    The inputs hold current rows; quantities of zero or less take no part. Quantity dispensed beyond
    all purchases has no purchase. The patient is that of the charted record paired with the
    dispensing.
    """
    pairs = pair_records(dispensed, charted, ("sector_destino",), ("nro_historia",))
    given = pairs.where("one is not null").select(
        F.col("one.id").alias("entrega_id"),
        "one.fecha",
        "one.sector_destino",
        F.col("other.id").alias("hc_id"),
        "other.nro_historia",
    )
    bought = purchased.select(F.col("id").alias("compra_id"), "proveedor", "nro_comprobante")
    # Only ids are sorted by running total; the texts are joined to the result.
    parts = shared_quantities(
        spans(purchased.where("cantidad > 0"), "lot", ["id"]), spans(dispensed.where("cantidad > 0"), "use", ["id"])
    )
    # A pair that runs over the end of a section has a part in each.
    return (
        parts.groupBy("insumo_codigo", F.col("lot.id").alias("compra_id"), F.col("use.id").alias("entrega_id"))
        .agg(F.sum("quantity").cast("double").alias("cantidad"))
        .join(given, "entrega_id")
        .join(bought, "compra_id", "left")
        .select(
            "compra_id",
            "entrega_id",
            "insumo_codigo",
            "cantidad",
            "proveedor",
            "nro_comprobante",
            "fecha",
            "sector_destino",
            "hc_id",
            "nro_historia",
        )
    )
