"""Report jobs over the marts and the current source rows.

Each job takes ``(spark, tables_dir)``. The SQL constants state in DuckDB's dialect what the job
returns over the same tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplytrail import specs
from supplytrail.jobs.common import SNAPSHOT_TIME, raws, tables
from supplytrail.jobs import marts
from supplytrail.jobs.marts import STATEMENT_PEPPER, TRACEABILITY_GAP_SQL, _current, _events_sql
from supplytrail.operators import approx, fifo
from supplytrail.operators import reports as R
from supplytrail.operators.gap import coverage_indicators
from supplytrail.operators.versions import latest_version
from supplytrail.plans import marts as plan

AUDIT_RATE = 0.01
AUDIT_SEED = 20260801
CONTROL_STAGE = "compra"

_GAP = f"gap AS ({TRACEABILITY_GAP_SQL})"
_EVENTS = f"ev AS ({_events_sql()})"


def _gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.gap_rows(raws(spark, tables_dir))


def _current_stage(spark: SparkSession, tables_dir: str, spec: specs.TableSpec) -> DataFrame:
    return latest_version(tables(spark, tables_dir).raw(spec))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.build_event_chain(spark, raws(spark, tables_dir), SNAPSHOT_TIME)


# -- documented queries --------------------------------------------------------------------------
GAP_REPORT_SQL = f"WITH {_GAP} SELECT insumo_codigo, periodo, motivo, qty_entrega, qty_hc FROM gap"


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item-month of the gap mart: reason, dispensed and charted quantity."""
    return R.gap_report(_gap(spark, tables_dir))


def indicator_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coverage indicator per month with its value and written definition."""
    return R.indicator_report(coverage_indicators(_gap(spark, tables_dir)))


EVENTS_BY_STAGE_SQL = f"WITH {_EVENTS} SELECT stage, count(*) AS events FROM ev GROUP BY stage"


def events_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events per stage in the event mart (current rows only)."""
    return R.events_by_stage(_events(spark, tables_dir))


GAPS_BY_REASON_SQL = f"WITH {_GAP} SELECT motivo, count(*) AS item_months FROM gap GROUP BY motivo"


def gaps_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of item-months per gap reason."""
    return R.gaps_by_reason(_gap(spark, tables_dir))


STAGE_CONTROL_TOTAL_SQL = f"""WITH {_EVENTS}
SELECT '{CONTROL_STAGE}' AS stage,
    CAST(coalesce(sum(CAST(cantidad AS DECIMAL(30,10))), 0) AS DOUBLE) AS total_cantidad,
    count(*) AS events
FROM ev WHERE stage = '{CONTROL_STAGE}'"""


def stage_control_total(
    spark: SparkSession, tables_dir: str, stage: str = CONTROL_STAGE
) -> DataFrame:
    """Control total of one stage: exact quantity and event count."""
    return R.stage_control_total(_events(spark, tables_dir), stage)


# -- gap mart reports ----------------------------------------------------------------------------
STOCK_BALANCE_SQL = f"""WITH {_GAP}
SELECT insumo_codigo, periodo, qty_compra, qty_entrega,
    CAST(sum(CAST(qty_compra AS DECIMAL(30,10)) - CAST(qty_entrega AS DECIMAL(30,10)))
        OVER (PARTITION BY insumo_codigo ORDER BY periodo
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_balance
FROM gap"""


def stock_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running purchased-minus-dispensed balance per item over the months."""
    return R.stock_balance(_gap(spark, tables_dir))


NEGATIVE_STOCK_ITEMS_SQL = f"""WITH b AS ({STOCK_BALANCE_SQL}), n AS (
    SELECT * FROM b WHERE running_balance < 0
)
SELECT insumo_codigo,
    min(periodo) OVER (PARTITION BY insumo_codigo) AS first_negative,
    running_balance AS lowest_balance, periodo AS lowest_month,
    count(*) OVER (PARTITION BY insumo_codigo) AS negative_months
FROM n
QUALIFY row_number() OVER (PARTITION BY insumo_codigo ORDER BY running_balance, periodo) = 1"""


def negative_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose cumulative dispensing exceeded cumulative purchases in some month."""
    return R.negative_stock_items(_gap(spark, tables_dir))


ITEM_COVERAGE_SQL = f"""WITH {_GAP}, t AS (
    SELECT insumo_codigo, count(*) AS months,
        count(*) FILTER (WHERE motivo = 'completo') AS complete_months,
        CAST(sum(CAST(qty_entrega AS DECIMAL(30,10))) AS DOUBLE) AS qty_entrega,
        CAST(sum(CAST(qty_hc AS DECIMAL(30,10))) AS DOUBLE) AS qty_hc,
        CAST(sum(CAST(qty_facturacion AS DECIMAL(30,10))) AS DOUBLE) AS qty_facturacion
    FROM gap GROUP BY insumo_codigo
)
SELECT *, CASE WHEN qty_entrega = 0 THEN 0.0 ELSE qty_hc / qty_entrega END AS cobertura_hc,
    CASE WHEN qty_entrega = 0 THEN 0.0 ELSE qty_facturacion / qty_entrega END
        AS cobertura_facturacion
FROM t"""


def item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the whole period: totals, coverage ratios and complete months."""
    return R.item_coverage(_gap(spark, tables_dir))


GAP_STREAKS_SQL = f"""WITH {_GAP}, b AS (
    SELECT insumo_codigo, periodo, year(periodo) * 12 + month(periodo) AS m FROM gap
    WHERE motivo <> 'completo'
), i AS (
    SELECT insumo_codigo, periodo, m - row_number() OVER (PARTITION BY insumo_codigo ORDER BY m)
        AS isl FROM b
), s AS (
    SELECT insumo_codigo, CAST(count(*) AS INTEGER) AS longest, min(periodo) AS streak_start,
        max(periodo) AS streak_end FROM i GROUP BY insumo_codigo, isl
)
SELECT insumo_codigo, longest, streak_start, streak_end,
    CAST(sum(longest) OVER (PARTITION BY insumo_codigo) AS BIGINT) AS broken_months
FROM s
QUALIFY row_number() OVER (PARTITION BY insumo_codigo ORDER BY longest DESC, streak_start) = 1"""


def gap_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, its longest run of consecutive broken months."""
    return R.gap_streaks(_gap(spark, tables_dir))


TOP_GAP_ITEMS_SQL = f"""WITH {_GAP}
SELECT periodo, CAST(row_number() OVER (PARTITION BY periodo
        ORDER BY abs(delta_entrega_hc) DESC, insumo_codigo) AS INTEGER) AS rank,
    insumo_codigo, delta_entrega_hc, motivo
FROM gap QUALIFY rank <= 10"""


def top_gap_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ten items with the largest dispensed-minus-charted difference."""
    return R.top_gap_items(_gap(spark, tables_dir), k)


REASON_TRANSITIONS_SQL = f"""WITH {_GAP}, p AS (
    SELECT insumo_codigo,
        lag(motivo) OVER w AS from_motivo, motivo AS to_motivo,
        (year(periodo) * 12 + month(periodo))
            - lag(year(periodo) * 12 + month(periodo)) OVER w AS step
    FROM gap WINDOW w AS (PARTITION BY insumo_codigo ORDER BY periodo)
)
SELECT from_motivo, to_motivo, count(*) AS transitions, count(DISTINCT insumo_codigo) AS items
FROM p WHERE step = 1 GROUP BY from_motivo, to_motivo"""


def reason_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of item moves between gap reasons from one month to the next."""
    return R.reason_transitions(_gap(spark, tables_dir))


OVERBILLING_REPORT_SQL = f"""WITH {_GAP}
SELECT insumo_codigo, periodo, qty_entrega, qty_facturacion,
    CAST(CAST(qty_facturacion AS DECIMAL(30,10)) - CAST(qty_entrega AS DECIMAL(30,10)) AS DOUBLE)
        AS excess, motivo
FROM gap
WHERE CAST(qty_facturacion AS DECIMAL(30,10)) - CAST(qty_entrega AS DECIMAL(30,10)) > 0.001"""


def overbilling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-months billed for more than was dispensed."""
    return R.overbilling_report(_gap(spark, tables_dir))


GAP_ROLLUP_BY_FAMILY_SQL = f"""WITH {_GAP}, t AS (
    SELECT gap.*, coalesce(c.familia, 'sin_catalogo') AS familia
    FROM gap LEFT JOIN insumos c ON c.codigo = gap.insumo_codigo
)
SELECT CASE grouping(periodo, familia) WHEN 0 THEN 'family_month' WHEN 1 THEN 'month'
        ELSE 'all' END AS level,
    familia, periodo, count(*) AS item_months,
    CAST(sum(CAST(qty_entrega AS DECIMAL(30,10))) AS DOUBLE) AS qty_entrega,
    CAST(sum(CAST(qty_hc AS DECIMAL(30,10))) AS DOUBLE) AS qty_hc,
    CAST(sum(CAST(qty_facturacion AS DECIMAL(30,10))) AS DOUBLE) AS qty_facturacion
FROM t GROUP BY ROLLUP (periodo, familia)"""


def gap_rollup_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities by item family and month, with month totals and a grand total."""
    return R.gap_rollup_by_family(_gap(spark, tables_dir), tables(spark, tables_dir).catalog())


_REASON_COUNTS = ", ".join(f"count(*) FILTER (WHERE motivo = '{r}') AS {r}" for r in specs.REASONS)
MONTHLY_REASON_PIVOT_SQL = f"""WITH {_GAP}
SELECT periodo, {_REASON_COUNTS}, count(*) AS items
FROM gap GROUP BY periodo"""


def monthly_reason_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month with the number of items in each gap reason."""
    return R.monthly_reason_pivot(_gap(spark, tables_dir))


# -- reports over current source rows ------------------------------------------------------------
def _by_month(raw: str, keys: str, measures: str) -> str:
    return f"""SELECT {keys}, CAST(date_trunc('month', fecha) AS DATE) AS periodo, {measures}
FROM {_current(raw)} c GROUP BY ALL"""


WARD_CONSUMPTION_SQL = _by_month(
    "raw_entregas_farmacia",
    "sector_destino",
    "count(*) AS lines, count(DISTINCT insumo_codigo) AS items, "
    "CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) AS cantidad",
)


def ward_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dispensed quantity per receiving ward."""
    return R.ward_consumption(_current_stage(spark, tables_dir, specs.ENTREGAS))


SUPPLIER_PURCHASES_SQL = _by_month(
    "raw_compras",
    "proveedor",
    "count(*) AS lines, count(DISTINCT nro_comprobante) AS orders, "
    "count(DISTINCT insumo_codigo) AS items, "
    "CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) AS cantidad",
)


def supplier_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchase lines, orders, items and quantity per supplier."""
    return R.supplier_purchases(_current_stage(spark, tables_dir, specs.COMPRAS))


INSURER_BILLING_SQL = _by_month(
    "raw_facturacion",
    "obra_social",
    "count(*) AS lines, count(DISTINCT nro_factura) AS invoices, "
    "CAST(coalesce(sum(CAST(cantidad AS DECIMAL(30,10))) FILTER (WHERE cantidad > 0), 0) "
    "AS DOUBLE) AS billed, "
    "CAST(coalesce(sum(CAST(cantidad AS DECIMAL(30,10))) FILTER (WHERE cantidad < 0), 0) "
    "AS DOUBLE) AS credited, "
    "CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) AS net",
)


def insurer_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly billed and credited quantity per insurer."""
    return R.insurer_billing(_current_stage(spark, tables_dir, specs.FACTURACION))


CLINICIAN_CHARTING_SQL = _by_month(
    "raw_hc_registros",
    "profesional",
    "count(*) AS entries, CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) AS cantidad, "
    "count(DISTINCT CASE WHEN trim(nro_historia) <> '' THEN nro_historia END) AS patients",
)


def clinician_charting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charting entries, quantity and distinct patients per clinician."""
    return R.clinician_charting(_current_stage(spark, tables_dir, specs.HC))


PATIENT_ITEM_USAGE_SQL = f"""SELECT sha256(nro_historia || '{STATEMENT_PEPPER}') AS paciente_ref,
    insumo_codigo, count(*) AS entries,
    CAST(sum(CAST(cantidad AS DECIMAL(30,10))) AS DOUBLE) AS cantidad,
    min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM {_current("raw_hc_registros")} c WHERE trim(nro_historia) <> ''
GROUP BY ALL"""


def patient_item_usage(
    spark: SparkSession, tables_dir: str, pepper: str
) -> DataFrame:
    """Charted quantity per pseudonymized patient and item; no chart number is returned."""
    return R.patient_item_usage(spark, _current_stage(spark, tables_dir, specs.HC), pepper)


def _late_sql() -> str:
    parts = [
        f"SELECT '{s.stage}' AS stage, fecha, cantidad, updated_at "
        f"FROM {_current(s.table.raw_name)}"
        for s in specs.STAGES
    ]
    union = " UNION ALL ".join(parts)
    late = "epoch_us(updated_at) > (CAST(fecha - DATE '1970-01-01' AS BIGINT) + 7) * 86400000000"
    return f"""WITH e AS ({union})
SELECT stage, CAST(date_trunc('month', fecha) AS DATE) AS periodo, count(*) AS rows,
    count(*) FILTER (WHERE {late}) AS late_rows,
    CAST(coalesce(sum(CAST(cantidad AS DECIMAL(30,10))) FILTER (WHERE {late}), 0) AS DOUBLE)
        AS late_cantidad,
    CAST(max(CAST(timezone('UTC', updated_at) AS DATE) - fecha) AS INTEGER) AS max_delay_days
FROM e GROUP BY ALL"""


LATE_ENTRIES_REPORT_SQL = _late_sql()


def late_entries_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per stage and month, current rows entered or changed more than a week after their date."""
    return R.late_entries_report(plan.current_by_stage(raws(spark, tables_dir)), days)


def item_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item key forms written in more than one way, or missing from the catalog."""
    current = plan.current_by_stage(raws(spark, tables_dir))
    rows = None
    for df in current.values():
        part = df.select("insumo_codigo", "insumo_nombre", "unidad")
        rows = part if rows is None else rows.unionByName(part)
    return R.item_label_conflicts(rows, tables(spark, tables_dir).catalog())


def audit_sample(
    spark: SparkSession, tables_dir: str, rate: float = AUDIT_RATE, seed: int = AUDIT_SEED
) -> DataFrame:
    """A repeatable random sample of current events for manual audit."""
    return R.audit_sample(_events(spark, tables_dir), rate, seed)


def fifo_lot_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-in, first-out use of each purchase lot by the item's dispensings."""
    ts = tables(spark, tables_dir)
    purchases = latest_version(ts.raw(specs.COMPRAS))
    dispensings = latest_version(ts.raw(specs.ENTREGAS))
    return fifo.fifo_lots(purchases, dispensings)


# -- approximate monitoring ----------------------------------------------------------------------
def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per raw table, with the exact row count."""
    ts = tables(spark, tables_dir)
    return approx.distinct_ids({t.raw_name: ts.raw(t) for t in specs.SOURCE_TABLES})


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct charted patients per month."""
    return approx.distinct_patients(_current_stage(spark, tables_dir, specs.HC))


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of dispensed quantity per item."""
    return approx.quantity_quantiles(_current_stage(spark, tables_dir, specs.ENTREGAS))


def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with at least one percent of current dispensing lines."""
    return approx.heavy_hitters(_current_stage(spark, tables_dir, specs.ENTREGAS))


def dispensing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next months' dispensed quantity per item, forecast from the monthly history."""
    dispensings = _current_stage(spark, tables_dir, specs.ENTREGAS)
    return approx.dispensing_forecast(dispensings, as_of=SNAPSHOT_TIME.date())


def gap_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-months whose gap pattern departs from the item's usual behaviour, scored."""
    return approx.gap_anomalies(_gap(spark, tables_dir))


INDICATOR_REPORT_SQL = (
    f"SELECT indicador, periodo, valor, definicion FROM ({marts.COVERAGE_INDICATORS_SQL})"
)


def _label_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT insumo_codigo, insumo_nombre, unidad FROM {_current(s.table.raw_name)}"
        for s in specs.STAGES
    )
    return f"""WITH c AS ({rows})
SELECT nfc_normalize(upper(trim(insumo_codigo))) AS code_key,
    count(DISTINCT insumo_codigo) AS codes, count(DISTINCT insumo_nombre) AS names,
    count(DISTINCT unidad) AS units,
    bool_or(insumo_codigo IN (SELECT codigo FROM insumos)) AS in_catalog,
    count(*) AS rows
FROM c GROUP BY 1
HAVING count(DISTINCT insumo_codigo) > 1 OR count(DISTINCT insumo_nombre) > 1
    OR count(DISTINCT unidad) > 1 OR NOT bool_or(insumo_codigo IN (SELECT codigo FROM insumos))"""


ITEM_LABEL_CONFLICTS_SQL = _label_sql()
