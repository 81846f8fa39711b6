"""Every job whose result SQL can state is compared row for row with DuckDB over the same tables."""

from __future__ import annotations

from functools import partial

import pytest
from oracle import compare

from supplytrail.jobs import audits, history, loads, marts, quality, recovery, reports, streams, trails

CASES = {
    "build_event_chain": (marts.build_event_chain, marts.EVENT_CHAIN_SQL),
    "pseudonymize_event_chain": (
        partial(marts.pseudonymize_event_chain, pepper=marts.STATEMENT_PEPPER),
        marts.PSEUDONYMIZED_EVENT_CHAIN_SQL,
    ),
    "build_traceability_gap": (marts.build_traceability_gap, marts.TRACEABILITY_GAP_SQL),
    "build_coverage_indicators": (
        marts.build_coverage_indicators,
        marts.COVERAGE_INDICATORS_SQL,
    ),
    "gap_as_of": (marts.gap_as_of, marts.GAP_AS_OF_SQL),
    "gap_report": (reports.gap_report, reports.GAP_REPORT_SQL),
    "events_by_stage": (reports.events_by_stage, reports.EVENTS_BY_STAGE_SQL),
    "gaps_by_reason": (reports.gaps_by_reason, reports.GAPS_BY_REASON_SQL),
    "stage_control_total": (reports.stage_control_total, reports.STAGE_CONTROL_TOTAL_SQL),
    "stock_balance": (reports.stock_balance, reports.STOCK_BALANCE_SQL),
    "negative_stock_items": (reports.negative_stock_items, reports.NEGATIVE_STOCK_ITEMS_SQL),
    "item_coverage": (reports.item_coverage, reports.ITEM_COVERAGE_SQL),
    "gap_streaks": (reports.gap_streaks, reports.GAP_STREAKS_SQL),
    "top_gap_items": (reports.top_gap_items, reports.TOP_GAP_ITEMS_SQL),
    "reason_transitions": (reports.reason_transitions, reports.REASON_TRANSITIONS_SQL),
    "overbilling_report": (reports.overbilling_report, reports.OVERBILLING_REPORT_SQL),
    "gap_rollup_by_family": (reports.gap_rollup_by_family, reports.GAP_ROLLUP_BY_FAMILY_SQL),
    "monthly_reason_pivot": (reports.monthly_reason_pivot, reports.MONTHLY_REASON_PIVOT_SQL),
    "ward_consumption": (reports.ward_consumption, reports.WARD_CONSUMPTION_SQL),
    "supplier_purchases": (reports.supplier_purchases, reports.SUPPLIER_PURCHASES_SQL),
    "insurer_billing": (reports.insurer_billing, reports.INSURER_BILLING_SQL),
    "clinician_charting": (reports.clinician_charting, reports.CLINICIAN_CHARTING_SQL),
    "patient_item_usage": (
        partial(reports.patient_item_usage, pepper=marts.STATEMENT_PEPPER),
        reports.PATIENT_ITEM_USAGE_SQL,
    ),
    "late_entries_report": (reports.late_entries_report, reports.LATE_ENTRIES_REPORT_SQL),
    "latest_version": (history.latest_version, history.LATEST_VERSION_SQL),
    "version_history": (history.version_history, history.VERSION_HISTORY_SQL),
    "watermark_lookup": (history.watermark_lookup, history.WATERMARK_LOOKUP_SQL),
    "reconcile_source_raw": (quality.reconcile_source_raw, quality.RECONCILE_SOURCE_RAW_SQL),
    "quality_gate": (quality.quality_gate, quality.QUALITY_GATE_SQL),
    "stream_gap_totals": (streams.stream_gap_totals, marts.GAP_ROWS_SQL),
    "mart_version_diff": (marts.mart_version_diff, marts.MART_VERSION_DIFF_SQL),
    "indicator_report": (reports.indicator_report, reports.INDICATOR_REPORT_SQL),
    "item_label_conflicts": (reports.item_label_conflicts, reports.ITEM_LABEL_CONFLICTS_SQL),
    "change_log": (history.change_log, history.CHANGE_LOG_SQL),
    "merge_current_state": (history.merge_current_state, history.MERGE_CURRENT_STATE_SQL),
    "watermark_history": (history.watermark_history, history.WATERMARK_HISTORY_SQL),
    "source_growth": (history.source_growth, history.SOURCE_GROWTH_SQL),
    "load_latency": (history.load_latency, history.LOAD_LATENCY_SQL),
    "replayed_rows_report": (history.replayed_rows_report, history.REPLAYED_ROWS_REPORT_SQL),
    "batch_audit": (history.batch_audit, history.BATCH_AUDIT_SQL),
    "key_level_reconciliation": (
        quality.key_level_reconciliation,
        quality.KEY_LEVEL_RECONCILIATION_SQL,
    ),
    "stale_update_check": (quality.stale_update_check, quality.STALE_UPDATE_CHECK_SQL),
    "validate_source_rows": (quality.validate_source_rows, quality.VALIDATE_SOURCE_ROWS_SQL),
    "expect_counts": (quality.expect_counts, quality.EXPECT_COUNTS_SQL),
    "source_counts_snapshot": (quality.source_counts_snapshot, quality.SOURCE_COUNTS_SNAPSHOT_SQL),
    "incremental_load": (loads.incremental_load, loads.INCREMENTAL_LOAD_SQL),
    "full_snapshot_load": (loads.full_snapshot_load, loads.FULL_SNAPSHOT_LOAD_SQL),
    "hash_change_capture": (loads.hash_change_capture, loads.HASH_CHANGE_CAPTURE_SQL),
    "load_restart_after_stop": (loads.load_restart_after_stop, loads.LOAD_RESTART_AFTER_STOP_SQL),
    "archive_export": (loads.archive_export, loads.ARCHIVE_EXPORT_SQL),
    "refresh_warehouse": (loads.refresh_warehouse, loads.REFRESH_WAREHOUSE_SQL),
    "match_event_trails": (trails.match_event_trails, trails.MATCH_EVENT_TRAILS_SQL),
    "recall_trace": (trails.recall_trace, trails.RECALL_TRACE_SQL),
    "broken_trail_events": (trails.broken_trail_events, trails.BROKEN_TRAIL_EVENTS_SQL),
    "backfill_signoff": (audits.backfill_signoff, audits.BACKFILL_SIGNOFF_SQL),
    "quarantine_report": (audits.quarantine_report, audits.QUARANTINE_REPORT_SQL),
    "source_inventory": (audits.source_inventory, audits.SOURCE_INVENTORY_SQL),
    "indicator_history": (audits.indicator_history, audits.INDICATOR_HISTORY_SQL),
    "repair_warehouse": (recovery.repair_warehouse, recovery.REPAIR_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, sf001), sql, sf001)
    assert ok, message


def test_recent_row_counts_order(spark, sf001):
    ok, message = compare(
        history.recent_row_counts(spark, sf001), history.RECENT_ROW_COUNTS_SQL, sf001, ordered=True
    )
    assert ok, message


ODD_CASES = [
    "build_traceability_gap",
    "late_entries_report",
    "gap_streaks",
    "insurer_billing",
    "reconcile_source_raw",
    "key_level_reconciliation",
    "validate_source_rows",
    "replayed_rows_report",
    "change_log",
    "item_label_conflicts",
    "clinician_charting",
    "source_growth",
    "match_event_trails",
    "recall_trace",
    "backfill_signoff",
    "quarantine_report",
    "source_inventory",
    "indicator_history",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys gives the same answers."""
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    ok, message = compare(job(spark, odd), sql, odd)
    assert ok, message
