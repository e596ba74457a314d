"""Map each job to the SQL spec that defines its expected output."""

from wardbook.jobs import all_jobs
from wardbook.specs import spec_files

# Specs are named after the result they compute. For report jobs, this matches the job name.
JOB_SPECS = {name: name for name in all_jobs() if name in spec_files()} | {
    "load_hospital_database": "table_descriptions",
    "load_dimension_tables": "dimension_rows",
    "load_bookable_resources": "bookable_resources",
    "validate_change_feed": "change_verdicts",
    "load_new_bill_lines": "new_bill_lines",
    "derive_statements": "derived_statements",
    "complete_bill_lines": "completed_bill_lines",
    "mark_occupied_beds": "marked_beds",
    "merge_statement_changes": "merged_statements",
    "merge_bill_line_changes": "bill_line_effects",
    "publish_view_layer": "patient_overview",
    "publish_catalog_views": "view_descriptions",
    "run_scheduled_refresh": "published_days",
    "refresh_operations_incremental": "operations_before_and_after",
    "serve_finance_pages": "finance_pages",
    "serve_operations_pages": "operations_pages",
    "explain_revenue_restatements": "revenue_restatements",
    "refresh_daily_snapshot": "snapshot_totals",
    "refresh_revenue_incremental": "revenue_before_and_after",
    "refresh_to_collect_window": "to_collect_drift",
    "refresh_clock_changes": "clock_changes",
    "import_revenue_period": "revenue_period",
    "build_star_schema": "revenue_fact",
    "executive_monthly_scorecard": "monthly_scorecard",
    "check_constraints": "constraint_violations",
    "reconcile_row_counts": "view_row_counts",
    "detect_receipt_fanout": "receipt_fanout",
    "reconcile_collections_by_day": "daily_inflation",
    "reconcile_collections_by_cashier": "cashier_differences",
    "reconcile_revenue_to_source": "bill_line_outcomes",
    "reconcile_revenue_with_to_collect": "revenue_to_collect_bridge",
    "reconcile_appointments_with_visits": "booking_disagreements",
    "audit_unknown_codes": "unknown_codes",
    "audit_edge_cases": "edge_case_counts",
    "audit_orphan_references": "orphan_counts",
    "audit_encounter_statements": "encounter_findings",
    "audit_double_postings": "double_postings",
    "audit_bed_overlaps": "bed_overlaps",
    "audit_late_charges": "late_charges",
    "stream_land_change_feed": "landed_change_counts",
    "stream_revenue_totals": "daily_revenue",
    "stream_hourly_collections": "hourly_collections",
    "stream_receipt_cashiers": "receipt_cashiers",
    "stream_live_bed_occupancy": "live_bed_occupancy",
    "stream_appointment_upserts": "merged_appointments",
    "stream_first_visits": "first_visits",
}
