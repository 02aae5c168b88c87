"""The job catalogue: every job by name, as a ``(spark, source_dir) -> DataFrame`` function.

Run one from the command line::

    python -m finmart <job> <source_dir> [--show N]

``source_dir`` holds one Parquet dataset per table (``<table>.parquet``). Jobs that load write
under the session's warehouse folder (``finmart.warehouse.dir`` or
``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

from finmart.plans import (accruals, analytics, audits, budget, closing, corrections, customers, ledger,
                           movements, package_history, refresh, revenue, warehouse)

JOBS = {
    # revenue
    "revenue_extract": revenue.revenue_extract_job,
    "revenue_prepare_fact": revenue.revenue_prepare_fact_job,
    "revenue_doc_fact": revenue.revenue_doc_fact_job,
    "revenue_doc_backfill": revenue.revenue_doc_backfill_job,
    "revenue_unmatched_top_keys": revenue.revenue_unmatched_top_keys_job,
    "revenue_bill_audit": revenue.revenue_bill_audit_job,
    "revenue_doc_share": revenue.revenue_doc_share_job,
    # customer base
    "customer_extract": customers.customer_extract_job,
    "contract_value_sum": customers.contract_value_sum_job,
    "customer_clean": customers.customer_clean_job,
    "customer_prepare_fact": customers.customer_prepare_fact_job,
    "customer_base_fact": customers.customer_base_fact_job,
    "customer_base_backfill": customers.customer_base_backfill_job,
    "customer_base_latest": customers.customer_base_latest_job,
    "customer_unmatched_top_keys": customers.customer_unmatched_top_keys_job,
    "customer_stage_row_audit": customers.customer_stage_row_audit_job,
    "tax_type_domain_check": customers.tax_type_domain_check_job,
    "customer_base_trend": customers.customer_base_trend_job,
    "customer_base_month_end": customers.customer_base_month_end_job,
    "fact_upsert": customers.fact_upsert_job,
    "customer_tax_id_types": customers.customer_tax_id_types_job,
    "customer_name_clean": customers.customer_name_clean_job,
    "status_label_audit": customers.status_label_audit_job,
    "snapshot_day_coverage": customers.snapshot_day_coverage_job,
    "customer_churn_by_region": customers.customer_churn_by_region_job,
    # ledger
    "ledger_consolidate": ledger.ledger_consolidate_job,
    "ledger_clean": ledger.ledger_clean_job,
    "chart_of_accounts_resolve": ledger.chart_of_accounts_resolve_job,
    "ledger_classify": ledger.ledger_classify_job,
    "bridge_asof_lookup": ledger.bridge_asof_lookup_job,
    "ledger_prepare_fact": ledger.ledger_prepare_fact_job,
    "ledger_fact": ledger.ledger_fact_job,
    "ledger_quarantine": ledger.ledger_quarantine_job,
    "ledger_reconciliation": ledger.ledger_reconciliation_job,
    "ledger_unmatched_keys": ledger.ledger_unmatched_keys_job,
    "ledger_date_parse_audit": ledger.ledger_date_parse_audit_job,
    "ledger_stage_row_audit": ledger.ledger_stage_row_audit_job,
    "ledger_repeated_rows": ledger.ledger_repeated_rows_job,
    "ledger_city_normalize": ledger.ledger_city_normalize_job,
    "numeric_column_inference": ledger.numeric_column_inference_job,
    # audits and dimension maintenance
    "required_columns_check": audits.required_columns_check_job,
    "crm_orphan_report": audits.crm_orphan_report_job,
    "dimension_key_uniqueness": audits.dimension_key_uniqueness_job,
    "fact_null_key_report": audits.fact_null_key_report_job,
    "bridge_history_check": audits.bridge_history_check_job,
    "bridge_history_update": audits.bridge_history_update_job,
    "dimension_member_upsert": audits.dimension_member_upsert_job,
    # analytics and delivery
    "budget_vs_actual": analytics.budget_vs_actual_job,
    "cost_pareto": analytics.cost_pareto_job,
    "dre_monthly_features": analytics.dre_monthly_features_job,
    "dre_forecast": analytics.dre_forecast_job,
    "dre_forecast_retrain": analytics.dre_forecast_retrain_job,
    "income_statement_view": warehouse.income_statement_view_job,
    "region_revenue_cost_view": warehouse.region_revenue_cost_view_job,
    "year_partitioned_load": warehouse.year_partitioned_load_job,
    "ledger_incremental_reload": warehouse.ledger_incremental_reload_job,
    # month end, budget and refresh
    "ledger_month_close": closing.ledger_month_close_job,
    "revenue_vs_ledger_revenue": closing.revenue_vs_ledger_revenue_job,
    "billing_gap_report": closing.billing_gap_report_job,
    "region_unit_economics": closing.region_unit_economics_job,
    "budget_fact": budget.budget_fact_job,
    "budget_outlook": budget.budget_outlook_job,
    "ledger_quarantine_reprocess": refresh.ledger_quarantine_reprocess_job,
    "warehouse_refresh": refresh.warehouse_refresh_job,
    "crm_reload": corrections.crm_reload_job,
    "recurring_revenue_bridge": movements.recurring_revenue_bridge_job,
    "delinquency_provision": movements.delinquency_provision_job,
    "revenue_change_drivers": movements.revenue_change_drivers_job,
    "late_posting_accrual": accruals.late_posting_accrual_job,
    "regional_cost_allocation": accruals.regional_cost_allocation_job,
    "package_history": package_history.package_history_job,
}
