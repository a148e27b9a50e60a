"""Plan checks: no Python in the plans, date and month filters reach the Parquet scan."""

import contextlib
import io

import pytest

from subledger.plans import jobs

READ_ONLY = [
    "monthly_profit_trend", "running_profit_balance", "income_growth_month_over_month", "day_profit",
    "month_profit", "month_arpu", "arpu_trend", "dashboard_kpis", "paid_revenue_by_bill_month",
    "collection_rate_by_month", "days_to_pay_by_month", "expenses_by_category", "expense_trend_by_category",
    "payments_by_method", "cash_flow_by_method_month", "late_postings_by_month", "income_by_plan_month",
    "approx_distinct_payers_by_month", "approx_bill_amount_quantiles", "customer_status_counts",
    "plan_mix_by_status", "month_summary", "bill_register", "bill_due_tags", "bill_lookup", "bill_search",
    "orphan_bills", "duplicate_bill_months", "receipt_number_conflicts", "receivables_aging",
    "customer_balance_statement", "lapsed_customers_with_dues", "suspension_candidates",
    "top_paying_customers", "bill_ledger_reconciliation", "data_quality_report", "customer_lookup",
    "customer_search", "customer_directory", "duplicate_phones", "validate_customers_strict",
    "expense_register", "normalize_phones", "payment_links",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_month_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(jobs.month_profit(spark, sf0001, "2026-12"))
    assert "GreaterThanOrEqual(payment_date,2026-12-01T00:00)" in plan
    assert "LessThan(payment_date,2027-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(expense_date,2026-12-01)" in plan


def test_scans_are_pruned(spark, sf0001):
    plan = plan_of(jobs.monthly_profit_trend(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,amount:decimal(18,2),payment_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<amount:decimal(18,2),expense_date:date>" in plan


def test_bills_are_aggregated_before_meeting_customers(spark, sf0001):
    plan = plan_of(jobs.dashboard_kpis(spark, sf0001))
    # Bills are grouped by customer_id (partial and final aggregate) before the semi join.
    assert plan.count("Keys [1]: [customer_id") >= 2
    assert "LeftSemi" in plan
