"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import os

import pytest

from stored_rows import assert_same_rows, duck
from subledger.plans import jobs
from subledger.reference_sql import all_reference_sql

# Jobs whose row order is part of their result.
ORDERED = {
    "monthly_profit_trend", "running_profit_balance", "income_growth_month_over_month", "arpu_trend",
    "paid_revenue_by_bill_month", "bill_register", "customer_directory", "expense_register",
    "month_summary", "top_paying_customers", "recurring_revenue_movements",
}

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    sql = all_reference_sql()[name]
    expected = duck(tables).execute(sql).fetchall()
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
