"""Check physical plans to catch performance regressions that would only show up at scale."""

import pytest

from stockcast.plans.customers import top_customers_per_item
from stockcast.plans.forecasts import stock_forecast
from stockcast.plans.reports import issue_size_profile, vendor_report
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.001")


def test_forecast_scans_each_table_once_and_shuffles_postings_once(
    spark, sample, no_broadcast
):
    plan = get_physical_plan(stock_forecast(spark, sample))
    assert plan.count(") Scan parquet") == 4
    assert plan.count("GreaterThanOrEqual(txn_date,2017-01-01)") == 2
    # One shuffle each for posting deduplication, per-item totals, the item master and stock.
    assert plan.count(") Exchange") == 4
    assert "Python" not in plan


def test_vendor_report_prunes_cost_and_regression_columns(spark, sample):
    plan = get_physical_plan(vendor_report(spark, sample))
    assert "actual_cost" not in plan and "SQRT" not in plan


def test_issues_are_prefiltered_before_shuffle_on_invoice_no(spark, sample):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    profile_df = issue_size_profile(low_threshold_session, sample)
    plan_lines = profile_df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle_inputs = [
        plan_lines[i + 1 :][:3]
        for i, line in enumerate(plan_lines)
        if "hashpartitioning(invoice_no" in line
    ]
    assert [
        "_bits" in "".join(child_lines)
        for child_lines in shuffle_inputs
        if "qty" in child_lines[0]
    ] == [True]
    assert_same_rows(profile_df, issue_size_profile(spark, sample))


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_customers_per_item(spark, sample)
    )
