"""Physical plans: filters reach the scan, top-k stays per task, no Python in the hot path."""

import contextlib
import io

import pytest

from churnlens.operators.cohorts import Cohort
from churnlens.plans import dashboard, ingest, requests, scoring

from shared_helpers import tables


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cohort_bounds_are_pushed_into_the_scan(spark):
    df = dashboard.summary_stats(spark, tables("sf0.01"),
                                 Cohort(timeframe="30", age_range="31-50", churn_prediction="1"))
    plan = formatted(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for bound in ["GreaterThanOrEqual(prediction_time", "GreaterThanOrEqual(age,31)", "LessThanOrEqual(age,50)",
                  "EqualTo(churn_prediction,1)"]:
        assert bound in pushed
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "customer_feedback" not in schema and "gender" not in schema


@pytest.mark.parametrize("job", [dashboard.scatter_points, dashboard.prediction_page, dashboard.latest_predictions,
                                 dashboard.high_risk_customers])
def test_top_k_is_planned_per_task(spark, job):
    assert "TakeOrderedAndProject" in formatted(job(spark, tables("sf0.01")))


def test_pages_rank_with_a_group_limit(spark):
    assert "WindowGroupLimit" in formatted(requests.request_log_pages(spark, tables("sf0.01")))


@pytest.mark.parametrize("job", [dashboard.dashboard_report, dashboard.risk_badge, ingest.business_rules,
                                 ingest.message_decode, scoring.prediction_record, requests.request_log_reports])
def test_no_python_evaluation(spark, job):
    plan = formatted(job(spark, tables("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [requests.request_log_reports, requests.request_log_page_counts,
                                 requests.request_log_pages, scoring.batch_metrics, scoring.prediction_record,
                                 ingest.latest_record_per_customer, dashboard.dashboard_report,
                                 dashboard.cohort_risk_band])
def test_no_pairing_joins(spark, job):
    plan = formatted(job(spark, tables("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
