"""Dashboard jobs: read the prediction table under a folder and answer one panel.

Each job takes ``(spark, root)`` where ``root`` holds the tables, plus the
panel's parameters with the dashboard's defaults.  The report clock defaults
to 2027-01-01 00:00:00 UTC and reports default to the last 30 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import dollar_text, format_time, percent_text
from ..operators import cohorts, reports
from ..operators.cohorts import Cohort, report_cohort
from ..sources.tables import stored_predictions


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return stored_predictions(spark, root)


def filter_timeframe(spark: SparkSession, root: str, timeframe="30", as_of=None) -> DataFrame:
    """Predictions made within the last N days before the report clock."""
    return cohorts.filter_timeframe(_predictions(spark, root), timeframe, as_of)


def filter_subscription(spark: SparkSession, root: str, value="Premium") -> DataFrame:
    """Predictions of one subscription type, ignoring case."""
    return cohorts.filter_subscription(_predictions(spark, root), value)


def filter_age_band(spark: SparkSession, root: str, band="31-50") -> DataFrame:
    """Predictions in one age band: 18-30, 31-50 or 51+."""
    return cohorts.filter_age_band(_predictions(spark, root), band)


def filter_prediction(spark: SparkSession, root: str, value="1") -> DataFrame:
    """Predictions with a given churn decision."""
    return cohorts.filter_prediction(_predictions(spark, root), value)


def search_predictions(spark: SparkSession, root: str, text="REM") -> DataFrame:
    """Predictions whose id or subscription type contains a text, ignoring case."""
    return cohorts.search(_predictions(spark, root), text)


def cohort_filter(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """The dashboard's optional filters ANDed; absent filters keep every row."""
    return (cohort or Cohort()).apply(_predictions(spark, root))


def scatter_series(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """Retained and churned series of tenure against spend."""
    df = _predictions(spark, root)
    return reports.scatter_series(cohort.apply(df) if cohort else df)


def scatter_points(spark: SparkSession, root: str, cohort: Cohort | None = None, k: int = 1000) -> DataFrame:
    """The newest k predictions of a report cohort (30 days by default)."""
    return reports.scatter_points((cohort or report_cohort()).apply(_predictions(spark, root)), k)


def latest_predictions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten newest predictions, all columns, for the live view."""
    return reports.latest_predictions(_predictions(spark, root), k)


def prediction_page(spark: SparkSession, root: str, cohort: Cohort | None = None, start: int = 0,
                    length: int = 10, order_index: int = 0, direction: str = "asc") -> DataFrame:
    """One sorted page of the filtered, searched table (default: first 10 by customer_id)."""
    df = (cohort or Cohort()).apply(_predictions(spark, root))
    return reports.prediction_page(df, start, length, order_index, direction)


def page_counts(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """Total rows and rows passing the table's filters and search."""
    cohort = cohort or Cohort()
    return reports.page_counts(_predictions(spark, root), cohort.predicate())


def summary_stats(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.summary_stats((cohort or report_cohort()).apply(_predictions(spark, root)))


def churn_distribution(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.churn_distribution((cohort or report_cohort()).apply(_predictions(spark, root)))


def subscription_distribution(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.subscription_distribution((cohort or report_cohort()).apply(_predictions(spark, root)))


def distribution_share(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.distribution_share((cohort or report_cohort()).apply(_predictions(spark, root)))


def spend_by_tenure(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.spend_by_tenure((cohort or report_cohort()).apply(_predictions(spark, root)))


def spend_trendline(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.spend_trendline(spend_by_tenure(spark, root, cohort))


def dashboard_report(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    return reports.dashboard_report((cohort or report_cohort()).apply(_predictions(spark, root)))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_scores(_predictions(spark, root))


def risk_badge(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_badges(_predictions(spark, root))


def high_risk_customers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return reports.high_risk_customers(_predictions(spark, root), k)


def cohort_risk_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_risk_band(_predictions(spark, root))


def churn_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_rate_by_segment(_predictions(spark, root))


def daily_churn_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_churn_trend(_predictions(spark, root))


def format_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Each prediction time as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return _predictions(spark, root).select(
        "customer_id", format_time("prediction_time").alias("prediction_time_text"))


def format_metrics(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """The default cohort's summary as display text: count, rate with '%', dollars."""
    stats = summary_stats(spark, root, cohort)
    return stats.select(
        F.col("total_customers").cast("string").alias("total_text"),
        percent_text("churn_rate").alias("churn_rate_text"),
        dollar_text("avg_spend").alias("avg_spend_text"),
    )


def tenure_bucket(spark: SparkSession, root: str, width: int = 10, upper: int = 60) -> DataFrame:
    return reports.tenure_buckets(_predictions(spark, root), width, upper)
