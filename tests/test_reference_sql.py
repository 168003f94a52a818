"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from churnlens.plans import (customers, customers_sql, dashboard, dashboard_sql, ingest, ingest_sql, monitoring, monitoring_sql, requests, requests_sql, scoring,
                             training, training_sql, upkeep, upkeep_sql)

from shared_helpers import duck, duck_rows, rows_of, tables

CASES = [
    (dashboard.filter_timeframe, dashboard_sql.FILTER_TIMEFRAME_SQL),
    (dashboard.filter_subscription, dashboard_sql.FILTER_SUBSCRIPTION_SQL),
    (dashboard.filter_age_band, dashboard_sql.FILTER_AGE_BAND_SQL),
    (dashboard.filter_prediction, dashboard_sql.FILTER_PREDICTION_SQL),
    (dashboard.search_predictions, dashboard_sql.SEARCH_PREDICTIONS_SQL),
    (dashboard.cohort_filter, dashboard_sql.COHORT_FILTER_SQL),
    (dashboard.scatter_series, dashboard_sql.SCATTER_SERIES_SQL),
    (dashboard.scatter_points, dashboard_sql.SCATTER_POINTS_SQL),
    (dashboard.latest_predictions, dashboard_sql.LATEST_PREDICTIONS_SQL),
    (dashboard.prediction_page, dashboard_sql.PREDICTION_PAGE_SQL),
    (dashboard.page_counts, dashboard_sql.PAGE_COUNTS_SQL),
    (dashboard.summary_stats, dashboard_sql.SUMMARY_STATS_SQL),
    (dashboard.churn_distribution, dashboard_sql.CHURN_DISTRIBUTION_SQL),
    (dashboard.subscription_distribution, dashboard_sql.SUBSCRIPTION_DISTRIBUTION_SQL),
    (dashboard.distribution_share, dashboard_sql.DISTRIBUTION_SHARE_SQL),
    (dashboard.spend_by_tenure, dashboard_sql.SPEND_BY_TENURE_SQL),
    (dashboard.spend_trendline, dashboard_sql.SPEND_TRENDLINE_SQL),
    (dashboard.dashboard_report, dashboard_sql.DASHBOARD_REPORT_SQL),
    (dashboard.risk_score, dashboard_sql.RISK_SCORE_SQL),
    (dashboard.risk_badge, dashboard_sql.RISK_BADGE_SQL),
    (dashboard.high_risk_customers, dashboard_sql.HIGH_RISK_CUSTOMERS_SQL),
    (dashboard.cohort_risk_band, dashboard_sql.COHORT_RISK_BAND_SQL),
    (dashboard.churn_rate_by_segment, dashboard_sql.CHURN_RATE_BY_SEGMENT_SQL),
    (dashboard.daily_churn_trend, dashboard_sql.DAILY_CHURN_TREND_SQL),
    (dashboard.format_time_report, dashboard_sql.FORMAT_TIME_SQL),
    (dashboard.tenure_bucket, dashboard_sql.TENURE_BUCKET_SQL),
    (dashboard.format_metrics, dashboard_sql.FORMAT_METRICS_SQL),
    (scoring.csv_export, ingest_sql.CSV_EXPORT_SQL),
    (ingest.landed_file_ingest, ingest_sql.LANDED_FILE_INGEST_SQL),
    (ingest.business_rules, ingest_sql.BUSINESS_RULES_SQL),
    (ingest.rule_coverage, ingest_sql.RULE_COVERAGE_SQL),
    (ingest.batch_profile, ingest_sql.BATCH_PROFILE_SQL),
    (ingest.latest_record_per_customer, ingest_sql.LATEST_RECORD_PER_CUSTOMER_SQL),
    (ingest.record_quality_profile, ingest_sql.RECORD_QUALITY_PROFILE_SQL),
    (scoring.prediction_record, ingest_sql.PREDICTION_RECORD_SQL),
    (training.labelled_rows, training_sql.LABELLED_ROWS_SQL),
    (training.default_label, training_sql.DEFAULT_LABEL_SQL),
    (training.impute_median, training_sql.IMPUTE_MEDIAN_SQL),
    (training.index_categories, training_sql.INDEX_CATEGORIES_SQL),
    (training.one_hot, training_sql.ONE_HOT_SQL),
    (training.fit_preprocessor, training_sql.FIT_PREPROCESSOR_SQL),
    (training.evaluate_auc, training_sql.EVALUATE_AUC_SQL),
    (requests.request_log_reports, requests_sql.REQUEST_LOG_REPORTS_SQL),
    (requests.request_log_page_counts, requests_sql.REQUEST_LOG_PAGE_COUNTS_SQL),
    (requests.request_log_pages, requests_sql.REQUEST_LOG_PAGES_SQL),
    (monitoring.prediction_outcomes, monitoring_sql.PREDICTION_OUTCOMES_SQL),
    (monitoring.feedback_churn_terms, monitoring_sql.FEEDBACK_CHURN_TERMS_SQL),
    (upkeep.history_cleanup, upkeep_sql.HISTORY_CLEANUP_SQL),
    (customers.plan_history, customers_sql.PLAN_HISTORY_SQL),
    (customers.customer_activity, customers_sql.CUSTOMER_ACTIVITY_SQL),
    (customers.retention_curve, customers_sql.RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    df = job(spark, tables(scale))
    cols, expected = duck_rows(duck(scale), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_stale_predictions_matches_reference_sql(spark):
    from churnlens.plans import monitoring, monitoring_sql

    for scale in ["sf0.01", "odd"]:
        df = monitoring.stale_predictions(spark, tables(scale))
        cols, expected = duck_rows(duck(scale), monitoring_sql.STALE_PREDICTIONS_SQL)
        assert df.columns == cols and rows_of(df) == expected


@pytest.mark.parametrize("job,sql", [
    (dashboard.format_time_report, dashboard_sql.FORMAT_TIME_SQL),
    (dashboard.latest_predictions, dashboard_sql.LATEST_PREDICTIONS_SQL),
    (dashboard.daily_churn_trend, dashboard_sql.DAILY_CHURN_TREND_SQL),
    (scoring.csv_export, ingest_sql.CSV_EXPORT_SQL),
    (requests.request_log_reports, requests_sql.REQUEST_LOG_REPORTS_SQL),
], ids=["format_time", "latest_predictions", "daily_churn_trend", "csv_export", "request_log_reports"])
def test_results_do_not_depend_on_session_time_zone(spark, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = job(spark, tables("sf0.01"))
        cols, expected = duck_rows(duck("sf0.01"), sql)
        assert rows_of(df) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
