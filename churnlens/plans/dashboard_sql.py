"""Reference SQL for the dashboard jobs' default parameters.

Each constant states in plain SQL what the matching job in
``plans.dashboard`` returns over the prediction table, for tests that run it
in an independent engine (DuckDB) over the same Parquet files.  Times are
compared as epoch microseconds so the engine's time zone does not matter;
the report clock is 2027-01-01 00:00:00 UTC (epoch 1798761600 s).
"""

AS_OF_US = "1798761600000000"
DAY_US = "86400000000"
_IN_30_DAYS = f"epoch_us(prediction_time) >= {AS_OF_US} - 30 * {DAY_US}"
_ALL = ("customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, "
        "subscription_type, contract_length, total_spend, last_interaction, customer_feedback, "
        "churn_prediction, prediction_time")


def _r2(x: str) -> str:
    return f"floor(({x}) * 100 + 0.5) / 100"


FILTER_TIMEFRAME_SQL = f"SELECT {_ALL} FROM stored_predictions WHERE {_IN_30_DAYS}"

FILTER_SUBSCRIPTION_SQL = f"SELECT {_ALL} FROM stored_predictions WHERE lower(subscription_type) = 'premium'"

FILTER_AGE_BAND_SQL = f"SELECT {_ALL} FROM stored_predictions WHERE age BETWEEN 31 AND 50"

FILTER_PREDICTION_SQL = f"SELECT {_ALL} FROM stored_predictions WHERE churn_prediction = 1"

SEARCH_PREDICTIONS_SQL = (
    f"SELECT {_ALL} FROM stored_predictions WHERE contains(lower(customer_id), 'rem') "
    "OR contains(lower(subscription_type), 'rem')"
)

COHORT_FILTER_SQL = f"SELECT {_ALL} FROM stored_predictions"

SCATTER_SERIES_SQL = (
    "SELECT customer_id, CASE churn_prediction WHEN 1 THEN 'churned' ELSE 'retained' END AS series, "
    "tenure AS x, total_spend AS y FROM stored_predictions WHERE churn_prediction IN (0, 1)"
)

SCATTER_POINTS_SQL = (
    "SELECT customer_id, tenure, total_spend, churn_prediction AS churn FROM stored_predictions "
    f"WHERE {_IN_30_DAYS} ORDER BY prediction_time DESC, customer_id ASC LIMIT 1000"
)

LATEST_PREDICTIONS_SQL = (
    "SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, "
    "subscription_type, contract_length, total_spend, last_interaction, customer_feedback, churn_prediction, "
    "strftime(make_timestamp(epoch_us(prediction_time)), '%Y-%m-%d %H:%M:%S') AS prediction_time, "
    "CAST(row_number() OVER (ORDER BY prediction_time DESC, customer_id ASC) AS INTEGER) AS rank "
    "FROM stored_predictions ORDER BY prediction_time DESC, customer_id ASC LIMIT 10"
)

PREDICTION_PAGE_SQL = (
    "SELECT * FROM (SELECT customer_id, tenure, total_spend, age, usage_frequency, support_calls, "
    "payment_delay, last_interaction, churn_prediction, subscription_type, "
    "strftime(make_timestamp(epoch_us(prediction_time)), '%Y-%m-%d %H:%M:%S') AS prediction_time, "
    "row_number() OVER (ORDER BY customer_id ASC) AS pos "
    "FROM stored_predictions) WHERE pos <= 10"
)

PAGE_COUNTS_SQL = (
    "SELECT count(*) AS records_total, count(*) AS records_filtered FROM stored_predictions"
)

SUMMARY_STATS_SQL = (
    "SELECT count(*) AS total_customers, "
    f"coalesce({_r2('100.0 * count(*) FILTER (WHERE churn_prediction = 1) / nullif(count(*), 0)')}, 0.0) AS churn_rate, "
    f"coalesce({_r2('(sum(CAST(total_spend AS DECIMAL(38,12)))::DOUBLE / count(total_spend))')}, 0.0) AS avg_spend "
    f"FROM stored_predictions WHERE {_IN_30_DAYS}"
)

CHURN_DISTRIBUTION_SQL = (
    f"WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn_prediction = 1) AS k "
    f"FROM stored_predictions WHERE {_IN_30_DAYS}) "
    "SELECT 'Churn' AS label, k AS n FROM c UNION ALL SELECT 'No Churn', n - k FROM c"
)

SUBSCRIPTION_DISTRIBUTION_SQL = (
    f"SELECT subscription_type, count(*) AS n FROM stored_predictions WHERE {_IN_30_DAYS} "
    "GROUP BY subscription_type"
)

DISTRIBUTION_SHARE_SQL = (
    f"WITH c AS (SELECT * FROM stored_predictions WHERE {_IN_30_DAYS}), "
    "r AS (SELECT 'churn' AS chart, 'Churn' AS label, count(*) FILTER (WHERE churn_prediction = 1) AS n FROM c "
    "UNION ALL SELECT 'churn', 'No Churn', count(*) FILTER (WHERE churn_prediction IS DISTINCT FROM 1) FROM c "
    "UNION ALL SELECT 'subscription', subscription_type, count(*) FROM c GROUP BY subscription_type) "
    "SELECT chart, label, n, CAST(coalesce(floor(100.0 * n / nullif(sum(n) OVER (PARTITION BY chart), 0) + 0.5), 0) "
    "AS INTEGER) AS pct FROM r"
)

SPEND_BY_TENURE_SQL = (
    f"WITH c AS (SELECT * FROM stored_predictions WHERE {_IN_30_DAYS}), "
    "b AS (SELECT range AS bucket FROM range(6)) "
    "SELECT CAST(b.bucket AS INTEGER) AS bucket, "
    "CAST(b.bucket * 10 AS VARCHAR) || '-' || CAST(b.bucket * 10 + 10 AS VARCHAR) AS label, "
    "count(c.customer_id) AS n, coalesce((sum(CAST(c.total_spend AS DECIMAL(38,12)))::DOUBLE / count(c.total_spend)), 0.0) AS avg_spend "
    "FROM b LEFT JOIN c ON c.tenure >= 0 AND c.tenure < 60 AND floor(c.tenure / 10) = b.bucket "
    "WHERE (SELECT count(*) FROM c) > 0 GROUP BY b.bucket"
)

SPEND_TRENDLINE_SQL = (
    f"WITH s AS ({SPEND_BY_TENURE_SQL}), "
    "f AS (SELECT regr_slope(avg_spend, bucket) AS slope, regr_intercept(avg_spend, bucket) AS intercept, "
    "count(*) AS k, max(abs(avg_spend)) AS m FROM s) "
    "SELECT s.bucket, s.avg_spend, f.slope * s.bucket + f.intercept AS fitted, f.slope, f.intercept "
    "FROM s, f WHERE f.k >= 2 AND f.m > 0"
)

DASHBOARD_REPORT_SQL = (
    f"WITH c AS (SELECT * FROM stored_predictions WHERE {_IN_30_DAYS}), "
    "a AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn_prediction = 1) AS k, (sum(CAST(total_spend AS DECIMAL(38,12)))::DOUBLE / count(total_spend)) AS m FROM c) "
    "SELECT 'summary' AS panel, 'total_customers' AS label, CAST(n AS DOUBLE) AS value FROM a "
    f"UNION ALL SELECT 'summary', 'churn_rate', coalesce({_r2('100.0 * k / nullif(n, 0)')}, 0.0) FROM a "
    f"UNION ALL SELECT 'summary', 'avg_spend', coalesce({_r2('m')}, 0.0) FROM a "
    "UNION ALL SELECT 'churn', 'Churn', CAST(k AS DOUBLE) FROM a "
    "UNION ALL SELECT 'churn', 'No Churn', CAST(n - k AS DOUBLE) FROM a "
    "UNION ALL SELECT 'subscription', subscription_type, CAST(count(*) AS DOUBLE) FROM c GROUP BY subscription_type "
    f"UNION ALL SELECT 'tenure_spend', label, avg_spend FROM ({SPEND_BY_TENURE_SQL})"
)

_RISK = (
    "CASE WHEN churn_prediction = 1 THEN 0.7 "
    "+ 0.1 * greatest(0.0, 1.0 - coalesce(tenure, 0) / 36.0) "
    "+ 0.1 * least(1.0, coalesce(total_spend, 0) / 1000.0) "
    "+ 0.05 * least(1.0, coalesce(support_calls, 0) / 5.0) "
    "+ 0.05 * least(1.0, coalesce(payment_delay, 0) / 30.0) ELSE 0.0 END"
)

RISK_SCORE_SQL = f"SELECT customer_id, {_RISK} AS risk FROM stored_predictions"

RISK_BADGE_SQL = (
    f"SELECT customer_id, risk, CASE WHEN risk > 0.7 THEN 'High Risk' WHEN risk > 0.3 THEN 'Medium Risk' "
    f"ELSE 'Low Risk' END AS badge FROM ({RISK_SCORE_SQL})"
)

HIGH_RISK_CUSTOMERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY risk DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, risk, "
    "CASE WHEN risk > 0.7 THEN 'High Risk' WHEN risk > 0.3 THEN 'Medium Risk' ELSE 'Low Risk' END AS badge, "
    f"tenure, total_spend, subscription_type FROM (SELECT *, {_RISK} AS risk FROM stored_predictions) "
    "ORDER BY risk DESC, customer_id ASC LIMIT 100"
)

COHORT_RISK_BAND_SQL = (
    "WITH g AS (SELECT subscription_type, count(*) AS n, count(*) FILTER (WHERE churn_prediction = 1) AS k "
    "FROM stored_predictions GROUP BY ROLLUP (subscription_type)), "
    f"r AS (SELECT subscription_type, n, coalesce({_r2('100.0 * k / nullif(n, 0)')}, 0.0) AS churn_rate FROM g) "
    "SELECT subscription_type, n, churn_rate, CASE WHEN churn_rate > 20 THEN 'high' WHEN churn_rate > 10 "
    "THEN 'medium' ELSE 'low' END AS band, least(greatest(churn_rate, 0.0), 100.0) AS gauge FROM r"
)

CHURN_RATE_BY_SEGMENT_SQL = (
    "SELECT subscription_type, contract_length, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' "
    "WHEN age BETWEEN 31 AND 50 THEN '31-50' WHEN age >= 51 THEN '51+' ELSE 'other' END AS age_band, "
    "count(*) AS n, count(*) FILTER (WHERE churn_prediction = 1) AS n_churn, "
    f"{_r2('100.0 * count(*) FILTER (WHERE churn_prediction = 1) / count(*)')} AS churn_rate, "
    f"{_r2('(sum(CAST(total_spend AS DECIMAL(38,12)))::DOUBLE / count(total_spend))')} AS avg_spend FROM stored_predictions GROUP BY ALL"
)

DAILY_CHURN_TREND_SQL = (
    "WITH d AS (SELECT CAST(make_timestamp(epoch_us(prediction_time)) AS DATE) AS day, count(*) AS n, "
    "count(*) FILTER (WHERE churn_prediction = 1) AS n_churn FROM stored_predictions GROUP BY 1) "
    f"SELECT day, n, n_churn, {_r2('100.0 * n_churn / n')} AS churn_rate, "
    f"{_r2('100.0 * sum(n_churn) OVER w / sum(n) OVER w')} AS rate_7d FROM d "
    "WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"
)

FORMAT_TIME_SQL = (
    "SELECT customer_id, strftime(make_timestamp(epoch_us(prediction_time)), '%Y-%m-%d %H:%M:%S') "
    "AS prediction_time_text FROM stored_predictions"
)

TENURE_BUCKET_SQL = (
    "SELECT customer_id, tenure, CASE WHEN tenure >= 0 AND tenure < 60 THEN "
    "CAST(CAST(floor(tenure / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || "
    "CAST(CAST(floor(tenure / 10) * 10 + 10 AS BIGINT) AS VARCHAR) END AS bucket_label FROM stored_predictions"
)

FORMAT_METRICS_SQL = (
    f"WITH s AS ({SUMMARY_STATS_SQL}) "
    "SELECT CAST(total_customers AS VARCHAR) AS total_text, "
    "regexp_replace(regexp_replace(printf('%.2f', churn_rate), '0+$', ''), '\\.$', '') || '%' AS churn_rate_text, "
    "'$' || printf('%.2f', avg_spend) AS avg_spend_text FROM s"
)
