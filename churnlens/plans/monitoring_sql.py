"""Reference SQL for the monitoring jobs of ``plans.monitoring``, for tests in DuckDB."""

from .ingest_sql import LANDED_FILE_INGEST_SQL, LATEST_RECORD_PER_CUSTOMER_SQL

STALE_PREDICTIONS_SQL = (
    f"WITH l AS ({LATEST_RECORD_PER_CUSTOMER_SQL}) "
    "SELECT p.customer_id, p.prediction_time, l.file_modified_at AS landed_at, l.source_file, l.n_versions, "
    "(epoch_us(l.file_modified_at) - epoch_us(p.prediction_time)) / 86400000000.0 AS days_behind "
    "FROM stored_predictions p JOIN l USING (customer_id) WHERE l.file_modified_at > p.prediction_time"
)

PREDICTION_OUTCOMES_SQL = (
    f"WITH v AS ({LANDED_FILE_INGEST_SQL.replace('file_row FROM', 'file_row, file_modified_at FROM')}), "
    "o AS (SELECT DISTINCT ON (customer_id) customer_id, v.churn FROM stored_predictions p JOIN v USING (customer_id) "
    "WHERE v.churn IN (0, 1) AND v.file_modified_at > p.prediction_time "
    "ORDER BY customer_id, v.file_modified_at, v.source_file, v.file_row), "
    "c AS (SELECT strftime(prediction_time, '%Y-%m') AS month, count(*) AS n_predictions, count(churn) AS n_known, "
    "count(*) FILTER (churn_prediction = 1 AND churn = 1) AS true_churn, "
    "count(*) FILTER (churn_prediction = 1 AND churn = 0) AS false_churn, "
    "count(*) FILTER (churn_prediction <> 1 AND churn = 1) AS missed_churn, "
    "count(*) FILTER (churn_prediction <> 1 AND churn = 0) AS true_stay "
    "FROM stored_predictions LEFT JOIN o USING (customer_id) GROUP BY month) "
    "SELECT *, true_churn / nullif(true_churn + false_churn, 0) AS precision, "
    "true_churn / nullif(true_churn + missed_churn, 0) AS recall FROM c"
)

FEEDBACK_CHURN_TERMS_SQL = (
    f"WITH r AS (SELECT churn, customer_feedback AS said FROM ({LANDED_FILE_INGEST_SQL}) "
    "WHERE churn IN (0, 1) AND customer_feedback IS NOT NULL), "
    "t AS (SELECT churn, unnest(list_distinct(list_transform(list_filter(regexp_extract_all(said, "
    r"'[\p{L}\p{M}\p{Nd}]+'), lambda x: regexp_matches(x, '\p{L}')), lambda x: lower(x)))) AS term FROM r) "
    "SELECT term, count(*) AS n_records, CAST(sum(churn) AS BIGINT) AS n_churn, avg(churn) AS churn_rate, "
    "avg(churn) / nullif((SELECT avg(churn) FROM r), 0) AS lift FROM t GROUP BY term"
)
