"""Reference SQL for the jobs of ``plans.customers``, for tests in DuckDB."""

from .ingest_sql import LANDED_FILE_INGEST_SQL

_VALID = f"v AS ({LANDED_FILE_INGEST_SQL.replace('file_row FROM', 'file_row, file_modified_at FROM')})"

PLAN_HISTORY_SQL = (
    f"WITH {_VALID}, r AS (SELECT DISTINCT ON (customer_id, file_modified_at) * FROM v "
    "ORDER BY customer_id, file_modified_at, source_file DESC, file_row DESC), "
    "c AS (SELECT *, CAST(row_number() OVER w = 1 OR subscription_type IS DISTINCT FROM lag(subscription_type) OVER w "
    "OR contract_length IS DISTINCT FROM lag(contract_length) OVER w AS INTEGER) AS changed "
    "FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY file_modified_at)), "
    "p AS (SELECT *, sum(changed) OVER (PARTITION BY customer_id ORDER BY file_modified_at) AS period FROM c), "
    "g AS (SELECT customer_id, min(file_modified_at) AS valid_from, any_value(subscription_type) AS subscription_type, "
    "any_value(contract_length) AS contract_length, count(*) AS n_records, "
    "arg_max(churn, file_modified_at) FILTER (WHERE churn IS NOT NULL) AS churn FROM p GROUP BY customer_id, period) "
    "SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, "
    "subscription_type, contract_length, n_records, churn FROM g"
)

# Lists every day on which each customer is active and compares neighbouring days.
CUSTOMER_ACTIVITY_SQL = (
    f"WITH {_VALID}, d AS (SELECT DISTINCT customer_id, CAST(file_modified_at AS DATE) AS day FROM v), "
    "a AS (SELECT DISTINCT customer_id, day + CAST(i AS INTEGER) AS day FROM d, range(30) AS t(i)), "
    "f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY customer_id), "
    "s AS (SELECT a.day, count(*) AS n_active, count(*) FILTER (WHERE a.day = first_day) AS n_new, "
    "count(*) FILTER (WHERE a.day > first_day AND y.day IS NULL) AS n_returned "
    "FROM a JOIN f USING (customer_id) LEFT JOIN a y ON y.customer_id = a.customer_id AND y.day = a.day - 1 GROUP BY a.day), "
    "q AS (SELECT a.day + 1 AS day, count(*) AS n_silent FROM a ANTI JOIN a n "
    "ON n.customer_id = a.customer_id AND n.day = a.day + 1 GROUP BY a.day), "
    "c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d) "
    "SELECT day, coalesce(n_active, 0) AS n_active, coalesce(n_new, 0) AS n_new, coalesce(n_returned, 0) AS n_returned, "
    "coalesce(n_silent, 0) AS n_silent FROM c LEFT JOIN s USING (day) LEFT JOIN q USING (day)"
)

RETENTION_CURVE_SQL = (
    f"WITH {_VALID}, l AS (SELECT DISTINCT ON (customer_id) * FROM v WHERE churn IN (0, 1) AND tenure >= 0 "
    "ORDER BY customer_id, file_modified_at DESC, source_file DESC, file_row DESC), "
    "t AS (SELECT contract_length, tenure, count(*) AS n, CAST(sum(churn) AS BIGINT) AS n_left FROM l GROUP BY ALL), "
    "r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY contract_length ORDER BY tenure DESC) AS BIGINT) AS n_at_risk FROM t) "
    "SELECT contract_length, tenure, n_at_risk, n_left, "
    "product(1 - n_left / n_at_risk) OVER (PARTITION BY contract_length ORDER BY tenure) AS retained FROM r"
)
