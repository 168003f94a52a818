"""Reference SQL for the ingest jobs of ``plans.ingest`` and ``plans.scoring``.

Plain SQL over the same tables, for tests in an independent engine (DuckDB).
"""

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_TRIMMED_ID = f"trim(customer_id, {_WS})"
_ELIGIBLE = "ends_with(source_file, '.csv') AND NOT contains(source_file, 'customer_data.csv')"
_LINES = f"SELECT DISTINCT ON (source_file, file_row) * FROM customer_records WHERE {_ELIGIBLE}"
_FIELDS = ("age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type, "
           "contract_length, total_spend, last_interaction, churn, customer_feedback")

LANDED_FILE_INGEST_SQL = (
    f"SELECT {_TRIMMED_ID} AS customer_id, {_FIELDS}, source_file, file_row FROM ({_LINES}) "
    f"WHERE {_TRIMMED_ID} <> ''"
)

_CHURN_RULE = ("payment_delay > 15 OR support_calls > 5 OR usage_frequency < 2 OR last_interaction > 30")
_RETENTION_RULE = ("tenure > 24 AND total_spend > 500 AND last_interaction < 7 AND payment_delay = 0")

_FIRED = (f"CASE WHEN {_CHURN_RULE} THEN 'churn_rule' WHEN {_RETENTION_RULE} THEN 'retention_rule' "
          "ELSE 'model' END")

BUSINESS_RULES_SQL = (
    "SELECT source_file, file_row, customer_id, "
    f"CAST(CASE WHEN {_CHURN_RULE} THEN 1 WHEN {_RETENTION_RULE} THEN 0 ELSE coalesce(churn, 0) END AS INTEGER) "
    f"AS final_prediction, {_FIRED} AS fired FROM customer_records"
)

RULE_COVERAGE_SQL = (
    f"WITH c AS (SELECT subscription_type, {_FIRED} AS fired, count(*) AS n FROM customer_records GROUP BY ALL) "
    "SELECT subscription_type, fired, n, n / sum(n) OVER (PARTITION BY subscription_type) AS share FROM c"
)

BATCH_PROFILE_SQL = (
    "SELECT source_file, count(*) AS n_rows, count(churn) AS n_labelled, count(*) - count(churn) AS n_unlabelled "
    "FROM customer_records GROUP BY source_file"
)

LATEST_RECORD_PER_CUSTOMER_SQL = (
    f"WITH v AS ({LANDED_FILE_INGEST_SQL.replace('file_row FROM', 'file_row, file_modified_at FROM')}), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_modified_at DESC, "
    "source_file DESC, file_row DESC) AS rn, count(*) OVER (PARTITION BY customer_id) AS n_versions FROM v) "
    f"SELECT customer_id, {_FIELDS}, source_file, file_row, file_modified_at, n_versions FROM r WHERE rn = 1"
)


def _profile_sql() -> str:
    def string_row(field, valid):
        miss = f"({field} IS NULL OR regexp_matches({field}, '^\\s*$'))"
        return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE {miss}) AS n_null, "
                f"count(*) FILTER (WHERE NOT {miss} AND NOT ({valid})) AS n_invalid, "
                f"count(*) FILTER (WHERE NOT {miss} AND ({valid})) AS n_valid FROM customer_records")

    def number_row(field, valid, nan=False):
        miss = f"({field} IS NULL OR isnan({field}))" if nan else f"({field} IS NULL)"
        return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE {miss}) AS n_null, "
                f"count(*) FILTER (WHERE NOT {miss} AND NOT ({valid})) AS n_invalid, "
                f"count(*) FILTER (WHERE NOT {miss} AND ({valid})) AS n_valid FROM customer_records")

    rows = [
        string_row("customer_id", f"regexp_matches({_TRIMMED_ID}, '^[0-9]+$')"),
        number_row("age", "age BETWEEN 18 AND 100"),
        string_row("gender", "gender IN ('Male', 'Female')"),
        number_row("tenure", "tenure BETWEEN 0 AND 600"),
        number_row("usage_frequency", "usage_frequency >= 0"),
        number_row("support_calls", "support_calls >= 0"),
        number_row("payment_delay", "payment_delay >= 0"),
        string_row("subscription_type", "subscription_type IN ('Basic', 'Standard', 'Premium')"),
        string_row("contract_length", "contract_length IN ('Monthly', 'Quarterly', 'Annual')"),
        number_row("total_spend", "total_spend >= 0", nan=True),
        number_row("last_interaction", "last_interaction >= 0"),
        number_row("churn", "churn IN (0, 1)"),
        string_row("customer_feedback", "true"),
    ]
    return " UNION ALL ".join(rows)


RECORD_QUALITY_PROFILE_SQL = _profile_sql()

_MEDIAN = "quantile_disc(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END, 0.5)"
_NUMERICS = ["tenure", "total_spend", "age", "usage_frequency", "support_calls", "payment_delay", "last_interaction"]
_MEDIANS_CTE = "m AS (SELECT " + ", ".join(_MEDIAN.format(c=c) + f" AS m_{c}" for c in _NUMERICS) + " FROM label_history)"


def _imputed(c: str) -> str:
    if c == "total_spend":
        return "CASE WHEN total_spend IS NULL OR isnan(total_spend) THEN m_total_spend ELSE total_spend END AS total_spend"
    return f"coalesce({c}, CAST(m_{c} AS INTEGER)) AS {c}"


PREDICTION_RECORD_SQL = (
    f"WITH {_MEDIANS_CTE}, v AS ({LANDED_FILE_INGEST_SQL}), "
    "i AS (SELECT customer_id, " + ", ".join(_imputed(c) for c in _NUMERICS) + ", gender, subscription_type, "
    "contract_length, customer_feedback, churn, source_file, file_row FROM v, m) "
    "SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type, "
    "contract_length, total_spend, last_interaction, customer_feedback, "
    f"CAST(CASE WHEN {_CHURN_RULE} THEN 1 WHEN {_RETENTION_RULE} THEN 0 ELSE coalesce(churn, 0) END AS INTEGER) "
    "AS churn_prediction, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS prediction_time, source_file, file_row FROM i"
)

CSV_EXPORT_SQL = (
    "SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type, "
    "contract_length, total_spend, last_interaction, customer_feedback, churn_prediction, prediction_time "
    "FROM stored_predictions"
)
