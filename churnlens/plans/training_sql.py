"""Reference SQL for the training jobs of ``plans.training``.

Plain SQL over ``label_history``, for tests in an independent engine (DuckDB).
Lower medians are ``quantile_disc(x, 0.5)``; category indexes rank values by
falling count, ties by text.
"""

_NUMERICS = ["tenure", "total_spend", "age", "usage_frequency", "support_calls", "payment_delay", "last_interaction"]
_CATEGORIES = ["gender", "subscription_type", "contract_length"]
_USABLE = "CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
_HISTORY_COLUMNS = ("customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, "
                    "subscription_type, contract_length, total_spend, last_interaction, churn, customer_feedback, batch_id")

LABELLED_ROWS_SQL = f"SELECT {_HISTORY_COLUMNS} FROM label_history WHERE churn IS NOT NULL"

DEFAULT_LABEL_SQL = (
    "SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type, "
    "contract_length, total_spend, last_interaction, "
    "CASE WHEN (SELECT count(churn) FROM label_history) > 0 THEN churn ELSE 0 END AS churn, "
    "customer_feedback, batch_id FROM label_history"
)


def _median_rows(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, quantile_disc({_USABLE.format(c=c)}, 0.5) AS median, "
        f"count({_USABLE.format(c=c)}) AS n_used, "
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS n_filled FROM {source}"
        for c in _NUMERICS
    )


IMPUTE_MEDIAN_SQL = _median_rows("label_history")


def _index_sql(source: str) -> str:
    longs = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM {source}" for c in _CATEGORIES)
    return (
        f"WITH l AS ({longs}), c AS (SELECT feature, value, count(*) AS n FROM l GROUP BY ALL), "
        "k AS (SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 "
        "AS INTEGER) AS idx, value, n FROM c WHERE value IS NOT NULL), "
        "f AS (SELECT DISTINCT feature FROM l) "
        "SELECT feature, value, n, idx FROM k UNION ALL "
        "SELECT f.feature, NULL AS value, coalesce((SELECT n FROM c WHERE c.feature = f.feature AND c.value IS NULL), 0) "
        "AS n, CAST((SELECT count(*) FROM k WHERE k.feature = f.feature) AS INTEGER) AS idx FROM f"
    )


INDEX_CATEGORIES_SQL = _index_sql("label_history")

ONE_HOT_SQL = (
    f"WITH i AS ({INDEX_CATEGORIES_SQL}), kk AS (SELECT feature, max(idx) FILTER (WHERE value IS NULL) AS k "
    "FROM i GROUP BY feature) "
    "SELECT i.feature, i.value, CAST(CASE WHEN kk.k > 0 THEN list_transform(range(kk.k), "
    "lambda x: CASE WHEN i.value IS NOT NULL AND x = i.idx THEN 1.0 ELSE 0.0 END) ELSE [] END AS DOUBLE[]) AS vec "
    "FROM i JOIN kk USING (feature)"
)

FIT_PREPROCESSOR_SQL = (
    "WITH lab AS (SELECT * FROM label_history WHERE churn IS NOT NULL), "
    f"med AS ({_median_rows('lab')}), "
    f"idx AS ({_index_sql('lab')}), "
    "num AS (SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_NUMERICS)) +
    ") t(slot, feature)), "
    "cat AS (SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_CATEGORIES)) +
    ") t(pos, feature)), "
    "cs AS (SELECT idx.feature, idx.value, CAST(7 + row_number() OVER (ORDER BY cat.pos, idx.idx) - 1 AS INTEGER) "
    "AS slot FROM idx JOIN cat USING (feature) WHERE idx.value IS NOT NULL) "
    "SELECT CAST(num.slot AS INTEGER) AS slot, num.feature, CAST(NULL AS VARCHAR) AS value, med.median AS fill "
    "FROM num JOIN med USING (feature) "
    "UNION ALL SELECT slot, feature, value, CAST(NULL AS DOUBLE) AS fill FROM cs"
)

EVALUATE_AUC_SQL = (
    "WITH d AS (SELECT CAST(support_calls AS DOUBLE) AS s, churn FROM label_history "
    "WHERE churn IN (0, 1) AND support_calls IS NOT NULL), "
    "r AS (SELECT churn, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS mr FROM d), "
    "a AS (SELECT count(*) FILTER (WHERE churn = 1) AS p, count(*) FILTER (WHERE churn = 0) AS n, "
    "sum(mr) FILTER (WHERE churn = 1) AS rs FROM r) "
    "SELECT p AS n_pos, n AS n_neg, CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc FROM a"
)
