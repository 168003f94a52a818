"""Reference SQL for the request-log jobs of ``plans.requests``.

These state the answers directly, request by request (a join of requests
with predictions on the filters), for tests in an independent engine
(DuckDB).  The Spark jobs reach the same answers without pairing requests
with rows.
"""

_INT = "[+-]?[0-9]+"


def _int_text(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_INT}') THEN TRY_CAST(trim({col}) AS BIGINT) END"


_PARAMS = (
    "request_id, requested_at, "
    "CASE WHEN subscription_type <> '' THEN lower(subscription_type) END AS sub, "
    "CASE WHEN age_range IN ('18-30', '31-50', '51+') THEN age_range END AS band, "
    f"{_int_text('churn_prediction')} AS pred, "
    f"coalesce({_int_text("coalesce(timeframe, '30')")}, 30) AS days, "
    "CASE WHEN search <> '' THEN lower(search) END AS q, "
    "coalesce(start_row, 0) AS st, coalesce(page_length, 10) AS len, "
    "least(greatest(coalesce(order_column, 0), 0), 10) AS oi, coalesce(order_dir, 'asc') = 'desc' AS dsc"
)

_FILTERS = (
    "(r.sub IS NULL OR lower(p.subscription_type) = r.sub) "
    "AND (r.band IS NULL OR (r.band = '18-30' AND p.age BETWEEN 18 AND 30) "
    "OR (r.band = '31-50' AND p.age BETWEEN 31 AND 50) OR (r.band = '51+' AND p.age >= 51)) "
    "AND (r.pred IS NULL OR p.churn_prediction = r.pred)"
)

_SEARCH = "(r.q IS NULL OR contains(lower(p.customer_id), r.q) OR contains(lower(p.subscription_type), r.q))"


def _r2(x: str) -> str:
    return f"floor(({x}) * 100 + 0.5) / 100"


REQUEST_LOG_REPORTS_SQL = (
    f"WITH r AS (SELECT {_PARAMS} FROM view_requests WHERE endpoint = 'report'), "
    "m AS (SELECT r.request_id, p.churn_prediction, p.total_spend FROM r JOIN stored_predictions p "
    "ON epoch_us(p.prediction_time) >= epoch_us(r.requested_at) - r.days * 86400000000 "
    f"AND {_FILTERS}), "
    "a AS (SELECT request_id, count(*) AS n, count(*) FILTER (WHERE churn_prediction = 1) AS k, "
    "(sum(CAST(total_spend AS DECIMAL(38,12)))::DOUBLE / count(total_spend)) AS m FROM m GROUP BY request_id) "
    "SELECT r.request_id, coalesce(a.n, 0) AS total_customers, coalesce(a.k, 0) AS n_churn, "
    f"coalesce({_r2('100.0 * a.k / a.n')}, 0.0) AS churn_rate, coalesce({_r2('a.m')}, 0.0) AS avg_spend "
    "FROM r LEFT JOIN a USING (request_id)"
)

REQUEST_LOG_PAGE_COUNTS_SQL = (
    f"WITH r AS (SELECT {_PARAMS} FROM view_requests WHERE endpoint = 'page'), "
    f"c AS (SELECT r.request_id, count(*) AS f FROM r JOIN stored_predictions p ON {_FILTERS} AND {_SEARCH} "
    "GROUP BY r.request_id) "
    "SELECT r.request_id, CASE WHEN r.st >= 0 AND r.len >= 0 THEN 'ok' ELSE 'rejected' END AS status, "
    "CASE WHEN r.st >= 0 AND r.len >= 0 THEN (SELECT count(*) FROM stored_predictions) END AS records_total, "
    "CASE WHEN r.st >= 0 AND r.len >= 0 THEN coalesce(c.f, 0) END AS records_filtered "
    "FROM r LEFT JOIN c USING (request_id)"
)

_NUMERIC_BY_INDEX = (
    "CASE r.oi WHEN 1 THEN CAST(p.tenure AS DOUBLE) WHEN 2 THEN p.total_spend WHEN 3 THEN CAST(p.age AS DOUBLE) "
    "WHEN 4 THEN CAST(p.usage_frequency AS DOUBLE) WHEN 5 THEN CAST(p.support_calls AS DOUBLE) "
    "WHEN 6 THEN CAST(p.payment_delay AS DOUBLE) WHEN 7 THEN CAST(p.last_interaction AS DOUBLE) "
    "WHEN 8 THEN CAST(p.churn_prediction AS DOUBLE) WHEN 10 THEN CAST(epoch_us(p.prediction_time) AS DOUBLE) END"
)

REQUEST_LOG_PAGES_SQL = (
    f"WITH r AS (SELECT {_PARAMS} FROM view_requests WHERE endpoint = 'page'), "
    "ok AS (SELECT *, least(len, 50) AS n FROM r WHERE st >= 0 AND len >= 0), "
    "m AS (SELECT r.request_id, r.st, r.n, p.customer_id, row_number() OVER (PARTITION BY r.request_id ORDER BY "
    "CASE WHEN NOT r.dsc AND r.oi = 0 THEN p.customer_id END ASC, "
    "CASE WHEN r.dsc AND r.oi = 0 THEN p.customer_id END DESC, "
    "CASE WHEN NOT r.dsc AND r.oi = 9 THEN p.subscription_type END ASC, "
    "CASE WHEN r.dsc AND r.oi = 9 THEN p.subscription_type END DESC, "
    f"CASE WHEN NOT r.dsc THEN {_NUMERIC_BY_INDEX} END ASC, "
    f"CASE WHEN r.dsc THEN {_NUMERIC_BY_INDEX} END DESC, "
    "p.customer_id ASC) AS pos "
    f"FROM ok r JOIN stored_predictions p ON {_FILTERS} AND {_SEARCH}) "
    "SELECT request_id, pos, customer_id FROM m WHERE pos > st AND pos <= st + n"
)
