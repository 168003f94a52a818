"""Answer a whole log of dashboard requests in a few distributed jobs.

Replaying requests one by one would scan the prediction table once per
request, and joining requests to predictions on their filters would pair
every request with every row.  Instead both sides are reduced to shared
keys and joined by equality:

* A request's filters become four keys: subscription (lower-case text or
  '*'), age band (or '*'), decision (or '*') and search text (lower-case or
  '*').  A prediction row is expanded to every key it satisfies: its own
  value or '*' per filter, and for search every requested search text that
  occurs in its lower-cased id or subscription type.  Search matches are
  found by equality on substrings of the lengths that requests search for,
  so the expansion per row is bounded by its text length, never by the
  number of requests.
* Reports add a time bound: rows are first aggregated into cells of
  (keys, prediction_time), and each request reads the running totals of its
  key at its cutoff: within the cutoff's day by a window per (keys, day),
  beyond it by running totals over per-day sums.
* Pages need positions in a sort order.  Rows that are alike in all filter
  columns satisfy the same filters, so only the first of them, down to the
  deepest requested page end, can be on a page.  These few are expanded to
  the requested (filters, sort) signatures and ranked again (both windows
  have a group limit applied on each task before the shuffle), and a request
  joins only the one or two 50-row position buckets its page can touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.params import age_band, band_param, int_param, text_param
from ..functions.risk import exact_sum, rest_sum, round2
from ..operators.cohorts import timeframe_cutoff
from ..operators.ordering import with_group_position
from ..operators.partitioning import spread
from ..operators.reports import MAX_PAGE_LENGTH
from ..schema import PAGE_COLUMNS
from ..sources.tables import stored_predictions, view_requests

ANY = "*"
PAGE_BUCKET = MAX_PAGE_LENGTH
#: Spark's own threshold for limiting window groups before the shuffle.
GROUP_LIMIT = 1_000
NUMERIC_SORTS = ["tenure", "total_spend", "age", "usage_frequency", "support_calls", "payment_delay",
                 "last_interaction", "churn_prediction"]


def _key(value: Column) -> Column:
    """'=value' for a given filter value, '*' for no filter."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(ANY))


def request_keys(requests: DataFrame) -> DataFrame:
    """The four filter keys of each request, from its raw parameters."""
    search = text_param(F.col("search"))
    return requests.select(
        "*",
        _key(F.lower(text_param(F.col("subscription_type")))).alias("sub_key"),
        _key(band_param(F.col("age_range"))).alias("band_key"),
        _key(int_param(F.col("churn_prediction")).cast("string")).alias("pred_key"),
        _key(F.lower(search)).alias("search_key"),
    )


def _options(value: Column) -> Column:
    """The key values a row satisfies for one filter: its own value and '*'."""
    return F.array_compact(F.array(F.concat(F.lit("="), value), F.lit(ANY)))


def _substrings(text: Column, lengths: list[int]) -> Column:
    """Every substring of ``text`` with one of the given lengths (as an array)."""
    parts = []
    for n in lengths:
        seq = F.sequence(F.lit(1), F.length(text) - F.lit(n - 1))
        parts.append(F.when(F.length(text) >= n, F.transform(seq, lambda i: F.substring(text, i, n)))
                     .otherwise(F.array().cast("array<string>")))
    if not parts:
        return F.array().cast("array<string>")
    return F.flatten(F.array(*parts))


def expand_rows(preds: DataFrame, lengths: list[int], with_search: bool,
                wanted: DataFrame | None = None) -> DataFrame:
    """Each prediction row once per filter key combination it satisfies.

    With ``wanted`` (the requested key combinations), search keys are cut to
    the requested texts before the filter levels multiply the rows, and the
    result keeps only requested combinations.
    """
    out = _with_search_keys(preds, lengths, with_search, wanted)
    return _with_filter_keys(out, wanted)


def _with_search_keys(preds: DataFrame, lengths: list[int], with_search: bool, wanted: DataFrame | None) -> DataFrame:
    """Each prediction row once per (requested) search text that it contains, and once for no search."""
    sub = F.lower(F.col("subscription_type"))
    out = spread(preds)
    if with_search:
        found = F.array_distinct(F.concat(_substrings(F.lower(F.col("customer_id")), lengths),
                                          _substrings(sub, lengths)))
        keys = F.concat(F.array(F.lit(ANY)), F.transform(found, lambda s: F.concat(F.lit("="), s)))
        out = out.withColumn("search_key", F.explode(keys))
        if wanted is not None:
            out = out.join(wanted.select("search_key").distinct(), "search_key", "left_semi")
    else:
        out = out.withColumn("search_key", F.lit(ANY))
    return out


def _with_filter_keys(rows: DataFrame, wanted: DataFrame | None) -> DataFrame:
    """Rows with a search key once per combination of the other (requested) filter keys that they satisfy."""
    out = rows.withColumn("sub_key", F.explode(_options(F.lower(F.col("subscription_type"))))).withColumn(
        "band_key", F.explode(_options(age_band("age")))).withColumn(
        "pred_key", F.explode(_options(F.col("churn_prediction").cast("string"))))
    if wanted is not None:
        out = out.join(wanted, FILTER_KEYS, "left_semi")
    return out


def _search_lengths(keyed: DataFrame) -> list[int]:
    """Distinct lengths of the requested search texts (a handful of small ints)."""
    rows = keyed.filter(F.col("search_key") != ANY).select(
        (F.length("search_key") - 1).alias("n")).distinct().collect()
    return sorted(r.n for r in rows if r.n and r.n > 0)


FILTER_KEYS = ["sub_key", "band_key", "pred_key", "search_key"]


REPORT_KEYS = ["sub_key", "band_key", "pred_key"]
#: What a report adds up: rows, churners, known spends, their exact sum and that of very large ones.
TOTALS = ["n", "n_churn", "n_spend", "spend", "rest"]


def _utc_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def report_answers(preds: DataFrame, requests: DataFrame) -> DataFrame:
    """Summary metrics of every report request's cohort, as of its own time.

    Rows are aggregated into cells of (filter keys, prediction_time).  A
    request's totals are the cells at or after its cutoff: the cells later on
    the cutoff's own UTC day (a running sum inside each (keys, day) window)
    plus every whole later day (a running sum over per-day totals, one row per
    key and day).  No window holds more than one day of one key.
    """
    keyed = request_keys(requests).withColumn(
        "cutoff", timeframe_cutoff(F.coalesce(F.col("timeframe"), F.lit("30")), F.col("requested_at"))).withColumn(
        "day", _utc_day(F.col("cutoff")))
    wanted = keyed.select(*REPORT_KEYS).distinct().withColumn("search_key", F.lit(ANY))
    cells = expand_rows(preds.where("prediction_time IS NOT NULL"), [], False, wanted).groupBy(*REPORT_KEYS, F.col("prediction_time").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn_prediction") == 1).alias("n_churn"),
        F.count("total_spend").alias("n_spend"), exact_sum("total_spend").alias("spend"),
        rest_sum("total_spend").alias("rest")).withColumn("day", _utc_day(F.col("t")))
    nothing = [F.lit(0).cast(cells.schema[c].dataType).alias(c) for c in TOTALS]

    def running(window) -> list[Column]:
        return [F.sum(c).over(window).cast(cells.schema[c].dataType).alias(c) for c in TOTALS]

    # Within the cutoff's day: cells at or after the cutoff.
    same_day = cells.select(*REPORT_KEYS, "day", "t", *TOTALS, F.lit(0).alias("kind"),
                            F.lit(None).cast("bigint").alias("request_id")).unionByName(
        keyed.select(*REPORT_KEYS, "day", F.col("cutoff").alias("t"), *nothing, F.lit(1).alias("kind"), "request_id"))
    w_day = Window.partitionBy(*REPORT_KEYS, "day").orderBy(F.col("t").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    part = same_day.select("request_id", "kind", *REPORT_KEYS, "day", *running(w_day)).filter("kind = 1").drop("kind")

    # Whole days after the cutoff's day, per distinct (keys, day) asked for.
    per_day = cells.groupBy(*REPORT_KEYS, "day").agg(*[F.sum(c).cast(cells.schema[c].dataType).alias(c) for c in TOTALS])
    days = per_day.select(*REPORT_KEYS, "day", *TOTALS, F.lit(1).alias("kind")).unionByName(
        keyed.select(*REPORT_KEYS, "day").distinct().select(*REPORT_KEYS, "day", *nothing, F.lit(0).alias("kind")))
    w_after = Window.partitionBy(*REPORT_KEYS).orderBy(F.col("day").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = days.select(*REPORT_KEYS, "day", "kind", *running(w_after)).filter("kind = 0").drop("kind")
    later = later.withColumnsRenamed({c: f"later_{c}" for c in TOTALS})

    # A request without a time has no day, and an empty cohort.
    both = part.join(later, REPORT_KEYS + ["day"], "left").select(
        "request_id", *[(F.col(c) + F.coalesce(f"later_{c}", F.lit(0).cast(cells.schema[c].dataType))).alias(c) for c in TOTALS])
    spend = F.col("spend").cast("double") + F.col("rest")
    return both.select(
        "request_id",
        F.col("n").alias("total_customers"),
        "n_churn",
        F.coalesce(round2(F.try_divide(F.col("n_churn") * 100.0, F.col("n"))), F.lit(0.0)).alias("churn_rate"),
        F.coalesce(round2(F.try_divide(spend, F.col("n_spend").cast("double"))), F.lit(0.0)).alias("avg_spend"),
    )


def _matched(preds: DataFrame, keyed: DataFrame) -> DataFrame:
    """Prediction rows expanded to the requested filter signatures they satisfy."""
    lengths = _search_lengths(keyed)
    wanted = keyed.select(*FILTER_KEYS).distinct()
    return expand_rows(preds, lengths, bool(lengths), wanted)


def _page_params(requests: DataFrame) -> DataFrame:
    return request_keys(requests).select(
        "*",
        F.coalesce("start_row", F.lit(0)).cast("bigint").alias("start"),
        F.coalesce("page_length", F.lit(10)).alias("length"),
        F.least(F.greatest(F.coalesce("order_column", F.lit(0)), F.lit(0)), F.lit(len(PAGE_COLUMNS) - 1)).alias("order_index"),
        (F.coalesce(F.col("order_dir"), F.lit("asc")) == F.lit("desc")).alias("descending"),
    )


def page_count_answers(preds: DataFrame, requests: DataFrame) -> DataFrame:
    """Total and filtered record counts of every page request; negative paging is rejected."""
    params = _page_params(requests)
    ok = (F.col("start") >= 0) & (F.col("length") >= 0)
    accepted = params.filter(ok)
    counts = _matched(preds, accepted).groupBy(*FILTER_KEYS).agg(F.count(F.lit(1)).alias("records_filtered"))
    total = preds.count()
    answered = params.join(counts, FILTER_KEYS, "left")
    return answered.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.lit(total)).cast("bigint").alias("records_total"),
        F.when(ok, F.coalesce("records_filtered", F.lit(0))).cast("bigint").alias("records_filtered"),
    )


def _sort_keys() -> list[Column]:
    """The value that each row is sorted by, for its requested column and direction."""
    idx, desc = F.col("order_index"), F.col("descending")
    text = F.when(idx == 0, F.col("customer_id")).when(idx == PAGE_COLUMNS.index("subscription_type"), F.col("subscription_type"))
    numeric = None
    for i, c in enumerate(PAGE_COLUMNS):
        if c in NUMERIC_SORTS:
            v = F.col(c).cast("double")
        elif c == "prediction_time":
            v = F.unix_micros(F.col(c)).cast("double")
        else:
            continue
        numeric = F.when(idx == i, v) if numeric is None else numeric.when(idx == i, v)
    return [F.when(~desc, text).alias("text_up"), F.when(desc, text).alias("text_down"),
            F.when(~desc, numeric).alias("number_up"), F.when(desc, numeric).alias("number_down")]


#: The table's sort over ``_sort_keys``, ties by customer_id.
PAGE_ORDER = [("text_up", True), ("text_down", False), ("number_up", True), ("number_down", False), ("customer_id", True)]


def _page_order() -> list[Column]:
    return [F.asc(c) if up else F.desc(c) for c, up in PAGE_ORDER]


def _first_alike(preds: DataFrame, keyed: DataFrame, signatures: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` rows, in each requested sort, of those alike in all filter columns and one search text."""
    lengths, sorts = _search_lengths(keyed), ["search_key", "order_index", "descending"]
    rows = _with_search_keys(preds, lengths, bool(lengths), signatures).join(signatures.select(*sorts).distinct(), "search_key")
    filters = ["subscription_type", "age_band", "churn_prediction"]
    rows = rows.select(*sorts, "subscription_type", age_band("age").alias("age_band"), "churn_prediction", "age", "customer_id", *_sort_keys())
    w = Window.partitionBy(*sorts, *filters).orderBy(*_page_order())
    return rows.withColumn("_place", F.row_number().over(w)).filter(F.col("_place") <= F.lit(depth)).drop("_place", "age_band")


def page_answers(preds: DataFrame, requests: DataFrame) -> DataFrame:
    """The customer ids on each requested page, with their positions in the full order.

    Rows are ranked within each requested (filters, sort) signature up to the
    deepest page end that its requests ask for.  Down to ``GROUP_LIMIT`` rows only
    the first of rows alike are ranked, and Spark cuts each signature on every task
    before the shuffle (a window group limit);
    signatures with deeper pages are positioned over ranges of rows instead, so
    no task ranks a whole one.
    """
    params = _page_params(requests).filter((F.col("start") >= 0) & (F.col("length") >= 0)).withColumn(
        "n", F.least(F.col("length"), F.lit(MAX_PAGE_LENGTH))).filter(F.col("n") > 0)
    deepest = params.agg(F.max(F.col("start") + F.col("n"))).first()[0]
    sig_cols = FILTER_KEYS + ["order_index", "descending"]
    if deepest is None:
        return params.select("request_id", F.lit(0).cast("bigint").alias("pos"), "customer_id").limit(0)
    depths = params.groupBy(*sig_cols).agg(F.max(F.col("start") + F.col("n")).alias("_depth"))
    shallow = depths.filter(F.col("_depth") <= GROUP_LIMIT).drop("_depth")
    depth = min(int(deepest), GROUP_LIMIT)
    first = _first_alike(preds, params.join(shallow, sig_cols, "left_semi"), shallow, depth)
    rows = _with_filter_keys(first, None).join(shallow, sig_cols, "left_semi")
    w = Window.partitionBy(*sig_cols).orderBy(*_page_order())
    ranked = rows.select(*sig_cols, "customer_id", F.row_number().over(w).alias("pos")).filter(F.col("pos") <= F.lit(depth))
    if deepest > GROUP_LIMIT:
        deep = depths.filter(F.col("_depth") > GROUP_LIMIT).drop("_depth")
        rows = _matched(preds.select(*PAGE_COLUMNS), params.join(deep, sig_cols, "left_semi")).join(deep, FILTER_KEYS)
        rows = rows.select(*sig_cols, "customer_id", *_sort_keys())
        ranked = ranked.unionByName(with_group_position(rows, sig_cols, _page_order()).select(*ranked.columns))
    placed = ranked.withColumn("_bucket", F.floor((F.col("pos") - 1) / F.lit(PAGE_BUCKET)))
    wants = params.withColumn("_bucket", F.explode(F.array_distinct(F.array(
        F.floor(F.col("start") / F.lit(PAGE_BUCKET)),
        F.floor((F.col("start") + F.col("n") - 1) / F.lit(PAGE_BUCKET))))))
    hits = wants.join(placed, sig_cols + ["_bucket"])
    return hits.filter((F.col("pos") > F.col("start")) & (F.col("pos") <= F.col("start") + F.col("n"))).select(
        "request_id", F.col("pos").cast("bigint").alias("pos"), "customer_id")


def request_log_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every logged report request answered with its cohort's summary metrics."""
    reqs = view_requests(spark, root).filter(F.col("endpoint") == "report")
    return report_answers(stored_predictions(spark, root), reqs)


def request_log_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged page request answered with its total and filtered counts."""
    reqs = view_requests(spark, root).filter(F.col("endpoint") == "page")
    return page_count_answers(stored_predictions(spark, root), reqs)


def request_log_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every logged page request served: customer ids on its page, in order."""
    reqs = view_requests(spark, root).filter(F.col("endpoint") == "page")
    return page_answers(stored_predictions(spark, root), reqs)
