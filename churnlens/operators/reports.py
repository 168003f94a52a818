"""Dashboard aggregates, top-k lists and the paged table over stored predictions.

Every report is one declarative plan.  The KPI, churn split and tenure-bucket
means come out of a single global aggregate (partial aggregation on every
task, one tiny merge), so a cohort of any size costs one scan and no shuffle
of rows.  Top-k lists and pages are ``orderBy(...).limit(k)`` with
``customer_id`` as the last sort key, which Spark plans as a per-task top-k
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import format_time, tenure_bucket_label
from ..functions.params import age_band
from ..functions.risk import exact_mean, gauge, risk_badge, risk_band, risk_score, round2
from ..schema import PAGE_COLUMNS, PREDICTION_COLUMNS

TENURE_WIDTH = 10
TENURE_BUCKETS = 6


def _is_churn() -> Column:
    return F.col("churn_prediction") == 1


def summary_stats(cohort: DataFrame) -> DataFrame:
    """total_customers, churn_rate (% predicted 1) and avg_spend, rounded to 2 places.

    An empty cohort gives 0, 0.0, 0.0.
    """
    agg = cohort.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(_is_churn()).alias("n_churn"),
        exact_mean("total_spend").alias("mean_spend"),
    )
    return agg.select(
        "total_customers",
        F.coalesce(round2(F.try_divide(F.col("n_churn") * 100.0, F.col("total_customers"))), F.lit(0.0)).alias("churn_rate"),
        F.coalesce(round2("mean_spend"), F.lit(0.0)).alias("avg_spend"),
    )


def churn_distribution(cohort: DataFrame) -> DataFrame:
    """Always two rows: 'Churn' (predicted 1) and 'No Churn' (the rest)."""
    agg = cohort.agg(F.count(F.lit(1)).alias("n"), F.count_if(_is_churn()).alias("n_churn"))
    return agg.select(
        F.inline(F.array(
            F.struct(F.lit("Churn").alias("label"), F.col("n_churn").alias("n")),
            F.struct(F.lit("No Churn").alias("label"), (F.col("n") - F.col("n_churn")).alias("n")),
        ))
    )


def subscription_distribution(cohort: DataFrame) -> DataFrame:
    """Rows per subscription type present, exact text; no rows for an empty cohort."""
    return cohort.groupBy("subscription_type").agg(F.count(F.lit(1)).alias("n"))


def distribution_share(cohort: DataFrame) -> DataFrame:
    """Each churn and subscription category's whole-percent share of its chart.

    pct = floor(100 x n / total + 0.5); 0 when the chart total is 0.  The
    window runs over the few aggregated category rows only.
    """
    rows = churn_distribution(cohort).select(F.lit("churn").alias("chart"), "label", "n").unionByName(
        subscription_distribution(cohort).select(
            F.lit("subscription").alias("chart"), F.col("subscription_type").alias("label"), "n")
    )
    total = F.sum("n").over(Window.partitionBy("chart"))
    pct = F.coalesce(F.floor(F.try_divide(F.col("n") * 100.0, total) + 0.5), F.lit(0))
    return rows.select("chart", "label", "n", pct.cast("int").alias("pct"))


def _bucket_of(tenure: Column, width: int) -> Column:
    return F.floor(tenure / F.lit(width)).cast("int")


def spend_by_tenure(cohort: DataFrame, width: int = TENURE_WIDTH,
                    buckets: int = TENURE_BUCKETS) -> DataFrame:
    """Mean spend in half-open tenure buckets [0,10) .. [50,60), zero-filled.

    One global aggregate computes every bucket's count and sum together; the
    six rows are then unrolled from that single row.  An empty cohort gives
    no rows at all.
    """
    upper = width * buckets
    t = F.col("tenure")
    inside = (t >= 0) & (t < upper)
    b = _bucket_of(t, width)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i in range(buckets):
        hit = inside & (b == i)
        aggs.append(F.count_if(hit).alias(f"_n{i}"))
        aggs.append(exact_mean(F.when(hit, F.col("total_spend"))).alias(f"_m{i}"))
    one = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i).alias("bucket"),
            F.lit(f"{i * width}-{(i + 1) * width}").alias("label"),
            F.col(f"_n{i}").alias("n"),
            F.coalesce(F.col(f"_m{i}"), F.lit(0.0)).alias("avg_spend"),
        )
        for i in range(buckets)
    ]
    return one.filter(F.col("_total") > 0).select(F.inline(F.array(*structs)))


def spend_trendline(buckets_df: DataFrame) -> DataFrame:
    """Least-squares line of bucket mean on bucket index, and its fitted values.

    Zero-filled buckets count.  No rows when there are fewer than 2 buckets or
    every mean is 0.  The fit is a window aggregate over the bucket rows.
    """
    w = Window.partitionBy()
    x = F.col("bucket").cast("double")
    y = F.col("avg_spend")
    fitted = buckets_df.select(
        "bucket",
        "avg_spend",
        F.regr_slope(y, x).over(w).alias("slope"),
        F.regr_intercept(y, x).over(w).alias("intercept"),
        F.count(F.lit(1)).over(w).alias("_k"),
        F.max(F.abs(y)).over(w).alias("_m"),
    )
    return fitted.filter((F.col("_k") >= 2) & (F.col("_m") > 0)).select(
        "bucket",
        "avg_spend",
        (F.col("slope") * F.col("bucket") + F.col("intercept")).alias("fitted"),
        "slope",
        "intercept",
    )


def dashboard_report(cohort: DataFrame, width: int = TENURE_WIDTH,
                     buckets: int = TENURE_BUCKETS) -> DataFrame:
    """A whole report as one long table of (panel, label, value), from one scan.

    Grouping sets aggregate the cohort as a whole and per subscription type
    together.  An empty cohort gives three zero summary rows and two zero churn rows.
    """
    upper = width * buckets
    t = F.col("tenure")
    inside = (t >= 0) & (t < upper)
    b = _bucket_of(t, width)
    whole = [F.count_if(_is_churn()).alias("_churn"), exact_mean("total_spend").alias("_mean")]
    for i in range(buckets):
        whole.append(exact_mean(F.when(inside & (b == i), F.col("total_spend"))).alias(f"_m{i}"))
    used = cohort.select("subscription_type", "churn_prediction", "tenure", "total_spend", F.lit(1).alias("_row"))
    # Grouping sets give no row at all for an empty input, so one that counts as none is added.
    nothing = cohort.sparkSession.range(1, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in used.schema])
    by_type = F.grouping("subscription_type") == 0
    groups = used.unionByName(nothing).groupingSets([[], ["subscription_type"]], "subscription_type").agg(
        by_type.alias("_by_type"), F.count("_row").alias("_total"), *whole)

    def row(panel, label, value):
        return F.struct(F.lit(panel).alias("panel"), (F.lit(label) if isinstance(label, str) else label).alias("label"),
                        value.cast("double").alias("value"))

    total = F.col("_total")
    fixed = F.array(
        row("summary", "total_customers", total),
        row("summary", "churn_rate", F.coalesce(round2(F.try_divide(F.col("_churn") * 100.0, total)), F.lit(0.0))),
        row("summary", "avg_spend", F.coalesce(round2("_mean"), F.lit(0.0))),
        row("churn", "Churn", F.col("_churn")),
        row("churn", "No Churn", total - F.col("_churn")),
    )
    tenure_rows = F.array(*[
        row("tenure_spend", f"{i * width}-{(i + 1) * width}", F.coalesce(F.col(f"_m{i}"), F.lit(0.0))) for i in range(buckets)])
    of_type = F.array(row("subscription", F.col("subscription_type"), total))
    rows = F.when(F.col("_by_type"), of_type).when(total > 0, F.concat(fixed, tenure_rows)).otherwise(fixed)
    return groups.filter(~F.col("_by_type") | (total > 0)).select(F.inline(rows))


def _newest_first() -> list[Column]:
    return [F.col("prediction_time").desc(), F.col("customer_id").asc()]


def scatter_points(cohort: DataFrame, k: int = 1000) -> DataFrame:
    """The newest k predictions of a cohort as (tenure, spend, decision) points."""
    return cohort.orderBy(*_newest_first()).limit(k).select(
        "customer_id", "tenure", "total_spend", F.col("churn_prediction").alias("churn"))


def scatter_series(df: DataFrame) -> DataFrame:
    """Retained (0) and churned (1) series of tenure against spend; others dropped."""
    return df.filter(F.col("churn_prediction").isin(0, 1)).select(
        "customer_id",
        F.when(F.col("churn_prediction") == 1, F.lit("churned")).otherwise(F.lit("retained")).alias("series"),
        F.col("tenure").alias("x"),
        F.col("total_spend").alias("y"),
    )


def latest_predictions(df: DataFrame, k: int = 10) -> DataFrame:
    """The k newest predictions with all columns, time as text, and their rank."""
    top = df.orderBy(*_newest_first()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_newest_first()))
    cols = [format_time("prediction_time").alias("prediction_time") if c == "prediction_time" else F.col(c)
            for c in PREDICTION_COLUMNS]
    return top.select(*cols, rank.cast("int").alias("rank"))


MAX_PAGE_LENGTH = 50


def page_sort_column(index: int) -> str:
    """The table column a sort index names; an index above 10 means prediction_time."""
    if index is None or index < 0:
        index = 0
    return PAGE_COLUMNS[min(int(index), len(PAGE_COLUMNS) - 1)]


def prediction_page(cohort: DataFrame, start: int = 0, length: int = 10,
                    order_index: int = 0, direction: str = "asc") -> DataFrame:
    """One sorted page of the table: rows start+1 .. start+length, 11 columns.

    Length is capped at 50; only exactly 'desc' sorts descending; ties go to
    customer_id ascending as binary text.  Negative start or length gives no
    rows.  ``pos`` is the 1-based row number in the full order.
    """
    schema_cols = PAGE_COLUMNS
    if start is None:
        start = 0
    if length is None:
        length = 10
    if start < 0 or length < 0:
        return cohort.limit(0).select(
            *[format_time(c).alias(c) if c == "prediction_time" else F.col(c) for c in schema_cols],
            F.lit(0).cast("bigint").alias("pos"))
    n = min(int(length), MAX_PAGE_LENGTH)
    col = page_sort_column(order_index)
    key = F.col(col).desc() if direction == "desc" else F.col(col).asc()
    order = [key] if col == "customer_id" else [key, F.col("customer_id").asc()]
    page = cohort.orderBy(*order).offset(int(start)).limit(n) if start else cohort.orderBy(*order).limit(n)
    pos = F.lit(int(start)) + F.row_number().over(Window.orderBy(*order))
    return page.select(
        *[format_time(c).alias(c) if c == "prediction_time" else F.col(c) for c in schema_cols],
        pos.cast("bigint").alias("pos"),
    )


def page_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """records_total (all rows) and records_filtered (rows passing the predicate) in one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("records_total"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("records_filtered"),
    )


def with_risk(df: DataFrame, probability: str | None = None) -> DataFrame:
    score = risk_score(probability=F.col(probability) if probability else None)
    return df.withColumn("risk", score).withColumn("badge", risk_badge("risk"))


def risk_scores(df: DataFrame) -> DataFrame:
    return df.select("customer_id", risk_score().alias("risk"))


def risk_badges(df: DataFrame) -> DataFrame:
    return with_risk(df).select("customer_id", "risk", "badge")


def high_risk_customers(df: DataFrame, k: int = 100) -> DataFrame:
    """The k highest risk scores, ties by customer_id, with a 1-based rank."""
    order = [F.col("risk").desc(), F.col("customer_id").asc()]
    top = with_risk(df).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "risk", "badge", "tenure", "total_spend", "subscription_type",
    )


def cohort_risk_band(df: DataFrame) -> DataFrame:
    """Churn rate, risk band and gauge per subscription type, plus an all-rows row.

    The all-rows row comes from the same aggregate as a rollup level, with
    subscription_type NULL.
    """
    agg = df.rollup("subscription_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_churn()).alias("_churn"))
    rate = F.coalesce(round2(F.try_divide(F.col("_churn") * 100.0, F.col("n"))), F.lit(0.0))
    return agg.select("subscription_type", "n", rate.alias("churn_rate")).select(
        "subscription_type", "n", "churn_rate", risk_band("churn_rate").alias("band"),
        gauge("churn_rate").alias("gauge"))


def churn_rate_by_segment(df: DataFrame) -> DataFrame:
    """Predicted churn and spend per (subscription, contract, age band) segment."""
    band = F.coalesce(age_band("age"), F.lit("other"))
    agg = df.groupBy("subscription_type", "contract_length", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_churn()).alias("n_churn"),
        exact_mean("total_spend").alias("_mean"))
    return agg.select(
        "subscription_type", "contract_length", "age_band", "n", "n_churn",
        round2(F.col("n_churn") * 100.0 / F.col("n")).alias("churn_rate"),
        round2("_mean").alias("avg_spend"),
    )


def daily_churn_trend(df: DataFrame, days: int = 7) -> DataFrame:
    """Churn per UTC day of scoring, with a trailing rate over ``days`` calendar days.

    Rows are aggregated per day first; the trailing window then runs over at
    most one row per calendar day, with a range frame so missing days count
    as empty.
    """
    from ..functions.formatting import utc_date

    daily = df.groupBy(utc_date("prediction_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_churn()).alias("n_churn"))
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(ordinal).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day", "n", "n_churn",
        round2(F.col("n_churn") * 100.0 / F.col("n")).alias("churn_rate"),
        round2(F.sum("n_churn").over(w) * 100.0 / F.sum("n").over(w)).alias("rate_7d"),
    )


def tenure_buckets(df: DataFrame, width: int = TENURE_WIDTH, upper: int = TENURE_WIDTH * TENURE_BUCKETS) -> DataFrame:
    return df.select("customer_id", "tenure", tenure_bucket_label("tenure", width, upper).alias("bucket_label"))
