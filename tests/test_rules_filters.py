import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnlens.operators import cohorts
from churnlens.schema import PREDICTION_SCHEMA

BASE = dict(tenure=25, total_spend=500.01, last_interaction=6, payment_delay=0, support_calls=5, usage_frequency=2)
SCHEMA = ("tenure int, total_spend double, last_interaction int, payment_delay int, support_calls int, "
          "usage_frequency int, churn int")

# (change from the base row, expected decision; None means the model's prediction)
BOUNDARIES = [
    ({}, 0),
    ({"support_calls": 6}, 1),
    ({"usage_frequency": 1}, 1),
    ({"payment_delay": 16}, 1),
    ({"last_interaction": 31}, 1),
    ({"payment_delay": 1}, None),
    ({"payment_delay": 15}, None),
    ({"last_interaction": 7}, None),
    ({"last_interaction": 30}, None),
    ({"tenure": 24}, None),
    ({"total_spend": 500.0}, None),
    ({"payment_delay": None}, None),
]


def ids(df):
    return sorted(r.customer_id for r in df.collect())


def _predictions(spark, rows):
    full = []
    for i, (cid, age, sub, pred, ts) in enumerate(rows):
        full.append((cid, age, "Male", 10, 3, 1, 2, sub, "Monthly", 100.0, 5, "note", pred, ts))
    return spark.createDataFrame(full, PREDICTION_SCHEMA)


UTC = dt.timezone.utc
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)


def test_timeframe_cutoff_is_inclusive(spark):
    cut = AS_OF - dt.timedelta(days=30)
    df = _predictions(spark, [("a", 30, "Basic", 0, cut), ("b", 30, "Basic", 0, cut - dt.timedelta(seconds=1)),
                              ("c", 30, "Basic", 0, AS_OF + dt.timedelta(days=6))])
    kept = {r.customer_id for r in cohorts.filter_timeframe(df, "30").collect()}
    assert kept == {"a", "c"}
    assert {r.customer_id for r in cohorts.filter_timeframe(df, " abc ").collect()} == {"a", "c"}
    assert {r.customer_id for r in cohorts.filter_timeframe(df, " 30 ").collect()} == {"a", "c"}
    assert {r.customer_id for r in cohorts.filter_timeframe(df, "-5").collect()} == {"c"}


def test_age_bands(spark):
    ages = [17, 18, 30, 31, 50, 51]
    df = _predictions(spark, [(str(a), a, "Basic", 0, AS_OF) for a in ages])
    got = {b: sorted(int(r.customer_id) for r in cohorts.filter_age_band(df, b).collect())
           for b in ["18-30", "31-50", "51+", "18 - 30", "all", "", None]}
    assert got["18-30"] == [18, 30] and got["31-50"] == [31, 50] and got["51+"] == [51]
    for other in ["18 - 30", "all", "", None]:
        assert got[other] == ages


def test_prediction_and_subscription_filters(spark):
    df = _predictions(spark, [("1", 40, "Premium", 0, AS_OF), ("2", 40, "premium", 1, AS_OF),
                              ("3", 40, "Basic ", 1, AS_OF)])
    assert ids(cohorts.filter_prediction(df, "0")) == ["1"]
    assert ids(cohorts.filter_prediction(df, " 1 ")) == ["2", "3"]
    assert ids(cohorts.filter_prediction(df, "2")) == []
    assert ids(cohorts.filter_prediction(df, "yes")) == ["1", "2", "3"]
    assert ids(cohorts.filter_subscription(df, "PREMIUM")) == ["1", "2"]
    assert ids(cohorts.filter_subscription(df, "basic")) == []
    assert ids(cohorts.filter_subscription(df, "basic ")) == ["3"]
    assert ids(cohorts.filter_subscription(df, "")) == ["1", "2", "3"]


def test_search_is_literal_and_case_blind(spark):
    df = _predictions(spark, [("10%", 40, "Premium", 0, AS_OF), ("2_0", 40, "Basic", 1, AS_OF),
                              ("Ünï", 40, "Standard", 1, AS_OF)])
    assert ids(cohorts.search(df, "REM")) == ["10%"]
    assert ids(cohorts.search(df, "%")) == ["10%"]
    assert ids(cohorts.search(df, "_")) == ["2_0"]
    assert ids(cohorts.search(df, "üNÏ")) == ["Ünï"]
    assert ids(cohorts.search(df, None)) == ["10%", "2_0", "Ünï"]


def test_cohort_is_intersection_of_filters(spark):
    df = _predictions(spark, [(str(i), 18 + i, ["Basic", "Premium"][i % 2], i % 2, AS_OF - dt.timedelta(days=i))
                              for i in range(60)])
    spec = cohorts.Cohort(timeframe="20", subscription_type="premium", age_range="31-50", churn_prediction="1")
    both = {r.customer_id for r in spec.apply(df).collect()}
    singles = [cohorts.filter_timeframe(df, "20"), cohorts.filter_subscription(df, "premium"),
               cohorts.filter_age_band(df, "31-50"), cohorts.filter_prediction(df, "1")]
    inter = set.intersection(*[{r.customer_id for r in s.collect()} for s in singles])
    assert both == inter and both


def test_integers_and_spends_of_any_size_count(spark):
    from churnlens.functions.params import int_param
    from churnlens.functions.risk import exact_mean

    rows = spark.createDataFrame([("99999999999999999999", 100.0), ("-99999999999999999999", 100.0), (" 7 ", 1e30)], "t string, s double")
    big, small, seven = [r[0] for r in rows.select(int_param(F.col("t"))).collect()]
    assert big > 10 ** 18 and small < -10 ** 18 and seven == 7
    assert rows.agg(exact_mean("s")).first()[0] == pytest.approx((1e30 + 200) / 3)
