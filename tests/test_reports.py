import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions.formatting import dollar_text, percent_text, tenure_bucket_label
from churnlens.functions.risk import risk_band, round2
from churnlens.operators import reports
from churnlens.plans import requests
from churnlens.schema import PREDICTION_SCHEMA, REQUEST_SCHEMA
from churnlens.sources.tables import stored_predictions

from shared_helpers import tables

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def preds(spark, rows):
    """rows: (customer_id, tenure, total_spend, churn_prediction, seconds before AS_OF)."""
    full = [(cid, 40, "Male", t, 3, 1, 2, "Basic", "Monthly", s, 5, "note", p,
             AS_OF - dt.timedelta(seconds=ago)) for cid, t, s, p, ago in rows]
    return spark.createDataFrame(full, PREDICTION_SCHEMA)


def test_empty_cohort_shapes(spark):
    empty = preds(spark, [])
    assert [tuple(r) for r in reports.summary_stats(empty).collect()] == [(0, 0.0, 0.0)]
    assert sorted(tuple(r) for r in reports.churn_distribution(empty).collect()) == [("Churn", 0), ("No Churn", 0)]
    assert reports.subscription_distribution(empty).count() == 0
    assert reports.spend_by_tenure(empty).count() == 0
    assert reports.spend_trendline(reports.spend_by_tenure(empty)).count() == 0
    report = sorted(tuple(r) for r in reports.dashboard_report(empty).collect())
    assert report == [("churn", "Churn", 0.0), ("churn", "No Churn", 0.0), ("summary", "avg_spend", 0.0),
                      ("summary", "churn_rate", 0.0), ("summary", "total_customers", 0.0)]


def test_tenure_buckets_are_half_open(spark):
    df = preds(spark, [("a", 0, 10.0, 0, 1), ("b", 9, 20.0, 0, 1), ("c", 10, 30.0, 0, 1),
                       ("d", 59, 40.0, 0, 1), ("e", 60, 50.0, 0, 1), ("f", -1, 60.0, 0, 1)])
    got = {r.bucket: (r.label, r.n, r.avg_spend) for r in reports.spend_by_tenure(df).collect()}
    assert got == {0: ("0-10", 2, 15.0), 1: ("10-20", 1, 30.0), 2: ("20-30", 0, 0.0), 3: ("30-40", 0, 0.0),
                   4: ("40-50", 0, 0.0), 5: ("50-60", 1, 40.0)}
    labels = [r.l for r in df.select(tenure_bucket_label("tenure").alias("l")).collect()]
    assert labels == ["0-10", "0-10", "10-20", "50-60", None, None]


def test_trendline_example(spark):
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate([100, 200, 300, 400, 0, 0])],
                                 "bucket int, avg_spend double")
    out = reports.spend_trendline(rows).orderBy("bucket").collect()
    assert out[0].slope == pytest.approx(-28.5714, abs=1e-4)
    assert out[0].intercept == pytest.approx(238.0952, abs=1e-4)
    assert out[5].fitted == pytest.approx(238.0952 - 5 * 28.5714, abs=1e-3)
    zeros = spark.createDataFrame([(i, 0.0) for i in range(6)], "bucket int, avg_spend double")
    assert reports.spend_trendline(zeros).count() == 0


def test_page_sorting_capping_and_index(spark):
    df = preds(spark, [("2", 5, 1.0, 0, 100), ("10", 5, 2.0, 0, 50), ("3", 5, 3.0, 1, 10)])
    first = reports.prediction_page(df).collect()
    assert [r.customer_id for r in first] == ["10", "2", "3"] and [r.pos for r in first] == [1, 2, 3]
    assert reports.prediction_page(df, 0, 500).count() == 3
    by_time = reports.prediction_page(df, 0, 10, 99, "desc").collect()
    assert [r.customer_id for r in by_time] == ["3", "10", "2"]
    assert [r.customer_id for r in reports.prediction_page(df, 0, 10, 99, "DESC").collect()] == ["2", "10", "3"]
    assert reports.prediction_page(df, -1, 10).count() == 0
    second = reports.prediction_page(df, 1, 1, 2, "asc").collect()
    assert [(r.customer_id, r.pos) for r in second] == [("10", 2)]


def test_length_cap_is_fifty(spark):
    df = preds(spark, [(str(i), 5, float(i), 0, i) for i in range(120)])
    assert reports.prediction_page(df, 0, 500).count() == 50


def test_risk_examples(spark):
    df = preds(spark, [("a", 18, 500.0, 1, 0), ("b", 36, 0.0, 1, 0), ("c", 3, 900.0, 0, 0)])
    df = df.withColumn("support_calls", F.when(F.col("customer_id") == "a", 5).otherwise(0)).withColumn(
        "payment_delay", F.when(F.col("customer_id") == "a", 15).otherwise(0))
    got = {r.customer_id: (r.risk, r.badge) for r in reports.with_risk(df).collect()}
    assert got["a"][0] == pytest.approx(0.875) and got["a"][1] == "High Risk"
    assert got["b"][0] == pytest.approx(0.7) and got["b"][1] == "Medium Risk"
    assert got["c"] == (0.0, "Low Risk")


def test_risk_bands_and_text_formats(spark):
    df = spark.createDataFrame([(10.0,), (10.01,), (20.0,), (20.01,)], "r double")
    assert [r.b for r in df.select(risk_band("r").alias("b")).collect()] == ["low", "medium", "medium", "high"]
    nums = spark.createDataFrame([(74.63,), (12.3,), (50.0,), (0.0,), (None,)], "x double")
    assert [r.t for r in nums.select(percent_text("x").alias("t")).collect()] == ["74.63%", "12.3%", "50%", "0%", "0%"]
    assert [r.t for r in nums.select(dollar_text("x").alias("t")).collect()] == [
        "$74.63", "$12.30", "$50.00", "$0.00", "$0.00"]


def test_summary_rounds_halves_up(spark):
    df = preds(spark, [("a", 5, 2.675, 1, 0), ("b", 5, 2.675, 0, 0), ("c", 5, 2.675, 0, 0)])
    row = reports.summary_stats(df).first()
    assert row.total_customers == 3 and row.churn_rate == 33.33
    assert row.avg_spend in (2.67, 2.68)


def test_top_k_plans_are_per_task(spark):
    df = preds(spark, [(str(i), 5, float(i), i % 2, i) for i in range(50)])
    plan = reports.scatter_points(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_rounding_keeps_very_large_numbers(spark):
    nums = [1.005, -2.675, 8e16, 1e30, -1e30, float("inf"), None]
    got = [r.r for r in spark.createDataFrame([(x,) for x in nums], "x double").select(round2("x").alias("r")).collect()]
    assert got == [1.0, -2.67, 8e16, 1e30, -1e30, float("inf"), None]


def test_request_reports_count_every_spend(spark):
    df = preds(spark, [("a", 5, 100.0, 1, 60), ("b", 5, 1e30, 0, 120), ("c", 5, 2e15, 0, 200_000), ("d", 5, None, 0, 60)])

    def request(number, days, at):
        values = dict(request_id=number, endpoint="report", timeframe=days, requested_at=at)
        return tuple(values.get(name) for name in REQUEST_SCHEMA.names)

    log = spark.createDataFrame([request(1, "1", AS_OF), request(2, "30", AS_OF), request(3, "30", None),
                                 request(4, "0", AS_OF - dt.timedelta(seconds=90))], REQUEST_SCHEMA)
    got = {r.request_id: (r.total_customers, r.n_churn, r.avg_spend) for r in requests.report_answers(df, log).collect()}
    assert got == {1: (3, 1, pytest.approx(5e29)), 2: (4, 1, pytest.approx(1e30 / 3)), 3: (0, 0, 0.0), 4: (2, 1, 100.0)}


def test_the_whole_report_takes_one_scan(spark):
    report = reports.dashboard_report(stored_predictions(spark, tables("sf0.01")))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_only_the_first_of_like_rows_are_ranked_for_pages(spark):
    columns = [f"CAST(1 AS {f.dataType.simpleString()}) AS {f.name}" for f in PREDICTION_SCHEMA.fields
               if f.name not in ("customer_id", "subscription_type")]
    preds = spark.range(3000).selectExpr("printf('c%05d', id) AS customer_id", "if(id % 3 = 0, 'Basic', 'Premium') AS subscription_type", *columns)
    asked = spark.createDataFrame([("*", "*", "*", "*", 1, False), ("=basic", "*", "*", "*", 1, False)],
                                  "sub_key string, band_key string, pred_key string, search_key string, order_index int, descending boolean")
    first = requests._first_alike(preds, asked, asked, 10)
    assert [r.customer_id for r in first.where("subscription_type = 'Basic'").orderBy("customer_id").collect()] == [f"c{i:05}" for i in range(0, 30, 3)]
    assert first.count() == 20
