from pyspark.sql import functions as F

from churnlens.plans import monitoring
from churnlens.sources.tables import label_history

from shared_helpers import tables


def test_history_has_no_drift_against_itself(spark):
    hist = label_history(spark, tables("sf0.01"))
    rows = monitoring.feature_drift(hist, hist).collect()
    assert len(rows) == 10
    assert all(abs(r.psi) < 1e-9 and r.drift == "none" and r.n_reference == r.n_current for r in rows)


def test_shifted_feature_drifts(spark):
    hist = label_history(spark, tables("sf0.01"))
    shifted = hist.withColumn("tenure", F.col("tenure") + 40).withColumn(
        "gender", F.when(F.col("gender") == "Male", F.lit("Female")).otherwise(F.col("gender")))
    got = {r.feature: r for r in monitoring.feature_drift(hist, shifted).collect()}
    assert got["tenure"].drift == "major" and got["gender"].psi > 0.1
    assert got["age"].psi < 1e-9
    assert all(r.psi >= 0 for r in got.values())


def test_drift_job_runs_over_tables(spark):
    rows = monitoring.prediction_drift(spark, tables("odd")).collect()
    assert {r.feature for r in rows} == {"tenure", "total_spend", "age", "usage_frequency", "support_calls",
                                         "payment_delay", "last_interaction", "gender", "subscription_type",
                                         "contract_length"}
