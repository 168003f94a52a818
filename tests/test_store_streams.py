import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features
from churnlens.operators.ordering import with_batch_id
from churnlens.plans import scoring
from churnlens.sources.tables import record_messages, stored_predictions

from shared_helpers import rows_of, tables

AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _pred(cid, feedback="note"):
    return (cid, 40, "Male", 10, 3, 1, 2, "Basic", "Monthly", 100.5, 5, feedback, 1, AT)


def test_history_append_replay_is_idempotent(spark, scratch_dir):
    decoded = spark.createDataFrame(
        [("a", 1, 0, 10), ("b", None, 0, 11), ("c", 0, 1, 12)],
        "customer_id string, churn int, batch_id bigint, msg_offset bigint")
    for c in ["age", "tenure", "usage_frequency", "support_calls", "payment_delay", "last_interaction"]:
        decoded = decoded.withColumn(c, F.lit(1))
    for c in ["gender", "subscription_type", "contract_length", "customer_feedback"]:
        decoded = decoded.withColumn(c, F.lit("x"))
    decoded = decoded.withColumn("total_spend", F.lit(1.0))
    path = os.path.join(scratch_dir, "h")
    rows = scoring.history_rows(decoded)
    scoring.append_history(rows, path)
    scoring.append_history(rows.filter("batch_id = 0"), path)
    scoring.append_history(rows.filter("batch_id = 0"), path)
    got = sorted((r.customer_id, r.batch_id) for r in scoring.read_history(spark, path).collect())
    assert got == [("a", 0), ("c", 1)]


def test_csv_export_job_round_trips_table(spark):
    root = tables("odd")
    assert rows_of(scoring.csv_export(spark, root)) == rows_of(stored_predictions(spark, root))


def _stage(spark, root, folder):
    msgs = with_batch_id(record_messages(spark, root), "msg_offset", 1000, "segment")
    msgs.repartition("segment").write.partitionBy("segment").parquet(folder)
    base = time.time() - 1000
    for p in glob.glob(os.path.join(folder, "segment=*", "*.parquet")):
        k = int(p.split("segment=")[1].split(os.sep)[0])
        os.utime(p, (base + k, base + k))


@pytest.mark.parametrize("scale", ["odd"])
def test_batch_metrics_laws(spark, scale):
    rows = scoring.batch_metrics(spark, tables(scale)).collect()
    for r in rows:
        assert r.n_decoded + r.n_rejected == r.n_read
        assert r.n_labelled + r.n_unlabelled == r.n_decoded
        assert 0 <= r.n_stored <= r.n_decoded


def test_a_failed_read_is_not_an_empty_table(spark, scratch_dir):
    from churnlens.workspace import read_if_written

    assert read_if_written(spark, os.path.join(scratch_dir, "never_written")) is None
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        read_if_written(spark, broken).count()
