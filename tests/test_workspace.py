import datetime as dt

import pytest

from churnlens.operators.partitioning import spread
from churnlens.workspace import checkpoint_root, new_run_dir, write_row


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def getCheckpointDir(self):
        return None


class _NoCheckpointSession:
    """A stand-in session that names no checkpoint folder."""

    conf = _Conf()
    sparkContext = _Context()


def test_jobs_refuse_to_run_without_a_shared_folder():
    with pytest.raises(RuntimeError):
        checkpoint_root(_NoCheckpointSession())


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(narrow).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(1000))


def test_a_log_row_takes_no_job_and_replaces_its_predecessor(spark, scratch_dir):
    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    schema = "batch_id bigint, at timestamp, n bigint, share double, error string"
    spark.sparkContext.setJobGroup("log rows", "log rows")
    try:
        for row in [(0, at, 1, 0.5, None), (1, at, 2, None, "é"), (1, at, 3, None, None)]:
            write_row(spark, f"{scratch_dir}/log", row, schema)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("log rows")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    got = spark.read.parquet(f"{scratch_dir}/log").selectExpr("batch_id", "at = timestamp'2027-01-01 00:00:00Z'", "n", "share", "error")
    assert sorted(map(tuple, got.collect())) == [(0, True, 1, 0.5, None), (1, True, 3, None, None)]
