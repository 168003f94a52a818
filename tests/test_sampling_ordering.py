import math

from pyspark.sql import functions as F

from churnlens.operators import sampling
from churnlens.operators.ordering import with_batch_id, with_position
from churnlens.plans import scoring, training

from shared_helpers import tables


def test_positions_match_a_global_sort(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 100003).alias("k"), F.lit("x").alias("v"))
    for parts in (1, 3, 8):
        pos = with_position(df.repartition(parts), "k", "pos", partitions=5)
        got = sorted((r.k, r.pos) for r in pos.collect())
        assert [p for _, p in got] == list(range(20000))


def test_batches_are_consecutive(spark):
    df = spark.range(0, 12345).select((F.col("id") * 3 + 11).alias("msg_offset"))
    sizes = with_batch_id(df, "msg_offset", 5000).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [(r.batch_id, r["count"]) for r in sizes] == [(0, 5000), (1, 5000), (2, 2345)]


def test_split_is_disjoint_and_partition_independent(spark):
    root = tables("sf0.01")
    a = training.train_test_split(spark, root)
    b = sampling.train_test_split(training.labelled_rows(spark, root).repartition(7), (0.8, 0.2), 42)
    key = ["customer_id", "batch_id", "age", "tenure", "total_spend", "customer_feedback", "churn"]
    count_a = a.groupBy(*key, "split").count()
    count_b = b.groupBy(*key, "split").count()
    assert count_a.exceptAll(count_b).count() == 0 and count_b.exceptAll(count_a).count() == 0
    assert a.count() == training.labelled_rows(spark, root).count()
    # Exact repeats share a split.
    assert a.groupBy(*[c for c in a.columns if c != "split"]).agg(F.countDistinct("split").alias("k")).filter(
        "k > 1").count() == 0


def test_capped_sample_bounds(spark):
    df = spark.range(0, 50000).select("id", (F.col("id") % 3 == 0).cast("int").alias("churn"))
    out = sampling.capped_sample(df, 30000, 42)
    n = out.count()
    assert abs(n - 30000) <= 4 * math.sqrt(30000)
    share_in = 1 / 3
    share_out = out.filter("churn = 1").count() / n
    assert abs(share_out - share_in) <= 0.02
    assert sampling.capped_sample(df.limit(100), 30000, 42).count() == 100
    assert out.exceptAll(sampling.capped_sample(df.repartition(5), 30000, 42)).count() == 0


def test_shed_load_keeps_small_batches_whole(spark):
    df = spark.range(0, 30000).select("id", F.when(F.col("id") < 20000, 0).otherwise(1).alias("b"))
    out = sampling.shed_load(df, "b", threshold=10000, target=3000, id_cols=["id"])
    counts = {r.b: r["count"] for r in out.groupBy("b").count().collect()}
    assert counts[1] == 10000
    assert abs(counts[0] - 3000) <= 4 * math.sqrt(3000)


def test_cap_rows_keeps_smallest_offsets(spark):
    out = scoring.cap_rows(spark, tables("sf0.01"), n=100)
    per = out.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max("msg_offset").alias("m")).collect()
    decoded = scoring.decoded_messages(spark, tables("sf0.01"))
    for r in per:
        assert r.n == 100
        assert decoded.filter(F.col("msg_offset") <= r.m).count() == 100


def test_split_after_cap_is_independent(spark):
    df = spark.range(0, 50000).select("id", (F.col("id") % 3 == 0).cast("int").alias("churn"))
    capped = sampling.capped_sample(df, 30000, 42)
    split = sampling.train_test_split(capped, (0.8, 0.2), 42)
    n = split.count()
    test_share = split.filter("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 0.01


def test_binomial_draws_invert_the_distribution(spark):
    for n, p in ((1, 0.3), (7, 0.25), (60, 0.8), (400, 0.1)):
        chances = [math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(n + 1)]
        draws = spark.range(0, 20000).select(((F.col("id") + 0.5) / 20000).alias("u"))
        counts = {r.k: r["count"] / 20000 for r in draws.select(sampling.binomial(F.lit(n).cast("bigint"), p, F.col("u")).alias("k")).groupBy("k").count().collect()}
        assert all(abs(counts.get(k, 0) - chance) < 2e-4 for k, chance in enumerate(chances)), (n, p)


def test_copies_of_a_row_are_kept_independently(spark):
    """A third of all rows are one row; it keeps its share instead of staying or going as a whole."""
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 6)).alias("k"), F.lit(None).cast("string").alias("row"), F.lit(float("nan")).alias("a"))
    for cap in (3000, 50000):
        kept = sampling.capped_sample(df, cap, 42)
        assert kept.columns == df.columns and abs(kept.count() - cap) <= 4 * math.sqrt(cap)
        copies = kept.filter("k = -1").count()
        assert abs(copies - cap / 3) <= 4 * math.sqrt(cap / 3)
        assert kept.groupBy("k").count().exceptAll(sampling.capped_sample(df.repartition(3), cap, 42).groupBy("k").count()).isEmpty()
    pairs = sampling.capped_sample(df.filter("k >= 0"), 20000, 42).groupBy("k").count().groupBy("count").count().collect()
    assert {r[0] for r in pairs} == {1, 2, 3, 4}  # of four copies each
