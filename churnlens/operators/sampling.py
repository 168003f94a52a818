"""Reproducible sampling, splitting and per-batch caps.

Random draws come from a 64-bit hash of the seed and the row's content
(``xxhash64``), mapped to [0, 1).  A row's draw therefore does not depend on
how the data is partitioned or ordered, and a rerun with the same seed keeps the
same rows.  In a split, exact repeats of a row share a draw and so a side.  In a
sample each copy counts for itself: equal rows are counted, and one draw tells how
many of them stay.  Sizes are checked with one aggregate, never by collecting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = float(1 << 53)
#: Expected successes up to which a binomial draw is worked out at once.
TRIALS = 50


def uniform(seed: int, cols: list, purpose: str = "") -> Column:
    """A deterministic draw in [0, 1) from the seed, a purpose and the given columns.

    Each sampling step passes its own ``purpose``, so a split taken after a
    capped sample draws independently of the draw that kept the row.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def bernoulli(df: DataFrame, fraction, seed: int, cols: list | None = None, purpose: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction`` (a number or Column)."""
    cols = df.columns if cols is None else cols
    f = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return df.filter(uniform(seed, cols, purpose) < f)


def binomial(n: Column, p: float, draw: Column) -> Column:
    """How many of ``n`` independent trials with chance ``p`` succeed, as the quantile of the uniform ``draw``.

    For up to ``TRIALS`` / ``p`` trials: their chances are added up one by one until
    they reach the draw.
    """
    if p > 0.5:
        return n - binomial(n, 1 - p, draw)
    odds = F.lit(p / (1 - p))

    def step(acc: Column, k: Column) -> Column:
        chance = acc.chance * (n - k) / (k + 1) * odds
        return F.struct(chance.alias("chance"), (acc.below + chance).alias("below"),
                        (acc.successes + (acc.below <= draw).cast("bigint")).alias("successes"))

    none = F.pow(F.lit(1 - p), n)
    start = F.struct(none.alias("chance"), none.alias("below"), F.lit(0).cast("bigint").alias("successes"))
    # Far beyond the mean of TRIALS successes there is nothing left to add.
    most = F.least(n, F.lit(4 * TRIALS).cast("bigint"))
    several = F.aggregate(F.sequence(F.lit(0).cast("bigint"), most - 1), start, step, lambda acc: acc.successes)
    return F.when(n == 1, (draw >= 1 - p).cast("bigint")).when(n > 1, several).otherwise(F.lit(0).cast("bigint"))


def sample_copies(df: DataFrame, fraction: float, seed: int, purpose: str = "cap") -> DataFrame:
    """Keep each row with probability ``fraction``, copies of a row independently of each other.

    Only hashes of the rows are shuffled and counted.  A row with very many
    copies has them counted in parts, and no task ever holds them.  ``df`` is read
    twice and has to give the same rows each time.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    whole = df.select(F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(seed), *columns).alias("b"))
    copies = whole.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    part = max(int(TRIALS / min(fraction, 1 - fraction)), 1) if 0 < fraction < 1 else 1 << 62
    parts = copies.select("a", "b", F.posexplode(F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / part)), lambda i: F.least(F.col("n") - i * part, F.lit(part)))).alias("i", "n"))
    stay = binomial(F.col("n"), fraction, uniform(seed, ["a", "b", "i"], purpose)) if fraction < 1 else F.col("n")
    kept = parts.select("a", "b", stay.alias("stay")).where("stay > 0").groupBy("a", "b").agg(F.sum("stay").alias("stay"))
    chosen = whole.join(kept, ["a", "b"]).groupBy("a", "b", "row").agg(F.first("stay").alias("stay"))
    return chosen.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("stay")))).select("row.*")


def capped_sample(df: DataFrame, cap: int = 30_000, seed: int = 42, n: int | None = None, ids: list | None = None) -> DataFrame:
    """Every row when there are at most ``cap``; else each row independently with probability cap / n.

    ``ids`` names columns that tell all rows apart, if there are any; equal rows
    then need not be counted.
    """
    n = df.count() if n is None else n
    if n <= cap:
        return df
    return sample_copies(df, cap / n, seed) if ids is None else bernoulli(df, cap / n, seed, ids, purpose="cap")


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Label each row 'train' or 'test' by its draw; repeats share a split."""
    train_share = weights[0] / float(sum(weights))
    u = uniform(seed, df.columns, "split")
    return df.withColumn("split", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def shed_load(df: DataFrame, batch_col: str, threshold: int = 10_000, target: int = 3_000,
              seed: int = 42, id_cols: list | None = None) -> DataFrame:
    """Sample batches above ``threshold`` rows down to about ``target``; others stay whole.

    Batch sizes come from a grouped count joined back on the batch key (one
    small row per batch); the draw is seeded by the batch and the row.
    """
    sizes = df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_size"))
    joined = df.join(sizes, batch_col)
    cols = [batch_col] + (id_cols if id_cols is not None else [c for c in df.columns if c != batch_col])
    keep = (F.col("_size") <= threshold) | (uniform(seed, cols, "shed") < F.lit(float(target)) / F.col("_size"))
    return joined.filter(keep).drop("_size")


def cap_per_batch(df: DataFrame, batch_col: str, order_col: str, n: int = 2_000) -> DataFrame:
    """The first ``n`` rows of each batch in ``order_col`` order (batches are bounded)."""
    w = Window.partitionBy(batch_col).orderBy(order_col)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")
