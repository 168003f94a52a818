"""Feature preparation: median imputation, category indexes, one-hot blocks.

The fitted preprocessor is an MLlib ``PipelineModel`` so it saves, loads and
scores like any Spark model:

1. ``SQLTransformer`` replacing NULL and NaN in the seven numerics with their
   fitted lower medians (types kept);
2. one multi-column ``StringIndexer`` (falling frequency, ties by text, NULL
   and unseen values get index k);
3. ``OneHotEncoder`` dropping the last slot, so the unknown index encodes as
   all zeros and a feature with k known values has a block of width k;
4. ``VectorAssembler`` in the order numerics, then the three blocks.

Exact medians come from counts per distinct value and a distributed running
count over them, so no task holds every value of a feature.  ``approx_median_table`` uses bounded quantile
summaries with the 0.001 relative rank error of MLlib's ``Imputer``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CATEGORICAL_FEATURES, INTEGER_FEATURES, NUMERIC_FEATURES

#: The distinct values of so many rows fit into a task.
FEW_ROWS = 100_000


def usable(col: str) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def missing(col: str) -> Column:
    c = F.col(col).cast("double")
    return c.isNull() | F.isnan(c)


def lower_medians(df: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """(feature, median): the lower median of each feature's usable values, exactly.

    Values are counted per (feature, value) with map-side partial counts;
    the running count over the sorted distinct values comes from a
    range-partitioned prefix sum if there are many, so no task holds all of them.
    The median is the first value whose running count reaches (n + 1) // 2.
    """
    from .ordering import with_running_count

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), usable(c).alias("v")) for c in cols
    ])).alias("p")).select("p.*").filter(F.col("v").isNotNull())
    counts = long.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_key", F.struct("feature", "v"))
    running = with_running_count(counts, "_key", "n")
    per_feature = running.groupBy("feature").agg(
        F.min("_before").alias("_first"), F.sum("n").alias("_total"))
    placed = running.join(F.broadcast(per_feature), "feature")
    rank = (F.col("_total") + 1) / 2
    k = F.floor(rank)
    before = F.col("_before") - F.col("_first")
    return placed.filter((before < k) & (before + F.col("n") >= k)).select("feature", F.col("v").alias("median"))


def median_table(df: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Exact lower median, values used and values to fill, per numeric feature.

    A feature without a usable value has no median; ``fit_medians`` refuses
    such a fit.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(usable(c)).alias(f"{c}__used"), F.count_if(missing(c)).alias(f"{c}__filled")]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__used").alias("n_used"),
                 F.col(f"{c}__filled").alias("n_filled"))
        for c in cols
    ]
    counts = one.select(F.inline(F.array(*rows)))
    return counts.join(lower_medians(df, cols), "feature", "left").select("feature", "median", "n_used", "n_filled")


def approx_median_table(df: DataFrame, cols: list[str] = NUMERIC_FEATURES,
                        relative_error: float = 0.001) -> DataFrame:
    """Approximate medians (relative rank error 0.001, as MLlib's Imputer), exact counts.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges the summaries, so one pass over any history size suffices.
    """
    accuracy = int(round(1.0 / relative_error))
    aggs = []
    for c in cols:
        aggs += [
            F.percentile_approx(usable(c), 0.5, accuracy).alias(f"{c}__median"),
            F.count(usable(c)).alias(f"{c}__used"),
            F.count_if(missing(c)).alias(f"{c}__filled"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__median").cast("double").alias("median"),
                 F.col(f"{c}__used").alias("n_used"), F.col(f"{c}__filled").alias("n_filled"))
        for c in cols
    ]
    return one.select(F.inline(F.array(*rows)))


def fit_medians(df: DataFrame, cols: list[str] = NUMERIC_FEATURES, rows: int | None = None) -> dict[str, float]:
    """Exact lower medians as a small dict (one value per feature).

    Of a table known to have few ``rows`` a single aggregate finds them, in a fraction
    of the time.  It holds the distinct values of every feature at once.
    """
    if rows is not None and rows <= FEW_ROWS:
        found = df.select(*[usable(c).alias(c) for c in cols]).agg(*[
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(c) for c in cols]).first().asDict()
    else:
        found = {r["feature"]: r["median"] for r in lower_medians(df, cols).collect()}
    medians = dict.fromkeys(cols) | found
    empty = [c for c, v in medians.items() if v is None]
    if empty:
        raise ValueError(f"no usable value to fit a median for: {', '.join(empty)}")
    return medians


# Categories are indexed with this prefix so that an empty text is a usable
# label; a common prefix keeps the text order, and NULL stays NULL.
KEY_PREFIX = "="


def impute_sql(medians: dict[str, float]) -> str:
    """A SQLTransformer statement filling NULL/NaN with the medians, types kept.

    It also adds the prefixed category keys that the indexer reads.
    """
    replaced = []
    for c, m in medians.items():
        if c in INTEGER_FEATURES:
            replaced.append(f"coalesce(`{c}`, CAST({repr(float(m))} AS INT)) AS `{c}`")
        else:
            replaced.append(f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN {repr(float(m))} ELSE `{c}` END AS `{c}`")
    keys = [f"concat('{KEY_PREFIX}', `{c}`) AS `{c}_key`" for c in CATEGORICAL_FEATURES]
    return (f"SELECT * EXCEPT ({', '.join('`' + c + '`' for c in medians)}), {', '.join(replaced)}, "
            f"{', '.join(keys)} FROM __THIS__")


# A stream fills every small batch with the same medians, so these columns are made once.
@cache
def _filled(c: str, median: float) -> Column:
    if c in INTEGER_FEATURES:
        return F.coalesce(F.col(c), F.lit(int(median))).cast("int").alias(c)
    return F.when(missing(c), F.lit(median)).otherwise(F.col(c)).alias(c)


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace NULL and NaN numerics with the medians, in place."""
    return df.select(*[_filled(c, float(medians[c])) if c in medians else c for c in df.columns])


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, value) pairs, one per row and categorical feature."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")


def category_index(df: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Known values per categorical feature, indexed by falling count, ties by text.

    Plus one row per feature with value NULL and index k for NULL and unseen
    values (n counts the NULL rows).  The counting is a grouped aggregate with
    map-side partial counts; the ranking window then runs per feature over
    its distinct values only.
    """
    counts = _long(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    known = counts.filter(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    indexed = known.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    k = known.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("k"))
    feats = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    nulls = counts.filter(F.col("value").isNull()).select("feature", F.col("n").alias("n_null"))
    unknown = feats.join(k, "feature", "left").join(nulls, "feature", "left").select(
        "feature", F.lit(None).cast("string").alias("value"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n"), F.coalesce("k", F.lit(0)).alias("idx"))
    return indexed.select("feature", "value", "n", "idx").unionByName(unknown)


def one_hot_blocks(index: DataFrame) -> DataFrame:
    """The one-hot block of every indexed value; NULL (unknown) is all zeros."""
    k = F.max(F.when(F.col("value").isNull(), F.col("idx"))).over(Window.partitionBy("feature"))
    with_k = index.withColumn("_k", k)
    vec = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                      lambda i: F.when(F.col("value").isNotNull() & (i == F.col("idx")), F.lit(1.0)).otherwise(F.lit(0.0)))
    vec = F.when(F.col("_k") > 0, vec).otherwise(F.array().cast("array<double>"))
    return with_k.select("feature", "value", vec.alias("vec"))


@dataclass
class Preprocessor:
    """A fitted preprocessing model with its medians and category labels."""

    model: PipelineModel
    medians: dict
    labels: dict  # feature -> list of known values in index order

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def slots(self) -> list[tuple]:
        """(slot, feature, value, fill) for every position of the feature vector."""
        out = []
        for c in NUMERIC_FEATURES:
            out.append((len(out), c, None, float(self.medians[c])))
        for c in CATEGORICAL_FEATURES:
            for v in self.labels[c]:
                out.append((len(out), c, v, None))
        return out


def preprocessing_stages(medians: dict, features_col: str = "features") -> list:
    idx_cols = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    enc_cols = [f"{c}_encoded" for c in CATEGORICAL_FEATURES]
    return [
        SQLTransformer(statement=impute_sql(medians)),
        StringIndexer(inputCols=[f"{c}_key" for c in CATEGORICAL_FEATURES], outputCols=idx_cols, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        # The indexer already maps NULL and unseen values to index k, its extra
        # label; dropping the last slot turns that index into all zeros.
        OneHotEncoder(inputCols=idx_cols, outputCols=enc_cols, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + enc_cols, outputCol=features_col, handleInvalid="keep"),
    ]


def drop_derived(df: DataFrame) -> DataFrame:
    """Drop index, encoding and vector columns left by an earlier preprocessing run."""
    derived = [f"{c}_{suffix}" for suffix in ("key", "index", "encoded") for c in CATEGORICAL_FEATURES]
    derived += ["features", "rawPrediction", "probability", "prediction"]
    return df.drop(*[c for c in derived if c in df.columns])


def fit_preprocessor(train: DataFrame, rows: int | None = None) -> Preprocessor:
    """Fit imputation and encoding on training rows only; ``rows`` is their number, if known."""
    train = drop_derived(train)
    medians = fit_medians(train, rows=rows)
    model = Pipeline(stages=preprocessing_stages(medians)).fit(train)
    indexer = model.stages[1]
    labels = dict(zip(CATEGORICAL_FEATURES, [[v[len(KEY_PREFIX):] for v in x] for x in indexer.labelsArray]))
    return Preprocessor(model, medians, labels)


def assemble_features(df: DataFrame, pre: Preprocessor, keep: list[str]) -> DataFrame:
    """The feature vector of every row as an array of doubles, with ``keep`` columns."""
    from pyspark.ml.functions import vector_to_array

    return pre.transform(drop_derived(df)).select(*keep, vector_to_array("features").alias("features"))
