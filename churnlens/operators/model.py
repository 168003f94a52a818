"""The churn model: a small random forest over the preprocessed features.

Training caps its input by uniform sampling, splits by a content hash (so
the split does not depend on partitioning), fits preprocessing on the
training rows only, then fits the forest.  The whole fitted chain is one
``PipelineModel`` that is saved as a version and scores any record frame.
Holdout quality is the exact area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from . import sampling
from .features import Preprocessor, drop_derived, fit_preprocessor
from .ordering import with_running_count
from .partitioning import spread

# Forest settings of the service: small and fast to retrain.
FOREST_PARAMS = dict(numTrees=8, maxDepth=4, maxBins=32, minInstancesPerNode=5, seed=42)
TRAINING_CAP = 30_000
SPLIT_WEIGHTS = (0.8, 0.2)
SEED = 42
#: The column that holds each field once it is encoded.
ENCODED = {c: c for c in NUMERIC_FEATURES} | {c: f"{c}_encoded" for c in CATEGORICAL_FEATURES}


@dataclass
class TrainedModel:
    model: PipelineModel | None
    preprocessor: Preprocessor | None
    n_labelled: int
    n_train: int
    n_test: int
    auc: float | None


def aucs(scored: DataFrame, score_col: str, label_col: str = "churn", by: Column | None = None) -> dict[object, float]:
    """Exact area under the ROC curve per value of ``by``; groups without both classes are left out.

    Equal scores are counted first, so the rows are scored only once, and only the
    counts are put in order across the cluster.  The area is the share of pairs of a
    churner and a non-churner in which the churner has the higher score, ties counting
    half.  Pairs are counted in whole numbers, so equal scores give equal areas.
    """
    score, label = F.col(score_col).cast("double"), F.col(label_col).cast("double")
    counts = scored.where(score.isNotNull() & label.isin(0.0, 1.0)).groupBy(
        (F.lit(0) if by is None else by).alias("group"), score.alias("score")).agg(
        F.count_if(label == 1.0).alias("p"), F.count_if(label == 0.0).alias("n"))
    placed = with_running_count(counts.select(F.struct("group", "score").alias("key"), "p", "n"), "key", "n", "below")
    totals = placed.groupBy("key.group").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.min("below").alias("start"),
        F.sum(F.col("p").cast("decimal(19,0)") * (2 * F.col("below") + F.col("n")).cast("decimal(19,0)")).alias("won"))
    return {r.group: (int(r.won) - 2 * r.start * r.p) / (2 * r.p * r.n) for r in totals.collect() if r.p and r.n}


def auc_of(scored: DataFrame, score_col: str, label_col: str = "churn") -> float | None:
    """Exact area under the ROC curve; tied scores share their average rank.  None without both classes."""
    return next(iter(aucs(scored, score_col, label_col).values()), None)


def auc_table(df: DataFrame, score_col: str = "support_calls", label_col: str = "churn") -> DataFrame:
    """One row: n_pos, n_neg and the exact AUC of a score column against the label."""
    spark = df.sparkSession
    data = df.filter(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
    counts = data.agg(F.count_if(F.col(label_col) == 1).alias("n_pos"),
                      F.count_if(F.col(label_col) == 0).alias("n_neg")).first()
    auc = auc_of(data, score_col, label_col) if counts["n_pos"] and counts["n_neg"] else None
    return spark.createDataFrame([(counts["n_pos"], counts["n_neg"], auc)],
                                 "n_pos bigint, n_neg bigint, auc double")


def churn_probability(col: str = "probability"):
    """P(churn) from the forest's probability vector; 0 when only one class was seen."""
    return F.coalesce(F.try_element_at(vector_to_array(F.col(col)), F.lit(2)), F.lit(0.0))


def fit_model(train: DataFrame, label_col: str = "churn", params: dict | None = None, rows: int | None = None):
    """Fit preprocessing and the forest on training rows (``rows`` of them, if known); returns (PipelineModel, Preprocessor)."""
    params = dict(FOREST_PARAMS if params is None else params)
    train = drop_derived(train).withColumn("label", F.col(label_col).cast("double"))
    pre = fit_preprocessor(train, rows)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", **params)
    features = pre.transform(train)
    forest_model = forest.fit(features)
    model = PipelineModel(stages=list(pre.model.stages) + [forest_model])
    return model, pre


def cross_validate(rows: DataFrame, fold: str, settings: list[dict], label_col: str = "churn") -> list[float | None]:
    """The mean AUC of each setting when every fold is tested with a forest trained on the others.

    Preprocessing is fitted once per fold, on its training rows, and serves all settings.
    """
    aucs: list[list[float]] = [[] for _ in settings]
    rows = drop_derived(rows).withColumn("label", F.col(label_col).cast("double"))
    for tested in sorted(r[0] for r in rows.select(fold).distinct().collect()):
        train = rows.filter(F.col(fold) != tested)
        if train.isEmpty():
            continue
        pre = fit_preprocessor(train)
        ready = spread(pre.transform(rows).select(fold, label_col, "label", "features")).persist()
        try:
            for found, params in zip(aucs, settings, strict=True):
                forest = RandomForestClassifier(featuresCol="features", labelCol="label", **params)
                fitted = forest.fit(ready.filter(F.col(fold) != tested))
                scored = fitted.transform(ready.filter(F.col(fold) == tested))
                found.append(auc_of(scored.withColumn("churn_probability", churn_probability()), "churn_probability", label_col))
        finally:
            ready.unpersist()
    return [sum(known) / len(known) if (known := [a for a in found if a is not None]) else None for found in aucs]


def encode(df: DataFrame, model: PipelineModel) -> DataFrame:
    """The first half of ``score``: fill and encode each field by itself, into the columns ``ENCODED``."""
    return PipelineModel(stages=model.stages[:-2]).transform(drop_derived(df))


def score_encoded(df: DataFrame, model: PipelineModel) -> DataFrame:
    """The second half: add the ``churn_probability`` of encoded fields."""
    return PipelineModel(stages=model.stages[-2:]).transform(df).withColumn("churn_probability", churn_probability())


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the fitted chain; adds ``probability`` (of churn) and ``prediction`` (0/1)."""
    scored = model.transform(drop_derived(df))
    return scored.withColumn("churn_probability", churn_probability()).withColumn(
        "model_prediction", F.col("prediction").cast("int"))


def train_forest(labelled: DataFrame, cap: int = TRAINING_CAP, seed: int = SEED,
                 weights=SPLIT_WEIGHTS, params: dict | None = None) -> TrainedModel:
    """Cap, split, fit and evaluate.  No labelled rows means no model."""
    labelled = labelled.filter(F.col("churn").isNotNull())
    n_labelled = labelled.count()
    if n_labelled == 0:
        return TrainedModel(None, None, 0, 0, 0, None)
    capped = sampling.capped_sample(labelled, cap, seed, n=n_labelled)
    split = spread(sampling.train_test_split(capped, weights, seed)).persist()
    try:
        train = split.filter(F.col("split") == "train").drop("split")
        test = split.filter(F.col("split") == "test").drop("split")
        counts = split.groupBy("split").count().collect()
        sizes = {r["split"]: r["count"] for r in counts}
        model, pre = fit_model(train, params=params, rows=sizes.get("train", 0))
        auc = auc_of(score(test, model), "churn_probability") if sizes.get("test") else None
    finally:
        split.unpersist()
    return TrainedModel(model, pre, n_labelled, sizes.get("train", 0), sizes.get("test", 0), auc)
