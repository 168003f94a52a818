"""Training jobs over the labelled history: features, the forest and its quality.

Each job takes ``(spark, root)`` and reads ``label_history`` under ``root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, model as M, sampling
from ..operators.cohorts import labelled
from ..operators.running_medians import RunningMedians
from ..sources.models import ModelStore
from ..sources.tables import label_history
from ..workspace import new_run_dir


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows that carry a label, repeats kept."""
    return labelled(label_history(spark, root))


def default_label(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Label 0 for every row when no row carries a label; otherwise rows unchanged.

    The check is one aggregate; the frame is never saved back as history.
    """
    df = label_history(spark, root)
    if batch_id is not None:
        df = df.filter(F.col("batch_id") == batch_id)
    return with_default_label(df)


def with_default_label(df: DataFrame) -> DataFrame:
    has_label = df.filter(F.col("churn").isNotNull()).limit(1).count() > 0
    if has_label:
        return df
    return df.withColumn("churn", F.lit(0).cast("int")).select(*df.columns)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median, values used and values filled per numeric feature.

    Fails when a feature has no usable value.
    """
    table = features.median_table(label_history(spark, root))
    missing = table.filter(F.col("median").isNull()).select("feature").collect()
    if missing:
        raise ValueError("no usable value to fit a median for: " + ", ".join(r[0] for r in missing))
    return table


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians (relative rank error 0.001) with exact counts."""
    return features.approx_median_table(label_history(spark, root))


def running_medians(spark: SparkSession, root: str) -> DataFrame:
    """The approximate medians after every batch of the history, from one small sketch per batch and feature."""
    medians = RunningMedians(spark, os.path.join(new_run_dir(spark, "running_medians"), "sketches"))
    medians.add(label_history(spark, root))
    return medians.history()


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Index of each categorical value by falling frequency, plus the unknown index."""
    return features.category_index(label_history(spark, root))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The one-hot block of each categorical value; unknown is all zeros."""
    return features.one_hot_blocks(features.category_index(label_history(spark, root)))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature vector for every history row, fitted on the whole history."""
    history = label_history(spark, root)
    pre = features.fit_preprocessor(history)
    return features.assemble_features(history, pre, ["customer_id", "batch_id", "churn"])


def fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    """Fit preprocessing on labelled rows, save it as a model version, list its vector slots."""
    train = labelled(label_history(spark, root))
    pre = features.fit_preprocessor(train)
    ModelStore(spark, os.path.join(new_run_dir(spark, "fit_preprocessor"), "models")).publish(pre.model)
    return spark.createDataFrame(pre.slots(), "slot int, feature string, value string, fill double")


def warm_start(spark: SparkSession, root: str, models: str) -> M.TrainedModel:
    """Train on the saved history and publish the model to the store ``models`` for scoring."""
    trained = M.train_forest(labelled(label_history(spark, root)))
    if trained.model is not None:
        ModelStore(spark, models).publish(trained.model, -1, trained.n_train, trained.auc, trained.n_test)
    return trained


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Train the forest on capped, split labelled history; report holdout quality."""
    t = M.train_forest(labelled(label_history(spark, root)))
    rows = [] if t.model is None else [(t.n_train, t.n_test, t.auc, M.FOREST_PARAMS["numTrees"],
                                        M.FOREST_PARAMS["maxDepth"])]
    return spark.createDataFrame(rows, "n_train bigint, n_test bigint, auc double, num_trees int, max_depth int")


def warm_start_training(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Start-up training from the saved history; ``score_records`` with the same ``models`` serves the result."""
    t = warm_start(spark, root, models or os.path.join(new_run_dir(spark, "warm_start_training"), "models"))
    rows = [] if t.model is None else [(t.n_labelled, t.n_train, t.n_test, t.auc)]
    return spark.createDataFrame(rows, "n_labelled bigint, n_train bigint, n_test bigint, auc double")


def evaluate_auc(spark: SparkSession, root: str, score_col: str = "support_calls") -> DataFrame:
    """Exact ROC AUC of a numeric history column against the label."""
    return M.auc_table(label_history(spark, root), score_col)


def train_test_split(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Every labelled history row once, marked 'train' or 'test'."""
    return sampling.train_test_split(labelled(label_history(spark, root)), weights, seed)


def capped_sample(spark: SparkSession, root: str, cap: int = 30_000, seed: int = 42) -> DataFrame:
    """Labelled history capped at about ``cap`` rows by uniform sampling."""
    return sampling.capped_sample(labelled(label_history(spark, root)), cap, seed)
