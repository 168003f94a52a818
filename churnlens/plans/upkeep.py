"""Upkeep jobs: keep the prediction table, the training history and the model up to date.

Each job takes ``(spark, root)`` and reads the tables under ``root``.  A maintained
table is replaced as a whole, in one step, when its new version is complete; a run
that stops earlier changes nothing.  ``state`` says where new versions go.  With
``state=root`` all later jobs on ``root`` read them; by default, as ``root`` may be
read-only, they go to a folder of the run's own.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators import model as M
from ..operators.features import fit_medians
from ..schema import HISTORY_SCHEMA, PREDICTION_COLUMNS, RECORD_COLUMNS
from ..sources.models import ModelStore
from ..sources.tables import decision_rules, label_history, maintained_table
from ..workspace import new_run_dir
from .ingest import latest_record_per_customer
from .scoring import decide, decoded_messages

log = logging.getLogger(__name__)

REFRESHED_AT = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)
HELD_OUT_OF = 5
FOLDS = 3
FOREST_SIZES = [(8, 4), (8, 8), (32, 4), (32, 8)]


def real_labels(history: DataFrame) -> DataFrame:
    """The history's real labels, each row once.

    Start-up rows (batch 0) carry invented labels and go, as do unlabelled rows.
    """
    return _with_label(history).filter(F.col("batch_id") != 0).dropDuplicates()


def _with_label(records: DataFrame) -> DataFrame:
    return records.filter(F.col("churn").isin(0, 1))


def _fold(folds: int) -> F.Column:
    """A record's fold by its content, so equal records share one."""
    return F.pmod(F.xxhash64(*RECORD_COLUMNS, F.lit(M.SEED)), F.lit(folds))


def history_cleanup(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replace the training history by its real labels only, each row once, and return it."""
    history = maintained_table(spark, root, "label_history", state or new_run_dir(spark, "history_cleanup"))
    history.replace(real_labels(history.read()), partition_by="batch_id")
    return history.read().select(*HISTORY_SCHEMA.names)


def refresh_predictions(spark: SparkSession, root: str, at: dt.datetime = REFRESHED_AT, state: str | None = None) -> DataFrame:
    """Replace the prediction table after rescoring customers with newer records and adding new ones.

    Returns the whole table; ``change`` tells what happened to a row: 'updated',
    'added' or 'kept'.
    """
    run = new_run_dir(spark, "refresh_predictions")
    table = maintained_table(spark, root, "stored_predictions", state or run)
    history = maintained_table(spark, root, "label_history", state or run).read()
    stored = table.read()
    scored_at = stored.select("customer_id", F.col("prediction_time").alias("scored_at"))
    due = latest_record_per_customer(spark, root).join(scored_at, "customer_id", "left").filter(
        F.col("scored_at").isNull() | (F.col("file_modified_at") > F.col("scored_at")))
    due = due.withColumn("change", F.when(F.col("scored_at").isNull(), "added").otherwise("updated"))
    model = M.train_forest(_with_label(history)).model
    fresh = decide(due, fit_medians(history), at, model, R.load_rules(decision_rules(spark, root)))
    # Stored once, as the table is made of these rows and of those they do not replace.
    fresh.select(*PREDICTION_COLUMNS, "change").write.parquet(f"{run}/fresh")
    fresh = spark.read.parquet(f"{run}/fresh")
    kept = stored.join(fresh.select("customer_id"), "customer_id", "left_anti").withColumn("change", F.lit("kept"))
    table.replace(kept.select(*PREDICTION_COLUMNS, "change").unionByName(fresh))
    return spark.read.parquet(table.current())


def retrain_and_promote(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Compare a model retrained with the topic's new labels to the current one; serve the better.

    Both are judged on the same new labels, which neither has seen.  The current
    model serves until a better candidate has been saved, and goes on serving if
    the candidate cannot be trained.  ``score_records`` with the same store
    ``models`` scores with the one that serves.
    """
    run = new_run_dir(spark, "retrain_and_promote")
    history = _with_label(label_history(spark, root)).select(*RECORD_COLUMNS)
    _with_label(decoded_messages(spark, root)).select(
        *RECORD_COLUMNS, (_fold(HELD_OUT_OF) == 0).alias("held_out")).write.parquet(f"{run}/labels")
    labels = spark.read.parquet(f"{run}/labels")
    test = labels.filter("held_out").drop("held_out")
    n_test = test.count()
    store = ModelStore(spark, models or f"{run}/models")

    def trained(rows: DataFrame, n: int) -> tuple:
        model = M.fit_model(rows)[0] if n else None
        return model, M.auc_of(M.score(test, model), "churn_probability") if model else None

    n_current = history.count()
    current, auc_current = trained(history, n_current)
    if current:
        store.publish(current, -1, n_current, auc_current, n_test)
    more = history.unionByName(labels.filter("NOT held_out").drop("held_out"))
    n_candidate = more.count()
    try:
        candidate, auc_candidate = trained(more, n_candidate)
    except Exception:
        log.exception("the candidate could not be trained; the current model goes on serving")
        candidate = auc_candidate = None
    better = auc_candidate is not None and (auc_current is None or auc_candidate > auc_current)
    if better:
        store.publish(candidate, 0, n_candidate, auc_candidate, n_test)
    return spark.createDataFrame(
        [("current", n_current, n_test, auc_current, not better), ("candidate", n_candidate, n_test, auc_candidate, better)],
        "model string, n_train bigint, n_test bigint, auc double, serving boolean")


def tune_forest(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Cross-validated quality of four forest sizes; the best is trained on all rows and saved in the store ``models``."""
    rows = _with_label(label_history(spark, root)).withColumn("fold", _fold(FOLDS))
    sizes = [M.FOREST_PARAMS | {"numTrees": trees, "maxDepth": depth} for trees, depth in FOREST_SIZES]
    aucs = M.cross_validate(rows, "fold", sizes)
    n = rows.count()
    # Sizes go from small to large, and the first of equals wins.
    best = max(range(len(sizes)), key=lambda i: -1.0 if aucs[i] is None else aucs[i])
    if n:
        store = ModelStore(spark, models or os.path.join(new_run_dir(spark, "tune_forest"), "models"))
        store.publish(M.fit_model(rows.drop("fold"), params=sizes[best])[0], -1, n, aucs[best])
    return spark.createDataFrame(
        [(trees, depth, n, aucs[i], i == best) for i, (trees, depth) in enumerate(FOREST_SIZES)],
        "num_trees int, max_depth int, n_tested bigint, auc double, best boolean")
