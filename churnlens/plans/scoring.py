"""Scoring and storage jobs over landed records and the record topic.

A scored record is imputed with the lower medians of the labelled history's
usable values, decided by the business rules over the model's prediction
(or the stand-in ``coalesce(churn, 0)`` where no model is installed), and
stamped with one scoring time per batch.  Each job takes ``(spark, root)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.formatting import truncate_to_second, utc_date
from ..functions.params import as_of_col
from ..operators import features, model as M, sampling
from ..operators.cohorts import Cohort
from ..operators.ordering import with_batch_id
from ..operators.partitioning import spread
from ..operators.quality import first_by_offset
from ..schema import PREDICTION_COLUMNS, RECORD_COLUMNS
from ..sources import landed, messages
from ..sources.models import ModelStore
from ..sources.predictions import PredictionStore, csv_export as write_csv, csv_read_back
from ..sources.tables import customer_records, label_history, record_messages, stored_predictions
from ..workspace import new_run_dir
from .training import warm_start

BATCH_SIZE = 5000
DEFAULT_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def decide(records: DataFrame, medians: dict, at=None, model=None, rules=None) -> DataFrame:
    """Impute, predict, apply rules and stamp the batch time.

    Adds ``churn_prediction`` and ``prediction_time``; numerics are the
    imputed values; the model's own columns are dropped again.
    """
    imputed = features.impute(records, medians)
    if model is None:
        scored = imputed.withColumn("model_prediction", R.stand_in_prediction())
    else:
        scored = M.score(imputed, model).select(*imputed.columns, "model_prediction")
    at_col = truncate_to_second(as_of_col(at or DEFAULT_AT))
    return scored.withColumn("churn_prediction", R.final_prediction(F.col("model_prediction"), rules)).withColumn(
        "prediction_time", at_col).drop("model_prediction")


def history_medians(spark: SparkSession, root: str) -> dict:
    return features.fit_medians(label_history(spark, root))


def prediction_record(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Valid landed records shaped as stored prediction rows, scored without a model."""
    valid = landed.split_landed(customer_records(spark, root))[0]
    decided = decide(valid, history_medians(spark, root), at)
    return decided.select(*PREDICTION_COLUMNS, "source_file", "file_row")


def score_records(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Every valid landed record scored by the newest version in the model store ``models``.

    A store without a model, or none named, first gets one trained on the history.
    """
    models = models or os.path.join(new_run_dir(spark, "score_records"), "models")
    if ModelStore(spark, models).latest_version() is None:
        warm_start(spark, root, models)
    model = ModelStore(spark, models).current()
    valid = landed.split_landed(customer_records(spark, root))[0]
    if model is None:
        return valid.select("source_file", "file_row", "customer_id", F.lit(0.0).alias("probability"),
                            F.lit(0).alias("prediction"))
    scored = M.score(valid, model)
    return scored.select(
        "source_file", "file_row", "customer_id", F.col("churn_probability").alias("probability"),
        (F.col("churn_probability") > 0.5).cast("int").alias("prediction"))


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_messages(spread(record_messages(spark, root)))


def prediction_upsert(spark: SparkSession, root: str, at=None) -> DataFrame:
    """The prediction table after inserting every decoded customer not yet stored."""
    store = PredictionStore(spark, os.path.join(new_run_dir(spark, "prediction_upsert"), "predictions"))
    store.seed(stored_predictions(spark, root))
    decided = decide(decoded_messages(spark, root), history_medians(spark, root), at)
    store.upsert(decided, "msg_offset", tag="all")
    return store.read()


def batched_messages(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Every message with its micro-batch: consecutive ``batch_size`` offsets."""
    return with_batch_id(record_messages(spark, root), "msg_offset", batch_size)


def history_rows(decoded: DataFrame) -> DataFrame:
    """History rows of a decoded batch: labelled records only, never invented labels."""
    return decoded.filter(F.col("churn").isin(0, 1)).select(*RECORD_COLUMNS, "batch_id", "msg_offset")


def append_history(rows: DataFrame, path: str) -> None:
    """Write history rows partitioned by batch_id; a replayed batch replaces only itself."""
    (rows.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    from ..schema import HISTORY_SCHEMA
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType(HISTORY_SCHEMA.fields[:-1] + [StructField("msg_offset", LongType(), True),
                                                      StructField("batch_id", LongType(), True)])
    return spark.read.schema(schema).parquet(path)


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records of every batch saved to a history partitioned by batch."""
    decoded = messages.decode_messages(batched_messages(spark, root), keep=["msg_offset", "batch_id"])
    path = os.path.join(new_run_dir(spark, "history_append"), "history")
    append_history(history_rows(decoded), path)
    return read_history(spark, path).select(*RECORD_COLUMNS, "batch_id", "msg_offset")


def cap_rows(spark: SparkSession, root: str, n: int = 2000) -> DataFrame:
    """At most ``n`` decoded records per batch, those with the smallest offsets."""
    decoded = messages.decode_messages(batched_messages(spark, root), keep=["batch_id", "msg_offset"])
    return sampling.cap_per_batch(decoded, "batch_id", "msg_offset", n)


def shed_load(spark: SparkSession, root: str, threshold: int = 10_000, target: int = 3_000) -> DataFrame:
    """Per-day batches above ``threshold`` rows sampled down to about ``target``."""
    decoded = messages.decode_messages(spread(record_messages(spark, root)))
    with_day = decoded.withColumn("day", utc_date("msg_timestamp"))
    out = sampling.shed_load(with_day, "day", threshold, target, seed=42, id_cols=["msg_offset"])
    return out.select("msg_offset", "day", *RECORD_COLUMNS)


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table: per batch, messages read, rejected, decoded, labelled, unlabelled and newly stored.

    A decoded id is newly stored by the batch holding its smallest offset,
    unless the prediction table already has it.
    """
    status = messages.decode_with_status(batched_messages(spark, root), keep=["msg_offset", "batch_id"])
    counts = status.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(F.col("reason").isNull()).alias("n_decoded"),
        F.count_if(F.col("reason").isNull() & F.col("churn").isNotNull()).alias("n_labelled"),
        F.count_if(F.col("reason").isNull() & F.col("churn").isNull()).alias("n_unlabelled"),
    )
    decoded = status.filter(F.col("reason").isNull())
    first = decoded.groupBy("customer_id").agg(F.min_by("batch_id", "msg_offset").alias("batch_id"))
    stored_ids = stored_predictions(spark, root).select("customer_id")
    new = first.join(stored_ids, "customer_id", "left_anti").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_stored"))
    metrics = counts.join(new, "batch_id", "left").select(
        "batch_id", "n_read", "n_rejected", "n_decoded", "n_labelled", "n_unlabelled",
        F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"))
    path = os.path.join(new_run_dir(spark, "batch_metrics"), "metrics")
    metrics.write.parquet(path)
    return spark.read.parquet(path)


def retraining_set(spark: SparkSession, root: str, hist_cap: int = 20_000, new_cap: int = 3_000,
                   seed: int = 42) -> DataFrame:
    """A history sample and a sample of the newest batch's labels, union all."""
    decoded = messages.decode_messages(batched_messages(spark, root), keep=["msg_offset", "batch_id"])
    newest = decoded.agg(F.max("batch_id")).first()[0]
    new = decoded.filter((F.col("batch_id") == F.lit(newest)) & F.col("churn").isNotNull())
    history = label_history(spark, root).select(*RECORD_COLUMNS)
    new_s = sampling.capped_sample(new, new_cap, seed).select(*RECORD_COLUMNS)
    hist_s = sampling.capped_sample(history, hist_cap, seed)
    return hist_s.withColumn("origin", F.lit("history")).unionByName(new_s.withColumn("origin", F.lit("new")))


def csv_export(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """Export a (filtered) prediction table as CSV with a header; return it read back."""
    df = (cohort or Cohort()).apply(stored_predictions(spark, root))
    path = os.path.join(new_run_dir(spark, "csv_export"), "csv")
    write_csv(df, path)
    return csv_read_back(spark, path)


def first_per_customer(df: DataFrame) -> DataFrame:
    return first_by_offset(df, "customer_id", "msg_offset")
