"""Streams over the prediction store: the live feed and live counts.

The store only ever appends rows for new customers, so reading it as a file
stream emits each stored prediction exactly once; the checkpoint keeps a
restart from emitting it again.  Live counts are a streaming aggregate whose
state holds one counter per category, however many predictions arrive, and is
read directly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.predictions import prediction_messages


@dataclass
class PredictionFeed:
    """'new_prediction' messages for newly stored predictions, kept in a feed table."""

    spark: SparkSession
    out_dir: str

    @property
    def path(self) -> str:
        return os.path.join(self.out_dir, "feed")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        msgs = prediction_messages(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        msgs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id").parquet(self.path)

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("customer_id", "message")


def count_rows(predictions: DataFrame) -> DataFrame:
    """(dimension, value) pairs to count: the decision and the subscription type."""
    return predictions.select(F.explode(F.array(
        F.struct(F.lit("churn").alias("dimension"), F.col("churn_prediction").cast("string").alias("value")),
        F.struct(F.lit("subscription").alias("dimension"), F.col("subscription_type").alias("value")),
    )).alias("p")).select("p.*")


@dataclass
class LiveCounts:
    """Counts by decision and by subscription type, current after every batch.

    They are read from the stream's own state in ``checkpoint``, as of the last
    finished batch, so a reader gets whole counts also while the stream runs.
    """

    spark: SparkSession
    checkpoint: str

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        counts = count_rows(source).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
        return (counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())

    def counts(self) -> DataFrame:
        """Current counts; both decisions are always present."""
        state = self.spark.read.format("statestore").load(self.checkpoint)
        current = state.select("key.dimension", "key.value", F.col("value.count").alias("n"))
        none = self.spark.createDataFrame([("churn", "0", 0), ("churn", "1", 0)], "dimension string, value string, n bigint")
        return current.unionByName(none).groupBy("dimension", "value").agg(F.sum("n").alias("n"))
