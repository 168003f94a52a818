"""Medians that follow a growing history without reading its old batches again.

Each batch leaves one quantile sketch per numeric feature, a few kilobytes
whatever its size.  The medians after any batch come from merging sketches alone.

For the medians after every batch, the sketches of 1, 2, 4, ... neighbouring batch
ids are merged into blocks first.  The ids up to a batch then are one block per
binary digit set in their number, so ``n`` batches take about ``n log n`` merges
rather than ``n * n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import NUMERIC_FEATURES
from .features import usable

# Values a sketch keeps per level.  With 1,000 a median is off by less than 0.4 % of
# the ranks in 99 of 100 cases; up to 1,000 values it is exact.
DETAIL = 1000


class RunningMedians:
    """What each batch of a history contributes to its medians, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, features: list[str] = NUMERIC_FEATURES):
        self.spark, self.folder, self.features = spark, folder, features

    def add(self, rows: DataFrame) -> None:
        """Keep the sketches of one or more whole batches; a batch added again replaces itself."""
        kept = F.array(*[
            F.struct(F.lit(c).alias("feature"), F.count(usable(c)).alias("n_used"),
                     F.kll_sketch_agg_double(usable(c), F.lit(DETAIL)).alias("sketch"))
            for c in self.features])
        rows.groupBy("batch_id").agg(kept.alias("kept")).select("batch_id", F.inline("kept")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.folder)

    def contributions(self) -> DataFrame:
        return self.spark.read.schema("feature string, n_used bigint, sketch binary, batch_id bigint").parquet(self.folder)

    def medians(self) -> DataFrame:
        """The newest medians: feature, n_used and median over all batches."""
        return _medians(self.contributions(), ["feature"])

    def history(self) -> DataFrame:
        """batch_id, feature, n_used and median over all batches up to each one."""
        kept = self.contributions()
        first, last = kept.agg(F.min("batch_id"), F.max("batch_id")).first()
        if first is None:
            return _medians(kept, ["batch_id", "feature"])
        levels = F.sequence(F.lit(0), F.lit((last - first + 1).bit_length() - 1))
        place = F.col("batch_id") - F.lit(first)
        blocks = kept.select("feature", "n_used", "sketch", place.alias("place"), F.explode(levels).alias("level")).select(
            "feature", "n_used", "sketch", "level", _shifted("place", "level").alias("block"))
        # Only every other block of a level ends where a larger one does not.
        blocks = blocks.filter("block % 2 = 0").groupBy("feature", "level", "block").agg(
            F.sum("n_used").alias("n_used"), F.kll_merge_agg_double("sketch", F.lit(DETAIL)).alias("sketch"))
        parts = kept.select("batch_id", "feature", (place + 1).alias("length"), F.explode(levels).alias("level")).select(
            "batch_id", "feature", "level", _shifted("length", "level").alias("shifted")).filter("shifted % 2 = 1")
        parts = parts.withColumn("block", F.col("shifted") - 1)
        return _medians(parts.join(blocks, ["feature", "level", "block"]), ["batch_id", "feature"])


def _shifted(value: str, by: str) -> Column:
    return F.expr(f"shiftright({value}, {by})")


def _medians(sketches: DataFrame, per: list[str]) -> DataFrame:
    merged = sketches.groupBy(*per).agg(
        F.sum("n_used").alias("n_used"), F.kll_merge_agg_double("sketch", F.lit(DETAIL)).alias("sketch"))
    median = F.when(F.col("n_used") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return merged.select(*per, "n_used", median.alias("median"))
