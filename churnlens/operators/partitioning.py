"""Spreading narrow inputs before per-row-heavy work.

A table stored as a few large files arrives in a few input splits (one per
row group), so every narrow step after the scan - JSON parsing, model
scoring, key expansion - would run in that many tasks.  ``spread`` adds a
round-robin shuffle only when the input has fewer partitions than the
cluster has cores; a well-split input at scale passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least the default parallelism (no-op when already wide).

    Call it on a scan, or on a persisted frame: asking for the partition
    count of a frame with pending shuffles would run those shuffles.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
