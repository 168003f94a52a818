"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A document's fingerprint has one bit per position of a 64-bit hash: the
majority among its word shingles.  Documents whose fingerprints differ in at
most ``radius`` bits are linked.

The search misses no link.  Each bit position i gets a non-zero vector m(i) of
radius + 1 bits, and each non-zero vector v of as many bits gives a mask that
keeps position i where <m(i), v> is odd.  For any ``radius`` positions some v
is orthogonal to all their vectors, so that mask keeps none of them: two
fingerprints that differ only there agree under it and share its bucket.
Radius 4 takes 31 masks of about 32 bits each.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import checkpoint_root
from .buckets import cells, compare_cells, forest
from .components import connected_components

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z.  A text of fewer words counts as one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, n = [b" ".join(tokens)], 1
    else:
        shingles, n = map(b" ".join, zip(*(tokens[i:] for i in range(words)))), len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64, count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint_column(text: str, words: int = SHINGLE_WORDS):
    """The fingerprints of a text column, as signed 64-bit integers."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return simhash(F.col(text))


def masks(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one leaves out any given ``radius`` bit positions."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, group): group is the same for fingerprints that chains of links join.

    ``prints`` has a column ``fingerprint``; equal ones count once.
    """
    checkpoint_root(prints.sparkSession)
    distinct = prints.select("fingerprint").distinct()
    signed = [m - 2 ** BITS if m >= 2 ** (BITS - 1) else m for m in masks(radius)]
    buckets = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    entries = distinct.select(F.explode(buckets).alias("bucket"), "fingerprint")

    def compare(cell: pa.Table, other: np.ndarray) -> pa.RecordBatch | None:
        values = cell["fingerprint"].to_numpy().view(np.uint64)
        crossing = other.any()

        def near(at: int, rest: np.ndarray) -> np.ndarray:
            close = np.bitwise_count(values[rest] ^ values[at]) <= radius
            return close & (other[rest] != other[at]) if crossing else close

        a, b = forest(near, len(values))
        signed_values = values.view(np.int64)
        return pa.RecordBatch.from_pydict({"a": signed_values[a], "b": signed_values[b]}) if a else None

    links = compare_cells(cells(entries, "fingerprint"), compare, "a bigint, b bigint")
    joined = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    return distinct.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("group", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key among all documents that chains of
    links reach.  Null texts count as empty, and all empty texts are alike.  A
    row without key gets the component of its fingerprint; the component is
    null where no member has a key.  Repeated rows stay repeated.  Other
    columns of ``docs`` play no part.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(key), fingerprint_column(text, words).alias("fingerprint")).checkpoint()
    groups = fingerprint_groups(prints, radius)
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    placed = first.join(groups, "fingerprint")
    # Kept apart from the join, so that Spark can split a large group.
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id")).checkpoint()
    components = placed.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                  radius: int = RADIUS) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest key.

    Among several rows with that key one stays.  Rows without key come last.
    Columns may have any names.  An empty table stays empty.
    """
    # Kept apart from the columns of docs, whatever these are called.
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.xxhash64(F.struct("*")).alias("content"))
    checkpoint_root(docs.sparkSession)
    prints = rows.select("key", "content", fingerprint_column(f"doc.`{text}`", words).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("key").isNull().alias("last"), "key", "content")
    first = prints.groupBy("fingerprint", "key", "content").agg(F.count("*").alias("copies")).withColumn("order", order)
    first = first.groupBy("fingerprint").agg(F.min("order").alias("order"), F.min_by("copies", "order").alias("copies"))
    chosen = first.join(fingerprint_groups(prints, radius), "fingerprint").groupBy("group").agg(
        F.min("order").alias("order"), F.min_by("copies", "order").alias("copies"))
    chosen = chosen.select("order.content", F.col("order.key").alias("chosen_key"), "copies").checkpoint()

    def kept(some: DataFrame) -> DataFrame:
        same = (rows["content"] == some["content"]) & rows["key"].eqNullSafe(some["chosen_key"])
        return rows.join(some, same, "left_semi").select("doc.*")

    repeated = chosen.where("copies > 1")
    alone = kept(chosen.where("copies = 1"))
    return alone if repeated.isEmpty() else alone.union(kept(repeated).dropDuplicates())
