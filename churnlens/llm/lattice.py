"""Near-duplicate embeddings, found by hashing to cells of the E8 lattice.

Each of several tables projects the unit vectors at random to eight dimensions
and rounds them to the nearest point of E8, the densest lattice there.  Similar
vectors fall into the same or a neighbouring cell, so a vector enters its own
cell and the nearest ones around it.  What meets in a cell is compared by exact cosine.

The lattice's scale and the number of tables follow from the vectors' length and
the cosine asked for: ``settings`` measures on random pairs how often they meet in
one table, and takes as many tables as make a pair at just that cosine meet with a
probability of ``SURE``.  At a cosine of 0.93 in 64 dimensions below one in a hundred
unrelated pairs is compared; lower cosines and fewer dimensions take more tables.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import checkpoint_root
from .buckets import cells, compare_cells, forest
from .components import connected_components

MIN_COSINE = 0.93
#: For a cosine of at least MIN_COSINE and 64 dimensions.
TABLES = 10
SCALE = 6.0
SURE = 0.99
MOST_TABLES = 60
TRIAL_PAIRS = 4_000
#: Cells per table that a vector enters: its own and the nearest neighbours.
PROBES = 2
SEED = 11
#: Pairs checked at once for an earlier meeting, to bound a task's memory.
PAIRS_AT_ONCE = 65_536


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: even integer points, or those moved by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def neighbours() -> np.ndarray:
    """The 240 shortest steps between E8 points."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0]
    return np.array(steps)


def buckets(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE, probes: int = PROBES) -> np.ndarray:
    """The cells that each unit vector enters, as tables x probes 64-bit numbers per row."""
    rng = np.random.default_rng(SEED)
    mixers = rng.integers(1, 2 ** 63, size=(tables, 8), dtype=np.int64) | 1
    steps = neighbours()
    out = np.empty((len(vectors), tables, probes), dtype=np.int64)
    for t in range(tables):
        dimensions = vectors.shape[1]
        directions = np.linalg.qr(rng.normal(size=(max(dimensions, 8), 8)))[0][:dimensions]
        x = vectors @ directions * scale
        home = nearest_point(x)
        towards = np.argsort(-((x - home) @ steps.T), axis=1, kind="stable")[:, :probes - 1]
        points = np.concatenate([home[:, None], home[:, None] + steps[towards]], axis=1)
        with np.errstate(over="ignore"):
            out[:, t] = ((2 * points).astype(np.int64) * mixers[t]).sum(axis=2) + t
    return out


def random_pairs(dimensions: int, cosine: float, n: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors in pairs at exactly the given cosine."""
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=(2, n, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + (1 - cosine ** 2) ** 0.5 * b


@lru_cache
def settings(dimensions: int, cosine: float) -> tuple[int, float]:
    """(tables, scale) with which pairs at ``cosine`` meet with a probability of ``SURE``, in the finest lattice that allows it."""
    if dimensions == 64 and cosine >= MIN_COSINE:
        return TABLES, SCALE
    if dimensions < 2 or cosine <= 0:
        return 1, 0.0  # everything shares one cell
    a, b = random_pairs(dimensions, min(cosine, 1.0), TRIAL_PAIRS)
    trials = 8
    scale = SCALE * (dimensions / 64) ** 0.5  # keeps the length of what is projected to eight dimensions
    while True:
        left, right = buckets(a, trials, scale), buckets(b, trials, scale)
        met = (left[:, :, :, None] == right[:, :, None, :]).any(axis=(2, 3)).mean()
        tables = 1 if met >= SURE else MOST_TABLES + 1 if met <= 0 else ceil(log(1 - SURE) / log(1 - met))
        # Tables share the pair's length, so some pairs are less lucky in all of them.
        if tables * 1.25 <= MOST_TABLES:
            return ceil(tables * 1.25), scale
        scale *= 0.9


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision, safe for very large and very small components."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(column: pa.ChunkedArray, dtype) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(values), -1)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = MIN_COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``cosine``.  ``n_links`` counts a vector's links, ``component_id`` is
    the smallest key that chains of links reach, ``kept`` marks the vector that
    has it.  Vectors that are null, empty, zero or hold null or non-finite
    components, and those without label or key, link with nothing.  Other
    columns play no part.

    Equal vectors are compared once and counted as often as they occur.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    sound = F.col("key").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("content", F.when(sound, F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    classes = rows.where("content IS NOT NULL").groupBy("content").agg(
        F.min("key").alias("item"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))

    @F.pandas_udf("array<bigint>")
    def cells_of(given: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(given), dtype=object)
        sizes = given.map(len)
        for size in sizes.unique():
            at = np.flatnonzero(sizes == size)
            for i, row in zip(at, buckets(_unit(np.stack(given.iloc[at])), *settings(size, cosine)).reshape(len(at), -1), strict=True):
                found.iat[i] = row
        return found

    classes = classes.withColumn("cells", cells_of("vector")).checkpoint()
    place = F.xxhash64("cell", "label", F.size("vector"))
    entries = classes.withColumn("cell", F.explode("cells")).select(place.alias("bucket"), "item").distinct()
    own = F.transform("cells", lambda cell: F.xxhash64(cell, F.col("label"), F.size("vector")))
    members = cells(entries, "item").join(classes.select("item", "copies", "vector", own.alias("buckets")), "item")

    def compare(cell: pa.Table, other: np.ndarray) -> pa.RecordBatch | None:
        items, copies = cell["item"].to_numpy(), cell["copies"].to_numpy()
        unit, places = _unit(_rows(cell["vector"], np.float64)), _rows(cell["buckets"], np.int64)
        here = cell["bucket"][0].as_py()
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if other.any():
            near &= other[:, None] != other
        a, b = np.nonzero(np.triu(near))
        if not len(a):
            return None
        links = np.zeros(len(items), dtype=np.int64)
        for start in range(0, len(a), PAIRS_AT_ONCE):
            i, j = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
            new = _first_shared(places, i, j) == here  # a pair counts in the first of the buckets that it shares
            np.add.at(links, i[new], copies[j[new]])
            np.add.at(links, j[new], copies[i[new]])
        left, right = forest(lambda at, rest: near[at, rest], len(items))
        counted = np.flatnonzero(links)
        return pa.RecordBatch.from_pydict({
            "a": np.concatenate([items[counted], items[left]]), "b": np.concatenate([items[counted], items[right]]),
            "links": np.concatenate([links[counted], np.zeros(len(left), dtype=np.int64)])})

    found = compare_cells(members, compare, "a bigint, b bigint, links bigint").checkpoint()
    links = found.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("a != b"), "a", "b").select(F.col("node").alias("item"), "component")
    placed = classes.select("content", "item", "copies").join(links, "item", "left").join(components, "item", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
    out = rows.select("key", "content").join(placed, "content", "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))


def _first_shared(places: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest bucket that rows i and j share; buckets of different tables never match."""
    first = np.full(len(i), np.iinfo(np.int64).max)
    for start in range(0, places.shape[1], PROBES):
        for a in range(start, start + PROBES):
            for b in range(start, start + PROBES):
                left = places[i, a]
                first = np.where(left == places[j, b], np.minimum(first, left), first)
    return first


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(read_table(spark, tables, "embeddings"))
