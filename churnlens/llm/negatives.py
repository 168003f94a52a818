"""Hard negatives: vectors of other labels that score almost as high as an anchor's best partners.

Anchors are compared with all rows, block by block.  Most comparisons end early.
A vector is cut into segments, and each segment is summed up by its mean and its
deviation.  Of two segments of n components the inner product lies within

    n * mean * mean'  +-  deviation * deviation'

so the summaries of all segments bound a score from below and from above.  Rows
that cannot be among an anchor's first ones drop out; the rest is bounded anew
with shorter segments, and only what then remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

POSITIVES = 5
NEGATIVES = 5
#: A negative scores between these hundredths of the positive's score.
RANGE = (80, 100)
#: Components are rounded down to multiples of 1 / SCALE, so scores are whole numbers.
SCALE = 256
#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16, 32)
#: Rows in a block: few enough for a task's memory, and fewer where that keeps all cores busy.
FEWEST_ROWS, MOST_ROWS = 4_096, 65_536
ANCHORS_AT_ONCE = 128
#: Share of pairs up to which they are scored one by one instead of as a whole matrix.
SPARSE = 0.05
EXACT = 2.0 ** 53


@dataclass
class Vectors:
    """Vectors of one length as rows of a matrix, with their segments' summaries."""

    rows: np.ndarray

    def __getitem__(self, chosen) -> Vectors:
        part = Vectors(self.rows[chosen])
        part.summaries = {n: (means[chosen], deviations[chosen]) for n, (means, deviations) in self.summaries.items()}
        return part

    @cached_property
    def summaries(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per number of segments: each segment's mean times the root of its length, and its deviation (root of the squares' sum)."""
        found = {}
        for n in SEGMENTS:
            if n < self.rows.shape[1]:
                starts = np.linspace(0, self.rows.shape[1], n, endpoint=False).astype(int)
                size = np.diff(np.append(starts, self.rows.shape[1]))
                means = np.add.reduceat(self.rows, starts, axis=1) / size
                rest = self.rows - np.repeat(means, size, axis=1)
                found[n] = means * np.sqrt(size), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))
        return found


def bounds(a: Vectors, b: Vectors, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each row of ``a`` can have with each of ``b``."""
    (means, deviations), (other_means, other_deviations) = a.summaries[segments], b.summaries[segments]
    middle, spread = means @ other_means.T, deviations @ other_deviations.T
    spread += 1 + 1e-9 * (np.abs(middle) + spread)  # room for rounding
    return middle - spread, middle + spread


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[-1], 1)
    if most < EXACT:
        return a @ b.T
    if most < 2.0 ** 63:
        return a.astype(np.int64) @ b.astype(np.int64).T
    raise ValueError("components are too large for scores of 64 bits")


def _rank_from(values: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least k of the ``counts`` entries reach; minus infinity where there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(np.where(counts, values, -np.inf), -k, axis=1)[:, -k]


def first_rows(anchors: Vectors, rows: Vectors, least: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, range, places, scores): the k highest scores of each anchor within each of its ranges.

    ``least`` and ``most`` hold the ranges, a row per anchor.  Ties go to the
    earlier row.
    """
    places = np.arange(len(rows.rows))
    open_pairs = np.ones((len(anchors.rows), len(places)), dtype=bool)
    for segments in rows.summaries:
        if not places.size:
            return
        low, high = bounds(anchors, rows, segments)
        possible = np.zeros_like(open_pairs)
        for at in range(least.shape[1]):
            from_score, to_score = least[:, at, None], most[:, at, None]
            surely = open_pairs & (low >= from_score) & (high <= to_score)
            needed = np.maximum(_rank_from(low, surely, k)[:, None], from_score)
            possible |= (high >= needed) & (low <= to_score)
        open_pairs &= possible
        kept = open_pairs.any(axis=0)
        places, rows, open_pairs = places[kept], rows[kept], open_pairs[:, kept]
    if not places.size:
        return
    whole = scores(anchors.rows, rows.rows) if open_pairs.mean() > SPARSE else None
    for anchor in np.flatnonzero(open_pairs.any(axis=1)):
        still = np.flatnonzero(open_pairs[anchor])
        own = whole[anchor, still] if whole is not None else scores(anchors.rows[anchor], rows.rows[still])
        for at in range(least.shape[1]):
            within = np.flatnonzero((own >= least[anchor, at]) & (own <= most[anchor, at]))
            values = own[within]
            if len(values) > k:
                last = np.partition(values, -k)[-k]
                above, ties = np.flatnonzero(values > last), np.flatnonzero(values == last)
                chosen = np.concatenate([above, ties[:k - len(above)]])
                within, values = within[chosen], values[chosen]
            if len(values):
                yield int(anchor), at, places[still[within]], values


_FOUND = pa.schema([("anchor", pa.int64()), ("range", pa.int32()), ("item", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), len(flat) // max(len(values), 1))


def _compare(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Each block's rows come first, then all anchors."""
    place, held, block = None, [], None

    def answer(anchors: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, rows, labels, vectors = block
        label, least, most = anchors["label"].to_numpy(), _matrix(anchors["least"]), _matrix(anchors["most"])
        own, given = anchors["row"].to_numpy(), _matrix(anchors["vector"])
        for value in np.unique(label):
            mine = np.flatnonzero(label == value)
            there = np.flatnonzero((labels == value) == same_label)
            for start in range(0, len(mine), ANCHORS_AT_ONCE):
                chosen = mine[start:start + ANCHORS_AT_ONCE]
                out = {"anchor": [], "range": [], "item": [], "score": []}
                # One more than asked for, as an anchor finds itself among the rows of its label.
                for anchor, at, places, values in first_rows(Vectors(given[chosen]), vectors[there], least[chosen], most[chosen], k + same_label):
                    anchor, places = chosen[anchor], there[places]
                    other = rows[places] != own[anchor]
                    out["item"] += keys[places][other].tolist()
                    out["score"] += values[other].astype(np.int64).tolist()
                    out["anchor"] += [int(own[anchor])] * int(other.sum())
                    out["range"] += [at] * int(other.sum())
                yield pa.RecordBatch.from_pydict(out, _FOUND)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        places = np.stack([table[c].to_numpy().astype(np.int64) for c in ("size", "block", "is_anchor")], axis=1)
        cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1), len(places)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            part, here = table.slice(start, end - start), tuple(places[start][:2])
            if here != place:
                place, held, block = here, [], None
            if not places[start][2]:
                held.append(part)
                continue
            if block is None and held:
                rows = pa.concat_tables(held).sort_by([("key", "ascending"), ("row", "ascending")])
                block = rows["key"].to_numpy(), rows["row"].to_numpy(), rows["label"].to_numpy(), Vectors(_matrix(rows["vector"]))
                held = []
            if block is not None:
                yield from answer(part)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, range, item, score, rank) of the first k rows for each anchor's ranges."""
    columns = ["size", "block", "is_anchor", "row", "key", "label", "vector", "least", "most"]
    none = F.array().cast("array<double>")
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)), "is_anchor": F.lit(0), "least": none, "most": none})
    asked = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))), "is_anchor": F.lit(1)})
    met = dealt.select(*columns).union(asked.select(*columns)).repartition("size", "block").sortWithinPartitions("size", "block", "is_anchor")
    found = met.mapInArrow(partial(_compare, k=k, same_label=same_label), "anchor bigint, range int, item bigint, score bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of an anchor are the other rows of its label with the highest
    scores.  For each of them the result lists the highest scores among rows of
    other labels that lie within ``RANGE`` of the positive's, ranked from 1.
    Ties go to the smaller key.  A score is the inner product of the vectors in
    multiples of 1 / ``SCALE``.

    Rows without key, label or vector, or with a component that is null or not
    finite, take no part.  Vectors of different lengths are not compared.  Rows
    with equal keys count as different rows.  Labels are whole numbers.  Other
    columns play no part; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"), F.col(label).cast("bigint").alias("label"),
        whole.alias("vector"), F.size(vector).alias("size"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).checkpoint()
    n = rows.count()
    per_block = min(max(n // (2 * spark.sparkContext.defaultParallelism), FEWEST_ROWS), MOST_ROWS)
    blocks = max(1, -(-n // per_block))
    anchors = rows.where("asks")
    everything = {"least": F.array(F.lit(float("-inf"))), "most": F.array(F.lit(float("inf")))}
    best = _search(rows, anchors.withColumns(everything), blocks, positives, True).select(
        F.col("anchor").alias("row"), F.struct("rank", F.col("item").alias("id"), "score").alias("positive")).checkpoint()

    lowest, highest = RANGE
    ranges = best.groupBy("row").agg(F.array_sort(F.collect_list("positive")).alias("positives")).withColumns({
        "least": F.transform("positives.score", lambda s: F.ceil(s * lowest / 100).cast("double")),
        "most": F.transform("positives.score", lambda s: F.floor(s * highest / 100).cast("double"))})
    asking = anchors.join(ranges, "row")
    found = _search(rows, asking, blocks, negatives, False)
    known = asking.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"), F.posexplode("positives").alias("range", "positive"))
    return found.join(known, ["anchor", "range"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("item").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
