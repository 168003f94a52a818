"""Compare the members of hash buckets with each other, however large a bucket is.

Near-duplicate search puts items into buckets and then has to compare what
shares a bucket.  Most buckets are tiny, a few may hold a large part of the
corpus.  A bucket of more than ``BLOCK`` items is dealt into blocks, and every
pair of blocks becomes a cell of its own, so no task ever holds more than two
blocks and yet every pair of items meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def cells(entries: DataFrame, item: str, block: int = BLOCK) -> DataFrame:
    """(bucket, first, second, own, item): the cells in which each entry takes part.

    ``entries`` has columns ``bucket`` and ``item``, each pair once.  Entries
    alone in their bucket have nothing to be compared with and drop out.
    """
    sizes = entries.groupBy("bucket").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / block).cast("int")).select("bucket", "blocks")
    own = F.pmod(F.xxhash64(F.col(item), F.lit(1)), F.col("blocks")).cast("int")
    # Each item usually has many entries, which Spark's size estimate does not know: it would broadcast them all.
    dealt = entries.join(sizes.hint("merge"), "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                        "own", item)


def compare_cells(members: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch | None],
                  schema: str) -> DataFrame:
    """Run ``compare`` on each cell of ``members`` (rows of ``cells`` with what is to be compared).

    ``compare`` gets the cell's rows and a boolean per row: whether the row
    belongs to the second of two blocks.  Where all are False, the cell holds
    one block, whose rows are to be compared among themselves; otherwise only
    rows of different blocks are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            ends = _ends(table)
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                yield from _compared(table.slice(start, end - start), compare)
            rest = table.slice(ends[-1] if ends else 0).combine_chunks()
        if rest is not None and rest.num_rows:
            yield from _compared(rest, compare)

    place = ["bucket", "first", "second"]
    return members.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, schema)


def _ends(table: pa.Table) -> list[int]:
    """Where cells end; the last one may go on in the next batch and is left out."""
    change = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for name in ("bucket", "first", "second"):
        values = table[name].to_numpy()
        change |= values[1:] != values[:-1]
    return (np.flatnonzero(change) + 1).tolist()


def _compared(cell: pa.Table, compare) -> Iterator[pa.RecordBatch]:
    first, second = cell["first"][0].as_py(), cell["second"][0].as_py()
    other = (cell["own"].to_numpy() == second) if first != second else np.zeros(cell.num_rows, dtype=bool)
    if cell.num_rows > 1 and (first == second or 0 < other.sum() < len(other)):
        out = compare(cell, other)
        if out is not None:
            yield out


def forest(near: Callable[[int, np.ndarray], np.ndarray], n: int) -> tuple[list[int], list[int]]:
    """Links that join items 0..n-1 just as all near pairs together would, at most n - 1 of them.

    ``near(i, others)`` says which of ``others`` are near to i.
    """
    a, b = [], []
    rest = np.arange(n)
    while rest.size:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and rest.size:
            at = reached.pop()
            found = near(at, rest)
            if found.any():
                new = rest[found].tolist()
                a += [at] * len(new)
                b += new
                reached += new
                rest = rest[~found]
    return a, b
