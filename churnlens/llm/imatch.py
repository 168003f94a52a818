"""I-Match fingerprints: hashes of the terms that say most about a document.

Very common terms say nothing about a document and very rare ones do not
survive an edit, so only terms within a band of document frequency count.  A
single hash of them would change with any of them.  The lexicon is therefore
split at random into many subsets, and each hashes only the document's terms in
it: an edit changes some of the hashes and leaves the others.

How finely the lexicon is split depends on how many of its terms a document
has, so that a subset holds about one of them.  A fingerprint has the hashes
for two neighbouring degrees of fineness, so documents of somewhat different
length still share one.

The number of subsets hashed is fixed, so for a document with many terms they hold
a random sample of them.  One more hash covers all its terms: only documents with
the same terms have equal fingerprints and a likeness of 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms count if this share of all documents has them, from and to.  The lower
#: bound also bounds the lexicon: to the average number of terms over it.
BAND = (0.001, 0.05)
SUBSETS = 48
TERM_SEED = 42
MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> np.ndarray:
    """The sorted distinct terms of a text as 64-bit hashes; terms are what ASCII white space separates."""
    words = set((text or "").encode().lower().split())
    found = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(TERM_SEED)), dtype=np.uint64, count=len(words))
    found.sort()
    return found


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """The sorted hashes of all terms within the band, counted over all of ``docs``.

    With a lower bound of one in a thousand and 500 terms in an average
    document there are at most 500,000 of them, 4 MB, at any corpus size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [terms(t) for t in batch["text"]]
            distinct, documents = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            yield pd.DataFrame({"term": distinct.view(np.int64), "documents": documents.astype(np.int64)})

    n = docs.count()
    low, high = band[0] * n, band[1] * n
    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "term bigint, documents bigint")
    kept = counts.groupBy("term").agg(F.sum("documents").alias("documents")).where(F.col("documents").between(low, high))
    return np.sort(kept.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def _subset_hashes(found: np.ndarray, fineness: int) -> np.ndarray:
    """One 16-bit hash per subset, of the sorted terms that fall into it; 0 where none does."""
    out = np.zeros(SUBSETS, dtype=">u2")
    subset = (found * MIX >> np.uint64(20)) % np.uint64(SUBSETS << fineness)
    inside = subset < SUBSETS
    if inside.any():
        order = np.argsort(subset[inside], kind="stable")
        subsets, members = subset[inside][order], found[inside][order]
        starts = np.flatnonzero(np.r_[True, subsets[1:] != subsets[:-1]])
        mixed = (members ^ members >> np.uint64(31)) * MIX
        sums = np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts) * MIX >> np.uint64(48)
        out[subsets[starts].astype(int)] = np.maximum(sums, 1)
    return out


def fingerprint(text: str | None, known: np.ndarray) -> str:
    """The fingerprint of a text under the lexicon ``known``; empty for a text without terms.

    A text without any term of the lexicon is fingerprinted by all its terms.
    """
    found = terms(text)
    if not len(found):
        return ""
    if len(known):
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        inside = found[known[at] == found]
        found = inside if len(inside) else found
    fineness = max(0, int(np.ceil(np.log2(len(found) / SUBSETS))))
    subsets = "".join(_subset_hashes(found, fineness + k).tobytes().hex() for k in (0, 1))
    return f"{fineness:02x}{subsets}{xxhash.xxh64_hexdigest(found.tobytes())}"


def likeness(a: str, b: str) -> float:
    """The share of equal hashes: of all terms, and of each subset in which either document has some."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    levels = [{int(x[:2], 16) + k: np.frombuffer(bytes.fromhex(x[2 + 4 * SUBSETS * k:][:4 * SUBSETS]), ">u2") for k in (0, 1)}
              for x in (a, b)]
    shared = levels[0].keys() & levels[1].keys()
    used = sum(int(((levels[0][k] > 0) | (levels[1][k] > 0)).sum()) for k in shared)
    equal = sum(int(((levels[0][k] > 0) & (levels[0][k] == levels[1][k])).sum()) for k in shared)
    return equal / (used + 1)  # the hashes of all terms differ, as the fingerprints do


def fingerprint_column(known: np.ndarray, text: str) -> Column:
    """The fingerprints of a text column; null texts count as empty."""

    @F.pandas_udf("string")
    def i_match(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, known) for t in texts], dtype=object)

    return i_match(F.col(text))


def likeness_column(a: str, b: str) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right, strict=True)], dtype="float64")

    return alike(F.col(a), F.col(b))
