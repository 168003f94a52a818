"""A text-quality classifier on learned subword vectors.

Every word and every character n-gram of a word hashes to a row of a vector
table; a word that repeats the one before it adds one more row.  A document is the average of the vectors of all its words and n-grams;
a linear layer and a softmax turn that into the probability of good quality.
Vectors and layer are learned together by stochastic gradient descent.

The average and the layer are both linear, so after training each table row is
reduced to the one number it adds to the log-odds.  Scoring a text is then a
sum over its words, and a word seen before costs one dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .memory import Memory

TABLE_ROWS = 1 << 18
DIMENSIONS = 8
NGRAMS = (3, 4)
#: The table row of a pair of equal neighbouring words.
REPEAT = 0
#: Most labelled documents that a model is trained on, and passes over them.
TRAINING_DOCUMENTS = 3_000
EPOCHS = 4
LEARNING_RATE = 1.0
FOLDS = 3
HELD_OUT_FOLD = 1


def features(word: str) -> list[int]:
    """Table rows of a word: one for the word, one for each character n-gram."""
    edged = f"<{word}>".encode("utf-32-le")
    rows = [crc32(edged) % TABLE_ROWS]
    for n in NGRAMS:
        rows += [crc32(edged[i:i + 4 * n]) % TABLE_ROWS for i in range(0, len(edged) - 4 * n + 1, 4)]
    return rows


def repeats(words: list[str]) -> int:
    """How often a word follows itself.  All such word pairs share one table row."""
    return sum(map(eq, words, words[1:]))


@dataclass(frozen=True)
class QualityModel:
    """What each feature adds to the log-odds of good quality, and the log-odds without any."""

    weights: np.ndarray
    bias: float

    def word_weight(self, word: str) -> complex:
        """The sum of a word's weights, and its number of features as the imaginary part."""
        rows = features(word)
        return complex(float(self.weights[rows].sum()), len(rows))

    def score(self, text: str | None, memory: Memory) -> float:
        """The probability that a text is good; ``memory`` holds word weights."""
        words = (text or "").split()
        total = sum(map(memory.__getitem__, words), 0j) + repeats(words) * complex(float(self.weights[REPEAT]), 1)
        odds = self.bias + (total.real / total.imag if words else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    def column(self, text: str) -> Column:
        """The probability of good quality for each text; null texts count as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memory = Memory(model.word_weight)
            for texts in batches:
                yield pd.Series([model.score(t, memory) for t in texts], dtype="float64")

        return quality(F.col(text))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> QualityModel:
    """Learn from (feature rows, their shares of the document, label 0 or 1) per document."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (TABLE_ROWS, DIMENSIONS))
    layer = np.zeros((2, DIMENSIONS))
    bias = np.zeros(2)
    steps, step = max(1, EPOCHS * len(samples)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            rows, shares, label = samples[i]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            hidden = shares @ vectors[rows]
            logits = layer @ hidden + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = wrong @ layer
            layer -= rate * np.outer(wrong, hidden)
            bias -= rate * 0.1 * wrong
            # Shares are small, so a row moves by its share of the document times the number of rows.
            vectors[rows] -= rate * np.outer(shares * len(rows), back) / np.sqrt(len(rows))
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def _feature_shares(text: str | None) -> tuple[bytes, bytes]:
    words = (text or "").split()
    rows = [r for word in words for r in features(word)] + [REPEAT] * repeats(words)
    distinct, counts = np.unique(np.array(rows, dtype=np.int32), return_counts=True)
    return distinct.tobytes(), (counts / max(len(rows), 1)).astype(np.float32).tobytes()


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on the labelled documents of ``docs``, at most ``limit`` of them.

    Beyond ``limit`` a sample is drawn by a hash of the key, the same on every
    run.  Rows without a label or text are left out, and a document counts
    once.  With no labelled document the model gives 0.5 to every text.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    sample = known.join(docs.select(key).distinct(), key, "left_semi").orderBy(F.xxhash64(key, F.lit(7)), key).limit(limit)

    @F.pandas_udf("rows binary, shares binary")
    def features_of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_feature_shares(t) for t in texts], columns=["rows", "shares"])

    texts = docs.select(key, F.col(text).alias("_text")).where("_text IS NOT NULL").join(F.broadcast(sample), key)
    rows = texts.select(key, "_label", features_of("_text").alias("f")).select(key, "_label", "f.rows", "f.shares").collect()
    once = {r[0]: r for r in sorted(rows, key=lambda r: (r[0], bytes(r[2])))}
    return train([(np.frombuffer(r[2], np.int32), np.frombuffer(r[3], np.float32), r[1]) for r in once.values() if r[2]])


def in_held_out_fold(key: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation: one fold of three by the CRC-32 of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def fit_on_training_folds(spark: SparkSession, tables: str, docs: DataFrame) -> QualityModel:
    """A model that has seen no label of the held-out fold."""
    return fit(docs, read_table(spark, tables, "labels").where(~in_held_out_fold()))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    docs = read_table(spark, tables, "documents")
    model = fit_on_training_folds(spark, tables, docs)
    scored = docs.select("doc_id", in_held_out_fold().alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the model holds for good, with all their columns."""
    return docs.where(model.column(text) >= 0.5)
