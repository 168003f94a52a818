"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is stored
before the next stage reads it.  All stages but the last keep the columns of
``documents``.

    python corpus_pipeline.py <folder with the tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import mixing, pieces, quality, secrets, simhash
from churnlens.sources.tables import read_table
from churnlens.workspace import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_on_training_folds(spark, sf_dir, read_table(spark, sf_dir, "documents")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.mask_secrets(docs, secrets.train(secrets.labelled_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents so that sources reach their target weights, and shuffle them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
