"""Ingest jobs: landed files, the record topic, rules and record quality.

Each job takes ``(spark, root)`` and reads the tables under ``root``.  Jobs
that store something write under a fresh folder of the session's shared
checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators import quality
from ..operators.partitioning import spread
from ..schema import RECORD_COLUMNS
from ..sources import landed, messages
from ..sources.tables import customer_records, decision_rules, record_messages
from ..workspace import new_run_dir


def ingest_landed(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into valid records and rejects and store both, in one pass.

    The de-duplicated lines are written once, partitioned by ``kind``
    ('valid' or 'reject'), so the de-duplication shuffle runs once; each
    side is read back with partition pruning.
    """
    spark = records.sparkSession
    lines = landed.landed_lines(records)
    ok = landed.has_key()
    both = lines.select(
        F.when(ok, landed.trimmed_id()).alias("customer_id"),
        *[F.col(c) for c in RECORD_COLUMNS[1:]],
        "source_file", "file_row",
        F.when(~ok, F.col("customer_id")).alias("raw_customer_id"),
        F.when(~ok & F.col("customer_id").isNull(), F.lit("null_id"))
        .when(~ok, F.lit("blank_id")).alias("reason"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("reject")).alias("kind"),
    )
    path = os.path.join(out_dir, "landed")
    landed.write_table(both, path, partition_by=["kind"])
    stored = spark.read.parquet(path)
    valid = stored.filter(F.col("kind") == "valid").select("customer_id", *RECORD_COLUMNS[1:], "source_file", "file_row")
    rejects = stored.filter(F.col("kind") == "reject").select("source_file", "file_row", "raw_customer_id", "reason")
    return valid, rejects


def landed_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of eligible landed files, once per line; rejects stored beside them."""
    valid, _ = ingest_landed(customer_records(spark, root), new_run_dir(spark, "landed_file_ingest"))
    return valid


def valid_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed records without storing them (input of scoring jobs)."""
    return landed.split_landed(customer_records(spark, root))[0]


def record_publish(spark: SparkSession, root: str, servers: str | None = None, topic: str = "customer-records") -> DataFrame:
    """Each valid landed record as one JSON message, stored and sent to the record topic.

    Messages are stored first, those of one landed file together, and sent from
    there without a key.  Without ``servers`` they stay in the table.
    """
    valid = valid_landed_records(spark, root)
    outbox = os.path.join(new_run_dir(spark, "record_publish"), "messages")
    valid.select("source_file", "file_row", "customer_id", messages.message_text().alias("value")).repartition("source_file").write.parquet(outbox)
    stored = spark.read.parquet(outbox)
    if servers:
        messages.publish(stored, servers, topic)
    return stored


def decode_and_store(topic: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode messages in one pass and store both sides: typed records, and rejects with reason and raw value."""
    status = messages.decode_with_status(spread(topic), keep=["msg_offset", "msg_timestamp", "value"])
    rejected = F.col("reason").isNotNull()
    both = status.withColumn("raw", F.when(rejected, F.col("value").cast("string"))).drop("value").withColumn(
        "kind", F.when(rejected, "reject").otherwise("record"))
    path = os.path.join(out_dir, "decoded")
    landed.write_table(both, path, partition_by=["kind"])
    stored = topic.sparkSession.read.schema(both.schema).parquet(path)
    records = stored.filter("kind = 'record'").select("msg_offset", "msg_timestamp", *RECORD_COLUMNS)
    return records, stored.filter("kind = 'reject'").select("msg_offset", "reason", "raw")


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the messages that decode; the others are stored beside them."""
    return decode_and_store(record_messages(spark, root), new_run_dir(spark, "message_decode"))[0]


def decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: messages that cannot become a record, with the reason."""
    rejects = messages.decode_rejects(spread(record_messages(spark, root)))
    path = os.path.join(new_run_dir(spark, "decode_rejects"), "quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row's decision after the rules, with the stand-in model prediction."""
    rules = R.load_rules(decision_rules(spark, root))
    df = customer_records(spark, root)
    return df.select(
        "source_file", "file_row", "customer_id",
        R.final_prediction(R.stand_in_prediction(), rules).alias("final_prediction"),
        R.fired_rule(rules).alias("fired"),
    )


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each rule decides, per subscription type, as counts and shares."""
    rules = R.load_rules(decision_rules(spark, root))
    df = customer_records(spark, root).select("subscription_type", R.fired_rule(rules).alias("fired"))
    counts = df.groupBy("subscription_type", "fired").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("subscription_type"))
    return counts.select("subscription_type", "fired", "n", (F.col("n") / total).cast("double").alias("share"))


def record_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, invalid and valid counts per record field; stored with the ingest run."""
    profile = quality.record_quality_profile(customer_records(spark, root))
    path = os.path.join(new_run_dir(spark, "record_quality_profile"), "profile")
    profile.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, labelled and unlabelled rows per landed file."""
    return quality.batch_profile(customer_records(spark, root))


def latest_record_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """The most recently landed version of each customer's record."""
    valid = landed.landed_lines(customer_records(spark, root))
    valid = valid.filter(landed.has_key()).select(
        landed.trimmed_id().alias("customer_id"), *RECORD_COLUMNS[1:], "source_file", "file_row", "file_modified_at")
    return quality.latest_record_per_customer(valid)
