from pyspark.sql import functions as F

from churnlens.plans import monitoring
from churnlens.schema import MESSAGE_SCHEMA
from churnlens.sources import landed, messages
from churnlens.sources.tables import customer_records

from shared_helpers import tables


def test_rejects_summary_adds_up(spark):
    root = tables("odd")
    summary = monitoring.rejects_summary(spark, root)
    by_source = {r.source: r.n for r in summary.groupBy("source").agg(F.sum("n_rejected").alias("n")).collect()}
    topic = messages.decode_rejects(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/record_messages.parquet"))
    lines = landed.rejected_lines(landed.landed_lines(customer_records(spark, root)))
    assert by_source.get("topic", 0) == topic.count()
    assert by_source.get("landed", 0) == lines.count()
    assert summary.filter((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0
    reasons = {r.reason for r in summary.select("reason").distinct().collect()}
    assert reasons <= {"malformed", "no_key", "null_id", "blank_id"}


def test_landed_ingest_stores_valid_and_rejects_in_one_pass(spark, scratch_dir):
    from churnlens.plans.ingest import ingest_landed

    records = customer_records(spark, tables("odd"))
    valid, rejects = ingest_landed(records, scratch_dir)
    lines = landed.landed_lines(records)
    assert valid.count() + rejects.count() == lines.count()
    assert valid.filter(F.col("customer_id").isNull() | (F.col("customer_id") == "")).count() == 0
    assert rejects.exceptAll(landed.rejected_lines(lines)).count() == 0
