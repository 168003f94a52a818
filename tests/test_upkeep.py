"""Upkeep jobs, stored rejects and served models."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnlens.plans import ingest, requests, requests_sql, upkeep
from churnlens.operators import model
from churnlens.sources.tables import label_history, maintained_table, record_messages, stored_predictions, view_requests

from shared_helpers import data_root, duck, duck_rows, rows_of, tables


def test_refresh_keeps_current_rows_and_rescores_the_others(spark):
    root = tables("odd")
    table = upkeep.refresh_predictions(spark, root)
    assert table.count() == table.select("customer_id").distinct().count()
    kept = table.filter("change = 'kept'").drop("change")
    assert kept.exceptAll(stored_predictions(spark, root).select(kept.columns)).isEmpty()
    times = table.filter("change <> 'kept'").select(F.unix_timestamp("prediction_time")).distinct().collect()
    assert [t[0] for t in times] == [int(upkeep.REFRESHED_AT.timestamp())]
    stored = stored_predictions(spark, root).select("customer_id")
    assert table.filter("change <> 'added'").count() == stored.count()
    assert table.filter("change = 'added'").join(stored, "customer_id").isEmpty()


def test_only_a_better_candidate_is_promoted(spark):
    rows = {r.model: r for r in upkeep.retrain_and_promote(spark, tables("sf0.001")).collect()}
    current, candidate = rows["current"], rows["candidate"]
    assert candidate.serving == (candidate.auc > current.auc) and current.serving != candidate.serving
    assert candidate.n_test == current.n_test and candidate.n_train > current.n_train


def test_decoding_stores_records_and_rejects(spark, scratch_dir):
    topic = record_messages(spark, tables("odd"))
    records, rejects = ingest.decode_and_store(topic, scratch_dir)
    assert records.count() + rejects.count() == topic.count()
    assert rejects.filter("reason IS NULL OR raw IS NULL").isEmpty()
    none, no_rejects = ingest.decode_and_store(topic.limit(0), f"{scratch_dir}/empty")
    assert none.isEmpty() and no_rejects.isEmpty()


def test_deep_pages_match_reference_sql(spark):
    """Requests reach thousands of rows deep, far beyond a window's limit per group."""
    scale = "sf0.01"
    pages = view_requests(spark, tables(scale)).filter("endpoint = 'page'").withColumn(
        "start_row", (F.col("start_row") * 15).cast("int"))
    con = duck(scale)
    con.execute("CREATE OR REPLACE VIEW view_requests AS SELECT * REPLACE (CAST(start_row * 15 AS INTEGER) AS start_row) "
                f"FROM read_parquet('{data_root()}/{scale}/view_requests.parquet')")
    answers = requests.page_answers(stored_predictions(spark, tables(scale)), pages)
    assert rows_of(answers) == duck_rows(con, requests_sql.REQUEST_LOG_PAGES_SQL)[1]
    assert answers.agg(F.max("pos")).first()[0] > requests.GROUP_LIMIT


def test_a_stopped_replacement_leaves_the_old_table(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/label_history.parquet")
    table = maintained_table(spark, scratch_dir, "label_history")
    table.schema = None
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    for rows_before in (5, 7):
        with pytest.raises(Exception, match="stopped"):
            table.replace(failing)
        assert table.read().count() == rows_before
        table.replace(spark.range(7))
        assert table.read().count() == 7
    assert table.current().endswith("00000004")
