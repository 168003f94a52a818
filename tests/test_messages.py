import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.plans import ingest
from churnlens.schema import MESSAGE_SCHEMA, RECORD_COLUMNS
from churnlens.sources import messages

from shared_helpers import tables

INT_FIELDS = {"age", "tenure", "usage_frequency", "support_calls", "payment_delay", "last_interaction", "churn"}
STR_FIELDS = {"gender", "subscription_type", "contract_length", "customer_feedback"}


def brute_decode(raw: bytes):
    """Reference decoder in plain Python: (reason, record or None)."""
    text = raw.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    cid = obj.get("customer_id")
    if isinstance(cid, bool) or not isinstance(cid, (int, str)):
        return "no_key", None
    rec = {"customer_id": str(cid)}
    for f in RECORD_COLUMNS[1:]:
        v = obj.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** 31) <= v < 2 ** 31
            rec[f] = v if ok else None
        elif f == "total_spend":
            rec[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            rec[f] = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
    return None, rec


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_matches_brute_force(spark, scale):
    path = f"{tables(scale)}/record_messages.parquet"
    expected = {r["msg_offset"]: brute_decode(r["value"]) for r in pq.read_table(path).to_pylist()}
    got = messages.decode_with_status(spark.read.schema(MESSAGE_SCHEMA).parquet(path), keep=["msg_offset"]).collect()
    assert len(got) == len(expected)
    for row in got:
        reason, rec = expected[row.msg_offset]
        assert row.reason == reason, row.msg_offset
        if rec is not None:
            for f in RECORD_COLUMNS:
                assert same(row[f], rec[f]), (row.msg_offset, f, row[f], rec[f])


def test_made_up_messages(spark):
    # Made-up messages covering each decoding rule.
    values = [
        b'{"customer_id": 725, "age": 41, "total_spend": 9.5, "churn": 1}',
        b'{"customer_id": "0929", "age": 30.0, "total_spend": NaN, "extra": true}',
        b'{"customer_id": 7.0, "age": 41}',
        b'{"customer_id": null}',
        b'{"age": 3}',
        b'[{"customer_id": 1}]',
        b'{"customer_id": 828, "age": 50, "contra',
        b"",
        b"ping",
        b'{"customer_id": true}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset bigint, value binary")
    got = {r.msg_offset: r for r in messages.decode_with_status(df, keep=["msg_offset"]).collect()}
    assert (got[0].reason, got[0].customer_id, got[0].age, got[0].churn) == (None, "725", 41, 1)
    assert (got[1].reason, got[1].customer_id, got[1].age) == (None, "0929", None)
    assert math.isnan(got[1].total_spend)
    assert [got[i].reason for i in range(2, 10)] == [
        "no_key", "no_key", "no_key", "malformed", "malformed", "malformed", "malformed", "no_key"]


def test_rejects_and_records_partition_the_topic(spark):
    root = tables("odd")
    decoded = ingest.message_decode(spark, root).select("msg_offset")
    rejects = messages.decode_rejects(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/record_messages.parquet"))
    total = spark.read.parquet(f"{root}/record_messages.parquet").count()
    assert decoded.count() + rejects.count() == total
    assert decoded.join(rejects, "msg_offset").count() == 0


def test_publish_round_trip(spark):
    root = tables("odd")
    published = ingest.record_publish(spark, root)
    valid = ingest.valid_landed_records(spark, root)
    back = messages.decode_messages(
        published.select(F.col("file_row").cast("bigint").alias("msg_offset"), "source_file",
                         F.col("value").cast("binary").alias("value")),
        keep=["source_file", "msg_offset"])
    joined = back.alias("b").join(valid.alias("v"), (F.col("b.source_file") == F.col("v.source_file"))
                                  & (F.col("b.msg_offset") == F.col("v.file_row")))
    assert joined.count() == valid.count() == published.count()
    for f in RECORD_COLUMNS:
        # Spark compares NaN equal to NaN, so one null-safe equality covers NaN spend too.
        bad = joined.filter(~F.col(f"b.{f}").eqNullSafe(F.col(f"v.{f}")))
        assert bad.count() == 0, f
    for row in published.limit(200).collect():
        obj = json.loads(row.value)
        assert set(obj) == set(RECORD_COLUMNS) and isinstance(obj["customer_id"], str)


def test_only_one_whole_object_with_fields_of_the_right_type_decodes(spark):
    # Messages made up for the test.
    texts = ['{"customer_id": 1} junk', '{"customer_id": 1}{"customer_id": 2}', '{"customer_id": 12345678901234567890}',
             '{"customer_id": "7", "gender": 7, "churn": 2, "total_spend": "NaN"}', '{"customer_id": 8, "churn": 1, "total_spend": NaN}']
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "msg_offset bigint, value binary")
    got = {r.msg_offset: r for r in messages.decode_with_status(rows, keep=["msg_offset"]).collect()}
    assert [got[i].reason for i in range(5)] == ["malformed", "malformed", None, None, None]
    assert got[2].customer_id == "12345678901234567890"
    assert (got[3].gender, got[3].churn, got[3].total_spend) == (None, None, None)
    assert got[4].churn == 1 and got[4].total_spend != got[4].total_spend


def test_text_around_an_object_and_nested_keys_do_not_matter_to_its_fields(spark):
    # Messages made up for the test.
    malformed = ['{"customer_id": 1}]', '{"customer_id": 1}] junk [', '{"customer_id": 1},{"customer_id": 2}', '{"customer_id": 1},{}] [', 'x{"customer_id": 1}']
    nested = '{"customer_id": 3, "gender": 5, "total_spend": 7.25, "more": {"gender": "M", "total_spend": "9", "customer_id": "4"}}'
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate([*malformed, nested])], "msg_offset bigint, value binary")
    got = {r.msg_offset: r for r in messages.decode_with_status(rows, keep=["msg_offset"]).collect()}
    assert [got[i].reason for i in range(len(malformed))] == ["malformed"] * len(malformed)
    last = got[len(malformed)]
    assert (last.reason, last.customer_id, last.gender, last.total_spend) == (None, "3", None, 7.25)
