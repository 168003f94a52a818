"""The record topic: JSON encoding for publishing and decoding for scoring.

A message value is the UTF-8 text of one JSON object with the 13 record keys.
Decoding is done by ``from_json`` on the executors, two parses per message:

* the value as the first element of an array whose second is a mark made from
  the value itself.  The array holds just these two exactly when the text is one
  JSON object; all else (empty, truncated, followed by more text, not JSON, an
  array) is 'malformed';
* the value against the record schema, with fields whose JSON type matters as
  VARIANT.  A ``customer_id`` that is a JSON string is kept as given (leading
  zeros too); an integer becomes its decimal digits; anything else (absent, null,
  fractional, boolean, object) is 'no_key'.

String fields take JSON strings only, ``churn`` only 0 and 1.  Integer fields take
JSON integers only: ``30.0``, ``3e1`` or ``NaN`` become NULL.  ``total_spend`` takes
any JSON number, not quoted ones, and NaN stays NaN.  Unknown keys are ignored.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from ..schema import RECORD_COLUMNS, RECORD_SCHEMA

# Variant types that a JSON integer literal parses to.
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

_NUMBER_VARIANTS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"

_DECODE_SCHEMA = StructType([
    StructField(f.name, VariantType(), True) if isinstance(f.dataType, StringType) or f.name == "total_spend" else f
    for f in RECORD_SCHEMA.fields
])
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def _text(value: Column) -> Column:
    return value.cast("string")


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_obj`` (object or NULL), ``_rec`` (typed fields) and ``_id_type``."""
    parses, parts = _parsing()
    return messages.withColumn("_text", _text(F.col(value_col))).withColumns(parses).withColumns(parts).drop("_both")


# A stream decodes every small batch anew, and making these columns takes longer than
# decoding a batch with them.  They name no table, so they are made once.
@cache
def _parsing() -> tuple[dict[str, Column], dict[str, Column]]:
    mark = F.md5(F.col("_text").cast("binary"))
    both = F.from_json(F.concat(F.lit("["), F.col("_text"), F.lit(',{"'), mark, F.lit('":""}]')), "array<map<string,string>>", _JSON_OPTIONS)
    alone = (F.size("_both") == 2) & F.map_contains_key(F.get("_both", F.lit(1)), mark)
    return ({"_both": both, "_rec": F.from_json(F.col("_text"), _DECODE_SCHEMA, _JSON_OPTIONS)},
            {"_obj": F.when(alone, F.get("_both", F.lit(0))), "_id_type": F.schema_of_variant(F.col("_rec.customer_id"))})


def _key_text() -> Column:
    t = F.col("_id_type")
    digits = F.col("_obj")["customer_id"]
    return F.when(
        (t == "STRING") | t.isin(*_INTEGER_VARIANTS),
        F.variant_get(F.col("_rec.customer_id"), "$", "string"),
    ).when(digits.rlike("^-?[0-9]+$"), digits)  # an integer beyond 64 bits


@cache
def _fields() -> list[Column]:
    """The record's fields, NULL where the JSON value is of another type."""
    spend = F.col("_rec.total_spend")
    values = {"churn": F.when(F.col("_rec.churn").isin(0, 1), F.col("_rec.churn")),
              "total_spend": F.when(F.schema_of_variant(spend).rlike(_NUMBER_VARIANTS), F.variant_get(spend, "$", "double"))}
    for f in RECORD_SCHEMA.fields:
        if isinstance(f.dataType, StringType):
            value = F.col(f"_rec.{f.name}")
            values[f.name] = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    values["customer_id"] = _key_text()
    return [values.get(c, F.col(f"_rec.{c}")).alias(c) for c in RECORD_COLUMNS]


@cache
def reject_reason() -> Column:
    """'malformed', 'no_key', or NULL for a message that decodes."""
    return F.when(F.col("_obj").isNull(), F.lit("malformed")).when(_key_text().isNull(), F.lit("no_key"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed customer records of the messages that decode, with ``keep`` columns first."""
    keep = ["msg_offset", "msg_timestamp"] if keep is None else keep
    parsed = parse_messages(messages)
    return parsed.filter(reject_reason().isNull()).select(*[F.col(c) for c in keep], *_fields())


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a record: msg_offset, reason and the raw text."""
    parsed = parse_messages(messages)
    return parsed.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull()).select(
        "msg_offset", "reason", F.col("_text").alias("raw"))


def decode_with_status(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with ``reason`` (NULL when it decodes) and its typed fields."""
    keep = ["msg_offset", "msg_timestamp"] if keep is None else keep
    parsed = parse_messages(messages)
    return parsed.select(*[F.col(c) for c in keep], reject_reason().alias("reason"), *_fields())


def encode_record() -> Column:
    """One JSON object with exactly the 13 record keys; NULL fields written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in RECORD_COLUMNS]), {"ignoreNullFields": "false"})


def message_text() -> Column:
    """The record as the topic carries it: NaN and infinite spend as bare tokens, which the decoder reads back."""
    return F.regexp_replace(encode_record(), r'"total_spend":"(NaN|Infinity|-Infinity)"', r'"total_spend":$1')


def kafka_source(spark: SparkSession, servers: str, topic: str, max_offsets: int = 5000,
                 min_partitions: int = 12) -> DataFrame:
    """The record topic as a stream: earliest offsets, bounded batches, lost offsets tolerated."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", max_offsets)
        .option("minPartitions", min_partitions)
        .load()
        .select(
            F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("msg_timestamp"), "value",
        )
    )


def kafka_sink_options(servers: str, topic: str) -> dict:
    """Producer options: no key, leader-only acknowledgement."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "1"}


def publish(df: DataFrame, servers: str, topic: str) -> None:
    """Write a frame with a ``value`` column to the record topic, without keys."""
    df.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
        **kafka_sink_options(servers, topic)).save()
