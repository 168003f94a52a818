"""Declared schemas and feature lists shared by every reader and job.

One schema is used on every read so that no file or message is ever typed by
inference: an inferred CSV or JSON type can silently turn a whole column NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 fields of a customer record, in file order.
RECORD_FIELDS = [
    ("customer_id", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("tenure", IntegerType()),
    ("usage_frequency", IntegerType()),
    ("support_calls", IntegerType()),
    ("payment_delay", IntegerType()),
    ("subscription_type", StringType()),
    ("contract_length", StringType()),
    ("total_spend", DoubleType()),
    ("last_interaction", IntegerType()),
    ("churn", IntegerType()),
    ("customer_feedback", StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
RECORD_SCHEMA = StructType([StructField(n, t, True) for n, t in RECORD_FIELDS])

# Numeric model inputs, in feature-vector order.
NUMERIC_FEATURES = [
    "tenure",
    "total_spend",
    "age",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "last_interaction",
]
# Categorical model inputs, in feature-vector order.
CATEGORICAL_FEATURES = ["gender", "subscription_type", "contract_length"]
INTEGER_FEATURES = [c for c in NUMERIC_FEATURES if c != "total_spend"]

# A landed row: the record followed by the metadata of the file it came from.
LANDED_SCHEMA = StructType(
    RECORD_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("file_row", IntegerType(), True),
        StructField("file_modified_at", TimestampType(), True),
    ]
)

# A message of the record topic (the Kafka source's columns we rely on).
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType(), True),
        StructField("topic", StringType(), True),
        StructField("msg_partition", IntegerType(), True),
        StructField("msg_timestamp", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)

HISTORY_SCHEMA = StructType(
    RECORD_SCHEMA.fields + [StructField("batch_id", LongType(), True)]
)

# The stored prediction: the record without its label, plus the decision and
# the scoring time.  customer_id is the key.
PREDICTION_COLUMNS = [c for c in RECORD_COLUMNS if c != "churn"] + [
    "churn_prediction",
    "prediction_time",
]
PREDICTION_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in RECORD_FIELDS if n != "churn"]
    + [
        StructField("churn_prediction", IntegerType(), True),
        StructField("prediction_time", TimestampType(), True),
    ]
)

RULES_SCHEMA = StructType(
    [
        StructField("rule_id", IntegerType(), True),
        StructField("priority", IntegerType(), True),
        StructField("outcome", IntegerType(), True),
        StructField("match", StringType(), True),
        StructField("feature", StringType(), True),
        StructField("op", StringType(), True),
        StructField("threshold", DoubleType(), True),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("endpoint", StringType(), True),
        StructField("subscription_type", StringType(), True),
        StructField("age_range", StringType(), True),
        StructField("churn_prediction", StringType(), True),
        StructField("timeframe", StringType(), True),
        StructField("search", StringType(), True),
        StructField("start_row", IntegerType(), True),
        StructField("page_length", IntegerType(), True),
        StructField("order_column", IntegerType(), True),
        StructField("order_dir", StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "customer_records": LANDED_SCHEMA,
    "record_messages": MESSAGE_SCHEMA,
    "label_history": HISTORY_SCHEMA,
    "stored_predictions": PREDICTION_SCHEMA,
    "decision_rules": RULES_SCHEMA,
    "view_requests": REQUEST_SCHEMA,
}

# Columns of the paged prediction table, by the sort index the table sends.
PAGE_COLUMNS = [
    "customer_id",
    "tenure",
    "total_spend",
    "age",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "last_interaction",
    "churn_prediction",
    "subscription_type",
    "prediction_time",
]
