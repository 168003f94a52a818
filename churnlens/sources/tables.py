"""Reading the service's tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Each read names its schema so Parquet footers are never trusted for types and
Catalyst can prune columns and push filters into the scan.

Upkeep jobs replace some tables as a whole.  Their newest version then lies in
``<root>/<name>.versions``, and every job that reads the table gets that one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLE_SCHEMAS
from .versions import VersionedTable

MAINTAINED = ("label_history", "stored_predictions")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def maintained_table(spark: SparkSession, root: str, name: str, state: str | None = None) -> VersionedTable:
    """A table under ``root`` that can be replaced; its new versions go to the folder ``state``, by default to ``root`` itself."""
    return VersionedTable(spark, os.path.join(state or root, f"{name}.versions"), table_path(root, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    if name in MAINTAINED:
        return maintained_table(spark, root, name).read()
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def customer_records(spark, root):
    return read_table(spark, root, "customer_records")


def record_messages(spark, root):
    return read_table(spark, root, "record_messages")


def label_history(spark, root):
    return read_table(spark, root, "label_history")


def stored_predictions(spark, root):
    return read_table(spark, root, "stored_predictions")


def decision_rules(spark, root):
    return read_table(spark, root, "decision_rules")


def view_requests(spark, root):
    return read_table(spark, root, "view_requests")
