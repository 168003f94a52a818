"""Landed customer files: eligibility, de-duplication and the valid/reject split.

Files land as CSV with a header.  Only ``*.csv`` paths are eligible, and
paths containing ``customer_data.csv`` (the generator's own working file) are
skipped, as are notes and partial ``.tmp`` uploads.  A file delivered twice
is one file: a line is identified by (source_file, file_row).  A line whose
customer_id is NULL or blank after trimming is rejected rather than stored,
because the prediction table is keyed by that id.
"""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..schema import LANDED_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA

EXCLUDED_NAME = "customer_data.csv"

# How landed files are written: quotes are doubled inside quoted fields, spaces count,
# a field without anything is NULL and "" is an empty text.  Spark would read both of
# the last as NULL, so an empty text is read as a mark first.
_EMPTY_TEXT = "\ue000"
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": _EMPTY_TEXT}


def eligible_file(path_col: str | Column = "source_file") -> Column:
    """True for paths ending in '.csv' (exact case) that do not contain customer_data.csv."""
    p = F.col(path_col) if isinstance(path_col, str) else path_col
    return p.endswith(".csv") & ~p.contains(EXCLUDED_NAME)


def trimmed_id(col: str = "customer_id") -> Column:
    """The customer id with surrounding white space removed (leading zeros kept)."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def has_key(col: str = "customer_id") -> Column:
    t = trimmed_id(col)
    return t.isNotNull() & (t != F.lit(""))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (source_file, file_row): a second delivery of a file adds nothing.

    Exact repeats share every column, so any survivor is the same row.  The
    de-duplication shuffles by the line key, which spreads a hot customer
    over many files and lines.
    """
    return df.dropDuplicates(["source_file", "file_row"])


def landed_lines(records: DataFrame) -> DataFrame:
    """Kept lines of eligible files, once each."""
    return distinct_lines(records.filter(eligible_file()))


def valid_records(lines: DataFrame) -> DataFrame:
    """Lines with a usable key, customer_id trimmed, other fields unchanged."""
    cols = [trimmed_id().alias("customer_id")] + [F.col(c) for c in RECORD_COLUMNS[1:]]
    return lines.filter(has_key()).select(*cols, "source_file", "file_row")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose customer_id is NULL or blank, with a reason."""
    return lines.filter(~has_key()).select(
        "source_file", "file_row", F.col("customer_id").alias("raw_customer_id"),
        F.when(F.col("customer_id").isNull(), F.lit("null_id")).otherwise(F.lit("blank_id")).alias("reason"),
    )


def split_landed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejects) of a landed-row table."""
    lines = landed_lines(records)
    return valid_records(lines), rejected_lines(lines)


def csv_records(df: DataFrame) -> DataFrame:
    """Rows read with ``CSV_FORMAT``, with their empty texts, file path and modification time."""
    text = [F.when(F.col(f.name) != _EMPTY_TEXT, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name) for f in RECORD_SCHEMA.fields]
    return df.select(*text, F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("file_modified_at"))


def name_under(folder: str, path_col: str) -> Column:
    """A file's name relative to ``folder``, from its path as Spark reports it."""
    inside = re.escape(urlsplit(folder).path.rstrip("/") + "/")
    # Only the percent signs are escapes here; a plus sign is part of the name.
    path = F.url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, f"^.*?{inside}", "")


def csv_scan(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read landed CSV files with a header and the declared record schema.

    Nothing is inferred.  Each row carries its file path, 1-based line
    number within the file and the file's modification time, from the
    scan's ``_metadata`` column.  Line numbers need a file to be read as one
    split, so CSV files are not split across tasks.
    """
    df = (
        spark.read.schema(RECORD_SCHEMA)
        .options(**CSV_FORMAT)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", recursive)
        .csv(path)
    )
    return number_lines(csv_records(df))


def number_lines(rows: DataFrame) -> DataFrame:
    """Add ``file_row``, the 1-based data line within its file, when it is missing.

    Each file is read as one split in line order, so numbering by the read
    order within a file gives its line numbers.  A window per file holds at
    most one file's lines.
    """
    if "file_row" in rows.columns:
        return rows.select(*[f.name for f in LANDED_SCHEMA.fields])
    from pyspark.sql import Window

    w = Window.partitionBy("source_file").orderBy(F.monotonically_increasing_id())
    return rows.withColumn("file_row", F.row_number().over(w).cast("int")).select(
        *[f.name for f in LANDED_SCHEMA.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
