"""Files of own formats in the shared storage that Spark uses.

Spark resolves a path without a scheme against the cluster's default file
system; tasks that write such files themselves have to end up in the same place.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def shared_uri(spark: SparkSession, path: str) -> str:
    """A folder's full address, as Spark resolves it."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full address, and the path in it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":  # Hadoop writes one slash where others write three
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)
