"""Tables that are replaced as a whole, without a moment in which they are missing.

A replacement is written to a folder of its own.  Only when all of it is there, a
marker file makes it the current version; creating that file is one atomic step.
Whoever reads the table takes the newest marked version, so a run that stops
before the switch leaves the old table in place, whole.

    <table>.versions/claimed/00000002     number taken by a run
    <table>.versions/data/00000002/...    its rows
    <table>.versions/finished/00000002    the switch

Earlier versions stay, for jobs that still read them.  One job at a time may
replace a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """The table at ``folder``; before its first replacement it is the Parquet table at ``origin``."""

    def __init__(self, spark: SparkSession, folder: str, origin: str, schema: StructType | None = None):
        self.spark, self.folder, self.origin, self.schema = spark, folder, origin, schema

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbers(self, kind: str) -> list[int]:
        files, path = self._files(), self._path(kind)
        return sorted(int(f.getPath().getName()) for f in files.listStatus(path)) if files.exists(path) else []

    def current(self) -> str:
        """Where the rows of the current version lie."""
        finished = self._numbers("finished")
        return f"{self.folder}/data/{finished[-1]:08d}" if finished else self.origin

    def read(self) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self.current())

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Make ``rows`` the table; they may be read from it.

        ``partition_by`` names a column to partition the files by; a value with
        very many rows is spread over several tasks.
        """
        number = max(self._numbers("claimed"), default=0) + 1
        while not self._files().createNewFile(self._path("claimed", f"{number:08d}")):
            number += 1
        if partition_by is None:
            writer = rows.write
        else:
            writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.parquet(f"{self.folder}/data/{number:08d}")
        if not self._files().createNewFile(self._path("finished", f"{number:08d}")):
            raise RuntimeError(f"version {number} of {self.folder} was finished by another job")
