"""Where jobs keep their state: checkpoints, model versions and output tables.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor can read it after a loss.  The
library never invents a machine-local folder: a job that needs state fails
clearly when the session names no such folder.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_threads = ThreadPoolExecutor(8)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs keep checkpoints and tables "
            "in that shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "churnlens", job, uuid.uuid4().hex)


def _file(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as it knows it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder of that path."""
    files, file = _file(spark, path)
    return files.exists(file)


def changed_at(spark: SparkSession, path: str) -> int:
    """When files were last added to or taken from a folder, in milliseconds; 0 where the storage doesn't tell."""
    files, folder = _file(spark, path)
    return files.getFileStatus(folder).getModificationTime()


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A job's own Parquet table, or None before its first write has finished; other failures are raised."""
    files, folder = _file(spark, path)
    if not files.exists(folder):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_row(spark: SparkSession, table: str, values: tuple, schema: str, keys: tuple = ("batch_id",), name: str = "row") -> None:
    """Log one row in a Parquet table partitioned by ``keys``; it replaces the row of the same keys and name.

    A job for a single row would take longer than all else that is done with it.
    """
    row = dict(zip(StructType.fromDDL(schema).names, values, strict=True))
    folder = "/".join([table.rstrip("/"), *(f"{k}={row[k]}" for k in keys)])
    fields = StructType([f for f in StructType.fromDDL(schema).fields if f.name not in keys])
    content = io.BytesIO()
    pq.write_table(pa.Table.from_pylist([{f.name: row[f.name] for f in fields}], schema=to_arrow_schema(fields)), content)
    files, target = _file(spark, f"{folder}/{name}.parquet")

    def write(path) -> None:
        out = files.create(path, True)
        try:
            out.write(content.getvalue())
        finally:
            out.close()

    # Readers skip names with a dot in front, so they never meet half a file.
    part = _file(spark, f"{folder}/.{name}.parquet")[1]
    write(part)
    if not files.rename(part, target):
        write(target)


def beside(spark: SparkSession, work: Callable) -> Future:
    """Start ``work`` in another thread: small Spark jobs leave most of the cluster idle, so others can run meanwhile."""
    return _threads.submit(inheritable_thread_target(spark)(work))


def folder_value(batch_id: int) -> Column:
    """A batch id that only names the folder of a partitioned table.

    It is text, since Spark writes numbers into the code that it generates and would
    compile the same work again for every batch.
    """
    return F.lit(str(batch_id))
