"""From landed CSV files to the record topic, each file once and in order.

``CsvPublisher`` is the ``foreachBatch`` handler of a stream of landed files
(``sources.landed_csv_stream``).  Valid lines become numbered messages in an outbox
table; lines without a customer id go to a table of rejects.  Messages are numbered
without gaps by the files' modification time, then name, then line.  Files that land
later continue the numbering.

Both tables and the next free number are keyed by the batch, so a batch that runs
again after a stop writes the same again.  The stream's checkpoint knows which files
were read: a file delivered again under its path is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ordering import with_group_position
from ..sources import landed, messages

ORDER = ["file_modified_at", "source_file", "file_row"]


@dataclass
class CsvPublisher:
    """Publishes the records of CSV files under ``landing``; tables go to ``out_dir``.

    With ``servers`` each batch is also sent to the topic.  Like every sink without
    transactions, the topic can get a batch twice if a stop falls between sending and
    the checkpoint; the outbox has each message once.
    """

    spark: SparkSession
    landing: str
    out_dir: str
    servers: str | None = None
    topic: str = "customer-records"

    def _store(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = f"{self.out_dir}/{table}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _next_offset(self, batch_id: int) -> int:
        """The number after the last message of the batches before this one."""
        if batch_id == 0:
            return 0
        return self.spark.read.parquet(f"{self.out_dir}/next_offset/batch_id={batch_id - 1}").first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        named = landed.number_lines(batch).withColumn("source_file", landed.name_under(self.landing, "source_file"))
        lines = named.persist()
        try:
            valid = lines.filter(landed.has_key()).withColumn("customer_id", landed.trimmed_id()).select(
                *ORDER, messages.message_text().alias("value"))
            start = self._next_offset(batch_id)
            placed = with_group_position(valid, [], [F.col(c) for c in ORDER], "place")
            stored = self._store(placed.select((F.col("place") + (start - 1)).alias("msg_offset"), "source_file",
                                               F.col("file_row").alias("line"), "value"), "messages", batch_id)
            self._store(landed.rejected_lines(lines), "rejects", batch_id)
        finally:
            lines.unpersist()
        if self.servers:
            messages.publish(stored.sort("msg_offset"), self.servers, self.topic)
        end = stored.agg(F.coalesce(F.max("msg_offset") + 1, F.lit(start)).cast("bigint").alias("next_offset"))
        self._store(end, "next_offset", batch_id)

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/messages").select("msg_offset", "source_file", "line", "value")

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/rejects").drop("batch_id")
