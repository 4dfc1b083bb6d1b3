"""Publish landing files to the message topic, each file once.

The topic is a folder of envelope files, one subfolder per import, that the
ingest job reads as a stream.  A message's id is its file and line, so it is
the same however often an import is tried, and an import whose messages are
complete is never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.sources.files import import_messages, numbered_lines, stream_lines
from eventlake.sources.paths import path_exists
from eventlake.sources.tables import ENVELOPE_SCHEMA, read_table
from eventlake.streaming.runner import run_folder

IMPORT_LOG = "file_path string, import bigint"
#: Seconds between two looks at the landing folder.
POLL_SECONDS = 120


class ImportJob:
    """Imports landing files into ``root/topic``: a watched folder by :meth:`stream`, given lines by :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str, encoding: str = "UTF-8"):
        self.spark, self.encoding = spark, encoding
        self.topic, self.log, self.checkpoint = f"{root}/topic", f"{root}/imported", f"{root}/checkpoint"

    def _write(self, lines: DataFrame, name: str) -> None:
        """Write one import's messages, unless an earlier attempt finished them."""
        if self._complete(name):
            return
        place = F.concat_ws(":", "file_path", F.format_string("%012d", "line_no"))
        messages = import_messages(lines, encoding=self.encoding)
        messages = messages.select(place.alias("message_id"), F.current_timestamp().alias("publish_ts"), "attributes", "payload")
        messages.write.mode("overwrite").parquet(f"{self.topic}/{name}")

    def _complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.topic}/{name}/_SUCCESS")

    def stream(
        self, folder: str, glob: str = "*", trigger_seconds: int = POLL_SECONDS, available_now: bool = False
    ) -> StreamingQuery:
        """Watch ``folder`` and publish the lines of each new file; a restarted stream goes on where it stopped."""

        def publish(batch: DataFrame, batch_id: int) -> None:
            self._write(numbered_lines(batch), f"stream-{batch_id}")

        # The checkpoint lies beside the topic, so batch numbers and what they wrote belong together.
        writer = stream_lines(self.spark, folder, glob).writeStream.foreachBatch(publish).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()

    def publish(self, lines: DataFrame) -> None:
        """Publish numbered lines (``file_path, modified_ts, line_no, line``) of all files that no earlier call published."""
        number = 0
        if path_exists(self.spark, self.log):
            number = (self._imported().agg(F.max("import")).first()[0] or 0) + 1
        if self._complete(f"import-{number}"):
            # The last call stopped before it could note its files.
            self._note(self.spark.read.parquet(f"{self.topic}/import-{number}").select(F.expr("left(message_id, length(message_id) - 13)")), number)
            number += 1
        if number:
            lines = lines.join(self._imported().select("file_path").distinct(), "file_path", "left_anti")
        self._write(lines, f"import-{number}")
        self._note(lines.select("file_path"), number)

    def _imported(self) -> DataFrame:
        return self.spark.read.schema(IMPORT_LOG).parquet(self.log)

    def _note(self, files: DataFrame, number: int) -> None:
        files = files.toDF("file_path").distinct().withColumn("import", F.lit(number).cast("bigint"))
        files.write.mode("append").parquet(self.log)

    def messages(self) -> DataFrame:
        """Everything published so far."""
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{self.topic}/*")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic after all landing files were imported."""
    job = ImportJob(spark, run_folder(spark, "import"))
    job.publish(read_table(spark, tables_dir, "import_lines"))
    return job.messages()
