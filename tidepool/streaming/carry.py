"""Stream jobs that carry tables from one micro-batch to the next.

A job is a function ``step(batch, turn)``.  It reads what earlier batches left
through ``turn``, and writes tables to carry on and rows for the sinks.  All of
it goes into folders named after the batch, so a batch that is repeated after a
failure replaces its own output in every sink at once, and nothing is lost or
there twice.

When the input has ended, ``close`` runs the step once more with
``turn.closing`` set, to report what is still open.  These rows are filed under
the number of the batch to come, and no carried table is changed.  If more input
arrives later, that batch replaces them and the job goes on as if it had never
been closed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .runner import batch_folder, batch_ids, folder_names, is_folder, write_batch, write_batches


@dataclass
class Turn:
    """One micro-batch's view of the job's folder."""

    spark: SparkSession
    folder: str
    number: int
    closing: bool = False

    def carried(self, name: str, schema: str) -> DataFrame:
        """The table that the previous batch left, empty before the first."""
        return self._read(name, schema, F.col("batch") == self.number - 1)

    def earlier(self, name: str, schema: str) -> DataFrame:
        """The tables that all previous batches left, in one."""
        return self._read(name, schema, F.col("batch") < self.number)

    def _read(self, name: str, schema: str, which: F.Column) -> DataFrame:
        path = f"{self.folder}/carried/{name}"
        if not is_folder(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, batch int").parquet(path).where(which).drop("batch")

    def carry(self, name: str, rows: DataFrame) -> DataFrame:
        """Leave a table to the batches that follow; returns it as written."""
        if self.closing:
            return rows
        path = f"{self.folder}/carried/{name}"
        write_batch(rows, path, self.number)
        return self.spark.read.schema(rows.schema).parquet(batch_folder(path, self.number))

    def emit(self, name: str, rows: DataFrame, fmt: str = "parquet", **options) -> None:
        """Write rows to a sink."""
        write_batch(rows, f"{self.folder}/{name}", self.number, fmt, **options)


Step = Callable[[DataFrame, Turn], None]


def start(stream: DataFrame, folder: str, step: Step, every: str | None = None) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``stream``."""
    return write_batches(stream, f"{folder}/checkpoint",
                         lambda batch, number: step(batch, Turn(batch.sparkSession, folder, number)), every=every)


def close(spark: SparkSession, folder: str, step: Step, empty: DataFrame) -> None:
    """Report what is open after the last batch of a stopped job; ``empty`` has the stream's columns and no rows."""
    carried = f"{folder}/carried"
    done = [i for name in folder_names(spark, carried) for i in batch_ids(spark, f"{carried}/{name}")]
    step(empty, Turn(spark, folder, max(done, default=-1) + 1, closing=True))

