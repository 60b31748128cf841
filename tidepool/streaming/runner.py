"""Running streams to completion and publishing their results.

Every sink here is checkpointed, so a restarted query resumes from the last
committed batch: file sources remember which files they have read, and
``foreachBatch`` writers put each batch in a folder named after its batch id,
so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a file stream (schema taken from the table).

    The table may be one file or a folder of part files.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file stream watches folders: for a table in one file, its own folder with only that name let in.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder of that name exists in the storage the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def table_partitions(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Number of file splits of a table: a size-proportional partition count."""
    return max(1, spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").rdd.getNumPartitions())


def start_with_partitions(spark: SparkSession, partitions: int | None, start: Callable[[], StreamingQuery]):
    """Start a query with ``partitions`` shuffle (and state) partitions.

    A streaming query keeps the partition count of its stateful operators in
    its checkpoint from the first run on; the query plans with a copy of the
    session taken at start, so the session's own setting is restored at once.
    """
    if not partitions:
        return start()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _trigger(writer, every: str | None):
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def append_to_parquet(df: DataFrame, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder (exactly-once file sink).  ``every`` is a
    processing-time trigger such as '10 seconds'; None drains what is available."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), every).start()


def append_delimited(df: DataFrame, path: str, checkpoint: str, every: str | None = None,
                     rows_per_file: int = 100_000) -> StreamingQuery:
    """Append rows to rolling delimited text files (exactly-once file sink):
    a new file at least every ``rows_per_file`` rows; fields holding newlines,
    quotes or commas are quoted."""
    w = (df.writeStream.format("csv").option("path", path).option("checkpointLocation", checkpoint)
           .option("maxRecordsPerFile", rows_per_file).option("header", "false"))
    return _trigger(w.outputMode("append"), every).start()


def collect_until(df: DataFrame, path: str, checkpoint: str, limit: int, every: str | None = None,
                  poll_s: float = 1.0) -> StreamingQuery:
    """Append at most ``limit`` rows of a stream to delimited files, then stop.

    The streaming ``limit`` is kept in the checkpoint, so a restarted
    collection never writes more than ``limit`` rows in total; the query is
    stopped once the sink holds them all.
    """
    q = append_delimited(df.limit(limit), path, checkpoint, every)
    if every is None:
        return q
    import time
    # Count committed output (the file sink's log lists only committed files);
    # sink progress metrics are not reported by every sink.
    reader = df.sparkSession.read.schema(df.schema).option("multiLine", "true")
    while q.isActive:
        time.sleep(poll_s)
        try:
            done = reader.csv(path).count()
        except Exception:
            done = 0
        if done >= limit:
            q.stop()
    return q


def write_batches(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  every: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
           .foreachBatch(handler))
    return _trigger(w, every).start()


def write_split_batches(stream: DataFrame, split, output_dir: str, names: tuple[str, str],
                        every: str | None = None) -> StreamingQuery:
    """Run ``split(batch) -> (kept, set_aside)`` on every micro-batch and write
    the two parts to ``<output_dir>/<names[0]>`` and ``<output_dir>/<names[1]>``
    (per-batch folders, replay-safe).  The batch is cached for the two writes."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept, aside = split(batch)
        write_batch(kept, f"{output_dir}/{names[0]}", batch_id)
        write_batch(aside, f"{output_dir}/{names[1]}", batch_id)
        batch.unpersist()

    return write_batches(stream, f"{output_dir}/_checkpoint", handler, every=every)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Idempotent per-batch write: a replayed batch replaces its own folder."""
    batch.write.mode("overwrite").format(fmt).options(**options).save(batch_folder(path, batch_id))


def publish_snapshot(df: DataFrame, target: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Publish the whole result table (complete mode) after every trigger.

    Each trigger writes a full snapshot to ``target/batch=<id>``; readers take
    the folder with the highest batch id (``read_latest_snapshot``).
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return write_batches(df, checkpoint, handler, every=every, output_mode="complete")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (the batch column dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*")
    return df.drop("batch")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, none if it does not exist."""
    if not is_folder(spark, path):
        return []
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(place)]


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches written under ``path``, ascending."""
    return sorted(int(n.split("=", 1)[1]) for n in folder_names(spark, path) if n.startswith("batch="))


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The most recent snapshot written by ``publish_snapshot``."""
    return spark.read.parquet(batch_folder(path, batch_ids(spark, path)[-1]))


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise failures."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
