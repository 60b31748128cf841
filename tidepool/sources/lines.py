"""Plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import number_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, untrimmed: (line_no, line), line_no from 0 without gaps.

    File order is (file path, split start, place in the split); the place is
    taken from ``monotonically_increasing_id`` in the scan itself, so it
    follows the reader's order inside each split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"))
    return number_rows(raw, ["_f", "_b", "_m"], name="line_no").select("line_no", "line")


def write_text(df: DataFrame, path: str, column: str = "line", order_by=None) -> None:
    """Write one string column as text files.  With ``order_by`` the part files
    follow that global order (a range-partitioned sort, not a single task)."""
    out = df.orderBy(*order_by) if order_by is not None else df
    out.select(column).write.mode("errorifexists").text(path)
