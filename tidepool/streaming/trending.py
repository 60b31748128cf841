"""Words of landed posts, counted per interval while the stream runs.

Intervals still open when the input ends are not emitted; to close them in a
bounded run, land a post far in the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import posts as ops
from ..sources.posts import flatten_posts
from .runner import append_to_parquet


def start_interval_word_counts(landed: DataFrame, stopwords: DataFrame, output_dir: str,
                               delay: str = "10 minutes", size: str = "30 seconds", every: str | None = None):
    """Stream the filtered words of all posts, counted per ingestion interval;
    each interval is appended to ``<output_dir>/counts`` once, after the
    watermark passes it."""
    flat = flatten_posts(landed).withWatermark("ingested_at", delay).dropDuplicatesWithinWatermark(["post_id"])
    words = ops.drop_stopwords(ops.tokenize(flat.select("post_id", "text", "ingested_at"), "ingested_at"),
                               stopwords)
    counts = (words.groupBy(F.window("ingested_at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.col("w.start").alias("window_start"), "word", "n"))
    return append_to_parquet(counts, f"{output_dir}/counts", f"{output_dir}/_checkpoint", every)
