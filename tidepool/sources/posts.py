"""Landed social posts: nested feed objects with a delivery time.

Posts can be delivered more than once; the earliest delivery (smallest
``ingested_at``) is the post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("user", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("friends_count", T.IntegerType())])),
])

FLAT_COLUMNS = ["post_id", "created_at", "ingested_at", "lang", "text", "hashtags", "user_id", "friends_count"]


def read_landed_json(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed post objects (JSON lines) with the declared nested schema."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One flat row per delivery: hashtags become their text values in order
    (null stays null); user id and friend count come out of ``user``."""
    return posts.select(
        "post_id", "created_at", "ingested_at", "lang", "text",
        F.transform("hashtags", lambda h: h["text"]).alias("hashtags"),
        F.col("user.user_id").alias("user_id"),
        F.col("user.friends_count").alias("friends_count"))


def earliest_delivery(flat: DataFrame) -> DataFrame:
    """One row per post_id, from its smallest ``ingested_at`` (partial
    aggregation: repeats are dropped before the shuffle)."""
    rest = [c for c in flat.columns if c not in ("post_id", "ingested_at")]
    first = flat.groupBy("post_id").agg(F.min(F.struct("ingested_at", *rest)).alias("_p"))
    return first.select("post_id", *[F.col(f"_p.{c}").alias(c) for c in ["ingested_at"] + rest]).select(
        *flat.columns)


def posts(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Flat posts, one per post_id (earliest delivery), from the landed table.

    ``columns`` limits the flat columns carried besides post_id and
    ingested_at, so the scan reads (and the de-duplicating shuffle moves)
    only those; nested fields such as the friend count are pruned too.
    """
    flat = flatten_posts(spark.read.parquet(f"{tables_dir.rstrip('/')}/posts.parquet"))
    if columns is not None:
        keep = ["post_id", "ingested_at"] + [c for c in FLAT_COLUMNS if c in columns and c not in
                                             ("post_id", "ingested_at")]
        flat = flat.select(*keep)
    return earliest_delivery(flat)
