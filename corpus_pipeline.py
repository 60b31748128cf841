"""From documents to training sequences, in five stages.

Low-quality documents go first, then documents and sources that break the
quality rules; of near duplicates one document stays; passages found in several
documents stay in the first; what is left is packed into sequences.

Each stage takes (spark, docs, tables_dir) and all but the last return the
columns of ``docs``.  ``run`` writes every stage's result to shared storage and
reads it back, so that no stage is computed twice and a lost executor costs no
more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, packing, quality_model, quality_rules, simhash, suffix_dedup
from tidepool.session import fresh_dir, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weakly supervised classifier finds neither junk nor abusive."""
    return quality_model.keep_good(docs, quality_model.fit(docs, table(spark, tables_dir, "labels")))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that mostly do."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.keep_first(docs, shingle=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the 100-byte strings that start earlier in the corpus."""
    found = suffix_dedup.remove_repeats(docs)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of at most 2048 tokens."""
    return packing.pack(docs, bpe.default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
