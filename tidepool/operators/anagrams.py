"""Anagram grouping of word lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import anagram_signature
from .ordering import number_rows


def anagram_keys(lines: DataFrame) -> DataFrame:
    """(line_no, word, signature): the line exactly as stored and its sorted code points."""
    return lines.select("line_no", F.col("line").alias("word"), anagram_signature("line").alias("signature"))


def anagram_groups(keys: DataFrame) -> DataFrame:
    """(signature, n, members) with members sorted by code point, repeats kept.

    Lines are first counted per (signature, word) with map-side combining, so
    a heavily repeated line travels as one row with a count; members are then
    rebuilt from the sorted distinct words and their counts.
    """
    per_word = keys.groupBy("signature", "word").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_word.groupBy("signature").agg(
        F.sum("c").alias("n"),
        F.array_sort(F.collect_list(F.struct("word", "c"))).alias("_wc"))
    members = F.flatten(F.transform("_wc", lambda x: F.array_repeat(x["word"], x["c"].cast("int"))))
    return grouped.select("signature", F.col("n").cast("bigint").alias("n"), members.alias("members"))


def ranked_anagram_groups(groups: DataFrame) -> DataFrame:
    """(rank, n, line): groups by size descending, then signature; line is the
    members each followed by one space."""
    ranked = number_rows(groups, [F.desc("n"), F.asc("signature")], start=1, name="rank")
    line = F.concat(F.array_join("members", " "), F.lit(" "))
    return ranked.select("rank", "n", line.alias("line"))
