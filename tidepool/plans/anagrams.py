"""Anagram and line-numbering jobs over the ``word_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anagrams as an
from ..operators.ordering import number_rows
from ..session import fresh_dir, table
from ..sources.lines import read_lines


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, row_no): gap-free 0-based position by line_no."""
    lines = table(spark, tables_dir, "word_lines").select("line_no")
    return number_rows(lines, ["line_no"], name="row_no")


def anagram_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, word, signature): every word line with its code points sorted."""
    return an.anagram_keys(table(spark, tables_dir, "word_lines"))


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(signature, n, members): word lines grouped by sorted code points, repeats kept."""
    return an.anagram_groups(an.anagram_keys(table(spark, tables_dir, "word_lines")))


def ranked_anagram_groups(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole anagram job: group the word lines, rank groups by size and write one
    text line per group in rank order."""
    ranked = an.ranked_anagram_groups(an.anagram_groups(an.anagram_keys(table(spark, tables_dir, "word_lines"))))
    out = output_dir or fresh_dir(spark, "anagrams")
    ranked.orderBy("rank").select("line").write.text(out)
    return ranked


def ranked_anagram_groups_from_text(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """The same job over a folder of plain text word lists."""
    ranked = an.ranked_anagram_groups(an.anagram_groups(an.anagram_keys(read_lines(spark, path))))
    ranked.orderBy("rank").select("line").write.text(output_path)
    return ranked


# DuckDB statements of the same results.

_SIG = "array_to_string(list_sort(regexp_extract_all(line, '(?s).')), '')"

NUMBER_LINES_SQL = "SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_no FROM word_lines"

ANAGRAM_KEYS_SQL = f"SELECT line_no, line AS word, {_SIG} AS signature FROM word_lines"

ANAGRAM_GROUPS_SQL = f"""
SELECT {_SIG} AS signature, count(*)::BIGINT AS n, list_sort(list(line)) AS members
FROM word_lines GROUP BY 1
"""

RANKED_ANAGRAM_GROUPS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, signature)::BIGINT AS rank, n,
       array_to_string(members, ' ') || ' ' AS line
FROM ({ANAGRAM_GROUPS_SQL})
"""
