"""Directed link lists as text: ``src<whitespace>dst[<whitespace>extra...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE_TAB = "[ \\t]"


def parse_link_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_no, line)`` rows into typed links.

    Empty, whitespace-only and '#'-prefixed lines are comments and vanish.
    Other lines are trimmed and split at runs of spaces and tabs; the first two
    fields must be ASCII digit strings that fit a signed 64-bit integer.
    Returns ``(links(line_no, src, dst), quarantine(line_no, line))``; repeated
    links and self-loops are kept.
    """
    line = F.col("line")
    comment = line.rlike("^[ \\t\\n\\x0B\\f\\r]*$") | line.startswith("#")
    body = F.regexp_replace(line, f"^{_SPACE_TAB}+|{_SPACE_TAB}+$", "")
    fields = F.split(body, f"{_SPACE_TAB}+")
    parsed = lines.where(~comment).select(
        "line_no", "line",
        F.get(fields, 0).alias("_s"), F.get(fields, 1).alias("_d"))
    src = F.when(F.col("_s").rlike("^[0-9]+\\z"), F.col("_s").try_cast("bigint"))
    dst = F.when(F.col("_d").rlike("^[0-9]+\\z"), F.col("_d").try_cast("bigint"))
    typed = parsed.select("line_no", "line", src.alias("src"), dst.alias("dst"))
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return (typed.where(ok).select("line_no", "src", "dst"),
            typed.where(~ok).select("line_no", "line"))


def read_link_file(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a link list stored as text files (``src<whitespace>dst`` lines)."""
    from .lines import read_lines
    return parse_link_lines(read_lines(spark, path))
