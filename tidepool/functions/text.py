"""String expressions: strict parsers, tokenizers and signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a regex class: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anagram_signature(word) -> Column:
    """The word's code points sorted ascending and concatenated.

    ``split(s, '')`` yields one element per code point (supplementary
    characters stay whole) and string order is UTF-8 byte order, which is
    code-point order.
    """
    return F.array_join(F.array_sort(F.split(col_(word), "")), "")


def digit_id(c, max_digits: int = 18) -> Column:
    """Parse 1..max_digits ASCII digits as bigint, else null (no sign, no spaces)."""
    c = col_(c)
    return F.when(c.rlike(f"^[0-9]{{1,{max_digits}}}\\z"), c.try_cast("bigint"))


def strict_utc_timestamp(c) -> Column:
    """Parse exactly 'YYYY-MM-DD HH:MM:SS' as a UTC instant; null when the text
    has another shape or names no real date and time.  Independent of the
    session time zone."""
    c = col_(c)
    shaped = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(shaped, parsed)


def ascii_ws_tokens(text) -> Column:
    """Pieces of ``text`` between runs of ASCII whitespace, empty pieces removed."""
    return F.filter(F.split(col_(text), ASCII_WS + "+"), lambda t: t != F.lit(""))


def strip_one_hash(token) -> Column:
    """Remove one leading '#'."""
    return F.regexp_replace(col_(token), "^#", "")


def is_alphabetic(word) -> Column:
    """One or more characters, all Unicode alphabetic."""
    return col_(word).rlike("^\\p{IsAlphabetic}+\\z")


def seeded_hash(*parts) -> Column:
    """First eight hex digits of MD5('p1:p2:...') as an unsigned 32-bit value (bigint).

    Deterministic and independent of partitioning, so selections made with it
    are stable under replay and re-execution.
    """
    cols = [F.lit(p) if not isinstance(p, Column) else p for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
