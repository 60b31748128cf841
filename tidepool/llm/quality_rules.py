"""Rule-based document quality with verdicts on whole hosts.

Every document is measured on its own; a host that fails the document rules
far too often takes its passing documents with it.  A host's failure rate is
shrunk towards the corpus rate by a beta prior fitted to all hosts, so a host
with a handful of documents is not condemned on a handful of failures.

All work is column expressions and SQL operations.  Null texts count as
empty.  Documents without a host are judged by the document rules alone.
Repeated rows are measured and counted once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import free_name, let

BLANK = "[ \\t\\n\\x0b\\f\\r]"
WORD_CHAR = "[^ \\t\\n\\x0b\\f\\r]"
SYMBOL = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, BLANK + "+"), "")


def fails_rules(n_words: Column, n_repeat_words: Column, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """True for a text that is too short or mostly repeats itself."""
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_pct * n_words)


def measure(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """``docs`` with one struct column ``into`` of the measures and ``base_failed``.

    An input column of that name is replaced.  Three-word windows are found
    again by their hashes: every window's position is packed into the low bits
    of its hash, so that equal windows are neighbours in one sorted array of
    numbers, and the starts of repeated windows are read off it.  Each step is
    a column of its own, because an expression inlined into a lambda function
    would be evaluated once per array element.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    scratch = [free_name(docs, n) for n in ("words", "hashes", "low", "high", "keys", "starts")]
    words, hashes, low, high, keys, starts = scratch
    found = docs.withColumn(words, words_of(whole))
    found = found.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    found = found.withColumn(low, F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words).cast("long")))) - 1)
    found = found.withColumn(high, F.lit(2**63 - 1).bitwiseXOR(F.col(low)))
    found = found.withColumn(keys, F.sort_array(F.slice(F.transform(
        hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(F.col(high)) + i),
        1, F.greatest(F.size(words) - 2, F.lit(0)))))
    found = found.withColumn(starts, F.array_union(
        F.filter(keys, lambda k, i: k.bitwiseXOR(F.get(keys, i + 1)) <= F.col(low)),
        F.filter(keys, lambda k, i: k.bitwiseXOR(F.get(keys, i - 1)) <= F.col(low))))
    found = found.withColumn(starts, F.sort_array(F.transform(starts, lambda k: k.bitwiseAND(F.col(low)))))
    covered = F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(3), F.get(starts, i + 1) - p)),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD_CHAR))
    found = found.withColumn(into, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.size(F.split(whole, SYMBOL)) - 1).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))).drop(*scratch)
    failed = fails_rules(F.col(into).n_words, F.col(into).n_repeat_words)
    return found.withColumn(into, F.col(into).withField("base_failed", failed))


def host_rates(judged: DataFrame, host: str, failed: Column) -> DataFrame:
    """(host, n_docs, n_failed, rate): failure rates of all hosts, shrunk by an empirical beta prior.

    The prior's mean is the corpus failure rate; its weight comes from how much
    the hosts' rates spread beyond what counting noise explains (method of
    moments).  Hosts that do not differ beyond noise all get the corpus rate.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    hosts = materialize(hosts)
    p, k, n, squares, n2 = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"), F.count(F.lit(1)), F.sum("n_docs"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")),
        F.sum(F.col("n_docs").cast("double") * F.col("n_docs"))).first()
    if not k or p in (0.0, 1.0) or k == 1:
        return hosts.withColumn("rate", F.lit(float(p or 0.0)))
    between = (squares - n * p * p - (k - 1) * p * (1 - p)) / (n - n2 / n)
    weight = max(p * (1 - p) / between - 1, 0.0) if between > 0 else float("inf")
    if weight == float("inf"):
        return hosts.withColumn("rate", F.lit(float(p)))
    return hosts.withColumn("rate", (F.col("n_failed") + weight * p) / (F.col("n_docs") + weight))


def judge(docs: DataFrame, judged: DataFrame | None = None, host: str = "source", text: str = "text",
          max_rate: float = 0.5, into: str = "rules") -> DataFrame:
    """``docs`` with the struct ``into``: the measures, ``host_rate`` and the verdict ``kept``.

    ``judged`` may hold the same rows already measured; else texts are measured
    once for the host rates and once for the result, so that no text is shuffled.
    Host counts are written out before the join, which lets adaptive execution
    spread a host that holds a large share of all documents over several tasks.
    """
    judged = measure(docs, text, into) if judged is None else judged
    rates = host_rates(judged, host, F.col(into).base_failed)
    key, rate = free_name(judged, "of_host"), free_name(judged, "host_rate")
    found = judged.join(rates.select(F.col("host").alias(key), F.col("rate").alias(rate)),
                        F.col(host) == F.col(key), "left")
    kept = ~F.col(into).base_failed & (F.coalesce(F.col(rate), F.lit(0.0)) <= max_rate)
    return found.withColumn(into, F.col(into).withField("host_rate", F.col(rate)).withField("kept", kept)
                            ).drop(key, rate)


def keep_passing(docs: DataFrame, id_col: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host does, with their columns as they are.

    Texts are measured once; the ids of rejected documents are then taken out.
    Rows that repeat an id stay or go together, rows without one stay.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    measured = materialize(measure(rows).select("doc_id", "host", "rules"))
    rejected, key = judge(measured, judged=measured, host="host").where("not rules.kept"), free_name(docs, "rejected")
    return docs.join(rejected.select(F.col("doc_id").alias(key)), F.col(id_col) == F.col(key), "left_anti")
