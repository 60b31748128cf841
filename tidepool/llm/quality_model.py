"""Document quality from weak labels.

Several simple labellers look at every document and vote "bad", "good" or not
at all; people's reviews of quality and toxicity, where there are any, are two
labellers more.  No labeller is trusted outright: expectation-maximisation over the vote patterns
of all documents estimates how often each is right, and with that the
probability that a document is bad.  Junk and abuse are estimated apart, as
well-formed text can be abusive.  These probabilities train a linear scorer
over hashed words, which then judges every document, reviewed or not.

Which words are abusive is learned for each language from the reviews of
toxicity; without such reviews nothing is taken for abuse.

Vote patterns are counted over all documents.  The scorer is trained on a
random sample of at most about ``max_rows`` documents.

Null texts count as empty; a text without words gets no votes and is judged by
the scorer's other features alone.  An empty table gives an empty result.
"""

from __future__ import annotations

import operator
import string
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import free_name, map_batches

BAD, NONE, GOOD = 1, 0, -1
SYMBOLS = "#*$%&|<>!{}[]=_~^\\"
LABELLERS = ("symbols", "tables", "shouting", "stutter", "monotony", "prose", "insult", "abuse", "quality review",
             "toxicity review")
#: Places of the labellers that tell junk, and of those that tell abuse.
JUNK, ABUSE = [0, 1, 2, 3, 4, 5, 8], [6, 7, 9]


@dataclass
class Traits:
    """What labellers and scorer see of a text."""

    words: set[str]      # distinct lower-case words without punctuation around them
    symbols: float       # share of characters that are symbols
    bars: float          # share of words that are table bars
    upper: float         # share of words in capitals
    stutter: float       # share of words equal to the word before
    variety: float       # distinct words as a share of all
    size: int            # words


def traits(text: str) -> Traits:
    tokens = text.split()
    n = max(len(tokens), 1)
    raw = text.encode()
    distinct = {w.strip(string.punctuation) for w in set(text.lower().split())} - {""}
    return Traits(
        words=distinct,
        symbols=1 - len(raw.translate(None, SYMBOLS.encode())) / max(len(raw), 1),
        bars=tokens.count("|") / n,
        upper=sum(map(str.isupper, tokens)) / n,
        stutter=sum(map(operator.eq, tokens, tokens[1:])) / n,
        variety=len(distinct) / n,
        size=len(tokens))


def votes(t: Traits, insults: frozenset[str] = frozenset()) -> list[int]:
    """Votes of all labellers but the reviews, in the order of ``LABELLERS``.

    ``insults`` are the abusive words of the text's language; without any, no labeller votes on abuse.
    """
    if not t.size:
        return [NONE] * (len(LABELLERS) - 2)
    odd = [t.symbols > 0.05, t.bars > 0.1, t.upper > 0.4, t.stutter > 0.2,
           t.size >= 50 and t.variety < 0.15]
    plain = not any(odd) and t.symbols < 0.02 and t.upper < 0.2 and t.stutter < 0.05
    found = len(t.words & insults)
    insult = (BAD if found else GOOD) if insults else NONE
    return [BAD if o else NONE for o in odd] + [GOOD if plain else NONE, insult, BAD if found > 1 else NONE]


def features(t: Traits, bits: int) -> np.ndarray:
    """Sorted distinct buckets of a text's words and of its traits in coarse steps."""
    marks = [f"{name}={min(int(20 * getattr(t, name)), 10)}" for name in ("symbols", "bars", "upper", "stutter")]
    found = [zlib.crc32(w.encode()) for w in (*t.words, *marks)]
    return np.unique(np.array(found, np.int64) & ((1 << bits) - 1))


def _log_odds(p: np.ndarray | float) -> np.ndarray:
    return np.log(p / (1 - p))


def label_model(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.2,
                rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(accuracies, probability of "bad" per pattern) by expectation-maximisation.

    ``patterns`` has a row of votes for each pattern, ``counts`` its number of
    documents.  An accuracy is the share of a labeller's votes that are right,
    first for the votes "bad" of each labeller, then for their votes "good".
    """
    bad_votes, good_votes = patterns == BAD, patterns == GOOD
    cast = np.hstack([bad_votes, good_votes]).astype(np.float64)
    right, bad = np.full(cast.shape[1], 0.8), np.full(len(patterns), prior)
    for _ in range(rounds):
        # A vote moves the odds from those of any document to those of documents with that vote.
        even, (of_bad, of_good) = _log_odds(prior), np.split(_log_odds(right), 2)
        bad = 1 / (1 + np.exp(-(even + bad_votes @ (of_bad - even) - good_votes @ (of_good + even))))
        agree = np.hstack([bad_votes * bad[:, None], good_votes * (1 - bad[:, None])])
        right = np.clip((counts @ agree + 8) / (counts @ cast + 10), 0.55, 0.995)
        prior = float(np.clip(counts @ bad / max(counts.sum(), 1), 0.01, 0.5))
    return right, bad


def train(rows: list[np.ndarray], target: np.ndarray, bits: int, rounds: int = 150, rate: float = 0.1,
          decay: float = 1e-5, support: int = 10) -> np.ndarray:
    """Weights of a logistic scorer, the last one its bias.

    Buckets found in fewer than ``support`` rows keep weight zero, so rare words do not add noise.
    """
    width = 1 << bits
    weights, bias = np.zeros(width), 0.0
    if not rows:
        return np.append(weights, bias)
    at = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    known = np.bincount(at, minlength=width)[at] >= support
    at, row = at[known], row[known]
    used, at = np.unique(at, return_inverse=True)
    w, m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, rounds + 1):
        margin = np.bincount(row, w[at], minlength=len(rows)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.append(np.bincount(at, error[row], minlength=len(used)), error.sum()) / len(rows) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope * slope
        w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return np.append(weights, w[-1])


def _language(docs: DataFrame, lang: str) -> Column:
    return F.coalesce(F.col(lang).cast("string"), F.lit("")) if lang in docs.columns else F.lit("")


def abusive_words(docs: DataFrame, reviews: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                  least: int = 5, evidence: float = 12.0, max_reviews: int = 50_000,
                  seed: int = 11) -> dict[str, frozenset[str]]:
    """For each language, the words found almost only in documents reviewed as toxic.

    At least ``least`` toxic documents hold such a word, four times as many as
    others, and ``evidence`` is the least log-likelihood gained over chance.
    Of more than ``max_reviews`` reviews about that many are used, picked by a
    hash of the document, so that their ids can be sent to every task and the
    texts stay where they are.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: defaultdict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for t, language, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            for word in {"", *(w.strip(string.punctuation) for w in set((t or "").lower().split()))}:
                counts[language, word][toxic] += 1
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in zip(*((*k, *n) for k, n in counts.items()))], ["lang", "word", "clean", "toxic"])

    judged = reviews.where("toxic is not null")
    share = min(1.0, max_reviews / max(judged.count(), 1))
    reviewed = judged.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy(
        F.col("doc_id").cast("long").alias("reviewed_id")).agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(F.col(id_col).cast("long").alias("reviewed_id"), F.col(text).alias("text"),
                       _language(docs, lang).alias("lang")).join(F.broadcast(reviewed), "reviewed_id").select(
        "text", "lang", "toxic")
    counted = map_batches(rows, step, "lang string, word string, clean long, toxic long").groupBy("lang", "word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The empty word stands for all documents of a language.
    found = counted.where((F.col("word") == "") | (F.col("toxic") >= least) & (F.col("toxic") >= 4 * F.col("clean"))).collect()
    share = {r.lang: (r.toxic + 0.5) / (r.toxic + r.clean + 1) for r in found if not r.word}
    words = defaultdict(set)
    for r in found:
        n, chance = r.toxic + r.clean, share[r.lang]
        gain = r.toxic * np.log(r.toxic / n / chance) if r.toxic else 0.0
        gain += r.clean * np.log(r.clean / n / (1 - chance)) if r.clean else 0.0
        if r.word and r.toxic / n > chance and gain >= evidence:
            words[r.lang].add(r.word)
    return {language: frozenset(w) for language, w in words.items()}


def vote_table(docs: DataFrame, reviews: DataFrame | None, id_col: str = "doc_id", text: str = "text",
               lang: str = "lang") -> DataFrame:
    """(doc_id, votes): every document's votes; ``reviews`` has doc_id, quality and toxic."""
    insults = {} if reviews is None else abusive_words(docs, reviews, id_col, text, lang)
    sent = docs.sparkSession.sparkContext.broadcast(insults)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [votes(traits(t or ""), sent.value.get(language, frozenset()))
                 for t, language in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "votes"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text), _language(docs, lang))
    found = map_batches(rows, step, "doc_id long, votes array<int>")
    if reviews is None:
        return found.withColumn("votes", F.concat("votes", F.array(F.lit(NONE), F.lit(NONE))))
    reviewed = reviews.groupBy("doc_id").agg(F.array(
        F.max(F.when(F.col("quality") == 0, BAD).when(F.col("quality").isNotNull(), GOOD).otherwise(NONE)),
        F.max(F.when(F.col("toxic") == 1, BAD).when(F.col("toxic").isNotNull(), GOOD).otherwise(NONE))).alias("reviews"))
    unseen = F.array(F.lit(NONE), F.lit(NONE))
    return found.join(reviewed, "doc_id", "left").select(
        "doc_id", F.concat("votes", F.coalesce("reviews", unseen)).alias("votes"))


def fit(docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text: str = "text",
        max_rows: int = 20_000, bits: int = 18, seed: int = 7, lang: str = "lang") -> np.ndarray:
    """Weights of the scorer for ``score``; without a column ``lang`` all texts count as one language."""
    voted = materialize(vote_table(docs, reviews, id_col, text, lang))
    counted = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counted:
        return train([], np.array([]), bits)
    patterns = np.array([r.votes for r in counted], np.int64)
    counts, good = np.array([r.n for r in counted], np.float64), np.ones(len(patterns))
    for kind in (JUNK, ABUSE):
        if patterns[:, kind].any():
            good *= 1 - label_model(patterns[:, kind], counts)[1]
    bad = 1 - good
    chance = dict(zip((tuple(r.votes) for r in counted), bad))
    share = min(1.0, max_rows / sum(r.n for r in counted))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(traits(t or ""), bits).tolist() for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "at"])

    sample = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text)).where(
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = map_batches(sample, step, "doc_id long, at array<int>").join(voted, "doc_id").select("at", "votes").toArrow()
    target = np.array([chance[tuple(v)] for v in rows["votes"].to_pylist()])
    return train([np.array(a, np.int64) for a in rows["at"].to_pylist()], target, bits)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "p_bad") -> DataFrame:
    """``docs`` with a column ``into``: the scorer's probability that a document is bad.

    An input column of that name is replaced.
    """
    bits = (len(weights) - 1).bit_length() - 1
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def p_bad(texts: pd.Series) -> pd.Series:
        w = sent.value
        margins = np.array([w[features(traits(t or ""), bits)].sum() + w[-1] for t in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))), dtype="float64")

    return docs.withColumn(into, p_bad(F.col(text)))


def keep_good(docs: DataFrame, weights: np.ndarray, text: str = "text", max_bad: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the scorer does not reject, with their columns as they are."""
    name = free_name(docs, "p_bad")
    return score(docs, weights, text, into=name).where(F.col(name) <= max_bad).drop(name)
