"""Conversation tries, hard negatives and token counts against plain brute-force versions.

All conversations, vectors and texts are made up for these tests.
"""

import collections
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import bpe, hard_negatives, prefix_trie, token_counts

TURNS = "conv_id long, turn long, role string, text string, digest string, h1 string"


def plain_trie(rows):
    """The trie's rows, from whole turn sequences in memory."""
    said = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(f"{len(role)} {role}{text}".encode()).hexdigest()[:32]
        said[conv].append((turn is not None, turn or 0, digest, role, text))
    said = {c: [t[3:] for t in sorted(turns)] for c, turns in said.items()}
    members = collections.defaultdict(list)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    found = []
    for node, convs in members.items():
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                      sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below(node)),
                      sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def turn_rows(seed, convs=60, longest=9):
    rnd = random.Random(seed)
    rows = [(c, t, rnd.choice(["user", None, ""]), rnd.choice(["yes", "no", "so so", None]), "x", "y")
            for c in range(-3, convs) for t in range(rnd.randint(1, longest))]
    # A repeated conversation, a repeated row, and turns without a number.
    return rows + [(900 + i, *r[1:]) for i in range(20) for r in rows if r[0] == 5] + rows[:2] + [(7, None, "user", "hm", "", "")] * 2


@pytest.mark.parametrize("piece", [1, 7, 100, None])
def test_trie_matches_whole_sequences(spark, piece):
    rows = turn_rows(3)
    digests = prefix_trie.turn_digests(spark.createDataFrame(rows, TURNS).repartition(3))
    got = prefix_trie.conversation_trie(digests, piece=piece).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(rows)


def test_one_long_conversation_is_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 64)
    turns = spark.range(3000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                     F.lit("two words").alias("text"))
    turns = turns.union(turns.where("turn < 1000").withColumn("conv_id", F.lit(2)))
    got = {r.depth: r for r in prefix_trie.conversation_trie(prefix_trie.turn_digests(turns), piece=100).collect()}
    assert len(got) == 3001 and all(r.n_leaves == 1 and r.conv_id == 1 for r in got.values())
    assert all(got[d].saved_tokens == 2 * (1001 - max(d, 1)) * (d <= 1000) for d in got)


def test_trie_without_turns(spark):
    nothing = prefix_trie.turn_digests(spark.createDataFrame([(None, 1, "user", "a", "", "")], TURNS))
    assert prefix_trie.conversation_trie(nothing).count() == 0
    silent = spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")
    [root] = prefix_trie.conversation_trie(nothing, silent).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())


def test_centroid_sums_of_random_forests():
    rnd = np.random.default_rng(2)
    for n in (1, 2, 50, 400):
        for reach in (1, 3, n):
            parent = np.array([i - 1 - rnd.integers(0, min(i, reach)) if i and rnd.random() > 0.02 else -1 for i in range(n)])
            values, own = rnd.integers(0, 9, (n, 2)), rnd.integers(1, 5, n)
            sums, size = values.copy(), own.copy()
            for i in range(n - 1, 0, -1):
                if parent[i] >= 0:
                    sums[parent[i]] += sums[i]
                    size[parent[i]] += size[i]
            assert (prefix_trie.centroid_sums(parent, size, values) == sums).all()


def plain_negatives(rows, k=5):
    usable = [(v, l, np.floor(256 * np.array(x)).astype(np.int64)) for v, x, l in rows
              if l is not None and x is not None and None not in x and np.isfinite(x).all()]
    found = []
    for a, label, q in usable:
        if a % 10:
            continue
        ranked = sorted((-int(q @ x), v, l) for v, l, x in usable if v != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:k]:
            fits = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:k]
            found += [(a, positive, i, v, -p, -s) for i, (s, v, _) in enumerate(fits, 1)]
    return sorted(found)


def vector_rows():
    """Loose vectors, a dense group over several labels with many ties, and unusable ones."""
    rnd = np.random.default_rng(4)
    centre = rnd.normal(size=8)
    rows = [(i, list(map(float, rnd.normal(size=8))), i % 4) for i in range(300)]
    rows += [(i, list(map(float, centre + rnd.integers(0, 2, 8) / 64)), i % 3) for i in range(300, 800)]
    rows += [(1000, None, 1), (1010, [1.0, None] + [0.0] * 6, 1), (1020, [float("nan")] * 8, 1), (1030, [1.0] * 8, None),
             (1040, [float("inf")] * 8, 2), (1050, [0.0] * 8, 2)]
    return rows


@pytest.mark.parametrize("block", [7, 50_000])
def test_negatives_match_a_full_comparison(spark, block):
    vectors = spark.createDataFrame([(*r, 1, 2) for r in vector_rows()],
                                    "vec_id long, embedding array<double>, label int, v int, x int").repartition(3)
    got = hard_negatives.hard_negatives(vectors, F.col("v") % 10 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == plain_negatives(vector_rows())


def test_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(none, F.col("v") % 10 == 0).count() == 0


def test_search_leaves_out_far_balls():
    """A query near one of many dense groups scores few rows of the others."""
    rnd = np.random.default_rng(6)
    x = np.repeat(rnd.normal(size=(20, 16)) * 3000, 200, axis=0).astype(np.int64) + rnd.integers(0, 9, (4000, 16))
    tree, scored = hard_negatives.CoverTree(x[rnd.permutation(4000)]), 0
    product = hard_negatives.products

    def counted(a, b, largest):
        nonlocal scored
        scored += len(a) * len(b)
        return product(a, b, largest)

    hard_negatives.products = counted
    try:
        asked = {"x": x[:1], "anchor": np.array([-1]), "label": np.array([0]), "low": np.array([1]), "high": np.array([1 << 60])}
        _, _, scores = hard_negatives.best_matches(tree, np.arange(4000), np.zeros(4000, int), asked, True, 5)
    finally:
        hard_negatives.products = product
    assert scores.tolist() == sorted((x @ x[0]).tolist())[::-1][:5] and scored < 1500


def test_many_queries_are_scored_in_bounded_memory():
    rnd = np.random.default_rng(9)
    x = rnd.integers(-99, 99, (2000, 8))
    tree, n = hard_negatives.CoverTree(x), 5000
    asked = {"x": rnd.integers(-99, 99, (n, 8)), "anchor": np.full(n, -1), "label": np.zeros(n, int),
             "low": np.full(n, -(1 << 60)), "high": np.full(n, 1 << 60)}
    tracemalloc.start()
    try:
        _, _, scores = hard_negatives.best_matches(tree, np.arange(2000), np.zeros(2000, int), asked, True, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores.reshape(n, 5).tolist() == np.sort(asked["x"] @ x.T, axis=1)[:, :-6:-1].tolist()
    assert peak < 60e6


def odd_texts():
    rnd = random.Random(8)
    letters = "aabstmdrvelE''  \n\t 1²½!,.— éñß中　​😀٣\x00\x85 "
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    wide = lambda: chr(rnd.choice([rnd.randrange(32, 127), rnd.randrange(0x80, 0x3000), rnd.randrange(0xE000, 0x20000)]))
    texts += ["".join(wide() for _ in range(30)) for _ in range(1000)]
    return texts + ["<|endoftext|>a <|endoftext|> ", " \n<|endoftext|>  x<|endo", "a" * 50_001, "'" * 999, "  " * 5000 + "x",
                    "ab -=" * 9999, "", None]


def test_token_counts_match_the_library(spark):
    path = bpe.default_tokenizer()
    texts = odd_texts()
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs.repartition(3), path).collect()}
    assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, want))}


def test_counts_do_not_depend_on_where_texts_are_cut():
    path = bpe.default_tokenizer()
    texts = odd_texts()[:500]
    whole = token_counts.TokenCounter(path)
    small = token_counts.TokenCounter(path, max_words=100, block=300)
    small.splitter.chunk, small.words.max_moves = 3, 500
    assert whole.count(texts).tolist() == small.count(texts).tolist()
