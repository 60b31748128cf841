"""Corpus operators on texts against plain brute-force versions.

All texts are made up for these tests, some of them deliberately broken or rude.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tidepool.llm import bpe, chunk_dedup, packing, quality_model, quality_rules, simhash, suffix_dedup

SCHEMA = "doc_id long, text string, source string, rules int, kept string, row string, p_bad double"


def sample_texts():
    rnd = random.Random(5)
    pool = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choice(pool) for _ in range(n))
    passage, long = prose(60), prose(20_000)
    return [None, "", " \n\t ", "one", "one two", "Ab cd\nab cd\nAb cd\n\n", "x" * 250, "é" * 120,
            passage, passage, prose(40) + passage + prose(30), "zz" + prose(20) + " " + passage, prose(80),
            long, long[:3000] + "!" + long[3000:], "a b c " * 60, "x 中文 \x1c y z <|endoftext|> end", prose(51)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None, 1, "k", "r", 0.5) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def windows(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return words, [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_measures_match_a_direct_count(docs, texts):
    for r in quality_rules.measure(docs).select("doc_id", "rules.*").collect():
        text = texts[r.doc_id]
        words, grams = windows(text)
        often, covered = collections.Counter(grams), set()
        for i, g in enumerate(grams):
            if often[g] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if windows(x)[0]]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), r.doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_a_failing_host_takes_its_documents_with_it(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "bad", good if i < 2 else "short") for i in range(40)] + [(100 + i, "fine", good) for i in range(40)] \
        + [(200, "tiny", "short"), (201, "tiny", good), (202, None, good)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality_rules.keep_passing(docs).collect()}
    assert kept == {*range(100, 140), 202} | ({201} & kept) and not kept & {0, 1}


def test_fingerprint_groups_match_all_pairs(docs, texts):
    def fingerprint(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words, grams = windows(lower)
        grams = grams or ([tuple(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_links_join_every_close_pair(spark):
    rnd = random.Random(2)
    center = rnd.getrandbits(64)
    prints = {center, *(center ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(150)),
              *(rnd.getrandbits(64) for _ in range(50))}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    for most in (1, 2):
        links = [(r.src % 2**64, r.dst % 2**64) for r in
                 simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), most).collect()]
        assert all((a ^ b).bit_count() <= most for a, b in links)
        group = {p: p for p in prints}

        def top(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in links:
            group[top(a)] = top(b)
        assert all(top(a) == top(b) for a in prints for b in prints if (a ^ b).bit_count() <= most)


@pytest.mark.parametrize("slice_rows", [10_000, 2])
def test_repeated_bytes_match_a_scan_of_all_strings(docs, texts, slice_rows):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                   hashlib.sha256(rest).hexdigest())
    found = suffix_dedup.remove_repeats(docs, slice_rows=slice_rows)
    assert {r.doc_id: tuple(r)[1:5] for r in found.collect()} == want
    assert {r.source for r in found.select("row.source").collect()} == {"a", None}


def test_chunks_resist_insertions_and_leave_single_texts_alone(docs, texts):
    found = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs).collect()}
    assert set(found) == set(texts)
    assert found[9].n_removed == found[9].n_bytes and found[8].n_removed == 0
    passage = len(texts[8].encode())
    assert all(found[i].n_removed > passage / 2 for i in (10, 11)) and found[12].n_removed == 0
    assert found[14].n_removed > 0.99 * found[14].n_bytes
    for r in found.values():
        assert hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256


def test_short_repeats_go_only_as_whole_documents():
    assert chunk_dedup.repeated_runs([20, 45], [1, 0], 64) == [(0, 45)]
    assert chunk_dedup.repeated_runs([20, 45], [1], 64) == chunk_dedup.repeated_runs([45, 90], [0], 64) == []


def test_encoding_matches_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    for r in bpe.encode(docs, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    for r in bpe.round_trip(docs, path).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    small = bpe.Codec(path, max_words=3)
    mixed = ["ab the  THE's <|endoftext|>\n\n x", "aaaa" * 50, "the the ab"]
    assert [np.frombuffer(i, "<u4").tolist() for i in small.encode_all(mixed, together=5)] == [
        library.encode(t, add_special_tokens=False).ids for t in mixed]


def test_packed_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=64, shard_docs=7).collect()
    by_doc, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    for found in sequences.values():
        ends = np.cumsum([0] + [p.length for p in sorted(found, key=lambda p: p.offset)]).tolist()
        assert sorted(p.offset for p in found) == ends[:-1]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_words_are_put_together_from_known_pieces():
    # Made-up words; some hold a special token or characters that change when they are composed or lower-cased.
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), packing.WordIds(path, max_words=500)
    rnd, letters = random.Random(8), [chr(c) for c in range(33, 0x500)]
    texts = [form for c in letters for form in (c, f"a{c}b {c}", f"!{c}'S", f"{c}{c}9")]
    texts += ["".join(rnd.choices([*letters[:220], "'", "'S", "'ll", "<|endoftext|>", " ", "0", "e\u0301"], k=7)) for _ in range(2000)]
    for i in range(0, len(texts), 100):
        found = words.encode(pa.array([None, *texts[i:i + 100]], pa.large_string()), b"\1\0\0\0").to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
            [*library.encode(t, add_special_tokens=False).ids, 1] for t in ["", *texts[i:i + 100]]]
    known = packing.WordIds(path)
    known.encode(pa.array(["Straße, 7"], pa.large_string()))
    known.tokenizer = known.pieces.model = None
    again = known.encode(pa.array(["STRAßE 7,7,"], pa.large_string())).to_pylist()[0]
    assert np.frombuffer(again, "<u4").tolist() == library.encode("STRAßE 7,7,", add_special_tokens=False).ids


def test_new_words_are_tokenized_together():
    # Made-up words; the last ones are not plain.
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library, words, together = Tokenizer.from_file(path), packing.WordIds(path), []
    find = words.pieces.find
    words.pieces.find = lambda texts: together.append(len(texts)) or find(texts)
    texts = [" ".join(f"W{chr(97 + i)}ö{chr(97 + k)}ss," for k in range(20)) for i in range(20)]
    for some in (texts, ["日本 <|endoftext|> e\u0301"], ["日本"], [None], []):
        found = words.encode(pa.array(some, pa.large_string()), b"\1\0\0\0").to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
            [*library.encode(t or "", add_special_tokens=False).ids, 1] for t in some]
    assert together == [401]


def test_used_documents_leave_the_index_without_changing_scores():
    rnd = np.random.default_rng(4)
    docs = [rnd.integers(0, 50, n) for n in rnd.integers(1, 40, 30)]
    index, wanted = packing.Index(docs, rnd.random(50), 20.0), np.arange(30) % 3 > 0
    before = [index.scores(i) for i in range(30)]
    index.keep(wanted)
    assert all((index.scores(i) == np.where(wanted, before[i], 0)).all() for i in range(30))
    assert len(index.doc) < sum(map(len, index.terms))


def test_related_documents_share_a_sequence():
    docs = [np.array([k, k + 1, k + 2, k + 3] * 4) for k in (10, 20, 30, 10, 20, 30)]
    pieces = packing.pack_shard(docs, np.ones(40), 16.0, window=32)
    together = collections.defaultdict(set)
    for doc, _, _, sequence, _ in pieces:
        together[sequence].add(doc % 3)
    assert all(len(kinds) == 1 for kinds in together.values())


def test_related_documents_meet_from_anywhere(spark):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = [w for w in sorted(library.get_vocab()) if w.isascii() and w.isalpha() and len(w) > 5
             and len(library.encode(w, add_special_tokens=False).ids) == 1][:60]
    docs = spark.createDataFrame([(i, " ".join([words[i % 60]] * 15)) for i in range(240)], "doc_id long, text string")
    sequences = collections.defaultdict(set)
    for p in packing.pack(docs, path, window=64, shard_docs=8).collect():
        sequences[p.sequence_id].add(p.doc_id % 60)
    assert len(words) == 60 and sum(len(s) == 1 for s in sequences.values()) > 0.8 * len(sequences)


def test_quality_model_finds_unreviewed_junk(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(600)]
    prose = lambda n: [rnd.choice(words) for _ in range(n)]
    rows, truth = [], {}
    for i in range(1200):
        tokens, kind = prose(rnd.randint(40, 200)), i % 8
        if kind == 0:
            tokens = [w + "%%%" for w in tokens]
        elif kind == 1:
            tokens[5:5] = ["you", "idiot"]
            tokens += ["pathetic", "scum"]
        elif kind == 2:
            tokens = [w.upper() for w in tokens]
        rows.append((i, " ".join(tokens), 9.0))
        truth[i] = kind > 2
    docs = spark.createDataFrame([*rows, (5000, None, 9.0), (5001, "", 9.0)], "doc_id long, text string, p_bad double")
    reviews = spark.createDataFrame([(i, int(truth[i] or i % 8 == 1), int(i % 8 == 1)) for i in range(0, 1200, 3)],
                                    "doc_id long, quality int, toxic int")
    kept = quality_model.keep_good(docs, quality_model.fit(docs, reviews))
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect()}
    assert sum((i in found) == good for i, good in truth.items()) > 0.99 * len(truth)


def test_abuse_is_found_in_every_reviewed_language(spark):
    rnd = random.Random(6)
    rude = {"en": ["blarg", "snork"], "fr": ["zutard", "crapon"]}  # made-up insults
    rows, toxic = [], {}
    for i in range(800):
        lang = "fr" if i % 2 else "en"
        tokens = [f"{lang}{rnd.randrange(300)}" for _ in range(80)]
        toxic[i] = i % 10 < 2
        rows.append((i, " ".join(tokens + rude[lang] * toxic[i]), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    reviews = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(400)], "doc_id long, quality int, toxic int")
    assert quality_model.abusive_words(docs, reviews) == {k: frozenset(v) for k, v in rude.items()}
    kept = {r.doc_id for r in quality_model.keep_good(docs, quality_model.fit(docs, reviews)).collect()}
    for odd in (0, 1):
        held_out = [i for i in range(400, 800) if i % 2 == odd]
        assert sum((i in kept) != toxic[i] for i in held_out) > 0.95 * len(held_out)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    path = bpe.default_tokenizer("word_bpe_49k.json")
    for found in (quality_rules.keep_passing(none), simhash.keep_first(none), suffix_dedup.remove_repeats(none),
                  chunk_dedup.remove_repeats(none), packing.pack(none, path), bpe.encode(none, bpe.default_tokenizer()),
                  quality_model.keep_good(none, quality_model.fit(none))):
        assert found.count() == 0


def test_chunks_keep_to_their_sizes_and_find_their_way_back():
    rnd = random.Random(9)
    for text in ("-" * 100_000, "=" * 50_000, "中" * 20_000, "é-" * 9000, " ".join(sample_texts()[13:14])):
        data = text.encode()
        ends = chunk_dedup.chunk_ends(data, least=16, most=1000)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == len(data) and max(sizes) <= 1000 and min(sizes[:-1]) >= 16
        assert all(data[a:b].decode() is not None for a, b in zip([0, *ends], ends))
    # Text put in front moves borders only near the seam.
    data = bytes(rnd.randrange(97, 123) for _ in range(20_000))
    borders = {len(data) - e for e in chunk_dedup.chunk_ends(data)}
    moved = {len(data) + 7 - e for e in chunk_dedup.chunk_ends(b"in fron" + data)}
    assert len(borders - moved) < 5
