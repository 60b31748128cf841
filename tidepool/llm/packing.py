"""Training sequences of related documents, packed without gaps.

Documents are sorted by their most telling tokens over the whole corpus and dealt
into shards in that order, so that related ones meet wherever they were stored.
Each shard gets an inverted index of its token ids with BM25 weights; how common
a token is counts over all documents.
A sequence starts with one document and is filled with those unused documents
that match it best.  The last one is cut at the sequence's end, and its rest
starts the next sequence.  What is left at the end of a shard is cut into
sequences whose lengths are powers of two, so that none needs padding.

A document's tokens are followed by an end token; null and empty texts are that
token alone.  Every token lies in exactly one piece.  Rows that repeat an id are
packed once each.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import WhitespaceSplit

from ..session import fresh_dir
from .bpe import byte_letters
from .common import map_batches, utf8_views

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
K1, B = 1.2, 0.75


#: Text handling of tokenizers that compose, lower-case and then cut texts into letters, digits and signs.
LOWER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
CUT = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: Words of ASCII, western European and basic Cyrillic letters. All are composed already, and each has one lower-case form.
PLAIN = "^[!-~À-ÖØ-öø-ÿŒœА-я]+$"
PIECE = "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿœа-я]+|[0-9]|[^a-zß-öø-ÿœа-я0-9]+"
#: The letter that stands for each byte of a piece. The space stands for itself, since it parts the pieces.
LETTERS = "".join(" " if byte == ord(" ") else letter for letter, byte in sorted(byte_letters().items(), key=lambda x: x[1]))


def join_values(values: pa.Array, at: pa.Array, ends: np.ndarray) -> pa.Array:
    """The binary ``values`` at the places ``at``, put together between each two of ``ends``."""
    found = values.take(at)
    starts = np.frombuffer(found.buffers()[1], np.int64)[ends]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(starts), found.buffers()[2]])


class Known(dict):
    """Token ids of strings, four bytes each, kept for the next time.

    The map is emptied when it would hold more than ``most`` strings.
    """

    def __init__(self, most: int):
        super().__init__()
        self.most = most

    def find(self, texts: list[str]) -> Iterable[bytes]:
        """The ids of each text."""
        raise NotImplementedError

    def look_up(self, texts: pa.Array) -> pa.Array:
        """The ids of each of the ``texts``, which are all different."""
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        new = [t for t in texts if t not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = texts
        for i in range(0, len(new), 1000):
            self.update(zip(new[i:i + 1000], self.find(new[i:i + 1000]), strict=True))
        return pa.array(map(self.__getitem__, texts), pa.large_binary())


class PieceIds(Known):
    """Token ids of the pieces that words are cut into.

    The last token of each piece has the model's end-of-word ``suffix``, so many
    pieces are tokenized as one text and told apart by these tokens.
    """

    def __init__(self, model: Model, suffix: str, most: int):
        super().__init__(most)
        self.model = Tokenizer(model)
        self.model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.model.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def find(self, texts: list[str]) -> Iterable[bytes]:
        letters, _ = codecs.charmap_decode(" ".join(texts).encode(), "strict", LETTERS)
        ids = np.array(self.model.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
        ends, ids = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist(), ids.tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class WordIds(Known):
    """Token ids of texts by a ``tokenizers`` file whose tokens never cross white space.

    Each word is tokenized once.  New words often differ from known ones only by
    capitals or signs, so where the file allows it, plain words are put together
    from their pieces (``PieceIds``).
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        super().__init__(max_words)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added, suffix = spec["added_tokens"], spec["model"].get("end_of_word_suffix")
        self.added = "|".join(re.escape(t["content"]) for t in added) or "^$"
        self.pieces = None
        if (suffix and spec["normalizer"] == LOWER and spec["pre_tokenizer"] == CUT and not any(t["normalized"] for t in added)
                and all({c, c + suffix} <= spec["model"]["vocab"].keys() for c in LETTERS.replace(" ", ""))):
            self.pieces = PieceIds(self.tokenizer.model, suffix, max_words // 2)

    def find(self, texts: list[str]) -> Iterable[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def tokenize(self, words: pa.Array) -> pa.Array:
        """The ids of each of the ``words``, which are all different."""
        if self.pieces is None:
            return self.look_up(words)
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring_regex(words, self.added))
        cut = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PIECE, r"\0 ")
        cut = pc.ascii_split_whitespace(pc.utf8_rtrim(cut, " "))
        pieces = cut.flatten().dictionary_encode()
        ids = join_values(self.pieces.look_up(pieces.dictionary), pieces.indices, cut.offsets.to_numpy())
        others = pc.invert(plain)
        # The plain words come first, the others behind them; sorting their old places gives each word's new one.
        place = np.argsort(np.argsort(others.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([ids, self.look_up(words.filter(others))]).take(pa.array(place))

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text, followed by ``end``; null is empty."""
        # With a space behind it, each text has an empty last word, which stands for its end.
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts.fill_null(""), nothing, space))
        ends, words = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        at = words.indices.to_numpy().copy()
        at[ends[1:] - 1] = len(words.dictionary)
        known = pa.concat_arrays([self.tokenize(words.dictionary), pa.array([end], pa.large_binary())])
        return join_values(known, pa.array(at), ends)


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordIds(path)


def tokenize(docs: DataFrame, path: str, end_id: int = 1, id_col: str = "doc_id", text: str = "text",
             together: int = 1 << 23) -> DataFrame:
    """(doc_id, ids): every text's token ids and ``end_id``, as little-endian unsigned 32-bit integers.

    Texts are tokenized about ``together`` bytes at a time, and a word that they share is looked up once.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string())
            block = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // together
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                ids = word_ids(path).encode(texts.slice(a, b - a), end)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), ids.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, ids binary")


def count_tokens(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct ids in ascending order, occurrences of each).

    Sorting a document's ids is much cheaper than an array with a place for every id of the vocabulary.
    """
    ids = np.sort(ids)
    first = np.ones(len(ids) + 1, bool)
    np.not_equal(ids[1:], ids[:-1], out=first[1:-1])
    bounds = np.flatnonzero(first)
    return ids[bounds[:-1]].astype(np.int64), bounds[1:] - bounds[:-1]


def token_statistics(tokens: DataFrame) -> tuple[np.ndarray, float, int]:
    """(weight of each token id, mean document length, number of documents) over all documents.

    The weight is BM25's inverse document frequency, zero for tokens of half the
    documents or more.  There are as many as the tokenizer has ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, size = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            for ids in utf8_views(batch.column(0)):
                distinct, _ = count_tokens(np.frombuffer(ids, "<u4"))
                if len(distinct) and distinct[-1] >= len(counts):
                    counts = np.append(counts, np.zeros(distinct[-1] + 1 - len(counts), np.int64))
                counts[distinct] += 1
                docs, size = docs + 1, size + len(ids) // 4
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, [-1, -2])), pa.array(np.append(counts[used], [docs, size]))], ["id", "n"])

    found = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = found["id"].to_numpy(), found["n"].to_numpy()
    if not len(ids) or ids.max() < 0:
        return np.zeros(1), 1.0, 0
    docs, size = int(n[ids == -1][0]), int(n[ids == -2][0])
    weights, real = np.zeros(ids.max() + 1), ids >= 0
    weights[ids[real]] = np.maximum(np.log((docs - n[real] + 0.5) / (n[real] + 0.5)), 0)
    return weights, size / docs, docs


def sort_by_topic(tokens: DataFrame, weights: np.ndarray, mean: float, docs: int, shard_docs: int) -> DataFrame:
    """``tokens`` (doc_id, ids) in the order of each document's three tokens of the highest BM25 weight.

    Tokens that fit into one shard with all their documents weigh the same, and
    those of a single document nothing.  Documents of a frequent token are split
    by the next ones, then by id.
    """
    alone = np.log((docs - 0.5) / 1.5) if docs > 1 else 0.0
    worth = np.where(weights < alone - 1e-9, np.minimum(weights, max(np.log(max(docs, 1) / shard_docs), 1.0)), 0)
    sent = tokens.sparkSession.sparkContext.broadcast(worth)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.full((batch.num_rows, 3), -1, np.int64)
        for i, view in enumerate(utf8_views(batch.column(1))):
            found, n = count_tokens(np.frombuffer(view, "<u4"))
            value = sent.value[found] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(view) / 4 / mean))
            for k in range(min(len(found), 3)):
                best = value.argmax()
                if value[best] > 0:
                    keys[i, k], value[best] = found[best], 0
        return pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(np.ascontiguousarray(k)) for k in keys.T)], ["doc_id", "ids", "t1", "t2", "t3"])

    order = ["t1", "t2", "t3", "doc_id"]
    keyed = map_batches(tokens.select("doc_id", "ids"), step, "doc_id long, ids binary, t1 long, t2 long, t3 long")
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")


class Index:
    """Inverted BM25 index of one shard."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean: float):
        terms, values = [], []
        for ids in docs:
            found, n = count_tokens(ids)
            telling = weights[found] > 0
            found, n = found[telling], n[telling]
            terms.append(found)
            values.append(weights[found] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ids) / mean)))
        flat, sizes = np.concatenate(terms), [len(t) for t in terms]
        order = np.argsort(flat, kind="stable")
        self.terms, self.n = terms, len(docs)
        self.doc = np.repeat(np.arange(len(docs)), sizes)[order]
        self.value = np.concatenate(values)[order]
        self.start = np.concatenate(([0], np.cumsum(np.bincount(flat, minlength=len(weights)))))

    def scores(self, doc: int) -> np.ndarray:
        """How well each document of the shard matches the terms of ``doc``."""
        a, b = self.start[self.terms[doc]], self.start[self.terms[doc] + 1]
        sizes = b - a
        at = np.arange(sizes.sum()) + np.repeat(a - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        return np.bincount(self.doc[at], self.value[at], minlength=self.n)

    def keep(self, wanted: np.ndarray) -> None:
        """Forget what other documents than the ``wanted`` ones hold; they score zero from now on."""
        left = wanted[self.doc]
        self.start = np.concatenate(([0], np.cumsum(left)))[self.start]
        self.doc, self.value = self.doc[left], self.value[left]


def pack_shard(docs: list[np.ndarray], weights: np.ndarray, mean: float, window: int = 2048) -> list[tuple]:
    """(document, start, length, sequence, offset) for every piece of a shard's documents."""
    index, unused = Index(docs, weights, mean), np.ones(len(docs), bool)
    pieces, sequence, filled, scores, upcoming = [], 0, 0, None, 0
    for turn in range(1, len(docs) + 1):
        if turn % (len(docs) // 12 + 1) == 0:
            index.keep(unused)
        if scores is None:
            while not unused[upcoming]:
                upcoming += 1
            doc = upcoming
        else:
            doc = int(np.argmax(np.where(unused, scores, -1)))
        unused[doc] = False
        start, size = 0, len(docs[doc])
        while start < size:
            if filled == 0:
                scores = None
            length = min(size - start, window - filled)
            pieces.append((doc, start, length, sequence, filled))
            start, filled = start + length, filled + length
            if filled == window:
                sequence, filled = sequence + 1, 0
        if filled == 0:
            scores = None
        elif scores is None:
            scores = index.scores(doc)
    if filled:
        pieces = [p for p in pieces if p[3] != sequence] + list(split_tail([p for p in pieces if p[3] == sequence], filled))
    return pieces


def split_tail(pieces: list[tuple], size: int) -> Iterator[tuple]:
    """The pieces of one unfilled sequence of ``size`` tokens as sequences of power-of-two lengths."""
    sequence, room, offset = pieces[0][3], 1 << (size.bit_length() - 1), 0
    for doc, start, length, _, _ in pieces:
        while length:
            part = min(length, room - offset)
            yield doc, start, part, sequence, offset
            start, length, offset = start + part, length - part, offset + part
            if offset == room:
                size -= room
                sequence, room, offset = sequence + 1, 1 << max(size.bit_length() - 1, 0), 0


def pack(docs: DataFrame, path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text: str = "text",
         shard_docs: int = 2048, shard_tokens: int = 1 << 22) -> DataFrame:
    """The pieces of all documents, see ``PIECES``.

    ``start`` counts the tokens of the document before the piece, ``offset``
    those of the sequence.  A shard is closed at ``shard_docs`` documents or
    ``shard_tokens`` tokens, which bounds a task's memory.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "tokens")
    tokenize(docs, path, end_id, id_col, text).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    weights, mean, n_docs = token_statistics(tokens)
    sent = spark.sparkContext.broadcast((weights, mean))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        names, texts, held = [], [], 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), utf8_views(batch.column(1))):
                names.append(name)
                texts.append(np.frombuffer(bytes(ids), "<u4"))
                held += len(texts[-1])
                if len(names) >= shard_docs or held >= shard_tokens:
                    yield names, texts
                    names, texts, held = [], [], 0
        if names:
            yield names, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        for names, texts in shards(batches):
            pieces = pack_shard(texts, *sent.value, window)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([names[p[0]] for p in pieces], pa.int64()),
                "start": [p[1] for p in pieces], "length": [p[2] for p in pieces],
                "ids_crc32": [zlib.crc32(texts[p[0]][p[1]:p[1] + p[2]]) for p in pieces],
                "doc_tokens": [len(texts[p[0]]) for p in pieces],
                "sequence_id": [base + p[3] for p in pieces], "offset": [p[4] for p in pieces]})
            base += pieces[-1][3] + 1

    return sort_by_topic(tokens, weights, mean, n_docs, shard_docs).mapInArrow(run, PIECES)
