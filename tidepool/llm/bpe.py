"""Byte-pair encoding and decoding with the merge table of a tokenizer file.

A word's merges are found with a segment tree over the ranks of its adjacent
pairs: the root names the leftmost pair of lowest rank, merging it changes two
leaves, and each change climbs one path.  A word of n bytes so takes
O(n log n) steps, also when it is one very long run of letters.  Ordinary words
are merged many at a time: their trees are the rows of one array, and each step
merges one pair in every word that still has one.

Reads ``tokenizers`` JSON files of byte-level BPE models without normalizer.
Special tokens that occur in a text are encoded as their own ids, as that
library does.  Null texts count as empty.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches

#: How byte-level BPE cuts a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = 1 << 40
#: Words of at most this many bytes are merged together, longer ones on their own.
SHORT = 33


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Encodes and decodes texts; maps words met so far to the bytes of their ids.

    Ids are little-endian unsigned 32-bit integers throughout.  The map is
    emptied when it holds ``max_words`` words, which bounds its memory.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.max_words = max_words
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        pairs = np.array(list(self.merges), np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0] << 32 | pairs[:, 1])
        self.pair_keys, self.pair_ranks = (pairs[:, 0] << 32 | pairs[:, 1])[order], order
        self.merged_ids = np.array([new for _, new in self.merges.values()], np.int64)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        self.special = {content: i.to_bytes(4, "little") for content, i in added.items()}
        self.update(self.special)
        names = "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True))
        self.splitter = re.compile(f"({names})") if names else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids, merges = [self.byte_ids[b] for b in word], self.merges
        n = len(ids)
        if n < 2:
            return ids
        size = 1 << (n - 2).bit_length()
        # A leaf is rank * size + position, so the least value is the leftmost pair of lowest rank.
        leaf = [merges[p][0] * size + i if p in merges else NO_PAIR * size for i, p in enumerate(zip(ids, ids[1:]))]
        tree = [NO_PAIR * size] * size + leaf + [NO_PAIR * size] * (size - len(leaf))
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            i += size
            tree[i] = value
            while i > 1:
                i >>= 1
                least = min(tree[2 * i], tree[2 * i + 1])
                if tree[i] == least:
                    break
                tree[i] = least

        def pair_value(i: int) -> int:
            j = after[i]
            found = merges.get((ids[i], ids[j])) if j < n else None
            return found[0] * size + i if found else NO_PAIR * size

        while (top := tree[1]) < NO_PAIR * size:
            i = top % size
            j = after[i]
            ids[i], ids[j] = merges[ids[i], ids[j]][1], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            if j < n - 1:
                put(j, NO_PAIR * size)
            put(i, pair_value(i))
            if before[i] >= 0:
                put(before[i], pair_value(before[i]))
        return [i for i in ids if i >= 0]

    def _pair_values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """The leaves of pairs of ids at positions ``at``; a negative id makes no pair."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[found] * size + at, NO_PAIR * size)

    def merge_short(self, words: list[bytes], size: int) -> list[bytes]:
        """The ids of words of 1 to ``size`` + 1 bytes, four bytes each."""
        m, width = len(words), size + 2
        lengths = np.fromiter(map(len, words), np.int64, m)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(m, width)
        ids = np.where(np.arange(width) < lengths[:, None], np.array(self.byte_ids, np.int64)[raw], -1)
        tree = np.full((m, 2 * size), NO_PAIR * size, np.int64)
        tree[:, size:] = self._pair_values(ids[:, :size], ids[:, 1:size + 1], np.arange(size), size)
        half = size
        while half > 1:
            half //= 2
            np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2], out=tree[:, half:2 * half])
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (m, 1))
        before = np.tile(np.arange(-1, width - 1), (m, 1))
        rows = np.arange(m)
        while len(rows := rows[(top := tree[rows, 1]) < NO_PAIR * size]):
            top = top[top < NO_PAIR * size]
            i = top % size
            j = after[rows, i]
            k = after[rows, j]
            ids[rows, i], ids[rows, j] = self.merged_ids[top // size], -1
            after[rows, i], before[rows, k] = k, i
            h = before[rows, i]
            first = h < 0
            changes = ((np.minimum(j, size - 1), None),
                       (i, self._pair_values(ids[rows, i], ids[rows, k], i, size)),
                       (np.where(first, i, h), self._pair_values(ids[rows, h], ids[rows, i], h, size)))
            for n, (at, value) in enumerate(changes):
                at = at + size
                if n == 0:
                    tree[rows, at] = NO_PAIR * size
                else:
                    tree[rows, at] = value if n == 1 else np.where(first, tree[rows, at], value)
            for at, _ in changes:
                at = at + size
                while at[0] > 1:
                    at = at >> 1
                    tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> None:
        """Put the ids of all ``words`` into the map."""
        new = {w for w in words if w not in self}
        if len(self) + len(new) > self.max_words:
            self.clear()
            self.update(self.special)
            new = words - self.special.keys()
        by_size: dict[int, list[str]] = {}
        for word in new:
            n = len(word.encode())
            by_size.setdefault(max(1 << (n - 2).bit_length(), 2) if 1 < n <= SHORT else 2 * (n < 2), []).append(word)
        for size, group in by_size.items():
            if size:
                self.update(zip(group, self.merge_short([w.encode() for w in group], size)))
            else:
                self.update((w, np.array(self.merge(w.encode()), "<u4").tobytes()) for w in group)

    def split(self, text: str) -> list[str]:
        """The text's words, special tokens among them as words of their own."""
        if self.splitter is None or not any(s in text for s in self.special):
            return WORD.findall(text)
        return [w for part in self.splitter.split(text)
                for w in ([part] if part in self.special else WORD.findall(part))]

    def encode_all(self, texts: list[str | None], together: int = 1 << 20) -> Iterator[bytes]:
        """The ids of each text, four bytes each.

        Words that are new in about ``together`` characters of text are merged at the same time.
        """
        block, held = [], 0
        for i, text in enumerate(texts, 1):
            block.append(self.split(text or ""))
            held += len(text or "")
            if held >= together or i == len(texts):
                self.learn(set().union(*block))
                yield from (b"".join(map(self.__getitem__, words)) for words in block)
                block, held = [], 0

    def decode(self, ids: bytes) -> str:
        """The text of ``encode``'s result; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, loaded once per Python worker."""
    return Codec(path)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every text, as little-endian unsigned 32-bit integers."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(codec(path).encode_all(batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text)), step, "doc_id long, ids binary")


def round_trip(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the text decoded from them."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder, rows = codec(path), []
        for ids in coder.encode_all(batch.column(1).to_pylist()):
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(coder.decode(ids).encode()).hexdigest()))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows))],
                                          ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text)), step,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
