"""Token counts of texts without tokenizing them.

Two deterministic transducers are compiled from a tokenizer file and do the
counting.

``Splitter`` cuts texts into words.  It reads kinds of characters and has a
dozen states, so what a piece of text does to *every* state fits in a few
bytes.  A block of texts is cut into chunks, each chunk's map from entry state
to exit state is computed for all chunks at once, and a parallel prefix scan
composes the maps.  That gives every chunk its true entry state, wherever it was
cut, and a text of any length costs no more than short ones.

``WordCounter`` reads the bytes of a word.  Each of its transitions carries the
number of tokens by which the word's encoding grows, which may be zero or
negative when a byte completes a merge.  The sum along the path is the word's
token count.  A state stands for all beginnings of words that behave alike from
there on; states are compiled when a text first needs them.

Reads ``tokenizers`` JSON files of byte-level BPE models without normalizer.
Special tokens that occur in a text count as one token each, as that library
has it.  Null texts count as empty.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from .bpe import byte_letters
from .common import map_batches

#: Kinds of characters: letters by their role after an apostrophe, digits, signs, apostrophe, space, other white
#: space, and the mark between two texts.
LETTER, S_T_M_D, R_V, E, L, DIGIT, SIGN, QUOTE, SPACE, BLANK, END = range(11)
LETTERS = (LETTER, S_T_M_D, R_V, E, L)
UNKNOWN = 255

#: States: at the start of a word; in letters, digits or signs; after one or several blanks of which the last is a
#: space or not; after an apostrophe that starts a word, and after the same with r or v, or with l.
START, IN_LETTERS, IN_DIGITS, IN_SIGNS, SPACE_1, SPACE_2, BLANK_1, BLANK_2, QUOTED, QUOTED_R_V, QUOTED_L = range(11)
STATES = 16

#: Where a transition starts words: at the character it reads, at the one before.
HERE, BEFORE = 1, 2


def word_transitions() -> tuple[np.ndarray, np.ndarray]:
    """(next state, starts) of the word splitter, at kind * STATES + state.

    Words are contractions ('s 't 'm 'd 're 've 'll), runs of letters, of digits or of signs with at most one space
    in front, and what remains of white space; of several blanks before a word, the last is cut off.
    """
    to, starts = np.zeros((11, STATES), np.uint8), np.zeros((11, STATES), np.uint8)
    runs = {**{k: IN_LETTERS for k in LETTERS}, DIGIT: IN_DIGITS, SIGN: IN_SIGNS, QUOTE: IN_SIGNS}
    for kind in range(11):
        for state in range(11):
            if kind == END:
                late = state in (QUOTED_R_V, QUOTED_L)
                to[kind, state], starts[kind, state] = START, HERE | BEFORE * late
            elif kind in (SPACE, BLANK):
                if state in (SPACE_1, SPACE_2, BLANK_1, BLANK_2):
                    to[kind, state] = SPACE_2 if kind == SPACE else BLANK_2
                else:
                    to[kind, state] = SPACE_1 if kind == SPACE else BLANK_1
                    starts[kind, state] = HERE | BEFORE * (state in (QUOTED_R_V, QUOTED_L))
            elif state in (SPACE_1, SPACE_2):
                to[kind, state], starts[kind, state] = runs[kind], BEFORE * (state == SPACE_2)
            elif state == QUOTED and kind in (S_T_M_D, R_V, L, SIGN, QUOTE):
                to[kind, state] = {S_T_M_D: START, R_V: QUOTED_R_V, L: QUOTED_L}.get(kind, IN_SIGNS)
            elif (state, kind) in ((QUOTED_R_V, E), (QUOTED_L, L)):
                to[kind, state] = START
            else:
                was = IN_LETTERS if state in (QUOTED_R_V, QUOTED_L) else state
                same = runs[kind] == was
                to[kind, state] = QUOTED if kind == QUOTE and not same else runs[kind]
                starts[kind, state] = HERE * (not same) | BEFORE * (was != state or state == BLANK_2)
    return to.ravel(), starts.ravel()


class Splitter:
    """Cuts texts into the words of a byte-level tokenizer."""

    def __init__(self, chunk: int = 128):
        self.chunk = chunk
        self.to, self.starts = word_transitions()
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        for kind, letters in ((S_T_M_D, "stmd"), (R_V, "rv"), (E, "e"), (L, "l"), (QUOTE, "'"), (SPACE, " ")):
            self.kinds[[ord(c) for c in letters]] = kind

    def learn(self, points: np.ndarray) -> None:
        """Ask the tokenizer library of what kind new characters are, so that both follow one Unicode table."""
        for point in np.unique(points).tolist():
            char = chr(point)
            self.kinds[point] = next((kind for kind, like in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!"))
                                      if len(self.library.pre_tokenize_str(like + char)) == 1), BLANK)

    def entry_states(self, kinds: np.ndarray) -> np.ndarray:
        """The state in which each row of ``kinds`` is entered, the first at the start of a word."""
        maps = np.tile(np.arange(STATES, dtype=np.uint8), (len(kinds), 1))
        for column in kinds.T:
            maps = self.to[column.astype(np.uint16)[:, None] * STATES + maps]
        reach = 1
        while reach < len(maps):
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
            reach *= 2
        return np.concatenate(([START], maps[:-1, START])).astype(np.uint8)

    def word_starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions in ``points`` at which words start, the marks at ``ends`` among them."""
        kinds = self.kinds[points]
        if (new := kinds == UNKNOWN).any():
            self.learn(points[new])
            kinds = self.kinds[points]
        kinds[ends] = END
        n = len(kinds)
        rows = np.full(-(-n // self.chunk) * self.chunk, END, np.uint8)
        rows[:n] = kinds
        rows = rows.reshape(-1, self.chunk)
        state, flags = self.entry_states(rows), np.empty(rows.shape, np.uint8)
        for i, column in enumerate(rows.T):
            move = column.astype(np.uint16) * STATES + state
            flags[:, i], state = self.starts[move], self.to[move]
        flags = flags.ravel()[:n]
        found = (flags & HERE).astype(bool)
        found[:-1] |= (flags[1:] & BEFORE).astype(bool)
        return np.flatnonzero(found)


class WordCounter:
    """Counts the tokens of words, byte by byte.

    The tokens of a word's first i bytes end with one token, and what stands before that token is encoded as if it
    were alone.  So a word's count follows from where its last token starts.  A state lists the positions at which
    a token may have started that is not finished yet: what was read since (a node of the vocabulary's trie), the
    token in front, and how many tokens fewer there were.
    """

    def __init__(self, model: dict, max_moves: int = 4_000_000):
        letters, vocab = byte_letters(), model["vocab"]
        self.max_moves = max_moves
        self.rank_of, self.parts, self.merges = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[a, b] = rank
            self.rank_of[whole], self.parts[whole] = rank, (a, b)
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        for token, i in vocab.items():
            if len(token) > 1 and i not in self.parts or any(c not in letters for c in token):
                continue
            node = 0
            for c in token:
                following = self.trie[node]
                if letters[c] not in following:
                    following[letters[c]] = len(self.trie)
                    self.trie.append({})
                node = following[letters[c]]
            self.token_at[node] = i
        self.stay_apart = functools.lru_cache(maxsize=1 << 20)(self._stay_apart)
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether ``a`` followed by ``b`` is encoded as these two tokens.

        Goes back in time through the pairs that met at their border.  A pair would have been merged if its turn came
        before that of the merge that ended it; of equal merges, the left one comes first.
        """
        turn = float("inf")
        while True:
            if 2 * self.merges.get((a, b), turn) < turn:
                return False
            rank_a, rank_b = self.rank_of.get(a, -1), self.rank_of.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_b >= rank_a:
                turn, b = 2 * rank_b + 1, self.parts[b][0]
            else:
                turn, a = 2 * rank_a, self.parts[a][1]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition from ``state`` on ``byte``: (next state, tokens gained)."""
        open_starts, last, gained = [], None, 0
        for node, before, fewer in self.states[state]:
            node = self.trie[node].get(byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if last is None and token is not None and (before < 0 or self.stay_apart(before, token)):
                last, gained = token, 1 - fewer
            if self.trie[node]:
                open_starts.append((node, before, fewer))
        key = (*((node, before, fewer + gained) for node, before, fewer in open_starts), (0, last, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.moves[state << 8 | byte] = number, gained
        return number, gained

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``."""
        if len(self.moves) > self.max_moves:
            self.reset()
        state = total = 0
        moves = self.moves
        for byte in word:
            state, gained = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += gained
        return total


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of up to ``max_words`` words."""

    def __init__(self, path: str, max_words: int = 1_000_000, block: int = 1 << 19):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words, self.splitter = WordCounter(spec["model"]), Splitter()
        self.known: dict[bytes, int] = {}
        self.max_words, self.block = max_words, block
        names = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None

    def count_block(self, texts: Sequence[str]) -> np.ndarray:
        """Token counts of texts without special tokens, of which there is at least one."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = self.splitter.word_starts(points, ends)
        sizes = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[np.append(starts, len(points))]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        found = pc.dictionary_encode(words)
        if len(self.known) + len(found.dictionary) > self.max_words:
            self.known.clear()
        known, count = self.known, self.words.count
        totals = []
        for word in found.dictionary.to_pylist():
            total = known.get(word)
            if total is None:
                total = known[word] = count(word)
            totals.append(total)
        per_word = np.array(totals, np.int64)[found.indices.to_numpy()]
        at_end = np.searchsorted(starts, ends)
        per_word[at_end] = 0
        return np.diff(np.concatenate(([0], np.cumsum(per_word)[at_end])))

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        owners, parts, totals = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            cut = self.special.split(text or "") if self.special else [text or ""]
            totals[i] = len(cut) - 1
            owners += [i] * len(cut)
            parts += cut
        first = held = 0
        for i, part in enumerate(parts, 1):
            held += len(part)
            if held >= self.block or i == len(parts):
                np.add.at(totals, owners[first:i], self.count_block(parts[first:i]))
                first, held = i, 0
        return totals


@functools.lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, compiled once per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text; rows that repeat an id are counted on their own."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
             pa.array(counter(path).count(texts.to_pylist()))], ["doc_id", "n_bytes", "n_tokens"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text)), step,
                       "doc_id long, n_bytes long, n_tokens long")
