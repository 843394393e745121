"""Packing token sequences under several limits at once.

Examples go into sequences of at most ``tokens`` tokens, ``segments`` pieces and
``loss`` loss-bearing tokens.  An open sequence takes the example whose demand
vector has the largest dot product with the room left in each dimension, which
pairs examples that are heavy where the sequence is still empty.  Where no whole
example fits any more, one is cut to fill the room.

Every scan task packs the rows it reads, a bounded buffer at a time, so nothing is
shuffled and no task holds more than a buffer.  What is left in the last
sequence of a task is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhawk.llm.text_tables import read

SEPARATOR = 0               # the id that ends every document
BUFFER_TOKENS = 1 << 20
_CACHE_ENTRIES = 1_200_000   # words remembered by a worker, some 200 bytes each
_SEQUENCE_BITS = 36         # sequence ids of one task stay below 2^36

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss: int = 1024


_WORD_PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _encoder(path: str) -> tuple[Callable[[str], list[int]], dict[str, int]]:
    """The function from text to ids that a tokenizer file describes, and its vocabulary.

    A plain byte-level BPE whose ids number its merges in order needs nothing but those
    numbers, which ``tiktoken`` applies several times faster; other files go through
    ``tokenizers``.  The ids are the same.
    """
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    vocabulary, model, split = tokenizer.get_vocab(with_added_tokens=True), parts["model"], parts["pre_tokenizer"] or {}
    added = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {t: i for t, i in vocabulary.items() if t not in added}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    plain = (
        model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix",
                                                                  "end_of_word_suffix", "ignore_merges"))
        and parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split["add_prefix_space"] and [ranks.get(t) for t in merged] == list(range(256, 256 + len(merged)))
        and len(ranks) == 256 + len(merged) and not any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))
    if not plain:
        return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, vocabulary
    # The file writes printable bytes as themselves and numbers the others from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    fast = tiktoken.Encoding("text", pat_str=_WORD_PARTS, special_tokens=added,
                             mergeable_ranks={bytes(map(byte.__getitem__, t)): i for t, i in ranks.items()})
    return lambda text: fast.encode(text, allowed_special="all"), vocabulary


class WordTokenizer:
    """Token ids of whole texts, with the ids of each word computed once.

    Byte-level BPE never joins text across a single space between two characters
    that are not white space.  Texts are therefore split at their spaces, every
    word is encoded with its leading space, and words are remembered.  A text
    with a space beside other white space goes through the tokenizer whole.
    """

    def __init__(self, path: str):
        self._encode, vocabulary = _encoder(path)
        # The vocabulary writes each byte of a token as one character.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._ids: dict[str, bytes | None] = {}     # None for a piece that is no word of its own

    def _whole(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new words as one text and cuts its ids where the words begin."""
        words = [w for w in pieces if w and not w[0].isspace() and not w[-1].isspace()]
        self._ids.update(dict.fromkeys(set(pieces).difference(words)))
        if words:
            ids = np.array(self._encode(" " + " ".join(words)), "<u4")      # their bytes tell where words begin
            ends = np.cumsum(self._bytes[ids])
            word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
            cuts = [0] + ((np.searchsorted(ends, word_ends) + 1) * 4).tolist()
            ids = ids.tobytes()
            self._ids.update((w, ids[i:j]) for w, i, j in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit arrays."""
        if len(self._ids) > _CACHE_ENTRIES:
            self._ids.clear()
        split = [text.split(" ") for text in texts]
        self._learn(list(set().union(*split).difference(self._ids)))
        out = []
        for text, words in zip(texts, split):
            rest = map(self._ids.__getitem__, islice(words, 1, None))
            try:
                out.append(self._whole(text) if not words[0] or words[0][-1].isspace() else self._whole(words[0]) + b"".join(rest))
            except TypeError:       # a piece is no word of its own
                out.append(self._whole(text))
        return [np.frombuffer(x, "<u4") for x in out]


@lru_cache(maxsize=1)
def _shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so later tasks find the words of earlier ones."""
    return WordTokenizer(path)


class Packer:
    """Places examples in sequences; keeps one open sequence between buffers.

    An example is ``(key, tokens, loss)``; loss-bearing tokens are taken to be the
    last ``loss`` ones.  :meth:`pack` gives placed pieces as
    ``(key, start, length, sequence, offset)``.
    """

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits = limits
        self.sequence = first_sequence
        self.room = self._empty()
        self.used = 0

    def _empty(self) -> np.ndarray:
        return np.array([self.limits.tokens, self.limits.segments, self.limits.loss], dtype=np.int64)

    def _close(self) -> None:
        if self.used:
            self.sequence += 1
        self.room, self.used = self._empty(), 0

    def _put(self, out: list, key, start: int, length: int, loss: int) -> None:
        out.append((key, start, length, self.sequence, self.used))
        self.used += length
        self.room -= (length, 1, loss)
        if self.room.min() <= 0:
            self._close()

    def pack(self, examples: list[tuple]) -> list[tuple]:
        out: list[tuple] = []
        scale = 1.0 / self._empty()
        keys = [e[0] for e in examples]
        start = np.zeros(len(examples), np.int64)
        need = np.array([(n, 1, loss) for _, n, loss in examples], np.int64).reshape(-1, 3)
        left = need[:, 0] > 0
        # What exceeds a sequence can only be cut, whatever else is placed.
        for i in np.flatnonzero(need[:, 0] > self.limits.tokens):
            while need[i, 0] > self.limits.tokens:
                self._cut(out, keys, start, need, i)
        while left.any():
            # Placed examples are dropped from the arrays now and then.
            rows = np.flatnonzero(left)
            for _ in range(max(64, len(rows) // 4)):
                live = rows[left[rows]]
                if not len(live):
                    break
                wanted = need[live]
                fits = (wanted <= self.room).all(axis=1)
                gain = (wanted * scale) @ (self.room * scale)
                if fits.any():
                    i = live[np.argmax(np.where(fits, gain, -1.0))]
                    self._put(out, keys[i], int(start[i]), int(need[i, 0]), int(need[i, 2]))
                    left[i] = False
                else:
                    self._cut(out, keys, start, need, live[np.argmax(gain)])
        return out

    def _cut(self, out: list, keys: list, start: np.ndarray, need: np.ndarray, i: int) -> None:
        """Place as much of example ``i`` as the open sequence has room for."""
        plain = int(need[i, 0] - need[i, 2])         # tokens before the loss-bearing ones
        length = int(min(need[i, 0], self.room[0], plain + self.room[2]))
        loss = max(0, length - plain)
        self._put(out, keys[i], int(start[i]), length, loss)
        start[i] += length
        need[i] -= (length, 0, loss)

    def finish(self, placed: list[tuple]) -> list[tuple]:
        """Cut the last, unfilled sequence into sequences of power-of-two lengths."""
        if not self.used:
            return placed
        last = self.sequence
        done = [p for p in placed if p[3] != last]
        ends, at = [], 0
        for bit in reversed(range(self.used.bit_length())):
            if self.used >> bit & 1:
                ends.append((at, at + (1 << bit)))
                at += 1 << bit
        for key, start, length, _, offset in (p for p in placed if p[3] == last):
            for n, (low, high) in enumerate(ends):
                a, b = max(low, offset), min(high, offset + length)
                if a < b:
                    done.append((key, start + a - offset, b - a, last + n, a - low))
        self.sequence, self.used, self.room = last + len(ends), 0, self._empty()
        return done


def _packed(batches: Iterator[pa.RecordBatch], tokenizer_path: str, limits: Limits) -> Iterator[pa.RecordBatch]:
    tokenizer = _shared_tokenizer(tokenizer_path)
    packer = Packer(limits, TaskContext.get().partitionId() << _SEQUENCE_BITS)
    open_pieces: list[tuple] = []       # of the sequence that is still being filled
    ids: dict[int, tuple] = {}          # row number -> (doc_id, token ids)
    row = waiting = 0
    fresh: list[tuple] = []

    def emit(pieces: list[tuple]) -> pa.RecordBatch:
        columns = [[], [], [], [], [], [], []]
        for key, start, length, sequence, offset in pieces:
            doc_id, tokens = ids[key]
            for c, v in zip(columns, (doc_id, start, length, zlib.crc32(tokens[start:start + length]),
                                      len(tokens), sequence, offset)):
                c.append(v)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=[c.split()[0] for c in PIECES.split(", ")])

    def settle(last: bool) -> pa.RecordBatch:
        nonlocal open_pieces, ids, fresh, waiting
        placed = open_pieces + packer.pack(fresh)
        placed = packer.finish(placed) if last else placed
        closed = [p for p in placed if last or p[3] != packer.sequence]
        open_pieces = [] if last else [p for p in placed if p[3] == packer.sequence]
        out = emit(closed)
        ids = {p[0]: ids[p[0]] for p in open_pieces}
        fresh, waiting = [], 0
        return out

    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for at in range(0, len(texts), 256):
            for doc_id, tokens in zip(doc_ids[at:at + 256], tokenizer.encode([t or "" for t in texts[at:at + 256]])):
                tokens = np.append(tokens, np.uint32(SEPARATOR)).astype("<u4")
                ids[row] = (doc_id, tokens)
                fresh.append((row, len(tokens), len(tokens) - 1))
                row, waiting = row + 1, waiting + len(tokens)
            if waiting >= BUFFER_TOKENS:
                yield settle(last=False)
    yield settle(last=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """Packs every text of ``docs``; one row per piece (the columns of ``PIECES``).

    A document is its token ids and then ``SEPARATOR``, the only token without
    loss.  A piece is the ``length`` ids from ``start`` on and stands at ``offset``
    of its sequence; ``ids_crc32`` is the CRC-32 of the ids as little-endian
    unsigned 32-bit numbers.  NULL or empty text packs as the separator alone;
    repeated rows are documents of their own; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _packed(batches, tokenizer_path, limits), PIECES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed; the tokenizer file is looked up in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, base_dir, "documents"), path)
