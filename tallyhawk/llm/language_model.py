"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's relative
frequency, the word's relative frequency and a uniform share.  How far to trust
each depends on how often the context was seen, so every power-of-two bucket of
context frequency has weights of its own.  They are learned by expectation
maximisation on held-out counts: each training token is scored with itself deleted
from all counts.

N-gram tables grow with the corpus and are never sent to every task or to the
driver.  Texts are encoded in chunks of about ``CHUNK_TOKENS`` tokens.  A chunk sends
its distinct n-grams, packed into sorted arrays, to the tasks that count them, and
gets back, in the same order, how much the corpus adds to its own counts.  The driver sees a
histogram of fixed resolution for the maximisation, and totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import fold, read
from tallyhawk.session import run_folder

CHUNK_TOKENS = 1_000_000
CHUNKS_PER_COUNTER = 4      # a counting task gets about as many n-grams as this many chunks have
CONTEXT_BUCKETS = 40
_END = b"\n"                # no word holds white space
_STEPS_PER_DECADE = 10      # resolution of the probability ratios in the maximisation
_RATIOS = 200

_CHUNK = ("chunk bigint, doc_ids array<bigint>, learned array<boolean>, sizes array<int>, "
          "words binary, tokens binary")
_COUNTS = "part int, chunk bigint, pairs boolean, keys binary, counts binary"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then one end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), _END]


def _pack(values: np.ndarray) -> bytes:
    """An integer array with its bytes regrouped by significance, so that it compresses."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zlib.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pair_keys(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit key of each token with the one before it; a text follows an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[0] = tokens[-1]          # the last token of a chunk is an end token
    w = words[tokens]
    h = (words[before] * np.uint64(0x9E3779B97F4A7C15)) ^ (w + (w << np.uint64(21)))
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = TaskContext.get().partitionId() << 32
    ids, learned, sizes, tokens, number = [], [], [], [], {}

    def chunk() -> pa.RecordBatch:
        nonlocal made
        flat = np.concatenate(tokens)
        frequency = np.bincount(flat, minlength=len(number))
        order = np.argsort(-frequency, kind="stable")           # small numbers for frequent words
        renumbered = np.empty_like(order)
        renumbered[order] = np.arange(len(order))
        words = pd.util.hash_array(np.array(list(number), object), categorize=False)[order]
        made += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([made], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([learned], pa.list_(pa.bool_())),
             pa.array([sizes], pa.list_(pa.int32())), pa.array([words.tobytes()], pa.binary()),
             pa.array([_pack(renumbered[flat].astype(np.uint32))], pa.binary())],
            names=[c.split()[0] for c in _CHUNK.split(", ")])

    waiting = 0
    for batch in batches:
        for doc_id, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
            own = tokens_of(text)
            tokens.append(np.fromiter((number.setdefault(t, len(number)) for t in own), np.int64, len(own)))
            ids.append(doc_id)
            learned.append(bool(learn))
            sizes.append(len(own))
            waiting += len(own)
            if waiting >= CHUNK_TOKENS:
                yield chunk()
                ids, learned, sizes, tokens, number, waiting = [], [], [], [], {}, 0
    if ids:
        yield chunk()


class _Chunk:
    """One encoded chunk with the counts of its own training tokens."""

    def __init__(self, row: dict):
        self.doc_ids, self.sizes = row["doc_ids"], np.array(row["sizes"], np.int64)
        self.learned = np.repeat(np.array(row["learned"], bool), self.sizes)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.word_counts = np.bincount(self.tokens[self.learned], minlength=len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pair keys, the one of each token, and their training counts."""
        keys, at = np.unique(_pair_keys(self.words, self.tokens), return_inverse=True)
        return keys, at, np.bincount(at[self.learned], minlength=len(keys))


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i].as_py() for name in table.schema.names}


def _count_rows(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                    names=[c.split()[0] for c in _COUNTS.split(", ")])


def _sent(parts: int):
    """Each chunk's distinct n-grams and training counts, split by key over ``parts``."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _rows(b)):
            chunk = _Chunk(row)
            order = np.argsort(chunk.words)
            pairs, _, pair_counts = chunk.pairs()
            for is_pair, keys, counts in ((False, chunk.words[order], chunk.word_counts[order]), (True, pairs, pair_counts)):
                edges = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
                yield from _count_rows([
                    (p, row["chunk"], is_pair, _pack(k), _pack(c.astype(np.uint32)))
                    for p, (k, c) in enumerate(zip(np.split(keys, edges), np.split(counts, edges))) if len(k)]).to_batches()
    return send


def _counted(table: pa.Table) -> pa.Table:
    """Adds up the counts of all chunks; each chunk gets what the others add to its own.

    The amounts stand in the order of the keys that the chunk sent.  A row with a NULL chunk holds the number of distinct training words.
    """
    out = []
    for is_pair in (False, True):
        rows = [r for r in _rows(table) if r["pairs"] == is_pair]
        if not rows:
            continue
        keys = [_unpack(r["keys"], np.uint64) for r in rows]
        counts = [_unpack(r["counts"], np.uint32).astype(np.int64) for r in rows]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        start = 0
        for r, k, c in zip(rows, keys, counts):
            total = totals[at[start:start + len(k)]]
            start += len(k)
            out.append((r["part"], r["chunk"], is_pair, b"", _pack(total - c)))
        if not is_pair:
            out.append((rows[0]["part"], None, False, b"", int((totals > 0).sum()).to_bytes(8, "little")))
    return _count_rows(out)


_JOINED = "doc_ids array<bigint>, learned array<boolean>, sizes array<int>, tokens binary, word_counts binary, pair_counts binary"


def _with_totals(left: pa.Table, right: pa.Table) -> pa.Table:
    """One chunk with the corpus-wide count of each of its words and token pairs."""
    out = []
    for row in _rows(left):
        chunk = _Chunk(row)
        _, at, pair_counts = chunk.pairs()
        added = sorted(_rows(right), key=lambda r: r["part"])
        pair_counts += np.concatenate([_unpack(r["counts"], np.int64) for r in added if r["pairs"]])
        chunk.word_counts[np.argsort(chunk.words)] += np.concatenate(
            [_unpack(r["counts"], np.int64) for r in added if not r["pairs"]])
        out.append((row["doc_ids"], row["learned"], row["sizes"], row["tokens"], chunk.word_counts.astype(np.int64).tobytes(),
                    _pack(pair_counts[at].astype(np.uint64))))
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names=[c.split()[0] for c in _JOINED.split(", ")])


def _estimates(row: dict, n: int, deleted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token: context bucket, relative frequency of its pair and word, count of the word."""
    tokens = _unpack(row["tokens"], np.uint32).astype(np.int64)
    words = np.frombuffer(row["word_counts"], np.int64)
    word, pair = words[tokens], _unpack(row["pair_counts"], np.uint64).astype(np.int64)
    context = np.append(word[-1:], word[:-1])       # every text follows an end token
    less = 1 if deleted else 0
    with np.errstate(divide="ignore", invalid="ignore"):
        p2 = np.where(context > less, (pair - less) / (context - less), 0.0)
        p1 = (word - less) / max(1, n - less)
    bucket = np.minimum(np.log2(np.maximum(context - less, 0) + 1).astype(int), CONTEXT_BUCKETS - 1)
    return bucket, p2, p1, word


def learn_weights(histogram: dict[tuple[int, int, int], int], rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimate for each context bucket.

    ``histogram`` counts deleted tokens by bucket and by the two estimates' ratio to
    the uniform one in steps of a tenth of a decade; step 0 means an estimate of 0.
    """
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXT_BUCKETS, 1))
    if histogram:
        cells = np.array(list(histogram))
        counts = np.array(list(histogram.values()), float)
        ratio = lambda step: np.where(step > 0, 10.0 ** ((step - _RATIOS / 2) / _STEPS_PER_DECADE), 0.0)
        estimates = np.stack([ratio(cells[:, 1]), ratio(cells[:, 2]), np.ones(len(cells))], 1)
        for _ in range(rounds):
            share = weights[cells[:, 0]] * estimates
            share *= (counts / share.sum(axis=1))[:, None]
            total = np.stack([np.bincount(cells[:, 0], share[:, j], CONTEXT_BUCKETS) for j in range(3)], 1)
            # A little of the starting weights keeps each bucket's estimates positive.
            total += np.array([0.3, 0.6, 0.1])
            weights = total / total.sum(axis=1, keepdims=True)
    weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())]     # an unseen context says nothing
    return weights


def score_texts(docs: DataFrame, learn_from) -> DataFrame:
    """Scores every text with a model of the texts for which ``learn_from`` holds.

    Result: ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the model's log10 probability of the whole text, its end included;
    ``base_score`` that of a unigram model with half a count added to every word and
    one unseen word.  NULL text is empty: just an end token.  Repeated rows are
    scored, and learned from, as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(learn_from, F.lit(False)).alias("learn")) \
        .mapInArrow(_encoded, _CHUNK).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(_CHUNK).parquet(f"{folder}/chunks")
    parts = max(1, chunks.count() // CHUNKS_PER_COUNTER)
    counts = chunks.mapInArrow(_sent(parts), _COUNTS).groupBy("part").applyInArrow(_counted, _COUNTS)
    counts.write.partitionBy("pairs").parquet(f"{folder}/counts")
    counts = spark.read.schema(_COUNTS).parquet(f"{folder}/counts")
    chunks.groupBy("chunk").cogroup(counts.where("chunk IS NOT NULL").groupBy("chunk")) \
        .applyInArrow(_with_totals, _JOINED).write.parquet(f"{folder}/joined")
    joined = spark.read.schema(_JOINED).parquet(f"{folder}/joined")

    v = sum(int.from_bytes(r.counts, "little") for r in counts.where("chunk IS NULL").select("counts").toLocalIterator())
    learned_sizes = F.transform(F.arrays_zip("learned", "sizes"), lambda x: F.when(x.learned, x.sizes.cast("bigint")).otherwise(0))
    n = joined.agg(F.sum(F.aggregate(learned_sizes, F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    uniform = 1.0 / (v + 1)

    def deleted_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _rows(b)):
            bucket, p2, p1, _ = _estimates(row, n, deleted=True)
            own = np.repeat(np.array(row["learned"], bool), np.array(row["sizes"]))
            with np.errstate(divide="ignore"):
                step = [np.where(p > 0, np.clip(np.rint(np.log10(np.maximum(p, 1e-300) / uniform) * _STEPS_PER_DECADE) + _RATIOS / 2,
                                                1, _RATIOS - 1), 0).astype(np.int64) for p in (p2, p1)]
            cells, times = np.unique(((bucket * _RATIOS + step[0]) * _RATIOS + step[1])[own], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times.astype(np.int64))], names=["cell", "n"])

    cells = joined.mapInArrow(deleted_tokens, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = learn_weights({(r.cell // _RATIOS ** 2, r.cell // _RATIOS % _RATIOS, r.cell % _RATIOS): r.n for r in cells})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _rows(b)):
            bucket, p2, p1, word = _estimates(row, n, deleted=False)
            w = weights[bucket]
            per_token = [np.log10(w[:, 0] * p2 + w[:, 1] * p1 + w[:, 2] * uniform),
                         np.log10((word + 0.5) / (n + 0.5 * (v + 1))), word > 0]
            sizes = np.array(row["sizes"], np.int64)
            score, base, known = (np.add.reduceat(x.astype(float), np.cumsum(sizes) - sizes) for x in per_token)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["learned"], pa.bool_()), pa.array(sizes),
                 pa.array(known.astype(np.int64)), pa.array(np.full(len(sizes), n, np.int64)), pa.array(base), pa.array(score)],
                names=["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return joined.mapInArrow(scored, "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, "
                                     "train_tokens bigint, base_score double, score double")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all ``documents``, learning from those outside fold 1 of 5; see :func:`score_texts`."""
    scored = score_texts(read(spark, base_dir, "documents"), fold("doc_id", 5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
