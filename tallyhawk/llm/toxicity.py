"""Toxicity scores from averaged subword embeddings.

A word is the average of the embeddings of its character n-grams, so a spelling or
an ending never seen in training still shares most of its vector with known words.
Texts are read in windows of a few words; a window is the average of its words and
goes through a linear softmax.  Embeddings and softmax are trained jointly with
numpy on a bounded sample of labelled texts, by one Spark task.  A text is as toxic as its most toxic
window, whatever its length, and a last logistic step turns that into a probability.

Labels hold for texts, not windows.  N-grams that surely occur in more toxic texts than
clean ones therefore point out the windows that make a text toxic.  Training starts from
this evidence and leaves out the other windows of toxic texts.  The last step is fitted on
texts that the model it judges did not see.

The two-class softmax depends on one difference of logits, which is linear in the
n-grams; the scoring tasks get just that number for each n-gram bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import fold, read

SAMPLE_TEXTS = 2000         # labelled texts of each class used for training
SAMPLE_WINDOWS = 200_000    # and windows of each class
TEXT_WINDOWS = 100, 2000    # of which one text gives a twentieth at most, within these bounds
WINDOW = 12
LONGEST_WORD = 64           # longer words are read in pieces of this many characters
NGRAMS = (3, 4, 5)
SLOTS = 1 << 17             # n-gram buckets
DIMENSION = 8
MARGIN = 2                  # standard errors by which an n-gram's evidence must stand out
THRESHOLD = 0.7


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of all ``words``, end to end, and the word each belongs to.

    Punctuation is left out; the whole word counts as one more n-gram.
    """
    marked = ["<" + (w if w.isalnum() else "".join(filter(str.isalnum, w))) + ">" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(codes)) - starts[word]).astype(np.uint64)
    whole = np.add.reduceat((codes + np.uint64(7)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) ** np.uint64(3), starts)
    hashes, owners = [whole], [np.arange(len(words))]
    for n in NGRAMS:
        if len(codes) >= n:
            inside = np.flatnonzero(word[:len(word) - n + 1] == word[n - 1:])
            h = np.full(len(inside), n, np.uint64)
            for k in range(n):
                h = (h ^ codes[inside + k]) * np.uint64(0x100000001B3)
            hashes.append(h)
            owners.append(word[inside])
    h = np.concatenate(hashes) * np.uint64(0xFF51AFD7ED558CCD)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return ((h >> np.uint64(40)) % np.uint64(SLOTS)).astype(np.int64)[order], owner[order]


def _word_logits(slot_logits: np.ndarray, words: list[str]) -> np.ndarray:
    """The mean over each word's n-grams."""
    if not words:
        return np.zeros(0)
    slots, owner = subwords(words)
    return np.bincount(owner, slot_logits[slots], len(words)) / np.bincount(owner, minlength=len(words))


def words_of(text: str | None) -> list[str]:
    words = (text or "").lower().split()
    if any(len(w) > LONGEST_WORD for w in words):
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """``slot_logits`` per n-gram bucket, ``bias`` of a window, and the final logistic step."""

    slot_logits: np.ndarray
    bias: float
    slope: float
    offset: float

    def text_scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability of being toxic; 0 for a text without words."""
        scores = np.zeros(len(texts))
        split = [words_of(t) for t in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, _word_logits(self.slot_logits, new).tolist()))
        for i, words in enumerate(split):
            if words:
                values = np.fromiter(map(known.__getitem__, words), float, len(words))
                values[1:][values[1:] == values[:-1]] = 0       # a word counts once in a row
                peak = np.add.reduceat(values, np.arange(0, len(values), WINDOW)).max() / WINDOW + self.bias
                scores[i] = 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * peak + self.offset))))
        return scores


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, end to end."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class _Sample:
    """The windows of the training texts, as word numbers, with each word's n-grams."""

    def __init__(self, texts: list[str]):
        number: dict[str, int] = {}
        ids, sizes, self.first = [np.zeros(0, np.int32)], [np.zeros(0, int)], np.zeros(len(texts) + 1, int)
        for i, text in enumerate(texts):
            words = np.array([number.setdefault(w, len(number)) for w in words_of(text)], np.int32)
            new = np.append(True, words[1:] != words[:-1])[:len(words)]      # a word counts once in a row
            starts = np.arange(0, len(words), WINDOW)
            ids.append(words[new])
            sizes.append(np.add.reduceat(new, starts, dtype=int) if len(words) else np.zeros(0, int))
            self.first[i + 1] = self.first[i] + len(starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.words, self.lengths = np.concatenate(ids), np.concatenate(sizes)
        self.begins = np.cumsum(self.lengths) - self.lengths
        words = list(number)
        parts = [subwords(words[at:at + 20_000]) for at in range(0, len(words), 20_000)]
        self.slots = np.concatenate([slots.astype(np.int32) for slots, _ in parts] or [np.zeros(0, np.int32)])
        self.sizes = np.concatenate([np.bincount(word) for _, word in parts] or [np.zeros(0, int)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def evidence(self, texts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """For each n-gram bucket, how surely more toxic texts have it than clean ones; 0 where that isn't sure.

        The difference of the two classes' log odds of having it, less ``MARGIN`` standard errors.
        """
        counts = np.full((2, SLOTS), 0.5)
        for text in np.flatnonzero(texts):
            rows = np.arange(self.first[text], self.first[text + 1])
            words = np.unique(self.words[_ranges(self.begins[rows], self.lengths[rows])])
            counts[labels[text], np.unique(self.slots[_ranges(self.starts[words], self.sizes[words])])] += 1
        without = np.array([[(texts & (labels == c)).sum() + 1] for c in (0, 1)]) - counts
        odds = np.log(counts / without)
        return np.maximum(odds[1] - odds[0] - MARGIN * np.sqrt((1 / counts).sum(axis=0)), 0)

    def logits(self, slot_logits: np.ndarray, bias: float = 0.0) -> np.ndarray:
        """Logits of all windows."""
        word = np.add.reduceat(slot_logits[self.slots], self.starts) / self.sizes
        sums = np.add.reduceat(np.append(word[self.words], 0), self.begins)
        return np.where(self.lengths > 0, sums, 0) / WINDOW + bias      # a window may only repeat the word before it

    def train(self, rows: np.ndarray, labels: np.ndarray, evidence: np.ndarray, steps: int = 60, rate: float = 3.0,
              batch: int = 1024) -> tuple[np.ndarray, float]:
        """Joint training; gives the logit difference of each n-gram bucket and the bias.

        The first dimension starts from the evidence, so the result hardly depends on the random rest.
        """
        rng = np.random.default_rng(0)
        embedding, softmax, bias = rng.normal(0, 0.1, (SLOTS, DIMENSION)), rng.normal(0, 0.1, (DIMENSION, 2)), np.zeros(2)
        embedding[:, 0], softmax[0] = 20 * evidence, (-1, 1)
        seen = [np.full_like(x, 1e-6) for x in (embedding, softmax, bias)]
        classes = [rows[labels == c] for c in (0, 1)]
        target = np.repeat([0, 1], batch // 2)
        for _ in range(steps):
            some = np.concatenate([rng.choice(c, batch // 2) for c in classes])        # as many of each class
            words = self.words[_ranges(self.begins[some], self.lengths[some])]
            counts = self.sizes[words]
            bag = np.repeat(np.repeat(np.arange(batch), self.lengths[some]), counts)
            slots, part = self.slots[_ranges(self.starts[words], counts)], np.repeat(1.0 / (counts * WINDOW), counts)
            mean = np.stack([np.bincount(bag, part * embedding[slots, d], batch) for d in range(DIMENSION)], 1)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(batch), target] -= 1
            p /= batch
            back = p @ softmax.T
            slope = np.stack([np.bincount(slots, part * back[bag, d], SLOTS) for d in range(DIMENSION)], 1)
            for x, g, s in zip((embedding, softmax, bias), (slope, mean.T @ p, p.sum(axis=0)), seen):
                s += g * g
                x -= rate * g / np.sqrt(s)
        return embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Trains on labelled texts, in any order.

    With fewer than two texts with words in a class, every text gets the commoner one's score.
    """
    order = sorted(range(len(texts)), key=lambda i: (toxic[i], texts[i] or ""))
    labels = np.array([toxic[i] for i in order], int)
    sample = _Sample([texts[i] or "" for i in order])
    worded, half = np.diff(sample.first) > 0, np.arange(len(labels)) % 2
    if not all((worded & (labels == c) & (half == h)).any() for c in (0, 1) for h in (0, 1)):
        return ToxicityModel(np.zeros(SLOTS), 0.0, 0.0, 4.0 if labels.sum() * 2 > len(labels) else -4.0)
    windows = labels[sample.owner]

    def peaks(scores: np.ndarray) -> np.ndarray:
        highest = np.full(len(labels), -np.inf)
        np.maximum.at(highest, sample.owner, scores)
        return highest

    def learn(known: np.ndarray) -> tuple[np.ndarray, float]:
        """Trains on the texts ``known``, without the windows of toxic texts that look clean.

        Logits are scaled so that the middle clean text peaks at 0 and the middle toxic one at 1,
        since the last step, fitted on some models, has to suit another.
        """
        evidence = sample.evidence(known, labels)
        scores, inside = sample.logits(evidence), known[sample.owner]
        clean = inside & (windows == 0)
        telling = (scores > np.quantile(scores[clean], 0.998)) | (scores == peaks(scores)[sample.owner])
        rows = np.flatnonzero(clean | (inside & telling))
        slot_logits, bias = sample.train(rows, windows[rows], evidence)
        highest = peaks(sample.logits(slot_logits, bias))
        low, high = (np.median(highest[known & (labels == c)]) for c in (0, 1))
        scale = max(high - low, 1e-9)
        return slot_logits / scale, (bias - low) / scale

    unseen = np.zeros(len(labels))          # each text's peak by a model that did not see it
    for h in (0, 1):
        unseen[half == h] = peaks(sample.logits(*learn(worded & (half != h))))[half == h]
    slot_logits, bias = learn(worded)
    return ToxicityModel(slot_logits.astype(np.float32), bias, *_logistic(unseen[worded], labels[worded]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a regularised logistic regression on one number."""
    scale = max(float(np.abs(x).max()), 1e-9)
    design, weights = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-3])
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + np.array([1e-2, 1e-3]) * weights)
    return float(weights[0] / scale), float(weights[1])


def _shared_out(rows: Iterable[tuple[int, str, int]], budget: int = SAMPLE_WINDOWS,
                text_windows: tuple[int, int] = TEXT_WINDOWS) -> tuple[list[str], list[int]]:
    """Texts and labels of ``rows`` (``key, text, toxic``), with at most ``budget`` windows of each class.

    The texts of a class give one window each in turn, chosen by ``key``, a hash of the
    row, until the budget is used up or a text has given its part.  So
    only the longest texts are shortened, none keeps others out or outweighs them, and
    the order of the rows does not matter.
    """
    pools, turns = ([], []), [text_windows[1]] * 2
    for n, (key, text, toxic) in enumerate(rows):
        words, pool = words_of(text), pools[toxic]
        places = np.random.default_rng(key % 2 ** 64).permutation(-(-len(words) // WINDOW))
        for turn, at in enumerate(places[:turns[toxic]].tolist()):
            pool.append((turn, key, n, at, " ".join(words[at * WINDOW:(at + 1) * WINDOW])))
        if len(pool) > budget * 5 // 4:
            pool.sort()
            del pool[budget:]
            turns[toxic] = pool[-1][0] + 1
    texts: dict[tuple, list[str]] = {}
    for toxic, pool in enumerate(pools):
        pool = sorted(pool)[:budget]
        part = max(text_windows[0], len(pool) // 20)
        for turn, key, n, _, window in sorted(pool, key=lambda w: w[1:4]):
            if turn < part:
                texts.setdefault((toxic, key, n), []).append(window)
    return [" ".join(windows) for windows in texts.values()], [toxic for toxic, *_ in texts]


def train_on(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_windows: int = SAMPLE_WINDOWS,
             text_windows: tuple[int, int] = TEXT_WINDOWS) -> ToxicityModel:
    """Trains on up to ``sample_texts`` texts of each class, chosen by a hash of their ids.

    ``labels`` has ``doc_id, toxic``.  Training sees at most ``sample_windows`` windows of
    each class.  Where the texts have more, each gives windows from all its length, a
    twentieth of the class's at most and within the bounds ``text_windows``.  So a longer
    text has no more say than the bound, and the sample fits the one task that trains;
    the driver gets the model alone.  Scoring always reads whole texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(sample_texts) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("key"), "text", "toxic")

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["key"], r["text"], r["toxic"]) for batch in batches
                for at in range(0, len(batch), 64) for r in batch.slice(at, 64).to_pylist())
        model = fit(*_shared_out(rows, sample_windows, text_windows))
        yield pa.RecordBatch.from_pylist([dict(vars(model), slot_logits=model.slot_logits.astype(np.float32).tobytes())])

    found = sample.repartition(1).mapInArrow(trained, "slot_logits binary, bias double, slope double, offset double").first()
    if found is None:           # without a labelled text Spark starts no task
        return fit([], [])
    return ToxicityModel(np.frombuffer(found.slot_logits, np.float32), found.bias, found.slope, found.offset)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the whole text is toxic.

    NULL, empty and blank texts score 0.  An existing column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*kept, F.lit(0.0).alias("toxicity")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 300_000:
                known.clear()
            texts = batch.column(kept.index("text"))
            scores = np.concatenate([model.text_scores(texts.slice(at, 256).to_pylist(), known) for at in range(0, len(texts), 256)]
                                    or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*kept, "toxicity"])

    return docs.select(*kept).mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all ``documents``, learning from the labels outside fold 1 of 3.

    ``doc_id, held_out, score, predicted``.
    """
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = train_on(docs, labels.where(fold("doc_id", 3) != 1))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
