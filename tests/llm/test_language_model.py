"""Language-model scores against a plain-Python model of the same counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhawk.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    chain = {w: rng.choices("abcdefghij", k=3) for w in "abcdefghij"}

    def text(n):
        w, out = "a", []
        for _ in range(n):
            w = rng.choice(chain[w])
            out.append(w.upper() if rng.random() < 0.2 else w)
        return " ".join(out)
    odd = ["", None, " \n", "É é x unseen", "w" * 100_000, "b a " * 20_000]
    return [(i, text(rng.randint(0, 60))) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(odd * 2)] + [(None, "a b"), (None, "a b")]


def test_counts_and_probabilities(spark, documents, rows):
    got = lm.score_texts(documents(rows, 5), F.col("doc_id") % 4 != 1).collect()
    assert len(got) == len(rows)
    train = [tokens(t) for i, t in rows if i is not None and i % 4 != 1]
    count = Counter(w for t in train for w in t)
    n, v = sum(count.values()), len(count)
    texts = dict(rows)
    gain = 0.0
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score <= 0
        if not r.learned and r.doc_id is not None and r.doc_id < 1000:
            gain += r.score - r.base_score
    assert gain > 100       # the words follow a chain, which only the pair estimate can know


def test_probabilities_sum_to_one(spark, documents):
    """All two-token texts over the vocabulary, one unseen word and the end."""
    words = ["a", "b", "c"]
    train = [(i, " ".join(random.Random(i).choices(words, k=5))) for i in range(50)]
    probe = [(100 + i, w) for i, w in enumerate([*words, "unseen", ""])]
    got = {r.doc_id: r.score for r in lm.score_texts(documents(train + probe), F.col("doc_id") < 100).collect()}
    more = [(200 + i, f"{a} {b}") for i, (a, b) in enumerate((a, b) for a in words for b in [*words, "unseen"])]
    both = {r.doc_id: r.score for r in lm.score_texts(documents(train + more), F.col("doc_id") < 100).collect()}
    assert sum(10 ** got[i] for i, _ in probe) < 1
    assert sum(10 ** s for i, s in both.items() if i >= 200) < 1


def test_weights_follow_the_better_estimate():
    steps = lm._RATIOS // 2
    weights = lm.learn_weights({(5, steps + 20, steps): 10_000, (6, 0, steps + 10): 10_000})
    assert weights[5, 0] > 0.9 and weights[6, 1] > 0.9 and weights.sum(axis=1) == pytest.approx(1)


def test_empty_table(documents):
    assert lm.score_texts(documents([]), F.lit(True)).count() == 0
