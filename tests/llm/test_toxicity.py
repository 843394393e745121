"""Toxicity scores: held-out accuracy on texts the test makes up, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyhawk.llm.toxicity import _shared_out, fit, score_texts, subwords, train_on


def make_texts(n, seed):
    """Invented syllable words; toxic texts hold a made-up insult with a random ending."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ten", "ru", "sa"], k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 300))]
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "grobbex" + word()[:3])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = make_texts(600, 1)
    return fit([t for _, t, _ in rows], [y for _, _, y in rows])


def test_held_out_accuracy_with_unseen_spellings(model):
    rows = make_texts(400, 2)
    predicted = model.text_scores([t for _, t, _ in rows], {}) >= 0.7
    assert np.mean(predicted == np.array([y for *_, y in rows], bool)) > 0.95


@pytest.mark.parametrize("seed", range(3))
def test_one_insult_among_many_words_is_found_in_any_order(seed):
    """Short texts with a single made-up insult; the order of the labelled texts must not matter."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ten", "ru", "sa"], k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = [prose(rng.randint(30, 200)) for _ in range(400)]
    toxic = [prose(40) + " grobbex" + word()[:2] + " " + prose(9) for _ in range(150)]
    labelled = [(t, 0) for t in clean[::2]] + [(t, 1) for t in toxic[::2]]
    models = []
    for _ in range(2):
        rng.shuffle(labelled)
        models.append(fit(*map(list, zip(*labelled))))
    assert (models[0].slot_logits == models[1].slot_logits).all() and models[0].offset == models[1].offset
    assert (models[0].text_scores(toxic, {}) < 0.7).sum() <= 5
    assert (models[0].text_scores(clean, {}) >= 0.7).sum() <= 5


def test_repeated_words_alone_do_not_stop_training():
    texts = ["la " * 40 + end for end in ["", "ka", "mi ka", "lo"]] * 2
    assert ((0 <= (scores := fit(texts, [0, 1] * 4).text_scores(texts, {}))) & (scores <= 1)).all()


def test_subwords_do_not_depend_on_neighbours():
    words = ["a", "idiot,", "öäü", "", "日本語の", "idiot"]
    slots, owner = subwords(words)
    for i, w in enumerate(words):
        assert sorted(slots[owner == i]) == sorted(subwords([w])[0])
    assert sorted(slots[owner == 1]) == sorted(slots[owner == 5])


def test_spark_scores_keep_rows_and_columns(documents, model):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x" * 100_000), (4, "x" * 100_000), (None, "grobbexka ka lo")]
    docs = documents(rows).withColumn("toxicity", F.lit("old")).withColumn("words", F.lit(1))
    got = score_texts(docs, model).collect()
    assert len(got) == 6 and set(got[0].asDict()) == set(docs.columns)
    assert {r.doc_id: r.toxicity for r in got if r.doc_id in (1, 2, 3)} == {1: 0.0, 2: 0.0, 3: 0.0}
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert score_texts(documents([]), model).count() == 0


def test_missing_labels_give_one_score(spark, documents):
    docs = documents([(1, "a b"), (2, None)])
    empty = train_on(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    one = train_on(docs, spark.createDataFrame([(1, 0), (2, None), (None, 0)], "doc_id bigint, toxic int"))
    for m in (empty, one):
        assert all(r.toxicity < 0.5 for r in score_texts(docs, m).collect())


def test_a_huge_text_keeps_no_other_out(spark, documents):
    """One text of each class, first in the table, is longer than all that training reads of a class."""
    rows = make_texts(240, 3)
    huge = [(-2, "kalo mi tenru " * 810_000, 0), (-1, "kalo grobbexlo tenru " * 810_000, 1)]     # made up like the others
    docs = documents([(i, t) for i, t, _ in huge + rows], partitions=1)
    model = train_on(docs, spark.createDataFrame([(i, y) for i, _, y in huge + rows], "doc_id bigint, toxic int"))
    unseen = make_texts(200, 4)
    predicted = model.text_scores([t for _, t, _ in unseen], {}) >= 0.7
    assert np.mean(predicted == np.array([y for *_, y in unseen], bool)) > 0.95


def test_long_texts_share_the_budget_in_any_order():
    rows = [Row(key=i * 7919 - 9000, text=" ".join(f"w{i}x{k}" for k in range(12 * n)), toxic=i % 2)
            for i, n in enumerate([500, 3, 40, 40, 2, 300, 60, 1])]
    texts, toxic = _shared_out(rows, budget=50)
    for c, sizes in enumerate([[2, 16, 16, 16], [1, 3, 23, 23]]):
        assert sorted(len(t.split()) // 12 for t, y in zip(texts, toxic) if y == c) == sizes
    assert _shared_out(rows[::-1], budget=50) == (texts, toxic)
    whole, _ = _shared_out(rows[1:5])
    assert sorted(whole) == sorted(r.text for r in rows[1:5])
