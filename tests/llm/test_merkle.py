"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.merkle import folded, leaf_digest, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, source, lang="en"):
    values = [doc_id, source, lang, len(text or ""), text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root and each node's siblings, level by level."""
    proofs, where, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, at in zip(proofs, where):
            run = level[at // 16 * 16:at // 16 * 16 + 16]
            proof.append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        where = [at // 16 for at in where]
        level = [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def expected(rows):
    trees = {}
    for doc_id, text, source in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id, plain_leaf(doc_id, text, source)))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[s])]) for s in sources]
    root, above = plain_tree([subroot for subroot, _ in built])
    return Counter((doc_id, s, leaf, subroot, root, tuple(proof + upper))
                   for s, (subroot, proofs), upper in zip(sources, built, above)
                   for (_, doc_id, leaf), proof in zip(sorted(trees[s]), proofs))


def found(df):
    return Counter((*tuple(r)[:5], tuple(map(tuple, r.proof))) for r in df.collect())


def odd_rows():
    hot = [(i * 7 % 1000, f"text {i}", "hot") for i in range(1000)]
    other = [(i, None if i % 5 == 0 else "é" * i, f"site {i % 40}") for i in range(-3, 60)]
    return hot + other + [(None, "x", "hot"), (3, "again", "hot"), (3, "again", "hot"), (1, "x" * 100_000, None), (2, "", "")]


@pytest.mark.parametrize("block", [16, 16 ** 3])    # small blocks take several passes
def test_matches_a_plain_tree(documents, block):
    docs = documents(odd_rows()).selectExpr("*", "'x' AS tree", "1 AS part")
    assert found(manifest(docs, block=block)) == expected(odd_rows())


def test_one_document_and_none(documents):
    only = manifest(documents([(1, "a", "s")])).first()
    assert only.leaf == only.subroot == only.root == plain_leaf(1, "a", "s") and only.proof == []
    assert manifest(documents([])).count() == 0


def test_proofs_hold_for_the_text_alone(documents):
    rows = [(i, f"Text {i}", f"s{i % 3}") for i in range(100)]
    docs = documents(rows).withColumn("changed", leaf_digest(text=F.lower("text")))
    kept = manifest(docs, ["doc_id", "changed", "root"])
    assert kept.columns == ["doc_id", "changed", "leaf", "subroot", "root", "proof"]
    checked = kept.select(folded("leaf") == kept.root, folded("changed") == kept.root).distinct().collect()
    assert [tuple(r) for r in checked] == [(True, False)]
