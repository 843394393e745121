"""The stages in sequence on documents that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, documents, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ten", "ru", "sa"], k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = [(i, prose(rng.randint(30, 200)), f"s{i % 4}") for i in range(400)]
    toxic = [(1000 + i, prose(40) + " grobbex" + word()[:2] + " " + prose(9), "s0") for i in range(150)]   # a made-up insult
    copies = [(2000 + i, clean[i][1] + " ", "s1") for i in range(40)]
    near = [(3000 + i, clean[i][1] + " " + word(), "s2") for i in range(40)]
    documents(clean + toxic + copies + near).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(d, 0) for d, *_ in clean[::2]] + [(d, 1) for d, *_ in toxic[::2]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))
        seen[name] = [r.doc_id for r in result.select("doc_id").collect()]
        if name != "packing":
            assert result.columns == docs.columns
            docs = result
    assert len([i for i in seen["toxicity"] if 1000 <= i < 2000]) <= 10
    assert len([i for i in seen["toxicity"] if not 1000 <= i < 2000]) >= 470
    texts = {d: t for d, t, _ in clean + toxic + copies + near}
    squeezed = [texts[i].replace(" ", "") for i in seen["exact_dedup"]]
    assert len(set(squeezed)) == len(squeezed)
    assert not [i for i in seen["near_dedup"] if i >= 3000 and len(texts[i].split()) > 40 and i - 1000 in seen["near_dedup"]]
    assert set(seen["packing"]) == set(seen["mixture"]) <= set(seen["near_dedup"])
    # Of a text and its copy with a space more, the longer one stays.
    survivors = {i + 2000 if i < 40 else i for i, *_ in clean}
    assert len(survivors & set(seen["near_dedup"])) >= 390
