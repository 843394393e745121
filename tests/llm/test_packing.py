"""Packing: limits, an exact round trip of every token, and padding."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhawk.llm.packing import Limits, Packer, WordTokenizer, _encoder, pack_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD = ["", " ", "a", "a  b", "x\n y", " lead", "trail ", "it's 12,5\t\nok", "日本 語", "a<|endoftext|> b", "a\0 b", "é  ñ",
       "don't 've", "a\x1c b"]


def test_word_ids_equal_whole_text_ids(tokenizer_path):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["a", "Be", " ", "\n", "'s", "9", "é", ".", " "], k=40)) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer_path)
    assert [x.tolist() for x in WordTokenizer(tokenizer_path).encode(texts)] == \
        [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_limit_holds_and_nothing_is_lost():
    rng = random.Random(4)
    limits = Limits(tokens=128, segments=4, loss=60)
    packer, placed, examples = Packer(limits), [], []
    for buffer in range(5):
        new = [((buffer, i), n, rng.randint(0, n)) for i, n in enumerate(rng.choices([1, 3, 20, 90, 700], k=60))]
        examples += new
        placed += packer.pack(new)
    placed = packer.finish(placed)
    loss_from = {k: n - loss for k, n, loss in examples}
    covered, sequences = defaultdict(list), defaultdict(list)
    for key, start, length, sequence, offset in placed:
        covered[key].append((start, length))
        sequences[sequence].append((offset, length, max(0, start + length - max(start, loss_from[key]))))
    for key, n, _ in examples:
        at = 0
        for start, length in sorted(covered[key]):
            assert start == at
            at += length
        assert at == n
    for pieces in sequences.values():
        assert len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.loss
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at <= limits.tokens


def test_other_tokenizer_files_give_their_own_ids(tmp_path, tokenizer_path):
    """A file that puts a space before each text must not take the faster way."""
    with open(tokenizer_path, encoding="utf-8") as file:
        parts = json.load(file)
    parts["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(parts), encoding="utf-8")
    encode, _ = _encoder(str(tmp_path / "other.json"))
    assert encode("word") == Tokenizer.from_file(tokenizer_path).encode(" word").ids


def test_documents_round_trip(documents, tokenizer_path):
    rng = random.Random(5)
    rows = [(i, t) for i, t in enumerate(ODD + [None] + [" ".join(rng.choices(["the", "cat", "überall", "12"], k=rng.randint(1, 900)))
                                                       for _ in range(200)] + ["long text " * 20_000])]
    got = pack_documents(documents(rows), tokenizer_path).collect()
    plain, by_doc, by_sequence = Tokenizer.from_file(tokenizer_path), defaultdict(list), defaultdict(int)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id] += r.length
    for doc_id, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in by_sequence.values())
    assert max(by_sequence.values()) <= 1024 and padding == 0
    assert pack_documents(documents([]), tokenizer_path).count() == 0
    assert pack_documents(documents([(None, "a"), (None, "a")]), tokenizer_path).count() >= 2
