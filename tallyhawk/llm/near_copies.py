"""Near-duplicate texts by ProbMinHash over weighted word shingles.

A text is the bag of its five-word shingles, each weighing as often as it occurs.
Texts are near copies when their probability Jaccard similarity is at least 0.8;
near copies of near copies belong to one class.

Signatures follow ProbMinHash: every shingle is a Poisson process whose rate is its
weight, each arrival hits a random component, and a component keeps the shingle of
its first arrival.  A shingle is dropped as soon as its next arrival comes after all
components have an earlier one.  The chance that two texts agree in a component is
their similarity.  Bands of components put similar texts in common buckets.

Buckets of any size are worked off without listing their pairs:

1. Texts with the same words are one node.
2. Every node of a bucket is verified against one pivot, chosen differently in each
   bucket.  Linked nodes are joined into classes.
3. A bucket that still holds several classes may hide a link between nodes that
   are both unlike its pivot.  Its nodes meet in blocks of bounded size, where pairs of
   different classes are compared until no link is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import read
from tallyhawk.session import run_folder

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5        # a pair at the threshold is missed once in 20,000 times
COMPONENTS = BANDS * BAND_ROWS
BLOCK = 512                     # nodes compared with each other in one step
_PROMISING = 0.6                # estimated similarity, five standard errors below the threshold
_BATCH_SHINGLES = 500_000

_SIGNED = "doc_id bigint, text_hash bigint, node bigint, bands array<bigint>, signature binary, shingles binary"
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


def shingles(text: str | None, hashes: dict[str, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """A hash of the text's words in order, and its shingles' hashes and weights.

    A shorter text is a single shingle; a text without words has none.
    """
    words = (text or "").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return 0, h, h.astype(np.float64)
    node = int(np.frombuffer(xxhash.xxh3_64_digest(h.tobytes()), np.int64)[0])
    size = min(SHINGLE, len(words))
    keys = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        keys = (keys ^ h[k:len(words) - size + 1 + k]) * _MIX
        keys ^= keys >> np.uint64(31)
    keys, weights = np.unique(keys, return_counts=True)
    return node, keys, weights.astype(np.float64)


def _random(keys: np.ndarray, turn: int) -> np.ndarray:
    """Uniform 64-bit numbers that depend on the key and the turn only."""
    z = keys + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * _MIX
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def prob_min_hash(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Signatures (``texts`` x ``COMPONENTS``) of weighted shingles; ``owner`` is each one's text."""
    first = np.full(texts * COMPONENTS, np.inf)
    winner = np.zeros(texts * COMPONENTS, np.uint64)
    time, turn = np.zeros(len(keys)), 0
    while len(keys):
        bits = _random(keys, turn)
        time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 1) / 2 ** 53) / weights
        last = first.reshape(texts, COMPONENTS).max(axis=1)
        alive = time < last[owner]
        keys, weights, owner, time, bits = keys[alive], weights[alive], owner[alive], time[alive], bits[alive]
        slot = owner * COMPONENTS + (_random(bits, 0) % np.uint64(COMPONENTS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = keys[won]
        turn += 1
    return winner.reshape(texts, COMPONENTS)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two bags, each as sorted keys and weights."""
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])], y[np.searchsorted(keys, b[0])] = a[1], b[1]
    # For a shared key the others' larger relative weights add up; sorted by y / x these are two running sums.
    with np.errstate(divide="ignore"):
        order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    up_to, after = np.cumsum(x), y.sum() - np.cumsum(y)
    both = (x > 0) & (y > 0)
    return float((1 / (up_to[both] / x[both] + after[both] / y[both])).sum())


def _pack_bag(keys: np.ndarray, weights: np.ndarray) -> bytes:
    # 32 bits tell the shingles of two texts apart; sorted and by significance they compress well.
    short, at = np.unique((keys >> np.uint64(32)).astype(np.uint32), return_inverse=True)
    counts = np.bincount(at, weights, len(short)).astype(np.uint32)
    return zlib.compress(np.concatenate([short, counts]).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_bag(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return both[:len(both) // 2], both[len(both) // 2:].astype(np.float64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()

    def sign(ids: list, bags: list) -> pa.RecordBatch:
        sizes = [len(b[1]) for b in bags]
        found = prob_min_hash(np.concatenate([b[1] for b in bags]), np.concatenate([b[2] for b in bags]),
                              np.repeat(np.arange(len(bags)), sizes), len(bags))
        bands = np.zeros((len(bags), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            bands = (bands ^ found[:, k::BAND_ROWS]) * _MIX
            bands ^= bands >> np.uint64(29)
        short = (found >> np.uint64(16)).astype(np.uint32)
        return pa.RecordBatch.from_arrays([
            *(pa.array(c, pa.int64()) for c in zip(*ids)), pa.array([b[0] for b in bags], pa.int64()),
            pa.array([b.view(np.int64) if n else [] for b, n in zip(bands, sizes)], pa.list_(pa.int64())),
            pa.array([s.tobytes() for s in short], pa.binary()), pa.array([_pack_bag(*b[1:]) for b in bags], pa.binary()),
        ], names=[c.split()[0] for c in _SIGNED.split(", ")])

    ids, bags, waiting = [], [], 0
    for batch in batches:
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append((doc_id, text_hash))
            bags.append(shingles(text, hashes))
            waiting += len(bags[-1][1]) + 100
            if waiting > _BATCH_SHINGLES:
                yield sign(ids, bags)
                ids, bags, waiting = [], [], 0
    if ids:
        yield sign(ids, bags)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """``table``, computed once, written to ``path`` and read from there."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node of its connected component.

    Alternates two steps until nothing changes: each node tells its larger neighbours the
    smallest one it knows, then its smaller neighbours.  ``links`` has ``a, b``.
    """
    folder, turn = run_folder(links.sparkSession, "components"), 0
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                    f"{folder}/links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        told = both.join(least, "a").select(F.explode(F.array(
            F.when(F.col("b") > F.col("a"), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))),
            F.when(F.col("a") != F.col("m"), F.struct("a", F.col("m").alias("b"))))).alias("e")).where("e IS NOT NULL").select("e.*")
        large = _stored(told.distinct(), f"{folder}/large-{turn}")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = _stored(large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")),
            F.when(F.col("b") != F.col("m"), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))).alias("e"))
            .where("e IS NOT NULL").select("e.*").distinct(), f"{folder}/small-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = now, turn + 1


def _verified(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose similarity reaches ``threshold``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = (c.to_pylist() for c in batch.columns)
            good = [similarity(_unpack_bag(p), _unpack_bag(q)) >= threshold for p, q in zip(x, y)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])
    one = nodes.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = nodes.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def _linked_in_blocks(threshold: float):
    """Links that join classes among the nodes of two blocks (or one) of a bucket."""
    def link(table: pa.Table) -> pa.Table:
        node, root, side = (table[c].to_pylist() for c in ("node", "root", "side"))
        signatures = np.stack([np.frombuffer(s, np.uint32) for s in table["signature"].to_pylist()])
        bags = [None] * len(node)
        parent = {r: r for r in root}
        found = []

        def top(r: int) -> int:
            while parent[r] != r:
                parent[r] = r = parent[parent[r]]
            return r

        def bag(i: int):
            bags[i] = bags[i] or _unpack_bag(table["shingles"][i].as_py())
            return bags[i]
        two_blocks = len(set(side)) > 1
        for i in range(len(node)):
            alike = (signatures[i + 1:] == signatures[i]).mean(axis=1)
            for j in i + 1 + np.argsort(-alike, kind="stable")[:int((alike >= _PROMISING).sum())]:
                if two_blocks and side[i] == side[j]:
                    continue
                a, b = top(root[i]), top(root[j])
                if a != b and similarity(bag(i), bag(j)) >= threshold:
                    parent[max(a, b)] = min(a, b)
                    found.append((node[i], node[j]))
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return link


def near_copy_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept``.

    ``class_id`` is the smallest ``doc_id`` of the class, and that document is the one
    ``kept``; among different texts with that id, or if no text has one, a hash of the
    text decides.  Texts that differ only in white space and letter case are copies,
    those without words included (NULL counts as empty).  Repeated rows each give a row.
    """
    return _classes(docs, threshold).drop("text_hash")


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """The rows of :func:`near_copy_classes` with ``text_hash``, which tells texts with the same id apart."""
    folder = run_folder(docs.sparkSession, "near-copies")
    signed = _stored(docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), "text").mapInArrow(_signed, _SIGNED),
                     f"{folder}/signed")

    buckets = signed.select("node", F.posexplode("bands").alias("band", "value")).distinct()
    order = F.struct(F.xxhash64("node", "band").alias("h"), F.col("node").alias("pivot"))
    pivots = buckets.groupBy("band", "value").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = buckets.join(pivots, ["band", "value"]).select("node", "band", "value", "n", F.col("first.pivot").alias("pivot"))
    shared = _stored(shared, f"{folder}/buckets")

    wanted = shared.select("node").distinct()
    nodes = _stored(signed.groupBy("node").agg(F.first("signature").alias("signature"), F.first("shingles").alias("shingles"))
                    .join(wanted, "node", "left_semi"), f"{folder}/nodes")

    pairs = shared.where("node <> pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    roots = components(_verified(pairs, nodes, threshold))

    # Buckets of two nodes are settled.  Of larger ones with the same nodes one is enough.
    open_ = shared.where("n > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    unsettled = open_.groupBy("band", "value").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.first("n").alias("n"), F.sum(F.xxhash64("node") % F.lit(1 << 40)).alias("same")) \
        .where("low <> high").groupBy("n", "same").agg(F.min(F.struct("band", "value")).alias("k")).select("k.band", "k.value")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(7)), blocks).cast("int")
    members = open_.join(unsettled, ["band", "value"]).select(
        "node", "root", "band", "value", own.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")) \
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    more = _stored(members.join(nodes, "node").groupBy("band", "value", "low", "high")
                   .applyInArrow(_linked_in_blocks(threshold), "a bigint, b bigint"), f"{folder}/more")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    rows = signed.select("doc_id", "text_hash", "node").join(roots, "node", "left") \
        .select("doc_id", "text_hash", F.coalesce("root", "node").alias("root"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    classes = rows.groupBy("root").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return rows.join(classes, "root").select("doc_id", "text_hash", F.col("first.doc_id").alias("class_id"), "class_size", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near copies; all columns are kept.

    Documents may lack an id or share one.  Rows equal in id and text count as one document.
    """
    dropped = _classes(docs, threshold).where("NOT kept").select(F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__hash"))
    same = F.col("doc_id").eqNullSafe(F.col("__gone")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(dropped, same, "left_anti")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of near copies among all ``documents``: see :func:`near_copy_classes`."""
    return near_copy_classes(read(spark, base_dir, "documents"))
