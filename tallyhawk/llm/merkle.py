"""Merkle manifest of a dataset, with an inclusion proof for every document.

Every document is a leaf; each run of ``FAN_OUT`` neighbouring nodes has one parent,
whose digest is the SHA-256 of its children's digests.  Each source is a tree of its
own, and the sources' roots are the leaves of one more tree.  Publishing the root
commits to every text: whoever holds a document and its proof can recompute the root.

Digests and proofs move by time-forward processing.  A node's label is the moment
when its last child is known.  The forward sweep reads the leaves in order and sends
each digest to its parent through a priority queue ordered by label; the reversed
sweep sends each parent's proof back to its children the same way.  One sweep covers
a block of ``BLOCK`` neighbouring leaves; digests that leave a block travel to the
next pass through Spark's sorted shuffle, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import read
from tallyhawk.session import checkpoint_root

FAN_OUT = 16
BLOCK = FAN_OUT ** 3        # leaves of one sweep
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<before: string, after: string>>"
_PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


class Sweep:
    """The part of a tree above ``leaves``, up to ``height`` levels or its single top node."""

    def __init__(self, leaves: Sequence[str], height: int):
        self.leaves, self.height = leaves, height
        self.runs: list[tuple[int, int, list[str]]] = []    # label and children of every inner node, in order
        self.top = self._forward()

    def _label(self, level: int, index: int) -> tuple[int, int]:
        """When node ``index`` of ``level`` is complete: its last leaf, then its level."""
        return min((index + 1) * FAN_OUT ** level, len(self.leaves)) - 1, level

    def _forward(self) -> str:
        if not self.height:
            return self.leaves[0]
        queue: list[tuple] = []
        for now, leaf in enumerate(self.leaves):
            heappush(queue, (*self._label(1, now // FAN_OUT), now, leaf))
            while queue and queue[0][0] == now:
                _, level, index, digest = heappop(queue)
                children, parent = [digest], index // FAN_OUT
                while queue and queue[0][:2] == (now, level):
                    children.append(heappop(queue)[3])
                self.runs.append((now, level, children))
                digest = _digest(children)
                if level < self.height:
                    heappush(queue, (*self._label(level + 1, parent // FAN_OUT), parent, digest))
        return digest

    def proofs(self, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
        """For every leaf the siblings before and after it, level by level; ``above`` is the top node's proof."""
        queue: list[tuple] = [(1 - len(self.leaves), -self.height, above)]
        parents, found = reversed(self.runs), []
        while queue:
            _, level, proof = heappop(queue)
            if level == 0:
                found.append(proof)
                continue
            end, level, children = next(parents)
            first = end // FAN_OUT ** level * FAN_OUT
            for k in range(len(children)):
                label = self._label(level - 1, first + k)
                heappush(queue, (-label[0], -label[1], [("".join(children[:k]), "".join(children[k + 1:])), *proof]))
        return found[::-1]


def _height(size: int, block: int) -> int:
    """Levels from ``size`` nodes to their root, within one block."""
    height = 0
    while size > 1 and FAN_OUT ** height < block:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _sweep(nodes: pa.Table, block: int) -> Sweep:
    return Sweep(nodes["digest"].to_pylist(), _height(nodes["size"][0].as_py(), block))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds ``index``, from 0 within the node's tree in the order of ``rank``, and the tree's ``size``.

    A tree may hold most of the rows.  The rows are therefore sorted in parallel, and only
    the number of each tree's rows in each partition is put in order.
    """
    placed = nodes.orderBy(F.asc_nulls_first("tree"), "rank", "digest").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    stretches = placed.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        F.col("part").alias("_part"), F.col("tree").alias("_tree"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"))
    same = (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree"))
    return placed.join(stretches, same).select("tree", (F.col("at") + F.col("shift")).alias("index"), "size", "digest", "row")


def _block_of(block: int) -> Column:
    return F.expr(f"index DIV {block}").alias("block")


def _parents(nodes: DataFrame, block: int) -> DataFrame:
    """One node for each block of ``nodes``."""
    def rise(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        return pa.table({"tree": table["tree"][:1], "index": [table["index"][0].as_py() // block],
                         "size": [-(-table["size"][0].as_py() // block)], "digest": [_sweep(table, block).top]})

    return nodes.select("tree", "index", "size", "digest").groupBy("tree", _block_of(block)).applyInArrow(
        rise, "tree string, index bigint, size bigint, digest string").checkpoint()


def _proofs_of(nodes: DataFrame, parents: DataFrame, block: int) -> DataFrame:
    """``nodes`` with ``proof`` and ``roots``, given those of their blocks."""
    def descend(children: pa.Table, above: pa.Table) -> pa.Table:
        children = children.sort_by("index")
        proof = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
        proofs = _sweep(children, block).proofs(proof)
        before, after = ([step[side] for step in chain.from_iterable(proofs)] for side in (0, 1))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        offsets = pa.array([0, *accumulate(map(len, proofs))], pa.int32())
        return (children.append_column("proof", pa.ListArray.from_arrays(offsets, steps).cast(_PROOF_TYPE))
                .append_column("roots", pa.chunked_array([above["roots"].combine_chunks().take(pa.array([0] * len(children)))])))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return (nodes.groupBy("tree", _block_of(block)).cogroup(parents.groupBy("tree", F.col("index").alias("block")))
            .applyInArrow(descend, f"{fields}, proof {_PROOF}, roots array<string>"))


def _tops(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes`` and every level of blocks above them, up to one node for each tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or largest > 1:
        levels.append(_parents(levels[-1], block))
        largest = -(-largest // block)
    return levels


def _descended(levels: list[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    for nodes in reversed(levels[:-1]):
        tops = _proofs_of(nodes, tops, block)
    return tops


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document: SHA-256 over its columns, each with its length in bytes before it, or ``-`` for NULL.

    ``changed`` gives other values for some of the columns.
    """
    values = [changed.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(docs: DataFrame, keep: Sequence[str] = ("doc_id", "source"), block: int = BLOCK) -> DataFrame:
    """One row for each row of ``docs``: the columns ``keep`` and ``leaf``, ``subroot``, ``root``, ``proof``.

    ``subroot`` is the root of the source's tree, ``root`` that of all.  ``proof`` has one
    entry a level, from the leaf up: the digests of the siblings before and after the node,
    joined.  Leaves stand by ``doc_id``, NULL first, and rows of equal id by digest, so the
    root does not depend on how the table is stored; repeated rows are leaves of their own.
    NULL is a source, and the first.  An empty table has no rows and no root.  A kept column
    with the name of a result is replaced.  Keep small columns only: they are sorted.
    ``block``, a power of ``FAN_OUT``, is the number of leaves that one sweep covers; it does
    not change the result.
    """
    checkpoint_root(docs.sparkSession)
    keep = [c for c in keep if c not in ("leaf", "subroot", "root", "proof")]
    row = F.struct(*[F.col(c) for c in keep], leaf_digest().alias("leaf"))
    hashed = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("rank"), row.alias("row")).checkpoint()
    leaves = _numbered(hashed.withColumn("digest", F.col("row.leaf")))
    sources = _tops(leaves, block)

    subroots = sources[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("rank"), "digest",
                                  F.struct(F.col("tree").alias("source")).alias("row"))
    everything = _tops(_numbered(subroots), block)
    root = everything[-1].select("tree", "index", F.array().cast(_PROOF).alias("proof"), F.array("digest").alias("roots"))
    source_proofs = _descended(everything, root, block).select(
        F.col("row.source").alias("tree"), F.lit(0).cast("bigint").alias("index"), "proof",
        F.concat(F.array("digest"), "roots").alias("roots"))
    return _descended(sources, source_proofs, block).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def verified_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all ``documents``, checked against a copy in which every fifth text has lost its capitals.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: ``proof_sha256`` is
    the SHA-256 of the proof's digests, and ``folded_root`` follows from the copy's leaf and
    the manifest's proof.  A document is verified when that is the root.
    """
    docs = read(spark, base_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copy = F.when(tampered, leaf_digest(text=F.translate("text", capitals, capitals.lower())))
    found = manifest(docs.withColumn("copy", copy), ["doc_id", "copy"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("copy", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
