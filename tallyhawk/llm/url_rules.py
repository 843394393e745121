"""Allow and block rules for URLs, looked up in a memory-mapped array of digests.

A rule names a host and the start of a path.  It fits that host and all its subdomains
where the URL's path starts as the rule's does.  The longest rule that fits decides, of
equally long ones that with the longer host; URLs that no rule fits are allowed.

The rules' 64-bit xxHash digests are sorted and written to one file together with the
rules themselves.  Spark copies the file to every executor, whose Python workers map it
into memory and share it.  A task looks up all the rules that its URLs could fit with one
vectorised binary search, and confirms every digest found against the stored rule, so a
collision never decides.  Lists too long for a file are looked up with a join instead.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import read
from tallyhawk.operators.skew import salted_lookup

ALLOW, BLOCK = "allow", "block"
MAPPED_RULES = 5_000_000    # rules that one file holds, some 50 bytes each

# Rules for the example sites: host, start of the path, verdict.
SITE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
RULES = "host string, path string, verdict string"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column | str) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column | str) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleFile:
    """The sorted digests of a rule list, and the rules in the same order."""

    def __init__(self, path: str):
        count, shapes = np.fromfile(path, np.int64, 2).tolist()
        self.shapes = np.memmap(path, np.int64, "r", 16, (shapes, 2)) if shapes else np.zeros((0, 2), np.int64)
        at = 16 + 16 * shapes
        self.keys = np.memmap(path, np.uint64, "r", at, count) if count else np.zeros(0, np.uint64)
        self.ends = np.memmap(path, np.int64, "r", at + 8 * count, count) if count else np.zeros(0, np.int64)
        self.blocks = np.memmap(path, np.uint8, "r", at + 16 * count, count) if count else np.zeros(0, np.uint8)
        self.text = np.memmap(path, np.uint8, "r", at + 17 * count) if count else np.zeros(0, np.uint8)

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str, str]]) -> None:
        """``rules`` are different pairs of host and path, with their verdict."""
        rules = list(rules)
        names = [(host + start).encode() for host, start, _ in rules]
        keys = np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)
        order = np.argsort(keys, kind="stable")
        shapes = sorted({(host.count(".") + 1, len(start)) for host, start, _ in rules})
        with open(path, "wb") as file:
            np.array([len(rules), len(shapes)], np.int64).tofile(file)
            np.array(shapes, np.int64).tofile(file)
            keys[order].tofile(file)
            np.cumsum([len(names[i]) for i in order], dtype=np.int64).tofile(file)
            np.array([rules[i][2] == BLOCK for i in order], np.uint8).tofile(file)
            file.write(b"".join(names[i] for i in order))

    def _rule(self, i: int) -> bytes:
        return self.text[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def find(self, names: list[str]) -> np.ndarray:
        """The place of each of ``names`` in the list, or -1."""
        encoded = [n.encode() for n in names]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))
        found = np.full(len(names), -1)
        first = np.searchsorted(self.keys, wanted)
        for i in np.flatnonzero(first < np.searchsorted(self.keys, wanted, "right")):
            at = first[i]
            while at < len(self.keys) and self.keys[at] == wanted[i]:
                if self._rule(at) == encoded[i]:
                    found[i] = at
                    break
                at += 1
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The deciding rule of each URL and the verdict."""
        number: dict[str, int] = {}
        fitting = []
        shapes = self.shapes.tolist()
        for host, path in zip(hosts, paths):
            labels = host.split(".")
            names = [(".".join(labels[-n:]), path[:length]) for n, length in shapes if n <= len(labels) and length <= len(path)]
            fitting.append([(len(h + p), len(h), number.setdefault(h + p, len(number))) for h, p in names])
        names = list(number)
        places = self.find(names).tolist()
        rules, verdicts = [], []
        for fits in fitting:
            best = max((f for f in fits if places[f[-1]] >= 0), default=(None,))[-1]
            rules.append(None if best is None else names[best])
            verdicts.append(BLOCK if best is not None and self.blocks[places[best]] else ALLOW)
        return rules, verdicts


@lru_cache(maxsize=4)
def _shared_file(path: str) -> RuleFile:
    """One mapping for each worker process."""
    return RuleFile(path)


def _by_file(urls: DataFrame, rules: DataFrame) -> DataFrame:
    name = f"url-rules-{uuid.uuid4().hex}"
    built = os.path.join(SparkFiles.getRootDirectory(), name)     # Spark removes this folder with the session
    RuleFile.write(built, rules.toLocalIterator())
    urls.sparkSession.sparkContext.addFile(built)
    schema = urls.select("*", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema.fields[-2:]:
        field.nullable = True
    host, path = urls.columns.index("host"), urls.columns.index("path")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _shared_file(SparkFiles.get(name))
        for batch in batches:
            found = file.judge(batch.column(host).to_pylist(), batch.column(path).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, pa.string()) for c in found]], names=schema.names)

    return urls.mapInArrow(judged, schema)


def _by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The same result for a list of any length: every rule that a URL could fit is looked up as a row."""
    labels = F.split("host", r"\.", -1)
    found = rules.select(F.size(labels).alias("labels"), F.length("path").alias("length")).distinct().collect()
    shapes = F.from_json(F.lit(json.dumps([r.asDict() for r in found])), "array<struct<labels: int, length: int>>")
    fits = F.transform(F.filter(shapes, lambda s: (s["labels"] <= F.size(labels)) & (s["length"] <= F.length("path"))),
                       lambda s: F.concat(F.array_join(F.slice(labels, -s["labels"], s["labels"]), "."),
                                          F.substring(F.col("path"), F.lit(1), s["length"])))
    pairs = urls.select("host", "path").distinct()
    tried = pairs.select("host", "path", F.explode(F.array_distinct(fits)).alias("rule"))
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict")
    best = (salted_lookup(tried, known, ["rule"]).where(F.col("verdict").isNotNull()).groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1))))
                 .alias("best")))
    return (salted_lookup(urls, best, ["host", "path"])
            .select(*urls.columns, "best.rule", F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")))


def judge_urls(pages: DataFrame, rules: DataFrame, mapped_rules: int = MAPPED_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    ``rules`` has the columns of ``RULES``; those without a host are ignored, a NULL path
    fits every path, and of equal rules with different verdicts the one that blocks
    counts.  ``rule`` is host and path of the rule that decides, NULL where none fits.  A
    NULL URL, or one without ``://``, has no host and is allowed.  Existing columns with
    the names of the new ones are replaced; repeated rows all stay.  More than
    ``mapped_rules`` rules are joined instead of mapped.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(*kept, host_of("url").alias("host"), path_of("url").alias("path"))
    rules = (rules.select(F.translate("host", _CAPITALS, _CAPITALS.lower()).alias("host"),
                          F.coalesce("path", F.lit("")).alias("path"), "verdict").where(F.col("host") != "")
             .groupBy("host", "path").agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
             .select("host", "path", F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict")))
    return (_by_file if rules.count() <= mapped_rules else _by_join)(urls, rules)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL under ``SITE_RULES``: ``page_id, host, path, rule, verdict``."""
    return judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), spark.createDataFrame(SITE_RULES, RULES)).drop("url")
