"""Mixing sources to target weights.

The texts of each source are laid end to end and cut into blocks of
``block_words`` words.  A source's target gives the number of blocks to draw
from it.  Those draws are thrown on the output shards with a pseudorandom hash,
which is a multinomial draw of each shard's source counts.  Draw ``i`` of a
source takes the block that a pseudorandom permutation of its block indices has
at ``i``; each further pass over a source uses a permutation of its own, so no
block is drawn again before all others were.  Draws and blocks are joined by index.

Everything is derived from hashes of ids, so a rerun gives the same mixture.
No step orders a whole source in one task: a document's place is a running sum
within one of ``BUCKETS`` slices of its source plus the slice's own offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import WORD_PATTERN, read, whole_text
from tallyhawk.session import checkpoint_root

_SPACE = r"\x20\x09-\x0D"
BLOCK_WORDS = 64
MAX_REPEATS = 3
BUCKETS = 4096
SHARD_BLOCKS = 65536
_ROUNDS = 12        # of the index permutation
_CHUNK = 8192       # draws made by one row


def source_targets(sizes: DataFrame, weight_cycle: int = 3, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source.  In code-point
    order, NULL last, sources weigh 1, 2, ... ``weight_cycle``, repeating.  They
    share the sum of all sizes by weight; a target stops at ``max_repeats``
    times its source's size and the others take up the excess by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("__w", ((F.row_number().over(by_name) - 1) % weight_cycle + 1).cast("double")) \
        .withColumn("__cap", F.col("source_size").cast("double") * max_repeats)
    # Sources reach their cap in the order of cap / weight.  `level` is what one
    # unit of weight gets once all earlier sources are held at their caps.
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").isNull(), "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    left_over = F.sum("source_size").over(everyone) - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("__w").over(everyone) - F.coalesce(F.sum("__w").over(earlier), F.lit(0.0))
    levelled = weighed.withColumn("__level", left_over / open_weight)
    capped = F.col("__cap") <= F.col("__level") * F.col("__w")
    final = F.max(F.when(~capped, F.col("__level"))).over(everyone)
    return levelled.withColumn("target", F.when(capped, F.col("__cap")).otherwise(F.col("__w") * final)) \
        .select("source", "source_size", "target")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """``index`` under a pseudorandom permutation of ``0 .. size - 1``.

    A swap-or-not shuffle: each round pairs every index with another one and a
    hash of the pair decides whether the two change places.
    """
    def round_(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(turn, *seed) % size - at, size)
        swap = F.xxhash64(F.greatest(at, other), turn, *seed).bitwiseAND(1) == F.lit(1)
        return F.when(swap, other).otherwise(at)
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), index, round_)


def _place(docs: DataFrame, block_words: int) -> DataFrame:
    """Documents with the place of their first word in their source.

    Adds ``size, source_size, target, __sid`` (a number per source), ``__blocks,
    __draws`` (the source's blocks and how many to draw) and ``__start``.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.xxhash64(whole_text()).alias("__text"),
        F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("bigint").alias("size"),
    ).withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "__text"), F.lit(BUCKETS))).checkpoint()
    slices = sized.groupBy("source", "__bucket").agg(F.sum("size").alias("__words"))
    sources = source_targets(slices.groupBy("source").agg(F.sum("__words").alias("source_size")))
    blocks = F.ceil(F.col("source_size") / F.lit(block_words))
    sources = sources.select(
        F.col("source").alias("__name"), "source_size", "target", blocks.alias("__blocks"),
        F.coalesce(F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))), F.lit(0))
        .cast("bigint").alias("__draws"),
        F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")).alias("__sid"))
    before = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__words").over(before), F.lit(0))) \
        .join(sources, F.col("source").eqNullSafe(F.col("__name"))) \
        .select(F.col("source").alias("__name"), F.col("__bucket").alias("__slice"), "__offset", "source_size",
                "target", "__blocks", "__draws", "__sid")
    within = Window.partitionBy("__sid", "__bucket").orderBy("doc_id", "__text") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sized.join(slices, (F.col("__bucket") == F.col("__slice")) & F.col("source").eqNullSafe(F.col("__name"))) \
        .withColumn("__start", F.col("__offset") + F.sum("size").over(within) - F.col("size")) \
        .drop("__name", "__slice", "__offset")


def _draws(placed: DataFrame, block_words: int) -> DataFrame:
    """All draws: ``__sid, __block, shard, position`` (the order within the shard)."""
    # The rows to come are many more than those that are shuffled here, so their number sets the tasks.
    words = placed.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + words // (block_words * 8 * _CHUNK)
    sources = placed.groupBy("__sid").agg(F.first("__blocks").alias("__blocks"), F.first("__draws").alias("__draws"))
    shards = F.ceil(F.sum("__draws").over(Window.partitionBy()) / F.lit(SHARD_BLOCKS))
    chunks = sources.withColumn("__shards", shards).where(F.col("__draws") > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.expr(f"(__draws - 1) div {_CHUNK}")))) \
        .repartition(tasks, "__sid", "__chunk")
    first = F.col("__chunk") * F.lit(_CHUNK)
    draws = chunks.withColumn("__i", F.explode(F.sequence(
        first, F.least(first + F.lit(_CHUNK), F.col("__draws")) - F.lit(1))))
    block = permuted(F.col("__i") % F.col("__blocks"), F.col("__blocks"), F.col("__sid"), F.expr("__i div __blocks"))
    return draws.select(
        "__sid", block.alias("__block"),
        F.pmod(F.xxhash64("__sid", "__i", F.lit("shard")), F.col("__shards")).alias("shard"),
        F.xxhash64("__sid", "__i", F.lit("position")).alias("position"))


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """The part of each document in each block: adds ``__block, first_word, words``."""
    end = F.col("__start") + F.col("size")
    low = F.col("__block") * F.lit(block_words)
    return placed.where(F.col("size") > 0).withColumn("__block", F.explode(F.sequence(
        F.expr(f"__start div {block_words}"), F.expr(f"(__start + size - 1) div {block_words}")))) \
        .withColumn("first_word", F.greatest(F.col("__start"), low) - F.col("__start")) \
        .withColumn("words", F.least(end, low + F.lit(block_words)) - F.col("__start") - F.col("first_word"))


def mixture(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture as pieces of documents: ``shard, position, doc_id, source, first_word, words``.

    Reading a shard by ``position, doc_id`` gives its blocks in their order.
    """
    placed = _place(docs, block_words)
    return _draws(placed, block_words).hint("merge").join(_pieces(placed, block_words), ["__sid", "__block"]).select(
        "shard", "position", "doc_id", "source", "__text", "size", "first_word", "words")


def mixed_amounts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mixture takes of each document: ``doc_id, size, source_size, target, taken, source``.

    ``size`` counts the words of the whole text (NULL: 0), ``taken`` those in the
    mixture, repeats counted: at most three times ``size``.  A source's taken
    words differ from ``target`` by a block or so.  Repeated rows and rows with
    a NULL id are documents of their own; other columns are ignored.
    """
    placed = _place(docs, block_words)
    times = _draws(placed, block_words).groupBy("__sid", "__block").agg(F.count(F.lit(1)).alias("__times"))
    row = ["doc_id", "source", "size", "source_size", "target", "__sid", "__start"]
    # Both sides grow with the corpus, and a narrow one unpacks to many times its shuffled size: no broadcast.
    taken = _pieces(placed, block_words).join(times.hint("merge"), ["__sid", "__block"], "left").groupBy(*row).agg(
        F.sum(F.col("words") * F.coalesce(F.col("__times"), F.lit(0))).alias("taken"))
    empty = placed.where(F.col("size") == 0).select(*row, F.lit(0).cast("bigint").alias("taken"))
    return taken.unionByName(empty).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame, block_words: int) -> DataFrame:
    """The mixture as documents with the columns of ``docs``, one row per drawn piece.

    A piece that is a whole document keeps its text as it is.  A part runs from its first
    word to its last, with the white space between them, and ``n_chars`` follows the new
    text.  Documents without words have nothing to give and are left out.  Rows must
    differ in ``doc_id`` or text: each of several equal rows would bring the pieces of all.
    """
    pieces = mixture(docs, block_words).select(
        F.col("doc_id").alias("__id"), F.col("__text").alias("__key"), F.col("size").alias("__size"),
        F.col("first_word").cast("int").alias("__first"), F.col("words").cast("int").alias("__words"),
        F.col("shard").alias("__shard"), F.col("position").alias("__position")) \
        .dropDuplicates(["__id", "__key", "__shard", "__position", "__first"])
    spaced = F.regexp_extract_all(whole_text(), F.lit(f"({WORD_PATTERN}[{_SPACE}]*)"), F.lit(1))
    part = F.regexp_replace(F.array_join(F.slice(spaced, F.col("__first") + 1, F.col("__words")), ""), f"[{_SPACE}]+\\z", "")
    text = F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(part)
    mixed = docs.withColumn("__text", F.xxhash64(whole_text())).join(
        pieces, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key"))) \
        .withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixes all ``documents``: see :func:`mixed_amounts`."""
    return mixed_amounts(read(spark, base_dir, "documents"))
