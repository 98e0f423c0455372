"""Mixing sources to target weights by capped water-filling, with seeded repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text_features import WORD
from quayside.sources.tables import table_path

#: Each source's documents are drawn in the order of a hash, in so many blocks.
BLOCK_BITS = 12


def _sized(docs: DataFrame, seed: str) -> DataFrame:
    """Size in words and place in the draw of each document, beside its own columns as ``document``."""
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        draw.alias("draw"), F.shiftrightunsigned(draw, 64 - BLOCK_BITS).alias("block"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source with its ``source_size``. Sources get
    ``weights`` in turn, in code-point order with null last, and share the sum of
    all sizes by weight. No target exceeds ``max_epochs`` times its source's
    size; what that cuts off goes to the others by weight, until all fit. In
    order of size per weight, those that are cut come first, and the water level
    for the others is the highest that any prefix of cut sources leaves.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    placed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn(
        "cap", F.col("source_size") * float(max_epochs))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(1))
    cut = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = placed.withColumn("level", (F.sum("source_size").over(everything) - cut) / sharing)
    return levels.select(
        "source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def _plan(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """For each source and block of its draw: whole repetitions, and the words that the part repetition takes from it on."""
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    whole = F.expr("if(source_size = 0, 0, bigint(round(target)) div source_size)")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
    return blocks.withColumn("before", before).join(
        targets.withColumn("whole", whole).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("block").alias("in_block"), "source_size", "target", "whole",
        (F.round("target").cast("long") - F.col("whole") * F.col("source_size") - F.col("before")).alias("part_left"))


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    in_draw = Window.partitionBy("source", "block").orderBy("draw", "doc_id")
    earlier = F.coalesce(F.sum("size").over(in_draw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("part_left") - F.col("earlier")))
    return sized.withColumn("earlier", earlier).join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block"))).withColumn(
        "taken", F.col("whole") * F.col("size") + part)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: str = "mix") -> DataFrame:
    """How many words of each document the mix takes, repetitions counted.

    Needs ``doc_id``, ``text`` and ``source``. See :func:`source_targets` for the
    target of a source. A target of 2.4 times the source takes every document
    twice, and a seeded 0.4 of the source once more: documents in the order of a
    hash, the last of them in part, so that the sum meets the target to a word.
    Sums over blocks of that order keep any one source spread over many tasks.

    Returns ``doc_id``, ``size`` (words; null text: 0), ``source_size``,
    ``target`` and ``taken``. The draw depends on id, text and seed only, so
    reruns agree. Repeated rows are drawn one by one. A null source is a source.
    """
    sized = stored(_sized(docs, seed).drop("document"), "document-sizes")
    return _taken(sized, _plan(sized, weights, max_epochs)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: str = "mix") -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, with the columns of ``docs``.

    Texts stay whole. A repetition of which the mix takes a part counts if that is
    at least half of the text, so each source's words come as near their target as
    its last document allows.
    """
    plan = _plan(stored(_sized(docs, seed).drop("document"), "document-sizes"), weights, max_epochs)
    times = F.expr("(2 * taken + size) div (2 * size)").cast("int")
    copies = _taken(_sized(docs, seed), plan).where("taken > 0").withColumn("copy", F.explode(F.array_repeat(F.lit(0), times)))
    return copies.select(*(F.col(f"document.`{name}`").alias(name) for name in docs.columns))


def mixed_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all sources of the ``documents`` table, weighing 1, 2 and 3 in turn, at most three epochs each."""
    return mix_sources(spark.read.parquet(table_path(base_dir, "documents")))
