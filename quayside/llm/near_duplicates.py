"""Near-duplicate documents by a chosen-path set similarity join over word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.shingles import mix, shingle_set, similar
from quayside.llm.storage import stored
from quayside.llm.workers import tidy
from quayside.session import ship_package
from quayside.sources.tables import table_path

#: Most that a pair at the similarity limit may be missed, whatever the size of the nodes that it shares.
MISSED = 3e-6
#: Levels that every document descends before nodes are compared.
FIRST_LEVELS = 3
#: Levels after which a node is compared even if it still has very many strays.
LAST_LEVEL = 17
#: Documents that are compared with each other in one task at most. A node with more strays than that branches.
BLOCK_DOCUMENTS = 2000
#: Up to so many strays of a node meet its documents pair by pair, so that a pair that shares several nodes is compared once.
FEW_STRAYS = 3

_BLOCK = 1024


def trees_needed(level: int, percent: int) -> int:
    """Independent trees after which a pair at the limit has shared a node of ``level`` in all but few cases.

    The chance to part within a tree follows level by level from the branching
    of :func:`_descend`. Comparisons can end at several levels; each has an
    equal part of ``MISSED``.
    """
    parted = 0.0
    for _ in range(level):
        lost = 1 - percent / 100 * (1 - parted)
        parted = (2 * lost + lost**2) / 3
    ends = (LAST_LEVEL - FIRST_LEVELS) // 2 + 1
    return math.ceil(math.log(MISSED / ends) / math.log(parted)) if parted > 0 else 1


def _roots(first: int, end: int) -> np.ndarray:
    """The roots of the trees numbered from ``first`` to before ``end``; exactly every third one branches twice."""
    number = np.arange(first, end, dtype=np.uint64)
    return mix(number + np.uint64(1)) // np.uint64(3) * np.uint64(3) + number % np.uint64(3)


def _descend(nodes: np.ndarray, shingles: np.ndarray, levels: int) -> np.ndarray:
    """The nodes that a non-empty set reaches so many levels below ``nodes``.

    Every node has a hash function of its own, and every third node a second
    one; the smallest value over the set names the child. That makes 4/3
    children on average, the inverse of the usual similarity limit: a pair at the
    limit keeps meeting in one child on average, while less similar pairs part.
    """
    for _ in range(levels):
        ways = mix(np.concatenate([nodes, ~nodes[nodes % np.uint64(3) == 0]])) | np.uint64(1)
        least = np.full(len(ways), 2**64 - 1, np.uint64)
        for i in range(0, len(shingles), _BLOCK):
            np.minimum(least, (shingles[None, i : i + _BLOCK] * ways[:, None]).min(axis=1), out=least)
        nodes = mix(ways ^ mix(least))
    return nodes


def _describe(trees: int):
    """Size, digest and first nodes of the shingle set of each text."""
    roots = _roots(0, trees)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, nodes = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                nodes.append(_descend(roots, shingles, FIRST_LEVELS).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "nodes"])

    return describe


def _branch(levels: int):
    """The nodes so many levels below the ``nodes`` of each set."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below = [
                _descend(nodes.values.to_numpy().view(np.uint64), np.frombuffer(shingles.as_buffer(), np.uint64), levels).view(np.int64)
                for nodes, shingles in zip(batch.column("nodes"), batch.column("shingles"))]
            ids = np.repeat(batch.column("id").to_numpy(), [len(nodes) for nodes in below])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *below])), pa.array(ids)], ["node", "id"])

    return grow


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])


def _confirm(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    with_b = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    both = with_b.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    return stored(both.mapInArrow(tidy(_confirm(percent)), "a long, b long"), "links")


def _compare_block(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        """Links that join different components of a block, from the exact overlaps of its strays with all its sets."""
        block = block.take(np.argsort(~block.column("stray").to_numpy(), kind="stable"))
        ids, component = block.column("id").to_numpy(), block.column("component").to_numpy()
        strays = int(block.column("stray").to_numpy().sum())
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        asked = np.zeros(len(values), bool)
        asked[column[: sizes[:strays].sum()]] = True
        shared = asked & (times > 1)
        row, column = np.repeat(np.arange(len(ids)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        overlap = np.zeros((strays, len(ids)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            part = (column >= start) & (column < start + 4096)
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[part], column[part] - start] = 1
            overlap += has[:strays] @ has.T
        a, b = np.nonzero(
            ((100 + percent) * overlap >= percent * (sizes[:strays, None] + sizes)) & (component[:strays, None] != component))
        root = {c: c for c in component.tolist()}
        links = []
        for x, y in zip(a.tolist(), b.tolist()):
            one, other = root[int(component[x])], root[int(component[y])]
            if one != other:
                links.append((int(ids[x]), int(ids[y])))
                root = {c: one if r == other else r for c, r in root.items()}
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return compare


def _links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the strays of each node with all its documents.

    A large node is split: each block of its strays meets every block, so that a
    document of the main component is copied once per block of strays, however
    many documents the component has.
    """
    half = BLOCK_DOCUMENTS // 2
    whole = F.col("size") <= BLOCK_DOCUMENTS
    asking = F.when(whole, 1).otherwise(F.ceil(F.col("strays") / half))
    blocks = F.when(whole, 1).otherwise(asking + F.ceil((F.col("size") - F.col("strays")) / half))
    members = members.withColumns({"asking": asking, "blocks": blocks, "draw": F.xxhash64("id")})
    own = F.when(F.col("stray") | whole, F.pmod("draw", "asking")).otherwise(
        F.col("asking") + F.pmod("draw", F.col("blocks") - F.col("asking")))
    others = F.sequence(F.lit(0), F.when(F.col("stray"), F.col("blocks")).otherwise(F.col("asking")) - 1)
    placed = members.withColumn("own", own).withColumn("other", F.explode(others))
    placed = placed.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    full = placed.select("node", "first", "second", "id", "component", "stray").join(sets, "id")
    return stored(full.groupBy("node", "first", "second").applyInArrow(
        lambda block: _compare_block(percent)(block), "a long, b long"), "links")


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group the documents whose five-word shingle sets overlap by at least ``percent`` of their union.

    1. Documents with equal sets fall into one class, named by its smallest id.
    2. Classes descend several independent trees. A node branches by minwise
       hashes of its own, so similar classes keep meeting and others part.
    3. Every class is compared with the smallest and largest id of its nodes.
       What this leaves outside the largest component of a node are its strays;
       they are compared with the whole node, so a group of near copies costs in
       proportion to its size. Only a node with very many strays branches first.
       Similar classes part more often on a longer way, so classes of nodes that
       branched descend further trees, as many as :func:`trees_needed` tells for
       the level that they reached.
    4. Links count only after the full sets confirm them. Connected classes
       form a group.

    Needs columns ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether the
    document is that one). A null or blank text has no shingles and stands
    alone. Rows that repeat an id count as one document with all their links. A
    row without an id keeps a null ``component_id`` unless its set belongs to a
    group, and is never the kept one of a group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    trees = trees_needed(FIRST_LEVELS, percent)
    described = stored(
        docs.mapInArrow(tidy(_describe(trees)), "doc_id long, n_shingles long, set_key binary, nodes array<long>"), "shingle-sets")
    classes = stored(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "nodes").agg(F.min("doc_id").alias("id")),
        "shingle-classes")
    members = classes.select(F.explode("nodes").alias("node"), "id")
    ends = members.groupBy("node").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(members.join(ends, "node"), "tree-nodes")

    wanted = members.select("id").distinct()
    sets = stored(docs.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").mapInArrow(tidy(_sets), "id long, shingles binary"),
                  "candidate-sets")
    first = members.where("id != low").select(*_pairs("id", "low")).union(
        members.where("id != high").select(*_pairs("id", "high"))).distinct()
    links = _links(first, sets, percent)
    groups = connected_components(links)
    compared = first

    level, members = FIRST_LEVELS, members.select("node", "id")
    reached: dict[int, list[DataFrame]] = {}
    waiting = list(range(FIRST_LEVELS + 2, LAST_LEVEL + 1, 2))
    while True:
        grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = grouped.groupBy("node", "component").agg(F.count("*").alias("n"))
        open_nodes = parts.groupBy("node").agg(
            F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main")).where("main.n < size").select(
            "node", "size", (F.col("size") - F.col("main.n")).alias("strays"), F.col("main.component").alias("main"))
        members = stored(
            grouped.join(open_nodes, "node").withColumn("stray", F.col("component") != F.col("main")).drop("main"), "open-nodes")
        few = F.col("strays") <= FEW_STRAYS
        x = members.where(few & F.col("stray")).select("node", F.col("id").alias("x"), F.col("component").alias("own"))
        y = members.where(few).select("node", F.col("id").alias("y"), F.col("component").alias("other"))
        pairs = x.join(y, "node").where("own != other").select(*_pairs("x", "y")).distinct()
        found = _links(pairs.join(compared, ["a", "b"], "left_anti"), sets, percent)
        branching = (F.col("strays") > BLOCK_DOCUMENTS) & F.lit(level < LAST_LEVEL)
        found = found.union(_links_in_blocks(members.where(~few & ~branching), sets, percent))
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
        branches = members.where(branching).groupBy("id").agg(F.collect_list("node").alias("nodes"))
        if not branches.isEmpty():
            levels, level = 2, level + 2
            reached.setdefault(level, []).append(branches.select("id"))
        elif waiting and waiting[0] in reached:
            deeper = reduce(DataFrame.union, reached[waiting[0]]).distinct()
            planted, trees = trees, trees_needed(waiting.pop(0), percent)
            roots = F.array(*(F.lit(int(root)) for root in _roots(planted, trees).view(np.int64))).cast("array<long>")
            branches, levels, level = deeper.withColumn("nodes", roots), FIRST_LEVELS, FIRST_LEVELS
        else:
            break
        members = stored(branches.join(sets, "id").mapInArrow(tidy(_branch(levels)), "node long, id long"), "tree-nodes")

    names = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return described.join(names, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"))


def one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns.

    Of rows that repeat an id one stays. Rows without an id stay.
    """
    ids = near_duplicates(docs, percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    single = docs.join(ids, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return single.union(docs.where("doc_id IS NULL"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, and which document of each stays."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
