"""Ranked lexical search of many texts at once, pruned by the lengths of the documents' impact vectors.

A document is a vector of impacts, one for each term that the searched texts
use, and its score for a text is the inner product with the weights of that
text's terms. Vectors are ordered by length and read in buckets of similar
length. Lengths alone rule out most buckets for a text (Cauchy-Schwarz); in the
others, the impacts of its weightiest terms and the length of the rest bound
each document's score. Documents that pass are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.session import ship_package
from quayside.sources.tables import table_path

#: Bytes of searched texts that share one pass over the documents and are sent to all tasks.
BLOCK_BYTES = 8 << 20
#: Terms of a text whose impacts are looked at before a document is scored in full.
FOCUS = 4
#: Allowance for rounding in bounds.
_SLACK = 1 + 1e-9
_NO_ID = 2**63 - 1

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _count(number: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                counts = Counter(found)
                sizes.append(len(found))
                known = [(number[term], counts[term]) for term in counts.keys() & number.keys()]
                terms.append([term for term, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "size", "terms", "times"])

    return count


def _impacts(documents: int, all_terms: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column("times")
            ends = times.offsets.to_numpy()
            tf = times.values.to_numpy()[ends[0] : ends[-1]]
            size = np.array([50 + 50 * n * documents // all_terms for n in batch.column("size").to_pylist()], np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(size, np.diff(ends)))
            # Every document here has a term.
            length = np.sqrt(np.add.reduceat(impact.astype(np.float64) ** 2, ends[:-1] - ends[0])) if len(tf) else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("terms"), pa.ListArray.from_arrays(pa.array(ends - ends[0]), pa.array(impact)), pa.array(length)],
                ["doc_id", "terms", "impacts", "length"])

    return weigh


class _Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch):
        ends = batch.column("terms").offsets.to_numpy()
        self.ends = ends - ends[0]
        self.terms = batch.column("terms").values.to_numpy()[ends[0] : ends[-1]]
        offsets = batch.column("impacts").offsets.to_numpy()
        self.impacts = batch.column("impacts").values.to_numpy()[offsets[0] : offsets[-1]]
        self.length = batch.column("length").to_numpy()
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.order = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.order]
        self.documents = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least``; ``terms`` stand from the weightiest down."""
        focus = [self.order[slice(*np.searchsorted(self.sorted_terms, [t, t + 1]))] for t in terms[:FOCUS]]
        places = np.concatenate(focus)
        impact, document = self.impacts[places].astype(np.float64), self.documents[places]
        weight = np.repeat(weights[:FOCUS].astype(np.float64), [len(x) for x in focus])
        known = np.bincount(document, impact * weight, len(self.ids))
        rest = np.sqrt(np.maximum(self.length**2 * _SLACK - np.bincount(document, impact**2, len(self.ids)), 0))
        bound = known + rest * math.sqrt(sum(float(w) ** 2 for w in weights[FOCUS:]))
        return np.flatnonzero(bound * _SLACK >= least)

    def scores(self, documents: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of documents that have at least one term."""
        sizes = np.diff(self.ends)[documents]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.ends[documents] - first, sizes)
        return np.add.reduceat(self.impacts[places] * weight_of[self.terms[places]], first)


def _search(texts: list[np.ndarray], weight_of: np.ndarray, least: np.ndarray, top: int):
    """Scores of at least ``least`` for each text, at most ``top`` a bucket, which raise what later buckets need."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor, own = least.copy(), np.zeros_like(weight_of)
        by_weight = [terms[np.argsort(-weight_of[terms], kind="stable")] for terms in texts]
        lengths = [math.sqrt(sum(float(w) ** 2 for w in weight_of[terms])) for terms in texts]
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = _Bucket(batch)
            longest = bucket.length.max()
            for item, terms in enumerate(by_weight):
                if not len(terms) or lengths[item] * longest * _SLACK < floor[item]:
                    continue
                documents = bucket.candidates(terms, weight_of[terms], floor[item])
                if not len(documents):
                    continue
                own[terms] = weight_of[terms]
                scores = bucket.scores(documents, own)
                own[terms] = 0
                best = np.lexsort((bucket.ids[documents], -scores))[:top]
                best = best[scores[best] >= floor[item]]
                if len(best) == top:
                    floor[item] = scores[best[-1]]
                ids = bucket.ids[documents[best]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), item)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores[best])], ["item", "doc_id", "score"])

    return search


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    texts = [sorted(set(terms_of(item.text))) for item in items]
    number = {term: k for k, term in enumerate(sorted(set().union(*texts)))}
    counted = stored(docs.mapInArrow(_count(number), "doc_id long, size long, terms array<int>, times array<long>"), "term-counts")
    documents, all_terms = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(number), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight_of = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    schema = "doc_id long, terms array<int>, impacts array<long>, length double"
    vectors = counted.where("size(terms) > 0").mapInArrow(_impacts(documents, all_terms or 1), schema)
    vectors = stored(vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")), "impact-vectors")
    texts = [np.array([number[term] for term in terms], np.int64) for terms in texts]

    def search(some: DataFrame, least: np.ndarray) -> DataFrame:
        return stored(_best(some.mapInArrow(_search(texts, weight_of, least, top), "item long, doc_id long, score long"), top), "best-documents")

    # The longest vectors come first: their scores tell what the others have to reach.
    least = np.ones(len(texts), np.int64)
    border = vectors.agg(F.percentile_approx("length", 0.95)).first()[0] or 0.0
    first = search(vectors.where(F.col("length") >= border), least)
    for item, score in first.where(F.col("rank") == top).select("item", "score").collect():
        least[item] = score
    found = _best(first.drop("rank").union(search(vectors.where(F.col("length") < border), least).drop("rank")), top)
    names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    With N documents that have terms, L terms in all, n in the document, and df
    documents that hold a term, its weight is ``floor(1000 * ln((2N + 2) /
    (2df + 1)))`` and its impact ``10**9 * tf // (1000 * tf + 20 * m)``, where
    ``m = 50 + 50 * n * N // L``. A score sums weight times impact over the terms
    of the item, each once.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores rank by
    id, a missing id last. Null texts have no terms. Every row of ``docs`` is a
    document of its own. Items that agree in id and text count once; items of one
    id with other texts are ranked each for itself. Items are searched in blocks
    of about :data:`BLOCK_BYTES`.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(part == block).collect(), top) for block in range(blocks)]
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each ``benchmark`` passage best."""
    return ranked_search(*(spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark")))
