"""A quality classifier: histogram gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.workers import tidy
from quayside.session import ship_package
from quayside.sources.tables import table_path

#: Labelled documents that the model learns from at most, drawn by a hash of their ids.
TRAINING_ROWS = 30_000

#: Statistics of a text, in the order of :func:`statistics`.
STATISTICS = [
    "log_chars", "log_words", "mean_word_chars", "capitals", "digits", "sentence_marks", "exclamations", "symbols",
    "other_marks", "distinct_words", "repeated_neighbours", "repeated_lines", "mean_line_words"]


def _bytes_of(characters: bytes) -> np.ndarray:
    return np.frombuffer(characters, np.uint8)


_CAPITALS, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_SENTENCE, _SYMBOLS, _OTHER = _bytes_of(b".,;:?"), _bytes_of(b"#*$%&|<>"), _bytes_of(b"\"'()+-/=@[\\]^_`{}~")


def statistics(text: str | None) -> list[float]:
    """Size, character classes and repetition of a whole text; all zero for a null or empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n_chars, n_words, n_lines = max(1, len(raw)), max(1, len(words)), max(1, len(lines))
    share = lambda group: float(counts[group].sum()) / n_chars
    return [
        float(np.log1p(len(text))), float(np.log1p(len(words))), (len(text) - int(counts[32])) / n_words,
        share(_CAPITALS), share(_DIGITS), share(_SENTENCE), float(counts[33]) / n_words, share(_SYMBOLS), share(_OTHER),
        len(set(words)) / n_words, sum(map(str.__eq__, words, words[1:])) / n_words, 1 - len(set(lines)) / n_lines if lines else 0.0,
        len(words) / n_lines]


@dataclass
class Trees:
    """Complete binary trees of one depth as arrays: a row per tree, its nodes level by level."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows descend a tree together, one level at a time."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              smoothing: float = 1.0, least_weight: float = 1.0) -> Trees:
    """Fit boosted trees for the logistic loss to 0/1 labels ``y``.

    Every feature is cut into at most ``bins`` bins at its quantiles once;
    splits are then chosen from sums per bin. Without rows every score is 0.5.
    """
    n, width = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (n + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if not n:
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)])
    margin = np.full(n, model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            slot = (node - first) * bins
            sums = np.stack([
                [np.bincount(slot + binned[f], w, size * bins).reshape(size, bins) for w in (gradient, weight)] for f in range(width)])
            left = sums.cumsum(axis=3)
            total = left[..., -1:]
            right = total - left
            gain = (left[:, 0] ** 2 / (left[:, 1] + smoothing) + right[:, 0] ** 2 / (right[:, 1] + smoothing)
                    - total[:, 0] ** 2 / (total[:, 1] + smoothing))
            gain[(left[:, 1] < least_weight) | (right[:, 1] < least_weight)] = 0
            for k in range(size):
                f, b = np.unravel_index(gain[:, k].argmax(), (width, bins))
                if gain[f, k, b] > 1e-9 and b < len(cuts[f]):
                    model.feature[tree, first + k], model.cut[tree, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[tree, node]] > model.cut[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + smoothing)
        margin += model.value[tree, leaf]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array([statistics(text.as_py()) for text in batch.column("text")]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, x.T)], ["doc_id", *STATISTICS])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(measured: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to at most ``rows`` labelled documents that are not held out."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).where(~held_out())
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *STATISTICS).limit(rows)
    table = sample.select(*STATISTICS, "quality").toPandas().to_numpy(float)
    return fit_trees(table[:, :-1], table[:, -1])


def _measured(docs: DataFrame) -> DataFrame:
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(narrow.mapInArrow(tidy(_measure), f"doc_id long, {columns}"), "document-statistics")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the quality of every whole text between 0 and 1, as ``labels.quality`` marks it.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).
    Scores depend on the text alone, so equal texts score alike; null and empty
    texts are scored by their zero statistics. Documents labelled more than once
    count once per label. Without any label every score is 0.5.
    """
    ship_package(docs.sparkSession)
    measured = _measured(docs)
    model = train(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that a model as in :func:`score_quality` predicts to be good, with all their columns.

    The model learns from the labelled rows of ``examples``, by default those of ``docs``.
    """
    ship_package(docs.sparkSession)
    model = train(_measured(docs if examples is None else examples), labels)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(text.as_py()) for text in batch.column("text")]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(x) >= 0.5))

    return docs.mapInArrow(tidy(choose), docs.schema)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(
        spark.read.parquet(table_path(base_dir, "documents")), spark.read.parquet(table_path(base_dir, "labels")))
