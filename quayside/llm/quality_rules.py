"""Rules that reject low-quality documents, with cutoffs that bound the share of good ones lost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text_features import WORD, let, words_of
from quayside.sources.tables import table_path

#: Most good documents that the rules together may reject in a stratum, as a share.
FALSE_REJECTIONS = 0.02
#: Probability that the bound fails in any stratum.
RISK = 0.05
#: Cutoffs to choose from, the most lenient first.
CUTOFFS = [round(2 ** (-step / 2), 4) for step in range(1, 17)]

#: What each rule measures; a document is rejected when the value exceeds the rule's cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice among ``words``."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        twice = let(placed, lambda rows: F.filter(
            rows, lambda row, i: F.coalesce(row["window"] == F.get(rows, i + 1)["window"], F.lit(False))
            | F.coalesce((i > 0) & (row["window"] == F.get(rows, i - 1)["window"]), F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda row: F.sequence(row["at"], row["at"] + 2)))))

    counted = let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to each row, from its whole text (null: no words).

    The counts come out of ``inline``, so that later filters use them instead of
    counting again.
    """
    text = F.coalesce("text", F.lit(""))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda found: F.struct(
        F.size(found).cast("long").alias("n"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated")))
    counts = F.transform(F.array(words_of("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        _repeated_words(words).cast("long").alias("n_repeat_words"), lines.alias("_lines")))
    return docs.select("*", F.inline(counts)).withColumns(
        {"n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.repeated")}).drop("_lines")


def _log_factorial(n: Column) -> Column:
    """Logarithm of n! for n from 0 on, by Stirling's series from n + 8."""
    x = n + F.lit(8.0)
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    product = F.lit(0.0)
    for step in range(1, 9):
        product = product + F.log(n + float(step))
    return series - product


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """Exact probability of at most ``hits`` events in ``trials`` that each happen with probability ``share``.

    Sums the terms from ``hits`` down to where they no longer count in a
    double; meant for ``hits`` below the expected number.
    """
    hits, trials = hits.cast("long"), trials.cast("long")
    least = F.greatest(F.lit(0), hits - F.ceil(10 * F.sqrt(trials * share) + 50)).cast("long")
    term = lambda i: F.exp(_log_factorial(trials) - _log_factorial(i) - _log_factorial(trials - i)
                           + i * math.log(share) + (trials - i) * math.log1p(-share))
    return F.least(F.lit(1.0), F.aggregate(F.sequence(least, hits), F.lit(0.0), lambda total, i: total + term(i)))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = FALSE_REJECTIONS,
                   risk: float = RISK) -> DataFrame:
    """The strictest safe cutoff of each rule in each stratum: ``stratum``, then a column per rule.

    All labelled good documents that meet the base conditions are the holdout.
    A cutoff is safe when the exact binomial test refutes that it rejects more
    than its share of good documents. Cutoffs are tested from the most lenient
    one on until one fails, which needs no correction; the risk is divided by
    the number of rules and strata, which are tested side by side. A rule has a
    null cutoff, and rejects nothing, where too few labels prove any safe.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    holdout = measured.where(~base_failed()).join(good, "doc_id", "left_semi")
    steps = F.array(*map(F.lit, CUTOFFS))

    def kept_by(value: Column) -> Column:
        return F.size(F.filter(steps, lambda cutoff: cutoff >= value))

    exceeded = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), kept_by(F.expr(value)).alias("kept_by")) for rule, value in RULES.items())))
    counts = holdout.select(F.col(stratum).alias("stratum"), exceeded.alias("r")).groupBy("stratum", "r.rule", "r.kept_by").agg(F.count("*").alias("n"))
    tested = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("trials"), F.collect_list(F.struct("kept_by", "n")).alias("levels"))
    strata = tested.select("stratum").distinct().agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("strata"))
    share = false_rejections / len(RULES)
    step = tested.crossJoin(F.broadcast(strata)).select("*", F.posexplode(steps).alias("step", "cutoff"))
    lost = F.aggregate("levels", F.lit(0).cast("long"), lambda total, x: total + F.when(x["kept_by"] <= F.col("step"), x["n"]).otherwise(0))
    safe = F.when(F.col("lost") <= F.col("trials") * share, binomial_tail(F.col("lost"), F.col("trials"), share)).otherwise(1.0)
    return step.withColumn("lost", lost).where(safe <= risk / (len(RULES) * F.col("strata"))).groupBy("stratum").pivot(
        "rule", list(RULES)).agg(F.min("cutoff"))


def base_failed() -> Column:
    """The fixed conditions: under 50 words, or more than half of the words in repeated windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows."""
    exceeds = F.lit(False)
    for rule, value in RULES.items():
        exceeds = exceeds | F.coalesce(F.expr(value) > F.col(f"_cut_{rule}"), F.lit(False))
    named = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(rule).alias(f"_cut_{rule}") for rule in RULES))
    joined = measured.join(named, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~exceeds).drop(
        "_stratum", *(f"_cut_{rule}" for rule in RULES))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every whole text by the base conditions and by risk-controlled cutoffs per language.

    Needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and
    ``quality``. Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. Null and
    empty texts have no words and fail the base conditions. Repeated rows are
    judged alike; a null language is a stratum of its own. Without labels only
    the base conditions reject.
    """
    measured = stored(measure(docs.select(F.col("doc_id").cast("long"), "lang", "text")).drop("text"), "document-counts")
    return judge(measured, choose_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def passing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps, with all their columns."""
    narrow = docs.select(F.col("doc_id").cast("long"), "lang", "text")
    cutoffs = stored(choose_cutoffs(stored(measure(narrow).drop("text"), "document-counts"), labels), "cutoffs")
    rows = docs.select(F.struct(*docs.columns).alias("document"), "lang", "text")
    return judge(measure(rows), cutoffs).where("kept").select("document.*")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdicts for the whole ``documents`` table, with cutoffs proven on ``labels``."""
    return apply_rules(
        spark.read.parquet(table_path(base_dir, "documents")), spark.read.parquet(table_path(base_dir, "labels")))
