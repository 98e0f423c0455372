"""Rare spellings of frequent words, found with bitsets of the words that have a given letter at a given place."""

from __future__ import annotations

import string
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.session import ship_package
from quayside.sources.tables import table_path

RUN = r"[A-Za-zÀ-ÿ]+"
#: Words of one index aimed for, and looked up at once.
BLOCK_WORDS = 2048
#: A word is a variant of a near one that occurs at least so many times as often.
RATIO = 5


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def _letters(words: pa.ChunkedArray, length: int) -> np.ndarray:
    """The code points of words of equal length, one row each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, length)


def one_edit_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``queries`` and ``words`` differ by exactly one inserted, deleted or replaced letter.

    Each place and letter has a bitset of the ``words`` with that letter there.
    Reading a query letter by letter narrows two sets for all words at once:
    ``same``, which agree so far, and ``other``, which do so after one edit. After
    a letter too few or too many, the places of ``other`` are shifted by one.
    """
    count, length = words.shape
    shift = length - queries.shape[1]
    alphabet = np.unique(words)
    bits = np.zeros((length + 1, len(alphabet) + 1, -(-count // 64) * 8), np.uint8)
    for place in range(length):
        has = np.packbits(words[:, place] == alphabet[:, None], axis=1, bitorder="little")
        bits[place, :-1, : has.shape[1]] = has
    bits = bits.view(np.uint64)
    letters = np.searchsorted(alphabet, queries)
    letters[alphabet[np.minimum(letters, len(alphabet) - 1)] != queries] = len(alphabet)

    everything = np.zeros(bits.shape[2] * 8, np.uint8)
    everything[: -(-count // 8)] = np.packbits(np.ones(count, bool), bitorder="little")
    same = np.tile(everything.view(np.uint64), (len(queries), 1))
    other = np.zeros_like(same)
    for place in range(queries.shape[1]):
        here = bits[place, letters[:, place]]
        if shift == 0:
            other = (other & here) | (same & ~here)
        elif shift > 0:
            other = (other | same) & bits[place + 1, letters[:, place]]
        else:
            other = (other & bits[place - 1, letters[:, place]]) | same
        same &= here
    if shift > 0:
        other |= same
    row, block = np.nonzero(other)
    found, bit = np.nonzero(np.unpackbits(other[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[found], block[found] * 64 + bit


def _near_words(group: pa.Table) -> pa.Table:
    """Look up the words of a block among those with a count, which all have one length."""
    group = group.combine_chunks()
    index = group.filter(group.column("n").is_valid())
    asked = group.filter(group.column("n").is_null())
    found = []
    for start in range(0, index.num_rows, BLOCK_WORDS):
        part = index.slice(start, BLOCK_WORDS)
        length = part.column("length")[0].as_py()
        words = _letters(part.column("word"), length)
        for own in (length - 1, length, length + 1):
            queries = asked.filter(pa.compute.equal(asked.column("own_length"), own))
            for first in range(0, queries.num_rows, BLOCK_WORDS):
                some = queries.slice(first, BLOCK_WORDS)
                row, column = one_edit_apart(_letters(some.column("word"), own), words)
                found.append(pa.table({
                    "word": some.column("word").take(pa.array(row)), "near": part.column("word").take(pa.array(column)),
                    "near_n": part.column("n").take(pa.array(column))}))
    empty = pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *found])


def _halves(length: Column) -> Column:
    """Both halves of a word as words of ``length`` letters divide it: an edit leaves one of them as it was."""
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(F.lit(0).alias("side"), F.left("word", half).alias("half")),
        F.struct(F.lit(1).alias("side"), F.right("word", length - half).alias("half")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (columns ``word``, ``n``; each word once) that are one edit apart, both ways, with the count of the second.

    Words meet if they agree in one half. Halves are dealt to blocks by their
    hash. A half of very many words is cut into parts, each of which is asked for
    every word that has this half.
    """
    ship_package(words.sparkSession)
    size = F.length("word")
    blocks = max(1, words.count() // BLOCK_WORDS)
    index = words.select("word", "n", size.alias("length"), size.alias("own_length"), F.explode(_halves(size)).alias("key"))
    asked = words.select("word", size.alias("own_length"), F.explode(F.array(size - 1, size, size + 1)).alias("length")).select(
        "word", F.lit(None).cast("long").alias("n"), "length", "own_length", F.explode(_halves(F.col("length"))).alias("key"))
    crowded = index.groupBy("length", "key").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts")).where("parts > 1")
    entries = index.union(asked).join(crowded, ["length", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts")
    entries = entries.withColumn("part", F.explode(
        F.when(F.col("n").isNotNull(), F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    block = F.when(F.col("parts") > 1, F.xxhash64("key", "part")).otherwise(F.pmod(F.xxhash64("key"), F.lit(blocks)))
    found = entries.select("word", "n", "length", "own_length", block.alias("block")).groupBy("length", "block").applyInArrow(
        lambda group: _near_words(group), "word string, near string, near_n long")
    return found.distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """Which of ``words`` (columns ``word``, ``n``; each word once) is a spelling of which other.

    The form of a word is its most frequent near word (one inserted, deleted or
    replaced letter away; of equally frequent ones the first in code-point
    order), if that occurs at least :data:`RATIO` times as often. Returns
    ``word``, ``form``, ``root`` (the last form that forms lead to, or the word
    itself), ``n``, ``n_near`` and ``form_n``.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= RATIO * F.col("n")
    words = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.rank")).alias("form_n")), "words-with-forms")

    # Each form is RATIO times as frequent as the word before it, so a chain is short; every turn doubles what is followed.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = log(words.agg(F.max("n")).first()[0] or 1, RATIO)
    for _ in range(int(longest).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_with_slips(docs: DataFrame, one_in: int = 199) -> DataFrame:
    """Every word of the texts, once per occurrence, with a letter left out of one in so many by a rule.

    A word is a run of Latin letters with A-Z in lower case. The checksum of
    ``<doc_id>:<word>`` tells which words lose a letter, and which letter. A null
    text has no words; a null id counts as an empty text.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    runs = runs.select(lower_ascii(F.col("run")).alias("run"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"))
    runs = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("sum"))
    at = (F.col("sum") % F.length("run")).cast("int")
    slip = F.concat(F.left("run", at), F.substring("run", at + 2, F.length("run")))
    return runs.select(F.when(F.col("sum") % one_in == 0, slip).otherwise(F.col("run")).alias("word"))


def document_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of at least 6 letters and 5 occurrences in the whole ``documents`` table."""
    words = words_with_slips(spark.read.parquet(table_path(base_dir, "documents"))).where(F.length("word") >= 6)
    return spelling_variants(stored(words.groupBy("word").agg(F.count("*").alias("n")).where("n >= 5"), "words"))
