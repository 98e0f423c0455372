"""Spelling variants against plain Python. All words are made up."""

import random
import re
import zlib
from collections import Counter

from quayside.llm import spelling_variants as variants
from tests.conftest import spark

__all__ = ["spark"]


def edits(word, alphabet):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet} | {
        a + c + b[1:] for a, b in cuts if b for c in alphabet} - {word}


def expected(counts):
    alphabet, out = set("".join(counts)), {}
    for word, n in counts.items():
        near = edits(word, alphabet) & set(counts) - {word}
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[word] = (best if best and counts[best] >= 5 * n else None, len(near))
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return sorted((w, f, root(w), counts[w], near, counts.get(f)) for w, (f, near) in out.items())


def rows_of(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_equals_trying_all_edits(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(6, 8))): 5 ** rng.randint(1, 6) + rng.randint(0, 1) for _ in range(3000)}
    words |= {"a" * 5000: 9, "a" * 5001: 60, "a" * 4999 + "b": 9, "😀" * 7: 5, "😀" * 6: 25, "é": 7, "è": 40, "ab": 3}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert rows_of(variants.spelling_variants(df)) == expected(words)


def test_a_half_shared_by_very_many_words(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_WORDS", 50)
    words = {f"common{a}{b}{c}": 5 + 100 * (a == b) for a in "abcdefgh" for b in "abcdefgh" for c in "abcdef"}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert rows_of(variants.spelling_variants(df)) == expected(words)


def test_words_of_documents(spark, tmp_path):
    rng = random.Random(8)
    base = ["Wortlaut", "ÉcoleÉ", "naïveté", "station", "STATION", "short", "×÷ÿÀabc", "x"]
    texts = [None, "", "123 ... \n", *(" ,".join(rng.choices(base, k=400)) + "9end" for _ in range(60))]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = expected({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert rows_of(variants.document_spelling_variants(spark, str(tmp_path))) == want


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
