"""Ranked search against plain scoring of every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from quayside.llm import ranked_search
from tests.conftest import spark

__all__ = ["spark"]

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, c), n in zip(counted, sizes):
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // total)))
                for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        key = lambda x: (x[0], x[1], x[2] or 0)
        out += [(item_id, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=key)[:top])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("top, block", [(5, 8 << 20), (50, 200)])
def test_equals_scoring_everything(spark, monkeypatch, top, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    rng = random.Random(9)
    words = [rng.choice(["é", "Ñ", "x", "Y2", "🙂"]) + str(int(rng.paretovariate(0.7))) for _ in range(400)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "--", "'"]) for _ in range(n))
    docs = [(3 * k, text(rng.choice([1, 5, 60, 400]))) for k in range(300)]
    docs += [(901, None), (902, ""), (903, " .,; "), (None, text(40)), (5, docs[7][1]), (4, docs[7][1]), (4, docs[7][1]), (904, "Y2 " * 20_000)]
    items = [(k, text(rng.choice([1, 3, 30]))) for k in range(12)] + [(50, None), (51, "nowhere to be found"), (52, docs[7][1]), (1, "x1 x2")]
    frame = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, terms string, score int").repartition(5)
    got = ranked_search.ranked_search(frame, spark.createDataFrame(items + items[:1], "item_id long, text string"), top)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(docs, items, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    some = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert ranked_search.ranked_search(docs, items).count() == 0
    assert ranked_search.ranked_search(some, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.ranked_search(some, items).collect()] == [(1, 1, 1)]
