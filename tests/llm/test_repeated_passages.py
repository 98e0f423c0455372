"""Repeated passages against a plain search of all windows. All texts are made up."""

import hashlib
import os
import random
from collections import defaultdict

import pyarrow as pa

from quayside.llm.repeated_passages import SuffixArrays, _repeated, cut_repeats, document_repeats
from tests.conftest import spark

__all__ = ["spark"]


def random_text(seed, length):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefgh ") for _ in range(length))


def expected(rows, length):
    """(id, text) and what stays of the text, for each row."""
    places = defaultdict(set)
    rows = [(i, (t or "").encode()) for i, t in rows]
    texts = set(rows)
    for i, raw in texts:
        for k in range(len(raw) - length + 1):
            places[raw[k : k + length]].add((i, raw, k))
    gone = {text: bytearray(len(text[1])) for text in texts}
    for found in places.values():
        if len(found) > 1:
            for i, raw, k in found:
                gone[i, raw][k : k + length] = b"\1" * length
    return [(text, bytes(b for b, g in zip(text[1], gone[text]) if not g)) for text in rows]


def made_up_rows():
    rng = random.Random(4)
    line = lambda n: "".join(rng.choice("abcdefgh éñ🙂") for _ in range(n))
    shared, family = [line(rng.choice([30, 39, 40, 41, 90, 300])) for _ in range(8)], line(300)
    texts = [None, "", "short", "a" * 39, "a" * 40, "b" * 41, "ab" * 100, "same line\n" * 30, line(5000), line(200), shared[0]]
    for _ in range(60):
        texts.append("".join(line(rng.randrange(60)) + rng.choice(shared) for _ in range(rng.randrange(4))) + line(rng.randrange(50)))
        edited = list(family)
        for _ in range(rng.randrange(3)):
            edited[rng.randrange(300)] = "#"
        texts.append("".join(edited))
    return [(k, t) for k, t in enumerate(texts)]


def without(text, spans):
    kept, at = b"", 0
    for start, end in spans:
        kept, at = kept + text[at:start], end
    return kept + text[at:]


def test_equals_a_search_of_all_windows(spark):
    rows = made_up_rows()
    rows += [rows[20], rows[20], (None, rows[30][1]), (None, None), (21, "another text with a known id " * 3)]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, key string, copy int, start int")
    got = cut_repeats(docs, 40, 3).collect()
    want = expected(rows, 40)
    for r in got:
        want.remove(next(x for x in want if x[0][0] == r.doc_id and x[1] == bytes(r.kept) == without(x[0][1], r.spans)))
    assert not want


def test_levels_double_and_old_places_are_found(spark):
    arrays, text = SuffixArrays(spark, 40), random_text(5, 100)
    keys = [arrays.add(spark.createDataFrame([(k, text if k in (0, 5) else random_text(50 + k, 90))], "doc_id long, text string")) for k in range(6)]
    assert [df.isEmpty() for df in keys] == [True] * 5 + [False]
    assert {r.doc_id for r in arrays.entries(keys[5]).collect()} == {0, 5}
    assert [level for level, _ in arrays.levels] == [2, 0, 0]
    folders = [df.inputFiles()[0].removeprefix("file://").rpartition("/")[0] for _, df in arrays.levels]
    assert all(map(os.path.exists, folders))
    arrays.close()
    assert not any(map(os.path.exists, folders))


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digest_of_what_stays(spark, tmp_path):
    common = random_text(6, 450)
    spark.createDataFrame([(1, "x" + common), (2, common + "yz"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda kept: hashlib.sha256(kept).hexdigest()
    assert sorted(tuple(r) for r in document_repeats(spark, str(tmp_path)).collect()) == [
        (1, 451, 450, 1, digest(b"x")), (2, 452, 450, 1, digest(b"yz")), (3, 0, 0, 0, digest(b""))]


def test_windows_repeat_across_batches():
    rows = [(1, 1, 0), (2, 1, 5), (2, 1, 5), (3, 1, 6), (3, 2, 6), (3, None, 6), (4, 1, 7), (5, 1, 8), (5, 1, 9)]
    for size in (1, 2, 4, 9):
        batches = [pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*((w, d, 0, s) for w, d, s in rows[k : k + size])), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            ["window", "doc_id", "copy", "start"]) for k in range(0, len(rows), size)]
        found = [(r["doc_id"], r["start"]) for batch in _repeated(iter(batches)) for r in batch.to_pylist()]
        assert found == [(1, 6), (2, 6), (None, 6), (1, 8), (1, 9)]
