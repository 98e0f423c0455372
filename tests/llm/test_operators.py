"""Corpus operators on small rows, against plain Python and exact round trips. All texts and pages are made up."""

import collections
import hashlib
import io
import gzip
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import (
    fingerprints, licences, mixing, near_duplicates, packing, quality_model, quality_rules, token_files, url_filter, web_archives, workers)
from quayside.llm.components import connected_components
from quayside.llm.tokens import Encoder
from quayside.sources.tables import table_path
from tests.conftest import spark

__all__ = ["spark"]

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"
LABELS = "doc_id long, quality int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return "".join(w + rng.choice([" ", " ", " ", ". ", "\n"]) for w in made)


def docs_of(spark, rows):
    """Rows of (id, text), with columns whose names operators also use inside."""
    return spark.createDataFrame(
        [(i, t, ["en", None, "de"][k % 3], ["a", "b", None][k % 3], None, 0.0, "x") for k, (i, t) in enumerate(rows)], DOCS)


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 200)]
    odd = [None, "", " \n ", "one", "ONE", "é 🙂 ñ", "a  b   c ", "to be " * 400, "same line\n" * 80, prose(2, 30_000)]
    texts = [" ".join(base), " ".join(base), *near, *odd, *(prose(k, 60 + 7 * k) for k in range(10, 40))]
    return [(3 * k + 5, text) for k, text in enumerate(texts)] + [(5, texts[0]), (None, "no id here"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return docs_of(spark, rows)


def test_empty_tables_give_empty_results(spark):
    none, labels = docs_of(spark, []), spark.createDataFrame([], LABELS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = near_duplicates.stored.__globals__["new_run_dir"](spark, "empty")
    results = [
        fingerprints.fingerprint_edits(none), near_duplicates.near_duplicates(none), packing.pack_documents(none), mixing.mix_sources(none),
        mixing.mixed_documents(none), token_files.read_token_files(token_files.write_token_files(none, folder, 2)),
        quality_model.score_quality(none, labels), licences.scan_licences(none), quality_rules.apply_rules(none, labels),
        web_archives.read_archives(web_archives.normalise_archives(web_archives.write_archives(pages, folder), folder)),
        near_duplicates.one_of_each_group(none), quality_rules.passing_documents(none, labels), quality_model.good_documents(none, labels)]
    assert [df.count() for df in results] == [0] * len(results)


def test_fingerprints_and_edits(spark, docs, rows):
    got = collections.defaultdict(set)
    for r in fingerprints.fingerprint_edits(docs).collect():
        got[r.doc_id].add((r.n_chars, r.edited_sha256, r.fingerprint))
        assert 0 <= r.near_edited <= 1 and (r.near_next is None) == (r.doc_id is None)
    by_id = {i: t or "" for i, t in rows if i is not None}
    ids = sorted(by_id, reverse=True)
    for k, i in enumerate(ids):
        text, following = by_id[i], by_id[ids[(k + 1) % len(ids)]]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert {x[:2] for x in got[i]} == {(len(text), hashlib.sha256(edited.encode()).hexdigest())}
    assert len({f for i in ids for _, _, f in got[i]}) == len(set(by_id.values()))


def test_likeness_survives_a_shift_and_equals_plain_python(spark):
    line = " ".join(prose(7, 300).split())
    pairs = [(line, "x" + line), (line, line), (line, prose(8, 300)), ("", None), ("", "a"), ("漢字" * 90, "漢字" * 90 + "\n\nb")]
    trees = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.merkle_tree("a").alias("a"), fingerprints.merkle_tree("b").alias("b"))
    got = [r.near for r in trees.select(fingerprints.likeness("a.leaves", "b.leaves").alias("near")).collect()]
    leaves = [[{leaf for part in (t or "").split("\n") for leaf in re.findall(fingerprints.LEAF, part)} for t in pair] for pair in pairs]
    assert got == pytest.approx([2 * len(a & b) / (len(a) + len(b)) if a or b else 1 for a, b in leaves])
    assert 0.9 < got[0] < 1 == got[1] and got[2] < 0.1


def test_differing_branches_locate_edits(spark):
    pairs = [("a\nb\n\nc\nd", "a\nB\n\nc\nd\ne"), ("x", "x"), ("a\n", "a"), (None, "")]
    trees = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.merkle_tree("a").alias("a"), fingerprints.merkle_tree("b").alias("b"))
    found = [[tuple(x) for x in r.found] for r in trees.select(fingerprints.changed_paragraphs("a", "b").alias("found")).collect()]
    assert found == [[(0, 1), (1, 3)], [], [(0, 1)], []]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs, rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {x: low if r == high else r for x, r in root.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None) == sorted(
        (i, len(s), root[i], root[i] == i) for i, s in sets)
    assert root[8] == root[11] == root[17] == 5
    single = near_duplicates.one_of_each_group(docs)
    assert single.columns == docs.columns and single.where("doc_id < 20").count() == 1


def test_near_duplicates_within_a_large_family(spark, monkeypatch):
    """Pairs on one template, each a little more alike than the family is, meet although nodes keep branching."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "LAST_LEVEL", 9)
    template = [f"t{k}" for k in range(410)]
    texts = []
    for pair in range(60):
        shared = [f"p{pair}x{k}" for k in range(20)]
        texts += [" ".join(template + shared + [f"o{pair}{side}x{k}" for k in range(68)]) for side in "ab"]
    sets = [shingles(text) for text in texts[:3]]
    assert len(sets[0] & sets[1]) >= 0.75 * len(sets[0] | sets[1]) and len(sets[0] & sets[2]) < 0.75 * len(sets[0] | sets[2])
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs_of(spark, list(enumerate(texts)))).collect()}
    assert got == {k: k - k % 2 for k in range(len(texts))}


def test_a_large_group_of_near_copies_never_branches(spark, monkeypatch):
    """Strays that share much of a group's text are compared with all of it, in blocks, and find their own partners."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(near_duplicates, "_branch", None)
    template = [f"t{k}" for k in range(400)]
    texts = [" ".join([*template, *(f"c{copy}x{k}" for k in range(20))]) for copy in range(150)]
    for pair in range(6):
        shared = [f"p{pair}x{k}" for k in range(150)]
        texts += [" ".join([*template, *shared, *(f"o{pair}{side}x{k}" for k in range(20))]) for side in "ab"]
    assert 60 * len(shingles(texts[0]) | shingles(texts[-1])) < 100 * len(shingles(texts[0]) & shingles(texts[-1])) < (
        75 * len(shingles(texts[0]) | shingles(texts[-1])))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs_of(spark, list(enumerate(texts)))).collect()}
    assert got == {k: 0 if k < 150 else k - k % 2 for k in range(len(texts))}


def test_blocks_find_links_between_components():
    import pyarrow as pa

    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in (0, 3, 100, 30)]
    block = pa.table({
        "id": [1, 2, 3, 4], "component": [1, 2, 3, 4], "stray": [False, True, True, True], "shingles": [x.tobytes() for x in sets]})
    assert near_duplicates._compare_block(75)(block).to_pylist() == [{"a": 2, "b": 1}]


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3), (60, 59)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(8, 61)}}


def token_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array(x.ids + [2], "<u4") for x in tokenizer.encode_batch([t or "" for t in text], add_special_tokens=False)]


def test_encoder_equals_the_tokenizer_on_odd_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as fh:
        ours = Encoder(fh.read(), remembered_words=200)
    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\tab'sé1! ") for _ in range(rng.randrange(14))) for _ in range(4000)] + [prose(3, 900), "x <|endoftext|> y", "a  <|endoftext|>"]
    assert list(ours.encode(texts)) == [x[:-1].tobytes() for x in token_ids(texts)]


def test_packing_cuts_only_long_documents_and_fills_sequences(spark, docs, rows):
    pieces = packing.pack_documents(docs, capacity=256).collect()
    sequences, parts = collections.defaultdict(list), collections.Counter()
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[(r.start, r.length, r.ids_crc32)] += 1
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    want = collections.Counter()
    for ids in token_ids([t for _, t in rows]):
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        want.update((a, b - a, zlib.crc32(ids[a:b].tobytes())) for a, b in zip(cuts, cuts[1:]))
    assert parts == want
    assert len(sequences) <= math.ceil(sum(r.length for r in pieces) / 256) * 1.05 + 1


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 5000) for _ in range(rng.randint(1, 60))}
    runs = sorted(packing.plan_sequences(dict(counts), 100))
    used, total = collections.defaultdict(int), 0
    for k, (length, first, sequence, offset) in enumerate(runs):
        last = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
        for number in range(last - first):
            used[sequence + number] += length
            total += 1
    assert total == sum(counts.values()) and max(used.values()) <= 100


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([0], [7] * 9, [2**32 - 1, 0], [*range(8000), *[2**32 - 1] * 192], rng.integers(0, 50_257, 8192)):
        ids = np.array(ids, np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_token_files_hold_every_document_in_order(spark, docs, rows):
    folder = token_files.new_run_dir(spark, "tokens")
    files = token_files.write_token_files(docs, folder, end_id=2)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or ""))
    ids = token_ids([t for _, t in ordered])
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == [
        (i, sum(map(len, ids[:k])), len(ids[k]), zlib.crc32(ids[k].tobytes())) for k, (i, _) in enumerate(ordered)]
    first = files.orderBy("part").first()
    with token_files.open_file(first.path) as source:
        file = token_files.TokenFile(source)
        assert (file.ids(3, 40) == np.concatenate(ids)[3:43]).all()


def test_mix_meets_targets_and_repeats_itself(spark, docs, rows):
    got = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(map(str, got.values.tolist())) == sorted(map(str, again.values.tolist()))
    assert (got.taken <= 3 * got["size"]).all() and got["size"].sum() == sum(len(WORD.findall(t or "")) for _, t in rows)
    for (_, target), taken in got.groupby(["source_size", "target"]).taken.sum().items():
        assert abs(taken - target) <= 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = collections.Counter(r.text for r in mixed.select("text").collect())
    words = sum(len(WORD.findall(text)) * n for text, n in copies.items())
    assert abs(words - got.taken.sum()) <= 4 * got["size"].max()
    assert set(copies) <= {t for _, t in rows} and max(copies.values()) <= 3 * max(collections.Counter(t for _, t in rows).values())


def test_water_filling_equals_the_loop(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 20), ("d", 400), (None, 3), ("e", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long"), (1, 2, 3), 3).collect()}
    order = sorted((s for s, _ in sizes), key=lambda s: (s is None, s or ""))
    weight, cap = {s: k % 3 + 1 for k, s in enumerate(order)}, {s: 3 * n for s, n in sizes}
    capped: set = set()
    while True:
        left = sum(n for _, n in sizes) - sum(cap[s] for s in capped)
        free = [s for s in order if s not in capped]
        want = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if want[s] > cap[s]}
        if not over:
            break
        capped |= over
    assert got == pytest.approx({**{s: cap[s] for s in capped}, **want})


def test_archives_give_back_every_page(spark):
    page = "<p>" + "many words " * 20
    pages = [(9, "http://a/x y", page), (4, None, page), (7, "http://b/", page), (1, "http://c/", "short"), (2, "http://d/", "short"),
             (3, "http://e/\r\n", None), (5, "u", "é🙂\r\n\r\nWARC/1.1\r\n" * 9), (None, "n", "no id")]
    folder = web_archives.new_run_dir(spark, "archives")
    whole = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/a")
    normal = web_archives.normalise_archives(whole, f"{folder}/b")
    got = {r.page_id: tuple(r)[1:] for r in web_archives.read_archives(normal).collect()}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert got[i] == (len(raw), hashlib.sha256(raw).hexdigest(), *(("revisit", 4) if i in (7, 9) else ("response", None)))


def test_normalising_makes_a_member_of_each_record():
    records = [web_archives.page_record(k, f"http://s/{k}", b"x" * k, "0", None, "2020-01-01T00:00:00Z") for k in (0, 5, 3_000_000)]
    target, index = io.BytesIO(), io.BytesIO()
    assert web_archives.normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 3
    for line, record in zip(index.getvalue().splitlines(), records):
        entry = json.loads(line)
        assert gzip.decompress(target.getvalue()[entry["offset"] :][: entry["length"]]) == record
    with pytest.raises(EOFError):
        web_archives.normalise_archive(io.BytesIO(gzip.compress(records[1][:-9])), io.BytesIO(), io.BytesIO())


def test_urls_follow_the_longest_rule_then_the_model(spark):
    urls = ["HTTP://WWW.Example.COM/en/x?y", "http://a.example.com/en/1", "http://b.net/es/", "http://mycom/x", "http://com", "x", None,
            "http://lucky-casino-slots.org/play", "http://river-library.org/catalogue#x", "a://b://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.filter_urls(
        pages, url_filter.PAGE_RULES, url_filter.train(url_filter.example_addresses(spark))).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("b.net", "/es/", "net/es/", "block"), ("mycom", "/x", None, "allow"), ("com", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("lucky-casino-slots.org", "/play", None, "block"), ("river-library.org", "/catalogue", None, "allow"),
        ("b:", "//c/d", None, "allow")]


def labelled(spark, n=2400):
    rows = [(k, prose(k, 70) if k % 4 else " ".join(w + "###" for w in prose(k, 70).split())) for k in range(n)]
    return spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string"), spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i, _ in rows], LABELS)


def test_classifier_on_held_out_documents(spark, docs):
    made, labels = labelled(spark)
    got = quality_model.score_quality(made, labels).where("held_out").collect()
    assert len(got) > 600 and sum(r.predicted == (r.doc_id % 4 > 0) for r in got) / len(got) > 0.98
    assert all(r.score == 0.5 for r in quality_model.score_quality(docs, labels.limit(0)).collect())


def test_pipeline_classifier_learns_from_the_whole_table(spark, tmp_path):
    """Bad documents that an earlier stage let pass are dropped, although it left no labelled bad one."""
    made, labels = labelled(spark)
    made.write.parquet(table_path(str(tmp_path), "documents"))
    labels.where("doc_id < 2000").write.parquet(table_path(str(tmp_path), "labels"))
    left = made.where("doc_id % 4 > 0 OR doc_id >= 2000")
    kept = {r.doc_id for r in corpus_pipeline.quality_classifier(spark, left, str(tmp_path)).collect()}
    assert not any(k % 4 == 0 for k in kept) and len(kept) > 0.98 * 1800


def test_rule_counts_equal_plain_python(spark, docs, rows):
    got = collections.defaultdict(set)
    for r in quality_rules.apply_rules(docs, spark.createDataFrame([], LABELS)).collect():
        got[r.doc_id].add(tuple(r)[1:])
    for i, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated, failed, not failed)
        assert want in got[i]


def test_cutoffs_keep_good_documents(spark):
    made, labels = labelled(spark)
    kept = {r.doc_id for r in quality_rules.apply_rules(made, labels).where("kept").collect()}
    good = {k for k in range(2400) if k % 4}
    assert kept <= good and len(good - kept) <= 0.02 * len(good)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 1000), (40, 10_000), (0, 0)]
    got = spark.createDataFrame(cases, "k long, n long").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p")).collect()
    for (k, n), r in zip(cases, got):
        assert r.p == pytest.approx(sum(math.comb(n, i) * 0.0125**i * 0.9875 ** (n - i) for i in range(k + 1)), rel=1e-8)


def test_licence_notices(spark):
    texts = ["before\nReleased under the MIT license!\nafter", "All rights\nreserved.", None, "", "nothing here", "---",
             "Licensed under CC BY-SA 4.0\nall rights reserved " + "x " * 50]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["MIT"], ["proprietary"], [], [], [], [], ["CC-BY-SA-4.0", "proprietary"]]


def test_licence_notices_within_other_text(spark):
    """The texts and the company are made up for the test."""
    grant = " ".join(licences.TEMPLATES[3][1].split())
    texts = ["Copyright 2021 Acme Corp. All rights reserved.", "It is one more tool. This one is released under\nthe MIT License. More words follow\nhere.",
             "MIT License Copyright (c) 2021 Acme " + grant + " the notice above stays. " * 30,
             "All rights reserved.\n\nCopyright Acme. All rights reserved.\nfoo"]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n.licence for n in r.notices] for r in got] == [["proprietary"], ["MIT"], ["MIT"], ["proprietary"] * 2]
    assert got[0].notices[0].passage == "All rights reserved." and got[1].notices[0].passage == "released under\nthe MIT License."


def test_memory_is_released_after_the_last_batch(monkeypatch):
    done = []
    monkeypatch.setattr(workers, "release_memory", lambda: done.append("released"))

    def double(batches):
        for batch in batches:
            done.append(batch)
            yield 2 * batch

    assert list(workers.tidy(double)([1, 2])) == [2, 4]
    assert done == [1, 2, "released"]
    monkeypatch.undo()
    workers.release_memory()
