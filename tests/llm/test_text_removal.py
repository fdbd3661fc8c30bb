"""Repeated bytes, repeated passages and near-duplicates against plain computations.

All texts are made up for the tests.
"""

import random
import re

import pytest

from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import packed
from cohortlens.llm.near_dedup import bucket_groups, candidate_groups, drop_near_duplicates, grouped_rows, near_duplicate_groups, sketches
from cohortlens.llm.substring_dedup import remove_repeated_words
from cohortlens.llm.suffix_array_dedup import remove_repeated_bytes

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = words(60), words(90)
    texts = [words(rng.randint(1, 120)) for _ in range(20)]
    texts += [base, base, base + " end", base.replace(" ", "\n", 3), words(20) + " " + passage, passage + "  " + words(9)]
    texts += [passage * 2, "a" * 700, "a " * 300, "", None, " \t\n", "one", "Two words", "two WORDS", words(4000)]
    near = base.split()
    for i in range(12):  # a chain of small changes: neighbours are alike, the ends aren't
        near[7 * i] = f"new{i}"
        texts.append(" ".join(near))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "x") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_removed string").repartition(5)


def test_repeated_bytes_match_brute_force(docs):
    length, seen, texts = 100, {}, {i: (t or "").encode() for i, t in made_up_texts()}
    for b in texts.values():
        for p in range(len(b) - length + 1):
            seen[b[p : p + length]] = seen.get(b[p : p + length], 0) + 1
    expected = {}
    for i, b in texts.items():
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        expected[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(b, gone) if not g))
    found = remove_repeated_bytes(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


@pytest.mark.parametrize("per_tree", [1 << 20, 8])
def test_repeated_words_match_brute_force(docs, per_tree):
    window, first, texts = 13, {}, {i: WORD.findall(t or "") for i, t in made_up_texts()}
    for i, w in sorted(texts.items()):
        for p in range(len(w) - window + 1):
            first.setdefault(tuple(w[p : p + window]), i)
    expected = {}
    for i, w in texts.items():
        gone = [False] * len(w)
        for p in range(len(w) - window + 1):
            if first[tuple(w[p : p + window])] < i:
                gone[p : p + window] = [True] * window
        expected[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    found = remove_repeated_words(docs, window, suffixes_per_tree=per_tree)
    assert found.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected


def exact_groups(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = WORD.findall(t.lower() if t else "")
        sets[i] = {tuple(w[p : p + words]) for p in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("part", [4096, 5])
def test_near_duplicate_groups_match_all_pairs(docs, monkeypatch, part):
    monkeypatch.setattr("cohortlens.llm.near_dedup.GROUP_SETS", part)
    monkeypatch.setattr("cohortlens.llm.near_dedup.GROUP_SIGNATURES", part)
    monkeypatch.setattr("cohortlens.llm.near_dedup.LEADERS", 2 if part == 5 else 64)
    found = near_duplicate_groups(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == exact_groups(made_up_texts(), 3, 85)


def test_texts_that_share_half_their_words_form_no_large_group(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    common = words(100)
    texts = [f"{common} {words(50)}" for _ in range(400)]  # two thirds of each text, half of the union
    texts += [texts[0] + " end", texts[5].replace(" ", "\t")]
    frame = packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    sketch = sketches(frame, 3).persist()
    largest = lambda groups: groups.groupBy("candidates").count().agg({"count": "max"}).first()[0]
    assert largest(bucket_groups(sketch)) > 300 and largest(candidate_groups(sketch, 85)) == 2
    kept = {r.id for r in grouped_rows(frame, 3, 85).where("first.id = id").collect()}
    assert kept == set(range(400))


def test_one_document_of_each_group_stays(docs):
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, _, own) in exact_groups(made_up_texts(), 5, 80).items() if own}


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(200))
    rows = [(1, text("a"))] * 3 + [(1, text("a") + " end"), (2, text("a"))]  # loaded again, changed a little, and copied
    rows += [(None, text("b"))] * 2 + [(None, text("b") + " end"), (3, text("b"))]
    rows += [(1, text("c")), (4, text("d")), (5, ""), (5, ""), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id or -1, (r.text or "-")[0] if r.text != "" else "") for r in kept) == [(-1, "-"), (-1, "b"), (1, "a"), (1, "c"), (4, "d"), (5, ""), (5, "")]


def test_odd_rows_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(None, long), (3, long), (3, long), (3, "short"), (None, None), (4, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    words = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeated_words(table).collect())
    assert words == [(-1, 0, 0), (-1, 200, 0), (3, 1, 0), (3, 200, 200), (3, 200, 200), (4, 0, 0)]
    assert sum(r.n_removed for r in remove_repeated_bytes(table).collect()) == 3 * len(long)
    groups = near_duplicate_groups(table).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.kept) for r in groups) == [(-1, 0, True), (-1, 196, True), (3, 1, True), (3, 196, False), (3, 196, False), (4, 0, True)]
    for operator in (remove_repeated_bytes, remove_repeated_words, near_duplicate_groups):
        assert operator(table.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, i) for i in range(1001, 1300)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7), (9, 8)], "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 1000) for i in range(1000, 1300)}
