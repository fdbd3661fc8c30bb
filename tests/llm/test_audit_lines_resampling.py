"""Line removal, the filter audit and resampling against plain computations.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import filter_audit, queries, resampling
from cohortlens.llm.filter_audit import failed_filters, filter_interactions
from cohortlens.llm.line_dedup import drop_repeated_lines
from cohortlens.llm.resampling import draw_like_target

SPACE = "\x20\x09-\x0d"


@pytest.fixture(scope="module")
def made_up():
    """Rows of (doc_id, text, lang, extra): repeated lines and texts, odd rows and one long text."""
    rng = random.Random(3)
    lines = ["Share this page", "  share THIS page\t", "ÉCOLE du soir", "école du soir", "short", "ten chars!", "ééééééééé", "éééééééééé", "", " ", "\r", "a" * 60, "A" * 60]
    words = [f"w{i}" for i in range(300)] + ["The", "A1", "naïve", "日本", "x&y", "UP"]
    text = lambda: "\n".join(rng.choice(lines) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 25)))
    texts = [text() for _ in range(60)]
    texts += [texts[3]] * 30 + [texts[3] + "x", texts[3][:-1], "", "", None, "\n", "\n\n", "Share this page", " ".join(rng.choices(words, k=200_000)), "same word " * 300]
    rng.shuffle(texts)
    return [(i * 3 % 101, t, rng.choice(["en", "es", None, ""]), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, "doc_id long, text string, lang string, id string").repartition(7)


def lines_kept(rows):
    key = lambda line: re.sub(f"^[{SPACE}]+|[{SPACE}]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("ranges", ["8", "61"])  # with 61 ranges a frequent line takes several
def test_repeated_lines_match_brute_force(spark, docs, made_up, ranges):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_repeated_lines(docs.withColumn("keep", F.lit(1)).withColumn("n_lines", F.lit("old")))
        assert found.columns == ["doc_id", "text", "lang", "id", "keep", "n_lines", "n_dropped"]
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == lines_kept(made_up)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lines_of_rows_that_share_an_id_or_have_none(spark):
    rows = [(None, "a line to keep"), (None, "a line to keep"), (1, "a line to keep\nmine alone, twice\nmine alone, twice"), (1, "mine alone, twice"), (2, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.n_dropped, r.text or "-") for r in found)) == [
        (0, 0, "a line to keep"), (0, 0, "a line to keep"), (1, 0, "mine alone, twice"), (1, 1, "mine alone, twice\nmine alone, twice"), (2, 0, "-"),
    ]


def failures(rows):
    out = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)]
        fails += [bool(re.search("[#$%&*|]", text)), any(o < i and (t or "") == text for o, t, *_ in rows)]
        out.append((i, lang or "", "".join(c for c, f in zip("ABCDE", fails) if f)))
    return out


@pytest.mark.parametrize("size", [1 << 24, 2000])
def test_failed_filters_match_brute_force(docs, made_up, monkeypatch, size):
    monkeypatch.setattr(filter_audit, "SLICE_BYTES", size)
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", size)
    assert sorted(map(tuple, failed_filters(docs).collect())) == sorted(failures(made_up))


def test_filter_interactions_match_a_replay_of_every_order(spark, docs, made_up):
    labels = {i: (i % 2 == 0, i % 5 == 0) for i, *_ in made_up if i % 3}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, True, True), (1, None, None)], "id long, good boolean, toxic boolean")
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in filter_interactions(failed_filters(docs), table).collect()}
    rows, want, total = failures(made_up), {}, Counter()
    for part in {p for _, p, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in rows if p == part]
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                fails = [f for _, p, f in rows if p == part and letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                lost = [sum(labels.get(i, (False, False))[k] for i in gone) for k in (0, 1)]
                want[part, order, step] = (len(left), len(gone), len(fails) - len(gone), fails.count(letter), *lost)
                total[part, letter] += len(gone)
    assert found == {(p, o, s): (*v, total[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_copies_with_one_id_or_none_and_odd_columns(spark):
    rows = [(5, "t", "a"), (5, "t", "b"), (None, "u", None), (None, "u", None), (7, "u", None)]
    found = failed_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("part", F.lit(0)).withColumn("failed", F.lit(0)))
    assert sorted((r.part, "E" in r.failed) for r in found.collect()) == [("", False), ("", False), ("", True), ("a", False), ("b", False)]


def draws(rows, target, percent, run):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    parts = lambda text: [" ".join(w[p : p + n]) for w in [words(text)] for n in range(1, run + 1) for p in range(len(w) - n + 1)]
    s, t = (Counter(bucket(f) for text in texts for f in parts(text)) for texts in ([r[1] for r in rows], target))
    n_s, n_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    out, able = {}, []
    for i, text, *_ in rows:
        f = parts(text)
        weight = sum(gain(bucket(x)) for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        able += [(-out[i][2], i)] if len(words(text)) >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("run, percent, head", [(1, 10, 1 << 16), (2, 60, 1 << 16), (2, 35, 4)])
def test_drawn_documents_match_brute_force(spark, docs, made_up, monkeypatch, run, percent, head):
    monkeypatch.setattr(resampling, "HEAD", head)
    target = ["W1 w2 w3 naïve", None, "日本 the", "w1 w2 " * 50]
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, run=run)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()} == draws(made_up, target, percent, run)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "id long, good boolean, toxic boolean")
    assert drop_repeated_lines(none).collect() == []
    assert filter_interactions(failed_filters(none), labels).collect() == []
    assert draw_like_target(none, docs).collect() == []
    assert all(r.weight <= 0 for r in draw_like_target(docs, none).where("n_features > 0").collect())


def test_registered_queries_match_brute_force_on_real_tables(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.repeated_lines(spark, sf0001).collect()}
    assert found == {i: (n, d, digest(t)) for i, (n, d, t) in lines_kept(rows).items()}
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    found = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in queries.drawn_documents(spark, sf0001).collect()}
    assert found == draws(rows, target, 10, 1)
    audit = queries.audited_filters(spark, sf0001).collect()
    fails = failures(rows)
    assert len(audit) == 600 * len({p for _, p, _ in fails})
    assert sum(r.unique_fails for r in audit) == 120 * sum(len(f) == 1 for *_, f in fails)
