"""The operators on whole folders of tables: brute force, empty tables, clashing columns and one very long text.

All rows are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import chat_format, packing, queries, url_filter
from cohortlens.llm.decontamination import find_benchmark_items
from cohortlens.llm.neighbours import nearest_neighbours

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn int, role string, text string",
}
digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with odd rows, and one document of some 3 million characters."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
    vocabulary = [word() for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(25)) for i in range(6)] + [(6, None)]
    texts = [prose(rng.randint(30, 300)) if i % 5 else " ".join(w.upper() + "!!" for w in prose(60).split()) for i in range(120)]
    texts[7] += "\n" + items[2][1] + "\n" + prose(9)
    texts[8] = prose(500_000) + " " + items[3][1].replace(" ", "\n") + " " + prose(20)
    texts[9:12] = [texts[6], None, ""]
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "x.net", "y.x.net", "org", "", "example.com."]
    urls = [f"{rng.choice(['http', 'x'])}://{h}{p}" for h in hosts for p in ("", "/", "/en/a?b", "/es/", "/fr", "/fr/#/es/", "?/en/")] + [None, "no scheme", "//a"]
    tables = {
        "documents": [(i, t, None if i % 7 == 0 else "es", "s", len(t or "")) for i, t in enumerate(texts)],
        "labels": [(i, int(i % 5 > 0), 0) for i in range(0, 120)],
        "benchmark": items,
        "pages": [(i, u, rng.choice(["", None, "x" * 99, "y" * 100, "é" * 50, prose(40)])) for i, u in enumerate(urls * 3)],
        "embeddings": [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)],
        "conversations": [(c, t, r, rng.choice(["hi [INST]", "</s>", None, "", "a\nb"])) for c in range(9) for t, r in enumerate(["system", "user", "assistant"] * 2)],
    }
    path = tmp_path_factory.mktemp("tables")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(3).write.parquet(str(path / f"{name}.parquet"))
    return str(path), tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_page_verdicts_match_a_loop_over_the_rules(spark, folder):
    path, tables = folder
    rules = [(h, p, v) for h, p, v in queries.URL_RULES]
    want = {}
    for page, url, _ in tables["pages"]:
        parts = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, place = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and place.startswith(p)]
        want[page] = (host, place, *(max(fits)[1:] if fits else (None, "allow")))
    assert {r.page_id: tuple(r)[1:] for r in queries.page_verdicts(spark, path).collect()} == want
    assert {v[3] for v in want.values()} == {"allow", "block"} and len({v[2] for v in want.values()}) == 6


def test_more_urls_are_dealt_to_more_sweeps(spark, monkeypatch):
    assert url_filter.shares_of(10) == 64 and url_filter.shares_of(10**9) == 954
    pages = spark.range(900).select(F.concat(F.lit("http://a.com/"), F.col("id") % 50).alias("url"))
    rules = spark.createDataFrame([("a.com", "/1", "block"), ("a.com", "/", "allow")], "host string, path string, verdict string")
    blocked = url_filter.judge_urls(pages, rules).where("verdict = 'block'").count()
    monkeypatch.setattr(url_filter, "URLS_PER_SHARE", 3)
    assert url_filter.judge_urls(pages, rules).where("verdict = 'block'").count() == blocked == 900 // 50 * 11


def test_archived_pages_match_a_dictionary_of_payloads(spark, folder):
    path, tables = folder
    first, want = {}, {}
    for page, _, html in tables["pages"]:
        payload = html or ""
        size = len(payload.encode())
        original = first.setdefault(payload, page) if size >= 100 else page
        want[page] = (size, digest(payload), "response" if original == page else "revisit", None if original == page else original)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archived_pages(spark, path).collect()}
    assert found == want and {v[2] for v in want.values()} == {"response", "revisit"}


def test_chat_digests_match_the_turns(spark, folder):
    path, tables = folder
    found = {r.conv_id: tuple(r)[1:5] for r in chat_format.conversation_digests(spark.read.parquet(f"{path}/conversations.parquet")).collect()}
    want = {}
    for conv in range(9):
        turns = [(r, t or "") for c, _, r, t in tables["conversations"] if c == conv]
        trained = "".join(t for r, t in turns if r == "assistant")
        want[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained))
    assert found == want


def test_verbatim_benchmark_items_are_found_in_short_and_very_long_texts(spark, folder):
    path, tables = folder
    squeeze = lambda text: " ".join((text or "").lower().split())
    want = {(d, i) for d, text, *_ in tables["documents"] for i, item in tables["benchmark"] if item and squeeze(item) in squeeze(text)}
    found = queries.benchmark_leaks(spark, path).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.edits == 0} == want == {(7, 2), (8, 3)}


def test_quality_is_learnt_from_some_labels_and_holds_on_the_rest(spark, folder):
    path, tables = folder
    found = {r.doc_id: r for r in queries.document_quality(spark, path).collect()}
    assert len(found) == len(tables["documents"])
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    judged = [i for i, t, *_ in tables["documents"] if t and found[i].held_out]
    assert sum(found[i].predicted == int(i % 5 > 0) for i in judged) >= 0.9 * len(judged)


def test_removed_text_digests_match_on_a_very_long_text(spark, folder):
    path, tables = folder
    passages = {r.doc_id: r for r in queries.repeated_passages(spark, path).collect()}
    bytes_left = {r.doc_id: r for r in queries.repeated_bytes(spark, path).collect()}
    for i, text, *_ in tables["documents"]:
        gone = i == 9  # the copy of document 6; short copies stay in the byte-wise result
        assert passages[i].kept_sha256 == digest("" if gone else " ".join((text or "").split()))
        if text is None or len(text) > 1_000_000:
            assert (bytes_left[i].n_removed, bytes_left[i].kept_sha256) == (0, digest(text or ""))


def test_empty_tables_give_no_rows(spark, empty):
    for query in (
        queries.repeated_bytes, queries.nearest_vectors, queries.repeated_passages, queries.near_duplicates, queries.benchmark_leaks, queries.page_verdicts,
        queries.packed_sequences, queries.archived_pages, queries.document_quality, queries.audited_filters, queries.drawn_documents, queries.repeated_lines, corpus_pipeline.run,
    ):
        assert query(spark, empty).collect() == [], query.__name__


def test_labels_of_one_kind_reject_nothing(spark, folder, empty):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    assert corpus_pipeline.keep_good(spark, docs, empty).count() == docs.count()


def test_columns_with_clashing_names_change_nothing(spark, folder):
    path, tables = folder
    odd = [c for c in ("id", "row_hash", "rest", "key", "host", "rule", "verdict", "piece", "start", "length", "candidates", "score", "rank", "turns", "kind", "seq")]
    read = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    crowded = lambda name: read(name).withColumns({c: F.lit("x") for c in odd})
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    for run in (
        lambda t: url_filter.judge_urls(t("pages"), rules).select("page_id", "rule", "verdict"),
        lambda t: queries.archive_round_trip(t("pages")).select("page_id", "record_type"),
        lambda t: find_benchmark_items(t("documents"), t("benchmark")).select("doc_id", "item_id", "start"),
        lambda t: chat_format.format_conversations(t("conversations")).select("conv_id", "formatted"),
        lambda t: nearest_neighbours(t("embeddings"), F.col("vec_id") % 20 == 0, 3).select("query_id", "rank", "vec_id"),
        lambda t: packing.pack_documents(t("documents").where("doc_id <> 8"), queries.tokenizer_file()).select("doc_id", "piece", "length", "ids_crc32"),
    ):
        assert sorted(map(str, run(crowded).collect())) == sorted(map(str, run(read).collect()))


def test_packings_improve_where_best_fit_leaves_gaps(monkeypatch):
    """Sizes that fill sequences in threes only: best fit alone needs more of them than the least number."""
    rng, capacity = np.random.default_rng(1), 1000
    size = []
    for _ in range(40):
        a, b = rng.integers(251, 499, 2)
        size += [int(a), int(b), capacity - int(a) - int(b)]
    calls, plain = [], packing.crossover
    monkeypatch.setattr(packing, "crossover", lambda *args: calls.append(1) or plain(*args))
    alone: list[list[int]] = []
    packing.best_fit(alone, [], list(range(len(size))), size, capacity)
    best = packing.evolve(size, [], capacity, 1)
    assert calls and len(alone) > 40 and 40 <= len(best) <= len(alone)
    assert sorted(i for x in best for i in x) == list(range(len(size))) and all(sum(size[i] for i in x) <= capacity for x in best)
