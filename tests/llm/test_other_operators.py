"""Formatting, URL rules, archives, benchmark search, packing, neighbours and quality.

All texts, chats, pages and damaged archives are made up for the tests.
"""

import gzip
import hashlib
import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import chat_format, packing, quality, warc
from cohortlens.llm.decontamination import drop_contaminated, find_benchmark_items
from cohortlens.llm.neighbours import POINTS, nearest_neighbours, walk
from cohortlens.llm.quality import score_quality
from cohortlens.llm.url_filter import judge_urls


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 1, 1, "message", "user", "hi"),
        (1, 2, 2, "message", "assistant", ""),
        (1, 3, 2, "delta", None, "Hel"),
        (1, 4, 2, "delta", None, "lo"),
        (1, 5, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, " day"),
        (1, 6, 2, "delta", None, "Good"),
        (1, 8, 1, "edit", None, "hi there"),
    ]
    folded = chat_format.fold_events(spark.createDataFrame(events, "conv_id long, seq int, message int, kind string, role string, text string"))
    assert sorted(map(tuple, folded.collect())) == [(1, 1, "user", "hi there"), (1, 2, "assistant", "Good day")]


def test_formatted_chats_read_back_exactly(spark):
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "[TURN]", "[/TURN]", "\\", "\n", " ", "é", "ok", "$1"]
    rng = random.Random(1)
    text = lambda: "".join(rng.choices(pieces, k=rng.randint(0, 8)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\\n\n]", ""]), text()) for c in range(60) for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn int, role string, text string")
    read = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_back(F.col("formatted"))).collect()
    want = {}
    for c, _, role, text in rows + [(None, 0, "", "")]:
        want.setdefault(c, []).append((role, text))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == want
    for r in read:
        trained = [r.formatted[s.start : s.start + s.length] for s in r.loss_spans]
        assert len(trained) == sum(role == "assistant" for role, _ in want[r.conv_id])


def test_the_longest_fitting_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/x", "allow"), ("a.com", "/x", "allow"), ("", "/z", "block")]
    urls = ["http://a.com/x", "https://A.com/x/y?q", "http://c.a.com/xx", "http://b.a.com/x/y/z", "http://aa.com/x", "ftp://org/z", "http://a.com", "a.com/x", None, "x://?y", "http://a.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert found == {
        0: ("a.com", "/x", "a.com/x", "block"),
        1: ("a.com", "/x/y", "a.com/x/y", "allow"),
        2: ("c.a.com", "/xx", "a.com/x", "block"),
        3: ("b.a.com", "/x/y/z", "b.a.com/x", "allow"),
        4: ("aa.com", "/x", "com/", "allow"),
        5: ("org", "/z", "/z", "block"),
        6: ("a.com", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("a.com", "/x", "a.com/x", "block"),
    }


def test_archives_read_back_and_equal_pages_are_stored_once(spark):
    big = "<p>é</p>" * 50
    rows = [(1, "http://x/\r\nWARC-Type: y", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", "other" * 90), (7, "u", "\r\n\r\nWARC/1.0\r\n" * 9)]
    found = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {2: 1}


@pytest.mark.parametrize("compressed", [True, False])
def test_records_after_damage_are_recovered(tmp_path, compressed):
    plain = [warc.record_bytes(str(i), "http://x/", "2024-01-01T00:00:00Z", os.urandom(300 * i + 1), None) for i in range(6)]
    stored = [gzip.compress(r) if compressed else r for r in plain]
    bounds = np.cumsum([0, *map(len, stored)])
    data = bytearray(b"".join(stored))
    data[bounds[2] + len(stored[2]) // 2] ^= 255  # one flipped byte in the third record
    data[bounds[5] :] = data[bounds[5] : -40]  # the last one is cut off
    (tmp_path / "a.warc").write_bytes(bytes(data))
    found = list(warc.salvage(f"file://{tmp_path}/a.warc"))
    assert [r.get("record_id") for r in found] == ["0", "1", None, "3", "4", None]
    assert [(r["start"], r["end"]) for r in found if r["record_type"] == "gap"] == [(bounds[2], bounds[3]), (bounds[5], len(data))]


def test_benchmark_items_are_found_with_a_few_edits(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(n))
    items = [(i, prose(30)) for i in range(5)] + [(8, None), (9, "tiny")]
    edited = items[1][1].replace(items[1][1][50:54], "éX")
    docs = [(0, prose(50)), (1, prose(20) + "\n" + items[0][1].upper().replace(" ", "  ") + prose(5)), (2, edited), (3, None), (4, items[2][1][:80]), (None, items[3][1] + " " + items[4][1]), (6, "tiny")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 23, 300):
        found = find_benchmark_items(docs, items, block_chars=block).collect()
        assert sorted((r.doc_id or -1, r.item_id, r.edits > 0) for r in found) == [(-1, 3, False), (-1, 4, False), (1, 0, False), (2, 1, True), (6, 9, False)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [0, 3, 4]


def test_short_benchmark_items_are_found_too(spark):
    items = [(1, "What is 2 + 3?"), (2, " ten\n"), (3, "Who wrote Don Quixote?"), (4, "a" + " " * 40 + "b"), (5, " \t"), (6, "二加三"), (7, "x")]
    docs = ["Quiz: what  is 2 + 3? 5", "what is 2 + 31?", "often, tend", "(Ten)", "So who wrote Don Quijote?", "who wrote the quixotic", "a b", "问二加三等于几", "x", "", None]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").coalesce(1)
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(0, 1, 6, 15, 0), (3, 2, 1, 3, 0), (4, 3, 3, 22, 1), (6, 4, 0, 3, 0), (7, 6, 1, 3, 0), (8, 7, 0, 1, 0)]
    assert sorted((r.doc_id, r.item_id, r.start, r.length, r.edits) for r in found) == want


def test_an_item_is_found_with_all_its_edits_in_one_part(spark):
    rng = random.Random(9)
    items = ["".join(rng.choices("abcdefghijklmnoprstu", k=n)) for n in (300, 99)]
    edited = "".join("0" if i < 216 and i % 12 == 11 else c for i, c in enumerate(items[0]))  # 18 edits, as many as 300 characters may have
    docs = spark.createDataFrame([(1, "Before " + edited + " after")], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert [(r.item_id, r.start, r.length, r.edits) for r in found] == [(0, 7, 300, 18)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(spark, tokenizer):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Tok", "it's", "42nd", "naïve", "a\u0301", "ΟΔΟΣ", "x\u2003y", "!?"], k=rng.randint(0, 90))) for _ in range(120)]
    rows = list(enumerate(texts + [None, "", "a <|endoftext|> b"])) + [(0, texts[0])]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, 100, 1).collect()
    plain = Tokenizer.from_file(tokenizer)
    want, total = [], 0
    for i, t in rows:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        want += [(i, n, a, len(ids[a : a + 100]), zlib.crc32(ids[a : a + 100].tobytes())) for n, a in enumerate(range(0, len(ids), 100))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 100 and len(sequences) <= 1.02 * total / 100 + 1


def test_words_are_learnt_once_whatever_their_case_and_punctuation(tokenizer, tmp_path):
    rng = random.Random(5)
    words = ["Tree", "tree,", "TREE***", "tree.'s", "it's", "It's,", "a=\u0338b", "Ärger,", "x,y", "(tree)", "<|ENDOFTEXT|>", "42nd", "42,", "A\u030a"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(40)]
    cased = json.loads(Path(tokenizer).read_text())
    cased["normalizer"] = None
    joined = {**cased, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, cased["pre_tokenizer"]["pretokenizers"][1]]}}
    for name, changed in {"cased": cased, "joined": joined}.items():
        (tmp_path / name).write_text(json.dumps(changed))
    for file in (tokenizer, str(tmp_path / "cased"), str(tmp_path / "joined")):
        plain = Tokenizer.from_file(file)
        want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert list(packing.WordTokens(file).encode([t.encode() for t in texts])) == want
    tokens = packing.WordTokens(tokenizer)
    list(tokens.encode([b"Tree tree, TREE*** tree. Tree, tree***"]))
    assert sorted(tokens.known) == [b"***", b",", b".", b"tree"]


def test_words_stay_known_from_task_to_task(tokenizer, monkeypatch):
    class Docs:
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    made, plain = [], packing.WordTokens
    monkeypatch.setattr(packing, "WordTokens", lambda file: made.append(file) or plain(file))
    packing.word_tokens.cache_clear()
    task = cloudpickle.dumps(packing.token_pieces(Docs(), tokenizer, 1, 100))
    batch = pa.RecordBatch.from_pydict({"id": [1], "row_hash": [1], "text": ["a tree"]})
    for _ in range(2):
        assert [b["length"].to_pylist() for b in cloudpickle.loads(task)([batch])] == [[3]]
    assert made == [tokenizer]


def test_neighbours_are_nearly_all_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    x[100:180] = x[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (920, [None] * 12)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for q in range(0, 900, 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(900), -np.round(score, 9)))[:10]
        mine = found[found.query_id == q].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, score[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.95 * 10 * 45 and set(found.query_id) == set(range(0, 900, 20))


def test_far_longer_vectors_leave_the_others_their_neighbours(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[[0, 7]] *= 1e5
    x[900:] *= 1e-3
    found = nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found[found.query_id == q].vec_id))
    assert hits >= 0.95 * 10 * 75


def test_a_search_goes_on_while_a_single_query_has_nodes_to_leave(spark):
    # Nodes 0 to 8 form a chain towards larger products; the other 60 queries are done at once.
    x = {i: [1.0, i / 10, 0.0] for i in range(9)} | {i: [1.0, -1.0, 0.0] for i in range(100, 160)}
    points = [(i, 0, i if i == 0 or i >= 100 else None, False, bytearray(np.array(v, np.float32).tobytes())) for i, v in x.items()]
    graph = spark.createDataFrame([(i, [min(i + 1, 8)] if i < 9 else [i]) for i in x], "node long, links array<long>")
    found = walk(graph, spark.createDataFrame(points, POINTS), [100], 10, 1).where("query = 0").collect()
    assert {r.found for r in found} == {*range(9), 100}


def test_quality_holds_on_documents_it_has_not_seen(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.randint(30, 200))).capitalize() + "."
    poor = lambda: " ".join(word().upper() + "!!" for _ in range(rng.randint(30, 200)))
    rows = [(i, good() if i % 4 else poor(), 0.5) for i in range(400)] + [(None, None, 0.1), (401, "", 0.2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 4 > 0) for i in range(0, 400) if i % 3] + [(None, True), (5, None)], "id long, good boolean")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].good == (i % 4 > 0) for i in range(0, 400, 3)) >= 0.97 * 134


def test_a_sample_of_the_labels_rejects_no_more_than_all_of_them(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 60)))
    docs = spark.createDataFrame([(i, text()) for i in range(6000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 10 > 0) for i in range(6000)] + [(i, False) for i in range(7000, 9000)], "id long, good boolean")
    for most in (20000, 600):  # the kinds look alike, so the share of poor labels alone sets how many are rejected
        poor = score_quality(docs, labels, max_labels=most).where("not good").count()
        assert 0.07 * 6000 < poor < 0.17 * 6000


def test_every_labelled_document_is_learnt_from(spark, monkeypatch):
    # Made-up texts: 60 good ones and 3 poor ones, or the other way round. Each should be in a pair.
    met = []

    class Spy(LogisticRegression):
        def fit(self, pairs):
            met.append(pairs.select("label", vector_to_array("features").alias("gap")).collect())
            return super().fit(pairs)

    monkeypatch.setattr(quality, "LogisticRegression", Spy)
    docs = spark.createDataFrame([(i, "word " * (i + 1)) for i in range(63)], "id long, text string")
    length = quality.features(pa.array(["word " * (i + 1) for i in range(63)]))[:, 0]
    for many in (True, False):
        labels = spark.createDataFrame([(i, (i >= 3) == many) for i in range(63)], "id long, good boolean")
        quality.preference_model(docs, labels)
        good, poor = (range(3, 63), range(3)) if many else (range(3), range(3, 63))
        want = sorted(round(float(length[g] - length[p]), 4) for g in good for p in poor)
        found = sorted(round(r.gap[0] if r.label else -r.gap[0], 4) for r in met.pop())
        assert found == pytest.approx(want, abs=2e-4)
