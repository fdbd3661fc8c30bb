"""How a set of document filters interact, whatever order they run in.

Each document gets the letters of the filters that it fails; the letters are then
counted, and every order of the filters is worked out from the counts alone.

One filter looks for exact copies. Texts are range-partitioned by their first
characters, and where many texts begin alike the ranges go by a hash of the whole
text, so a range holds about the same number of texts whatever they start with.
Each range is inserted into compressed tries of bounded size. A text ends at one
node, which holds the smallest id with that text; whoever has a larger id is a
copy. Copies that lie near each other are found before the texts are shuffled,
so a text that a third of all documents share is sent once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.frames import packed

FILTERS = "ABCDE"
COPY = "E"
PREFIX = 64
SLICE_BYTES = 16 << 20
TRIE_BYTES = 64 << 20
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
INNER_BYTES = bytes(range(128, 192))  # all bytes of a UTF-8 character but its first
TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
FLAGS = "id long, part string, failed string"


class Node:
    """A node of a compressed trie: edges by their first byte, and what ends here."""

    __slots__ = ("edges", "failed", "id", "parts")

    def __init__(self):
        self.edges, self.failed, self.id, self.parts = {}, None, None, []


def end_of(node: Node, text: bytes) -> Node:
    """The node where ``text`` ends, made if need be."""
    at = 0
    while at < len(text):
        label, child = node.edges.get(text[at], (None, None))
        if label is None:
            label, child = text[at:], Node()
            node.edges[text[at]] = label, child
        elif not text.startswith(label, at):
            fork, n = Node(), shared_length(label, text[at : at + len(label)])
            fork.edges[label[n]] = label[n:], child
            label, child = label[:n], fork
            node.edges[text[at]] = label, child
        at += len(label)
        node = child
    return node


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def ends_below(node: Node) -> Iterator[Node]:
    """All nodes where a text ends."""
    open_nodes = [node]
    while open_nodes:
        node = open_nodes.pop()
        open_nodes += [child for _, child in node.edges.values()]
        if node.parts:
            yield node


def own_failures(text: bytes) -> str:
    """The filters that a text fails by itself.

    A: under 200 words; B: under half of the words are distinct; C: over 3 % of
    the characters are A-Z; D: one of ``SIGNS`` occurs. Long texts are split
    into words a stretch at a time.
    """
    n_words, distinct, spaced, at = 0, set(), text.translate(TO_SPACE), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + SLICE_BYTES)
        words = spaced[at : end if end >= 0 else len(spaced)].split()
        n_words += len(words)
        distinct.update(words)
        at = end if end >= 0 else len(spaced)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, INNER_BYTES))
    fails = {"A": n_words < 200, "B": 100 * len(distinct) < 50 * n_words, "C": 100 * capitals > 3 * characters, "D": len(text.translate(None, SIGNS)) < len(text)}
    return "".join(letter for letter, failed in fails.items() if failed)


def near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge copies within a slice at once; only the first of equal texts goes on with its text."""
    for batch in batches:
        for piece in T.slices(batch, "text", SLICE_BYTES):
            ids, texts, first = piece["id"].to_pylist(), piece["text"].cast(pa.binary()).to_pylist(), {}
            for id, text in zip(ids, texts):
                first[text] = min(id, first.get(text, id))
            failed, known = [None] * len(ids), {}
            for i, (id, text) in enumerate(zip(ids, texts)):
                if first[text] < id:
                    if text not in known:
                        known[text] = own_failures(text) + COPY
                    failed[i], texts[i] = known[text], None
            yield pa.RecordBatch.from_arrays([piece["id"], piece["part"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(failed, pa.string())], names=["id", "part", "text", "failed"])


def copies_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge all rows of a range; equal texts follow each other and share a trie."""
    root, held, last = Node(), 0, None
    out: list[tuple] = []

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.int64(), pa.string(), pa.string()))], names=["id", "part", "failed"])

    for batch in batches:
        for piece in T.slices(batch, "text", SLICE_BYTES):
            rows = zip(*(piece[c].to_pylist() for c in ("id", "part", "failed", "spread")), piece["text"].cast(pa.binary()).to_pylist())
            for id, part, failed, spread, text in rows:
                if text is None:
                    out.append((id, part, failed))
                    continue
                if held > TRIE_BYTES and spread != last:
                    out += [(n.id, p, n.failed) for n in ends_below(root) for p in n.parts]
                    root, held = Node(), 0
                last, node = spread, end_of(root, text)
                if not node.parts:
                    held += len(text)
                    node.failed, node.id = own_failures(text), id
                if id < node.id:  # all those before are copies
                    out += [(node.id, p, node.failed + COPY) for p in node.parts]
                    node.id, node.parts = id, []
                if id > node.id:
                    out.append((id, part, node.failed + COPY))
                else:
                    node.parts.append(part)
            yield told()
            out.clear()
    out += [(n.id, p, n.failed) for n in ends_below(root) for p in n.parts]
    yield told()


def failed_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Per row of ``docs``: ``id``, ``part`` and, as ``failed``, the letters of the filters it fails.

    A to D judge the text alone (see ``own_failures``); E fails where a row with
    a smaller id has the same text. A NULL text counts as empty, a NULL part as
    ''; a NULL id is smaller than all others; rows that share an id are no copies
    of each other.
    """
    frame = packed(docs, id_column, text_column).select(
        "id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(f"rest.`{part_column}`").cast("string"), F.lit("")).alias("part")
    )
    judged = frame.mapInArrow(near_copies, "id long, part string, text string, failed string")
    # Rows without a text are settled; the hash of their id spreads them.
    spread = F.when(F.col("text").isNull(), F.xxhash64("id")).otherwise(F.xxhash64("text"))
    ranges = judged.withColumns({"prefix": F.substring("text", 1, PREFIX), "spread": spread}).repartitionByRange("prefix", "spread").sortWithinPartitions("prefix", "spread")
    return ranges.mapInArrow(copies_by_trie, FLAGS)


def filter_interactions(flags: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part.

    ``flags`` is as ``failed_filters`` returns it; ``labels`` has ``id``,
    ``good`` and ``toxic`` (booleans; an id with several rows has what any of
    them says). ``kept`` counts rows left after the step, ``removed`` those that
    go in it, ``redundant`` those that fail the filter but went before,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed rows with that label, and ``shapley`` the rows
    that the filter removes over all orders together. No rows give no parts.
    """
    known = labels.where("id is not null").groupBy("id").agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    masks = flags.join(known, "id", "left").groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.count_if(c).alias(c) for c in ("good", "toxic")))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = (
        masks.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("fails", F.contains("failed", "letter"))
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') != failed"))
    )
    here = F.col("fails") & ~F.col("gone")
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~F.col("gone") & ~F.col("fails")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
