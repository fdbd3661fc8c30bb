"""Drawing documents that resemble a target text collection.

Words, and pairs of neighbouring words if wanted, are hashed to buckets by their
CRC-32. A bucket's gain is the log ratio of its share in the target to its share
in the corpus; a document's weight is the mean gain of its features. Gumbel noise
from a hash of the id turns the ranking by weight into sampling without
replacement, and the same documents are drawn on every run.

Word frequencies have a short head and a long tail. The CRC states of the most
frequent words, from which a pair's CRC goes on, and the buckets of the most
frequent pairs are broadcast: at most ``HEAD`` entries of at most ``LONGEST``
bytes each. All else is hashed where it occurs. Both ways give the same bucket,
so the head only saves time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as S

from cohortlens.llm import text as T
from cohortlens.llm.frames import stored

HEAD = 1 << 16
LONGEST = 64
SLICE_BYTES = 8 << 20
# A-Z become a-z; what is neither a letter, a digit nor part of a character beyond ASCII becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
ADDED = ["n_features", "weight", "score", "rank"]


class Head(NamedTuple):
    """CRC states of frequent words and buckets of frequent pairs."""

    states: dict[bytes, int]
    pairs: dict[bytes, int]


def stretches(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a few million at a time."""
    plain, at = text.translate(WORD_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + SLICE_BYTES)
        end = end if end >= 0 else len(plain)
        yield plain[at:end].split()
        at = end


def features(texts: list[bytes | None], run: int) -> tuple[Counter, Counter, int]:
    """How often each word and, with a ``run`` of 2, each pair of neighbours occurs, and the number of words."""
    words, pairs, n_words = Counter(), Counter(), 0
    for text in texts:
        before: list[bytes] = []
        for stretch in stretches(text or b""):
            words.update(stretch)
            n_words += len(stretch)
            if run == 2:
                chain = before + stretch
                pairs.update(zip(chain, chain[1:]))
                before = chain[-1:]
    return words, pairs, n_words


def hashed(words: Counter, pairs: Counter, head: Head, buckets: int) -> tuple[list[int], list[int]]:
    """Buckets and numbers of the features."""
    state, known = head.states.get, head.pairs.get
    bucket = [(crc32(w) if (s := state(w)) is None else s) % buckets for w in words]
    for a, b in pairs:
        found = known(a + b" " + b) if len(a) + len(b) < LONGEST else None
        if found is None:
            found = crc32(b" " + b, crc32(a) if (s := state(a)) is None else s) % buckets
        bucket.append(found)
    return bucket, [*words.values(), *pairs.values()]


def frequent(texts: DataFrame, run: int, buckets: int) -> Head:
    """The most frequent words and pairs of all texts.

    A slice of texts names only what makes up at least one in ``HEAD`` of its
    features: what is that frequent in all texts is so in some slice.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text", SLICE_BYTES):
                words, pairs, n = features(part["text"].cast(pa.binary()).to_pylist(), run)
                often = [(w, 1, c) for w, c in words.items() if c * HEAD >= n and c > 1 and len(w) <= LONGEST]
                often += [(a + b" " + b, 2, c) for (a, b), c in pairs.items() if c * HEAD >= n and c > 1 and len(a) + len(b) < LONGEST]
                columns = zip(*often) if often else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int64()))], names=["feature", "run", "n"])

    counts = texts.mapInArrow(named, "feature binary, run int, n long").groupBy("feature", "run").agg(F.sum("n").alias("n"))
    top = [(bytes(r.feature), r.run) for r in counts.orderBy(F.desc("n"), "feature", "run").limit(HEAD).collect()]
    return Head({f: crc32(f) for f, length in top if length == 1}, {f: crc32(f) % buckets for f, length in top if length == 2})


def bucket_totals(texts: DataFrame, run: int, buckets: int, head) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in T.slices(batch, "text", SLICE_BYTES):
                words, pairs, _ = features(part["text"].cast(pa.binary()).to_pylist(), run)
                np.add.at(total, *(np.array(x, np.int64) for x in hashed(words, pairs, head.value, buckets)))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20, run: int = 1, buckets: int = 10000, seed: int = 2024,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` more often.

    Words are runs of ASCII letters and digits and characters beyond ASCII, A-Z
    lower-cased; features are all runs of up to ``run`` words (1 or 2). Returns
    per row of ``docs`` its id, ``n_features``, ``weight`` (a thousand times the
    mean gain, rounded down; 0 without features), ``score`` (with noise) and
    ``rank`` (1 for the first drawn; NULL if not drawn). Only documents of at
    least ``fewest_words`` words take part in the draw. NULL texts have no
    features; a NULL id counts as empty text in the noise and as smaller than
    all others in ties; rows that share an id are ranked one after the other.
    Either table may be empty.
    """
    if run not in (1, 2):
        raise ValueError("features are single words or also pairs: run must be 1 or 2")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    head = docs.sparkSession.sparkContext.broadcast(frequent(texts.select("text"), run, buckets))
    s = bucket_totals(texts.select("text"), run, buckets, head).astype(float)
    t = bucket_totals(target.select(F.col(f"`{text_column}`").alias("text")), run, buckets, head).astype(float)
    gain = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text", SLICE_BYTES):
                rows = []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    words, pairs, n_words = features([text], run)
                    bucket, n = hashed(words, pairs, head.value, buckets)
                    rows.append((n_words, sum(n), int(gain[bucket] @ np.array(n)) // sum(n) if n else 0))
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, pa.int64()) for c in zip(*rows))], names=["id", "n_words", "n_features", "weight"])

    schema = S.StructType([texts.schema["id"], *(S.StructField(c, S.LongType()) for c in ("n_words", "n_features", "weight"))])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(texts.mapInArrow(weighed, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored-documents")

    # Scores are whole numbers in a narrow range, so there are few of them however many documents there are.
    able = F.col("n_words") >= fewest_words
    found = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    left, before, starts = sum(n for _, n in found) * percent // 100, 0, []
    for score, n in found:
        if before < left:
            starts.append((score, before))
        before += n
    starts = docs.sparkSession.createDataFrame(starts, "score long, before long")
    placed = scored.join(F.broadcast(starts), (scored["score"] == starts["score"]) & able, "left").select(scored["*"], "before")
    place = F.col("before") + F.row_number().over(Window.partitionBy("before").orderBy("id"))
    drawn = placed.where("before is not null").withColumn("rank", F.when(place <= left, place))
    ranked = drawn.union(placed.where("before is null").withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(id_column), *ADDED)
