"""Removal of lines that an earlier document already has.

Every line long enough gets a 128-bit hash of its key: the line without white
space at its ends, A-Z lower-cased. The hashes are range-partitioned and sorted
by hash, document and position, so the document that keeps a line comes first
and all later ones stream past it. The range may end inside a frequent line, so
such a line takes as many tasks as it has rows for; what each task can't know
about its first line is settled from one row per earlier task.

The result is a compressed bitmap per document, one bit per line, which is far
smaller than the text and is applied to it where the text is needed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as S

from cohortlens.llm import text as T
from cohortlens.llm.frames import packed, same_row, stored, unpacked

BLANKS = b" \t\n\v\f\r"
ADDED = ["n_lines", "n_dropped"]
LINES = "high long, low long, id long, row_hash long, pos int"
# What a task says of a row: an earlier document has its line; that depends on the
# tasks before; or, as the task's last word, who is the first holder of its last line.
LATER, UNSURE, LAST = 0, 1, 2


def line_keys(text: bytes, shortest: int) -> Iterator[tuple[int, bytes]]:
    """Position and key of each line whose key has at least ``shortest`` characters."""
    for at, line in enumerate(text.lower().split(b"\n")):
        key = line.strip(BLANKS)
        if len(key) >= 4 * shortest or len(key) >= shortest and len(key.decode()) >= shortest:
            yield at, key


def line_bitmaps(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Which lines each text keeps: ``id``, ``row_hash``, ``n_dropped`` and ``keep``.

    ``docs`` has ``id``, ``text`` and ``row_hash``. ``keep`` is a compressed
    bitmap, highest bit first; lines past its end stay. Texts that keep all
    their lines have no row.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                row, pos, digests = [], [], []
                for i, text in enumerate(part["text"].cast(pa.binary()).to_pylist()):
                    for at, key in line_keys(text or b"", shortest):
                        row.append(i)
                        pos.append(at)
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                take = pa.array(row, pa.int64())
                columns = [pa.array(high), pa.array(low), part["id"].take(take), part["row_hash"].take(take), pa.array(pos, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "id", "row_hash", "pos"])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = line = holder = None  # the task's first line, the current one, and who has that first
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, ids = (np.asarray(batch[c]) for c in ("high", "low", "id"))
            new = np.r_[(high[0], low[0]) != line, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            first = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
            if not new[0]:
                first[: np.argmax(new) if new.any() else len(new)] = holder
            opening = opening or (high[0], low[0])
            state = np.where(ids > first, LATER, np.where((high == opening[0]) & (low == opening[1]), UNSURE, LAST)).astype(np.int8)
            told = pa.array(np.flatnonzero(state != LAST))
            yield pa.RecordBatch.from_arrays([*(c.take(told) for c in batch.columns), pa.array(state).take(told)], names=[*batch.schema.names, "state"])
            line, holder = (high[-1], low[-1]), first[-1]
        if line:
            yield pa.RecordBatch.from_pydict(
                {"high": [line[0]], "low": [line[1]], "id": [holder], "row_hash": [0], "pos": pa.array([0], pa.int32()), "state": pa.array([LAST], pa.int8())}
            )

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for dropped in batch["dropped"]:
                at = np.asarray(dropped.values)
                stay = np.ones((at.max() // 8 + 1) * 8, bool)
                stay[at] = False
                maps.append(zlib.compress(np.packbits(stay).tobytes()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row_hash"], batch["n_dropped"], pa.array(maps, pa.binary())], names=["id", "row_hash", "n_dropped", "keep"])

    lines = stored(docs.select("id", "text", "row_hash").mapInArrow(hashed, LINES), "line-hashes")
    ordered = lines.repartitionByRange("high", "low", "id").sortWithinPartitions("high", "low", "id", "pos")
    told = stored(ordered.mapInArrow(judged, LINES + ", state byte"), "repeated-lines")
    ends = told.where(F.col("state") == LAST).select("high", "low", F.col("id").alias("holder"))
    unsure = told.where(F.col("state") == UNSURE)
    late = unsure.join(ends, (unsure["high"] == ends["high"]) & (unsure["low"] == ends["low"]) & (ends["holder"] < unsure["id"]), "left_semi")
    # A list of positions is always smaller than the text that it belongs to.
    dropped = told.where(F.col("state") == LATER).union(late).groupBy("id", "row_hash").agg(F.collect_set("pos").alias("dropped"))
    return dropped.withColumn("n_dropped", F.size("dropped").cast("long")).mapInArrow(mapped, "id long, row_hash long, n_dropped long, keep binary")


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop lines that a document with a smaller id has too.

    Lines count as equal if their keys are (see the module), and only keys of at
    least ``shortest`` characters count. The document with the smallest id keeps
    such a line as often as it holds it. Returns the columns of ``docs`` with
    the lines kept, joined by line feeds, as the text, and ``n_lines`` (before)
    and ``n_dropped``, which replace columns of these names. NULL and empty
    texts stay as they are and count as one line; a NULL id is smaller than all
    others; rows that share an id keep their lines beside each other; an empty
    table stays empty.
    """
    frame = packed(docs, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                texts, n_lines = [], []
                for text, keep in zip(part["text"].cast(pa.binary()).to_pylist(), part["keep"].to_pylist()):
                    n_lines.append((text or b"").count(b"\n") + 1)
                    texts.append(kept_lines(text, keep, n_lines[-1]) if keep else text)
                columns = [pa.array(texts, pa.binary()).cast(pa.string()), part["rest"], pa.array(n_lines, pa.int64()), part["n_dropped"].fill_null(0)]
                yield pa.RecordBatch.from_arrays(columns, names=["text", "rest", *ADDED])

    maps = line_bitmaps(frame, shortest)
    joined = frame.join(maps, same_row(frame, maps), "left").select(frame["text"], frame["rest"], "n_dropped", "keep")
    schema = S.StructType([S.StructField("text", S.StringType()), frame.schema["rest"], *(S.StructField(c, S.LongType()) for c in ADDED)])
    return unpacked(joined.mapInArrow(cut, schema), docs, text_column, ADDED)


def kept_lines(text: bytes, keep: bytes, n_lines: int) -> bytes:
    """The lines of a text that its bitmap keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:n_lines]
    stay = np.ones(n_lines, bool)
    stay[: len(bits)] = bits
    data = np.frombuffer(text + b"\n", np.uint8)
    size = np.diff(np.flatnonzero(data == 10), prepend=-1)
    return data[np.repeat(stay, size)].tobytes()[:-1]
