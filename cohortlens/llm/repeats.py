"""Finding the places of a corpus where long repeats can start.

A repeat contains the same grams at the same offsets wherever it occurs. Each
window, as many units (bytes or words) as a repeat must have, picks its smallest
gram by fingerprint (winnowing), so equal windows pick equal grams. Windows in a
row with the same pick form a block, which is looked up as one: where a whole
block occurs again, so do all its windows. Only where one gram has different
blocks, at the edges of repeats, one copy of each block is looked at window by
window.

Inside each slice of texts equal blocks are gathered before they are shuffled, so
a passage that a third of all documents share costs few rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.frames import same_row

# What one slice of texts knows of a block or window by itself.
OPEN, AGAIN, LATER = 0, 1, 2  # nothing; it repeats; the same, and another one comes first

BLOCKS = "key long, block long, id long, row_hash long, pos int, size int, state byte"
WINDOWS = "key long, id long, row_hash long, pos int, state byte"

# (data, row bounds) -> (running sums of the units' codes, number of units before each row)
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def picked(grams: np.ndarray, at: np.ndarray, frame: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions where a frame starts, and the position of the gram that each picks.

    ``grams`` holds one fingerprint per position of a slice where ``gram``
    units fit; ``at`` holds the position of each row's first unit.
    """
    span = frame - gram + 1
    n = len(grams) - span + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:n], low[span - width : span - width + n])
    edge = np.zeros(n + 1, np.int32)
    first, last = at[:-1], at[1:] - frame + 1
    fits = last > first
    np.add.at(edge, first[fits], 1)
    np.add.at(edge, last[fits], -1)
    starts = np.flatnonzero(np.cumsum(edge[:-1]))
    return starts, (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def gathered(same: np.ndarray, order: np.ndarray, key: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Let only the first of what is equal in a slice ask the other slices.

    Returns the keys to shuffle by and the states. Those that need no answer
    from elsewhere get keys of their own, which spreads them evenly.
    """
    state = np.zeros(len(key), np.int8)
    out = key.copy()
    if len(key):
        by = np.lexsort((order, same))
        s, o = same[by], order[by]
        new = np.r_[True, s[1:] != s[:-1]]
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(s)])
        state[by] = np.where(o > o[first][group], LATER, np.where(size[group] > 1, AGAIN, OPEN))
        rest = by[state[by] == LATER]
        out[rest] = T.mix(key[rest] + T.mix(salt[rest].astype(np.uint64) + np.arange(len(rest), dtype=np.uint64)))
    return out, state


def row_batch(part: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Arrays with one entry per place, and the id and hash of the row that each lies in."""
    take = pa.array(row)
    columns = {c: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for c, v in columns.items()}
    return pa.RecordBatch.from_pydict({"id": part["id"].take(take), "row_hash": part["row_hash"].take(take), **columns})


def repeated_blocks(docs: DataFrame, units: Units, window: int, gram: int, keep_first: bool) -> DataFrame:
    """For each text, the blocks that occur elsewhere and those whose windows must be compared.

    With ``keep_first`` a block counts as repeated only where a smaller id has
    it too. Returns ``id``, ``row_hash`` and ``blocks``; each entry holds the
    first window (from bit 32), the number of windows (from bit 2), whether the
    block is repeated (bit 1) and whether to compare its windows (bit 0).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                sums, at = units(*T.text_bytes(part["text"]))
                grams = T.fixed_length_fingerprints(sums, gram)
                start, pick = picked(grams, at, window, gram)
                new = np.flatnonzero(np.diff(pick, prepend=-1))
                size, start = np.diff(np.r_[new, len(start)]), start[new]
                block = T.fingerprints(sums, start, start + size - 1 + window)
                row = np.searchsorted(at, start, side="right") - 1
                order = np.asarray(part["id"])[row] if keep_first else np.arange(len(row))
                key, state = gathered(block, order, grams[pick[new]], np.asarray(part["row_hash"])[row])
                found = row_batch(part, row, key=key, block=block, pos=(start - at[row]).astype(np.int32), size=size.astype(np.int32), state=state)
                yield found.select(["key", "block", "id", "row_hash", "pos", "size", "state"])

    found = docs.select("id", "text", "row_hash").mapInArrow(find, BLOCKS).repartition("key").sortWithinPartitions("key", "block")
    equal, near = Window.partitionBy("key", "block"), Window.partitionBy("key")
    order = F.col("id") if keep_first else F.xxhash64("id", "row_hash", "pos")
    later = (F.col("state") == LATER) | (F.min(order).over(equal) < order)
    again = later if keep_first else (F.col("state") >= AGAIN) | (F.count("*").over(equal) > 1)
    compare = ~later & (F.min("block").over(near) < F.max("block").over(near))
    flags = again.cast("long") * 2 + compare.cast("long")
    entry = F.shiftleft(F.col("pos").cast("long"), 32) + F.col("size") * 4 + F.col("flags")
    return found.withColumn("flags", flags).where("flags > 0").groupBy("id", "row_hash").agg(F.collect_list(entry).alias("blocks"))


def with_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Texts with windows to compare.

    All columns stay, so that Spark shuffles the texts once for this join and
    the one in ``with_marks``.
    """
    blocks = blocks.where(F.exists("blocks", lambda b: b % 2 == 1))
    return docs.join(blocks, same_row(docs, blocks)).select(*(docs[c] for c in docs.columns), "blocks")


def _entries(blocks: pa.Array, at: np.ndarray, flag: int) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of the blocks of a slice with a flag set."""
    lengths = np.asarray(pc.list_value_length(blocks).fill_null(0)).astype(np.int64)
    entry, first = np.asarray(blocks.flatten()).astype(np.int64), np.repeat(at[:-1], lengths)
    some = entry & flag > 0
    return first[some] + (entry[some] >> 32), (entry[some] & 0xFFFFFFFF) >> 2


def windows_to_compare(blocks: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of each window of a slice that must be compared by itself."""
    first, size = _entries(blocks, at, 1)
    start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    return start, np.searchsorted(at, start, side="right") - 1


def with_marks(docs: DataFrame, blocks: DataFrame, windows: DataFrame) -> DataFrame:
    """All texts with their repeated blocks and, as ``marks``, their other repeated windows."""
    marks = windows.groupBy("id", "row_hash").agg(F.collect_list("pos").alias("marks"))
    found = docs.join(blocks, same_row(docs, blocks), "left").join(marks, same_row(docs, marks), "left")
    return found.select(*(docs[c] for c in docs.columns), "blocks", "marks")


def covered(part: pa.RecordBatch, at: np.ndarray, window: int) -> np.ndarray:
    """For every position of a slice, whether a repeated window covers it."""
    first, size = _entries(part["blocks"], at, 2)
    lengths = np.asarray(pc.list_value_length(part["marks"]).fill_null(0)).astype(np.int64)
    single = np.repeat(at[:-1], lengths) + np.asarray(part["marks"].flatten()).astype(np.int64)
    edge = np.zeros(at[-1] + 1, np.int32)
    np.add.at(edge, np.r_[first, single], 1)
    np.add.at(edge, np.r_[first + size - 1, single] + window, -1)
    return np.cumsum(edge[:-1]) > 0


def per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many positions of each row are set."""
    return np.diff(np.r_[0, np.cumsum(flags)][at])
