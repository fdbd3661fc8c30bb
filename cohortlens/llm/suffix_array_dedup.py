"""Exact removal of long byte strings that occur more than once.

Suffixes are ranked by prefix doubling. Ranks at half the threshold are taken
at a sample of positions that every long repeat must hit (see ``repeats``);
suffixes around a rank that is unique there drop out, and those in a stretch
that occurs again as a whole are settled together. For the others Spark sorts
pairs of ranks, that of the suffix and that of the suffix half a threshold
further on, which ranks them at the full threshold. Equal ranks there are
repeats of that length. Nothing needs a rank beyond it, so the doubling ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as S

from cohortlens.llm import text as T
from cohortlens.llm.frames import packed, stored, unpacked
from cohortlens.llm.repeats import AGAIN, WINDOWS, covered, gathered, per_row, repeated_blocks, row_batch, windows_to_compare, with_blocks, with_marks


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts somewhere else.

    Texts are UTF-8 bytes; matches stay within one text, may overlap and are
    judged on the input. All occurrences go, the first one too. Returns the
    columns of ``docs`` and ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, which may end inside a
    character). A NULL or empty text gives zeros and no bytes; rows with a NULL
    or repeated id are judged like any other; an empty table stays empty.
    """
    half = length // 2
    frame = packed(docs, id_column, text_column)

    def units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return T.byte_prefix_sums(data), bounds

    def rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                sums, at = units(*T.text_bytes(part["text"]))
                rank = T.fixed_length_fingerprints(sums, half)
                start, row = windows_to_compare(part["blocks"], at)
                pair = T.mix(rank[start] * np.uint64(3) + rank[start + length - half])
                key, state = gathered(pair, np.arange(len(pair)), pair, np.asarray(part["row_hash"])[row])
                found = row_batch(part, row, key=key, pos=(start - at[row]).astype(np.int32), state=state)
                yield found.select(["key", "id", "row_hash", "pos", "state"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                data, at = T.text_bytes(part["text"])
                gone = covered(part, at, length)
                first = gone & ~np.r_[False, gone[:-1]] if len(gone) else gone
                first[at[:-1][at[:-1] < len(gone)]] = gone[at[:-1][at[:-1] < len(gone)]]
                removed = per_row(gone, at)
                left = np.r_[0, np.cumsum(np.diff(at) - removed)]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left), pa.py_buffer(data[~gone].tobytes())])
                columns = [part["text"], part["rest"], np.diff(at), removed, per_row(first, at), kept.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["text", "rest", *ADDED])

    blocks = stored(repeated_blocks(frame, units, length, half, keep_first=False), "repeated-ranks")
    repeats = (
        with_blocks(frame, blocks)
        .mapInArrow(rank_pairs, WINDOWS)
        .withColumn("n", F.count("*").over(Window.partitionBy("key")))
        .where((F.col("state") >= AGAIN) | (F.col("n") > 1))
    )
    schema = S.StructType([frame.schema["text"], frame.schema["rest"], *(S.StructField(c, S.LongType()) for c in ADDED[:3]), S.StructField("kept", S.BinaryType())])
    return unpacked(with_marks(frame, blocks, repeats).mapInArrow(cut, schema), docs, text_column, ADDED)


ADDED = ["n_bytes", "n_removed", "n_spans", "kept"]
