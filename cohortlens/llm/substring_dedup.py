"""Removal of word sequences that an earlier document already has.

Suffixes (the words from some position on) are split by their prefixes into
groups of bounded size, and each group becomes one subtree. A prefix that too
many suffixes share is replaced by longer ones. Trees are cut off at the window
length: what matters of the deeper part is only that it hangs below a node at
that depth. Such a node with suffixes of two documents is a repeat, and all but
those of its smallest id are removed. Suffixes that can't reach a shared node
of that depth, and those in stretches that occur again as a whole, are settled
beforehand (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as S

from cohortlens.llm import text as T
from cohortlens.llm.frames import packed, stored, unpacked
from cohortlens.llm.repeats import LATER, covered, gathered, per_row, repeated_blocks, row_batch, windows_to_compare, with_blocks, with_marks

ADDED = ["n_words", "n_removed"]
SUFFIXES = "node long, prefix long, id long, row_hash long, pos int, later boolean"


def remove_repeated_words(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text", prefix: int = 4, suffixes_per_tree: int = 1 << 20,
    joined: bool = True,
) -> DataFrame:
    """Cut every word covered by ``window`` words in a row that also start in a document with a smaller id.

    Words are runs of characters other than ASCII white space. Windows stay
    within one text and are judged on the input, so the document with the
    smallest id keeps its passage. Returns the columns of ``docs`` with the kept
    words, joined by single spaces, as the text, and ``n_words`` and
    ``n_removed``. A NULL text counts as empty and gives an empty one; a NULL id
    is smaller than all others; rows that share an id don't remove each other's
    words; an empty table stays empty. ``prefix`` is the number of words that
    suffixes are first split by. Without ``joined`` only the stretches from the
    first to the last of the words cut in a row leave the text: all other white
    space stays, and so does a NULL.
    """
    gram = (window + 1) // 3 + 1
    frame = packed(docs, id_column, text_column)

    def units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, _, _, at = T.words(data, bounds)
        return T.prefix_sums(word), at

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                sums, at = units(*T.text_bytes(part["text"]))
                start, row = windows_to_compare(part["blocks"], at)
                node = T.fixed_length_fingerprints(sums, window)[start]
                _, state = gathered(node, np.asarray(part["id"])[row], node, np.asarray(part["row_hash"])[row])
                short = T.fixed_length_fingerprints(sums, min(prefix, window))[start]
                found = row_batch(part, row, node=node, prefix=short, pos=(start - at[row]).astype(np.int32), later=state == LATER)
                yield found.select(["node", "prefix", "id", "row_hash", "pos", "later"])

    def subtree(table: pa.Table) -> pa.Table:
        node, ids, least = (np.asarray(table[c]) for c in ("node", "id", "least"))
        by = np.lexsort((ids, node))
        node, ids = node[by], ids[by]
        new = np.r_[True, node[1:] != node[:-1]]
        smallest = np.minimum(ids[new][np.cumsum(new) - 1], least[by])
        return table.select(["id", "row_hash", "pos"]).take(pa.array(by[ids > smallest]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                data, bounds = T.text_bytes(part["text"])
                _, start, end, at = T.words(data, bounds)
                gone = covered(part, at, window)
                if joined:
                    text = _joined(data, start[~gone], end[~gone], np.r_[0, np.cumsum(~gone)][at])
                else:
                    text = pc.if_else(pc.is_valid(part["text"]), _without(data, bounds, start, end, at, gone), None)
                columns = [text, part["rest"], pa.array(np.diff(at)), pa.array(per_row(gone, at))]
                yield pa.RecordBatch.from_arrays(columns, names=["text", "rest", *ADDED])

    blocks = stored(repeated_blocks(frame, units, window, gram, keep_first=True), "repeated-grams")
    found = with_blocks(frame, blocks).mapInArrow(suffixes, SUFFIXES)
    open_suffixes = found.where(~F.col("later"))
    compared = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + F.when(b % 2 == 1, F.shiftright(b.bitwiseAND(0xFFFFFFFF), 2)).otherwise(0))
    trees = -(-(blocks.agg(F.sum(compared)).first()[0] or 0) // suffixes_per_tree) * 4
    # A passage that very many documents share has its smallest id counted beforehand, and its suffixes are dealt to all trees.
    most = suffixes_per_tree // 4
    nodes = open_suffixes.groupBy("prefix", "node").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    shared = F.map_from_entries(F.collect_list(F.when(F.col("n") > most, F.struct("node", "least"))))
    crowded = nodes.groupBy("prefix").agg(F.sum("n").alias("n"), shared.alias("shared")).where(F.col("n") > most).drop("n")
    own = F.when(F.col("least").isNotNull(), F.xxhash64("id", "row_hash", "pos")).when(F.col("shared").isNotNull(), F.xxhash64("node")).otherwise(F.xxhash64("prefix"))
    repeats = (
        open_suffixes.join(crowded, "prefix", "left").withColumn("least", F.try_element_at("shared", "node"))
        .select(F.pmod(own, F.lit(max(1, trees))).alias("tree"), "node", "id", "row_hash", "pos", F.coalesce("least", F.lit((1 << 63) - 1)).alias("least"))
        .groupBy("tree")
        .applyInArrow(subtree, "id long, row_hash long, pos int")
        .union(found.where("later").select("id", "row_hash", "pos"))
    )
    schema = S.StructType([S.StructField("text", S.StringType()), frame.schema["rest"], *(S.StructField(c, S.LongType()) for c in ADDED)])
    return unpacked(with_marks(frame, blocks, repeats).mapInArrow(cut, schema), docs, text_column, ADDED)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> pa.Array:
    """Texts of the words ``start`` to ``end``, each followed by a space but the last of a row."""
    size = end - start + 1
    to = np.r_[0, np.cumsum(size)]
    take = np.arange(to[-1]) - np.repeat(to[:-1], size) + np.repeat(start, size)
    spaced = data[np.minimum(take, len(data) - 1)] if len(take) else np.empty(0, np.uint8)
    spaced[to[1:] - 1] = 32
    last = to[at[1:]][np.diff(at) > 0] - 1
    out = np.delete(spaced, last)
    bounds = to[at] - np.r_[0, np.cumsum(np.diff(at) > 0)]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out.tobytes())).cast(pa.string())


def _without(data: np.ndarray, bounds: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts as they are but for the stretches of words that are ``gone``."""
    new = np.zeros(len(gone) + 1, bool)  # words that open a row
    new[at] = True
    opens = gone & (new[:-1] | ~np.r_[False, gone[:-1]])
    closes = gone & (new[1:] | ~np.r_[gone[1:], False])
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start[opens]] += 1
    edge[end[closes]] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
    to = np.r_[0, np.cumsum(kept)][bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(to), pa.py_buffer(data[kept].tobytes())).cast(pa.string())
