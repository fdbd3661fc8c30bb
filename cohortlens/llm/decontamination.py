"""Finding benchmark items inside documents, also slightly changed ones.

By the q-gram lemma, a text region within ``e`` edits of an item of length ``m``
shares at least ``m - q + 1 - e * q`` of the item's grams of ``q`` characters,
and it shares them on nearly the same diagonal (place in the document minus
place in the item). Shared grams are therefore counted in overlapping bands of
diagonals. Bands that reach the bound are kept and compared by an alignment that
stays within the band.

Short items have shorter grams. Those too short for any edit are looked up as a
whole, and only between word boundaries, as "ten" isn't meant by "often".
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.frames import NO_ID, packed, same_row, stored, unpacked

FILTER_BITS = 22
SHARED_GRAMS = 1 << 21  # about as many are held at a time; a row's stay together
MATCHES = "id long, row_hash long, item_id long, start long, length long, edits long"


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts (A-Z lower-cased, white space as one space), each row's first, and places in the original."""
    data, bounds = T.text_bytes(texts)
    code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    before = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    code[(code >= 65) & (code <= 90)] += 32
    blank = (code == 32) | ((code >= 9) & (code <= 13))
    code[blank] = 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    first = before[:-1][np.diff(before) > 0]
    keep[first] = True
    return code[keep], np.r_[0, np.cumsum(keep)][before], np.flatnonzero(keep)


def grams(code: np.ndarray, q: int) -> np.ndarray:
    return T.runs_of(code.astype(np.uint64), q)


def gram_length(size: int, q: int, edit_percent: int) -> tuple[int, bool]:
    """Length of the grams that find an item of ``size`` characters, and whether that is the whole item."""
    budget = size * edit_percent // 100
    if size >= 3 * q:
        return q, False
    return (max(1, size // (budget + 2)), False) if budget else (size, True)


@dataclass
class ItemIndex:
    """The grams of a block of items, sorted, with the places where each occurs."""

    ids: np.ndarray
    code: np.ndarray
    at: np.ndarray
    budget: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str], q: int, edit_percent: int) -> ItemIndex:
        code, at, _ = characters(pa.array(texts, pa.string()))
        size = np.diff(at)
        budget = size * edit_percent // 100
        gram = grams(code, q)
        item = np.repeat(np.arange(len(size)), size)[: len(gram)]
        place = np.arange(len(gram)) - at[item]
        inside = place <= size[item] - q  # no gram reaches into the next item
        by = np.argsort(gram[inside], kind="stable")
        keys = gram[inside][by]
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[keys >> np.uint64(64 - FILTER_BITS)] = True
        return cls(np.array(ids), code, at, budget, np.maximum(size - q + 1 - budget * q, 1), keys, item[inside][by], place[inside][by], seen)


def banded_edits(region: np.ndarray, item: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Least edits between ``item`` and a part of ``region``, with that part's start and end.

    The item starts ``2 * budget`` characters into the region, give or take as
    many, and cell ``j`` of row ``i`` stands for region character ``i + j``.
    """
    width = 4 * budget + 1
    far = len(item) + 1
    padded = np.full(len(item) + width, -1, np.int64)
    padded[: min(len(region), len(padded))] = region[: len(padded)]
    scale = 1 << 20  # a cell holds edits * scale + where its path starts, so that both are carried along
    offset = np.arange(width)
    cost = offset.astype(np.int64)
    for i, c in enumerate(item.astype(np.int64)):
        step = cost + scale * (padded[i : i + width] != c)
        step[:-1] = np.minimum(step[:-1], cost[1:] + scale)
        cost = np.minimum.accumulate(step - offset * scale) + offset * scale
        if cost.min() >= (budget + 1) * scale:
            return far, 0, 0
    j = int(cost.argmin())
    return int(cost[j] // scale), int(cost[j] % scale), len(item) + j


def matches(code: np.ndarray, at: np.ndarray, index: ItemIndex, q: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, first and end character and edits of every region within an item's budget."""
    gram = grams(code, q)
    if not len(gram) or not len(index.keys):
        return
    hit = np.flatnonzero(index.seen[gram >> np.uint64(64 - FILTER_BITS)])
    low, high = np.searchsorted(index.keys, gram[hit], "left"), np.searchsorted(index.keys, gram[hit], "right")
    hit, low, count = hit[high > low], low[high > low], (high - low)[high > low]
    row = np.searchsorted(at, hit, side="right") - 1
    turn = (np.cumsum(count) // SHARED_GRAMS)[np.searchsorted(row, row)]
    for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(turn)) + 1):
        yield from _aligned(code, at, index, _bands(at, index, hit[some], low[some], count[some], row[some]))


def _bands(at: np.ndarray, index: ItemIndex, hit: np.ndarray, low: np.ndarray, count: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Row, item and band of diagonals wherever enough grams are shared."""
    entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    place, row, item = np.repeat(hit, count), np.repeat(row, count), index.item[entry]
    # A row that shares too few grams with an item in all has no band with enough.
    _, pair, shared = np.unique(row * len(index.ids) + item, return_inverse=True, return_counts=True)
    enough = shared[pair] >= index.needed[item]
    entry, place, row, item = entry[enough], place[enough], row[enough], item[enough]
    diagonal = place - index.place[entry] - at[row] + len(index.code)
    width = index.budget[item] + 1
    found = []
    for shift in (0, 1):  # bands of two widths, each overlapping the next by one
        band = (diagonal // width + shift) // 2
        key = np.stack([row, item, band * 2 - shift], axis=1)
        key, shared = np.unique(key, axis=0, return_counts=True)
        found.append(key[shared >= index.needed[key[:, 1]]])
    return np.concatenate(found)


def _aligned(code: np.ndarray, at: np.ndarray, index: ItemIndex, bands: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """The matches that an alignment within each band confirms."""
    last: dict[tuple[int, int], int] = {}
    for r, i, band in sorted(bands.tolist()):
        budget, item_code = int(index.budget[i]), index.code[index.at[i] : index.at[i + 1]]
        start = band * (budget + 1) - len(index.code) - budget
        if start <= last.get((r, i), -len(index.code)):
            continue  # the match just found lies in this band as well
        first = max(0, start)
        region = code[at[r] + first : max(at[r] + first, min(at[r + 1], at[r] + start + len(item_code) + 4 * budget + 2))]
        edits, a, b = banded_edits(np.r_[np.full(first - start, -1, np.int64), region], item_code, budget)
        if edits <= budget:
            last[r, i] = start + a
            yield r, i, max(0, start + a), start + b, edits


def word_edges(code: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a word may start or end before each character, and after the last.

    Only digits and the letters of scripts that set words apart by spaces hold together.
    """
    ranges = ((48, 58), (97, 123), (0xC0, 0xE00), (0x1E00, 0x2000))
    letter = np.logical_or.reduce([(code >= a) & (code < b) for a, b in ranges])
    edge = np.ones(len(code) + 1, bool)
    edge[1:-1] = ~(letter[1:] & letter[:-1])
    edge[at] = True
    return edge


def whole_matches(code: np.ndarray, at: np.ndarray, index: ItemIndex, q: int) -> np.ndarray:
    """The same columns as ``matches`` for items of ``q`` characters that occur unchanged between word boundaries."""
    gram, edge = grams(code, q), word_edges(code, at)
    hit = np.flatnonzero(index.seen[gram >> np.uint64(64 - FILTER_BITS)] & edge[: len(gram)] & edge[q : q + len(gram)])
    row = np.searchsorted(at, hit, side="right") - 1
    hit, row = hit[hit + q <= at[row + 1]], row[hit + q <= at[row + 1]]
    low, high = np.searchsorted(index.keys, gram[hit], "left"), np.searchsorted(index.keys, gram[hit], "right")
    count = high - low
    entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    row, start = np.repeat(row, count), np.repeat(hit - at[row], count)
    return np.stack([row, index.item[entry], start, start + q, np.zeros(len(row), np.int64)], axis=1)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, q: int = 10, edit_percent: int = 6, id_column: str = "doc_id", text_column: str = "text", block_chars: int = 1 << 23
) -> DataFrame:
    """Where documents hold benchmark items, give or take ``edit_percent`` edits per 100 characters.

    ``items`` has ``item_id`` and ``text``. Letter case (A-Z) and the amount of
    white space don't count. Returns a row per match: the document's id,
    ``row_hash`` (tells rows apart that share an id), ``item_id``, ``start`` and
    ``length`` in characters of the document, and ``edits``. Items too short for
    an edit must stand between word boundaries. Items without text are left out,
    as are documents without text. Other columns are ignored. Items are sent to the
    documents in blocks of about ``block_chars`` characters, so that more items
    take more passes, not more memory.
    """
    frame = packed(docs, id_column, text_column).select("id", "row_hash", "text")
    usable = items.where(F.col("text").rlike(r"[^ \t-\r]")).select(F.coalesce("item_id", F.lit(NO_ID)).alias("item_id"), "text").distinct()
    blocks = (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for number in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        if rows:
            found = found.union(_scan(frame, _indexes(rows, q, edit_percent)))
    outer = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return found.select(outer("id").alias(id_column), "row_hash", outer("item_id"), "start", "length", "edits")


def _indexes(rows: list[tuple[int, str]], q: int, edit_percent: int) -> list[tuple[ItemIndex, int, bool]]:
    """An index for each length of grams, with that length and whether it is that of the whole items."""
    texts = [text.strip(" \t\n\v\f\r") for _, text in rows]
    size = np.diff(characters(pa.array(texts, pa.string()))[1]).tolist()
    by = defaultdict(dict)
    for (item, _), text, n in zip(rows, texts, size):
        by[gram_length(n, q, edit_percent)][item, text] = None
    return [(ItemIndex.of([i for i, _ in some], [t for _, t in some], length, edit_percent), length, whole) for (length, whole), some in by.items()]


def _scan(frame: DataFrame, indexes: list[tuple[ItemIndex, int, bool]]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                code, at, origin = characters(part["text"])
                found = []
                for index, q, whole in indexes:
                    some = whole_matches(code, at, index, q) if whole else np.array(list(matches(code, at, index, q)), np.int64).reshape(-1, 5)
                    found.append(np.c_[some, index.ids[some[:, 1]]])
                found = np.concatenate(found)
                row, start, end = found[:, 0], at[found[:, 0]] + found[:, 2], at[found[:, 0]] + found[:, 3]
                place = origin[start] - origin[at[row]] if len(row) else start
                length = origin[end - 1] + 1 - origin[start] if len(row) else start
                take = pa.array(row)
                columns = [part["id"].take(take), part["row_hash"].take(take), *map(pa.array, (found[:, 5], place, length, found[:, 4]))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "row_hash", "item_id", "start", "length", "edits"])

    return frame.mapInArrow(scan, MATCHES)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    hits = stored(find_benchmark_items(docs, items, id_column=id_column, text_column=text_column).select(F.coalesce(id_column, F.lit(NO_ID)).alias("id"), "row_hash").distinct(), "contaminated")
    frame = packed(docs, id_column, text_column)
    return unpacked(frame.join(hits, same_row(frame, hits), "left_anti"), docs, text_column, [])
