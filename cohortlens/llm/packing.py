"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt to shards, and on each shard several islands evolve packings with a
grouping genetic algorithm: a child takes over whole well-filled sequences of
one parent, then those of the other that don't repeat a piece, and the pieces
left over go where they fit best. Between epochs each island passes its best
packing on to the next. Sequences that stay poorly filled are emptied and their
pieces packed again together with those of other shards.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.frames import NO_ID, packed, stored

PIECES = "id long, row_hash long, piece int, start long, length long, ids_crc32 long"
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 4, 4
SHARD_PIECES = 4096
KNOWN_WORDS = 1 << 20
WORDS_AT_ONCE = 256
# An apostrophe may belong to the letters around it, as in "it's".
PUNCTUATION = string.punctuation.replace("'", "")
# Letters and digits up to U+00FF; in UTF-8 those beyond ASCII are 0xC3 and one more byte.
LETTERS = string.ascii_letters + string.digits + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
AFTER_LETTER = re.compile(rb"[%b](?:(?<=[A-Za-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))" % re.escape(PUNCTUATION).encode())


class WordTokens:
    """Token ids of texts by a tokenizer whose tokens never span ASCII white space.

    Such a tokenizer treats words one by one, so each is encoded once, many new
    ones in one call, and looked up from then on. If the tokenizer ignores case
    or parts punctuation from the letters before it, so does the lookup, which
    then has far fewer words to learn. Texts with special tokens in them are
    encoded whole.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer  # only the tasks that tokenise need it

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = all(ids(c) == ids(c.lower()) and ids(f"x{c}x") == ids(f"x{c.lower()}x") for c in string.ascii_uppercase)
        if self.ignores_case:
            self.special = [s.lower() for s in self.special]
        self.parts_punctuation = all(self._parts(c, p) for c in LETTERS for p in PUNCTUATION)
        self.known: dict[bytes, bytes] = {}

    def _parts(self, letter: str, mark: str) -> bool:
        """Whether a space between a letter and a punctuation mark after it makes no difference."""
        if not self.tokenizer.pre_tokenizer:
            return False
        cut = lambda text: [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return cut(letter + mark) == cut(f"{letter} {mark}") == [*cut(letter), *cut(mark)]

    def _words(self, text: bytes) -> list[bytes]:
        return (AFTER_LETTER.sub(rb" \g<0>", text) if self.parts_punctuation else text).split()

    def _learn(self, words: list[bytes]) -> None:
        """Encode words as one text and cut its ids where the words start."""
        words = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        token_at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        word_at = np.cumsum([0, *(len(w) + 1 for w in words)])
        cut = (4 * np.searchsorted(token_at, word_at)).tolist()
        self.known.update((w.encode(), ids[a:b]) for w, a, b in zip(words, cut, cut[1:]))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """For each text its ids as unsigned little-endian 32-bit numbers."""
        folded = [t.lower() for t in texts] if self.ignores_case else texts
        words = [self._words(f) for f in folded]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        special = [any(s in f for s in self.special) for f in folded]
        new = list({w for ws, s in zip(words, special) if not s for w in ws}.difference(self.known))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i : i + WORDS_AT_ONCE])
        for text, ws, whole in zip(texts, words, special):
            if whole:
                yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, ws))


@functools.cache
def word_tokens(file: str) -> WordTokens:
    """The tokenizer of this process, whose words stay known from task to task.

    Tasks must reach it through this function: what a task's own function refers
    to directly is copied for each task.
    """
    return WordTokens(file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut it into pieces of at most ``length`` ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in T.slices(batch, "text"):
                row, rest = [], []
                for i, ids in enumerate(tokens.encode([(t or "").encode() for t in part["text"].to_pylist()])):
                    ids = memoryview(ids + end)
                    for n, a in enumerate(range(0, len(ids), 4 * length)):
                        piece = ids[a : a + 4 * length]
                        row.append(i)
                        rest.append((n, a // 4, len(piece) // 4, zlib.crc32(piece)))
                take, rest = pa.array(row), np.array(rest, np.int64).reshape(-1, 4)
                columns = [part["id"].take(take), part["row_hash"].take(take), pa.array(rest[:, 0].astype(np.int32)), *(pa.array(rest[:, i].copy()) for i in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "row_hash", "piece", "start", "length", "ids_crc32"])

    return docs.select("id", "row_hash", "text").mapInArrow(pieces, PIECES)


def best_fit(bins: list[list[int]], free: list[int], items: list[int], size: list[int], capacity: int) -> None:
    """Put each item, largest first, into the fullest bin that has room, or a new one."""
    room = sorted((f, b) for b, f in enumerate(free) if f)
    for i in sorted(items, key=lambda i: -size[i]):
        at = bisect.bisect_left(room, (size[i], -1))
        if at < len(room):
            f, b = room.pop(at)
            bins[b].append(i)
        else:
            f, b = capacity, len(bins)
            bins.append([i])
            free.append(0)
        free[b] = f - size[i]
        if free[b]:
            bisect.insort(room, (free[b], b))


def crossover(a: list[list[int]], b: list[list[int]], size: list[int], capacity: int, random: np.random.Generator) -> list[list[int]]:
    """A child with well-filled bins of ``a`` and what fits of ``b``; displaced items go by best fit."""
    slack = lambda x: capacity - sum(size[i] for i in x)
    keep = [x for x in a if slack(x) <= capacity // 100 and random.random() < 0.7]
    taken = {i for x in keep for i in x}
    second = [x for x in b if slack(x) <= capacity // 100 and taken.isdisjoint(x)]
    child = [list(x) for x in keep + second]
    taken.update(i for x in second for i in x)
    best_fit(child, [slack(x) for x in child], [i for i in range(len(size)) if i not in taken], size, capacity)
    return child


def fitness(bins: list[list[int]], size: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then more uneven ones, which leave room where it's of use."""
    return -len(bins), sum((sum(size[i] for i in x) / capacity) ** 2 for x in bins)


def evolve(size: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing of one island after an epoch; ends early at the least possible number of bins."""
    random, least = np.random.default_rng(seed), -(-sum(size) // capacity)
    people = list(elites)
    while len(people) < POPULATION:
        order: list[list[int]] = []
        some = random.permutation(len(size))[: len(people) * len(size) // 8].tolist()
        best_fit(order, [], some, size, capacity)
        chosen = set(some)
        best_fit(order, [capacity - sum(size[i] for i in x) for x in order], [i for i in range(len(size)) if i not in chosen], size, capacity)
        people.append(order)
        if len(order) == least:
            return order
    rank = lambda x: fitness(x, size, capacity)
    for _ in range(GENERATIONS):
        people.sort(key=rank, reverse=True)
        if len(people[0]) == least:
            break
        a, b = people[0], people[1 + int(random.integers(len(people) - 1))]
        people[-2:] = [crossover(a, b, size, capacity, random), crossover(b, a, size, capacity, random)]
    return max(people, key=rank)


def pack_shards(pieces: DataFrame, capacity: int, shards: int, seed: int) -> DataFrame:
    """``bin`` (within ``shard``) for every piece, by islands that exchange their best packings."""
    keyed = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "row_hash", "piece", "copy", F.lit(seed)), F.lit(shards)))
    kept = ["id", "row_hash", "piece", "copy", "length", "shard"]
    now = keyed.select(*kept, F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array().cast("array<int>").alias("bins"))
    schema = "id long, row_hash long, piece int, copy int, length long, shard long, island int, bins array<int>"

    def epoch(number: int):
        def step(table: pa.Table) -> pa.Table:
            table = table.sort_by([(c, "ascending") for c in ("length", "id", "row_hash", "piece", "copy")])
            size, bins = table["length"].to_pylist(), table["bins"].to_pylist()
            elites = []
            for k in range(len(bins[0])):
                packing: dict[int, list[int]] = {}
                for i, b in enumerate(bins):
                    packing.setdefault(b[k], []).append(i)
                elites.append(list(packing.values()))
            best = evolve(size, elites, capacity, seed * 1009 + number * 101 + table["island"][0].as_py())
            at = np.empty(len(size), np.int32)
            for b, items in enumerate(best):
                at[items] = b
            return table.set_column(table.schema.get_field_index("bins"), "bins", pa.array(at[:, None].tolist(), pa.list_(pa.int32())))

        return step

    for number in range(EPOCHS):
        now = now.groupBy("shard", "island").applyInArrow(epoch(number), schema)
        if number + 1 < EPOCHS:  # each island keeps its best packing and gets its neighbour's
            moved = F.explode(F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("to")
            now = now.select(*kept, F.col("island").alias("from"), moved, "bins").groupBy(*kept, F.col("to").alias("island")).agg(F.array_sort(F.collect_list(F.struct(F.col("from"), "bins"))).alias("all"))
            now = now.select(*kept, "island", F.flatten(F.col("all.bins")).alias("bins"))
    now = stored(now.select(*kept, "island", F.col("bins")[0].alias("bin")), "packed-shards")
    best = now.groupBy("shard", "island").agg(F.max("bin").alias("bins")).groupBy("shard").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    return now.join(best, ["shard", "island"]).drop("island")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lay all documents out in sequences of at most ``capacity`` token ids.

    A document is its ids and ``end_id``; only longer ones than a sequence are
    cut. Returns per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as unsigned
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (place there,
    without gaps). A NULL or empty text is ``end_id`` alone; rows that repeat an
    id are packed each for itself; an empty table gives no rows. The tokenizer
    (a ``tokenizers`` file) must not make tokens across ASCII white space.
    """
    frame = packed(docs, id_column, text_column)
    pieces = stored(token_pieces(frame, tokenizer_file, end_id, capacity), "token-pieces")
    pieces = pieces.withColumn("copy", F.row_number().over(Window.partitionBy("id", "row_hash", "piece").orderBy("length")))
    full = F.col("length") == capacity
    key = ["id", "row_hash", "piece", "copy"]
    placed = pieces.where(full).select(*key, "length", F.lit(-1).alias("round"), F.xxhash64(*key).alias("shard"), F.lit(0).alias("bin"))
    rest, turn = pieces.where(~full).select(*key, "length"), 0
    count = rest.count()
    while count:
        shards = -(-count // SHARD_PIECES)
        now = pack_shards(rest, capacity, shards, turn)
        filled = now.groupBy("shard", "bin").agg(F.sum("length").alias("filled"))
        now = stored(now.join(filled, ["shard", "bin"]).withColumn("round", F.lit(turn)), "packed-round")
        again = now.where(F.col("filled") < capacity * 0.98)
        left = again.count() if shards > 1 else 0
        if 2 * left > count:  # the pieces don't combine any better
            left = 0
        placed = placed.unionByName((now.where(F.col("filled") >= capacity * 0.98) if left else now).drop("filled"))
        rest, count, turn = again.select(*key, "length"), left, turn + 1
    sequence = ["round", "shard", "bin"]
    before = Window.partitionBy(*sequence).orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("length")
    return pieces.join(laid, key).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "piece", "start", "length", "ids_crc32", F.xxhash64(*sequence).alias("sequence_id"), "offset"
    )
