"""Near-duplicate groups by MinHash, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and the minima of that set under
   many universal hash functions. Texts with equal sets form a class, and only
   classes go on.
2. Bands of minima put similar classes into equal buckets. Classes in different
   components of the buckets aren't similar enough (each similar pair is missed
   with a chance of 3e-8).
3. Within a component signatures, a byte of each minimum, are compared. Only
   links whose estimate may be high enough (six standard deviations are allowed)
   hold a candidate group together, so texts that share half of their shingles
   and a bucket by chance don't build up large ones.
4. Within a candidate group full sets are compared until every pair is either
   linked through others or known to be too different.
5. Connected components of the confirmed links are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import NO_ID, packed, same_row, stored, unpacked

BANDS, ROWS = 44, 7
_RANDOM = np.random.default_rng(7)
_FACTOR = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSET = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND = T.mix(np.arange(1, BANDS + 1, dtype=np.uint64))

SKETCH = "id long, row_hash long, n_shingles long, class long, bands array<long>, signature binary"
GROUP_SETS, GROUP_SIGNATURES = 4096, 16384  # classes compared in one place; larger groups are split
SMALL_SETS = 512  # classes of small groups that share a task
LEADERS = 64  # classes of a large group that all of its parts are compared with

# For the place of one class among those compared, the places of all similar ones.
Similar = Callable[[int], np.ndarray]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct fingerprints of its shingles, A-Z lower-cased."""
    word, _, _, at = T.words(*T.text_bytes(texts), lower=True)
    run = T.runs_of(word, words)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield np.unique(run[a : b - words + 1]) if b - a >= words else T.runs_of(word[a:b], b - a) + np.uint64(b - a) if b > a else run[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 4096):
        values = _FACTOR[:, None] * x[None, i : i + 4096]
        values += _OFFSET[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, class and band keys of each row; of equal classes in a slice only the first has keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                size, kind, bands, signatures, seen = [], [], [], [], set()
                for s in shingle_sets(part["text"], words):
                    size.append(len(s))
                    kind.append(int(T.mix(s.sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None)
                    new = len(s) and kind[-1] not in seen
                    seen.add(kind[-1])
                    least = minima(s) if new else None
                    bands.append((T.runs_of(least.astype(np.uint64), ROWS)[::ROWS] ^ _BAND).view(np.int64) if new else None)
                    signatures.append(least.astype(np.uint8).tobytes() if new else None)
                columns = [part["id"], part["row_hash"], pa.array(size, pa.int64()), pa.array(kind, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "row_hash", "n_shingles", "class", "bands", "signature"])

    return docs.select("id", "text", "row_hash").mapInArrow(sketch, SKETCH)


def bucket_groups(sketch: DataFrame) -> DataFrame:
    """``class`` and ``candidates`` for classes that share a bucket with another, directly or through others."""
    keys = sketch.where("bands is not null").select("class", F.explode("bands").alias("band"))
    least = keys.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("top")).where("b < top").select("band", "b")
    return as_groups(connected_components(keys.join(least, "band").select(F.col("class").alias("a"), "b")))


def as_groups(components: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("class"), F.col("component").alias("candidates"))


def spanning_links(n: int, similar: Similar) -> Iterator[tuple[int, int]]:
    """Links that join all of ``n`` classes which are similar, directly or through others.

    Takes one class after the other that lies outside the largest component so
    far, and compares it with all at once. Pairs that nothing links are thus
    compared in full, pairs inside a component needn't be.
    """
    component, members, done = np.arange(n), np.ones(n, np.int64), np.zeros(n, bool)
    while True:
        rest = np.flatnonzero(~done & (component != members.argmax()))
        if not len(rest):
            return
        p = int(rest[0])
        done[p] = True
        linked = similar(p)
        for c in np.unique(component[linked]):
            if c != component[p]:
                yield p, int(linked[component[linked] == c][0])
                members[component[p]] += members[c]
                members[c] = 0
                component[component == c] = component[p]


def sharing(sets: list[np.ndarray]) -> Similar:
    """For the place of one set, the places of all sets that hold one of its values, once per value."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    by = np.argsort(flat := np.concatenate(sets), kind="stable")
    values, first = np.unique(flat[by], return_index=True)
    first, owner = np.r_[first, len(flat)], owner[by]

    def found(p: int) -> np.ndarray:
        at = np.searchsorted(values, sets[p])
        return np.concatenate([owner[a:b] for a, b in zip(first[at], first[at + 1])])

    return found


def by_shingles(shingles: list[np.ndarray], percent: int) -> Similar:
    """Compares full shingle sets: counts what one set shares with all others at once."""
    size, shared_with = np.array([len(s) for s in shingles]), sharing(shingles)

    def similar(p: int) -> np.ndarray:
        shared = np.bincount(shared_with(p), minlength=len(size))
        return np.flatnonzero(100 * shared >= percent * (size + size[p] - shared))

    return similar


def by_signatures(signatures: list[np.ndarray], percent: int) -> Similar:
    """Compares signatures that agree in a whole band.

    Similar are those with as many equal bytes as sets of the wanted overlap
    have but for a chance of 1e-9.
    """
    rows, n = np.stack(signatures), BANDS * ROWS
    least = n * percent / 100 - 6 * (n * percent * (100 - percent)) ** 0.5 / 100
    bands = np.zeros((len(rows), BANDS, 8), np.uint8)
    bands[:, :, :ROWS] = rows.reshape(-1, BANDS, ROWS)
    bands[:, :, ROWS] = np.arange(BANDS)
    in_a_bucket = sharing(list(bands.view(np.uint64)[:, :, 0]))

    def similar(p: int) -> np.ndarray:
        near = np.unique(in_a_bucket(p))
        return near[(rows[near] == rows[p]).sum(axis=1) >= least]

    return similar


def links_within(groups: DataFrame, attach: Callable[[DataFrame], DataFrame], compare: Callable[[list[np.ndarray], int], Similar], percent: int, most: int) -> DataFrame:
    """Links ``a``-``b`` between similar classes, enough of them to span all that are similar within their group.

    ``attach`` adds what is compared, as ``data``, to a table of ``class`` and
    task. Groups of over ``most`` classes are split into parts, each compared
    within itself and with a few leaders of the group. Mostly that links the
    whole group; what still lies outside its largest component is then compared
    with all parts.
    """

    def link(table: pa.Table) -> pa.Table:
        found = []
        group, kind = np.asarray(table["candidates"]), np.asarray(table["class"])
        data = [np.frombuffer(d, np.uint8 if compare is by_signatures else np.uint64) for d in table["data"].to_pylist()]
        by = np.argsort(group, kind="stable")
        for rows in np.split(by, np.flatnonzero(np.diff(group[by])) + 1):
            similar = compare([data[r] for r in rows], percent)
            found += [(kind[rows[a]], kind[rows[b]]) for a, b in spanning_links(len(rows), similar)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    def linked(tasks: DataFrame) -> DataFrame:
        return attach(tasks.select(*keys)).select(*keys, "data").groupBy("task", "part", "other").applyInArrow(link, "a long, b long")

    keys = ["candidates", "class", "task", "part", "other"]
    size = groups.groupBy("candidates").agg(F.count("*").alias("n"))
    size = size.withColumn("parts", F.ceil(F.col("n") / most).cast("int"))
    placed = groups.join(size, "candidates").withColumn("own", F.pmod(F.xxhash64("class"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    leads = F.pmod(F.xxhash64("class", F.lit(1)), "n") < LEADERS
    bundles = groups.count() // SMALL_SETS + 1  # small groups share tasks
    first = placed.withColumns(
        {
            "task": F.when(F.col("parts") == 1, F.xxhash64("candidates") % bundles).otherwise(F.col("candidates")),
            "part": F.explode(F.when(leads, every).otherwise(F.array("own"))),
            "other": F.when(F.col("parts") == 1, -1).otherwise(-2),
        }
    )
    links = stored(linked(first), "links-within-parts")
    large = placed.where("parts > 1")
    if large.isEmpty():
        return links
    joined = connected_components(links)
    state = stored(large.join(joined, large["class"] == joined["node"], "left").select(large["*"], F.coalesce("component", "class").alias("joined")), "large-groups")
    main = state.groupBy("candidates", "joined").count().groupBy("candidates").agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
    outside = state.join(main, "candidates").where("joined <> main").drop("main")
    strays = outside.groupBy("candidates").agg(F.ceil(F.count("*") / most).cast("int").alias("stray_parts"))
    each = F.sequence(F.lit(0), F.col("stray_parts") - 1)
    whole = state.join(strays, "candidates").select("candidates", "class", F.col("own").alias("part"), F.explode(each).alias("other"))
    spread = outside.join(strays, "candidates").select("candidates", "class", F.explode(every).alias("part"), F.pmod(F.xxhash64("class", F.lit(2)), "stray_parts").cast("int").alias("other"))
    return links.union(linked(whole.union(spread).distinct().withColumn("task", F.col("candidates"))))


def candidate_groups(sketch: DataFrame, percent: int) -> DataFrame:
    """Groups of classes that hold together by the estimates of their signatures."""
    signatures = sketch.where("signature is not null").groupBy("class").agg(F.min("signature").alias("data"))
    buckets = stored(bucket_groups(sketch), "bucket-groups")
    return as_groups(connected_components(links_within(buckets, lambda tasks: tasks.join(signatures, "class"), by_signatures, percent, GROUP_SIGNATURES)))


def confirmed_links(docs: DataFrame, sketch: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes whose full sets are similar, enough to span every near-duplicate group."""
    one = sketch.groupBy("class").agg(F.min(F.struct("id", "row_hash")).alias("row"))

    def attach(tasks: DataFrame) -> DataFrame:
        keys = tasks.columns

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in T.slices(batch, "text"):
                    data = pa.array([s.tobytes() for s in shingle_sets(part["text"], words)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in keys), data], names=[*keys, "data"])

        rows = tasks.join(one, "class").select(*keys, "row.id", "row.row_hash")
        texts = docs.join(rows, same_row(docs, rows)).select(*keys, "text")
        return texts.mapInArrow(sets, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tasks.schema) + ", data binary")

    return links_within(groups, attach, by_shingles, percent, GROUP_SETS)


def grouped_rows(frame: DataFrame, words: int, percent: int) -> DataFrame:
    """Id, ``row_hash`` and ``n_shingles`` of each row, and as ``first`` the smallest id and hash of its group.

    Rows without words have no group and no ``first``.
    """
    sketch = stored(sketches(frame, words), "sketches")
    groups = stored(candidate_groups(sketch, percent), "candidate-groups")
    joined = connected_components(confirmed_links(frame, sketch, groups, words, percent))
    least = sketch.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "row_hash")).alias("least"))
    group = least.join(joined, least["class"] == joined["node"], "left").select("class", "least", F.coalesce("component", "class").alias("group"))
    smallest = group.groupBy("group").agg(F.min("least").alias("first"))
    named = group.join(smallest, "group").select("class", "first")
    return sketch.join(named, "class", "left").select("id", "row_hash", "n_shingles", "first")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union, also through others.

    Returns per row the id, ``row_hash`` (tells rows apart that share an id),
    ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``
    (whether that is the row's own). A text with fewer words than a shingle is one
    shingle; one without words, or NULL, stands alone. A NULL id counts as
    smaller than all others, and such a group's ``component_id`` is NULL. Rows
    that share an id are kept or not by their own groups. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = grouped_rows(packed(docs, id_column, text_column), words, percent)
    smallest = F.coalesce("first.id", "id")
    outer = lambda c: F.when(c != NO_ID, c)
    return rows.select(
        outer(F.col("id")).alias(id_column), "row_hash", "n_shingles", outer(smallest).alias("component_id"), (smallest == F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, and all rows without words.

    It is the one with the smallest id, and of rows that share that id, or have
    none, the one with the smallest ``row_hash``. Of rows equal in id and text any
    one stays.
    """
    frame = packed(docs, id_column, text_column)
    rows = grouped_rows(frame, words, percent).where("first is not null")
    own = (F.col("id") == F.col("first.id")) & (F.col("row_hash") == F.col("first.row_hash"))
    # Rows that go, and those that stay once although they occur more often.
    counted = rows.groupBy("id", "row_hash").agg(F.first(own).alias("own"), F.count("*").alias("n"))
    listed = stored(counted.where("not own or n > 1").select("id", "row_hash", "own"), "near-copies")
    kept = frame.join(listed, same_row(frame, listed), "left_anti")
    again = listed.where("own")
    if not again.isEmpty():
        kept = kept.union(frame.join(again, same_row(frame, again), "left_semi").dropDuplicates(["id", "row_hash"]))
    return unpacked(kept, docs, text_column, [])
