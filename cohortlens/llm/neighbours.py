"""Approximate nearest neighbours by inner product: NN-descent and graph search.

Every vector keeps a list of near ones. A round joins, at each node, the nodes on
its list and those that list it: neighbours of a neighbour are likely near each
other. Better pairs go into both lists until few change. A query then walks the
graph greedily, from the nearest nodes it knows to their neighbours.

Vectors of different length would draw all lists to the longest ones. Each gets
one more component that evens the lengths out, which leaves the order of the
inner products with a query unchanged. Next to a far longer vector the rest
would look all the same, so vectors are linked within bands of similar length.
A query joins every band as a guest, which has a list but is on none, and
searches each band from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import text as T
from cohortlens.llm.frames import stored

LINKS = 40  # length of a node's list
SAMPLE = 20  # listed nodes, and as many that list it, which a node joins in a round
FIRST = 256  # nodes compared with each other to begin with
ENOUGH = 0.02  # share of changed entries at which the rounds end
PATHS = 40  # nodes that a query goes on from, in each band
BAND = 3  # vectors of a band differ in length by a factor of 2**BAND at most

GRAPH = "node long, links array<long>, scores array<float>, fresh array<boolean>"
POINTS = "node long, band int, query long, guest boolean, point binary"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, copies: int) -> DataFrame:
    """One ``node`` per distinct vector: its smallest id, the vector and up to ``copies`` smallest ids.

    Leaves out vectors that are NULL, empty or zero or that hold a NULL or
    non-finite component, and rows without an id.
    """
    vector = F.transform(F.col(f"`{vector_column}`"), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & sound)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))).dropDuplicates(["id", "vector"])
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= copies)
    return first.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float32) for v in column.to_pylist()])


def _best(node, other, score, fresh, keep: int):
    """Rows of the ``keep`` best distinct partners of each node; an old entry wins over an equal new one."""
    by = np.lexsort((fresh, other, node))
    node, other, score, fresh = (x[by] for x in (node, other, score, fresh))
    new = np.r_[True, (node[1:] != node[:-1]) | (other[1:] != other[:-1])]
    node, other, score, fresh = (x[new] for x in (node, other, score, fresh))
    by = np.lexsort((-score, node))
    node, other, score, fresh = (x[by] for x in (node, other, score, fresh))
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    size = np.diff(np.r_[first, len(node)])
    top = np.arange(len(node)) - np.repeat(first, size) < keep
    return node[top], other[top], score[top], fresh[top]


def _lists(node, other, score, fresh) -> pa.Table:
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.empty(0, np.int64)
    at = pa.array(np.r_[first, len(node)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (other, score.astype(np.float32), fresh.astype(bool))]
    return pa.Table.from_arrays([pa.array(node[first]), *lists], names=["node", "links", "scores", "fresh"])


def first_lists(points: DataFrame, groups: int) -> DataFrame:
    """Lists from comparing nodes within random groups of a band, dealt out twice so that groups are linked."""

    def compare(table: pa.Table) -> pa.Table:
        ids, x = np.asarray(table["node"]), _matrix(table["point"])
        score = x @ x.T
        np.fill_diagonal(score, -np.inf)
        score[:, np.asarray(table["guest"])] = -np.inf
        keep = min(LINKS // 2, len(ids) - 1)
        top = np.argpartition(-score, max(0, keep - 1), axis=1)[:, :keep]
        pairs = np.repeat(ids, keep), ids[top].ravel(), np.take_along_axis(score, top, 1).ravel()
        real = pairs[2] > -np.inf
        return pa.table({"node": pairs[0][real], "other": pairs[1][real], "score": pairs[2][real]})

    sizes = points.groupBy("band").agg(F.floor(F.count("*") / FIRST + 1).alias("places"))
    dealt = points.join(F.broadcast(sizes), "band").select("node", "band", "guest", "point", "places", F.explode(F.array(F.lit(1), F.lit(2))).alias("deal"))
    dealt = dealt.withColumn("place", F.pmod(F.xxhash64("node", "deal"), "places")).drop("places")
    return merged(None, dealt.groupBy("deal", "band", "place").applyInArrow(compare, "node long, other long, score float"), groups)


def merged(graph: DataFrame | None, found: DataFrame, groups: int) -> DataFrame:
    """The lists of ``graph`` with better partners from ``found``."""

    def merge(table: pa.Table) -> pa.Table:
        columns = [np.asarray(table[c]) for c in ("node", "other", "score", "fresh")]
        return _lists(*_best(*columns, LINKS))

    rows = found.select("node", "other", "score", F.lit(True).alias("fresh"))
    if graph is not None:
        old = graph.select("node", F.explode(F.arrays_zip("links", "scores", "fresh")).alias("e"))
        rows = rows.union(old.select("node", "e.links", "e.scores", "e.fresh"))
    return rows.groupBy(F.pmod(F.xxhash64("node"), F.lit(groups // 8 + 1)).alias("part")).applyInArrow(merge, GRAPH)


def joined_neighbours(graph: DataFrame, points: DataFrame, groups: int, turn: int) -> DataFrame:
    """Pairs of nodes that meet at a common neighbour and are nearer than the worst on a list."""

    def meet(table: pa.Table) -> pa.Table:
        at, ids, worst, fresh = (np.asarray(table[c]) for c in ("at", "node", "worst", "fresh"))
        x, listed = _matrix(table["point"]), ~np.asarray(table["guest"])
        by = np.lexsort((ids, at))
        first = np.flatnonzero(np.r_[True, at[by][1:] != at[by][:-1]])
        out = []
        for rows in np.split(by, first[1:]):
            score = x[rows] @ x[rows].T
            a, b = np.nonzero((score > worst[rows][:, None]) & (fresh[rows][:, None] | fresh[rows][None, :]) & (ids[rows][:, None] != ids[rows][None, :]) & listed[rows][None, :])
            out.append((ids[rows][a], ids[rows][b], score[a, b]))
        node, other, score = (np.concatenate(c) for c in zip(*out))
        node, other, score, _ = _best(node, other, score, np.ones(len(node), bool), LINKS) if len(node) else (node, other, score, None)
        return pa.table({"node": node, "other": other, "score": score.astype(np.float32)})

    links = graph.select("node", F.explode(F.arrays_zip("links", "fresh")).alias("e")).select("node", F.col("e.links").alias("other"), F.col("e.fresh").alias("fresh"))
    chance = F.xxhash64("node", "other", F.lit(turn))
    both = links.select(F.col("node").alias("at"), F.col("other").alias("node"), "fresh", chance.alias("chance"), F.lit(0).alias("way"))
    both = both.union(links.select("other", "node", "fresh", chance, F.lit(1)))
    order = Window.partitionBy("at", "way").orderBy(F.desc("fresh"), "chance")
    some = both.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE).groupBy("at", "node").agg(F.max("fresh").alias("fresh"))
    worst = graph.select("node", F.when(F.size("scores") < LINKS, F.lit(float("-inf"))).otherwise(F.array_min("scores")).cast("float").alias("worst"))
    known = some.join(points.select("node", "guest", "point").join(worst, "node"), "node")
    return known.groupBy(F.pmod(F.xxhash64("at"), F.lit(groups)).alias("part")).applyInArrow(meet, "node long, other long, score float")


def neighbour_graph(points: DataFrame) -> DataFrame:
    """``node`` and ``links``, nearest first, by rounds of joins until the lists settle."""
    count = points.count()
    groups, turn = count // FIRST + 1, 0
    graph = stored(first_lists(points, groups), "neighbour-lists")
    while True:
        turn += 1
        found = joined_neighbours(graph, points, groups, turn)
        seen = graph.withColumn("fresh", F.transform("fresh", lambda f, i: f & (F.pmod(F.xxhash64("node", i, F.lit(turn)), F.lit(2)) == 0)))
        graph = stored(merged(seen, found, groups), "neighbour-lists")
        fresh, total = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("links"))).first()
        if not total or fresh <= ENOUGH * total or turn >= 30:
            return graph.select("node", "links", "scores")


def as_points(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``point``: the vector scaled by its band's longest, with the component that evens the lengths out.

    The nodes in ``queries`` name themselves as ``query`` and get a guest in each
    other band, as long as its longest vector.
    """
    top = vectors.withColumn("top", F.array_max(F.transform("vector", F.abs)))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + (x / F.col("top")) * (x / F.col("top")))
    sized = top.select("node", "vector", (F.log2("top") + F.log2(squares) / 2).alias("length"))
    longest = sized.agg(F.max("length")).first()[0] or 0.0
    sized = sized.withColumn("band", F.floor((F.lit(longest) - F.col("length")) / BAND).cast("int"))
    bands = dict(sized.groupBy("band").agg(F.max("length")).collect())

    def scale(batches):
        for batch in batches:
            node, band, length = (np.asarray(batch[c]) for c in ("node", "band", "length"))
            asked = np.asarray(batch["asked"].is_valid())
            x = np.array(batch["vector"].to_pylist()).reshape(len(node), -1)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            for b, most in bands.items():
                own = band == b
                for guest, rows in ((False, own), (True, asked & ~own)):
                    y = x[rows] * (1.0 if guest else np.exp2(length[rows] - most)[:, None])
                    y = np.c_[y, np.sqrt(np.maximum(0, 1 - (y * y).sum(axis=1)))].astype(np.float32)
                    key = T.mix(node[rows].astype(np.uint64) + T.mix(np.array([b + 1], np.uint64))).view(np.int64) if guest else node[rows]
                    n = len(key)
                    columns = [key, np.full(n, b, np.int32), pa.array(node[rows], mask=~asked[rows]), np.full(n, guest), pa.array([v.tobytes() for v in y], pa.binary())]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["node", "band", "query", "guest", "point"])

    asked = queries.select("node", F.lit(True).alias("asked"))
    return sized.join(asked, "node", "left").mapInArrow(scale, POINTS)


def walk(graph: DataFrame, points: DataFrame, entries: list[int], keep: int, groups: int) -> DataFrame:
    """``query``, ``found``: the nodes of each band nearest to each query node that a greedy search of the graph meets.

    A search starts from the query's own lists and from ``entries``. It goes on from the nearest ``PATHS`` nodes of each query and band that haven't
    been left yet, until there are none.
    """

    def measure(table: pa.Table) -> pa.Table:
        query, found = np.asarray(table["query"]), np.asarray(table["found"])
        x = _matrix(table["point"])[:, :-1]
        by = np.lexsort((found != query, query))
        first = np.flatnonzero(np.r_[True, query[by][1:] != query[by][:-1]])
        score = np.einsum("ij,ij->i", x[by], x[by[first]][np.cumsum(np.r_[True, query[by][1:] != query[by][:-1]]) - 1])
        return pa.table({"query": query[by], "found": found[by], "band": table["band"].take(pa.array(by)), "score": score.astype(np.float32)})

    near = Window.partitionBy("query", "band").orderBy(F.desc("score"), "found")
    known = None
    steps = points.where("query is not null").select("node", "query").join(graph, "node").select("query", F.explode(F.concat("links", F.array(*map(F.lit, entries)))).alias("found"))
    while True:
        own = steps.select("query").distinct().select("query", F.col("query").alias("found"))
        rows = steps.union(own).distinct().join(points.select(F.col("node").alias("found"), "band", "point"), "found")
        scored = rows.groupBy(F.pmod(F.xxhash64("query"), F.lit(groups // 8 + 1)).alias("part")).applyInArrow(measure, "query long, found long, band int, score float")
        scored = scored.withColumn("left", F.lit(False))
        if known is not None:
            scored = scored.unionByName(known).groupBy("query", "found", "band").agg(F.max("score").alias("score"), F.max("left").alias("left"))
        ranked = scored.withColumn("n", F.row_number().over(near)).where(F.col("n") <= keep + PATHS)
        known = stored(ranked.withColumn("now", ~F.col("left") & (F.col("n") <= PATHS)), "walk")
        if known.where("now").isEmpty():
            return known.where(F.col("n") <= keep).select("query", "found")
        steps = known.where("now").join(graph.withColumnRenamed("node", "found"), "found").select("query", F.explode("links").alias("found"))
        known = known.select("query", "found", "band", "score", (F.col("left") | F.col("now")).alias("left"))


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For rows where ``is_query`` holds, the ``k`` other rows with the largest inner product that the search finds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double
    precision, from the vectors as given); ties go to the smaller id. Vectors that
    are NULL, zero or not finite, and rows without an id, neither ask nor answer.
    Vectors must have one length. Rows with equal vectors share one node, so any
    number of copies is found. Repeated rows count once; an empty table gives no
    rows.
    """
    vectors = stored(usable_vectors(table, id_column, vector_column, k + 1), "vectors")
    asked = table.where(is_query).select(F.col(f"`{id_column}`").cast("long").alias("query_id"), F.transform(F.col(f"`{vector_column}`"), lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    asked = stored(asked.distinct().join(vectors, "vector").select("query_id", "node"), "queries")
    points = stored(as_points(vectors, asked.select("node").distinct()), "points")
    graph = neighbour_graph(points)
    # The longest vectors have large products with many queries, so every search tries a fixed number of each band's.
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = Window.partitionBy("band").orderBy(F.desc(length), "node")
    members = vectors.join(points.where("not guest").select("node", "band"), "node")
    entries = [r[0] for r in members.withColumn("n", F.row_number().over(longest)).where(F.col("n") <= 2 * PATHS).select("node").collect()]
    found = walk(graph, points, entries, k + 10, points.count() // FIRST + 1)
    pairs = found.join(vectors.select(F.col("node").alias("query"), F.col("vector").alias("q")), "query").join(vectors.select(F.col("node").alias("found"), "vector", "ids"), "found")
    scored = pairs.select("query", "ids", F.aggregate(F.zip_with("q", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x).alias("score"))
    near = scored.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
    answers = asked.join(near.where(F.col("n") <= k + 1), asked["node"] == near["query"]).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
