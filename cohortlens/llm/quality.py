"""A document quality score learnt from preferences between documents.

Labelled documents are paired, one good with one poor, and a Bradley-Terry model
(logistic loss on the difference of their features, no intercept) gives each
feature a weight. The weighted sum ranks documents. The point between good and
poor is a quantile of all labelled documents' ranks, the share of poor ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as S

from cohortlens.llm import text as T
from cohortlens.llm.frames import packed, stored, unpacked
from cohortlens.operators.ranks import exact_quantiles

BUCKETS = 256
# Parts in which labelled documents are numbered.
PARTS = 4096


def features(texts: pa.Array) -> np.ndarray:
    """Per text: sizes, shares of kinds of characters and words, and hashed pairs of characters."""
    data, bounds = T.text_bytes(texts)
    word, start, end, at = T.words(data, bounds, lower=True)
    n = np.diff(bounds)
    size = end - start
    total = lambda values: np.diff(np.r_[0, np.cumsum(values)][bounds])
    of_words = lambda values: np.diff(np.r_[0, np.cumsum(values)][at])
    words = np.maximum(np.diff(at), 1)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, other = (data >= 48) & (data <= 57), data >= 128
    mark = ~(upper | lower | digit | other) & (data > 32)
    row = np.repeat(np.arange(len(n)), np.diff(at))
    _, first = np.unique(T.mix(word + T.mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)  # one of each word in a text
    distinct = np.bincount(row[first], minlength=len(n))
    chars = np.maximum(n, 1)
    plain = [
        np.log1p(n), np.log1p(np.diff(at)), of_words(size) / words, np.sqrt(of_words(size.astype(float) ** 2) / words),
        total(upper) / chars, total(digit) / chars, total(mark) / chars, total(other) / chars, total(data == 10) / chars,
        of_words(mark[end - 1]) / words if len(word) else np.zeros(len(n)), of_words(upper[end - 1]) / words if len(word) else np.zeros(len(n)),
        distinct / words,
    ]
    code = np.where(lower | upper, 1, np.where(other, 2, data)).astype(np.uint32)  # letters count by kind only
    pair = (code[:-1] * np.uint32(2654435761) + code[1:] * np.uint32(40503)) >> np.uint32(24) if len(code) > 1 else np.empty(0, np.uint32)
    out = np.zeros((len(n), len(plain) + BUCKETS), np.float32)
    out[:, : len(plain)] = np.array(plain).T
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a > 1:
            out[i, len(plain) :] = np.sqrt(np.bincount(pair[a : b - 1], minlength=BUCKETS) / (b - a - 1))
    return out


def preference_model(docs: DataFrame, labels: DataFrame, max_labels: int | None = None, rivals: int = 4) -> tuple[np.ndarray, float, float] | None:
    """Weights, the rank that parts good from poor, and the ranks' spread.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``good``. All
    labelled documents are learnt from: each one of the more frequent kind meets
    at least ``rivals`` of the other (all, if there are fewer), and each of those
    is met. ``max_labels`` is for quick trials: it pairs at most so many of each
    kind, while the point between good and poor still comes from all of them.
    Without both kinds there is no model.
    """
    # Stored, so that Spark knows how small they are and sends them to the texts instead of shuffling these.
    given = stored(labels.where("id is not null and good is not null").groupBy("id").agg(F.max("good").alias("good")), "labels")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["id"], part["good"], pa.array(list(features(part["text"])))], names=["id", "good", "features"])

    # Each kind is numbered in parts, so no task has to order all of it.
    in_part = Window.partitionBy("good", "part").orderBy(F.xxhash64("id"), "id")
    known = docs.join(given, "id").select("id", "good", "text").mapInArrow(measure, "id long, good boolean, features array<float>")
    known = known.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    known = stored(known.withColumn("place", F.row_number().over(in_part) - 1), "labelled-features")
    sizes = known.groupBy("good", "part").count()
    count = {r.good: r.n for r in sizes.groupBy("good").agg(F.sum("count").alias("n")).collect()}
    if len(count) < 2:
        return None
    share = count[False] / (count[False] + count[True])
    earlier = Window.partitionBy("good").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("good", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    numbered = known.join(F.broadcast(starts), ["good", "part"]).select("id", "good", "features", (F.col("start") + F.col("place")).alias("at"))
    if max_labels is not None:
        numbered = numbered.where(F.col("at") < max_labels)
        count = {kind: min(n, max_labels) for kind, n in count.items()}

    # The rarer kind is dealt to groups of a few, and each document of the other kind meets one group.
    rare = count[True] < count[False]
    dealt = numbered.withColumn("group", F.col("at") % max(1, count[rare] // rivals))
    groups = dealt.where(F.col("good") == rare).groupBy("group").agg(F.collect_list("features").alias("rivals"))
    pairs = dealt.where(F.col("good") != rare).join(groups, "group").select("id", "features", F.posexplode("rivals").alias("rival", "other"))
    # Half of the pairs are turned round, so that both outcomes occur.
    label = F.pmod(F.xxhash64("id", "rival"), F.lit(2)).cast("double")
    gap = F.when(label == float(rare), F.zip_with("other", "features", lambda a, b: a - b)).otherwise(F.zip_with("features", "other", lambda a, b: a - b))
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=60).fit(pairs.select(label.alias("label"), array_to_vector(gap).alias("features")))
    weights = model.coefficients.toArray()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["features"].flatten()).reshape(-1, len(weights))
            yield pa.RecordBatch.from_arrays([pa.array(["all"] * len(values)), pa.array(values @ weights)], names=["every", "rank"])

    ranks = known.select("features").mapInArrow(rank, "every string, rank double")
    near = {"below": max(0.0, share - 0.002), "above": min(1.0, share + 0.002), "low": 0.1, "high": 0.9}
    at = exact_quantiles(ranks, ["every"], "rank", near).first()
    return weights, (at.below + at.above) / 2, max((at.high - at.low) / 8, 1e-9)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_labels: int | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``good`` (score of at least 0.5) to every row.

    ``labels`` has ``id`` and ``good``; rows with a NULL in either are ignored, an
    id with both labels counts as good. Only the text decides the score; NULL
    and empty texts have one too. Where the labels don't name both good and poor
    documents nothing can be learnt: every document scores 0.5 and is good. An
    empty table gives no rows. Columns of ``docs`` with the added names are
    replaced.
    """
    frame = packed(docs, id_column, text_column)
    model = preference_model(frame.select("id", "text"), labels, max_labels)
    if model is None:
        return unpacked(frame.withColumns({"score": F.lit(0.5), "good": F.lit(True)}), docs, text_column, ["score", "good"])
    weights, middle, spread = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, "text"):
                x = np.clip((features(part["text"]) @ weights - middle) / spread, -30, 30)
                s = 1 / (1 + np.exp(-x))
                yield pa.RecordBatch.from_arrays([part["text"], part["rest"], pa.array(s), pa.array(s >= 0.5)], names=["text", "rest", "score", "good"])

    schema = S.StructType([frame.schema["text"], frame.schema["rest"], S.StructField("score", S.DoubleType()), S.StructField("good", S.BooleanType())])
    return unpacked(frame.select("text", "rest").mapInArrow(score, schema), docs, text_column, ["score", "good"])
