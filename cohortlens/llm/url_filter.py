"""Allow and block rules for URLs, applied by one sorted sweep.

A rule names a host and a path prefix and covers all subdomains. A URL looks for
rules at each of its parent hosts. The paths below a rule form an interval of
sorted paths, and intervals of one host nest or lie apart. Paths and interval
ends are sorted together; the sweep keeps, for each nesting level, the rule that
is open there, and the deepest one applies. Of several hosts' rules the longest
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPEN, URL, CLOSE = 0, 1, 2
AFTER_ALL = "\U0010ffff"
LEAST_SHARES, URLS_PER_SHARE = 64, 1 << 20  # the sweeps that the URLs of one host are dealt to grow with the table


def shares_of(n_urls: int) -> int:
    """How many sweeps share the URLs of one host."""
    return max(LEAST_SHARES, -(-n_urls // URLS_PER_SHARE))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (without query and fragment); else empty."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``. A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's. Of several the longest decides, counted in characters of host and
    path; where ``rules`` repeats one with both verdicts it blocks. An empty host
    fits every URL. Without a rule ``rule`` is NULL and ``default`` holds. A NULL
    URL, or one without ``://``, has an empty host and path. Columns of ``pages``
    with the added names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url_column}`"))
    pages = pages.withColumns({"host": host, "path": path})
    urls = pages.select("host", "path").distinct()

    clean = lambda c: F.coalesce(F.col(c), F.lit(""))
    rules = rules.groupBy(F.translate(clean("host"), UPPER, LOWER).alias("at"), clean("path").alias("prefix")).agg(F.max("verdict").alias("verdict"))
    bounds = rules.select("at", "prefix", "verdict", F.explode(F.array(F.lit(OPEN), F.lit(CLOSE))).alias("kind"))
    bounds = bounds.withColumn("key", F.when(F.col("kind") == OPEN, F.col("prefix")).otherwise(F.concat("prefix", F.lit(AFTER_ALL))))
    # Of intervals that end together the inner one, with the longer prefix, ends first.
    nested = Window.partitionBy("at").orderBy("key", "kind", F.when(F.col("kind") == OPEN, F.length("prefix")).otherwise(-F.length("prefix")))
    opened = F.sum(F.when(F.col("kind") == OPEN, 1).otherwise(-1)).over(nested.rowsBetween(Window.unboundedPreceding, 0))
    bounds = bounds.withColumn("level", opened - (F.col("kind") == OPEN).cast("int"))
    levels = (bounds.agg(F.max("level")).first()[0] or 0) + 1

    shares = shares_of(pages.count())
    reversed_host = F.reverse(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(0), F.size(reversed_host)), lambda n: F.array_join(F.reverse(F.slice(reversed_host, F.lit(1), n)), "."))
    looks = urls.select("host", "path", F.explode(F.array_distinct(parents)).alias("at")).join(rules.select("at").distinct(), "at", "left_semi")
    looks = looks.select("at", F.col("path").alias("key"), F.lit(URL).alias("kind"), F.pmod(F.xxhash64("host", "path"), F.lit(shares)).alias("share"), "host", "path")
    ends = bounds.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    sweep = Window.partitionBy("at", "share").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    rule = F.struct((F.col("kind") == OPEN).alias("open"), F.concat("at", "prefix").alias("rule"), "verdict")
    stack = [F.last(F.when(F.col("level") == n, rule), ignorenulls=True).over(sweep) for n in range(levels)]
    swept = looks.unionByName(ends, allowMissingColumns=True).select("host", "path", "kind", *[s.alias(f"level{n}") for n, s in enumerate(stack)])
    deepest = F.coalesce(*[F.when(F.col(f"level{n}.open"), F.col(f"level{n}")) for n in reversed(range(levels))])
    found = swept.where(F.col("kind") == URL).select("host", "path", deepest.alias("found")).where("found is not null")
    longest = found.groupBy("host", "path").agg(F.max_by("found", F.struct(F.length("found.rule"), "found.rule")).alias("found"))
    return pages.join(longest, ["host", "path"], "left").withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}).drop("found")
