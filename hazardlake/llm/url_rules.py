"""URL filtering by prefix rules as a sort-merge range join.

A host is written from its last label to its first, so that a rule's host and
path prefix becomes one interval of sorted keys. Intervals are nested or apart.
Rules and URLs are sorted together, and a sweep along the keys keeps the stack
of rules that are open: at each URL its top is the longest rule that fits.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.tables import keep

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *LETTERS)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def key(labels: Column, path: Column) -> Column:
    """Sortable bytes: labels from the last on, a zero byte, the path."""
    return F.concat(F.encode(F.array_join(labels, "."), "UTF-8"), F.lit(b"\x00"), F.encode(path, "UTF-8"))


def boundaries(rules: DataFrame) -> DataFrame:
    """(key, top): where a rule opens or closes, and the innermost rule open from there on."""
    labels = F.reverse(F.split("host", r"\."))
    # Of rules for the same place, block wins.
    single = rules.where("host <> '' and path is not null").groupBy("host", "path").agg(F.max("action").alias("action"))
    opened = keep(single.withColumn("key", key(labels, F.col("path"))), "url_rules")
    rule = F.struct("host", "path", "action")
    # The stack under a rule: the rules whose keys begin its own.
    begins = opened.select(F.col("key").alias("own"), F.explode(F.expr("transform(sequence(1, length(key) - 1), n -> substring(key, 1, n))")).alias("key"))
    under = begins.join(opened.select("key", rule.alias("below")), "key").groupBy("own").agg(F.max_by("below", F.length("key")).alias("below"))
    closes = opened.join(under, opened["key"] == under["own"], "left").select(F.concat("key", F.lit(b"\xff")).alias("key"), F.col("below").alias("top"))
    return opened.select("key", rule.alias("top")).union(closes)


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow", ranges: int | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages``.

    ``rules`` has host, path and action (allow or block). A rule fits its host
    and all subdomains where the URL's path starts with the rule's; the longest
    wins, the longer host among equals, and ``default`` holds without one. URLs
    that are null or have no ``://`` have an empty host, which no rule fits.
    Repeated rows are judged each; other columns are not read.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    numbered = parts.withColumn("row_no", F.monotonically_increasing_id()).withColumn("labels", F.reverse(F.split("host", r"\.")))
    # A URL is looked up under each of its parent hosts that a rule could name.
    depth = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("labels"), F.lit(deepest)))))
    points = numbered.withColumn("depth", depth).select(
        key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key"), F.lit(1).alias("kind"), "row_no", "page_id", "host", "path")
    edges = boundaries(rules).select("key", F.lit(0).alias("kind"), F.col("top"))
    both = points.unionByName(edges, allowMissingColumns=True)
    # The row number splits a URL that a large part of the rows share.
    ordered = both.repartitionByRange(ranges, "key", "kind", "row_no").withColumn("part", F.spark_partition_id())
    swept = keep(ordered, "url_sweep")

    # What is open where each range of keys begins, from the ranges before it.
    last = swept.where("kind = 0").groupBy("part").agg(F.max_by(F.struct("top"), "key").alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spark.range(ranges).select(F.col("id").cast("int").alias("part")).join(last, "part", "left")
               .select("part", F.last("last", ignorenulls=True).over(before).alias("carried")))
    along = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    edge = F.when(F.col("kind") == 0, F.struct("top"))
    found = (swept.withColumn("open", F.last(edge, ignorenulls=True).over(along)).where("kind = 1")
             .join(F.broadcast(carried), "part").withColumn("rule", F.coalesce("open", "carried")["top"]))
    length = F.struct(F.length("rule.host") + F.length("rule.path"), F.length("rule.host"))
    best = found.groupBy("row_no").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
                                       F.max_by("rule", F.when(F.col("rule").isNotNull(), length)).alias("best"))
    return best.select("page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
