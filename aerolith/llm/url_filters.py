"""Judge URLs by rules for hosts with their subdomains and for paths.

A URL is looked up once for each number of labels that rules have: as
``net/``, ``net.example/`` and so on, each followed by its path. In this order
of reversed host names a rule is a prefix, and so an interval of keys; two
intervals are nested or apart. All keys and the ends of all intervals are
sorted together over many tasks. Going through them keeps a stack of the open
rules: a rule lies on top from its start on, and its enclosing rule again from
its end on. The top of the stack at a URL's key is the longest rule there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import stored

# Sorts after every character that a URL can hold.
_LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, "\\."))


def _borders(rules: DataFrame) -> DataFrame:
    """(key, top): what lies on the stack's top from each start or end of an
    interval on.

    The depth of the stack is a running count of starts less ends. The rule at
    a given depth is the last one that was opened there, because intervals of
    one host are nested or apart.
    """
    own = F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("own")
    starts = rules.select("place", "key", F.lit(1).alias("step"), own)
    ends = rules.select("place", F.concat("key", F.lit(_LAST)).alias("key"), F.lit(-1).alias("step"), own)
    depth = F.sum("step").over(Window.partitionBy("place").orderBy("key"))
    opened = F.when(F.col("step") == 1, F.col("own"))
    at_depth = F.last(opened, ignorenulls=True).over(Window.partitionBy("place", "depth").orderBy("key"))
    return starts.unionByName(ends).withColumn("depth", depth).withColumn("rule", at_depth).select(
        "key", F.struct(F.when(F.col("depth") > 0, F.col("rule")).alias("rule")).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """host, path, rule and verdict for every row of ``pages``.

    ``pages`` needs page_id and url, ``rules`` needs host, path and verdict;
    other columns are ignored. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest fitting rule (host and path
    together) decides, of equally long ones the last in code point order.
    Without a fitting rule, ``rule`` is null and the verdict ``default``. A null
    URL has neither host nor path. Of rules that differ in their verdict alone,
    the verdict that comes last in code point order holds (block before allow).
    Repeated pages come back repeated, and no rules or no pages are fine.
    """
    page_parts = url_parts(F.col("url"))
    urls = stored(pages.select("page_id", page_parts[0].alias("host"), page_parts[1].alias("path"))
                  .withColumn("row", F.monotonically_increasing_id()), "url-parts")
    host = F.coalesce(F.translate("host", string.ascii_uppercase, string.ascii_lowercase), F.lit(""))
    place = F.array_join(_labels(F.col("host")), ".")
    known = stored(rules.groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
                   .select("verdict", F.concat("host", "path").alias("rule"), F.size(_labels(F.col("host"))).alias("labels"),
                           place.alias("place"), F.concat(place, F.lit("/"), "path").alias("key")), "url-rules")
    # Rules have a few different numbers of labels, whatever their own number.
    depths = F.array(*[F.lit(r.labels) for r in known.select("labels").distinct().collect()]).cast("array<int>")
    labels = _labels(F.col("host"))
    keys = F.transform(F.filter(depths, lambda d: d <= F.size(labels)), lambda d: F.concat(F.array_join(F.slice(labels, F.lit(1), d), "."), F.lit("/"), "path"))
    borders = _borders(known)
    events = urls.select(F.explode(keys).alias("key"), "row", F.lit(None).cast(borders.schema["top"].dataType).alias("top")).unionByName(
        borders.select("key", F.lit(-1).cast("long").alias("row"), "top"))
    # A frequent URL spreads over several ranges, as its rows differ.
    ranged = stored(events.repartitionByRange("key", "row").withColumn("range", F.spark_partition_id()), "url-ranges")
    # One row per range: what lies on top where it begins.
    ends = ranged.groupBy("range").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("key"))).alias("top"))
    begins = ends.select("range", F.last("top", ignorenulls=True).over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    so_far = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranged.withColumn("top", F.last("top", ignorenulls=True).over(so_far)).join(F.broadcast(begins), "range")
    found = swept.where("row >= 0").select("row", F.coalesce("top", "before")["rule"].alias("found")).where("found is not null")
    best = found.groupBy("row").agg(F.max("found").alias("found"))
    return urls.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
