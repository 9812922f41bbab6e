"""Judge URLs by host and path rules with a sorted sweep.

With its labels reversed, a host sorts next to its subdomains: everything under
``example.net`` lies between ``net.example.`` and ``net.example/``.  Each rule
host is such an interval, and two intervals are nested or apart.  URLs and the
intervals' ends are sorted together; a sweep over them keeps the stack of open
intervals, which are the rule hosts that fit the current URL.

The sort is spread over range partitions.  Each partition sweeps its own rows
and gets the stack that was open at its start, so a host with a large part of
all URLs is split like any other.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path and
fits no rule; repeated URLs are all judged; without rules every URL is allowed;
if the same rule is given with both verdicts, it blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import ascii_lower, stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (ascii_lower(F.regexp_extract(url, URL_PARTS, 1)), F.regexp_extract(url, URL_PARTS, 2))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_intervals(rules: DataFrame) -> DataFrame:
    """One interval per rule host: its reversed name ``interval``, nesting ``level``
    (1 for the outermost) and ``rules``: text length, host length, rule,
    verdict and path of each."""
    hosts = rules.withColumn("host", ascii_lower(F.col("host"))).withColumn(
        "interval", _reversed(F.col("host")))
    rule = F.struct(F.char_length(F.concat("host", "path")).alias("length"),
                    F.char_length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), "verdict", "path")
    hosts = hosts.groupBy("interval").agg(F.collect_set(rule).alias("rules"))
    labels = F.split("interval", r"\.")
    above = hosts.select("interval", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
        ).alias("outer"))
    known = hosts.select(F.col("interval").alias("outer"))
    levels = above.join(known, "outer").groupBy("interval").agg(
        F.count(F.lit(1)).cast("int").alias("level"))
    return hosts.join(levels, "interval")


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` (or NULL) and its
    ``verdict`` to ``urls``.

    ``urls`` needs a column ``url``; ``rules`` has ``host``, ``path`` and ``verdict``.
    """
    spark = urls.sparkSession
    intervals = stored(rule_intervals(rules), "url-rules")
    depth = intervals.agg(F.max("level")).first()[0] or 0
    host, path = host_and_path(F.col("url"))
    no_rules = F.lit(None).cast(intervals.schema["rules"].dataType)
    events = urls.select(
        F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"),
        host.alias("host"), path.alias("path")).select(
        F.concat(_reversed(F.col("host")), F.lit(".")).alias("key"), F.lit(1).alias("kind"),
        F.lit(0).alias("level"), no_rules.alias("rules"), "host", "path", "row")
    for end, kind in ((".", 0), ("/", 2)):
        events = events.unionByName(intervals.select(
            F.concat("interval", F.lit(end)).alias("key"), F.lit(kind).alias("kind"), "level",
            "rules"), allowMissingColumns=True)
    order = ["key", "kind", "tie"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = events.withColumn("tie", F.xxhash64("row"))
    events = stored(events.repartitionByRange(parts, *order)
                          .withColumn("part", F.spark_partition_id()), "url-sweep")

    opens = F.col("kind") == 0
    change = F.when(opens, 1).when(F.col("kind") == 2, -1).otherwise(0)
    levels = range(1, depth + 1)
    # What each partition leaves open: one row per partition.
    ends = events.filter("kind != 1").groupBy("part").agg(
        F.sum(change).alias("depth"),
        *[F.max_by(F.when(opens & (F.col("level") == n), F.col("rules")),
                   F.when(opens & (F.col("level") == n), F.struct(*order))).alias(f"open_{n}")
          for n in levels])
    numbers = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbers.join(ends, "part", "left").select(
        "part", F.coalesce(F.sum("depth").over(before), F.lit(0)).alias("depth_before"),
        *[F.last(f"open_{n}", ignorenulls=True).over(before).alias(f"before_{n}") for n in levels])

    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.select("*", F.sum(change).over(sweep).alias("open_here"), *[
        F.last(F.when(opens & (F.col("level") == n), F.col("rules")), ignorenulls=True)
        .over(sweep).alias(f"open_{n}") for n in levels])
    swept = swept.filter("kind = 1").join(F.broadcast(starts), "part")
    stack = F.array(*[F.coalesce(f"open_{n}", f"before_{n}") for n in levels]) if depth else \
        F.array(no_rules)
    active = F.slice(stack, F.lit(1), (F.col("open_here") + F.col("depth_before")).cast("int"))
    best = F.array_max(F.filter(F.flatten(active), lambda r: F.startswith(F.col("path"), r["path"])))
    return swept.withColumn("best", best).select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
