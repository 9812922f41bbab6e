"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach.

    ``links`` has two integer columns, ``a`` and ``b``; only linked nodes are
    returned.  Every round points the larger neighbours of each node, then the
    node itself and its smaller neighbours, at the smallest node around it.
    The graph turns into stars after a number of rounds that grows with the
    logarithm of its size.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .filter("high > low").distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            edges.select("low", "high"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(
            F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("m"))
        pointed = larger.join(smallest, "high").select("low", "m")
        edges = stored(pointed.union(smallest).toDF("high", "low").filter("high > low").distinct(),
                       "links")
    return edges.select("high", "low").union(edges.select("low", "low")).toDF(
        "node", "component").distinct()
