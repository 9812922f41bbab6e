"""Order files that partner shops deliver, and deliver again after changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.json_lines import splitter, typed_fields
from tierflow.streaming.ingest import ORDER_SCHEMA


def partner_orders(lines: DataFrame) -> DataFrame:
    """One row per line that isn't blank: the order's columns with every value that fits,
    ``rescued`` with the path and value of everything else, and ``broken_line`` with the
    text of lines that aren't a JSON object."""
    # The parsed lines are used by many columns but computed once.
    parsed = lines.filter(F.col("line").rlike(r"\S")).withColumn("_split", splitter(ORDER_SCHEMA)("line"))
    return parsed.select(
        "file_name", "delivered_at", "line_number", *typed_fields(F.col("_split.fitting"), ORDER_SCHEMA),
        F.col("_split.rescued").alias("rescued"),
        F.when(F.col("_split.fitting").isNull(), F.col("line")).alias("broken_line"))


def last_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's last delivery, repeats included."""
    last = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(last, ["file_name", "delivered_at"], "left_semi")


def delivery_changes(lines: DataFrame) -> DataFrame:
    """Compare each delivery of a file with the one before it.

    One row per later delivery and distinct line: ``change`` is ``kept`` (in both),
    ``added`` or ``removed``.  A file's first delivery has nothing to be compared with.
    """
    deliveries = lines.select("file_name", "delivered_at").distinct()
    of_file = Window.partitionBy("file_name").orderBy("delivered_at")
    # A row per delivery, however many lines it has.
    deliveries = deliveries.select(
        "file_name", "delivered_at", F.lag("delivered_at").over(of_file).alias("before"),
        F.lead("delivered_at").over(of_file).alias("after"))
    known = lines.join(deliveries, ["file_name", "delivered_at"])
    later = known.filter(F.col("before").isNotNull()).select("file_name", "delivered_at", "line")
    earlier = known.filter(F.col("after").isNotNull()).select(
        "file_name", F.col("after").alias("delivered_at"), "line")
    return (later.intersect(earlier).withColumn("change", F.lit("kept"))
            .unionByName(later.subtract(earlier).withColumn("change", F.lit("added")))
            .unionByName(earlier.subtract(later).withColumn("change", F.lit("removed"))))


DELIVERY_CHANGES_SQL = """
WITH d AS (SELECT file_name, delivered_at, lag(delivered_at) OVER w AS before, lead(delivered_at) OVER w AS after
           FROM (SELECT DISTINCT file_name, delivered_at FROM order_file_lines)
           WINDOW w AS (PARTITION BY file_name ORDER BY delivered_at)),
both_sides AS (
  SELECT file_name, delivered_at, line, true AS later
  FROM order_file_lines JOIN d USING (file_name, delivered_at) WHERE before IS NOT NULL
  UNION ALL
  SELECT file_name, after, line, false FROM order_file_lines JOIN d USING (file_name, delivered_at)
  WHERE after IS NOT NULL)
SELECT file_name, delivered_at, line,
       CASE WHEN bool_and(later) THEN 'added' WHEN bool_or(later) THEN 'kept' ELSE 'removed' END AS change
FROM both_sides GROUP BY ALL"""
