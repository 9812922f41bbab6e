"""tierflow: a layered (bronze, silver, gold) order-analytics library on Apache Spark.

Every transformation is a ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst can push filters into the Parquet scans, prune
columns and choose join strategies.  Reading and writing stay at the edges
(``tierflow.sources``), and jobs that store tables take the storage root as an
argument.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
