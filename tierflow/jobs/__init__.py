"""Runnable jobs: each takes a SparkSession and the folder of landed tables
(``<folder>/<table>.parquet``), runs one job of the library over the whole
tables, stores what the job stores, and returns its result as a DataFrame."""
