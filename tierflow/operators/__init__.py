"""Table-level operators: deduplication, merges, expectations, layout,
snapshots and access policies.  Each takes and returns DataFrames (or writes
them at an explicit path) and composes with ``DataFrame.transform``."""
