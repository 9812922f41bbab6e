"""Structured Streaming jobs: incremental file ingestion into bronze,
streaming silver tables with expectations, stateful de-duplication,
running aggregates and micro-batch upserts."""
