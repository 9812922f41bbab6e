"""Reading landed tables, incremental file ingestion and table sinks."""
