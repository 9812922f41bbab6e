"""The order pipeline: silver cleaning, gold marts and reports, composed from
``tierflow.functions`` and ``tierflow.operators``."""
