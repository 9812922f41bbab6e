"""A customer with many orders must not end up in one task."""

from tests.conftest import data_dir
from tierflow.jobs.common import stored_customers
from tierflow.jobs.report_jobs import _orders
from tierflow.plans import silver

# Small limits stand for large data.
SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}


def test_orders_of_the_largest_customer_are_split(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        folder = data_dir("sf0.01")
        enriched = silver.enrich_orders(_orders(spark, folder), stored_customers(spark, folder))
        enriched.collect()
        assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
