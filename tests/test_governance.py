import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches
from tierflow.jobs import governance_jobs as gj
from tierflow.plans import governance as g

SCALES = ["sf0.001", "sf0.01", "odd"]
CALLERS = ["user00001@corp.example", "user00002@corp.example", "user00003@corp.example",
           "nobody@corp.example"]


@pytest.mark.parametrize("scale", SCALES)
def test_effective_privileges(spark, scale):
    folder = data_dir(scale)
    assert_matches(gj.effective_privileges(spark, folder), folder, g.EFFECTIVE_PRIVILEGES_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_lineage_impact(spark, scale):
    folder = data_dir(scale)
    assert_matches(gj.lineage_impact(spark, folder), folder, g.LINEAGE_IMPACT_SQL)


@pytest.mark.parametrize("caller", CALLERS)
def test_masked_customers(spark, caller):
    folder = data_dir("sf0.01")
    assert_matches(gj.masked_customers(spark, folder, caller), folder,
                   g.masked_customers_sql(caller))


@pytest.mark.parametrize("caller", CALLERS)
def test_orders_by_region(spark, caller):
    folder = data_dir("sf0.01")
    assert_matches(gj.orders_by_region_access(spark, folder, caller), folder,
                   g.orders_by_region_sql(caller))


@pytest.mark.parametrize("caller", CALLERS + ["user00008@corp.example"])
def test_orders_by_state(spark, caller):
    folder = data_dir("odd")
    assert_matches(gj.orders_by_state_entitlement(spark, folder, caller), folder,
                   g.orders_by_state_sql(caller))


@pytest.mark.parametrize("caller", CALLERS)
def test_sql_policy_views_match_dataframe_policies(spark, caller):
    folder = data_dir("sf0.001")
    customers = gj._customers(spark, folder)
    orders = gj._orders(spark, folder)
    members = spark.read.parquet(f"{folder}/group_members.parquet")
    masked_view, region_view = g.register_policy_views(customers, orders, members, caller,
                                                       prefix="t")
    a = spark.table(masked_view).collect()
    b = g.masked_customers(customers, members, caller).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    a = spark.table(region_view).collect()
    b = g.orders_by_region_access(orders, customers, members, caller).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_upstream_impact(spark, scale):
    folder = data_dir(scale)
    assert_matches(gj.upstream_impact(spark, folder), folder, g.UPSTREAM_IMPACT_SQL)
