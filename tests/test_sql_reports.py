from tests.conftest import data_dir
from tierflow.jobs import governance_jobs as gj
from tierflow.jobs import report_jobs as rj
from tierflow.jobs.common import table
from tierflow.plans import gold, governance, reports, sql_reports


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_sql_versions_match_dataframe_versions(spark):
    folder = data_dir("odd")
    orders = rj._orders(spark, folder)
    _same(sql_reports.latest_order_per_customer(spark, orders),
          reports.latest_order_per_customer(orders))
    grants = table(spark, folder, "state_grants")
    for caller in ("user00008@corp.example", "nobody@corp.example"):
        _same(sql_reports.orders_in_granted_states(spark, orders, grants, caller),
              governance.orders_by_state_entitlement(orders, grants, caller))
    tables = {n: table(spark, folder, n) for n in ("raw_orders", "raw_customers", "raw_products")}
    _same(sql_reports.bronze_row_counts(spark, tables), reports.bronze_row_counts(tables))
    regional = gold.regional_sales(orders, gj._customers(spark, folder))
    _same(sql_reports.top_states(spark, regional), gold.top_states(regional))


def test_catalog_add_column(spark):
    from tierflow.plans.catalog import LayerCatalog
    from tierflow.session import new_run_root
    root = new_run_root(spark, "catalog_alter")
    cat = LayerCatalog(spark, root, prefix="alter_" + root.rsplit("-", 1)[-1])
    cat.create_schemas()
    cat.create_managed_tables()
    cat.add_column("silver", "cleaned_orders", "promo_code", "STRING", "Promotion code")
    assert "promo_code" in spark.table(f"{cat.schema('silver')}.cleaned_orders").columns
    cat.set_properties("silver", "cleaned_orders", {"tierflow.optimizeWrite": "true"})
    props = {r["key"]: r["value"] for r in
             spark.sql(f"SHOW TBLPROPERTIES {cat.schema('silver')}.cleaned_orders").collect()}
    assert props["tierflow.optimizeWrite"] == "true"
    cat.drop_schemas()
