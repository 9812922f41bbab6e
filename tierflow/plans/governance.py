"""Access policies as data transformations: masked customer view, row-level
filters, an effective-privilege audit and lineage impact analysis.

These shape what a caller sees; they are not a security boundary, since
anyone who can read the stored files can read the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.masking import mask_email, mask_phone
from tierflow.session import checkpoint_dir

ADMIN_GROUP = "admin_group"
PII_ADMINS = "pii_admins"
TEAM_REGIONS = {
    "northeast_team": "Northeast",
    "southeast_team": "Southeast",
    "midwest_team": "Midwest",
    "southwest_team": "Southwest",
    "west_team": "West",
}

# The shop's layer tables covered by the privilege audit.
SHOP_TABLES = [
    "shop.bronze.raw_orders", "shop.bronze.raw_customers", "shop.bronze.raw_products",
    "shop.silver.cleaned_orders", "shop.silver.order_items", "shop.silver.cleaned_customers",
    "shop.silver.enriched_orders", "shop.silver.enriched_items",
    "shop.gold.daily_revenue", "shop.gold.top_products", "shop.gold.customer_lifetime_value",
    "shop.gold.regional_sales",
]


def caller_groups(members: DataFrame, caller: str) -> set[str]:
    """The groups of one principal (exact match).  A caller's group list is
    bounded metadata, so it is brought to the driver once."""
    rows = (members.filter(F.col("principal") == caller).select("group_name").distinct()
                   .collect())
    return {r["group_name"] for r in rows}


def masked_customers(customers: DataFrame, members: DataFrame, caller: str) -> DataFrame:
    """Customers with email and phone masked unless the caller is in
    ``pii_admins``; address, zip code and birth date are never shown."""
    admin = PII_ADMINS in caller_groups(members, caller)
    email = F.col("email") if admin else mask_email("email")
    phone = F.col("phone") if admin else mask_phone("phone")
    return customers.select("customer_id", "first_name", "last_name", email.alias("email"),
                            phone.alias("phone"), "city", "state", "region", "loyalty_tier",
                            "registration_date")


def orders_by_region_access(orders: DataFrame, customers: DataFrame, members: DataFrame,
                            caller: str) -> DataFrame:
    """Orders the caller may see: all for ``admin_group``, otherwise those of
    customers in the regions of the caller's regional teams."""
    groups = caller_groups(members, caller)
    joined = (orders.select("order_id", "customer_id", "order_date", "status", "total_amount")
                    .join(customers.select("customer_id", "region"), "customer_id", "left")
                    .select("order_id", "customer_id", "order_date", "status", "total_amount",
                            "region"))
    if ADMIN_GROUP in groups:
        return joined
    regions = sorted(TEAM_REGIONS[g] for g in groups if g in TEAM_REGIONS)
    return joined.filter(F.col("region").isin(*regions) if regions else F.lit(False))


def register_policy_views(customers: DataFrame, orders: DataFrame, members: DataFrame,
                          caller: str, prefix: str = "shop") -> list[str]:
    """Offer ``masked_customers`` and ``orders_by_region_access`` to SQL users.

    Registers what ``caller`` may see as two temporary views and returns their
    names.  The caller's groups are looked up now; the rows stay lazy.
    """
    views = {f"{prefix}_customers_masked": masked_customers(customers, members, caller),
             f"{prefix}_orders_by_region": orders_by_region_access(orders, customers, members, caller)}
    for name, visible in views.items():
        visible.createOrReplaceTempView(name)
    return list(views)


def orders_by_state_entitlement(orders: DataFrame, grants: DataFrame, caller: str) -> DataFrame:
    """Orders whose shipping state is granted to the caller.  The grants are
    reduced to the caller's distinct states first (a semi join never
    repeats an order)."""
    states = (grants.filter(F.col("principal") == caller)
                    .select(F.col("allowed_state").alias("shipping_state")).distinct())
    return (orders.join(states, "shipping_state", "left_semi")
                  .select("order_id", "shipping_state", "order_date", "total_amount"))


def _scope_of_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Each table with every securable whose privileges apply to it: the
    table, its schema and its catalog."""
    rows = []
    for t in tables:
        catalog, schema, _ = t.split(".")
        rows += [(t, t, "TABLE"), (t, f"{catalog}.{schema}", "SCHEMA"), (t, catalog, "CATALOG")]
    return spark.createDataFrame(rows, "table string, securable string, level string")


def effective_privileges(grant_log: DataFrame, members: DataFrame,
                         tables: list[str] | None = None) -> DataFrame:
    """Which users can exercise SELECT or MODIFY on each table.

    Grants and revokes are replayed per (principal, privilege, securable):
    the latest event decides.  The latest OWNER event per securable names its
    owner.  Users hold what they or their groups hold; privileges on a
    catalog or schema cover everything beneath; ALL PRIVILEGES and ownership
    imply every privilege; exercising a table privilege also needs USAGE on
    its catalog and schema.
    """
    spark = grant_log.sparkSession
    tables = SHOP_TABLES if tables is None else tables
    w = Window.partitionBy("principal", "privilege", "securable").orderBy(F.col("seq").desc())
    granted = (grant_log.filter(F.col("action").isin("GRANT", "REVOKE"))
                        .withColumn("_rn", F.row_number().over(w))
                        .filter((F.col("_rn") == 1) & (F.col("action") == "GRANT"))
                        .select("principal", "privilege", "securable"))
    wo = Window.partitionBy("securable").orderBy(F.col("seq").desc())
    owned = (grant_log.filter(F.col("action") == "OWNER")
                      .withColumn("_rn", F.row_number().over(wo)).filter(F.col("_rn") == 1)
                      .select("principal", F.lit("OWNERSHIP").alias("privilege"), "securable"))
    held = granted.unionByName(owned)
    users = (members.select("principal").unionByName(grant_log.select("principal"))
                    .filter(F.col("principal").contains("@")).distinct())
    direct = held.join(users, "principal", "left_semi")
    via_group = (held.withColumnRenamed("principal", "group_name")
                     .join(members.select("principal", "group_name").distinct(), "group_name")
                     .select("principal", "privilege", "securable"))
    user_held = direct.unionByName(via_group).distinct()
    scope = _scope_of_tables(spark, tables)
    implied = (F.when(F.col("privilege").isin("ALL PRIVILEGES", "OWNERSHIP"),
                      F.array(F.lit("SELECT"), F.lit("MODIFY"), F.lit("USAGE")))
                .otherwise(F.array("privilege")))
    expanded = (user_held.join(scope, "securable")
                         .select("principal", "table", "level",
                                 F.explode(implied).alias("privilege")))
    usage = F.col("privilege") == "USAGE"
    catalog_usage = (expanded.filter(usage & (F.col("level") == "CATALOG"))
                             .select("principal", "table").distinct())
    schema_usage = (expanded.filter(usage & F.col("level").isin("SCHEMA", "CATALOG"))
                            .select("principal", "table").distinct())
    rights = (expanded.filter(F.col("privilege").isin("SELECT", "MODIFY"))
                      .select("principal", "table", "privilege").distinct()
                      .join(catalog_usage, ["principal", "table"], "left_semi")
                      .join(schema_usage, ["principal", "table"], "left_semi"))
    return rights.select("principal", F.col("table").alias("securable"), "privilege")


def lineage_impact(edges: DataFrame) -> DataFrame:
    """Every table reachable downstream of each table, with the fewest edges.

    Breadth-first search as iterated joins: each round extends the newest
    frontier by one edge and keeps only pairs not reached before, so the
    number of rounds is the longest shortest path.  Each round's result is
    checkpointed to the shared checkpoint folder to keep lineage short.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("source_table").alias("src"),
                     F.col("target_table").alias("dst")).distinct()
    reached = e.select(F.col("src").alias("table_name"), F.col("dst").alias("downstream_table"),
                       F.lit(1).alias("depth")).checkpoint()
    frontier = reached
    depth = 1
    while True:
        step = (frontier.join(e, frontier["downstream_table"] == e["src"])
                        .select("table_name", F.col("dst").alias("downstream_table"))
                        .distinct()
                        .join(reached.select("table_name", "downstream_table"),
                              ["table_name", "downstream_table"], "left_anti")
                        .withColumn("depth", F.lit(depth + 1))).checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
        depth += 1
    return reached.select("table_name", "downstream_table", F.col("depth").cast("int"))


def upstream_impact(edges: DataFrame) -> DataFrame:
    """Every table upstream of each table, with the fewest edges (the same
    search over reversed edges)."""
    flipped = edges.select(F.col("target_table").alias("source_table"),
                           F.col("source_table").alias("target_table"), "job_name")
    return lineage_impact(flipped).withColumnRenamed("downstream_table", "upstream_table")


# Reference SQL (DuckDB).

def _privileges_sql() -> str:
    scope = " UNION ALL ".join(
        f"SELECT '{t}' AS tbl, '{t}' AS securable, 'TABLE' AS level "
        f"UNION ALL SELECT '{t}', '{t.rsplit('.', 1)[0]}', 'SCHEMA' "
        f"UNION ALL SELECT '{t}', '{t.split('.')[0]}', 'CATALOG'" for t in SHOP_TABLES)
    return f"""
WITH granted AS (
  SELECT principal, privilege, securable FROM (
    SELECT *, row_number() OVER (PARTITION BY principal, privilege, securable
                                 ORDER BY seq DESC) AS rn
    FROM grant_log WHERE action IN ('GRANT', 'REVOKE')) WHERE rn = 1 AND action = 'GRANT'),
owned AS (
  SELECT principal, 'OWNERSHIP' AS privilege, securable FROM (
    SELECT *, row_number() OVER (PARTITION BY securable ORDER BY seq DESC) AS rn
    FROM grant_log WHERE action = 'OWNER') WHERE rn = 1),
held AS (SELECT * FROM granted UNION ALL SELECT * FROM owned),
users AS (SELECT principal FROM group_members UNION SELECT principal FROM grant_log),
user_held AS (
  SELECT h.* FROM held h WHERE h.principal IN (SELECT principal FROM users)
                          AND h.principal LIKE '%@%'
  UNION
  SELECT m.principal, h.privilege, h.securable FROM held h
  JOIN group_members m ON m.group_name = h.principal),
scope AS ({scope}),
expanded AS (
  SELECT u.principal, s.tbl, s.level,
         unnest(CASE WHEN u.privilege IN ('ALL PRIVILEGES', 'OWNERSHIP')
                     THEN ['SELECT', 'MODIFY', 'USAGE'] ELSE [u.privilege] END) AS privilege
  FROM user_held u JOIN scope s ON s.securable = u.securable)
SELECT DISTINCT e.principal, e.tbl AS securable, e.privilege FROM expanded e
WHERE e.privilege IN ('SELECT', 'MODIFY')
  AND EXISTS (SELECT 1 FROM expanded c WHERE c.principal = e.principal AND c.tbl = e.tbl
              AND c.privilege = 'USAGE' AND c.level = 'CATALOG')
  AND EXISTS (SELECT 1 FROM expanded c WHERE c.principal = e.principal AND c.tbl = e.tbl
              AND c.privilege = 'USAGE' AND c.level IN ('SCHEMA', 'CATALOG'))"""


EFFECTIVE_PRIVILEGES_SQL = _privileges_sql()

def _lineage_sql(upstream: bool) -> str:
    src, dst = ("target_table", "source_table") if upstream else ("source_table", "target_table")
    out = "upstream_table" if upstream else "downstream_table"
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT {src} AS src, {dst} AS dst FROM lineage_edges),
walk(table_name, reached, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.table_name, e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.reached
  WHERE w.depth < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)))
SELECT table_name, reached AS {out}, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY table_name, reached"""


LINEAGE_IMPACT_SQL = _lineage_sql(upstream=False)
UPSTREAM_IMPACT_SQL = _lineage_sql(upstream=True)

MASKED_CUSTOMERS_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "city",
                            "state", "region", "loyalty_tier", "registration_date"]


def masked_customers_sql(caller: str) -> str:
    from tierflow.plans.silver import CLEAN_CUSTOMERS_CTE
    admin = (f"EXISTS (SELECT 1 FROM group_members WHERE principal = '{caller}' "
             f"AND group_name = '{PII_ADMINS}')")
    return f"""WITH {CLEAN_CUSTOMERS_CTE}
SELECT customer_id, first_name, last_name,
       CASE WHEN {admin} THEN email ELSE substr(email, 1, 2) || '***@***.com' END AS email,
       CASE WHEN {admin} THEN phone ELSE '***-***-' || right(phone, 4) END AS phone,
       city, state, region, loyalty_tier, registration_date
FROM clean_customers"""


def orders_by_region_sql(caller: str) -> str:
    from tierflow.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE

    def member(group: str) -> str:
        return (f"EXISTS (SELECT 1 FROM group_members WHERE principal = '{caller}' "
                f"AND group_name = '{group}')")

    teams = " OR ".join(f"({member(g)} AND c.region = '{r}')" for g, r in TEAM_REGIONS.items())
    return f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, c.region
FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE {member(ADMIN_GROUP)} OR {teams}"""


def orders_by_state_sql(caller: str) -> str:
    from tierflow.plans.silver import CLEAN_ORDERS_CTE
    return f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_id, shipping_state, order_date, total_amount FROM clean_orders
WHERE shipping_state IN (SELECT allowed_state FROM state_grants WHERE principal = '{caller}')"""
