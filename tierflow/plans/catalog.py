"""Layer schemas and typed, commented tables in the session catalog.

Each layer (bronze, silver, gold) is a schema whose location sits under one
storage root.  Managed tables keep their data inside the schema location and
lose it on ``DROP``; external tables point at data written elsewhere, which
``DROP`` leaves in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYER_COMMENTS = {
    "bronze": "Shop feeds as they landed, one row per source record, with file and ingest time",
    "silver": "One typed row per order, order line or customer; invalid records left out",
    "gold": "Revenue, product, customer and region figures for reports",
}

# (layer, table, columns with comments, table comment); all managed.
MANAGED_TABLES = [
    ("silver", "cleaned_orders", [
        ("order_id", "STRING", "Order identifier, unique in this table"),
        ("customer_id", "STRING", "Ordering customer"),
        ("order_date", "TIMESTAMP", "Order time, UTC"),
        ("status", "STRING", "Order status as landed"),
        ("payment_method", "STRING", "Payment method"),
        ("subtotal", "DOUBLE", "Sum of line totals as stated"),
        ("tax_amount", "DOUBLE", "Tax"),
        ("shipping_cost", "DOUBLE", "Shipping"),
        ("total_amount", "DOUBLE", "Order total, never negative here"),
        ("shipping_street", "STRING", "Shipping street"),
        ("shipping_city", "STRING", "Shipping city"),
        ("shipping_state", "STRING", "Shipping state code"),
        ("shipping_zip", "STRING", "Shipping zip code, leading zeros kept"),
        ("_ingest_timestamp", "TIMESTAMP", "When the source file was ingested"),
        ("_silver_timestamp", "TIMESTAMP", "When the row was cleaned"),
    ], "Latest valid record of each order, without its lines"),
    ("silver", "cleaned_customers", [
        ("customer_id", "STRING", "Customer identifier"),
        ("first_name", "STRING", "Given name, capitalised"),
        ("last_name", "STRING", "Family name, capitalised"),
        ("email", "STRING", "Trimmed, lower-case email"),
        ("phone", "STRING", "Phone as landed"),
        ("address", "STRING", "Street address"),
        ("city", "STRING", "City"),
        ("state", "STRING", "State code"),
        ("zip_code", "STRING", "Zip code as text"),
        ("region", "STRING", "Sales region as landed"),
        ("date_of_birth", "DATE", "Birth date"),
        ("registration_date", "DATE", "Registration date"),
        ("loyalty_tier", "STRING", "Loyalty tier as landed"),
        ("_silver_timestamp", "TIMESTAMP", "When the row was cleaned"),
    ], "Latest record of each customer; names, emails and dates in one notation"),
    ("gold", "daily_revenue", [
        ("order_day", "DATE", "UTC calendar day"),
        ("total_orders", "BIGINT", "Counted orders"),
        ("unique_customers", "BIGINT", "Distinct ordering customers"),
        ("total_revenue", "DOUBLE", "Revenue, rounded to cents"),
        ("avg_order_value", "DOUBLE", "Average order, rounded to cents"),
        ("min_order_value", "DOUBLE", "Smallest order"),
        ("max_order_value", "DOUBLE", "Largest order"),
    ], "Daily revenue of counted orders"),
]


@dataclass
class LayerCatalog:
    spark: SparkSession
    root: str
    prefix: str = "shop"

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def create_schemas(self) -> None:
        for layer, comment in LAYER_COMMENTS.items():
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                           f"COMMENT '{comment}' LOCATION '{self.root}/{layer}'")

    def create_managed_tables(self) -> None:
        for layer, name, cols, comment in MANAGED_TABLES:
            body = ",\n  ".join(f"{c} {t} COMMENT '{d}'" for c, t, d in cols)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.schema(layer)}.{name} (\n  {body}\n)"
                           f" USING parquet COMMENT '{comment}'")

    def register_external(self, layer: str, name: str, location: str,
                          comment: str = "") -> None:
        """Name existing Parquet data; dropping the table keeps the files."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.schema(layer)}.{name} USING parquet "
                       f"LOCATION '{location}'" + (f" COMMENT '{comment}'" if comment else ""))

    def load(self, layer: str, name: str, df: DataFrame, overwrite: bool = True) -> None:
        """Write ``df`` into a table by column name."""
        target = f"{self.schema(layer)}.{name}"
        cols = self.spark.table(target).columns
        df.select(*cols).write.insertInto(target, overwrite=overwrite)

    def tables(self) -> DataFrame:
        """Every table of the three layers with its type, location, comment,
        column count and row count."""
        rows = []
        for layer in LAYER_COMMENTS:
            for t in self.spark.catalog.listTables(self.schema(layer)):
                if t.isTemporary:
                    continue
                full = f"{self.schema(layer)}.{t.name}"
                detail = {r["col_name"]: r["data_type"] for r in
                          self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
                rows.append((layer, t.name, detail.get("Type"), detail.get("Location"),
                             detail.get("Comment"), len(self.spark.table(full).columns),
                             self.spark.table(full).count()))
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, table_type string, location string, "
                  "comment string, num_columns int, num_rows long")

    def add_column(self, layer: str, name: str, column: str, type_ddl: str,
                   comment: str = "") -> None:
        """Add a nullable column without rewriting data; existing rows read NULL."""
        extra = f" COMMENT '{comment}'" if comment else ""
        self.spark.sql(f"ALTER TABLE {self.schema(layer)}.{name} "
                       f"ADD COLUMNS ({column} {type_ddl}{extra})")

    def set_properties(self, layer: str, name: str, properties: dict[str, str]) -> None:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.schema(layer)}.{name} SET TBLPROPERTIES ({props})")

    def describe(self, layer: str, name: str) -> DataFrame:
        return self.spark.sql(f"DESCRIBE TABLE {self.schema(layer)}.{name}")

    def drop(self, layer: str, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.schema(layer)}.{name}")

    def drop_schemas(self) -> None:
        for layer in LAYER_COMMENTS:
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self.schema(layer)} CASCADE")
