"""Publishing jobs: curated retail tables to the catalog, a partitioned sales
table, bucketed tables joined without a shuffle, in-place product table
maintenance, customer upserts, a table audit and a single-file text export.

Tables go to the session catalog (``spark.sql.warehouse.dir``); every job
replaces what it publishes, so reruns never append twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.plans.retail_reports import spend_per_customer
from quarry.session import fresh_path
from quarry.sinks.files import materialize, write_single_text
from quarry.sinks.tables import (append_rows, delete_where, publish_bucketed, publish_table,
                                 qualified, rewrite, table_storage, update_where, upsert)

NAMESPACE = "retail"
CURATED_TABLES = ["customers", "products", "orders", "sales"]


def retail_curation(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Raw exports (all text) to four published tables -- customers,
    products, orders, sales -- each created or replaced; returns the
    published sales table read back.

    Dimensions are published first and the orders and sales are built from
    the published tables, so each curation step runs once and every later
    step starts from stored data rather than from the raw exports."""
    customers = spark.table(publish_table(retail.clean_customers(spark, data_dir), namespace,
                                          "customers"))
    products = spark.table(publish_table(retail.clean_products(spark, data_dir), namespace,
                                         "products"))
    raw = retail.raw_orders(spark, data_dir)
    orders = spark.table(publish_table(retail.curate_orders(raw, customers, products), namespace,
                                       "orders"))
    publish_table(retail.build_sales_fact(orders, customers, products), namespace, "sales")
    return spark.table(qualified(namespace, "sales"))


def table_audit(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Publish the curated tables, then report rows, columns, files and
    bytes stored per table."""
    retail_curation(spark, data_dir, namespace)
    rows = None
    for name in CURATED_TABLES:
        full = qualified(namespace, name)
        width = len(spark.table(full).columns)
        part = table_storage(spark, full).select(
            F.lit(name).alias("table_name"), "num_rows", F.lit(width).alias("num_columns"),
            "num_files", "size_bytes")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def publish_partitioned_sales(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3,
                              namespace: str = NAMESPACE) -> DataFrame:
    """Publish the sales table partitioned by order year and month (one
    folder per month, replaced on rerun), then read one month back; the
    month filter prunes to that folder."""
    sales = retail.sales_fact(spark, data_dir).select(
        "order_id", "customer_id", "order_date", "total_amount", "profit",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    name = publish_table(sales.hint("rebalance", "order_year", "order_month"), namespace,
                         "sales_by_month", partition_by=["order_year", "order_month"])
    return spark.table(name).where((F.col("order_year") == year) & (F.col("order_month") == month))


def bucketed_sales_join(spark: SparkSession, data_dir: str, buckets: int = 16,
                        namespace: str = NAMESPACE) -> DataFrame:
    """Store curated orders and customers bucketed and sorted on customer_id,
    then join the stored tables on that key: the layout already co-locates
    the keys, so the join runs without an exchange."""
    tables = retail.curated_tables(spark, data_dir)
    orders = publish_bucketed(tables["orders"], namespace, "orders_bucketed", "customer_id", buckets)
    customers = publish_bucketed(tables["customers"], namespace, "customers_bucketed",
                                 "customer_id", buckets)
    o, c = spark.table(orders), spark.table(customers)
    return (o.join(c, "customer_id")
            .select("order_id", "customer_id", "last_name", "state", "total_amount"))


# The row inserted by the product maintenance job.
SAMPLE_PRODUCT = {
    "product_id": "P0001", "product_name": "Sample Item", "category": "Misc", "brand": "Generic",
    "price": Decimal("1.00"), "cost": Decimal("0.50"), "stock_quantity": 0, "weight_kg": None,
    "created_date": dt.date(2026, 3, 1), "is_active": True,
}


def product_table_changes(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                          new_row: dict | None = None) -> DataFrame:
    """Create the typed product table from the curated products, then in
    order: insert one row, deactivate products without stock, delete
    products priced below cost (a null comparison keeps the row). Returns
    the final table read back."""
    products = retail.clean_products(spark, data_dir)
    name = publish_table(products, namespace, "product_catalog")
    row = new_row or SAMPLE_PRODUCT
    append_rows(spark, name, spark.createDataFrame([row], products.schema))
    update_where(spark, name, F.col("stock_quantity") == 0, {"is_active": F.lit(False)})
    delete_where(spark, name, F.col("price") < F.col("cost"))
    return spark.table(name)


def customer_upsert(spark: SparkSession, data_dir: str,
                    cutoff: str = "2026-03-16T00:00:00Z", namespace: str = NAMESPACE) -> DataFrame:
    """Load the curated customers exported before ``cutoff``, then merge the
    later export batch (cleaned by the same rules) keyed by customer_id.
    Applies the batch twice to show the merge is idempotent; returns the
    final table."""
    raw = retail.raw_customers(spark, data_dir)
    at = F.lit(cutoff).cast("timestamp")
    name = publish_table(retail.curate_customers(raw.where(F.col("exported_at") < at)),
                         namespace, "customers_current")
    batch = retail.curate_customers(raw.where(F.col("exported_at") >= at))
    upsert(spark, name, batch, ["customer_id"], "exported_at")
    upsert(spark, name, batch, ["customer_id"], "exported_at")
    return spark.table(name)


def customer_spend_text_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Customer totals as ``customer_id,total_spent`` lines (two decimals, no
    thousands separator), largest total first, in one text file; returns
    the lines read back.
    Files go to ``output`` (default: a new folder)."""
    totals = spend_per_customer(retail.clean_orders(spark, data_dir))
    lines = totals.select(F.concat_ws(",", F.col("customer_id").cast("string"),
                                      F.col("total_spent").cast("string")).alias("value"),
                          "total_spent", "customer_id")
    path = output or fresh_path(spark, "customer_spend_text")
    write_single_text(lines, path, [F.desc("total_spent"), F.asc("customer_id")])
    return spark.read.text(path)


PERSONAL = ["first_name", "last_name", "customer_name"]


def erase_customers(spark: SparkSession, customers: str, sales: str, cutoff: str) -> None:
    """Erase every inactive customer without a sale on or after ``cutoff`` from both tables.

    Names in the sales table become null; only months with such a customer's sales are rewritten.
    The customers themselves go last, so an erasure that was interrupted can be run again."""
    recent = spark.table(sales).where(F.col("order_date") >= F.lit(cutoff).cast("date"))
    erased = materialize(spark.table(customers).where(~F.col("is_active")).select("customer_id")
                         .join(recent, "customer_id", "left_anti"), fresh_path(spark, "erased_customers"))
    named = reduce(Column.__or__, [F.col(c).isNotNull() for c in PERSONAL])
    rewrite(spark, sales, spark.table(sales).where(named).join(erased, "customer_id", "left_semi"),
            lambda rows: rows.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left").select(
                *[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in rows.columns]))
    rewrite(spark, customers, erased, lambda rows: rows.join(erased, "customer_id", "left_anti"))


def customer_data_erasure(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01",
                          namespace: str = NAMESPACE) -> DataFrame:
    """Publish the curated customers and, stored by month, the sales; then erase the personal data of
    long inactive customers from both. Returns the sales table read back."""
    customers = publish_table(retail.clean_customers(spark, data_dir), namespace, "customers_with_erasure")
    orders = retail.orders_passing_field_rules(retail.raw_orders(spark, data_dir))
    sales = retail.build_sales_fact(orders, spark.table(customers), retail.clean_products(spark, data_dir))
    monthly = sales.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    name = publish_table(monthly.hint("rebalance", "order_year", "order_month"), namespace,
                         "sales_with_erasure", partition_by=["order_year", "order_month"])
    erase_customers(spark, customers, name, cutoff)
    return spark.table(name).select(*sales.columns)


# ------------------------------------------------- results stated in SQL

RETAIL_CURATION_SQL = retail.SALES_FACT_SQL
PUBLISH_PARTITIONED_SALES_SQL = f"""WITH {retail.CURATED_CTES}
SELECT order_id, customer_id, order_date, total_amount, profit,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM sales_fact WHERE year(order_date) = 2026 AND month(order_date) = 3
"""
BUCKETED_SALES_JOIN_SQL = f"""WITH {retail.CURATED_CTES}
SELECT o.order_id, o.customer_id, c.last_name, c.state, o.total_amount
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
"""
PRODUCT_TABLE_CHANGES_SQL = f"""WITH {retail.CURATED_CTES},
t AS (SELECT * FROM clean_products
      UNION ALL SELECT 'P0001', 'Sample Item', 'Misc', 'Generic', 1.00, 0.50, 0, NULL, DATE '2026-03-01', true),
u AS (SELECT * REPLACE (CASE WHEN stock_quantity = 0 THEN false ELSE is_active END AS is_active) FROM t)
SELECT * FROM u WHERE NOT coalesce(price < cost, false)
"""
CUSTOMER_UPSERT_SQL = retail.CLEAN_CUSTOMERS_SQL
CUSTOMER_SPEND_TEXT_EXPORT_SQL = f"""WITH {retail.CURATED_CTES}
SELECT CAST(customer_id AS VARCHAR) || ',' || CAST(CAST(sum(total_amount) AS DECIMAL(22,2)) AS VARCHAR) AS value
FROM clean_orders GROUP BY customer_id
"""
CUSTOMER_DATA_ERASURE_SQL = f"""WITH {retail.CURATED_CTES},
gone AS (SELECT customer_id FROM clean_customers WHERE is_active = false AND customer_id NOT IN (
  SELECT customer_id FROM sales_fact WHERE order_date >= DATE '2026-01-01'))
SELECT * REPLACE (CASE WHEN customer_id NOT IN (FROM gone) THEN first_name END AS first_name,
                  CASE WHEN customer_id NOT IN (FROM gone) THEN last_name END AS last_name,
                  CASE WHEN customer_id NOT IN (FROM gone) THEN customer_name END AS customer_name)
FROM sales_fact
"""
