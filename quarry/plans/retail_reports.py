"""Reports over the curated retail tables and the raw exports: spend per
customer, rankings, segment and city figures, category pivots, profiles,
email quality, key skew and rejection accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import parse_integer, trim_spaces
from quarry.operators.joins import hot_keys, skew_safe_join
from quarry.operators.ordering import with_positions
from quarry.operators.windows import rounded_mean
from quarry.plans import retail
from quarry.plans.retail import CURATED_CTES
from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sources.tables import read_table

# Order months reported by the category pivot, first to last.
PIVOT_MONTHS = ["2025-01", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06", "2025-07",
                "2025-08", "2025-09", "2025-10", "2025-11", "2025-12", "2026-01", "2026-02",
                "2026-03"]

PROFILE_COLUMNS = ["quantity", "unit_price", "discount_pct", "total_amount", "profit"]


# ------------------------------------------------------------ spend per customer

def spend_per_customer(orders: DataFrame) -> DataFrame:
    """``customer_id, total_spent (decimal(22,2)), num_orders``; partially
    aggregated, so the wholesale customer costs one row per task."""
    return orders.groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
        F.count(F.lit(1)).alias("num_orders"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and number of curated orders per customer, largest total first."""
    return (spend_per_customer(retail.clean_orders(spark, data_dir))
            .orderBy(F.desc("total_spent"), F.asc("customer_id")))


CUSTOMER_SPEND_SQL = f"""WITH {CURATED_CTES}
SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent, count(*) AS num_orders
FROM clean_orders GROUP BY customer_id
"""


def named_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer with first and last name. Orders are
    aggregated per customer before the join, so the join sees one row per
    customer on each side."""
    tables = retail.curated_tables(spark, data_dir)
    totals = spend_per_customer(tables["orders"]).drop("num_orders")
    names = tables["customers"].select("customer_id", "first_name", "last_name")
    return totals.join(names, "customer_id").select("customer_id", "first_name", "last_name",
                                                     "total_spent")


NAMED_CUSTOMER_SPEND_SQL = f"""WITH {CURATED_CTES}
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_spent
FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def top_spending_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one customer with the largest total (smallest id on a tie)."""
    return (spend_per_customer(retail.clean_orders(spark, data_dir))
            .orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(1)
            .select("customer_id", "total_spent"))


TOP_SPENDING_CUSTOMER_SQL = f"""WITH {CURATED_CTES}
SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent
FROM clean_orders GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 1
"""


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest totals with rank and full name; the top-n cut runs
    before the name lookup, so only ``n`` rows meet the customer table."""
    order = [F.desc("total_spent"), F.asc("customer_id")]
    top = spend_per_customer(orders).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = customers.select("customer_id",
                             F.concat_ws(" ", "first_name", "last_name").alias("customer_name"))
    return (ranked.join(names, "customer_id", "left")
            .select("rank", "customer_id", "customer_name", "total_spent").orderBy("rank"))


def top3_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest spenders, ranked, with full names."""
    tables = retail.curated_tables(spark, data_dir)
    return top_customers(tables["orders"], tables["customers"], 3)


TOP3_CUSTOMERS_BY_SPEND_SQL = f"""WITH {CURATED_CTES},
t AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent
      FROM clean_orders GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY t.total_spent DESC, t.customer_id) AS INTEGER) AS rank,
       t.customer_id, c.first_name || ' ' || c.last_name AS customer_name, t.total_spent
FROM t LEFT JOIN clean_customers c ON t.customer_id = c.customer_id
"""


# ---------------------------------------------------------- segments and cities

def _orders_with_customer(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    cust = tables["customers"].select("customer_id", *columns)
    return tables["orders"].join(cust, "customer_id")


def segment_averages(joined: DataFrame) -> DataFrame:
    return (joined.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        rounded_mean(F.sum("total_amount"), F.count("total_amount")).cast("decimal(16,2)").alias("avg_order_value"),
        F.count(F.lit(1)).alias("num_orders")))


def segment_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value (half-up, 2 places) and order count per segment."""
    tables = retail.curated_tables(spark, data_dir)
    return segment_averages(_orders_with_customer(tables, ["segment"]))


SEGMENT_AVG_ORDER_VALUE_SQL = f"""WITH {CURATED_CTES}
SELECT c.segment, CAST(round(avg(o.total_amount), 2) AS DECIMAL(16,2)) AS avg_order_value,
       count(*) AS num_orders
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment
"""


def city_totals(joined: DataFrame) -> DataFrame:
    return (joined.where(F.col("city").isNotNull() & (F.col("city") != ""))
            .groupBy("city").agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_sales"),
                                 F.count(F.lit(1)).alias("num_orders")))


def city_sales_totals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """City sales job. Joins curated orders to customers once and writes the
    joined rows to the run folder, which cuts the lineage: the four outputs
    (orders partitioned by city, segment averages, top three customers,
    sales per city) are all derived from that one stored table instead of
    re-running the curation four times. Orders of customers without a city
    count in none of them. Returns sales per city read back.
    Files go to ``output`` (default: a new folder)."""
    tables = retail.curated_tables(spark, data_dir)
    base = output or fresh_path(spark, "city_sales")
    (_orders_with_customer(tables, ["first_name", "last_name", "city", "segment"])
     .where("city <> ''").dropDuplicates(["order_id"]).na.drop(subset=retail.ORDER_COLUMNS)
     .write.parquet(f"{base}/joined_orders"))
    joined = spark.read.parquet(f"{base}/joined_orders")
    (joined.hint("rebalance", "city").write.partitionBy("city").parquet(f"{base}/orders_by_city"))
    segment_averages(joined).write.parquet(f"{base}/segment_averages")
    names = joined.select("customer_id", "first_name", "last_name").distinct()
    top_customers(joined, names, 3).write.parquet(f"{base}/top_customers")
    city_totals(joined).write.parquet(f"{base}/city_totals")
    return spark.read.parquet(f"{base}/city_totals")


CITY_SALES_TOTALS_SQL = f"""WITH {CURATED_CTES}
SELECT c.city, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_sales, count(*) AS num_orders
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE c.city IS NOT NULL AND c.city <> '' GROUP BY c.city
"""


def orders_with_customer_segment(spark: SparkSession, data_dir: str,
                                 rows_per_task: int = 1_000_000) -> DataFrame:
    """Each curated order with its customer's segment and city. The join is
    salted on hot customer ids, so a wholesale customer's orders spread over
    many tasks; the rows equal those of a plain join."""
    tables = retail.curated_tables(spark, data_dir)
    cust = tables["customers"].select("customer_id", "segment", "city")
    # Counted on the raw key column: no clean order is missing there, and no order is cleaned twice.
    raw_ids = retail.raw_orders(spark, data_dir).select(
        parse_integer(trim_spaces("customer_id")).alias("customer_id"))
    hot = hot_keys(raw_ids, ["customer_id"], rows_per_task)
    return (skew_safe_join(tables["orders"], cust, ["customer_id"], "inner", hot=hot)
            .select("order_id", "customer_id", "segment", "city", "total_amount"))


ORDERS_WITH_CUSTOMER_SEGMENT_SQL = f"""WITH {CURATED_CTES}
SELECT o.order_id, o.customer_id, c.segment, c.city, o.total_amount
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
"""


# ------------------------------------------------------------- sales rollups

def monthly_category_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and order month, one column per month of
    ``PIVOT_MONTHS``; a month without orders is null. The month list is
    fixed, so the pivot needs no extra pass to discover its columns."""
    sales = retail.sales_fact(spark, data_dir)
    pivoted = (sales.withColumn("month", F.date_format("order_date", "yyyy-MM"))
               .where(F.col("month").isin(*PIVOT_MONTHS))
               .groupBy("category").pivot("month", PIVOT_MONTHS)
               .agg(F.sum("total_amount").cast("decimal(22,2)")))
    return pivoted.select("category", *[F.col(m).alias("m_" + m.replace("-", "_"))
                                        for m in PIVOT_MONTHS])


MONTHLY_CATEGORY_REVENUE_PIVOT_SQL = f"""WITH {CURATED_CTES}
SELECT category, """ + ", ".join(
    f"CAST(sum(total_amount) FILTER (WHERE strftime(order_date, '%Y-%m') = '{m}') AS DECIMAL(22,2)) "
    f"AS m_{m.replace('-', '_')}" for m in PIVOT_MONTHS) + f"""
FROM sales_fact WHERE strftime(order_date, '%Y-%m') IN ({", ".join(repr(m) for m in PIVOT_MONTHS)})
GROUP BY category
"""


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per category, products whose revenue ranks <= ``n`` (rank with gaps,
    ties kept). Revenue is summed per product first; the window then holds at
    most one row per product of the category."""
    revenue = (retail.sales_fact(spark, data_dir).groupBy("category", "product_id")
               .agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    ranked = revenue.withColumn("rank", F.rank().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"))).cast("int"))
    return ranked.where(F.col("rank") <= n)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {CURATED_CTES},
r AS (SELECT category, product_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
      FROM sales_fact GROUP BY category, product_id),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 3
"""


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric sales column,
    all computed in one aggregation pass and then unpivoted to one row per
    column."""
    sales = retail.sales_fact(spark, data_dir)
    aggs = []
    for c in PROFILE_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = sales.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__stddev").alias("stddev"),
                              F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max")) for c in PROFILE_COLUMNS])
    return wide.select(F.inline(rows))


ORDER_PROFILE_SQL = f"WITH {CURATED_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM sales_fact" for c in PROFILE_COLUMNS)


def products_in_both_years(spark: SparkSession, data_dir: str,
                           first_year: int = 2025, second_year: int = 2026) -> DataFrame:
    """Products with at least one curated order in each of the two years."""
    year = F.year("order_date")
    return (retail.clean_orders(spark, data_dir).where(year.isin(first_year, second_year))
            .groupBy("product_id").agg(F.count_distinct(year).alias("years"))
            .where(F.col("years") == 2).select("product_id"))


PRODUCTS_IN_BOTH_YEARS_SQL = f"""WITH {CURATED_CTES}
SELECT product_id FROM clean_orders WHERE year(order_date) IN (2025, 2026)
GROUP BY product_id HAVING count(DISTINCT year(order_date)) = 2
"""


# ----------------------------------------------------------- customer views

def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated customers with no curated order (a true anti join on id)."""
    tables = retail.curated_tables(spark, data_dir)
    return (tables["customers"].join(tables["orders"].select("customer_id").distinct(),
                                     "customer_id", "left_anti")
            .select("customer_id", "first_name", "last_name", "email"))


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""WITH {CURATED_CTES}
SELECT customer_id, first_name, last_name, email FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id = c.customer_id)
"""


def loyalty_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every curated customer by loyalty points, descending,
    over the whole table. A global window would put every row in one task;
    instead the distinct point values are numbered by the range-partitioned
    position operator and joined back, salted where one value is very
    common."""
    customers = retail.clean_customers(spark, data_dir).select("customer_id", "loyalty_points")
    values = customers.select("loyalty_points").distinct()
    ranks = with_positions(values, [F.desc("loyalty_points")], "pos").select(
        "loyalty_points", (F.col("pos") + 1).cast("int").alias("rank"))
    return (skew_safe_join(customers, ranks, ["loyalty_points"])
            .select("customer_id", "loyalty_points", "rank"))


LOYALTY_DENSE_RANK_SQL = f"""WITH {CURATED_CTES}
SELECT customer_id, loyalty_points,
       CAST(dense_rank() OVER (ORDER BY loyalty_points DESC) AS INTEGER) AS rank
FROM clean_customers
"""


# ------------------------------------------------------- raw export quality

def _normalised_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    email = F.lower(F.trim(F.col("email")))
    return (retail.raw_customers(spark, data_dir).select(email.alias("email"))
            .where(F.col("email").isNotNull() & (F.col("email") != "") & (F.col("email") != "null")))


def email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalised_emails(spark, data_dir).groupBy("email").agg(F.count(F.lit(1)).alias("count"))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails on more than one raw customer row, with counts."""
    return email_counts(spark, data_dir).where(F.col("count") > 1)


def single_use_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails on exactly one raw customer row."""
    return email_counts(spark, data_dir).where(F.col("count") == 1).select("email")


_EMAILS_SQL = """WITH e AS (SELECT lower(trim(email)) AS email FROM shop_customers),
c AS (SELECT email, count(*) AS count FROM e WHERE email IS NOT NULL AND email <> '' AND email <> 'null'
      GROUP BY email)
"""
DUPLICATE_EMAILS_SQL = _EMAILS_SQL + "SELECT email, count FROM c WHERE count > 1"
SINGLE_USE_EMAILS_SQL = _EMAILS_SQL + "SELECT email FROM c WHERE count = 1"


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows and distinct products per trimmed customer id text
    (null and empty form ''). The distinct count is planned as an aggregate
    on (customer, product) first, so the wholesale customer is spread out."""
    raw = retail.raw_orders(spark, data_dir)
    cid = F.coalesce(F.trim(F.col("customer_id")), F.lit(""))
    pid = F.upper(F.trim(F.col("product_id")))
    return (raw.select(cid.alias("customer_id"), F.when(pid != "", pid).alias("pid"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.count_distinct("pid").alias("num_products")))


ORDERS_PER_CUSTOMER_SQL = """
SELECT coalesce(trim(customer_id), '') AS customer_id, count(*) AS num_rows,
       count(DISTINCT nullif(upper(trim(product_id)), '')) AS num_products
FROM shop_orders GROUP BY 1
"""


def rejected_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows, unchanged and with repeats, whose trimmed id is not an
    integer equal to a curated order id."""
    raw = retail.raw_orders(spark, data_dir)
    kept = retail.clean_orders(spark, data_dir).select(F.col("order_id").alias("_kept_id"))
    parsed = raw.withColumn("_id", F.when(F.trim("order_id").rlike(r"^[+-]?[0-9]+\z"),
                                          F.trim("order_id").try_cast("bigint")))
    return (parsed.join(kept, parsed["_id"] == kept["_kept_id"], "left_anti")
            .select(*retail.ORDER_COLUMNS))


REJECTED_ORDER_ROWS_SQL = f"""WITH {CURATED_CTES}
SELECT s.* FROM shop_orders s
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o
                  WHERE o.order_id = CASE WHEN regexp_full_match(trim(s.order_id), '[+-]?[0-9]+')
                                          THEN TRY_CAST(trim(s.order_id) AS BIGINT) END)
"""


def retail_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each curation step, one row per entity. Clean and
    orphan orders are counted in one pass over the key-checked orders; each
    count is a one-row aggregate, stacked as (entity, measure, value) and
    folded into columns by one small grouping."""
    customers = retail.clean_customers(spark, data_dir)
    products = retail.clean_products(spark, data_dir)
    raw = retail.raw_orders(spark, data_dir)
    checked = retail.orders_with_key_checks(retail.orders_passing_field_rules(raw), customers, products)
    resolved = F.col("customer_ok") & F.col("product_ok")
    order_counts = checked.agg(F.count(F.when(resolved, 1)).alias("clean_rows"),
                               F.count(F.when(~resolved, 1)).alias("orphan_rows"))
    parts = [order_counts.select(F.inline(F.array(*[
        F.struct(F.lit("orders").alias("entity"), F.lit(m).alias("measure"), F.col(m).alias("value"))
        for m in ("clean_rows", "orphan_rows")])))]
    for entity, measure, df in (("customers", "raw_rows", read_table(spark, data_dir, "shop_customers")),
                                ("customers", "clean_rows", customers),
                                ("products", "raw_rows", read_table(spark, data_dir, "shop_products")),
                                ("products", "clean_rows", products),
                                ("orders", "raw_rows", raw)):
        parts.append(df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(entity).alias("entity"), F.lit(measure).alias("measure"), "value"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)

    def pick(measure: str):
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col("value"))),
                          F.lit(0)).cast("bigint").alias(measure)

    return stacked.groupBy("entity").agg(pick("raw_rows"), pick("clean_rows"), pick("orphan_rows"))


RETAIL_REJECTION_REPORT_SQL = f"""WITH {CURATED_CTES}
SELECT 'customers' AS entity, (SELECT count(*) FROM shop_customers) AS raw_rows,
       (SELECT count(*) FROM clean_customers) AS clean_rows, 0 AS orphan_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM clean_products), 0
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM o_field_ok WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
                                           OR product_id NOT IN (SELECT product_id FROM clean_products))
"""


# ------------------------------------------------------------ repeat purchases

def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated order with the date of the same customer's previous order
    (by order date, then order id) and the days in between; null for a
    customer's first order. The previous order is found per (customer, day,
    order-id block) with a per-bucket summary carried across buckets, so a
    wholesale customer's history is spread over many tasks instead of one
    window."""
    from quarry.operators.windows import neighbour_values
    orders = retail.clean_orders(spark, data_dir).select("order_id", "customer_id", "order_date")
    bucket = F.struct(F.col("order_date").alias("d"), F.floor(F.col("order_id") / 1_000_000).alias("b"))
    prev = neighbour_values(orders.withColumn("_bucket", bucket), "customer_id", "_bucket",
                            "order_id", "order_date", prev_name="prev_order_date", next_name=None)
    return prev.select("order_id", "customer_id", "order_date", "prev_order_date",
                       F.datediff("order_date", "prev_order_date").alias("days_since_prev"))


CUSTOMER_ORDER_GAPS_SQL = f"""WITH {CURATED_CTES},
g AS (SELECT order_id, customer_id, order_date,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date
      FROM clean_orders)
SELECT order_id, customer_id, order_date, prev_order_date,
       CAST(date_diff('day', prev_order_date, order_date) AS INTEGER) AS days_since_prev FROM g
"""


# ------------------------------------------------ skewed customers, slow stock

def salted_key_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and different products per customer. Rows are first counted per customer and
    product, which spreads a dominant customer over its products; the second stage sees one
    row per pair. Raises ``ValueError`` if the plain aggregate differs."""
    orders = materialize(retail.clean_orders(spark, data_dir).select("customer_id", "product_id"),
                         fresh_path(spark, "salted_key_aggregate"))
    pairs = orders.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    staged = pairs.groupBy("customer_id").agg(F.sum("n").alias("num_orders"),
                                              F.count("product_id").alias("num_products"))
    plain = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_orders"),
                                              F.count_distinct("product_id").alias("num_products"))
    if not staged.exceptAll(plain).unionByName(plain.exceptAll(staged)).isEmpty():
        raise ValueError("the staged aggregate differs from the plain one")
    return staged


SALTED_KEY_AGGREGATE_SQL = f"""WITH {CURATED_CTES}
SELECT customer_id, count(*) AS num_orders, count(DISTINCT product_id) AS num_products
FROM clean_orders GROUP BY customer_id
"""


def slow_moving_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalog products with the fewest units sold, unsold ones included, ties by
    product id, with the stock still held."""
    tables = retail.curated_tables(spark, data_dir)
    sold = tables["orders"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    slowest = (tables["products"].select("product_id", "product_name", "stock_quantity")
               .join(sold, "product_id", "left")
               .withColumn("units_sold", F.coalesce("units", F.lit(0)).cast("bigint"))
               .orderBy("units_sold", "product_id").limit(k))
    rank = F.row_number().over(Window.orderBy("units_sold", "product_id"))  # over k rows
    return slowest.select(rank.alias("rank"), "product_id", "product_name", "stock_quantity", "units_sold")


SLOW_MOVING_PRODUCTS_SQL = f"""WITH {CURATED_CTES},
sold AS (SELECT product_id, sum(quantity) AS units FROM clean_orders GROUP BY product_id),
ranked AS (SELECT p.product_id, p.product_name, p.stock_quantity,
                  CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold
           FROM clean_products p LEFT JOIN sold s ON p.product_id = s.product_id)
SELECT CAST(row_number() OVER (ORDER BY units_sold, product_id) AS INTEGER) AS rank, *
FROM ranked ORDER BY units_sold, product_id LIMIT 10
"""
