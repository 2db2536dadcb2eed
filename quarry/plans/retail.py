"""Retail curation: raw customer, product and order exports (every field
text) to typed, validated, deduplicated tables and a wide sales fact.

Rules, in order of application:

* customers -- empty text is null (no trimming); integer ids; ISO signup
  dates only; loyalty points as decimal(10,2); US country spellings unified;
  ``minnesota`` -> ``MN``, other states upper-cased; flag words to boolean;
  rows missing a contact or address field drop; email and phone must be
  well formed; one row per id, latest export first.
* products -- trim, empty is null; upper-case ids matching a pattern; title
  case names; money parsing with ``$`` and decimal commas; negative prices
  and costs null, negative stock 0; three date layouts; one row per id,
  lowest price first.
* orders -- identical raw rows drop; trim; ids, dates, integers and money
  parsed; closed vocabularies for status and payment; quantity, discount and
  ship-date rules; line total recomputed exactly; one row per id; customer
  and product must resolve in the cleaned tables.

One wholesale customer can place a large share of all orders. Orders are on
the left side of every join here, where adaptive execution splits such a key
over several tasks, so each raw export is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import (canonicalize, empty_to_null, nullify_tokens, parse_date,
                                       parse_decimal, parse_flag, parse_integer, title_case,
                                       trim_spaces)
from quarry.operators.dedupe import first_per_key
from quarry.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "signup_date",
                    "country", "state", "postal_code", "is_active", "loyalty_points", "city",
                    "segment", "exported_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "price", "cost",
                   "stock_quantity", "weight_kg", "created_date", "is_active"]
ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "ship_date", "quantity",
                 "unit_price", "discount_pct", "total_amount", "payment_method", "order_status"]
SALES_COLUMNS = ORDER_COLUMNS + ["first_name", "last_name", "country", "state", "loyalty_points",
                                 "product_name", "category", "brand", "cost", "customer_name",
                                 "profit"]

# Spellings of the United States that become "USA" (exact, case-sensitive).
USA_SPELLINGS = ["U.S.A.", "United States", "United States of America", "US"]

# Well-formed contact fields, kept unchanged when they match.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
PHONE_PATTERN = r"^\+?1?[-.\s]?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\z"

# Default product id shape: P and four digits.
PRODUCT_ID_PATTERN = r"^P[0-9]{4}\z"

# Order statuses that are kept, after title-casing.
ORDER_STATUSES = ["Pending", "Delivered", "Cancelled", "Returned", "Shipped"]

# Payment spellings (lower case) and the method each one means; others are null.
PAYMENT_METHODS = {
    "credit card": "Credit Card", "visa": "Credit Card", "mastercard": "Credit Card",
    "master card": "Credit Card",
    "debit": "Debit Card", "debit card": "Debit Card",
    "paypal": "PayPal", "apple pay": "Apple Pay", "google pay": "Google Pay", "cash": "Cash",
}

CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "email", "phone", "signup_date",
                     "country", "state", "postal_code", "loyalty_points"]


# ----------------------------------------------------------------- customers

def valid_customers(raw: DataFrame) -> DataFrame:
    """Typed, normalised, contactable customer rows of every export.

    Built in stages (text, then typed values) so that each parsed value is
    one column that later expressions reference, never a copied expression.
    """
    text = raw.select(*[empty_to_null(c).alias(c) for c in CUSTOMER_COLUMNS if c != "exported_at"],
                      "exported_at")
    typed = text.select(
        parse_integer("customer_id").alias("customer_id"),
        "first_name", "last_name", "email", "phone",
        F.when(F.col("signup_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               F.try_to_date("signup_date", "yyyy-MM-dd")).alias("signup_date"),
        canonicalize("country", {s: "USA" for s in USA_SPELLINGS}, keep_others=True).alias("country"),
        F.when(F.lower("state") == "minnesota", F.lit("MN")).otherwise(F.upper("state")).alias("state"),
        "postal_code",
        parse_flag("is_active").alias("is_active"),
        parse_decimal("loyalty_points").alias("loyalty_points"),
        "city", "segment", "exported_at")
    return (typed.na.drop(subset=CUSTOMER_REQUIRED)
            .where(F.col("email").rlike(EMAIL_PATTERN) & F.col("phone").rlike(PHONE_PATTERN)))


def curate_customers(raw: DataFrame) -> DataFrame:
    """Valid customers, one row per customer_id: that of the latest export."""
    return first_per_key(valid_customers(raw), ["customer_id"],
                         [F.negative(F.unix_micros("exported_at")), F.col("email")])


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated customers from the raw customer export."""
    return curate_customers(raw_customers(spark, data_dir))


# ------------------------------------------------------------------ products

def _non_negative(c):
    return F.when(c >= 0, c)


def _money_text(c: str):
    """Money text with one leading ``$`` dropped and commas read as points."""
    col = F.col(c)
    return F.translate(F.when(col.startswith("$"), F.substr(col, F.lit(2))).otherwise(col), ",", ".")


def curate_products(raw: DataFrame, id_pattern: str = PRODUCT_ID_PATTERN) -> DataFrame:
    """Typed, valid products, one row per product_id (lowest price, then
    smallest name, then smallest cost)."""
    text = raw.select(*[trim_spaces(c).alias(c) for c in PRODUCT_COLUMNS])
    staged = text.select(
        F.upper("product_id").alias("product_id"),
        title_case("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("brand").alias("brand"),
        _money_text("price").alias("price"),
        _money_text("cost").alias("cost"),
        parse_integer("stock_quantity", "int").alias("stock_quantity"),
        parse_decimal("weight_kg").alias("weight_kg"),
        parse_date("created_date").alias("created_date"),
        parse_flag("is_active").alias("is_active"))
    money = staged.select(
        "product_id", "product_name", "category", "brand",
        parse_decimal("price").alias("price"), parse_decimal("cost").alias("cost"),
        "stock_quantity", "weight_kg", "created_date", "is_active")
    typed = money.select(
        "product_id", "product_name", "category", "brand",
        _non_negative(F.col("price")).alias("price"), _non_negative(F.col("cost")).alias("cost"),
        F.when(F.col("stock_quantity") < 0, F.lit(0)).otherwise(F.col("stock_quantity"))
        .alias("stock_quantity"),
        "weight_kg", "created_date", "is_active")
    valid = (typed.where(F.col("product_id").rlike(id_pattern))
             .na.drop(subset=[c for c in PRODUCT_COLUMNS if c != "weight_kg"]))
    return first_per_key(valid, ["product_id"],
                         [F.col("price"), F.col("product_name"), F.col("cost")])


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated products from the raw product export."""
    return curate_products(read_table(spark, data_dir, "shop_products"))


# -------------------------------------------------------------------- orders

def orders_passing_field_rules(raw: DataFrame) -> DataFrame:
    """Orders after every field rule, complete, one row per order_id, before
    the customer and product keys are checked."""
    text = raw.dropDuplicates().select(*[trim_spaces(c).alias(c) for c in ORDER_COLUMNS])
    staged = text.select(
        parse_integer("order_id").alias("order_id"),
        parse_integer("customer_id").alias("customer_id"),
        F.upper("product_id").alias("product_id"),
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
        parse_integer("quantity", "int").alias("qty"),
        nullify_tokens("unit_price").alias("unit_price"),
        parse_integer("discount_pct", "int").alias("discount"),
        canonicalize("payment_method", PAYMENT_METHODS, keep_others=False,
                     case_insensitive=True).alias("payment_method"),
        title_case("order_status").alias("status_tc"))
    staged = staged.select(
        "order_id", "customer_id", "product_id", "order_date", "ship_date", "qty",
        _money_text("unit_price").alias("unit_price"),
        F.coalesce(F.col("discount"), F.lit(0)).alias("discount"),
        "payment_method",
        F.when(F.col("status_tc").isin(*ORDER_STATUSES), F.col("status_tc")).alias("order_status"))
    ruled = staged.select(
        "order_id", "customer_id", "product_id", "order_date",
        F.when(F.col("ship_date") >= F.col("order_date"), F.col("ship_date")).alias("ship_date"),
        F.when((F.col("qty") > 0) | ((F.col("qty") == 0) & (F.col("order_status") == "Cancelled")),
               F.col("qty")).alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        F.when(F.col("discount").between(0, 100), F.col("discount")).alias("discount_pct"),
        "payment_method", "order_status")
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
             * (F.lit(100) - F.col("discount_pct")).cast("decimal(3,0)"))
    total = F.round(gross / F.lit(100).cast("decimal(3,0)"), 2).try_cast("decimal(12,2)")
    complete = (ruled.withColumn("unit_price", _non_negative(F.col("unit_price")))
                .withColumn("total_amount", total)
                .select(*ORDER_COLUMNS).na.drop())
    return first_per_key(complete, ["order_id"], [F.col("order_status"), F.col("payment_method")])


def orders_with_key_checks(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``customer_ok`` and ``product_ok``: whether each key resolves.
    Customers and products are unique per key, so no order is repeated."""
    cust = customers.select("customer_id", F.lit(True).alias("customer_ok"))
    prod = products.select("product_id", F.lit(True).alias("product_ok"))
    return (orders.join(cust, "customer_id", "left").join(prod, "product_id", "left")
            .select(*ORDER_COLUMNS, F.coalesce("customer_ok", F.lit(False)).alias("customer_ok"),
                    F.coalesce("product_ok", F.lit(False)).alias("product_ok")))


def curate_orders(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid orders whose customer and product both resolve."""
    return (orders_passing_field_rules(raw)
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi")
            .select(*ORDER_COLUMNS))


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated orders, with keys checked against curated customers and products."""
    return curate_orders(raw_orders(spark, data_dir), clean_customers(spark, data_dir),
                         clean_products(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders passing every field rule whose customer or product does not
    resolve, with the reason: ``customer``, ``product`` or ``both``."""
    checked = orders_with_key_checks(orders_passing_field_rules(raw_orders(spark, data_dir)),
                                     clean_customers(spark, data_dir), clean_products(spark, data_dir))
    reason = (F.when(~F.col("customer_ok") & ~F.col("product_ok"), "both")
              .when(~F.col("customer_ok"), "customer").otherwise("product"))
    return (checked.where(~(F.col("customer_ok") & F.col("product_ok")))
            .select("order_id", "customer_id", "product_id", reason.alias("reason")))


# --------------------------------------------------------------------- sales

def build_sales_fact(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with customer and product attributes, full name and profit
    (exact decimals, half-up to 2 places).

    ``orders`` may be the curated orders or the orders that passed the field
    rules: the two inner joins keep exactly the orders whose customer and
    product resolve, which is the final key check of the curated orders.
    Customers and products are unique per key, so no order is repeated.
    """
    cust = customers.select("customer_id", "first_name", "last_name", "country", "state",
                            "loyalty_points")
    prod = products.select("product_id", "product_name", "category", "brand", "cost")
    wide = orders.join(cust, "customer_id").join(prod, "product_id")
    profit = F.round(F.col("total_amount") - F.col("quantity").cast("decimal(10,0)") * F.col("cost"), 2)
    return wide.select(
        *ORDER_COLUMNS, "first_name", "last_name", "country", "state", "loyalty_points",
        "product_name", "category", "brand", "cost",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        profit.try_cast("decimal(12,2)").alias("profit"))


def curated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four curated tables, as lazy plans over the raw exports."""
    customers = clean_customers(spark, data_dir)
    products = clean_products(spark, data_dir)
    raw = raw_orders(spark, data_dir)
    return {"customers": customers, "products": products,
            "orders": curate_orders(raw, customers, products),
            "sales": build_sales_fact(orders_passing_field_rules(raw), customers, products)}


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sales table over curated orders, customers and products."""
    return curated_tables(spark, data_dir)["sales"]


# ------------------------------------------------- results stated in SQL
# The same curation in plain SQL over the raw exports, used by the tests. Where
# the stated preference order ties, both sides fall back to the whole row in
# column order (nulls first), so the chosen row is the same.

_TITLE = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"
_DEC = ("CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        "THEN TRY_CAST({x} AS DECIMAL(10,2)) END")
_MONEY = _DEC.replace("{x}", "replace(CASE WHEN starts_with({x}, '$') THEN {x}[2:] ELSE {x} END, ',', '.')")
_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"
_FLAG = ("CASE WHEN lower({x}) IN ('true','yes','y','1') THEN true "
         "WHEN lower({x}) IN ('false','no','n','0') THEN false END")
_DATE3 = ("coalesce("
          "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END, "
          "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) END, "
          "CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)")


def _f(template: str, **kw: str) -> str:
    return template.replace("{x}", kw["x"]).replace("{t}", kw.get("t", "BIGINT")).replace("{{", "{").replace("}}", "}")


CURATED_CTES = f"""
c_typed AS (
  SELECT {_f(_INT, x="nullif(customer_id, '')")} AS customer_id,
         nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
         nullif(email, '') AS email, nullif(phone, '') AS phone,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         CASE WHEN country IN ('U.S.A.', 'United States', 'United States of America', 'US') THEN 'USA'
              ELSE nullif(country, '') END AS country,
         CASE WHEN lower(nullif(state, '')) = 'minnesota' THEN 'MN' ELSE upper(nullif(state, '')) END AS state,
         nullif(postal_code, '') AS postal_code,
         {_f(_FLAG, x="nullif(is_active, '')")} AS is_active,
         {_f(_DEC, x="nullif(loyalty_points, '')")} AS loyalty_points,
         nullif(city, '') AS city, nullif(segment, '') AS segment, exported_at
  FROM shop_customers),
clean_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, email,
                                  customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, signup_date NULLS FIRST, country NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, is_active NULLS FIRST, loyalty_points NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, exported_at NULLS FIRST) AS rn
    FROM c_typed
    WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND email IS NOT NULL AND phone IS NOT NULL AND signup_date IS NOT NULL
      AND country IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
      AND loyalty_points IS NOT NULL
      AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')
      AND regexp_full_match(phone, '\\+?1?[-.\\s]?\\(?\\d{{3}}\\)?[-.\\s]?\\d{{3}}[-.\\s]?\\d{{4}}'))
  WHERE rn = 1),
p_trim AS (
  SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_name), '') AS product_name,
         nullif(trim(category), '') AS category, nullif(trim(brand), '') AS brand,
         nullif(trim(price), '') AS price, nullif(trim(cost), '') AS cost,
         nullif(trim(stock_quantity), '') AS stock_quantity, nullif(trim(weight_kg), '') AS weight_kg,
         nullif(trim(created_date), '') AS created_date, nullif(trim(is_active), '') AS is_active
  FROM shop_products),
p_typed AS (
  SELECT upper(product_id) AS product_id,
         {_f(_TITLE, x="product_name")} AS product_name,
         {_f(_TITLE, x="category")} AS category,
         {_f(_TITLE, x="brand")} AS brand,
         CASE WHEN {_f(_MONEY, x="price")} >= 0 THEN {_f(_MONEY, x="price")} END AS price,
         CASE WHEN {_f(_MONEY, x="cost")} >= 0 THEN {_f(_MONEY, x="cost")} END AS cost,
         CASE WHEN {_f(_INT, x="stock_quantity", t="INTEGER")} < 0 THEN 0
              ELSE {_f(_INT, x="stock_quantity", t="INTEGER")} END AS stock_quantity,
         {_f(_DEC, x="weight_kg")} AS weight_kg,
         {_f(_DATE3, x="created_date")} AS created_date,
         {_f(_FLAG, x="is_active")} AS is_active
  FROM p_trim),
clean_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price, product_name, cost,
                                  product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST, price NULLS FIRST, cost NULLS FIRST, stock_quantity NULLS FIRST, weight_kg NULLS FIRST, created_date NULLS FIRST, is_active NULLS FIRST) AS rn
    FROM p_typed
    WHERE regexp_full_match(product_id, 'P[0-9]{{4}}') AND product_name IS NOT NULL
      AND category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND cost IS NOT NULL
      AND stock_quantity IS NOT NULL AND created_date IS NOT NULL AND is_active IS NOT NULL)
  WHERE rn = 1),
o_trim AS (
  SELECT nullif(trim(order_id), '') AS order_id, nullif(trim(customer_id), '') AS customer_id,
         nullif(trim(product_id), '') AS product_id, nullif(trim(order_date), '') AS order_date,
         nullif(trim(ship_date), '') AS ship_date, nullif(trim(quantity), '') AS quantity,
         CASE WHEN upper(trim(unit_price)) IN ('N/A', 'NA', 'NULL', 'NONE') THEN NULL
              ELSE nullif(trim(unit_price), '') END AS unit_price,
         nullif(trim(discount_pct), '') AS discount_pct,
         nullif(trim(payment_method), '') AS payment_method,
         nullif(trim(order_status), '') AS order_status
  FROM (SELECT DISTINCT * FROM shop_orders)),
o_parsed AS (
  SELECT {_f(_INT, x="order_id")} AS order_id, {_f(_INT, x="customer_id")} AS customer_id,
         upper(product_id) AS product_id,
         {_f(_DATE3, x="order_date")} AS order_date, {_f(_DATE3, x="ship_date")} AS ship_date,
         {_f(_INT, x="quantity", t="INTEGER")} AS qty,
         CASE WHEN {_f(_MONEY, x="unit_price")} >= 0 THEN {_f(_MONEY, x="unit_price")} END AS unit_price,
         coalesce({_f(_INT, x="discount_pct", t="INTEGER")}, 0) AS disc,
         CASE lower(payment_method)
           WHEN 'credit card' THEN 'Credit Card' WHEN 'visa' THEN 'Credit Card'
           WHEN 'mastercard' THEN 'Credit Card' WHEN 'master card' THEN 'Credit Card'
           WHEN 'debit' THEN 'Debit Card' WHEN 'debit card' THEN 'Debit Card'
           WHEN 'paypal' THEN 'PayPal' WHEN 'apple pay' THEN 'Apple Pay'
           WHEN 'google pay' THEN 'Google Pay' WHEN 'cash' THEN 'Cash' END AS payment_method,
         CASE WHEN {_f(_TITLE, x="order_status")} IN ('Pending', 'Delivered', 'Cancelled', 'Returned', 'Shipped')
              THEN {_f(_TITLE, x="order_status")} END AS order_status
  FROM o_trim),
o_rules AS (
  SELECT order_id, customer_id, product_id, order_date,
         CASE WHEN ship_date >= order_date THEN ship_date END AS ship_date,
         CASE WHEN qty > 0 OR (qty = 0 AND order_status = 'Cancelled') THEN qty END AS quantity,
         unit_price,
         CASE WHEN disc BETWEEN 0 AND 100 THEN disc END AS discount_pct,
         payment_method, order_status
  FROM o_parsed),
o_total AS (
  SELECT order_id, customer_id, product_id, order_date, ship_date, quantity, unit_price, discount_pct,
         TRY_CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * CAST(100 - discount_pct AS DECIMAL(3,0))
                        / CAST(100 AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) AS total_amount,
         payment_method, order_status
  FROM o_rules),
o_field_ok AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status, payment_method,
                                  order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, discount_pct NULLS FIRST, total_amount NULLS FIRST, payment_method NULLS FIRST, order_status NULLS FIRST) AS rn
    FROM o_total
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND order_date IS NOT NULL AND ship_date IS NOT NULL AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND discount_pct IS NOT NULL AND total_amount IS NOT NULL
      AND payment_method IS NOT NULL AND order_status IS NOT NULL)
  WHERE rn = 1),
clean_orders AS (
  SELECT * FROM o_field_ok
  WHERE customer_id IN (SELECT customer_id FROM clean_customers)
    AND product_id IN (SELECT product_id FROM clean_products)),
sales_fact AS (
  SELECT o.*, c.first_name, c.last_name, c.country, c.state, c.loyalty_points,
         p.product_name, p.category, p.brand, p.cost,
         c.first_name || ' ' || c.last_name AS customer_name,
         CAST(round(o.total_amount - CAST(o.quantity AS DECIMAL(10,0)) * p.cost, 2) AS DECIMAL(12,2)) AS profit
  FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_products p ON o.product_id = p.product_id)
"""

CLEAN_CUSTOMERS_SQL = f"WITH {CURATED_CTES} SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = f"WITH {CURATED_CTES} SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = f"WITH {CURATED_CTES} SELECT * FROM clean_orders"
SALES_FACT_SQL = f"WITH {CURATED_CTES} SELECT * FROM sales_fact"
ORPHAN_ORDERS_SQL = f"""WITH {CURATED_CTES}
SELECT order_id, customer_id, product_id,
       CASE WHEN c_miss AND p_miss THEN 'both' WHEN c_miss THEN 'customer' ELSE 'product' END AS reason
FROM (SELECT *, customer_id NOT IN (SELECT customer_id FROM clean_customers) AS c_miss,
             product_id NOT IN (SELECT product_id FROM clean_products) AS p_miss FROM o_field_ok)
WHERE c_miss OR p_miss
"""
