"""Customers over time: every version of their record, how many keep ordering, and which
accounts belong together.

Inputs: the raw ``shop_customers``, ``shop_orders`` and ``shop_products`` exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dedupe import first_per_key
from quarry.operators.linked_groups import linked_groups
from quarry.plans import retail
from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sinks.tables import publish_table

NAMESPACE = "retail"


def customer_versions(rows: DataFrame) -> DataFrame:
    """Versions of each customer with their ``valid_from``, ``valid_to`` (null: still valid)
    and ``is_current``.

    ``rows`` are valid customer rows of any number of exports. An export counts once per
    customer, by its smallest email. Only a change of some column starts a new version. A
    customer's window holds one row per export, however often the exports repeat it.
    """
    facts = [c for c in rows.columns if c != "exported_at"]
    history = Window.partitionBy("customer_id").orderBy("exported_at")
    record = F.struct(*facts)
    once = first_per_key(rows, ["customer_id", "exported_at"], [F.col("email")])
    changes = (once.withColumn("_changed", ~record.eqNullSafe(F.lag(record).over(history)))
               .where("_changed").withColumn("valid_to", F.lead("exported_at").over(history)))
    return changes.select(*facts, F.col("exported_at").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def customer_history(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """All versions of all customers, published as a table and read back."""
    versions = customer_versions(retail.valid_customers(retail.raw_customers(spark, data_dir)))
    return spark.table(publish_table(versions, namespace, "customer_history"))


CUSTOMER_HISTORY_SQL = "WITH " + retail.CURATED_CTES + r""",
once AS (SELECT * FROM c_typed
         WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
           AND email IS NOT NULL AND phone IS NOT NULL AND signup_date IS NOT NULL AND country IS NOT NULL
           AND state IS NOT NULL AND postal_code IS NOT NULL AND loyalty_points IS NOT NULL
           AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
           AND regexp_full_match(phone, '\+?1?[-.\s]?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}')
         QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY email,
             first_name, last_name, phone, signup_date, country, state, postal_code,
             is_active NULLS FIRST, loyalty_points, city NULLS FIRST, segment NULLS FIRST) = 1),
record AS (SELECT *, row(first_name, last_name, email, phone, signup_date, country, state, postal_code,
                         is_active, loyalty_points, city, segment)::VARCHAR AS facts FROM once),
changed AS (SELECT * FROM record QUALIFY facts IS DISTINCT FROM
            lag(facts) OVER (PARTITION BY customer_id ORDER BY exported_at)),
version AS (SELECT * EXCLUDE (facts, exported_at), exported_at AS valid_from,
                   lead(exported_at) OVER (PARTITION BY customer_id ORDER BY exported_at) AS valid_to FROM changed)
SELECT *, valid_to IS NULL AS is_current FROM version
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered then, and their
    share of the cohort. Months without such an order have no row."""
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))  # a row per month ordered in
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of customers by the month of their first curated order."""
    return cohort_retention(retail.clean_orders(spark, data_dir)).select(
        "cohort_month", "months_since", "active_customers", "cohort_size", "retention")


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + retail.CURATED_CTES + """,
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM clean_orders),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS active_customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohort USING (customer_id) JOIN size USING (cohort_month) GROUP BY 1, 2
"""


# ------------------------------------------------- orders with their time's customer details

DETAILS = ["email", "is_active", "loyalty_points", "city", "segment", "valid_from"]


def with_version_of_day(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with its customer's details as of its ``order_date``, and ``known_then``: the latest
    version that began on or before that day, or the first one, with false, if all began later.

    A customer's versions travel as one short list, so each order meets one row however many
    versions there are, and a customer with very many orders is split like any other hot key."""
    version = F.struct("valid_from", *[c for c in DETAILS if c != "valid_from"])
    by_customer = versions.groupBy("customer_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    day = F.date_from_unix_date
    begun = F.filter("versions", lambda v: day(F.floor(F.unix_seconds(v["valid_from"]) / 86400).cast("int")) <= F.col("order_date"))
    return (orders.join(by_customer, "customer_id").withColumn("begun", F.size(begun))
            .withColumn("version", F.get("versions", F.greatest(F.col("begun") - 1, F.lit(0))))
            .select(*orders.columns, *[F.col(f"version.{c}").alias(c) for c in DETAILS], (F.col("begun") > 0).alias("known_then")))


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated orders with the customer details that were valid when they were placed, so that reports
    on past sales don't change when a customer moves."""
    versions = customer_versions(retail.valid_customers(retail.raw_customers(spark, data_dir)))
    orders = retail.clean_orders(spark, data_dir).select("order_id", "customer_id", "order_date", "total_amount")
    return with_version_of_day(orders, versions)


POINT_IN_TIME_SALES_SQL = f"""WITH {retail.CURATED_CTES}, h AS ({CUSTOMER_HISTORY_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
       h.email, h.is_active, h.loyalty_points, h.city, h.segment, h.valid_from,
       CAST(h.valid_from AS DATE) <= o.order_date AS known_then
FROM clean_orders o JOIN h USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY known_then DESC,
  CASE WHEN known_then THEN -epoch_us(h.valid_from) ELSE epoch_us(h.valid_from) END) = 1
"""


# ------------------------------------------------------------ accounts of one household or person

def linked_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id``, ``group_id`` (the smallest id of the group) and ``group_size`` of each customer.
    Equal emails, whatever their case, and equal last ten phone digits link accounts; links carry on."""
    digits = F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10))
    contacts = customers.select("customer_id", F.explode(F.array(
        F.concat(F.lit("email "), F.lower("email")), F.concat(F.lit("phone "), digits))).alias("contact"))
    roots = linked_groups(contacts, "customer_id", "contact").hint("merge")  # as many rows as customers: not for the driver
    grouped = (customers.select("customer_id").join(roots, "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes.hint("merge"), "group_id").select("customer_id", "group_id", "group_size")


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated customers with the group of accounts that they belong to, so that one person or
    household counts once."""
    customers = retail.clean_customers(spark, data_dir).select("customer_id", "email", "phone")
    return linked_accounts(materialize(customers, fresh_path(spark, "account_contacts")))


LINKED_CUSTOMER_ACCOUNTS_SQL = "WITH RECURSIVE " + retail.CURATED_CTES + r""",
contact AS (SELECT customer_id, 'email ' || lower(email) AS contact FROM clean_customers
            UNION SELECT customer_id, 'phone ' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM clean_customers),
link AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contact a JOIN contact b USING (contact)),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""
