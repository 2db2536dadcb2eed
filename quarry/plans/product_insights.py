"""Products that sell together, and how many units of each will sell next.

Inputs: the raw ``shop_orders``, ``shop_customers`` and ``shop_products`` exports.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.similarity import sums_within
from quarry.plans import retail
from quarry.session import fresh_path
from quarry.sinks.files import materialize


def companions(bought: DataFrame, min_customers: int = 5, k: int = 5) -> DataFrame:
    """Up to ``k`` companions of each product: those that its buyers buy more often than all customers do.

    ``bought`` holds each ``customer_id, product_id`` once. ``lift`` says how many times more often
    than by chance both are bought; ``confidence`` is the share of the product's buyers.
    """
    one = F.lit(1)
    pairs = sums_within(bought.select(F.col("customer_id").alias("u"), F.col("product_id").alias("i"),
                                      one.alias("c"), one.alias("s"), one.alias("q")))
    pairs = (pairs.where(F.col("num_pairs") >= min_customers)
             .select(F.explode(F.array(F.struct(F.col("item_1").alias("a"), F.col("item_2").alias("b")),
                                       F.struct(F.col("item_2").alias("a"), F.col("item_1").alias("b")))).alias("pair"),
                     F.col("num_pairs").cast("bigint").alias("num_customers")))
    buyers = bought.groupBy("product_id").agg(F.count(one).alias("buyers"))
    customers = bought.select("customer_id").distinct().count()
    counted = (pairs.select(F.col("pair.a").alias("product_id"), F.col("pair.b").alias("companion_id"), "num_customers")
               .join(buyers, "product_id")
               .join(buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("others")), "companion_id"))
    by_chance = F.col("buyers").cast("double") * F.col("others")
    # For one product, this share orders companions as lift does, and equal ones stay equal.
    share = F.col("num_customers") / F.col("others")
    best = Window.partitionBy("product_id").orderBy(share.desc(), F.desc("num_customers"), "companion_id")
    return (counted.where(F.col("num_customers") * customers > F.col("buyers") * F.col("others"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "companion_id", "num_customers",
                    (F.col("num_customers") / F.col("buyers")).alias("confidence"),
                    (F.col("num_customers").cast("double") * customers / by_chance).alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str, min_customers: int = 5, k: int = 5) -> DataFrame:
    """Companions of each curated product, by name, for cross-selling. Every order status counts."""
    bought = materialize(retail.clean_orders(spark, data_dir).select("customer_id", "product_id").distinct(),
                         fresh_path(spark, "products_bought"))
    names = retail.clean_products(spark, data_dir).select(
        F.col("product_id").alias("companion_id"), F.col("product_name").alias("companion_name"))
    return companions(bought, min_customers, k).join(names, "companion_id").select(
        "product_id", "rank", "companion_id", "companion_name", "num_customers", "confidence", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + retail.CURATED_CTES + """,
bought AS (SELECT DISTINCT customer_id, product_id FROM clean_orders),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pair AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS both_n
         FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
         GROUP BY 1, 2 HAVING count(*) >= 5),
scored AS (SELECT a, b, both_n, both_n / x.n AS confidence, y.n AS others,
                  both_n * (SELECT count(DISTINCT customer_id) FROM bought) / (x.n * y.n) AS lift
           FROM pair JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY both_n / others DESC, both_n DESC, b) AS rank
           FROM scored WHERE lift > 1)
SELECT a AS product_id, rank::INTEGER AS rank, b AS companion_id, product_name AS companion_name,
       both_n AS num_customers, confidence, lift
FROM ranked JOIN clean_products ON product_id = b WHERE rank <= 5
"""


# ------------------------------------------------------------------ forecast

SPANS = (1, 3, 6, 12)  # months back over which earlier sales are averaged


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def sales_before(products: DataFrame, monthly: DataFrame, months: list[int]) -> DataFrame:
    """For each product and each of ``months``: the ``units`` sold in it and, per span, the mean units
    a month of the time before it. ``monthly`` holds ``product_id, month, units``."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS)))).alias("ahead")
    reached = (monthly.select("product_id", "month", "units", ahead)
               .withColumn("month", F.col("month") + F.col("ahead")).where(F.col("month").isin(months)))
    known = reached.groupBy("product_id", "month").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("units"))).alias("units"),
        *[(F.sum(F.when(F.col("ahead").between(1, n), F.col("units"))) / n).alias(f"mean_{n}") for n in SPANS])
    return (products.select("product_id", F.explode(F.array(*map(F.lit, months))).alias("month"))
            .join(known, ["product_id", "month"], "left").na.fill(0))


def forecast_units(products: DataFrame, monthly: DataFrame, month: int, train_months: int = 6) -> DataFrame:
    """``product_id``, ``predicted`` units in ``month`` and ``before``, those of the month before it.

    A linear model learns from the ``train_months`` before ``month`` how far the sales of a month follow
    the means before it. Later sales are never read.
    """
    assembler = VectorAssembler(inputCols=[f"mean_{n}" for n in SPANS], outputCol="features")
    rows = assembler.transform(sales_before(products, monthly.where(F.col("month") < month),
                                            list(range(month - train_months, month + 1))))
    train, ask = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
    if train.isEmpty():
        return ask.select("product_id", F.lit(0.0).alias("predicted"), F.col("mean_1").alias("before"))
    model = LinearRegression(labelCol="units", regParam=0.1, predictionCol="line").fit(train)
    return model.transform(ask).select("product_id", F.greatest("line", F.lit(0.0)).alias("predicted"),
                                       F.col("mean_1").alias("before"))


def product_demand_forecast(spark: SparkSession, data_dir: str, month: datetime.date = datetime.date(2026, 3, 1),
                            output: str | None = None) -> DataFrame:
    """Forecast units of each curated product in ``month`` and whether the stock falls short of them.

    The folder ``output`` (default: a new one) gets the ``forecast`` and its ``error``: the root mean squared
    difference from the units sold, beside that of repeating the month before.
    """
    output = output or fresh_path(spark, "demand_forecast")
    products = materialize(retail.clean_products(spark, data_dir).select("product_id", "stock_quantity"),
                           f"{output}/products")
    monthly = materialize(retail.clean_orders(spark, data_dir)
                          .groupBy("product_id", _month_number(F.col("order_date")).alias("month"))
                          .agg(F.sum("quantity").alias("units")), f"{output}/monthly_units")
    number = month.year * 12 + month.month
    sold = monthly.where(F.col("month") == number).select("product_id", F.col("units").alias("units_sold"))
    forecast = materialize(
        products.join(forecast_units(products, monthly, number), "product_id").join(sold, "product_id", "left")
        .na.fill(0, ["units_sold"]).withColumn("restock", F.col("predicted") > F.col("stock_quantity")),
        f"{output}/forecast")

    def rmse(guess: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("units_sold"), 2)))
    materialize(forecast.agg(F.count(F.lit(1)).alias("num_products"), rmse("predicted").alias("rmse"),
                             rmse("before").alias("rmse_of_month_before")), f"{output}/error")
    return forecast.select("product_id", "units_sold", "predicted", "stock_quantity", "restock")
