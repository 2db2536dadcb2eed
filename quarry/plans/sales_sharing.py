"""Curated sales for others: nested JSON documents, and SQL reports over the curated tables.

Inputs: the raw ``shop_customers``, ``shop_orders`` and ``shop_products`` exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.session import fresh_path
from quarry.sources.sql import sql

# The objects of a sales document: each field and the sales column it holds.
DOCUMENT = {
    "order": {"id": "order_id", "date": "order_date", "total": "total_amount"},
    "customer": {"id": "customer_id", "name": "customer_name", "state": "state"},
    "product": {"id": "product_id", "name": "product_name", "category": "category"},
}
# Documents span several lines; an empty line, which no JSON value can hold, parts them.
# Readers can thus split large files.
BETWEEN_DOCUMENTS = "\n\n"


def write_documents(sales: DataFrame, path: str) -> None:
    """Write one nested, indented JSON document per sale."""
    def nested(fields: dict[str, str]) -> Column:
        return F.struct(*[F.col(column).alias(name) for name, column in fields.items()])

    (sales.select(*[nested(fields).alias(parent) for parent, fields in DOCUMENT.items()])
     .write.option("pretty", True).option("lineSep", BETWEEN_DOCUMENTS).json(path))


def read_documents(spark: SparkSession, path: str, between: str = BETWEEN_DOCUMENTS) -> DataFrame:
    """Read sales documents and flatten each field to a column ``parent_child``.

    ``between`` parts the documents; give a line break for files of one document per line."""
    types = {"order_id": "bigint", "order_date": "date", "order_total": "decimal(12,2)", "customer_id": "bigint"}
    schema = ", ".join(
        f"`{parent}` struct<" + ", ".join(f"`{name}`: {types.get(f'{parent}_{name}', 'string')}" for name in fields)
        + ">" for parent, fields in DOCUMENT.items())
    documents = spark.read.schema(schema).option("lineSep", between).json(path)
    return documents.select(*[F.col(f"{parent}.{name}").alias(f"{parent}_{name}")
                              for parent, fields in DOCUMENT.items() for name in fields])


def sales_documents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every curated sale as a document to ``output`` (default: a new folder) and
    return the documents read back and flattened."""
    path = output or fresh_path(spark, "sales_documents")
    write_documents(retail.sales_fact(spark, data_dir), path)
    return read_documents(spark, path)


SALES_DOCUMENTS_SQL = "WITH " + retail.CURATED_CTES + """
SELECT order_id, order_date, total_amount AS order_total, customer_id, customer_name, state AS customer_state,
       product_id, product_name, category AS product_category
FROM sales_fact
"""


SALES_BY_STATE_AND_CATEGORY = """
SELECT state, category, count(*) AS num_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM sales GROUP BY ROLLUP (state, category)
"""


def curated_sql_report(spark: SparkSession, data_dir: str, query: str = SALES_BY_STATE_AND_CATEGORY) -> DataFrame:
    """The rows of any SQL ``query`` over ``customers``, ``products``, ``orders`` and ``sales``.

    The names are temporary views of the session. Only tables that the query names are
    computed. By default: sales per state and category, with subtotals."""
    tables = retail.curated_tables(spark, data_dir)
    return sql(spark, query, **{name: tables[name] for name in ("customers", "products", "orders", "sales")})


CURATED_SQL_REPORT_SQL = ("WITH " + retail.CURATED_CTES + ", sales AS (SELECT * FROM sales_fact)"
                          + SALES_BY_STATE_AND_CATEGORY)
