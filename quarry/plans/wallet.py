"""Wallet transaction jobs: running totals, previous and next amounts, and a
seven-day rolling mean per account.

Input: ``wallet_txns(txn_id, account, day, amount)`` where ``day`` is a month
abbreviation and a day of month (``Jan1``, ``feb05``) in the year 2026.
Window work is split by calendar day (see ``quarry.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.windows import day_range_aggregates, exact_mean, neighbour_values
from quarry.session import fresh_path
from quarry.sinks.tables import append_rows, create_table
from quarry.sources.tables import read_table

# Month abbreviations in calendar order (matched in any letter case).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
YEAR = 2026
DAY_TEXT = r"^([A-Za-z]{3})([0-9]{1,2})\z"


def txn_date(year: int = YEAR) -> Column:
    """The date that ``day`` names; null if it is empty or not a real date."""
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                                F.lower(F.regexp_extract("day", DAY_TEXT, 1)))
    day_no = F.regexp_extract("day", DAY_TEXT, 2)
    iso = F.format_string("%04d-%02d-%02d", F.lit(year), month_no.cast("int"),
                          day_no.try_cast("int"))
    return F.when(F.col("day").rlike(DAY_TEXT) & (month_no > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def with_txn_date(txns: DataFrame, year: int = YEAR) -> DataFrame:
    """Add ``txn_date``; rows whose day is empty or not a real date drop."""
    return txns.withColumn("txn_date", txn_date(year)).where(F.col("txn_date").isNotNull())


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_txn_date(read_table(spark, data_dir, "wallet_txns")).select(
        "txn_id", "account", "txn_date", "amount")


def wallet_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: sum of the account's non-null amounts dated on or
    before its date (same-date rows share the value)."""
    txns = _txns(spark, data_dir)
    totals = day_range_aggregates(txns, "account", "txn_date", "amount", None)
    return (txns.join(totals, ["account", "txn_date"])
            .select("txn_id", "account", "txn_date", "amount",
                    F.col("_range_sum").cast("bigint").alias("running_total")))


def wallet_rolling_mean_7d(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per transaction: mean of the account's non-null amounts dated within
    the last ``days`` calendar days including its own, half-up to 2 places."""
    txns = _txns(spark, data_dir)
    ranges = day_range_aggregates(txns, "account", "txn_date", "amount", days - 1)
    return (txns.join(ranges, ["account", "txn_date"])
            .select("txn_id", "account", "txn_date", "amount",
                    exact_mean(F.col("_range_sum"), F.col("_range_count")).alias("rolling_mean")))


# Transactions per id block: buckets are (date, id block), which follows the
# (date, id) order, so even one account's busiest day is split into blocks.
ID_BLOCK = 1_000_000


def _with_bucket(txns: DataFrame) -> DataFrame:
    return txns.withColumn("_bucket", F.struct(F.col("txn_date").alias("d"),
                                               F.floor(F.col("txn_id") / ID_BLOCK).alias("b")))


def wallet_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous amount of the account (by date, then id) and the change."""
    out = neighbour_values(_with_bucket(_txns(spark, data_dir)), "account", "_bucket", "txn_id",
                           "amount", prev_name="prev_amount", next_name=None)
    return out.select("txn_id", "account", "txn_date", "amount", "prev_amount",
                      (F.col("amount") - F.col("prev_amount")).alias("delta"))


def wallet_next_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next amount of the account (by date, then id); null for the last row."""
    out = neighbour_values(_with_bucket(_txns(spark, data_dir)), "account", "_bucket", "txn_id",
                           "amount", prev_name=None, next_name="next_amount")
    return out.select("txn_id", "account", "txn_date", "amount", "next_amount")


_TXNS_SQL = r"""WITH p AS (
  SELECT txn_id, account, amount,
         list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                       lower(regexp_extract(day, '^([A-Za-z]{3})([0-9]{1,2})$', 1))) AS m,
         TRY_CAST(regexp_extract(day, '^([A-Za-z]{3})([0-9]{1,2})$', 2) AS INTEGER) AS d
  FROM wallet_txns),
t AS (SELECT txn_id, account, amount,
             CAST(try_strptime(printf('2026-%02d-%02d', m, d), '%Y-%m-%d') AS DATE) AS txn_date
      FROM p WHERE m IS NOT NULL AND m > 0 AND d IS NOT NULL)
"""

WALLET_RUNNING_TOTAL_SQL = _TXNS_SQL + """
SELECT txn_id, account, txn_date, amount,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY txn_date) AS BIGINT) AS running_total
FROM t WHERE txn_date IS NOT NULL
"""

WALLET_ROLLING_MEAN_7D_SQL = _TXNS_SQL + """
SELECT txn_id, account, txn_date, amount,
       CAST(round(CAST(sum(amount) OVER w AS DECIMAL(30,0)) / CAST(count(amount) OVER w AS DECIMAL(20,0)), 2) AS DOUBLE)
         AS rolling_mean
FROM t WHERE txn_date IS NOT NULL
WINDOW w AS (PARTITION BY account ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

WALLET_DAY_CHANGE_SQL = _TXNS_SQL + """
SELECT txn_id, account, txn_date, amount,
       lag(amount) OVER (PARTITION BY account ORDER BY txn_date, txn_id) AS prev_amount,
       amount - lag(amount) OVER (PARTITION BY account ORDER BY txn_date, txn_id) AS delta
FROM t WHERE txn_date IS NOT NULL
"""

WALLET_NEXT_AMOUNT_SQL = _TXNS_SQL + """
SELECT txn_id, account, txn_date, amount,
       lead(amount) OVER (PARTITION BY account ORDER BY txn_date, txn_id) AS next_amount
FROM t WHERE txn_date IS NOT NULL
"""


# -------------------------------------------------------------------- ledger

LEDGER_SCHEMA = "txn_id bigint, account string, txn_date date, amount int, month int"


def load_month(spark: SparkSession, ledger: str, txns: DataFrame, month: int) -> None:
    """Append the month's transactions that the table ``ledger`` does not hold yet, so a
    month can be loaded again. Both tables are partitioned by month, and only that month is read."""
    in_month = F.col("month") == month
    held = spark.table(ledger).where(in_month).select("txn_id")
    append_rows(spark, ledger, txns.where(in_month).join(held, "txn_id", "left_anti"))


def wallet_ledger_load(spark: SparkSession, data_dir: str, output: str | None = None,
                       namespace: str = "wallet") -> DataFrame:
    """Load the year's transactions month by month into a new ledger table; read it back.

    Transactions are dated once and stored by month below ``output`` (default: a new
    folder), so that a month's load reads that month only. Those without a real date are
    in ``quarantine`` there, unchanged.
    """
    base = output or fresh_path(spark, "wallet_ledger_load")
    raw = read_table(spark, data_dir, "wallet_txns")
    raw.where(txn_date().isNull()).write.parquet(f"{base}/quarantine")
    (with_txn_date(raw).select("txn_id", "account", "txn_date", "amount", F.month("txn_date").alias("month"))
     .write.partitionBy("month").parquet(f"{base}/dated"))
    dated = spark.read.schema(LEDGER_SCHEMA).parquet(f"{base}/dated")
    ledger = create_table(spark, namespace, "ledger", LEDGER_SCHEMA, partition_by=["month"])
    for month in range(1, 13):
        load_month(spark, ledger, dated, month)
    load_month(spark, ledger, dated, 12)  # as a retry of the last step would
    return spark.table(ledger).drop("month")


WALLET_LEDGER_SQL = """
SELECT txn_id, account, txn_date, amount FROM (
  SELECT *, CAST(try_strptime('2026 ' || day, '%Y %b%d') AS DATE) AS txn_date FROM wallet_txns)
WHERE txn_date IS NOT NULL
"""


# ---------------------------------------------------------------- statements

def monthly_account_statements(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """A statement for each account and month of the year, quiet months included: what came in and went
    out, and the balance before and after. Null amounts count as transactions but add nothing.

    Transactions are summed by account and month first, so an account is one list of at most twelve
    sums, however busy it is."""
    amount, zero = F.col("amount").cast("bigint"), F.lit(0).cast("bigint")
    monthly = _txns(spark, data_dir).groupBy("account", F.month("txn_date").alias("number")).agg(
        F.coalesce(F.sum(F.greatest(amount, zero)), zero).alias("positive"),
        F.coalesce(F.sum(F.least(amount, zero)), zero).alias("negative"), F.count(F.lit(1)).alias("n"))
    # ``greatest`` and ``least`` skip nulls, so a null amount adds 0.
    accounts = monthly.groupBy("account").agg(F.collect_list(F.struct("number", "positive", "negative", "n")).alias("sums"))
    rows = accounts.select("account", "sums", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("number"))
    before = F.aggregate(F.filter("sums", lambda m: m["number"] < F.col("number")), zero,
                         lambda total, m: total + m["positive"] + m["negative"])
    own = F.get(F.filter("sums", lambda m: m["number"] == F.col("number")), 0)
    parts = rows.select("account", F.make_date(F.lit(year), "number", F.lit(1)).alias("month"), before.alias("opening_balance"),
                        *[F.coalesce(own[c], zero).alias(c) for c in ("positive", "negative", "n")])
    return parts.select("account", "month", "opening_balance", F.col("positive").alias("positive_total"),
                        F.col("negative").alias("negative_total"),
                        (F.col("opening_balance") + F.col("positive") + F.col("negative")).alias("closing_balance"),
                        F.col("n").alias("num_txns"))


MONTHLY_ACCOUNT_STATEMENTS_SQL = _TXNS_SQL + """,
d AS (SELECT * FROM t WHERE txn_date IS NOT NULL),
g AS (SELECT account, CAST(m AS DATE) AS month FROM (SELECT DISTINCT account FROM d),
             (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS m)),
s AS (SELECT g.account, g.month,
             CAST(coalesce(sum(amount) FILTER (txn_date < month), 0) AS BIGINT) AS opening_balance,
             CAST(coalesce(sum(amount) FILTER (txn_date >= month AND txn_date < month + INTERVAL 1 MONTH AND amount > 0), 0) AS BIGINT) AS positive_total,
             CAST(coalesce(sum(amount) FILTER (txn_date >= month AND txn_date < month + INTERVAL 1 MONTH AND amount < 0), 0) AS BIGINT) AS negative_total,
             count(*) FILTER (txn_date >= month AND txn_date < month + INTERVAL 1 MONTH) AS num_txns
      FROM g JOIN d USING (account) GROUP BY 1, 2)
SELECT account, month, opening_balance, positive_total, negative_total,
       opening_balance + positive_total + negative_total AS closing_balance, num_txns FROM s
"""
