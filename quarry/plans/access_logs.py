"""Web access-log jobs: parsing with quarantine, request counts, sessions,
approximate distinct ips and response-size quantiles, per-file audit.

Input: ``access_log(log_file, value)``, one raw combined-log-format line per
row: ``ip ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD path proto" status
bytes "referer" "agent"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import field_at, fields
from quarry.operators.sessions import number_sessions, session_parts, sessionize
from quarry.session import fresh_path
from quarry.sources.tables import read_table

# A whole line in combined log format; SP is exactly one space.
ACCESS_LINE_PATTERN = (
    r'^[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
    r'"[A-Z]+ [^ ]+ [^ ]+" [0-9]{3} ([0-9]+|-) "[^"]*" "[^"]*"\z')
QUOTED_TAIL = r'^"([^"]*)" "([^"]*)"\z'

REQUEST_COLUMNS = ["log_file", "ip", "remote_user", "ts", "method", "path", "protocol",
                   "status", "bytes", "referer", "agent"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _drop_last(c: Column) -> Column:
    return F.substring(c, F.lit(1), F.length(c) - 1)


def parse_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed request columns and a boolean ``is_valid``.

    Validity is one full-line pattern test; fields then come from one split
    on spaces (the first ten fields hold no spaces in a valid line) and the
    quoted tail. The timestamp is the written local time moved to UTC by its
    offset; a line whose date does not exist is invalid. The pattern test,
    the split and the timestamp are each computed once per line in a first
    projection, and the fields are cut from those columns in a second.
    """
    v = F.col(value)
    parts = F.split(v, " ", 11)
    stamp = F.concat(F.substring(F.get(parts, 3), 2, 20), F.lit(" "),
                     F.substring(F.get(parts, 4), 1, 5))
    matched = v.rlike(ACCESS_LINE_PATTERN)
    staged = lines.select(
        "*",
        F.when(matched, parts).alias("_parts"),
        F.when(matched, F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))).alias("_ts"))
    p = F.col("_parts")
    ok = F.col("_ts").isNotNull()
    tail = F.get(p, 10)                      # "referer" "agent"
    user = F.get(p, 2)
    size = F.get(p, 9)

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return staged.select(
        *[F.col(c) for c in lines.columns],
        when_ok(F.get(p, 0)).alias("ip"),
        when_ok(F.when(user != "-", user)).alias("remote_user"),
        F.col("_ts").alias("ts"),
        when_ok(F.substr(F.get(p, 5), F.lit(2))).alias("method"),
        when_ok(F.get(p, 6)).alias("path"),
        when_ok(_drop_last(F.get(p, 7))).alias("protocol"),
        when_ok(F.get(p, 8).cast("int")).alias("status"),
        when_ok(F.when(size != "-", size.try_cast("bigint"))).alias("bytes"),
        when_ok(F.regexp_extract(tail, QUOTED_TAIL, 1)).alias("referer"),
        when_ok(F.regexp_extract(tail, QUOTED_TAIL, 2)).alias("agent"),
        ok.alias("is_valid"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid lines, repeated lines kept."""
    return parse_requests(_lines(spark, data_dir)).where("is_valid").select(*REQUEST_COLUMNS)


def access_log_parse(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid lines as a typed request table and the other lines,
    unchanged, to a quarantine table; return the typed table read back.
    Files go to ``output`` (default: a new folder)."""
    parsed = parse_requests(_lines(spark, data_dir))
    base = output or fresh_path(spark, "access_log_parse")
    parsed.where("is_valid").select(*REQUEST_COLUMNS).write.parquet(f"{base}/requests")
    parsed.where(~F.col("is_valid")).select("log_file", "value").write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/requests")


# The same parse as a DuckDB statement, shared by the SQL statements below.
_PARSED_SQL = r"""
WITH m AS (
  SELECT log_file, value,
         regexp_extract(value, '^([^ ]+) [^ ]+ ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([A-Z]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$',
                        ['ip','usr','stamp','method','path','protocol','status','bytes','referer','agent']) AS g,
         regexp_full_match(value, '^[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "[A-Z]+ [^ ]+ [^ ]+" [0-9]{3} ([0-9]+|-) "[^"]*" "[^"]*"$') AS ok
  FROM access_log),
p AS (
  SELECT log_file, value, ok, g,
         CASE WHEN ok THEN try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S %z') END AS tsz
  FROM m)
"""

VALID_REQUESTS_SQL = _PARSED_SQL + r"""
SELECT log_file, g.ip AS ip, nullif(g.usr, '-') AS remote_user,
       CAST(timezone('UTC', tsz) AS TIMESTAMP) AS ts, g.method AS method, g.path AS path,
       g.protocol AS protocol, CAST(g.status AS INTEGER) AS status,
       TRY_CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes, g.referer AS referer, g.agent AS agent
FROM p WHERE ok AND tsz IS NOT NULL
"""

ACCESS_LOG_PARSE_SQL = VALID_REQUESTS_SQL


def lines_per_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and unparsable lines per source log file."""
    return (parse_requests(_lines(spark, data_dir)).groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.count(F.when(~F.col("is_valid"), 1)).alias("num_invalid")))


LINES_PER_LOG_FILE_SQL = _PARSED_SQL + """
SELECT log_file, count(*) AS num_lines,
       count(*) FILTER (WHERE NOT (ok AND tsz IS NOT NULL)) AS num_invalid
FROM p GROUP BY log_file
"""


# ------------------------------------------------------------ request counts

def _requests_by_field(spark: SparkSession, data_dir: str, index: int, name: str) -> DataFrame:
    return (_lines(spark, data_dir)
            .groupBy(field_at("value", index).alias(name))
            .agg(F.count(F.lit(1)).alias("num_requests"))
            .orderBy(F.desc("num_requests"), F.asc_nulls_first(name)))


def requests_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field 0 of the raw line (valid or not), most active first.
    The crawler ip's volume is combined map-side before the shuffle."""
    return _requests_by_field(spark, data_dir, 0, "ip")


def requests_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field 6 (path with query string); short lines form the null group."""
    return _requests_by_field(spark, data_dir, 6, "endpoint")


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field 8 (status text); short lines form the null group."""
    return _requests_by_field(spark, data_dir, 8, "status")


def successful_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with field 8 exactly ``200``, per field 6, most requested first."""
    parts = fields("value")
    return (_lines(spark, data_dir).where(F.get(parts, 8) == "200")
            .groupBy(F.get(parts, 6).alias("endpoint"))
            .agg(F.count(F.lit(1)).alias("num_requests"))
            .orderBy(F.desc("num_requests"), F.asc_nulls_first("endpoint")))


REQUESTS_BY_IP_SQL = """
SELECT string_split(value, ' ')[1] AS ip, count(*) AS num_requests FROM access_log GROUP BY 1
"""
REQUESTS_BY_ENDPOINT_SQL = """
SELECT string_split(value, ' ')[7] AS endpoint, count(*) AS num_requests FROM access_log GROUP BY 1
"""
REQUESTS_BY_STATUS_SQL = """
SELECT string_split(value, ' ')[9] AS status, count(*) AS num_requests FROM access_log GROUP BY 1
"""
SUCCESSFUL_ENDPOINTS_SQL = """
SELECT string_split(value, ' ')[7] AS endpoint, count(*) AS num_requests FROM access_log
WHERE string_split(value, ' ')[9] = '200' GROUP BY 1
"""


# ------------------------------------------------------- sessions and sketches

def access_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per ip, sessions of valid requests that break after more than
    ``gap_seconds`` of silence (exactly the gap stays in session)."""
    # Invalid lines have neither ip nor time and so belong to no session.
    return sessionize(parse_requests(_lines(spark, data_dir)).select("ip", "ts"), "ip", "ts", gap_seconds)


ACCESS_SESSIONS_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + r"""),
o AS (SELECT ip, ts, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev FROM v),
s AS (SELECT ip, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_requests
FROM s GROUP BY ip, sid
"""


def _utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def distinct_ips_per_day_approx(spark: SparkSession, data_dir: str,
                                relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client ips per UTC day."""
    return (valid_requests(spark, data_dir)
            .groupBy(_utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("ip", relative_sd).alias("approx_ips")))


DISTINCT_IPS_PER_DAY_EXACT_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + """)
SELECT CAST(ts AS DATE) AS day, count(DISTINCT ip) AS approx_ips FROM v GROUP BY 1
"""


def response_bytes_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Per status: exact row count and approximate 50/90/99th percentiles of
    the response size, from a mergeable quantile sketch."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (valid_requests(spark, data_dir).where(F.col("bytes").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("num_rows"), q.alias("q"))
            .select("status", "num_rows",
                    F.col("q")[0].cast("bigint").alias("p50_bytes"),
                    F.col("q")[1].cast("bigint").alias("p90_bytes"),
                    F.col("q")[2].cast("bigint").alias("p99_bytes")))


# ------------------------------------------------------------ traffic profiles

def hourly_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per UTC hour of day (0-23) and status, with the share
    of that hour's requests. Counts are aggregated first; the share window
    then runs over at most 24 x (number of statuses) rows."""
    hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600).cast("int")
    counts = (valid_requests(spark, data_dir).groupBy(hour.alias("hour"), "status")
              .agg(F.count(F.lit(1)).alias("num_requests")))
    total = F.sum("num_requests").over(Window.partitionBy("hour"))
    return counts.withColumn("share", F.round(F.col("num_requests") / total, 6))


HOURLY_STATUS_PROFILE_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + """),
c AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, status, count(*) AS num_requests FROM v GROUP BY 1, 2)
SELECT hour, status, num_requests,
       round(num_requests / sum(num_requests) OVER (PARTITION BY hour), 6) AS share FROM c
"""

# Upper bounds (seconds, exclusive) of the session-length classes; the last
# class is open-ended.
SESSION_LENGTH_BOUNDS = [1, 60, 300, 900, 1800, 3600, 7200]


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many access sessions (30-minute gap) fall in each length class,
    with the requests they hold. ``min_seconds`` is the class's inclusive
    lower bound; a single-request session has length 0."""
    sessions = access_sessions(spark, data_dir)
    seconds = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    lower = F.lit(0)
    for bound in SESSION_LENGTH_BOUNDS:
        lower = F.when(seconds >= bound, F.lit(bound)).otherwise(lower)
    return (sessions.groupBy(lower.cast("bigint").alias("min_seconds"))
            .agg(F.count(F.lit(1)).alias("num_sessions"),
                 F.sum("num_requests").cast("bigint").alias("num_requests")))


SESSION_LENGTH_HISTOGRAM_SQL = "WITH s AS (" + ACCESS_SESSIONS_SQL + """),
l AS (SELECT *, epoch(session_end) - epoch(session_start) AS secs FROM s)
SELECT CAST(CASE WHEN secs >= 7200 THEN 7200 WHEN secs >= 3600 THEN 3600 WHEN secs >= 1800 THEN 1800
                 WHEN secs >= 900 THEN 900 WHEN secs >= 300 THEN 300 WHEN secs >= 60 THEN 60
                 WHEN secs >= 1 THEN 1 ELSE 0 END AS BIGINT) AS min_seconds,
       count(*) AS num_sessions, CAST(sum(num_requests) AS BIGINT) AS num_requests
FROM l GROUP BY 1
"""


# -------------------------------------------------------------------- funnel

def purchase_funnel(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC day of session start: sessions, and those that saw a product page, then the
    cart, then the checkout. A step at the same second as the one before it counts."""
    page = F.substring_index("path", "?", 1)
    steps = parse_requests(_lines(spark, data_dir)).select(
        "ip", "ts", F.when(page.startswith("/products/"), F.col("ts")).alias("product"),
        F.when(page == "/cart", F.col("ts")).alias("cart"), F.when(page == "/checkout", F.col("ts")).alias("checkout"))
    parts = number_sessions(session_parts(
        steps, "ip", "ts", gap_seconds, product=F.min("product"), carts=F.collect_set("cart"),
        checkout=F.max("checkout")), "ip", gap_seconds)
    first_product = F.min("product").over(Window.partitionBy("ip", "number"))
    sessions = (parts.withColumn("product", first_product)
                .withColumn("cart", F.array_min(F.filter("carts", lambda cart: cart >= F.col("product"))))
                .groupBy("ip", "number").agg(
                    F.min("session_start").alias("start"), F.min("product").alias("product"),
                    F.min("cart").alias("cart"), F.max("checkout").alias("checkout")))
    return (sessions.groupBy(_utc_day(F.col("start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("product").alias("with_product"),
                 F.count("cart").alias("with_cart"),
                 F.count_if(F.col("checkout") >= F.col("cart")).alias("with_checkout")))


PURCHASE_FUNNEL_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + r"""),
o AS (SELECT ip, ts, string_split(path, '?')[1] AS page, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o),
p AS (SELECT ip, sid, min(ts) AS started, min(ts) FILTER (WHERE starts_with(page, '/products/')) AS product
      FROM s GROUP BY 1, 2),
c AS (SELECT ip, sid, min(ts) AS cart FROM s JOIN p USING (ip, sid) WHERE page = '/cart' AND ts >= product GROUP BY 1, 2),
k AS (SELECT DISTINCT ip, sid, true AS bought FROM s JOIN c USING (ip, sid) WHERE page = '/checkout' AND ts >= cart)
SELECT CAST(started AS DATE) AS day, count(*) AS sessions, count(product) AS with_product,
       count(cart) AS with_cart, count(bought) AS with_checkout
FROM p LEFT JOIN c USING (ip, sid) LEFT JOIN k USING (ip, sid) GROUP BY 1
"""


# ------------------------------------------------------- visitors of any period

# 2 ** 14 registers: a standard error of 0.8% in at most 16 KB a day.
SUMMARY_BITS = 14


def store_daily_visitors(requests: DataFrame, folder: str) -> None:
    """Add a summary of the different ips of each day in ``requests`` to ``folder``. Several summaries of
    a day, as from lines that came later, count as one; earlier ones are left as they are."""
    (requests.groupBy(_utc_day(F.col("ts")).alias("day")).agg(F.hll_sketch_agg("ip", SUMMARY_BITS).alias("ips"))
     .write.mode("append").parquet(folder))


def visitors_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``first, last, approx_ips``: about how many different ips came in each span of days, both ends
    included, from the stored summaries alone."""
    days = spans.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first", "last").agg(F.hll_union_agg("ips").alias("ips"))
    return merged.select("first", "last", F.hll_sketch_estimate("ips").alias("approx_ips"))


def rolling_visitors_approx(spark: SparkSession, data_dir: str, days: int = 7, output: str | None = None) -> DataFrame:
    """Different ips in the week up to each day that has requests, within a few percent. The daily
    summaries stay in ``output`` (default: a new folder) and answer any other period too."""
    folder = output or fresh_path(spark, "daily_visitors")
    store_daily_visitors(valid_requests(spark, data_dir), folder)
    summaries = spark.read.parquet(folder)
    weeks = summaries.select(F.date_sub("day", days - 1).alias("first"), F.col("day").alias("last")).distinct()
    return visitors_in_spans(summaries, weeks).select(F.col("last").alias("day"), "approx_ips")


ROLLING_VISITORS_EXACT_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + """),
d AS (SELECT DISTINCT CAST(ts AS DATE) AS day, ip FROM v)
SELECT a.day, count(DISTINCT b.ip) AS approx_ips
FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day GROUP BY 1
"""
