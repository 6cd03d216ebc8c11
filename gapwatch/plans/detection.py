"""Gap detection over the raw log lines of a data folder.

Each job takes a session and a folder of Parquet tables (``access_lines``
holds ``file_name, line_no, value``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import gaps, parse
from gapwatch.sources.parquet import read_table

DEFAULT_THRESHOLD = 8


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log lines ``(file_name, line_no, value)``."""
    return read_table(spark, folder, "access_lines").select("file_name", "line_no", "value")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests of every log line, one per ``(file_name, line_no)``."""
    return parse.parse_requests(access_lines(spark, folder))


def requests_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests with redelivered copies of a line still present.

    Enough wherever only distinct request seconds matter: a copy adds a gap of
    0, which never exceeds a threshold of 0 or more, and leaves the distinct
    seconds unchanged.  Skipping the copy removal saves a shuffle of the
    largest table.
    """
    return parse.parse_requests(access_lines(spark, folder), distinct=False)


def flagged_ips(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Addresses with a request gap strictly above ``threshold`` seconds in some log file."""
    source = requests_with_copies(spark, folder) if threshold >= 0 else requests(spark, folder)
    return gaps.flagged_ips(source, threshold)


def burst_ips_at_most(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Addresses with a request gap at or below ``threshold`` seconds: rapid repeat requests."""
    return gaps.flagged_ips(requests(spark, folder), threshold, direction="at_most")


def previous_request(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the time of the same client's previous request in its file."""
    return gaps.previous_request(requests(spark, folder))


def request_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the whole seconds since the client's previous request in its file."""
    return gaps.request_gaps(requests(spark, folder))


def gap_violations(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every request whose gap is strictly above ``threshold`` seconds."""
    return gaps.gap_violations(requests(spark, folder), threshold)


def violations_per_file_ip(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per file and client: requests, gaps above ``threshold`` and the longest gap."""
    return gaps.violations_per_file_ip(requests(spark, folder), threshold)


def client_sessions(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Sessions of each client in each file, split at gaps above ``threshold``."""
    return gaps.client_sessions(requests(spark, folder), threshold)


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile gap per file."""
    return gaps.approx_gap_quantiles(requests(spark, folder))


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact gap counts per file in log-scale buckets (0, 1, 2-3, 4-7, ... seconds)."""
    return gaps.gap_histogram(requests(spark, folder))


def flag_first_seen(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For each flagged address, the file, time and gap of the first request that flagged it."""
    return gaps.flag_first_seen(requests_with_copies(spark, folder), threshold)


def file_gap_summary(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per file: lines, requests, rejects, clients, gaps, violations and flagged clients.

    Line counts come from a distinct of ``(file_name, line_no)`` followed by a
    map-side combined count, so no single task sees all lines of a file.
    """
    lines = access_lines(spark, folder)
    per_file_lines = lines.select("file_name", "line_no").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"))
    per_client = gaps.violations_per_file_ip(parse.parse_requests(lines), threshold)
    per_file = per_client.groupBy("file_name").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.sum(F.col("requests") - 1).alias("gaps"),
        F.sum("violations").alias("violations"),
        F.count(F.when(F.col("violations") > 0, 1)).alias("flagged_clients"),
    )
    zero = F.lit(0).cast("long")
    joined = per_file_lines.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "lines",
        F.coalesce("requests", zero).alias("requests"),
        (F.col("lines") - F.coalesce("requests", zero)).alias("rejects"),
        F.coalesce("clients", zero).alias("clients"),
        F.coalesce("gaps", zero).alias("gaps"),
        F.coalesce("violations", zero).alias("violations"),
        F.coalesce("flagged_clients", zero).alias("flagged_clients"),
    )


# DuckDB statements of the expected results of the jobs above, over the same
# tables registered as views under their table names.  Used by the tests.

# Requests parsed from the log lines: one per distinct (file_name, line_no).
REQUESTS_SQL = r"""
lines AS (SELECT DISTINCT file_name, line_no, value FROM access_lines),
matched AS (
  SELECT file_name, line_no,
         regexp_extract(value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\]', 1) AS ip_address,
         regexp_extract(value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\]', 4) AS time_text,
         regexp_extract(value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\]', 6) AS zone_text
  FROM lines),
requests AS (
  SELECT file_name, line_no, ip_address,
         try_strptime(time_text || ' ' || zone_text, '%d/%b/%Y:%H:%M:%S %z') AS event_ts
  FROM matched
  WHERE ip_address <> '' AND try_strptime(time_text || ' ' || zone_text, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)
"""

# Gaps per file and client over the parsed requests.
GAPS_SQL = """
gaps AS (
  SELECT file_name, ip_address, event_ts,
         lag(event_ts) OVER (PARTITION BY file_name, ip_address ORDER BY event_ts) AS prev_ts,
         CAST(epoch(event_ts) - epoch(lag(event_ts) OVER (PARTITION BY file_name, ip_address ORDER BY event_ts)) AS BIGINT) AS gap_s
  FROM requests)
"""

PARSED_REQUESTS_SQL = REQUESTS_SQL + "," + GAPS_SQL

FLAGGED_IPS_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT DISTINCT ip_address FROM gaps WHERE gap_s > 8"

BURST_IPS_AT_MOST_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT DISTINCT ip_address FROM gaps WHERE gap_s <= 8"

PREVIOUS_REQUEST_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT file_name, ip_address, event_ts, prev_ts FROM gaps"

REQUEST_GAPS_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT file_name, ip_address, event_ts, gap_s FROM gaps"

GAP_VIOLATIONS_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT file_name, ip_address, event_ts, gap_s FROM gaps WHERE gap_s > 8"

VIOLATIONS_PER_FILE_IP_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT file_name, ip_address, count(*) AS requests,
       count(*) FILTER (WHERE gap_s > 8) AS violations, max(gap_s) AS max_gap_s
FROM gaps GROUP BY file_name, ip_address"""

CLIENT_SESSIONS_SQL = "WITH " + PARSED_REQUESTS_SQL + """,
numbered AS (
  SELECT *, sum(CASE WHEN gap_s IS NULL OR gap_s > 8 THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name, ip_address ORDER BY event_ts, gap_s DESC NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps)
SELECT file_name, ip_address, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS requests
FROM numbered GROUP BY file_name, ip_address, session_no"""

FILE_GAP_SUMMARY_SQL = "WITH " + PARSED_REQUESTS_SQL + """,
per_file_lines AS (SELECT file_name, count(DISTINCT line_no) AS lines FROM access_lines GROUP BY file_name),
per_file AS (
  SELECT file_name, count(*) AS requests, count(DISTINCT ip_address) AS clients,
         count(gap_s) AS gaps, count(*) FILTER (WHERE gap_s > 8) AS violations,
         count(DISTINCT ip_address) FILTER (WHERE gap_s > 8) AS flagged_clients
  FROM gaps GROUP BY file_name)
SELECT l.file_name, l.lines, coalesce(p.requests, 0) AS requests, l.lines - coalesce(p.requests, 0) AS rejects,
       coalesce(p.clients, 0) AS clients, coalesce(p.gaps, 0) AS gaps,
       coalesce(p.violations, 0) AS violations, coalesce(p.flagged_clients, 0) AS flagged_clients
FROM per_file_lines l LEFT JOIN per_file p USING (file_name)"""

SCHEMA_PROBE_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT file_name, ip_address, event_ts, gap_s FROM gaps WHERE false"

GAP_HISTOGRAM_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT file_name,
       CASE WHEN gap_s = 0 THEN 0 ELSE CAST(pow(2, floor(log2(gap_s))) AS BIGINT) END AS bucket_low,
       CASE WHEN gap_s = 0 THEN 0 ELSE CAST(pow(2, floor(log2(gap_s))) AS BIGINT) * 2 - 1 END AS bucket_high,
       count(*) AS gaps
FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL"""

FLAG_FIRST_SEEN_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT ip_address, file_name, event_ts, gap_s FROM gaps WHERE gap_s > 8
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY event_ts, file_name, gap_s) = 1"""
