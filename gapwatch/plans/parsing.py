"""Parsing jobs over the raw log lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import messages, parse, traffic
from gapwatch.plans.detection import PARSED_REQUESTS_SQL, access_lines, requests
from gapwatch.session import workspace
from gapwatch.sources import tables


def parse_access_log(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Requests ``(file_name, line_no, ip_address, event_ts)`` of every log line.

    Lines that do not parse are written, with file, line number, text and
    reason, as Parquet to ``rejects_path`` (a new folder under the session's
    shared folder by default) before the requests are returned.
    """
    classified = parse.classify_once(access_lines(spark, folder), workspace(spark, "classified-lines"))
    parse.rejects_of(classified).write.mode("errorifexists").parquet(rejects_path or workspace(spark, "rejected-lines"))
    return parse.requests_of(classified)


def extract_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """The bracketed local time text and zone text of every line that has one."""
    return parse.extract_time_text(access_lines(spark, folder))


def parse_log_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each bracketed time as a whole-second UTC instant, NULL when it names no real time."""
    return parse.parse_log_time(parse.extract_time_text(access_lines(spark, folder)))


def reject_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsable lines per file and reason (blank, bad_time, malformed)."""
    return parse.reject_line_report(access_lines(spark, folder))


def reject_samples(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The first ``k`` unparsable lines of each file and reason, for the quarantine report."""
    return parse.reject_samples(access_lines(spark, folder), k)


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests written after a later-timed request of the same file, with lateness.

    The parsed requests feed two branches (block maxima and the rows), so
    they are materialized once under the shared folder instead of parsing
    the raw lines twice.
    """
    return traffic.late_lines(tables.materialize(requests(spark, folder)))


def requests_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed request as its wire JSON object."""
    return messages.requests_to_json(requests(spark, folder))


def limit_requests(spark: SparkSession, folder: str, n: int = 70) -> DataFrame:
    """The first ``n`` parsed requests in file name and line order (a producer's row cap)."""
    return requests(spark, folder).orderBy("file_name", "line_no").limit(n)


def requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct clients per file and UTC minute."""
    return traffic.requests_per_minute(requests(spark, folder))


def flood_windows(spark: SparkSession, folder: str, max_requests: int = 20) -> DataFrame:
    """Clients with more than ``max_requests`` requests in one UTC minute across all files."""
    return traffic.flood_windows(requests(spark, folder), max_requests)


def top_clients_per_file(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest clients of every file."""
    return traffic.top_clients_per_file(requests(spark, folder), k)


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Exact requests and estimated distinct clients per file."""
    return traffic.approx_distinct_clients(requests(spark, folder))


# DuckDB statements of the expected results for the jobs above.

PARSE_ACCESS_LOG_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT file_name, line_no, ip_address, event_ts FROM requests"

TIME_TEXT_SQL = r"""
lines AS (SELECT DISTINCT file_name, line_no, value FROM access_lines),
texts AS (
  SELECT file_name, line_no,
         regexp_extract(value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(.{20}) ([+-]\d{4})\]', 4) AS time_text,
         regexp_extract(value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(.{20}) ([+-]\d{4})\]', 5) AS zone_text
  FROM lines)
"""

EXTRACT_TIME_TEXT_SQL = "WITH " + TIME_TEXT_SQL + "SELECT file_name, line_no, time_text, zone_text FROM texts WHERE zone_text <> ''"

PARSE_LOG_TIME_SQL = "WITH " + TIME_TEXT_SQL + r"""
SELECT file_name, line_no,
       CASE WHEN regexp_matches(time_text, '^\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}$')
            THEN try_strptime(time_text || ' ' || zone_text, '%d/%b/%Y:%H:%M:%S %z') END AS event_ts
FROM texts WHERE zone_text <> ''"""

REJECT_LINE_REPORT_SQL = "WITH " + PARSED_REQUESTS_SQL + r""",
texts AS (
  SELECT l.file_name, l.line_no, l.value,
         regexp_extract(l.value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(.{20}) ([+-]\d{4})\]', 5) AS zone_text
  FROM lines l ANTI JOIN requests r USING (file_name, line_no))
SELECT file_name,
       CASE WHEN trim(value, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
            WHEN zone_text <> '' THEN 'bad_time' ELSE 'malformed' END AS reason,
       count(*) AS lines
FROM texts GROUP BY ALL"""

LATE_LINE_REPORT_SQL = "WITH " + PARSED_REQUESTS_SQL + """,
prior AS (
  SELECT *, max(event_ts) OVER (PARTITION BY file_name ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM requests)
SELECT file_name, line_no, ip_address, event_ts, CAST(epoch(prior_ts) - epoch(event_ts) AS BIGINT) AS lateness_s
FROM prior WHERE prior_ts > event_ts"""

REQUESTS_TO_JSON_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT file_name, line_no,
       '{"ipAddress":' || to_json(ip_address) || ',"dateDs":"' || strftime(event_ts, '%d/%b/%Y:%H:%M:%S')
       || '","fileName":' || to_json(file_name) || '}' AS json
FROM requests"""

LIMIT_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT file_name, line_no, ip_address, event_ts FROM requests ORDER BY file_name, line_no LIMIT 70"""

REQUESTS_PER_MINUTE_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT file_name, date_trunc('minute', event_ts) AS minute_start, count(*) AS requests,
       count(DISTINCT ip_address) AS clients
FROM requests GROUP BY ALL"""

FLOOD_WINDOWS_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT ip_address, date_trunc('minute', event_ts) AS minute_start, count(*) AS requests
FROM requests GROUP BY ALL HAVING count(*) > 20"""

TOP_CLIENTS_PER_FILE_SQL = "WITH " + PARSED_REQUESTS_SQL + """,
counts AS (SELECT file_name, ip_address, count(*) AS requests FROM requests GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY requests DESC, ip_address) AS INTEGER) AS rank
           FROM counts)
SELECT file_name, rank, ip_address, requests FROM ranked WHERE rank <= 3"""

REJECT_SAMPLES_SQL = "WITH " + PARSED_REQUESTS_SQL + r""",
texts AS (
  SELECT l.file_name, l.line_no, l.value,
         regexp_extract(l.value, '^[ \t\r\n]*([^ ]+) ([^ ]+) ([^ ]+) \[(.{20}) ([+-]\d{4})\]', 5) AS zone_text
  FROM lines l ANTI JOIN requests r USING (file_name, line_no)),
reasons AS (
  SELECT file_name, line_no, value,
         CASE WHEN trim(value, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
              WHEN zone_text <> '' THEN 'bad_time' ELSE 'malformed' END AS reason
  FROM texts),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name, reason ORDER BY line_no) AS INTEGER) AS rank FROM reasons)
SELECT file_name, reason, rank, line_no, value FROM ranked WHERE rank <= 3"""
