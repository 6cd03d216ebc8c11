"""Jobs that look into an attack: full log records, overload, networks, evidence, and gaps in the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.operators import history, messages, networks, parse, records, traffic
from gapwatch.plans.detection import REQUESTS_SQL, access_lines, requests
from gapwatch.plans.messaging import DECODED_REQUESTS_SQL, wire_messages
from gapwatch.plans.state import MERGE_FLAGGED_SQL, merge_flagged
from gapwatch.session import workspace_database
from gapwatch.sources import tables
from gapwatch.sources.parquet import read_table

RECORD = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("ip_address", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("event_ts", T.TimestampType()), T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("protocol", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()), T.StructField("referrer", T.StringType()), T.StructField("agent", T.StringType()),
])

REQUESTS_PER_TASK = 250_000
MESSAGE_BYTES_PER_REQUEST = 100


def access_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every parsed log line as a structured record to a table; returns the table."""
    spec = tables.TableSpec(workspace_database(spark, "records"), "access_records", RECORD)
    tables.create_table(spark, spec)
    tables.append(spark, spec, records.access_records(access_lines(spark, folder)))
    return tables.read_table(spark, spec)


def flag_evidence_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every flagged address sent, how fast, to how many servers and with what result."""
    return records.flag_evidence(tables.materialize(merge_flagged(spark, folder)), access_log_records(spark, folder))


def overload_episodes(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """Periods in which a server's traffic far exceeds its usual level."""
    return traffic.overload_episodes(requests(spark, folder), factor)


def flagged_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged addresses grouped by network, with all clients and requests of the network."""
    return networks.flagged_networks(merge_flagged(spark, folder), requests(spark, folder))


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many source requests are stored, missing or stored too often, per log file."""
    columns = ["ip_address", "event_ts", "file_name"]
    lines, sent, stored = access_lines(spark, folder), wire_messages(spark, folder), read_table(spark, folder, "request_history")
    in_messages = sent.agg(F.coalesce(F.sum(F.octet_length("value")), F.lit(0))).first()[0] // MESSAGE_BYTES_PER_REQUEST
    tasks = (lines.count() + in_messages + stored.count()) // REQUESTS_PER_TASK + 1
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    else:
        sent = sent.repartition(tasks, *messages.POSITION)
    sources = parse.parse_requests(lines, tasks=tasks).select(columns).unionAll(messages.unpack_messages(sent).select(columns))
    return history.reconcile(sources, stored, tasks)


# DuckDB statements of the expected results.

RECORDS_SQL = REQUESTS_SQL + r""",
texts AS (SELECT DISTINCT file_name, line_no, value FROM access_lines),
fields AS (
  SELECT r.*, regexp_extract(value, '^[ \t\r\n]*[^ ]+ [^ ]+ ([^ ]+) ', 1) AS user_name,
         regexp_extract(value, '^[ \t\r\n]*[^ ]+ [^ ]+ [^ ]+ \[[^\]]+\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d{1,15}|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"',
                        ['request', 'status', 'bytes', 'referrer', 'agent'], 's') AS f
  FROM requests r JOIN texts USING (file_name, line_no)),
records AS (
  SELECT file_name, line_no, ip_address, nullif(user_name, '-') AS user_name, event_ts,
         CASE WHEN three THEN split_part(f.request, ' ', 1) END AS method, CASE WHEN three THEN split_part(f.request, ' ', 2) END AS path,
         CASE WHEN three THEN split_part(f.request, ' ', 3) END AS protocol, CAST(nullif(f.status, '') AS INTEGER) AS status,
         TRY_CAST(nullif(f.bytes, '-') AS BIGINT) AS bytes, CASE WHEN f.status <> '' THEN nullif(f.referrer, '-') END AS referrer,
         CASE WHEN f.status <> '' THEN nullif(f.agent, '-') END AS agent
  FROM (SELECT *, regexp_full_match(f.request, '[^ ]+ [^ ]+ [^ ]+') AS three FROM fields))
"""

ACCESS_LOG_RECORDS_SQL = "WITH " + RECORDS_SQL + "SELECT * FROM records"

OVERLOAD_EPISODES_SQL = "WITH " + REQUESTS_SQL + """,
minutes AS (SELECT file_name, CAST(epoch(event_ts) AS BIGINT) // 60 AS m, count(*) AS n FROM requests GROUP BY ALL),
high AS (SELECT * FROM (SELECT *, sum(n) OVER f AS total, count(*) OVER f AS active FROM minutes WINDOW f AS (PARTITION BY file_name)) WHERE n * active > 3 * total),
runs AS (SELECT file_name, m, m - row_number() OVER (PARTITION BY file_name ORDER BY m) AS run FROM high),
sent AS (
  SELECT r.file_name, r.run, q.ip_address, count(*) AS n
  FROM runs r JOIN requests q ON q.file_name = r.file_name AND CAST(epoch(q.event_ts) AS BIGINT) // 60 = r.m GROUP BY ALL)
SELECT file_name, (SELECT to_timestamp(min(m) * 60) FROM runs r WHERE r.file_name = s.file_name AND r.run = s.run) AS episode_start,
       (SELECT count(*) FROM runs r WHERE r.file_name = s.file_name AND r.run = s.run) AS minutes,
       sum(n) AS requests, count(*) AS clients, max(n) AS top_client_requests
FROM sent s GROUP BY file_name, run"""

HISTORY_RECONCILIATION_SQL = "WITH " + REQUESTS_SQL + ", " + DECODED_REQUESTS_SQL + r""",
sources AS (
  SELECT file_name, ip_address, event_ts, count(*) AS s
  FROM (SELECT file_name, ip_address, event_ts FROM requests UNION ALL SELECT file_name, ip_address, event_ts FROM unpacked) GROUP BY ALL),
trimmed AS (SELECT file_name, trim(ip_address, ' ' || chr(9) || chr(13) || chr(10)) AS ip_address, event_ts FROM request_history),
stored AS (SELECT *, count(*) AS h FROM trimmed WHERE ip_address <> '' AND event_ts IS NOT NULL GROUP BY ALL),
unusable AS (SELECT file_name, count(*) AS n FROM trimmed WHERE ip_address IS NULL OR ip_address = '' OR event_ts IS NULL GROUP BY ALL),
compared AS (SELECT file_name, coalesce(s, 0) AS s, coalesce(h, 0) AS h FROM sources FULL JOIN stored USING (file_name, ip_address, event_ts)),
files AS (SELECT file_name, sum(least(s, h)) AS matched, sum(greatest(s - h, 0)) AS missing, sum(greatest(h - s, 0)) AS surplus FROM compared GROUP BY ALL)
SELECT file_name, coalesce(matched, 0) AS matched, coalesce(missing, 0) AS missing, coalesce(surplus, 0) AS surplus, coalesce(n, 0) AS unusable
FROM files FULL JOIN unusable USING (file_name)"""

FLAG_EVIDENCE_REPORT_SQL = "WITH " + RECORDS_SQL + ", flagged AS (" + MERGE_FLAGGED_SQL + """),
sent AS (SELECT * FROM records WHERE ip_address IN (SELECT ip_address FROM flagged)),
totals AS (
  SELECT ip_address, count(*) AS requests, count(DISTINCT file_name) AS files, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
         count(*) FILTER (status >= 400) AS errors, sum(bytes) AS bytes_sent FROM sent GROUP BY ALL),
peaks AS (SELECT ip_address, max(n) AS peak FROM (SELECT ip_address, count(*) AS n FROM sent GROUP BY ip_address, date_trunc('minute', event_ts)) GROUP BY ALL),
paths AS (SELECT ip_address, split_part(path, '?', 1) AS path, count(*) AS n FROM sent WHERE path IS NOT NULL GROUP BY ALL),
top AS (SELECT ip_address, path FROM paths QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY n DESC, path) = 1)
SELECT ip_address, coalesce(requests, 0) AS requests, coalesce(files, 0) AS files, first_ts, last_ts, coalesce(peak, 0) AS peak_per_minute,
       coalesce(errors, 0) AS errors, coalesce(bytes_sent, 0) AS bytes_sent, path AS top_path
FROM flagged LEFT JOIN totals USING (ip_address) LEFT JOIN peaks USING (ip_address) LEFT JOIN top USING (ip_address)"""
