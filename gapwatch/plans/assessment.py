"""Jobs that judge the detector, the damage of an attack, suspicious clients and the logs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import clients, delivery, outcomes
from gapwatch.plans.detection import PARSED_REQUESTS_SQL, access_lines, requests
from gapwatch.plans.exports import LANDING_FILE_SELECTION_SQL, landing_file_selection
from gapwatch.plans.investigation import OVERLOAD_EPISODES_SQL, RECORDS_SQL, access_log_records
from gapwatch.plans.parsing import FLOOD_WINDOWS_SQL


def detector_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each rule and threshold of the detector would have stopped."""
    return outcomes.detector_backtest(requests(spark, folder))


def attack_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ordinary clients got from a server during each overload episode and just before."""
    return outcomes.attack_impact(access_log_records(spark, folder))


def log_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and day, whether the log arrived and was read completely."""
    return delivery.delivery_audit(landing_file_selection(spark, folder), access_lines(spark, folder))


def probing_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that asked for many different missing pages within ten minutes."""
    return clients.probing_clients(access_log_records(spark, folder))


def unusual_clients(spark: SparkSession, folder: str) -> DataFrame:
    """How far each client's behaviour lies from that of all clients."""
    return clients.unusual_clients(access_log_records(spark, folder))


# DuckDB statements of the expected results.

DETECTOR_BACKTEST_SQL = "WITH " + PARSED_REQUESTS_SQL + ", floods AS (" + FLOOD_WINDOWS_SQL + """),
sent AS (
  SELECT r.ip_address, r.event_ts, f.ip_address IS NOT NULL AS flood
  FROM requests r LEFT JOIN floods f ON f.ip_address = r.ip_address AND f.minute_start = date_trunc('minute', r.event_ts)),
rules AS (SELECT rule, CAST(t AS BIGINT) AS t FROM (VALUES ('above'), ('at_most')) a(rule), (VALUES (1), (2), (4), (8), (16), (32), (64)) b(t)),
firsts AS (
  SELECT rule, t, ip_address, min(event_ts) AS flagged_at
  FROM rules JOIN gaps ON CASE WHEN rule = 'above' THEN gap_s > t ELSE gap_s <= t END GROUP BY ALL),
judged AS (SELECT rule, t, flood, coalesce(event_ts > flagged_at, false) AS stopped FROM rules CROSS JOIN sent LEFT JOIN firsts USING (rule, t, ip_address))
SELECT rule, t AS threshold_s, (SELECT count(*) FROM firsts f WHERE f.rule = r.rule AND f.t = r.t) AS flagged,
       count(*) FILTER (stopped) AS stopped, count(*) FILTER (stopped AND flood) AS stopped_flood, count(*) FILTER (NOT stopped AND flood) AS passed_flood
FROM rules r LEFT JOIN judged USING (rule, t) GROUP BY ALL"""

ATTACK_IMPACT_REPORT_SQL = "WITH " + RECORDS_SQL + ", episodes AS (" + OVERLOAD_EPISODES_SQL + "), floods AS (" + FLOOD_WINDOWS_SQL + """),
ordinary AS (SELECT * FROM records WHERE ip_address NOT IN (SELECT ip_address FROM floods)),
near AS (
  SELECT e.file_name, e.episode_start, o.ip_address, o.status, o.event_ts < e.episode_start AS early,
         (SELECT max(event_ts) FROM ordinary x WHERE x.file_name = e.file_name AND x.ip_address = o.ip_address) < e.episode_start AS lost
  FROM episodes e JOIN ordinary o ON o.file_name = e.file_name
   AND o.event_ts >= e.episode_start - to_minutes(e.minutes) AND o.event_ts < e.episode_start + to_minutes(e.minutes))
SELECT file_name, episode_start, minutes, count(*) FILTER (early) AS requests_before, count(*) FILTER (NOT early) AS requests_during,
       count(*) FILTER (early AND status BETWEEN 500 AND 599) AS errors_before, count(*) FILTER (NOT early AND status BETWEEN 500 AND 599) AS errors_during,
       count(DISTINCT ip_address) FILTER (early) AS clients_before, count(DISTINCT ip_address) FILTER (early AND lost) AS clients_lost
FROM episodes LEFT JOIN near USING (file_name, episode_start) GROUP BY ALL"""

LOG_DELIVERY_AUDIT_SQL = "WITH landed AS (" + LANDING_FILE_SELECTION_SQL + r"""),
parts AS (SELECT file_name, length, regexp_extract(file_name, '^access-(.+)-(\d{8}).*\.log$', ['server', 'day'], 's') AS p FROM landed),
files AS (
  SELECT p.server AS server, CAST(try_strptime(p.day, '%Y%m%d') AS DATE) AS log_day, file_name, max(length) AS length
  FROM parts WHERE p.server <> '' AND try_strptime(p.day, '%Y%m%d') IS NOT NULL GROUP BY ALL),
read AS (SELECT file_name, sum(size) AS size FROM (SELECT DISTINCT file_name, line_no, strlen(value) + 1 AS size FROM access_lines) GROUP BY ALL),
days AS (SELECT server, CAST(unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY)) AS DATE) AS log_day FROM files GROUP BY server)
SELECT server, log_day, count(file_name) AS files, coalesce(sum(length), 0) AS landed_bytes, coalesce(sum(size), 0) AS read_bytes,
       CASE WHEN count(file_name) = 0 THEN 'missing' WHEN count(size) = 0 THEN 'unread' WHEN count(*) FILTER (size = length) = count(*) THEN 'complete' ELSE 'incomplete' END AS status
FROM days LEFT JOIN files USING (server, log_day) LEFT JOIN read USING (file_name) GROUP BY ALL"""

PROBING_CLIENTS_SQL = "WITH " + RECORDS_SQL + """,
probes AS (SELECT ip_address, file_name, event_ts, split_part(path, '?', 1) AS path FROM records WHERE status = 404 AND path IS NOT NULL),
starts AS (SELECT DISTINCT ip_address, event_ts AS span_start FROM probes)
SELECT ip_address, span_start, count(DISTINCT path) AS paths, count(*) AS probes, count(DISTINCT file_name) AS files
FROM starts JOIN probes USING (ip_address) WHERE event_ts >= span_start AND event_ts < span_start + INTERVAL 600 SECOND
GROUP BY ip_address, span_start HAVING count(DISTINCT path) >= 4
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY count(DISTINCT path) DESC, span_start) = 1"""

UNUSUAL_CLIENTS_COUNTS_SQL = "WITH " + RECORDS_SQL + """
SELECT ip_address, count(*) AS requests, count(DISTINCT split_part(path, '?', 1)) AS paths, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT date_trunc('minute', event_ts)) AS minutes
FROM records GROUP BY ALL"""
