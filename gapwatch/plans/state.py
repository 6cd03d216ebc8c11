"""Jobs relating new requests to stored history and the earlier flagged list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import history
from gapwatch.plans import detection
from gapwatch.plans.detection import PARSED_REQUESTS_SQL, requests
from gapwatch.schemas import HISTORY
from gapwatch.sources.parquet import read_table

DEFAULT_THRESHOLD = 8


def history_for_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history of exactly the log files present in the parsed batch."""
    return history.for_files(read_table(spark, folder, "request_history"), requests(spark, folder))


def union_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests and all stored history as one relation, duplicates kept."""
    return history.with_history(requests(spark, folder), read_table(spark, folder, "request_history"))


def typed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history checked against, and returned as, the request record type."""
    return history.typed(read_table(spark, folder, "request_history"), HISTORY)


def merge_flagged(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Earlier flagged addresses plus those flagged by this run's log lines, each once."""
    new = detection.flagged_ips(spark, folder, threshold)
    return history.merge_flagged(read_table(spark, folder, "flagged_list"), new)


def new_flags_only(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Addresses flagged by this run that the earlier list does not hold yet."""
    new = detection.flagged_ips(spark, folder, threshold)
    return history.new_flags_only(read_table(spark, folder, "flagged_list"), new)


# DuckDB statements of the expected results for the jobs above.

HISTORY_FOR_FILE_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT ip_address, event_ts, file_name FROM request_history
WHERE file_name IN (SELECT file_name FROM requests)"""

UNION_WITH_HISTORY_SQL = "WITH " + PARSED_REQUESTS_SQL + r"""
SELECT trim(ip_address, ' ' || chr(9) || chr(13) || chr(10)) AS ip_address, event_ts, file_name FROM requests
UNION ALL
SELECT trim(ip_address, ' ' || chr(9) || chr(13) || chr(10)), event_ts, file_name FROM request_history"""

TYPED_VIEW_SQL = "SELECT ip_address, event_ts, file_name FROM request_history"

EARLIER_FLAGS_SQL = r"""
earlier AS (
  SELECT trim(ip_address, ' ' || chr(9) || chr(13) || chr(10)) AS ip_address FROM flagged_list
  WHERE trim(ip_address, ' ' || chr(9) || chr(13) || chr(10)) <> ''),
new_flags AS (SELECT DISTINCT ip_address FROM gaps WHERE gap_s > 8)
"""

MERGE_FLAGGED_SQL = "WITH " + PARSED_REQUESTS_SQL + "," + EARLIER_FLAGS_SQL + """
SELECT ip_address FROM earlier UNION SELECT ip_address FROM new_flags"""

NEW_FLAGS_ONLY_SQL = "WITH " + PARSED_REQUESTS_SQL + "," + EARLIER_FLAGS_SQL + """
SELECT ip_address FROM new_flags EXCEPT SELECT ip_address FROM earlier"""
