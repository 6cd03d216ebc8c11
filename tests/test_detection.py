"""Gap detection over the log lines, against DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapwatch.operators import gaps
from gapwatch.plans import detection
from gapwatch.sources import tables
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    ("flagged_ips", detection.flagged_ips, detection.FLAGGED_IPS_SQL),
    ("burst_ips_at_most", detection.burst_ips_at_most, detection.BURST_IPS_AT_MOST_SQL),
    ("previous_request", detection.previous_request, detection.PREVIOUS_REQUEST_SQL),
    ("request_gaps", detection.request_gaps, detection.REQUEST_GAPS_SQL),
    ("gap_violations", detection.gap_violations, detection.GAP_VIOLATIONS_SQL),
    ("violations_per_file_ip", detection.violations_per_file_ip, detection.VIOLATIONS_PER_FILE_IP_SQL),
    ("client_sessions", detection.client_sessions, detection.CLIENT_SESSIONS_SQL),
    ("file_gap_summary", detection.file_gap_summary, detection.FILE_GAP_SUMMARY_SQL),
    ("gap_histogram", detection.gap_histogram, detection.GAP_HISTOGRAM_SQL),
    ("flag_first_seen", detection.flag_first_seen, detection.FLAG_FIRST_SEEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables_dir, name, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_many_requests_are_dealt_to_more_tasks(spark):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("a.log", f"10.0.0.{k % 40}", start + dt.timedelta(seconds=k * k % 977)) for k in range(400)]
    requests = spark.createDataFrame(rows, "file_name string, ip_address string, event_ts timestamp")
    with tables.session_conf(spark, "spark.sql.shuffle.partitions", "1"):
        found = gaps.violations_per_file_ip(requests, tasks=5)
        assert found.select(F.spark_partition_id()).distinct().count() > 1
        assert spark_rows(found) == spark_rows(gaps.violations_per_file_ip(requests))
