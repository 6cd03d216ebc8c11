"""Detector state: replay safety, streaming micro-batches and restarts, approximations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gapwatch.operators import gaps, history
from gapwatch.plans import detection, parsing
from gapwatch.schemas import STORED_MESSAGE
from gapwatch.session import workspace
from gapwatch.sources import tables

UTC = dt.timezone.utc


def _message(offset, requests, partition=0):
    objs = ",".join('{"ipAddress":"%s","dateDs":"%s","fileName":"%s"}' % (ip, t, f) for ip, t, f in requests)
    return ("weblog-requests", partition, offset, objs, dt.datetime(2024, 1, 1, tzinfo=UTC))


def _t(seconds):
    return (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")


# Made-up request messages: client 9 arrives late (12 before 6), client 1 has a long gap
# split over two messages, client 3 stays under the threshold.
MESSAGES = [
    _message(0, [("192.0.2.1", _t(0), "a.txt"), ("192.0.2.9", _t(0), "a.txt"), ("192.0.2.3", _t(0), "a.txt")]),
    _message(1, [("192.0.2.9", _t(12), "a.txt"), ("192.0.2.3", _t(5), "a.txt")]),
    _message(2, [("192.0.2.1", _t(30), "a.txt"), ("192.0.2.9", _t(6), "a.txt"), ("192.0.2.3", _t(9), "a.txt")]),
]


def _stream_folder(spark, per_file):
    folder = workspace(spark, "stream-input")
    for chunk in per_file:
        spark.createDataFrame(chunk, STORED_MESSAGE).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_approx_distinct_clients_within_ten_percent(spark, sf01):
    approx = {r["file_name"]: r for r in parsing.approx_distinct_clients(spark, sf01).collect()}
    exact = detection.requests(spark, sf01).groupBy("file_name").agg(
        F.count_distinct("ip_address").alias("clients"), F.count(F.lit(1)).alias("requests"))
    for r in exact.collect():
        got = approx[r["file_name"]]
        assert got["requests"] == r["requests"]
        assert abs(got["approx_clients"] - r["clients"]) <= 0.1 * r["clients"]


def test_approx_gap_quantiles_rank_error(spark, sf01):
    quantiles = {r["file_name"]: r for r in detection.approx_gap_quantiles(spark, sf01).collect()}
    all_gaps = detection.request_gaps(spark, sf01).where("gap_s IS NOT NULL")
    per_file = {}
    for r in all_gaps.select("file_name", "gap_s").collect():
        per_file.setdefault(r[0], []).append(r[1])
    for name, values in per_file.items():
        q = quantiles[name]
        assert q["gaps"] == len(values)
        for col, level in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[col]
            assert sum(x <= v for x in values) >= (level - 0.01) * len(values)
            assert sum(x < v for x in values) <= (level + 0.01) * len(values)


def test_earlier_flags_trimmed_and_kept(spark):
    earlier = spark.createDataFrame([("10.0.0.1 ",), ("10.0.0.1",), ("",), ("  ",), ("10.0.0.2",)], "ip_address string")
    new = spark.createDataFrame([("10.0.0.2",), ("10.0.0.3",)], "ip_address string")
    merged = {r[0] for r in history.merge_flagged(earlier, new).collect()}
    added = {r[0] for r in history.new_flags_only(earlier, new).collect()}
    assert merged == {"10.0.0.1", "10.0.0.2", "10.0.0.3"} and added == {"10.0.0.3"}


def _state_rows(spark, state):
    history_rows = sorted(map(tuple, tables.read_table(spark, state.history).collect()))
    flags = sorted(map(tuple, tables.read_table(spark, state.flagged).collect()))
    return history_rows, flags


def test_flagship_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf01, capsys):
    detection.flagged_ips(spark, sf01).explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<file_name:string,value:string>" in plan
    assert plan.count("Arguments: hashpartitioning") <= 3
