"""Backtests, attack damage, suspicious clients and log delivery over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.operators import clients, delivery, outcomes
from gapwatch.plans import assessment
from tests.helpers import duckdb_rows, spark_rows

RECORDS = "file_name string, ip_address string, event_ts timestamp, status int, path string"


def _at(second: int) -> dt.datetime:
    return dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_backtest_blocks_from_the_second_after_the_flag(spark):
    sent = [("f", "a", s) for s in (0, 3, 3, 4, 20)] + [("g", "a", 3)] + [("f", "flood", 60)] * 20 + [("f", "flood", 119), ("f", "flood", 120)]
    rows = spark.createDataFrame([(f, ip, _at(s)) for f, ip, s in sent], "file_name string, ip_address string, event_ts timestamp")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in outcomes.detector_backtest(rows, (0, 2, 16)).collect()}
    assert found == {
        ("above", 0): (2, 3, 0, 21), ("above", 2): (2, 3, 0, 21), ("above", 16): (1, 1, 0, 21),
        ("at_most", 0): (2, 4, 1, 20), ("at_most", 2): (2, 4, 1, 20), ("at_most", 16): (2, 4, 1, 20),
    }
    assert [tuple(row)[2:] for row in outcomes.detector_backtest(rows.limit(0), (1,)).collect()] == [(0, 0, 0, 0)] * 2


def test_impact_compares_ordinary_clients_with_the_time_before(spark):
    usual = [("f", ip, 60 * m, 200) for m in range(10) for ip in ("a", "b")]
    attack = [("f", "flood", 60 * m + 1, 200) for m in (10, 11) for _ in range(60)]
    during = [("f", "a", 605, 503), ("f", "a", 660, None), ("f", "new", 719, 500), ("f", "b", 530, 599), ("other", "b", 610, 200)]
    rows = spark.createDataFrame([(f, ip, _at(s), status, "/") for f, ip, s, status in usual + attack + during], RECORDS)
    assert spark_rows(outcomes.attack_impact(rows)) == [("f", _at(600).replace(tzinfo=None), 2, 5, 3, 1, 2, 2, 1)]
    alone = spark.createDataFrame([("f", "flood", _at(60 * m), 200, "/") for m, n in enumerate([1, 1, 1, 1, 1, 60]) for _ in range(n)], RECORDS)
    assert [tuple(row)[3:] for row in outcomes.attack_impact(alone).collect()] == [(0,) * 6]


def test_spans_of_missing_pages_match_a_search_of_every_span(spark):
    draw = np.random.default_rng(3)
    rows = [
        (f"f{draw.integers(3)}", f"10.0.0.{draw.integers(4)}", int(draw.integers(6000)), int(draw.choice([404, 404, 200])), [None, "/a", "/A", "/b?x", "/b?y", "/c", "/d", "/e"][draw.integers(8)])
        for _ in range(400)
    ]
    rows += [("f0", "edge", s, 404, path) for s, path in ((0, "/a"), (1, "/b"), (599, "/c"), (600, "/d"), (600, "/d"))]
    expected = []
    for ip in {row[1] for row in rows}:
        probes = [(f, s, path.split("?")[0]) for f, who, s, status, path in rows if who == ip and status == 404 and path]
        spans = []
        for start in {s for _, s, _ in probes}:
            inside = [p for p in probes if start <= p[1] < start + 600]
            spans.append((-len({p[2] for p in inside}), start, len(inside), len({p[0] for p in inside})))
        fewer, start, probed, files = min(spans)
        if fewer <= -4:
            expected.append((ip, _at(start).replace(tzinfo=None), -fewer, probed, files))
    frame = spark.createDataFrame([(f, ip, _at(s), status, path) for f, ip, s, status, path in rows], RECORDS)
    assert len(expected) >= 3
    assert spark_rows(clients.probing_clients(frame)) == sorted(expected)


def test_scores_match_distances_worked_out_at_once(spark, tables_dir):
    names, counts = duckdb_rows(assessment.UNUSUAL_CLIENTS_COUNTS_SQL, tables_dir)
    found = assessment.unusual_clients(spark, tables_dir)
    assert found.columns == [*names, "score"]
    scores = {row["ip_address"]: row["score"] for row in found.collect()}
    assert spark_rows(found.drop("score")) == counts
    n, paths, errors, minutes = np.array([row[1:] for row in counts], float).T
    x = np.stack([np.log1p(n), np.log1p(paths), np.log1p(minutes), errors / n])
    away = x - x.mean(axis=1, keepdims=True)
    expected = (away * np.linalg.solve(np.cov(x, bias=True) + 0.001 * np.eye(4), away)).sum(axis=0)
    assert [scores[row[0]] for row in counts] == pytest.approx(list(expected), abs=1e-6)


def test_a_single_client_is_not_unusual(spark):
    one = spark.createDataFrame([("f", "a", _at(0), 404, None)] * 3, RECORDS)
    assert [tuple(row) for row in clients.unusual_clients(one).collect()] == [("a", 3, 0, 3, 1, 0.0)]
    assert clients.unusual_clients(one.limit(0)).count() == 0


def test_delivery_of_daily_logs(spark):
    landed = [
        ("access-web-1-20240304.log", 6), ("access-web-1-20240304.log", 4), ("access-web-1-20240306 (copy).log", 5), ("access-web-1-20240306.log", 3),
        ("access-web-1-20240307.log", 9), ("access--20240301.log", 1), ("access-web-1-20240230.log", 1), ("error-web-1-20240301.log", 1), ("access-Web-1-20240301.log", 2),
    ]
    lines = [("access-web-1-20240304.log", 1, "é"), ("access-web-1-20240304.log", 1, "é"), ("access-web-1-20240304.log", 2, "ab"), ("access-web-1-20240306.log", 1, "ab")]
    found = delivery.delivery_audit(spark.createDataFrame(landed, "file_name string, length long"), spark.createDataFrame(lines, "file_name string, line_no long, value string"))
    assert [(row[0], row[1].isoformat()[5:], *row[2:]) for row in found.orderBy("server", "log_day").collect()] == [
        ("Web-1", "03-01", 1, 2, 0, "unread"), ("web-1", "03-04", 1, 6, 6, "complete"), ("web-1", "03-05", 0, 0, 0, "missing"), ("web-1", "03-06", 2, 8, 3, "incomplete"),
        ("web-1", "03-07", 1, 9, 0, "unread"),
    ]


def test_attack_impact_reads_each_record_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    ids = spark.range(300).withColumn("minute", F.when(F.col("id") < 200, 0).otherwise(F.col("id")))
    rows = ids.select(counted.asNondeterministic()(F.lit("f")).alias("file_name"), F.concat(F.lit("10.0.0."), "id").alias("ip_address"),
                      F.timestamp_seconds(F.col("minute") * 60).alias("event_ts"), F.lit(500).alias("status"))
    assert [tuple(row)[2:] for row in outcomes.attack_impact(rows).collect()] == [(1, 0, 200, 0, 200, 0, 0)]
    assert read.value == 300
