"""Records, networks, episodes and audits over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gapwatch.operators import audit, events, history, messages, networks, records, traffic
from gapwatch.plans import investigation
from tests.helpers import spark_rows

LINES = "file_name string, line_no long, value string"
HEAD = '10.0.0.1 - %s [04/Mar/2024:10:00:0%d +0000]'


def _at(second: int, day: int = 4) -> dt.datetime:
    return dt.datetime(2024, 3, day, 10, second // 60, second % 60, tzinfo=dt.timezone.utc)


def test_records_of_escaped_and_cut_lines(spark):
    long_path = "/" + "\\\\x" * 20_000
    ends = [
        ' "GET /a?b HTTP/1.1" 200 12 "-" "say \\"hi\\" \\\\" and more', ' "GET /a  HTTP/1.1" 404 - "http://r" "-"', ' "GET /a HTTP/1.1" 200 12 "cut',
        ' "-" 400 0 "" ""', f' "GET {long_path} x" 200 999999999999999 "é\U0001f600\\é" "z"', "", ' "GET /a b" 20 1 "-" "-"',
    ]
    rows = [("a.log", k, "\t" * (k % 2) + HEAD % ("-" if k else "mary-ann", k) + end) for k, end in enumerate(ends)]
    found = records.access_records(spark.createDataFrame(rows + rows[:2] + [("a.log", 9, "junk")], LINES)).orderBy("line_no").collect()
    assert [row["user_name"] for row in found] == ["mary-ann", *[None] * 6]
    assert [tuple(row)[5:] for row in found] == [
        ("GET", "/a?b", "HTTP/1.1", 200, 12, None, 'say \\"hi\\" \\\\'), (None, None, None, 404, None, "http://r", None), (None,) * 7,
        (None, None, None, 400, 0, "", ""), ("GET", long_path, "x", 200, 999999999999999, "é\U0001f600\\é", "z"), (None,) * 7, (None,) * 7,
    ]


def test_networks_of_addresses(spark):
    expected = {
        "192.0.2.7": "192.0.2.0/24", "255.255.255.255": "255.255.255.0/24", "192.0.02.7": None, "256.0.0.1": None, "1.2.3": None, "1.2.3.4\n": None,
        "2001:DB8:0:10::1": "2001:db8:0:10::/64", "::": "0:0:0:0::/64", "::1": "0:0:0:0::/64", "1::": "1:0:0:0::/64", "2001:0db8:0000:0010:0:0:0:1": "2001:db8:0:10::/64",
        "1:2:3:4:5:6:7::": "1:2:3:4::/64", "::2:3:4:5:6:7:8": "0:2:3:4::/64", "1:2:3:4:5:6:7:8::": None, "1:2:3:4:5:6:7": None, "1::2::3": None, ":::": None,
        ":1:2:3:4:5:6:7": None, "12345::": None, "g::": None, "host.example": None, "": None, "fe80::1%eth0": None,
    }
    rows = spark.createDataFrame([(text,) for text in expected], "ip string")
    assert {row[0]: row[1] for row in rows.select("ip", networks.network(F.col("ip"))).collect()} == expected


def test_networks_count_flagged_addresses_and_all_requests(spark):
    flagged = spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",), ("::1",), ("host",)], "ip_address string")
    sent = spark.createDataFrame([("192.0.2.2",)] * 3 + [("192.0.2.9",), ("host",), ("198.51.100.1",)], "ip_address string")
    assert spark_rows(networks.flagged_networks(flagged, sent)) == [("0:0:0:0::/64", 1, 0, 0), ("192.0.2.0/24", 2, 2, 4)]


def test_overload_episodes_join_neighbouring_minutes(spark):
    per_minute = {**dict.fromkeys(range(0, 36, 3), 1), 40: 9, 41: 20, 43: 10}  # usual level 51/15; above 10.2 only minute 41
    rows = [("a.log", f"10.0.0.{k % 3}", _at(0) + dt.timedelta(minutes=m)) for m, n in per_minute.items() for k in range(n)]
    frame = spark.createDataFrame(rows, "file_name string, ip_address string, event_ts timestamp")
    assert [tuple(row)[3:] + (row["minutes"],) for row in traffic.overload_episodes(frame, 3).select("file_name", "episode_start", "minutes", "requests", "clients", "top_client_requests").collect()] == [(20, 3, 7, 1)]
    spans = traffic.overload_episodes(frame, 2).select("minutes", "requests").collect()
    assert sorted(map(tuple, spans)) == [(1, 10), (2, 29)]


def test_evidence_of_an_address_without_requests(spark):
    flagged = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",)], "ip_address string")
    lines = [("a.log", 1, HEAD % ("-", 1) + ' "GET /b?x=1 H" 500 5 "-" "-"'), ("b.log", 1, HEAD % ("-", 2) + ' "GET /a?y H" 200 - "-" "-"'), ("b.log", 2, HEAD % ("-", 3))]
    found = spark_rows(records.flag_evidence(flagged, records.access_records(spark.createDataFrame(lines, LINES))))
    naive = [at.replace(tzinfo=None) for at in (_at(1), _at(3))]
    assert found == [("10.0.0.1", 3, 2, *naive, 3, 1, 5, "/a"), ("10.0.0.2", 0, 0, None, None, 0, 0, 0, None)]


def test_reconciliation_counts_equal_requests(spark):
    columns = "ip_address string, event_ts timestamp, file_name string"
    sources = spark.createDataFrame([("a", _at(1), "f")] * 3 + [("b", _at(1), "f"), ("a", _at(1), "g")], columns)
    stored = spark.createDataFrame([("a ", _at(1), "f")] * 2 + [("b", _at(1), "f")] * 4 + [(" ", _at(1), "f"), (None, None, "f"), ("a", None, "h")], columns)
    assert spark_rows(history.reconcile(sources, stored)) == [("f", 3, 1, 3, 2), ("g", 0, 1, 0, 0), ("h", 0, 0, 0, 1)]


def test_validity_ends_before_the_next_load(spark):
    columns = "logl_tbl_nm string, asset_cd string, nom_bus_eff_ts timestamp, nom_bus_expry_ts timestamp, sys_eff_ts timestamp, appl_id string"
    rows = [
        (" T ", None, None, None, _at(1), "a"), ("t", None, _at(10), _at(5), _at(1), "b"), ("t", None, _at(20), None, _at(1), "c"), ("t", None, _at(20), None, _at(1), "d"),
        ("t", None, _at(20), _at(59), _at(0), "z"), ("t", "x", _at(15), _at(30), _at(1), "e"),
    ]
    found = audit.validity_chain(spark.createDataFrame(rows * 2, columns)).selectExpr("asset_cd", "appl_id", "unix_seconds(valid_from)", "unix_seconds(valid_to)")
    base = int(_at(0).timestamp())
    assert spark_rows(found) == [("x", "e", base + 15, base + 30), (None, "a", -5364662400, base + 9), (None, "d", base + 20, 32503593600)]


def test_status_does_not_depend_on_arrival(spark):
    rows = [(0, 1, "FAILED", 30), (0, 2, "success ", 20), (0, 3, "Failed", 10), (1, 3, "failed", 40), (0, 4, "RUNNING", 40), (0, 5, "FAILED", 20)]
    frame = spark.createDataFrame(rows, "partition int, offset long, status string, ts long").withColumn("payload", F.struct(F.lit(" Tab").alias("batchTable")))
    assert spark_rows(events.batch_table_status(frame)) == [("tab", "RUNNING", 40, 20, 2, 6)]


def test_each_message_is_parsed_once_and_repeated_extra_keys_are_ignored(spark):
    value = '{"ipAddress":"10.0.0.1","dateDs":"04/Mar/2024:10:00:00","fileName":"a.log","x":1,"x":2}'
    wire = spark.createDataFrame([("t", 0, 1, value)], "topic string, partition int, offset long, value string")
    assert [row["ip_address"] for row in messages.unpack_messages(wire).collect()] == ["10.0.0.1"]
    control = spark.createDataFrame([(events.LOAD_EVENT_TOPIC, 0, 1, "{}")], "topic string, partition int, offset long, value string")
    for frame in (events.load_event_encode(control), events.json_fields_lenient(control), messages.unpack_messages(wire)):
        assert frame._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_reconciliation_by_more_tasks_gives_the_same_rows(spark, odd, monkeypatch):
    expected = spark_rows(investigation.history_reconciliation(spark, odd))
    monkeypatch.setattr(investigation, "REQUESTS_PER_TASK", 1000)
    dealt, reconcile = [], history.reconcile
    monkeypatch.setattr(history, "reconcile", lambda sources, stored, tasks: dealt.append(tasks) or reconcile(sources, stored, tasks))
    assert spark_rows(investigation.history_reconciliation(spark, odd)) == expected
    assert dealt[0] > 8
