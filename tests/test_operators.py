"""Operators on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gapwatch.operators import events, gaps, messages, parse
from gapwatch.schemas import HISTORY

UTC = dt.timezone.utc


def _lines(spark, values, file_name="a.log"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def test_parse_handles_zones_users_and_bad_lines(spark):
    # Made-up log lines, including malformed ones.
    values = [
        '192.0.2.1 - - [04/Mar/2024:10:00:00 -0500] "GET / HTTP/1.1" 200 1 "-" "a-b"',
        '192.0.2.2 - jane-doe [04/Mar/2024:17:00:00 +0200] "GET /x HTTP/1.1" 200 - "-" "-"',
        '2001:db8::1 - - [04/Mar/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"\r',
        '  \t192.0.2.3 - - [04/Mar/2024:00:00:01 +0000]',
        "",
        "   \r",
        "%%%% junk %%%%",
        '192.0.2.4 - - [31/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        '192.0.2.5 - - [04/Mar/2024:24:00:00 +0000] "GET / HTTP/1.1" 200 1',
        '192.0.2.6 - - [04/Mar/2024:23:59:60 +0000] "GET / HTTP/1.1" 200 1',
        '192.0.2.7 - - [04/MAR/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        '192.0.2.8 - - [04/Mar/2024:00:0',
    ]
    lines = _lines(spark, values)
    got = {r["line_no"]: (r["ip_address"], r["event_ts"]) for r in parse.parse_requests(lines).collect()}
    assert got[1] == ("192.0.2.1", dt.datetime(2024, 3, 4, 15, 0, tzinfo=UTC).astimezone().replace(tzinfo=None))
    assert got[2][1] == got[1][1]
    assert got[3][0] == "2001:db8::1" and got[4][0] == "192.0.2.3"
    assert set(got) == {1, 2, 3, 4}
    reasons = {r["line_no"]: r["reason"] for r in parse.rejected_lines(lines).collect()}
    assert reasons == {5: "blank", 6: "blank", 7: "malformed", 8: "bad_time", 9: "bad_time", 10: "bad_time",
                       11: "bad_time", 12: "malformed"}


def test_repeated_lines_count_once(spark):
    row = '192.0.2.1 - - [04/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1'
    lines = spark.createDataFrame([("a.log", 1, row), ("a.log", 1, row), ("a.log", 2, row)],
                                  "file_name string, line_no bigint, value string")
    assert parse.parse_requests(lines).count() == 2
    gaps_rows = gaps.request_gaps(parse.parse_requests(lines)).collect()
    assert sorted(r["gap_s"] for r in gaps_rows if r["gap_s"] is not None) == [0]


def _history(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(ip, base + dt.timedelta(seconds=s), f) for ip, s, f in rows], HISTORY)


SCENARIO = [
    ("192.0.2.1", 0, "a.txt"), ("192.0.2.1", 30, "a.txt"),
    ("192.0.2.2", 0, "a.txt"), ("192.0.2.2", 2, "a.txt"),
    ("192.0.2.3", 0, "a.txt"), ("192.0.2.3", 8, "a.txt"),
    ("192.0.2.4", 0, "a.txt"), ("192.0.2.4", 9, "a.txt"),
    ("192.0.2.5", 0, "a.txt"),
    ("192.0.2.6", 0, "a.txt"), ("192.0.2.6", 0, "a.txt"),
    ("192.0.2.8", 0, "a.txt"), ("192.0.2.8", 60, "b.txt"),
]


def test_detection_scenario(spark):
    requests = _history(spark, SCENARIO)
    above = {r[0] for r in gaps.flagged_ips(requests, 8).collect()}
    at_most = {r[0] for r in gaps.flagged_ips(requests, 8, direction="at_most").collect()}
    assert above == {"192.0.2.1", "192.0.2.4"}
    assert at_most == {"192.0.2.2", "192.0.2.3", "192.0.2.6"}


def test_violations_and_sessions_agree_with_flags(spark):
    requests = _history(spark, SCENARIO + [("192.0.2.9", 0, "a.txt"), ("192.0.2.9", 12, "a.txt"),
                                            ("192.0.2.9", 6, "a.txt")])
    per_client = {(r["file_name"], r["ip_address"]): r for r in gaps.violations_per_file_ip(requests, 8).collect()}
    assert per_client[("a.txt", "192.0.2.6")]["max_gap_s"] == 0
    assert per_client[("a.txt", "192.0.2.5")]["max_gap_s"] is None
    assert per_client[("a.txt", "192.0.2.9")]["violations"] == 0
    sessions = gaps.client_sessions(requests, 8).groupBy("file_name", "ip_address").count()
    multi = {r["ip_address"] for r in sessions.where("count > 1").collect()}
    assert multi == {r[0] for r in gaps.flagged_ips(requests, 8).collect()}


def test_flood_of_one_client_in_one_second(spark):
    rows = [("203.0.113.77", 5, "a.txt")] * 500 + [("203.0.113.77", 20, "a.txt")]
    requests = _history(spark, rows)
    got = gaps.request_gaps(requests)
    assert got.count() == 501
    assert got.where("gap_s = 0").count() == 499 and got.where("gap_s = 15").count() == 1
    assert gaps.gap_violations(requests, 8).count() == 1


def test_pack_then_unpack_is_identity(spark):
    rows = [("192.0.2.%d" % (i % 7), i * 3, "a b.log" if i % 2 else 'q"},{x.log') for i in range(45)]
    history_rows = _history(spark, rows)
    packed = messages.pack_in_time_order(history_rows, 20)
    counts = {r["file_name"]: r for r in packed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["a b.log"]["n"] == 2 and counts['q"},{x.log']["n"] == 2
    envelope = packed.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                             F.monotonically_increasing_id().alias("offset"), "value")
    decoded = messages.unpack_messages(envelope).select("ip_address", "event_ts", "file_name")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, history_rows.collect()))


def test_unpack_rejects_bad_messages_and_objects(spark):
    # Made-up messages: padded values, a null address, a number for a time, truncated text.
    good = '{"ipAddress":"192.0.2.1 ","dateDs":"01/Jan/2024:00:00:00 ","fileName":"a.txt"}'
    values = [
        (0, good + "," + good.replace("192.0.2.1 ", "192.0.2.2") + " "),
        (1, '{"ipAddress":null,"dateDs":"01/Jan/2024:00:00:00","fileName":"a.txt"},' + good),
        (2, '{"ipAddress":"x","dateDs":1704067200,"fileName":"a.txt"}'),
        (3, '{"ipAddress":"x","dateDs":"31/Feb/2024:00:00:00","fileName":"a.txt","extra":1}'),
        (4, good[:30]),
        (5, None),
        (6, " "),
        (7, '{"ipAddress":"a},{b","dateDs":"01/Jan/2024:00:00:09","fileName":"a.txt","more":[1]}'),
    ]
    msgs = spark.createDataFrame([("t", 0, o, v) for o, v in values], "topic string, partition int, offset bigint, value string")
    ok = {(r["offset"], r["record_no"]): r["ip_address"] for r in messages.unpack_messages(msgs).collect()}
    assert ok == {(0, 0): "192.0.2.1", (0, 1): "192.0.2.2", (1, 1): "192.0.2.1", (7, 0): "a},{b"}
    rejected = {(r["offset"], r["record_no"]): r["reason"] for r in messages.message_rejects(msgs).collect()}
    assert rejected == {(1, 0): "bad_address", (2, 0): "bad_time", (3, 0): "bad_time", (4, None): "bad_message"}


def test_load_events_validity_and_round_trip(spark):
    payload = {k: "v" + k for k in ["batchTable", "client", "kafkaPiggyBack", "layoutName", "runId",
                                     "tabToValidate", "targetSchema"]}
    event = {"action": "LOAD", "eventType": "T", "status": "OK", "ts": 1710061966090, "payload": payload}

    def variant(**changes):
        e = json.loads(json.dumps(event))
        for k, v in changes.items():
            e[k] = v
        return json.dumps(e)

    # Made-up control messages, valid and broken in one way each.
    values = [
        json.dumps(event),
        variant(ts=1.9),
        variant(extra="x"),
        json.dumps({k: v for k, v in event.items() if k != "status"}),
        variant(status=None),
        variant(status=7),
        variant(ts="17"),
        variant(ts=10 ** 20),
        variant(payload=None),
        variant(payload={**payload, "runId": 5}),
        '{"action": "LOAD", "eventType"',
        "not json",
        variant(action="Café é ü"),
    ]
    msgs = spark.createDataFrame([("load-events", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset bigint, value string")
    decoded = {r["offset"]: r for r in events.load_event_decode(msgs).collect()}
    assert [decoded[i]["is_valid"] for i in range(len(values))] == [
        True, True, True, False, False, False, False, False, False, False, False, False, True]
    assert decoded[1]["ts"] == 1 and decoded[0]["run_id"] == "vrunId"
    encoded = {r["offset"]: json.loads(r["json"]) for r in events.load_event_encode(msgs).collect()}
    assert encoded[12]["action"] == "Café é ü" and encoded[0] == event
    lenient = {r["offset"]: r for r in events.json_fields_lenient(msgs).collect()}
    assert lenient[5]["status"] is None and lenient[6]["ts_int"] is None and lenient[1]["ts_int"] == 1
    assert lenient[0]["ts_int"] is None and lenient[0]["ts_time"] is not None


def test_texts_do_not_depend_on_the_session_zone(spark):
    from gapwatch.functions import timestamps as TS
    from gapwatch.functions.logline import render_log_time
    from gapwatch.sources.tables import conform

    instants = [dt.datetime(2024, 3, 10, 2, 30, 5, 120000, tzinfo=UTC), dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
                dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC), dt.datetime(1800, 1, 1, tzinfo=UTC)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
        got = df.select(TS.utc_seconds_text(F.col("t")), TS.utc_iso_millis_text(F.col("t")),
                        render_log_time(F.col("t"))).collect()
        texts = spark.createDataFrame([("2024-03-10 02:30:05",), ("2024-11-03 01:30:00",)], "event_ts string")
        back = [r[0] for r in conform(texts.withColumn("ip_address", F.lit("x")).withColumn("file_name", F.lit("f")),
                                      HISTORY).select(F.unix_seconds("event_ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [
        ("2024-03-10 02:30:05", "2024-03-10T02:30:05.120Z", "10/Mar/2024:02:30:05"),
        ("2024-11-03 05:30:00", "2024-11-03T05:30:00.000Z", "03/Nov/2024:05:30:00"),
        ("2024-11-03 06:30:00", "2024-11-03T06:30:00.000Z", "03/Nov/2024:06:30:00"),
        ("1800-01-01 00:00:00", "1800-01-01T00:00:00.000Z", "01/Jan/1800:00:00:00"),
    ]
    assert back == [int(dt.datetime(2024, 3, 10, 2, 30, 5, tzinfo=UTC).timestamp()),
                    int(dt.datetime(2024, 11, 3, 1, 30, tzinfo=UTC).timestamp())]
