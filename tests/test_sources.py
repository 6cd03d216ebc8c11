"""Sources, sinks and catalog operations on files and rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gapwatch.operators import audit, events, history
from gapwatch.plans import catalog, control
from gapwatch.schemas import HISTORY, LOAD_LOG
from gapwatch.session import workspace_database
from gapwatch.sources import tables, topics

UTC = dt.timezone.utc


def _write(path, text, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_typed_view_refuses_missing_and_unsafe_columns(spark):
    ok = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, tzinfo=UTC), "f")], HISTORY)
    assert history.typed(ok).schema == HISTORY
    with pytest.raises(ValueError):
        history.typed(ok.drop("file_name"))
    with pytest.raises(Exception):
        history.typed(ok.withColumn("event_ts", F.lit("2024-01-01 00:00:00")))
    assert history.empty(spark).schema == HISTORY and history.empty(spark).count() == 0


def test_conform_matches_names_and_fails_on_missing(spark):
    df = spark.createDataFrame([("f", "2024-01-01 00:00:05", "A", "x")], "FILE_NAME string, event_ts string, Ip_Address string, note string")
    got = tables.conform(df, HISTORY).collect()[0]
    assert got["ip_address"] == "A" and got["file_name"] == "f"
    assert got["event_ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 5)
    with pytest.raises(ValueError):
        tables.conform(df.drop("note", "FILE_NAME"), HISTORY)


def test_json_encode_nulls_round_trip(spark, sf01):
    log = spark.read.parquet(f"{sf01}/load_log.parquet")
    encoded = [json.loads(r[0]) for r in audit.encode_with_nulls(log).collect()]
    assert all(set(e) == set(LOAD_LOG.fieldNames()) for e in encoded)
    originals = log.select(*(F.unix_millis(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp"
                             else F.col(f.name) for f in LOAD_LOG.fields)).collect()
    assert sorted(json.dumps(e, sort_keys=True) for e in encoded) == sorted(
        json.dumps(r.asDict(), sort_keys=True) for r in originals)
    assert any(e["nom_bus_expry_ts"] is None for e in encoded)
    assert any(e["nom_bus_eff_ts"] == -5364662400000 for e in encoded)


def test_batch_records_strict_and_round_trip(spark):
    fields = ["src_impl_pit_id", "src_proc_pit_id", "data_typ_shrt_nm", "impl_btch_pit_id"]
    good = dict(zip(fields, ["I1", "P1", " req ", "Bé"]))
    # Made-up batch-id records, one valid and four broken.
    values = [json.dumps(good), json.dumps({**good, "extra": 1}), json.dumps({**good, "src_proc_pit_id": None}),
              json.dumps({**good, "data_typ_shrt_nm": 5}), json.dumps({k: v for k, v in good.items() if k != "impl_btch_pit_id"}),
              "[1, 2]"]
    msgs = spark.createDataFrame([("batch-ids", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset bigint, value string")
    rows = {r["offset"]: r for r in events.batch_record_roundtrip(msgs).collect()}
    assert set(rows) == {0, 1}
    assert json.loads(rows[0]["json"]) == good and rows[1]["data_typ_shrt_nm"] == " req "


def test_audited_loads_write_one_audit_row_each(spark, sf01):
    before = spark.catalog.listDatabases()
    result = catalog.table_overwrite(spark, sf01)
    assert result.count() > 0
    databases = {d.name for d in spark.catalog.listDatabases()} - {d.name for d in before}
    (database,) = [d for d in databases if d.startswith("gw_overwrite")]
    log = spark.table(f"{database}.{tables.LOAD_LOG_TABLE}").collect()
    assert len(log) == 1 and log[0]["logl_tbl_nm"] == "request_history" and log[0]["asset_cd"] == "weblog"
    assert log[0]["nom_bus_eff_ts"].year == 1800 and log[0]["nom_bus_expry_ts"].year == 2999


def test_load_audit_log_row(spark, sf01):
    row = catalog.load_audit_log(spark, sf01).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["log_database"], r["logl_tbl_nm"], r["data_contxt_cd"], r["asset_cd"]) == (
        "weblog", "request_history", "PH", "weblog")
    assert r["appl_id"] == spark.sparkContext.applicationId
    assert r["src_publ_ts"].replace(tzinfo=None) == dt.datetime(2024, 3, 10, 12, 0)
    assert audit.log_database("Sales_ODS_x_ods") == "sales_x"


def test_table_drop_and_stats(spark, sf01):
    assert [tuple(r) for r in catalog.table_drop(spark, sf01).collect()] == [(False, 0)]
    stats = catalog.table_stats(spark, sf01).collect()
    assert stats and all(r["size_bytes"] > 0 and r["row_count"] > 0 for r in stats)


def test_overwrite_from_the_same_table_keeps_rows(spark, sf01):
    spec = catalog.history_spec(workspace_database(spark, "self"))
    tables.create_table(spark, spec)
    tables.append(spark, spec, spark.read.parquet(f"{sf01}/request_history.parquet"))
    before = tables.read_table(spark, spec).count()
    doubled = tables.read_table(spark, spec).unionByName(tables.read_table(spark, spec))
    tables.overwrite(spark, spec, doubled, catalog.history_audit())
    assert tables.read_table(spark, spec).count() == 2 * before


def test_commit_offsets_are_next_offsets(spark, sf01):
    got = {(r["topic_nm"], r["prtn_nbr"]): r["offset"] for r in control.commit_offsets(spark, sf01).collect()}
    wire = spark.read.parquet(f"{sf01}/wire_messages.parquet").groupBy("topic", "partition").agg(F.max("offset"))
    assert got == {(r[0], r[1]): r[2] + 1 for r in wire.collect()}


def test_partition_stats_match_stored_rows_and_the_catalog(spark, sf01):
    stats = catalog.partition_stats(spark, sf01).collect()
    history = spark.read.parquet(f"{sf01}/request_history.parquet")
    largest = history.agg(F.max("file_name")).first()[0]
    assert len(stats) == 1 and stats[0]["file_name"] == largest
    assert stats[0]["row_count"] == history.where(F.col("file_name") == largest).count()
    assert stats[0]["size_bytes"] > 0
    databases = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("gw_part_stats")]
    described = spark.sql(f"DESCRIBE EXTENDED `{databases[-1]}`.request_history "
                          f"{tables.partition_spec({'file_name': largest})}").collect()
    statistics = [r["data_type"] for r in described if r["col_name"] == "Partition Statistics"]
    assert statistics and f"{stats[0]['row_count']} rows" in statistics[0]


def test_kafka_ranges_are_handed_to_the_source():
    topic = topics.KafkaTopic("broker:9092", "weblog-requests")
    assert topic.range_options() == {"startingOffsets": "earliest", "endingOffsets": "latest"}
    assert topic.range_options({1: 7, 0: 23}, {0: 30, 1: 9}) == {
        "startingOffsets": '{"weblog-requests": {"0": 23, "1": 7}}', "endingOffsets": '{"weblog-requests": {"0": 30, "1": 9}}'}
