"""Inputs that once gave wrong rows without an error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from gapwatch.functions import jsonfields
from gapwatch.functions.logline import request_head
from gapwatch.operators import messages
from gapwatch.plans import catalog
from gapwatch.sources import tables

def _linked_tables(source, target, *without):
    """A folder with the tables of ``source``, which may be read-only, but those named."""
    target.mkdir()
    for table in os.listdir(source):
        if table.removesuffix(".parquet") not in without:
            os.symlink(os.path.join(source, table), target / table)
    return str(target)


MESSAGE = "topic string, partition int, offset long, value string, published_at timestamp"
REQUEST = '{"ipAddress":"%s","dateDs":"04/Mar/2024:10:00:%02d","fileName":"%s"}'


def test_leading_white_space_is_not_a_client(spark):
    lines = spark.createDataFrame([("\t - - [04/Mar/2024:10:00:00 +0000] \"GET\"",), ("\t1.2.3.4 - - [04/Mar/2024:10:00:00 +0000] \"GET\"",)], "value string")
    assert [row[0] for row in lines.select(request_head(lines["value"])).collect()] == ["", "1.2.3.4 - - [04/Mar/2024:10:00:00 +0000]"]


def test_text_after_a_json_value_is_refused(spark):
    # Deliberately corrupted values, made up for this test.
    broken = ['{"a":1} junk', '{"a":1}] junk', '{"a":1}],[1', '{"a":1}{"a":1}', '{"a":1}}', '{"a":1},', ""]
    whole = ['{"a":1}', ' {"a":{"b":[1]}} ', "7"]
    rows = spark.createDataFrame([(text,) for text in [*broken, *whole, None]], "value string")
    read = {row[0]: row[1] for row in jsonfields.with_document(rows, rows["value"], "doc").select("value", "doc").selectExpr("value", "doc is not null").collect()}
    assert read == {**dict.fromkeys([*broken, None], False), **dict.fromkeys(whole, True)}
    wire = spark.createDataFrame([("t", 0, k, text, None) for k, text in enumerate([*broken[:5], whole[0] + "," + whole[1]])], MESSAGE)
    rejects = {(row["offset"], row["reason"]) for row in messages.message_rejects(wire).collect()}
    assert rejects == {*((k, "bad_message") for k in range(5)), (5, "bad_address")}


def test_a_text_that_is_no_time_fails_a_load(spark):
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    good = spark.createDataFrame([("2024-02-29 00:00:00",), (None,)], "at string")
    assert [row[0] is None for row in tables.conform(good, schema).collect()] == [False, True]
    for text in ("garbage", "2024-02-30 00:00:00"):
        with pytest.raises(Exception, match="not a time"):
            tables.conform(spark.createDataFrame([(text,)], "at string"), schema).collect()


def test_audited_loads_record_a_publish_time(spark, sf001):
    spec = catalog.stored_history(spark, sf001, "published")
    tables.overwrite(spark, spec, tables.read_table(spark, spec).limit(1), catalog.history_audit())
    assert tables.read_table(spark, tables.log_spec(spec.database)).first()["src_publ_ts"] is not None
