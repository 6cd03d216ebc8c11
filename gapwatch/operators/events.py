"""Control-topic records: load events and batch-id records.

A load event is a JSON object with string keys ``action``, ``eventType`` and
``status``, a numeric ``ts`` (epoch milliseconds) and a ``payload`` object of
seven strings.  A batch-id record is a flat object of four strings.  Decoding
is strict: every key must be present with the right JSON type; extra keys are
ignored.  Invalid messages are kept with a reason instead of being dropped.

Each message is parsed once into a VARIANT; type checks and field reads work
on that value inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import jsonfields as J
from gapwatch.functions.logline import LINE_WHITESPACE
from gapwatch.schemas import BATCH_RECORD_FIELDS, PAYLOAD_FIELDS

LOAD_EVENT_TOPIC = "load-events"
BATCH_ID_TOPIC = "batch-ids"

EVENT_STRINGS = ["action", "eventType", "status"]


def positions(messages: DataFrame, topic: str) -> DataFrame:
    """``(partition, offset, value)`` of one topic, each position once."""
    return messages.where(F.col("topic") == topic).select("partition", "offset", "value").distinct()


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The name of the first failing check, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for ok, name in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def _parsed(messages: DataFrame, topic: str) -> DataFrame:
    return J.with_document(positions(messages, topic), F.col("value"), "_doc")


def load_event_reason(doc: Column) -> Column:
    """Why a parsed load event is invalid, or NULL when it is valid."""
    checks = [(doc.isNotNull(), "not_json"), (J.is_object(doc), "not_object")]
    checks += [(J.is_string(doc, f"$.{k}"), f"bad_{k}") for k in EVENT_STRINGS]
    checks += [(J.long_field(doc, "$.ts").isNotNull(), "bad_ts"), (J.is_object(doc, "$.payload"), "bad_payload")]
    checks += [(J.is_string(doc, f"$.payload.{k}"), f"bad_payload_{k}") for k in PAYLOAD_FIELDS]
    return _first_failure(checks)


def classify_load_events(messages: DataFrame) -> DataFrame:
    """Every load-event message with ``reason`` (NULL when valid) and its decoded fields.

    Columns: partition, offset, value, reason, action, eventType, status, ts,
    payload.  Decoded fields are NULL for invalid messages.
    """
    doc = F.col("_doc")
    staged = _parsed(messages, LOAD_EVENT_TOPIC).select("partition", "offset", "value", "_doc", load_event_reason(doc).alias("reason"))
    ok = F.col("reason").isNull()
    payload = F.struct(*(J.string_field(doc, f"$.payload.{k}").alias(k) for k in PAYLOAD_FIELDS))
    return staged.select(
        "partition",
        "offset",
        "value",
        "reason",
        *(F.when(ok, J.string_field(doc, f"$.{k}")).alias(k) for k in EVENT_STRINGS),
        F.when(ok, J.long_field(doc, "$.ts")).alias("ts"),
        F.when(ok, payload).alias("payload"),
    )


def valid_events(classified: DataFrame) -> DataFrame:
    """The valid events of :func:`classify_load_events`: partition, offset, action, eventType, status, ts, payload."""
    return classified.where(F.col("reason").isNull()).drop("reason", "value")


def invalid_events(classified: DataFrame) -> DataFrame:
    """The invalid messages of :func:`classify_load_events`: partition, offset, value, reason."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def batch_table_status(events: DataFrame) -> DataFrame:
    """Where each batch table stands after its load events, whatever order they arrived in.

    Columns: table_name (trimmed, lower case), status and latest_ts of the
    latest event (greatest ts, then offset, then partition), last_success_ts,
    failures since then (all, without a success) and events.
    """
    named = events.select(
        F.lower(F.btrim("payload.batchTable", F.lit(LINE_WHITESPACE))).alias("table_name"),
        F.upper(F.btrim("status", F.lit(LINE_WHITESPACE))).alias("status"), "ts", "offset", "partition")
    per_time = named.groupBy("table_name", "status", "ts").agg(F.count("*").alias("n"), F.max(F.struct("offset", "partition")).alias("at"))
    success = F.when(F.col("status") == "SUCCESS", F.col("ts"))
    last = per_time.groupBy("table_name").agg(
        F.max(F.struct("ts", "at", "status")).alias("latest"), F.max(success).alias("last_success_ts"), F.sum("n").alias("events"))
    failed = per_time.where("status = 'FAILED'").select("table_name", "ts", "n").join(last, "table_name")
    since = failed.where("last_success_ts is null or ts > last_success_ts").groupBy("table_name").agg(F.sum("n").alias("failures"))
    return last.join(since, "table_name", "left").select(
        "table_name", "latest.status", F.col("latest.ts").alias("latest_ts"), "last_success_ts", F.coalesce("failures", F.lit(0)).alias("failures"), "events")


def load_event_decode(messages: DataFrame) -> DataFrame:
    """One row per load-event message: partition, offset, is_valid, action, event_type, status, ts, run_id."""
    return classify_load_events(messages).select(
        "partition",
        "offset",
        F.col("reason").isNull().alias("is_valid"),
        "action",
        F.col("eventType").alias("event_type"),
        "status",
        "ts",
        F.col("payload.runId").alias("run_id"),
    )


def load_event_json() -> Column:
    """JSON text of decoded load events, payload nested."""
    return F.to_json(F.struct("action", "eventType", "status", "ts", "payload"))


def load_event_encode(messages: DataFrame) -> DataFrame:
    """Valid load events encoded back to JSON: partition, offset, json."""
    events = valid_events(classify_load_events(messages))
    return events.select("partition", "offset", load_event_json().alias("json"))


def batch_record_reason(doc: Column) -> Column:
    """Why a parsed batch-id record is invalid, or NULL when it is valid."""
    checks = [(doc.isNotNull(), "not_json"), (J.is_object(doc), "not_object")]
    checks += [(J.is_string(doc, f"$.{k}"), f"bad_{k}") for k in BATCH_RECORD_FIELDS]
    return _first_failure(checks)


def batch_record_roundtrip(messages: DataFrame) -> DataFrame:
    """Valid batch-id records decoded strictly and encoded again.

    Columns: partition, offset, the four record strings, json.
    """
    doc = F.col("_doc")
    staged = _parsed(messages, BATCH_ID_TOPIC).drop("value").where(batch_record_reason(doc).isNull())
    decoded = staged.select("partition", "offset", *(J.string_field(doc, f"$.{k}").alias(k) for k in BATCH_RECORD_FIELDS))
    return decoded.withColumn("json", F.to_json(F.struct(*BATCH_RECORD_FIELDS)))


def json_fields_lenient(messages: DataFrame) -> DataFrame:
    """Single load-event fields read leniently: partition, offset, status, ts_int, ts_time.

    ``status`` is the top-level string or NULL; ``ts_int`` the top-level number
    truncated to a 32-bit integer or NULL; ``ts_time`` the number as epoch
    milliseconds.  A string of digits is not a number.
    """
    doc = F.col("_doc")
    obj = J.is_object(doc)
    return _parsed(messages, LOAD_EVENT_TOPIC).select(
        "partition",
        "offset",
        F.when(obj, J.string_field(doc, "$.status")).alias("status"),
        F.when(obj, J.int_field(doc, "$.ts")).alias("ts_int"),
        F.when(obj, J.millis_time_field(doc, "$.ts")).alias("ts_time"),
    )
