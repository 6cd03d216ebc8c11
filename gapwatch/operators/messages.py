"""Request messages: JSON rendering, packing into topic messages and decoding.

A message carries the requests of one log file as JSON objects
``{"ipAddress":A,"dateDs":D,"fileName":F}`` joined by commas, without
brackets.  Decoding wraps a message in brackets and reads it as a JSON array,
which also accepts the padded values and trailing spaces some producers send
and values that themselves contain ``},{``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.jsonfields import with_list
from gapwatch.functions.logline import LINE_WHITESPACE, MONTHS, render_log_time, wall_clock_as_utc
from gapwatch.operators.ordering import number_within

POSITION = ["topic", "partition", "offset"]

# A wire time: dd/MMM/yyyy:HH:mm:ss with an English month abbreviation.
WIRE_TIME_SHAPE = r"^\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2}$"


def wire_json(ip_address: Column, event_ts: Column, file_name: Column) -> Column:
    """The wire object of one request: keys in order, no white space, UTC time text."""
    return F.to_json(
        F.struct(
            ip_address.alias("ipAddress"),
            render_log_time(event_ts).alias("dateDs"),
            file_name.alias("fileName"),
        )
    )


def requests_to_json(requests: DataFrame) -> DataFrame:
    """``(file_name, line_no, json)`` for parsed requests."""
    return requests.select(
        "file_name", "line_no", wire_json(F.col("ip_address"), F.col("event_ts"), F.col("file_name")).alias("json")
    )


def _assemble(numbered: DataFrame, size: int) -> DataFrame:
    """Group numbered objects ``(file_name, pos, json)`` into messages of ``size``."""
    parts = numbered.withColumn("message_no", F.floor(F.col("pos") / F.lit(size)).cast("long"))
    grouped = parts.groupBy("file_name", "message_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "json"))).alias("_objs")
    )
    return grouped.select(
        "file_name",
        "message_no",
        F.size("_objs").cast("int").alias("n_requests"),
        F.array_join(F.col("_objs.json"), ",").alias("value"),
    )


def pack_in_line_order(requests: DataFrame, size: int = 20, block_lines: int = 65536) -> DataFrame:
    """Messages of ``size`` requests per file in line order: ``(file_name, message_no, n_requests, value)``.

    Request ``k`` of a file (from 0, by line number) goes to message ``k div
    size``; each message group holds at most ``size`` objects.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    numbered = number_within(
        requests.select("file_name", "line_no", wire_json(F.col("ip_address"), F.col("event_ts"), F.col("file_name")).alias("json")),
        ["file_name"],
        ["line_no"],
        F.floor(F.col("line_no") / F.lit(block_lines)),
    )
    return _assemble(numbered.select("file_name", "pos", "json"), size)


def pack_in_time_order(requests: DataFrame, size: int = 20) -> DataFrame:
    """Messages of ``size`` requests per file ordered by time, then address.

    Input ``(ip_address, event_ts, file_name)``; repeats are kept.  Equal rows
    are first counted (combining map-side), then numbered in per-second
    blocks, so neither a flooding client nor a large file lands in one task;
    the copies are expanded again only when the messages are built.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    distinct_rows = requests.groupBy("file_name", "event_ts", "ip_address").agg(F.count(F.lit(1)).alias("copies"))
    numbered = number_within(
        distinct_rows, ["file_name"], ["event_ts", "ip_address"], F.unix_seconds(F.col("event_ts")), weight="copies")
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("_copy")
    expanded = numbered.select("file_name", "ip_address", "event_ts", "pos", copy)
    return _assemble(
        expanded.select(
            "file_name",
            (F.col("pos") + F.col("_copy")).alias("pos"),
            wire_json(F.col("ip_address"), F.col("event_ts"), F.col("file_name")).alias("json"),
        ),
        size,
    )


def distinct_positions(messages: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once; redelivered copies are identical."""
    return messages.select(*POSITION, "value").distinct()


def decode_objects(messages: DataFrame) -> DataFrame:
    """Every object of every non-blank message, with its decoding outcome.

    Columns: topic, partition, offset, record_no, ip_address, event_ts,
    file_name, reason.  ``reason`` is NULL for a valid request; a message
    that is not a JSON array of objects gives one row with record_no NULL and
    reason ``bad_message``.
    """
    trimmed = F.btrim(F.col("value"), F.lit(LINE_WHITESPACE))
    parsed = with_list(distinct_positions(messages).where(trimmed != ""), trimmed, "_items").select(*POSITION, "_items")
    all_objects = F.forall("_items", lambda o: F.schema_of_variant(o).startswith("OBJECT"))
    checked = parsed.select(*POSITION, "_items", F.coalesce(all_objects, F.lit(False)).alias("_ok"))
    bad = checked.where(~F.col("_ok")).select(
        *POSITION,
        F.lit(None).cast("int").alias("record_no"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit("bad_message").alias("reason"),
    )
    exploded = checked.where(F.col("_ok")).select(*POSITION, F.posexplode("_items").alias("record_no", "_obj"))

    def field(name: str) -> Column:
        return F.variant_get(F.col("_obj"), f"$.{name}", "variant")

    def is_string(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(field(name)) == "STRING", F.lit(False))

    ip = F.btrim(F.try_variant_get(F.col("_obj"), "$.ipAddress", "string"), F.lit(LINE_WHITESPACE))
    date_text = F.btrim(F.try_variant_get(F.col("_obj"), "$.dateDs", "string"), F.lit(LINE_WHITESPACE))
    event_ts = F.when(date_text.rlike(WIRE_TIME_SHAPE), wall_clock_as_utc(date_text))
    reason = (
        F.when(~is_string("ipAddress") | (ip == ""), F.lit("bad_address"))
        .when(~is_string("dateDs") | event_ts.isNull(), F.lit("bad_time"))
        .when(~is_string("fileName"), F.lit("bad_file_name"))
    )
    objects = exploded.select(
        *POSITION,
        F.col("record_no").cast("int"),
        ip.alias("ip_address"),
        event_ts.alias("event_ts"),
        F.try_variant_get(F.col("_obj"), "$.fileName", "string").alias("file_name"),
        reason.alias("reason"),
    )
    return objects.unionByName(bad)


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Valid requests ``(topic, partition, offset, record_no, ip_address, event_ts, file_name)``."""
    return decode_objects(messages).where(F.col("reason").isNull()).drop("reason")


def message_rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages (record_no NULL) and objects with their position and reason."""
    return decode_objects(messages).where(F.col("reason").isNotNull()).select(*POSITION, "record_no", "reason")

