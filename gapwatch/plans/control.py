"""Jobs over the control topic, the offset ledger and the load audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import audit, events, offsets
from gapwatch.sources.parquet import read_table
from gapwatch.sources import topics
from gapwatch.session import workspace

REQUEST_TOPIC = "weblog-requests"
DEFAULT_CONSUMER = "gap_detector"


def control_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "control_messages").select("topic", "partition", "offset", "value")


def load_event_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decode load events into typed rows and quarantine the invalid ones.

    Valid events are written as Parquet to ``<out_dir>/events`` and invalid
    messages, with position and reason, to ``<out_dir>/rejects``; the valid
    events are returned as read back from their table.
    """
    target = out_dir or workspace(spark, "load-events")
    classified = events.classify_load_events(control_messages(spark, folder)).persist()
    events.invalid_events(classified).write.mode("errorifexists").parquet(f"{target}/rejects")
    events.valid_events(classified).write.mode("errorifexists").parquet(f"{target}/events")
    classified.unpersist()
    return spark.read.parquet(f"{target}/events")


def batch_table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status, last success and later failures of every batch table."""
    return events.batch_table_status(events.valid_events(events.classify_load_events(control_messages(spark, folder))))


def load_validity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each load of a table with the time range in which it was valid."""
    return audit.validity_chain(read_table(spark, folder, "load_log"))


def load_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every load-event message classified valid or invalid, valid ones decoded."""
    return events.load_event_decode(control_messages(spark, folder))


def load_event_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid load events encoded as JSON for publishing."""
    return events.load_event_encode(control_messages(spark, folder))


def batch_record_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-id records decoded strictly and encoded back to JSON."""
    return events.batch_record_roundtrip(control_messages(spark, folder))


def json_fields_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level status and ts of load events read leniently."""
    return events.json_fields_lenient(control_messages(spark, folder))


def json_encode_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-log rows as JSON with explicit nulls and epoch-millisecond times."""
    return audit.encode_with_nulls(read_table(spark, folder, "load_log"))


def timestamp_render(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-log start times as epoch milliseconds and seconds, UTC text and ISO text."""
    return audit.timestamp_render(read_table(spark, folder, "load_log"))


def validity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-log validity with open bounds filled in, and the end minus one second."""
    return audit.validity_bounds(read_table(spark, folder, "load_log"))


def load_log_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest audited load of every logical table and asset."""
    return audit.load_log_current(read_table(spark, folder, "load_log"))


def latest_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The latest committed next offset per topic, partition and consumer."""
    return offsets.latest_offset(read_table(spark, folder, "offset_ledger"))


def consumer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per request-topic partition and consumer: resume offset, end offset and unread messages."""
    return offsets.consumer_backlog(read_table(spark, folder, "wire_messages"), read_table(spark, folder, "offset_ledger"))


def consumer_lag_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger commit with the partition's end offset as of the commit time and the lag behind it."""
    return offsets.consumer_lag_over_time(read_table(spark, folder, "wire_messages"),
                                          read_table(spark, folder, "offset_ledger"))


def commit_offsets(spark: SparkSession, folder: str, consumer: str = DEFAULT_CONSUMER,
                   ledger_path: str | None = None) -> DataFrame:
    """Commit the whole request topic as read: append next offsets to a ledger and return them.

    The ledger is Parquet at ``ledger_path`` (a new one under the shared
    folder by default); the commit is its last write.
    """
    target = ledger_path or workspace(spark, "offset-ledger")
    commit = offsets.next_offsets(read_table(spark, folder, "wire_messages"), consumer)
    commit.write.mode("append").parquet(target)
    return spark.read.parquet(target).where(F.col("proc_cd") == consumer)


def topic_read_one(spark: SparkSession, folder: str, topic: str = REQUEST_TOPIC,
                   consumer: str = DEFAULT_CONSUMER) -> DataFrame:
    """Per partition, the message at the consumer's resume offset, if it exists."""
    messages = read_table(spark, folder, "wire_messages")
    starts = offsets.resume_offsets(messages, read_table(spark, folder, "offset_ledger"), topic, consumer)
    return topics.at_offsets(messages.where(F.col("topic") == topic), starts)


def topic_read_range(spark: SparkSession, folder: str, start: int = 100, count: int = 50,
                     topic: str = REQUEST_TOPIC) -> DataFrame:
    """The messages with offsets in ``[start, start + count)`` of every partition."""
    return topics.offset_range(read_table(spark, folder, "wire_messages"), topic, start, count)


# DuckDB statements of the expected results for the jobs above.

LATEST_OFFSET_SQL = """
SELECT topic_nm AS topic, prtn_nbr AS "partition", proc_cd AS process,
       arg_max("offset", (isrted_ts, "offset")) AS next_offset, max(isrted_ts) AS committed_at
FROM offset_ledger GROUP BY ALL"""

CONSUMER_BACKLOG_SQL = """
WITH latest AS (
  SELECT topic_nm AS topic, prtn_nbr AS "partition", proc_cd, arg_max("offset", (isrted_ts, "offset")) AS next_offset
  FROM offset_ledger GROUP BY ALL),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM wire_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY ALL),
consumers AS (SELECT DISTINCT topic_nm AS topic, proc_cd FROM offset_ledger),
pairs AS (
  SELECT e.topic, e."partition", c.proc_cd, coalesce(l.next_offset, 0) AS resume_offset, e.end_offset
  FROM ends e JOIN consumers c USING (topic)
  LEFT JOIN latest l ON l.topic = e.topic AND l."partition" = e."partition" AND l.proc_cd = c.proc_cd)
SELECT p.topic, p."partition", p.proc_cd, p.resume_offset, p.end_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
                                      AND o."offset" >= p.resume_offset) AS pending
FROM pairs p"""

TOPIC_READ_RANGE_SQL = """
SELECT DISTINCT value, topic, "partition", "offset" FROM wire_messages
WHERE topic = 'weblog-requests' AND "offset" >= 100 AND "offset" < 150"""

TOPIC_READ_ONE_SQL = """
WITH latest AS (
  SELECT prtn_nbr AS "partition", arg_max("offset", (isrted_ts, "offset")) AS next_offset
  FROM offset_ledger WHERE topic_nm = 'weblog-requests' AND proc_cd = 'gap_detector' GROUP BY ALL),
parts AS (SELECT DISTINCT "partition" FROM wire_messages WHERE topic = 'weblog-requests'),
starts AS (SELECT p."partition", coalesce(l.next_offset, 0) AS s FROM parts p LEFT JOIN latest l USING ("partition"))
SELECT DISTINCT w.value, w.topic, w."partition", w."offset"
FROM wire_messages w JOIN starts s ON w."partition" = s."partition" AND w."offset" = s.s
WHERE w.topic = 'weblog-requests'"""

VALIDITY_BOUNDS_SQL = """
SELECT logl_tbl_nm,
       coalesce(nom_bus_eff_ts, TIMESTAMPTZ '1800-01-01 00:00:00+00') AS valid_from,
       coalesce(nom_bus_expry_ts, TIMESTAMPTZ '2999-12-31 00:00:00+00') AS valid_to,
       coalesce(nom_bus_expry_ts, TIMESTAMPTZ '2999-12-31 00:00:00+00') - INTERVAL 1 SECOND AS valid_to_minus_1s
FROM load_log"""

TIMESTAMP_RENDER_SQL = """
SELECT nom_bus_eff_ts, epoch_ms(nom_bus_eff_ts) AS epoch_ms,
       CAST(floor(epoch_ms(nom_bus_eff_ts) / 1000) AS BIGINT) AS epoch_s,
       strftime(nom_bus_eff_ts, '%Y-%m-%d %H:%M:%S') AS utc_text,
       strftime(nom_bus_eff_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text
FROM load_log"""

LOAD_LOG_CURRENT_SQL = r"""
SELECT lower(trim(logl_tbl_nm, ' ' || chr(9) || chr(13) || chr(10))) AS table_name, asset_cd, appl_id, sys_eff_ts,
       src_publ_ts
FROM load_log
QUALIFY row_number() OVER (PARTITION BY lower(trim(logl_tbl_nm, ' ' || chr(9) || chr(13) || chr(10))), asset_cd
                           ORDER BY sys_eff_ts DESC, appl_id DESC, src_publ_ts DESC NULLS LAST) = 1"""

# Load-event messages with their validity, by JSON type checks (DuckDB dialect).
LOAD_EVENT_CHECKS_SQL = """
events AS (
  SELECT DISTINCT "partition", "offset", CASE WHEN coalesce(json_valid(value), false) THEN value END AS value
  FROM control_messages WHERE topic = 'load-events'),
typed AS (SELECT "partition", "offset", value, coalesce(json_type(value) = 'OBJECT', false) AS is_object FROM events),
checked AS (
  SELECT "partition", "offset", value,
         is_object
         AND json_type(value, '$.action') = 'VARCHAR' AND json_type(value, '$.eventType') = 'VARCHAR'
         AND json_type(value, '$.status') = 'VARCHAR'
         AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND try_cast(trunc(CAST(json_extract(value, '$.ts') AS DOUBLE)) AS BIGINT) IS NOT NULL
         AND json_type(value, '$.payload') = 'OBJECT'
         AND json_type(value, '$.payload.batchTable') = 'VARCHAR' AND json_type(value, '$.payload.client') = 'VARCHAR'
         AND json_type(value, '$.payload.kafkaPiggyBack') = 'VARCHAR'
         AND json_type(value, '$.payload.layoutName') = 'VARCHAR' AND json_type(value, '$.payload.runId') = 'VARCHAR'
         AND json_type(value, '$.payload.tabToValidate') = 'VARCHAR'
         AND json_type(value, '$.payload.targetSchema') = 'VARCHAR' AS ok
  FROM typed)
"""

# ts of a JSON number, truncated toward zero (exact for integers, through a double otherwise).
_TS_SQL = """CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(value, '$.ts') AS BIGINT)
     ELSE try_cast(trunc(CAST(json_extract(value, '$.ts') AS DOUBLE)) AS BIGINT) END"""

LOAD_EVENT_DECODE_SQL = "WITH " + LOAD_EVENT_CHECKS_SQL + """
SELECT "partition", "offset", coalesce(ok, false) AS is_valid,
       CASE WHEN ok THEN json_extract_string(value, '$.action') END AS action,
       CASE WHEN ok THEN json_extract_string(value, '$.eventType') END AS event_type,
       CASE WHEN ok THEN json_extract_string(value, '$.status') END AS status,
       CASE WHEN ok THEN """ + _TS_SQL + """ END AS ts,
       CASE WHEN ok THEN json_extract_string(value, '$.payload.runId') END AS run_id
FROM checked"""

LOAD_EVENT_INTAKE_SQL = "WITH " + LOAD_EVENT_CHECKS_SQL + """
SELECT "partition", "offset", json_extract_string(value, '$.action') AS action,
       json_extract_string(value, '$.eventType') AS eventType, json_extract_string(value, '$.status') AS status,
       """ + _TS_SQL + """ AS ts,
       {'batchTable': json_extract_string(value, '$.payload.batchTable'),
        'client': json_extract_string(value, '$.payload.client'),
        'kafkaPiggyBack': json_extract_string(value, '$.payload.kafkaPiggyBack'),
        'layoutName': json_extract_string(value, '$.payload.layoutName'),
        'runId': json_extract_string(value, '$.payload.runId'),
        'tabToValidate': json_extract_string(value, '$.payload.tabToValidate'),
        'targetSchema': json_extract_string(value, '$.payload.targetSchema')} AS payload
FROM checked WHERE ok"""

JSON_FIELDS_LENIENT_SQL = """
WITH events AS (
  SELECT DISTINCT "partition", "offset", CASE WHEN coalesce(json_valid(value), false) THEN value END AS value
  FROM control_messages WHERE topic = 'load-events'),
typed AS (SELECT "partition", "offset", value, coalesce(json_type(value) = 'OBJECT', false) AS is_object FROM events),
numbers AS (
  SELECT "partition", "offset", value, is_object,
         CASE WHEN is_object AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN """ + _TS_SQL + """ END AS ts
  FROM typed)
SELECT "partition", "offset",
       CASE WHEN is_object AND json_type(value, '$.status') = 'VARCHAR' THEN json_extract_string(value, '$.status') END
         AS status,
       CASE WHEN ts BETWEEN -2147483648 AND 2147483647 THEN CAST(ts AS INTEGER) END AS ts_int,
       CASE WHEN abs(ts) <= 9223372036854775 THEN make_timestamp(ts * 1000)::TIMESTAMPTZ END AS ts_time
FROM numbers"""

BATCH_RECORD_ROUNDTRIP_SQL = """
WITH records AS (
  SELECT DISTINCT "partition", "offset", CASE WHEN coalesce(json_valid(value), false) THEN value END AS value
  FROM control_messages WHERE topic = 'batch-ids'),
checked AS (
  SELECT *, coalesce(json_type(value) = 'OBJECT', false)
            AND json_type(value, '$.src_impl_pit_id') = 'VARCHAR' AND json_type(value, '$.src_proc_pit_id') = 'VARCHAR'
            AND json_type(value, '$.data_typ_shrt_nm') = 'VARCHAR'
            AND json_type(value, '$.impl_btch_pit_id') = 'VARCHAR' AS ok
  FROM records)
SELECT "partition", "offset",
       json_extract_string(value, '$.src_impl_pit_id') AS src_impl_pit_id,
       json_extract_string(value, '$.src_proc_pit_id') AS src_proc_pit_id,
       json_extract_string(value, '$.data_typ_shrt_nm') AS data_typ_shrt_nm,
       json_extract_string(value, '$.impl_btch_pit_id') AS impl_btch_pit_id,
       json_object('src_impl_pit_id', json_extract_string(value, '$.src_impl_pit_id'),
                   'src_proc_pit_id', json_extract_string(value, '$.src_proc_pit_id'),
                   'data_typ_shrt_nm', json_extract_string(value, '$.data_typ_shrt_nm'),
                   'impl_btch_pit_id', json_extract_string(value, '$.impl_btch_pit_id'))::VARCHAR AS json
FROM checked WHERE ok"""

LOAD_EVENT_ENCODE_SQL = "WITH " + LOAD_EVENT_CHECKS_SQL + """
SELECT "partition", "offset",
       json_object('action', json_extract_string(value, '$.action'),
                   'eventType', json_extract_string(value, '$.eventType'),
                   'status', json_extract_string(value, '$.status'),
                   'ts', """ + _TS_SQL + """,
                   'payload', json_object(
                       'batchTable', json_extract_string(value, '$.payload.batchTable'),
                       'client', json_extract_string(value, '$.payload.client'),
                       'kafkaPiggyBack', json_extract_string(value, '$.payload.kafkaPiggyBack'),
                       'layoutName', json_extract_string(value, '$.payload.layoutName'),
                       'runId', json_extract_string(value, '$.payload.runId'),
                       'tabToValidate', json_extract_string(value, '$.payload.tabToValidate'),
                       'targetSchema', json_extract_string(value, '$.payload.targetSchema')))::VARCHAR AS json
FROM checked WHERE ok"""

JSON_ENCODE_NULLS_SQL = """
SELECT json_object('logl_tbl_nm', logl_tbl_nm, 'data_contxt_cd', data_contxt_cd, 'appl_id', appl_id,
                   'nom_bus_eff_ts', epoch_ms(nom_bus_eff_ts), 'nom_bus_expry_ts', epoch_ms(nom_bus_expry_ts),
                   'src_publ_ts', epoch_ms(src_publ_ts), 'sys_eff_ts', epoch_ms(sys_eff_ts),
                   'asset_cd', asset_cd)::VARCHAR AS json
FROM load_log"""

CONSUMER_LAG_OVER_TIME_SQL = """
WITH positions AS (SELECT DISTINCT topic, "partition", "offset", published_at FROM wire_messages),
commits AS (
  SELECT topic_nm AS topic, prtn_nbr AS "partition", proc_cd, isrted_ts AS committed_at, "offset" AS committed_offset
  FROM offset_ledger WHERE topic_nm IN (SELECT topic FROM positions)),
ends AS (
  SELECT c.*, coalesce((SELECT max(p."offset") FROM positions p
                        WHERE p.topic = c.topic AND p."partition" = c."partition"
                          AND p.published_at <= c.committed_at) + 1, 0) AS end_offset
  FROM commits c)
SELECT topic, "partition", proc_cd, committed_at, committed_offset, end_offset, end_offset - committed_offset AS lag
FROM ends"""

BATCH_TABLE_STATUS_SQL = "WITH loaded AS (" + LOAD_EVENT_INTAKE_SQL + r"""),
named AS (
  SELECT *, lower(trim(payload.batchTable, ' ' || chr(9) || chr(13) || chr(10))) AS table_name, upper(trim(status, ' ' || chr(9) || chr(13) || chr(10))) AS state FROM loaded),
last AS (SELECT table_name, max(ts) FILTER (state = 'SUCCESS') AS success FROM named GROUP BY ALL)
SELECT table_name, arg_max(state, (ts, "offset", "partition")) AS status, max(ts) AS latest_ts, any_value(success) AS last_success_ts,
       count(*) FILTER (state = 'FAILED' AND (success IS NULL OR ts > success)) AS failures, count(*) AS events
FROM named JOIN last USING (table_name) GROUP BY table_name"""

LOAD_VALIDITY_CHAIN_SQL = r"""
WITH loads AS (
  SELECT lower(trim(logl_tbl_nm, ' ' || chr(9) || chr(13) || chr(10))) AS table_name, asset_cd, appl_id, sys_eff_ts,
         coalesce(nom_bus_eff_ts, TIMESTAMPTZ '1800-01-01 00:00:00+00') AS valid_from, coalesce(nom_bus_expry_ts, TIMESTAMPTZ '2999-12-31 00:00:00+00') AS own_end
  FROM load_log),
counted AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (PARTITION BY table_name, asset_cd, valid_from ORDER BY sys_eff_ts DESC, appl_id DESC, own_end DESC) = 1),
chained AS (
  SELECT *, least(own_end, lead(valid_from) OVER (PARTITION BY table_name, asset_cd ORDER BY valid_from) - INTERVAL 1 SECOND) AS valid_to FROM counted)
SELECT table_name, asset_cd, valid_from, valid_to, appl_id, sys_eff_ts FROM chained WHERE valid_to >= valid_from"""
