"""Record types shared by the jobs.

History rows, wire requests, topic envelopes, the offset ledger, the load
audit log and the two control-message records are each declared once here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored request: one client request of one log file.
HISTORY = T.StructType([
    T.StructField("ip_address", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
])

# Parsed request with its position in the log file.
REQUEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
])

# Request as carried in topic messages: all strings, time as dd/MMM/yyyy:HH:mm:ss.
WIRE_REQUEST = T.StructType([
    T.StructField("ipAddress", T.StringType()),
    T.StructField("dateDs", T.StringType()),
    T.StructField("fileName", T.StringType()),
])

# A topic message as read back from the broker.
ENVELOPE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

# Stored topic message (file-backed topics and the given message tables).
STORED_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# Append-only consumer progress: the next offset to read per topic partition.
LEDGER = T.StructType([
    T.StructField("topic_nm", T.StringType()),
    T.StructField("prtn_nbr", T.IntegerType()),
    T.StructField("proc_cd", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("isrted_ts", T.TimestampType()),
])

# One row per audited table load; partitioned by asset_cd when stored.
LOAD_LOG = T.StructType([
    T.StructField("logl_tbl_nm", T.StringType()),
    T.StructField("data_contxt_cd", T.StringType()),
    T.StructField("appl_id", T.StringType()),
    T.StructField("nom_bus_eff_ts", T.TimestampType()),
    T.StructField("nom_bus_expry_ts", T.TimestampType()),
    T.StructField("src_publ_ts", T.TimestampType()),
    T.StructField("sys_eff_ts", T.TimestampType()),
    T.StructField("asset_cd", T.StringType()),
])

PAYLOAD_FIELDS = ["batchTable", "client", "kafkaPiggyBack", "layoutName", "runId", "tabToValidate", "targetSchema"]

PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

# Load event published on the control topic.
LOAD_EVENT = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("payload", PAYLOAD),
])

BATCH_RECORD_FIELDS = ["src_impl_pit_id", "src_proc_pit_id", "data_typ_shrt_nm", "impl_btch_pit_id"]

# Flat batch-id record published on the control topic.
BATCH_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in BATCH_RECORD_FIELDS])

FLAGGED = T.StructType([T.StructField("ip_address", T.StringType())])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. ``ip_address STRING, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
