"""Whether each server's daily log arrived and was read completely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Server and day in a log file's name; the day follows the last hyphen before eight digits.
DAILY_LOG = r"(?s)^access-(.+)-([0-9]{8}).*\.log\z"


def delivery_audit(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per server and day between its first and last landed log.

    ``landed`` has ``file_name`` and ``length``, ``lines`` has ``file_name,
    line_no, value``.  Columns: server, log_day, files, landed_bytes,
    read_bytes (of the lines, line ends included), status.  The status is
    ``missing`` without files, ``unread`` if none has lines, ``complete`` if
    every file was read to its length, else ``incomplete``.  Names without a
    server or a real date are left out.  A file listed twice counts once, at
    its greatest length, and so does a repeated line.
    """
    day = F.try_to_timestamp(F.regexp_extract("file_name", DAILY_LOG, 2), F.lit("yyyyMMdd")).cast("date")
    files = landed.groupBy("file_name").agg(F.max("length").alias("length"))
    files = files.select("file_name", "length", F.regexp_extract("file_name", DAILY_LOG, 1).alias("server"), day.alias("log_day")).where("server <> '' and log_day is not null")
    sizes = lines.select("file_name", "line_no", (F.octet_length("value") + 1).alias("size")).distinct()
    read = sizes.groupBy("file_name").agg(F.sum("size").alias("read"))
    per_day = files.join(read, "file_name", "left").groupBy("server", "log_day").agg(
        F.count("*").alias("files"), F.sum("length").alias("landed_bytes"), F.sum("read").alias("read_bytes"),
        F.every(F.coalesce(F.col("read") == F.col("length"), F.lit(False))).alias("whole"))
    span = files.groupBy("server").agg(F.min("log_day").alias("first"), F.max("log_day").alias("last"))
    days = span.select("server", F.explode(F.sequence("first", "last")).alias("log_day"))
    status = F.when(F.col("files").isNull(), "missing").when(F.col("read_bytes").isNull(), "unread").when(F.col("whole"), "complete").otherwise("incomplete")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("files", "landed_bytes", "read_bytes")]
    return days.join(per_day, ["server", "log_day"], "left").select("server", "log_day", *numbers, status.alias("status"))
