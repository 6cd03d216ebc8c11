"""Access-log lines as full records: user, request, status, size, referrer and agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.logline import LINE_WHITESPACE, head_client, head_time_to_utc, request_head
from gapwatch.operators.parse import keep_where

# What follows the time, once no escaped sign is left inside the quotes.
DETAILS = r'^ "[^"]*" \d{3} (?:\d{1,15}|-) "[^"]*" "[^"]*"'


def _unless_dash(text: Column) -> Column:
    return F.when(text != "-", text)


def access_records(lines: DataFrame) -> DataFrame:
    """One record per parsed request, copies of a line removed.

    Columns: file_name, line_no, ip_address, user_name, event_ts, method,
    path, protocol, status, bytes, referrer, agent.  A line whose end is
    missing or broken keeps its row with NULL details.  Quoted texts stay as
    written, escapes included; a lone ``-`` is NULL.

    Escaped signs are first replaced by as many plain ones.  The quotes that
    remain delimit the fields, and the fields are cut from the line itself at
    the places found there.  Each line is matched once and then split.
    """
    heads = lines.select("file_name", "line_no", "value", request_head(F.col("value")).alias("head"))
    timed = heads.withColumn("event_ts", F.when(F.col("head") != "", head_time_to_utc(F.col("head"))))
    rest = F.substring(F.ltrim("value", F.lit(LINE_WHITESPACE)), F.length("head") + 1, F.length("value"))
    user = F.substring_index(F.substring_index("head", " ", 3), " ", -1)
    parsed = keep_where(timed, ["file_name", "line_no"], F.col("event_ts").isNotNull(), [
        head_client(F.col("head")).alias("ip_address"), _unless_dash(user).alias("user_name"), "event_ts", rest.alias("rest")])

    plain = F.when(F.contains("rest", F.lit("\\")), F.regexp_replace("rest", r"(?s)\\.", "__")).otherwise(F.col("rest"))
    found = parsed.withColumn("plain", plain).withColumn("complete", F.col("plain").rlike(DETAILS))
    # A complete line splits into: space, request, status and size, referrer, space, agent, rest.
    found = found.withColumn("parts", F.when(F.col("complete"), F.split("plain", '"', 7)))
    request, numbers, referrer, agent = (F.coalesce(F.get("parts", F.lit(k)), F.lit("")) for k in (1, 2, 3, 5))
    status, size = F.substring(numbers, 2, 3), F.substring_index(F.substring_index(numbers, " ", 3), " ", -1)
    after_request = F.length(request) + 5
    after_size = after_request + 4 + F.length(size) + 2
    after_referrer = after_size + F.length(referrer) + 3
    details = found.select(
        "file_name", "line_no", "ip_address", "user_name", "event_ts", "complete",
        F.substring("rest", F.lit(3), F.length(request)).alias("request"),
        F.when(F.col("complete"), status).cast("int").alias("status"),
        F.when(F.col("complete"), _unless_dash(size)).cast("long").alias("bytes"),
        F.when(F.col("complete"), _unless_dash(F.substring("rest", after_size, F.length(referrer)))).alias("referrer"),
        F.when(F.col("complete"), _unless_dash(F.substring("rest", after_referrer, F.length(agent)))).alias("agent"),
    )
    words = F.col("words")
    whole = F.col("complete") & (F.size(words) == 3) & ~F.array_contains(words, "")
    parts = [F.when(whole, F.get(words, F.lit(k))).alias(name) for k, name in enumerate(("method", "path", "protocol"))]
    return details.withColumn("words", F.split("request", " ")).select("file_name", "line_no", "ip_address", "user_name", "event_ts", *parts, "status", "bytes", "referrer", "agent").distinct()


def flag_evidence(flagged: DataFrame, records: DataFrame) -> DataFrame:
    """What each flagged address sent: ``flagged`` has one ``ip_address`` per row, ``records`` are access records.

    Columns: ip_address, requests, files, first_ts, last_ts, peak_per_minute
    (most requests in one UTC minute), errors (status 400 or above),
    bytes_sent, top_path (most requested, without its query; the smallest of
    equal ones).  An address without requests has zeros and NULLs.

    Requests are first counted per file and minute, and per path, so a
    flooding client reaches the final grouping as few rows.
    """
    sent = records.join(flagged, "ip_address", "left_semi")
    minute = F.floor(F.unix_seconds("event_ts") / 60).alias("minute")
    counted = sent.groupBy("ip_address", minute, "file_name").agg(
        F.count("*").alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.count_if(F.coalesce(F.col("status") >= 400, F.lit(False))).alias("errors"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    per_minute = counted.groupBy("ip_address", "minute").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"))
    totals = per_minute.groupBy("ip_address").agg(
        F.sum("n").alias("requests"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
        F.max("n").alias("peak_per_minute"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes_sent"))
    files = counted.select("ip_address", "file_name").distinct().groupBy("ip_address").agg(F.count("*").alias("files"))
    path = F.substring_index("path", "?", 1).alias("path")
    paths = sent.where("path is not null").groupBy("ip_address", path).agg((-F.count("*")).alias("fewer"))
    top = paths.groupBy("ip_address").agg(F.min(F.struct("fewer", "path"))["path"].alias("top_path"))
    found = flagged.join(totals, "ip_address", "left").join(files, "ip_address", "left").join(top, "ip_address", "left")

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return found.select("ip_address", number("requests"), number("files"), "first_ts", "last_ts", number("peak_per_minute"), number("errors"), number("bytes_sent"), "top_path")
