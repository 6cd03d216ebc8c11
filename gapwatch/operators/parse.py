"""Parsing raw access-log lines into requests, with rejects set aside.

Input is a relation of lines ``(file_name, line_no, value)``.  A redelivered
line repeats its ``(file_name, line_no)``; such copies count once.  Parsing is
a projection of built-in expressions, so it runs map-side before any shuffle
and drops the (possibly kilobyte-long) line text early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.logline import (
    BLANK_LINE,
    BRACKETED_TIME,
    MONTHS,
    head_client,
    head_time_to_utc,
    log_time_to_utc,
    request_head,
)

# Reject reasons, in the order they are tested.
REJECT_BLANK = "blank"
REJECT_BAD_TIME = "bad_time"
REJECT_MALFORMED = "malformed"


def keep_where(df: DataFrame, keys: list[str], condition, fields: list) -> DataFrame:
    """``keys`` and ``fields`` of the rows where ``condition`` holds.

    Expressed as the explosion of a one-element array instead of a filter, so
    the optimizer cannot push the condition below the projection that
    computes it, which would evaluate expensive parsing twice per row.
    """
    kept = df.select(*keys, F.explode(F.when(condition, F.array(F.struct(*fields)))).alias("_kept"))
    return kept.select(*keys, "_kept.*")


def _heads(lines: DataFrame, extra: list[str]) -> DataFrame:
    """Lines with the captured request head (one regex evaluation) and its UTC time."""
    captured = lines.select("file_name", "line_no", *extra,
                            request_head(F.col("value")).alias("_head"))
    return captured.select("file_name", "line_no", *extra, "_head",
                           F.when(F.col("_head") != "", head_time_to_utc(F.col("_head"))).alias("_ts"))


def classify_lines(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every input line with its parse outcome, copies included.

    Columns: file_name, line_no, ip_address, event_ts, reason (and value when
    ``keep_value``).  ``reason`` is NULL for a parsed request, else one of
    blank, bad_time, malformed; the request columns are NULL for rejects.
    """
    heads = _heads(lines, ["value"])
    line = F.col("value")
    parsed = F.col("_ts").isNotNull()
    reason = (
        F.when(parsed, F.lit(None).cast("string"))
        .when(line.rlike(BLANK_LINE), F.lit(REJECT_BLANK))
        .when(line.rlike(BRACKETED_TIME), F.lit(REJECT_BAD_TIME))
        .otherwise(F.lit(REJECT_MALFORMED))
    )
    return heads.select(
        "file_name",
        "line_no",
        F.when(parsed, head_client(F.col("_head"))).alias("ip_address"),
        F.col("_ts").alias("event_ts"),
        reason.alias("reason"),
        *([line] if keep_value else []),
    )


def parse_requests(lines: DataFrame, distinct: bool = True, tasks: int | None = None) -> DataFrame:
    """Parsed requests ``(file_name, line_no, ip_address, event_ts)``.

    ``event_ts`` is the local time minus the zone offset, a whole-second UTC
    instant; ``ip_address`` is the client exactly as written.  With
    ``distinct`` (the default) copies of a line are removed; with ``tasks``, by
    that many tasks.

    Each line is matched by one regular expression.  Valid lines are kept by
    exploding a one-element array rather than by a filter: a filter would be
    pushed below the projection and evaluate the parse a second time.
    """
    heads = _heads(lines, [])
    parsed = keep_where(heads, ["file_name", "line_no"], F.col("_ts").isNotNull(),
                        [head_client(F.col("_head")).alias("ip_address"), F.col("_ts").alias("event_ts")])
    # Copies of a line are exact, so their parses are equal: a plain distinct
    # removes them with a hash aggregate that combines map-side.
    if tasks is not None:
        parsed = parsed.repartition(tasks, "file_name", "line_no")
    return parsed.distinct() if distinct else parsed


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that did not parse: ``(file_name, line_no, value, reason)``, one per line."""
    classified = classify_lines(lines, keep_value=True)
    rejects = keep_where(classified, ["file_name", "line_no"], F.col("reason").isNotNull(),
                         [F.col("value"), F.col("reason")])
    return rejects.distinct()


def reject_line_report(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason: ``(file_name, reason, lines)``."""
    classified = classify_lines(lines)
    rejects = keep_where(classified, ["file_name", "line_no"], F.col("reason").isNotNull(), [F.col("reason")])
    return rejects.distinct().groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def extract_time_text(lines: DataFrame) -> DataFrame:
    """The bracketed time cut out of each line: ``(file_name, line_no, time_text, zone_text)``.

    The 20-character time text is not validated (``31/Feb`` stays); lines
    without such a bracket are absent.
    """
    line = F.col("value")
    zone_text = F.regexp_extract(line, BRACKETED_TIME, 5)
    return (
        lines.select(
            "file_name",
            "line_no",
            F.regexp_extract(line, BRACKETED_TIME, 4).alias("time_text"),
            zone_text.alias("zone_text"),
        )
        .where(F.col("zone_text") != "")
        .distinct()
    )


def parse_log_time(time_texts: DataFrame) -> DataFrame:
    """``(file_name, line_no, event_ts)`` from time and zone texts; NULL for impossible times.

    Only real English month abbreviations are accepted, as written.
    """
    valid_shape = F.col("time_text").rlike(r"^\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2}$")
    return time_texts.select(
        "file_name",
        "line_no",
        F.when(valid_shape, log_time_to_utc(F.col("time_text"), F.col("zone_text"))).alias("event_ts"),
    )


def reject_samples(lines: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rejected lines of each file and reason, in line order.

    Columns: file_name, reason, rank (from 1), line_no, value.  Candidates are
    cut per salted slice before the final per-group ranking, so a file full
    of junk never ranks all its lines in one task.
    """
    from gapwatch.operators.ordering import top_k_per_group

    rejects = rejected_lines(lines)
    ranked = top_k_per_group(rejects, ["file_name", "reason"], [F.col("line_no").asc()], k,
                             salt=F.xxhash64("line_no"))
    return ranked.select("file_name", "reason", F.col("rank").cast("int"), "line_no", "value")


def classify_once(lines: DataFrame, path: str) -> DataFrame:
    """Classify every line once and store the outcome as Parquet at ``path``; return it.

    Columns: file_name, line_no, ip_address, event_ts, reason, value (the
    line text for rejects only, NULL for requests, so the stored table stays
    compact).  Jobs that need both the requests and the rejects read this
    table instead of parsing the raw lines twice.
    """
    classified = classify_lines(lines, keep_value=True).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))
    classified.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def requests_of(classified: DataFrame, tasks: int | None = None) -> DataFrame:
    """Parsed requests, copies removed, from a :func:`classify_once` table; with ``tasks``, by that many tasks."""
    parsed = classified.where(F.col("reason").isNull()).select("file_name", "line_no", "ip_address", "event_ts")
    return (parsed if tasks is None else parsed.repartition(tasks, "file_name", "line_no")).distinct()


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected lines ``(file_name, line_no, value, reason)``, once each, from a :func:`classify_once` table."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason").distinct()
