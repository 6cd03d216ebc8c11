"""Stored history and the flagged list as relations.

History rows are ``(ip_address, event_ts, file_name)``.  Addresses in stored
history and in the earlier flagged list may carry padding; they are compared
after trimming white space, and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.functions.logline import LINE_WHITESPACE
from gapwatch.schemas import HISTORY
from gapwatch.session import shared_dir


def trimmed(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(LINE_WHITESPACE))


def typed(df: DataFrame, schema: T.StructType = HISTORY) -> DataFrame:
    """``df`` as exactly ``schema``'s columns and types.

    A missing column fails (it is never filled with NULLs), and so does a
    column whose type cannot be cast safely (for example text to time).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*(f.name for f in schema.fields)).to(schema)


def empty(spark, schema: T.StructType = HISTORY) -> DataFrame:
    """A relation of ``schema`` with no rows."""
    return spark.createDataFrame([], schema)


def usable(history: DataFrame) -> DataFrame:
    """History rows fit for gap comparison: address trimmed, empty address or missing time dropped."""
    return history.select(trimmed("ip_address").alias("ip_address"), "event_ts", "file_name").where(
        F.col("ip_address").isNotNull() & (F.col("ip_address") != "") & F.col("event_ts").isNotNull()
    )


def for_files(history: DataFrame, batch: DataFrame, broadcast_max_files: int | None = None) -> DataFrame:
    """History rows of exactly the files named in ``batch`` (every file, not just the first).

    A left semi join on the batch's distinct file names.  Adaptive execution
    broadcasts the name side at run time when it is small, and on a table
    partitioned by file name dynamic partition pruning skips the other files.
    With ``broadcast_max_files`` the names are materialized once (a reliable
    checkpoint, so counting them does not compute the batch twice), counted,
    and hinted for broadcast only when there are at most that many.
    """
    names = batch.select("file_name").distinct()
    if broadcast_max_files is not None:
        shared_dir(batch.sparkSession)
        names = names.checkpoint(eager=True)
        if names.count() <= broadcast_max_files:
            names = F.broadcast(names)
    return history.join(names, "file_name", "left_semi").select("ip_address", "event_ts", "file_name")


def with_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """New requests and stored history in one relation, duplicates kept, addresses trimmed."""
    new = requests.select(trimmed("ip_address").alias("ip_address"), "event_ts", "file_name")
    old = history.select(trimmed("ip_address").alias("ip_address"), "event_ts", "file_name")
    return new.unionByName(old)


def earlier_flags(flagged: DataFrame) -> DataFrame:
    """The earlier flagged list trimmed, empty values dropped (repeats possible)."""
    return flagged.select(trimmed("ip_address").alias("ip_address")).where(
        F.col("ip_address").isNotNull() & (F.col("ip_address") != ""))


def merge_flagged(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Earlier flags plus new flags, each address once; no earlier flag is lost."""
    return earlier_flags(earlier).unionByName(new.select("ip_address")).distinct()


def new_flags_only(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """New flags not yet on the earlier list: what a run appends."""
    return new.select("ip_address").distinct().join(earlier_flags(earlier), "ip_address", "left_anti")


def reconcile(sources: DataFrame, history: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compare stored history with its sources as multisets, per log file.

    Both have ``ip_address, event_ts, file_name``.  A request that occurs s
    times in the sources and h times in history adds min(s, h) to ``matched``
    and the excess to ``missing`` or ``surplus``.  Stored rows without address
    or time are ``unusable``.  Requests are counted before the comparison, so
    no pairs are formed.  With ``tasks``, they are counted by that many tasks; a
    number that rises with the requests keeps the memory of one task the same.
    """
    ip = trimmed("ip_address")
    usable_row = F.coalesce((ip != "") & F.col("event_ts").isNotNull(), F.lit(False))
    stored = history.select("file_name", F.when(usable_row, ip).alias("ip"), F.when(usable_row, F.col("event_ts")).alias("ts"), F.lit(0).alias("s"), F.lit(1).alias("h"))
    sent = sources.select("file_name", F.col("ip_address").alias("ip"), F.col("event_ts").alias("ts"), F.lit(1).alias("s"), F.lit(0).alias("h"))
    both = sent.unionByName(stored)
    counts = (both if tasks is None else both.repartition(tasks, "file_name", "ip", "ts")).groupBy("file_name", "ip", "ts").agg(F.sum("s").alias("s"), F.sum("h").alias("h"))
    unusable, excess = F.col("ip").isNull(), F.col("s") - F.col("h")

    def total(value: Column, name: str) -> Column:
        return F.sum(value).cast("long").alias(name)

    return counts.groupBy("file_name").agg(
        total(F.least("s", "h"), "matched"), total(F.greatest(excess, F.lit(0)), "missing"),
        total(F.when(unusable, 0).otherwise(F.greatest(-excess, F.lit(0))), "surplus"), total(F.when(unusable, F.col("h")).otherwise(0), "unusable"))
