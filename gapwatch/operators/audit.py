"""The load audit log: one row per audited table load.

Rows record the logical table, data context, application id, validity range,
publish time, load time and asset.  The log of a target database lives in
the database named like the target, lower-cased, with every ``_ods`` removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions import timestamps as TS
from gapwatch.functions.logline import LINE_WHITESPACE
from gapwatch.schemas import LOAD_LOG


def log_database(target_database: str) -> str:
    """Database holding the audit log of ``target_database``."""
    return target_database.lower().replace("_ods", "")


def instant(value: dt.datetime | str | None) -> Column:
    """A timestamp literal for a point in time; naive values and texts are read as UTC."""
    if value is None:
        return F.lit(None).cast("timestamp")
    parsed = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    micros = (parsed - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def audit_row(
    spark: SparkSession,
    table_name: str,
    data_context: str,
    asset: str,
    published_at=None,
    valid_from=None,
    valid_to=None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """One audit row for a load, validity defaulted to the open-ended bounds.

    ``appl_id`` is the running application's id and ``sys_eff_ts`` the load
    time (now, unless given).
    """
    loaded = loaded_at or dt.datetime.now(dt.timezone.utc)
    row = spark.range(1).select(
        F.lit(table_name).alias("logl_tbl_nm"),
        F.lit(data_context).alias("data_contxt_cd"),
        F.lit(spark.sparkContext.applicationId).alias("appl_id"),
        F.coalesce(instant(valid_from), TS.valid_from_open()).alias("nom_bus_eff_ts"),
        F.coalesce(instant(valid_to), TS.valid_to_open()).alias("nom_bus_expry_ts"),
        instant(published_at).alias("src_publ_ts"),
        instant(loaded).alias("sys_eff_ts"),
        F.lit(asset).alias("asset_cd"),
    )
    return row.select(*(F.col(f.name).cast(f.dataType) for f in LOAD_LOG.fields))


def validity_bounds(log: DataFrame) -> DataFrame:
    """``(logl_tbl_nm, valid_from, valid_to, valid_to_minus_1s)`` with open bounds filled in."""
    valid_to = F.coalesce("nom_bus_expry_ts", TS.valid_to_open())
    return log.select(
        "logl_tbl_nm",
        F.coalesce("nom_bus_eff_ts", TS.valid_from_open()).alias("valid_from"),
        valid_to.alias("valid_to"),
        (valid_to - F.expr("INTERVAL 1 SECOND")).alias("valid_to_minus_1s"),
    )


def timestamp_render(log: DataFrame) -> DataFrame:
    """``nom_bus_eff_ts`` as epoch milliseconds, epoch seconds, UTC text and ISO UTC text."""
    t = F.col("nom_bus_eff_ts")
    return log.select(
        t,
        TS.epoch_millis(t).alias("epoch_ms"),
        TS.epoch_seconds_floor(t).alias("epoch_s"),
        TS.utc_seconds_text(t).alias("utc_text"),
        TS.utc_iso_millis_text(t).alias("iso_text"),
    )


def load_log_current(log: DataFrame) -> DataFrame:
    """The latest load of every logical table (case-insensitive) and asset.

    Latest means the greatest ``sys_eff_ts``, ties to the greatest
    ``appl_id``; computed as one map-side combined ``max(struct)``.
    """
    name = F.lower(F.btrim(F.col("logl_tbl_nm"), F.lit(LINE_WHITESPACE)))
    latest = log.groupBy(name.alias("table_name"), "asset_cd").agg(
        F.max(F.struct("sys_eff_ts", "appl_id", "src_publ_ts")).alias("m"))
    return latest.select("table_name", "asset_cd", "m.appl_id", "m.sys_eff_ts", "m.src_publ_ts")


def encode_with_nulls(log: DataFrame) -> DataFrame:
    """Each audit row as JSON: NULL as ``null``, times as epoch milliseconds."""
    fields = [
        F.col(f.name) if f.dataType.simpleString() != "timestamp" else F.unix_millis(F.col(f.name)).alias(f.name)
        for f in LOAD_LOG.fields
    ]
    return log.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def parse_time_texts(texts: DataFrame) -> DataFrame:
    """``(text, pattern, parsed)`` for texts tagged ``zone`` (ISO with +hh:mm) or ``plain`` (ISO, UTC).

    Impossible dates or months give NULL, never a rolled-over date.
    """
    text = F.col("text")
    parsed = (
        F.when(F.col("pattern") == "zone", TS.parse_strict(text, with_zone=True))
        .when(F.col("pattern") == "plain", TS.parse_strict(text, with_zone=False))
    )
    return texts.select("text", "pattern", parsed.alias("parsed"))


def validity_chain(log: DataFrame) -> DataFrame:
    """Loads with non-overlapping validity: each ends a second before the next load of its table and asset starts.

    Columns: table_name (trimmed, lower case), asset_cd, valid_from, valid_to,
    appl_id, sys_eff_ts.  A missing start or end is that of the open range.
    Of loads that start together, the one audited last counts, then the
    greatest appl_id, then the latest end.  A load that would end before it
    starts is left out, but still ends the one before it.
    """
    table = F.lower(F.btrim("logl_tbl_nm", F.lit(LINE_WHITESPACE))).alias("table_name")
    own_end = F.coalesce("nom_bus_expry_ts", TS.valid_to_open())
    start = F.coalesce("nom_bus_eff_ts", TS.valid_from_open())
    loads = log.groupBy(table, "asset_cd", start.alias("valid_from")).agg(F.max(F.struct("sys_eff_ts", "appl_id", own_end.alias("own_end"))).alias("load"))
    following = F.lead("valid_from").over(Window.partitionBy("table_name", "asset_cd").orderBy("valid_from"))
    ends = F.least("load.own_end", following - F.expr("INTERVAL 1 SECOND"))
    chained = loads.select("table_name", "asset_cd", "valid_from", ends.alias("valid_to"), "load.appl_id", "load.sys_eff_ts")
    return chained.where("valid_to >= valid_from")
