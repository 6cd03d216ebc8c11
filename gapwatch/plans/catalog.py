"""Jobs on catalog tables holding stored request history.

Each job works in a new database whose tables live under the session's
shared folder, loads ``request_history`` (and, where a load is involved, the
parsed requests of ``access_lines``) and returns the table afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from gapwatch.plans.detection import PARSED_REQUESTS_SQL, requests
from gapwatch.schemas import HISTORY
from gapwatch.session import workspace, workspace_database
from gapwatch.sources import tables as TB
from gapwatch.sources.parquet import read_table

HISTORY_TABLE = "request_history"


def history_audit(published_at: dt.datetime | None = None) -> TB.LoadAudit:
    """What audited history loads record; requests parsed by the load itself are published now."""
    return TB.LoadAudit(HISTORY_TABLE, "PH", "weblog", published_at or dt.datetime.now(dt.timezone.utc))


def history_spec(database: str, partitioned: bool = False, name: str = HISTORY_TABLE) -> TB.TableSpec:
    return TB.TableSpec(database, name, HISTORY, ("file_name",) if partitioned else ())


def stored_history(spark: SparkSession, folder: str, label: str, partitioned: bool = False) -> TB.TableSpec:
    """A new history table in a new database, filled with ``request_history``."""
    spec = history_spec(workspace_database(spark, label), partitioned)
    TB.create_table(spark, spec)
    TB.append(spark, spec, read_table(spark, folder, "request_history"))
    return spec


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history table, as stored."""
    return TB.read_table(spark, stored_history(spark, folder, "scan"))


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the history table, fill it, create it again: the second create keeps the rows."""
    spec = stored_history(spark, folder, "create")
    TB.create_table(spark, spec)
    return TB.read_table(spark, spec)


def table_create_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored per partition of a history table partitioned by log file."""
    spec = stored_history(spark, folder, "create_part", partitioned=True)
    stats = TB.partition_rows_and_bytes(spark, spec)
    return stats.select("file_name", F.col("row_count").alias("rows"))


def table_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a filled table twice; report whether it exists and how many rows remain readable."""
    spec = stored_history(spark, folder, "drop")
    location = TB.table_location(spark, spec)
    TB.drop_table(spark, spec)
    TB.drop_table(spark, spec)
    exists = spark.catalog.tableExists(f"{spec.database}.{spec.name}")
    try:
        left = spark.read.parquet(location).count()
    except AnalysisException:
        left = 0
    return spark.range(1).select(F.lit(exists).alias("table_exists"), F.lit(left).cast("long").alias("data_left"))


def table_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """A filled table after truncation: no rows, same columns."""
    spec = stored_history(spark, folder, "truncate")
    TB.truncate_table(spark, spec)
    return TB.read_table(spark, spec)


def partition_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the partition of the smallest file name, then an absent one; return the table."""
    spec = stored_history(spark, folder, "part_drop", partitioned=True)
    smallest = TB.read_table(spark, spec).agg(F.min("file_name")).first()[0]
    if smallest is not None:
        TB.drop_partition(spark, spec, {"file_name": smallest})
    TB.drop_partition(spark, spec, {"file_name": "no-such-file.log"})
    return TB.read_table(spark, spec)


def partition_rename(spark: SparkSession, folder: str, marker: str = " (copy).log") -> DataFrame:
    """Rename every partition whose file name ends in ``marker`` to the name without ``(copy)``."""
    spec = stored_history(spark, folder, "part_rename", partitioned=True)
    names = TB.read_table(spark, spec).select("file_name").distinct().where(F.col("file_name").endswith(marker))
    for (name,) in names.collect():
        TB.rename_partition(spark, spec, {"file_name": name}, {"file_name": name[: -len(marker)] + ".log"})
    return TB.read_table(spark, spec)


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and stored size of every partition; the catalog statistics are updated too."""
    spec = stored_history(spark, folder, "stats", partitioned=True)
    TB.compute_statistics(spark, spec)
    return TB.partition_rows_and_bytes(spark, spec).select("file_name", "row_count", "size_bytes")


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and stored size of the partition with the largest file name."""
    spec = stored_history(spark, folder, "part_stats", partitioned=True)
    largest = TB.read_table(spark, spec).agg(F.max("file_name")).first()[0]
    TB.compute_statistics(spark, spec, {"file_name": largest})
    stats = TB.partition_rows_and_bytes(spark, spec)
    return stats.where(F.col("file_name") == largest).select("file_name", "row_count", "size_bytes")


def table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Another writer adds parsed requests as files in the table's location; refresh and read."""
    spec = stored_history(spark, folder, "refresh")
    TB.read_table(spark, spec).count()
    location = TB.table_location(spark, spec)
    requests(spark, folder).select(*HISTORY.fieldNames()).write.mode("append").parquet(location)
    TB.refresh_table(spark, spec)
    return TB.read_table(spark, spec)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append parsed requests by column name (extra columns dropped), without an audit row."""
    spec = stored_history(spark, folder, "append")
    new = requests(spark, folder).select("file_name", "ip_address", "event_ts", "line_no")
    TB.append(spark, spec, new)
    return TB.read_table(spark, spec)


def table_append_query(spark: SparkSession, folder: str) -> DataFrame:
    """Append a query's result by position into a partitioned table, then write one audit row."""
    spec = stored_history(spark, folder, "append_query", partitioned=True)
    view = f"parsed_requests_{spec.database}"
    requests(spark, folder).createOrReplaceTempView(view)
    TB.append_query(spark, spec, f"SELECT ip_address, event_ts, file_name FROM {view}", history_audit())
    spark.catalog.dropTempView(view)
    return TB.read_table(spark, spec)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an unpartitioned table's rows with parsed requests, then write one audit row."""
    spec = stored_history(spark, folder, "overwrite")
    TB.overwrite(spark, spec, requests(spark, folder), history_audit())
    return TB.read_table(spark, spec)


def partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the file partitions present in a query's result; others keep their rows.

    The query selects the parsed requests of files already in stored history.
    """
    spec = stored_history(spark, folder, "part_overwrite", partitioned=True)
    new_view, known_view = f"new_requests_{spec.database}", f"known_history_{spec.database}"
    requests(spark, folder).createOrReplaceTempView(new_view)
    read_table(spark, folder, "request_history").createOrReplaceTempView(known_view)
    query = (f"SELECT ip_address, event_ts, file_name FROM {new_view} "
             f"WHERE file_name IN (SELECT file_name FROM {known_view})")
    TB.overwrite_partitions_query(spark, spec, query, history_audit())
    spark.catalog.dropTempView(new_view)
    spark.catalog.dropTempView(known_view)
    return TB.read_table(spark, spec)


def audited_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reload history file by file: overwrite only loaded partitions, log one audit row."""
    spec = stored_history(spark, folder, "audited_load", partitioned=True)
    TB.overwrite(spark, spec, requests(spark, folder), history_audit())
    return TB.read_table(spark, spec)


# The last run of exactly eight digits in a file name: its day as yyyyMMdd.
FILE_DAY_PATTERN = r"^.*(?<!\d)(\d{8})(?!\d)"


def retire_old_history(spark: SparkSession, folder: str, cutoff: str = "2024-03-06") -> DataFrame:
    """Drop the partitions of log files whose day is before ``cutoff``; rows per remaining file.

    A file's day is the last run of exactly eight digits in its name, read
    as yyyyMMdd; files without one are kept.  Only the distinct file names
    reach the Spark driver, to issue one partition drop each.
    """
    spec = stored_history(spark, folder, "retire", partitioned=True)
    day = F.try_to_date(F.regexp_extract("file_name", FILE_DAY_PATTERN, 1), "yyyyMMdd")
    old = TB.read_table(spark, spec).select("file_name").distinct().where(day < F.lit(cutoff).cast("date"))
    for (name,) in old.collect():
        TB.drop_partition(spark, spec, {"file_name": name})
    return TB.read_table(spark, spec).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


def load_audit_log(spark: SparkSession, folder: str, target_database: str = "weblog_ods",
                   published_at: str = "2024-03-10 12:00:00") -> DataFrame:
    """Write one audit row for a load of ``request_history`` into ``target_database``; return it.

    The log database is the target's name lower-cased without ``_ods``; it is
    seeded with the existing ``load_log`` rows when first created.
    """
    log = TB.log_spec(target_database)
    if not spark.catalog.tableExists(f"{log.database}.{log.name}"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{log.database}` LOCATION '{workspace(spark, 'db-' + log.database)}'")
        TB.create_table(spark, log)
        TB.append(spark, log, read_table(spark, folder, "load_log"))
    loaded_at = dt.datetime.now(dt.timezone.utc)
    audit = TB.LoadAudit(HISTORY_TABLE, "PH", "weblog", published_at=dt.datetime.fromisoformat(published_at),
                         loaded_at=loaded_at)
    row = TB.write_audit(spark, target_database, audit)
    written = TB.read_table(spark, log).join(row.select("appl_id", "sys_eff_ts", "logl_tbl_nm"),
                                             ["appl_id", "sys_eff_ts", "logl_tbl_nm"], "left_semi")
    return written.select(F.lit(log.database).alias("log_database"), *(f.name for f in log.schema.fields))


# DuckDB statements of the expected results: each table's contents after its job.

STORED_HISTORY_SQL = "SELECT ip_address, event_ts, file_name FROM request_history"

HISTORY_PLUS_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT ip_address, event_ts, file_name FROM request_history
UNION ALL SELECT ip_address, event_ts, file_name FROM requests"""

OVERWRITTEN_BY_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_SQL + "SELECT ip_address, event_ts, file_name FROM requests"

PARTITION_OVERWRITE_SQL = "WITH " + PARSED_REQUESTS_SQL + """,
new_rows AS (SELECT ip_address, event_ts, file_name FROM requests
             WHERE file_name IN (SELECT file_name FROM request_history))
SELECT * FROM new_rows
UNION ALL SELECT ip_address, event_ts, file_name FROM request_history
WHERE file_name NOT IN (SELECT file_name FROM new_rows)"""

AUDITED_HISTORY_LOAD_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT ip_address, event_ts, file_name FROM requests
UNION ALL SELECT ip_address, event_ts, file_name FROM request_history
WHERE file_name NOT IN (SELECT file_name FROM requests)"""

PARTITION_DROP_SQL = """
SELECT ip_address, event_ts, file_name FROM request_history
WHERE file_name <> (SELECT min(file_name) FROM request_history)"""

PARTITION_RENAME_SQL = """
SELECT ip_address, event_ts,
       CASE WHEN ends_with(file_name, ' (copy).log') THEN left(file_name, length(file_name) - 11) || '.log'
            ELSE file_name END AS file_name
FROM request_history"""

TABLE_CREATE_PARTITIONED_SQL = "SELECT file_name, count(*) AS rows FROM request_history GROUP BY ALL"

RETIRE_OLD_HISTORY_SQL = r"""
SELECT file_name, count(*) AS rows FROM request_history
WHERE try_strptime(regexp_extract(file_name, '^.*(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), '%Y%m%d') IS NULL
   OR try_strptime(regexp_extract(file_name, '^.*(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), '%Y%m%d') >= DATE '2024-03-06'
GROUP BY ALL"""

TABLE_TRUNCATE_SQL = "SELECT ip_address, event_ts, file_name FROM request_history WHERE false"

TABLE_DROP_SQL = "SELECT false AS table_exists, CAST(0 AS BIGINT) AS data_left"
