"""Catalog tables: declared tables, partition management and audited loads.

Tables are managed Parquet tables declared once by a :class:`TableSpec`.
Loads into them follow the rules a data team relies on:

* appends match columns by name (extras dropped, a missing column fails);
* overwriting a partitioned table replaces only the partitions present in
  the new data (dynamic partition overwrite), never the whole table;
* overwriting a table from a plan that reads the same table first cuts the
  plan with a reliable checkpoint, so no rows are lost;
* audited loads append one row to the load log of the target database.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.operators.audit import audit_row, log_database
from gapwatch.schemas import LOAD_LOG, ddl

LOAD_LOG_TABLE = "mdata_tbl_load_log"


@dataclass(frozen=True)
class TableSpec:
    """A declared table: database, name, columns and partition columns (last in the schema)."""

    database: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default=())

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"


@dataclass(frozen=True)
class LoadAudit:
    """What an audited load records: logical table, context, asset, times."""

    table_name: str
    data_context: str
    asset: str
    published_at: dt.datetime
    valid_from: dt.datetime | None = None
    valid_to: dt.datetime | None = None
    loaded_at: dt.datetime | None = None


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_spec(values: dict) -> str:
    """``PARTITION (k='v', ...)`` text with escaped literals."""
    return "PARTITION (" + ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in values.items()) + ")"


def create_table(spark: SparkSession, spec: TableSpec) -> None:
    """Create the table if absent; an existing table is left as it is."""
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in spec.partition_by)})" if spec.partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({ddl(spec.schema)}) USING parquet{partitioned}")


def drop_table(spark: SparkSession, spec: TableSpec) -> None:
    """Drop the table and its data if present, skipping any trash."""
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified} PURGE")


def truncate_table(spark: SparkSession, spec: TableSpec) -> None:
    """Remove every row, keeping the table and its schema."""
    spark.sql(f"TRUNCATE TABLE {spec.qualified}")


def drop_partition(spark: SparkSession, spec: TableSpec, values: dict) -> None:
    """Drop one partition if present; an absent partition is not an error."""
    spark.sql(f"ALTER TABLE {spec.qualified} DROP IF EXISTS {partition_spec(values)}")


def rename_partition(spark: SparkSession, spec: TableSpec, old: dict, new: dict) -> None:
    """Move a partition's rows to a new key; fails if the new key exists."""
    spark.sql(f"ALTER TABLE {spec.qualified} {partition_spec(old)} RENAME TO {partition_spec(new)}")


def refresh_table(spark: SparkSession, spec: TableSpec) -> None:
    """Make files added to the table's location by other writers visible."""
    spark.catalog.refreshTable(spec.qualified)


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.table(spec.qualified)


def table_location(spark: SparkSession, spec: TableSpec) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def clustered_for(spec: TableSpec, df: DataFrame) -> DataFrame:
    """``df`` clustered by the table's partition columns before writing.

    The rebalance hint gathers each partition value's rows into few tasks, so
    a write creates few files per partition directory, while adaptive
    execution still splits a value that is too large for one task.
    """
    return df.hint("rebalance", *spec.partition_by) if spec.partition_by else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitive) in order, cast to its types.

    Extra columns are dropped; a missing column raises ``ValueError``.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*(_cast(df, by_lower[f.name.lower()], f.dataType).alias(f.name) for f in schema.fields))


def _cast(df: DataFrame, name: str, target: T.DataType):
    """Cast a column; time texts without a zone are read as UTC, and a text that is no time fails the query."""
    from gapwatch.functions.timestamps import utc_text_to_instant

    col = F.col(f"`{name}`")
    if isinstance(target, T.TimestampType) and isinstance(df.schema[name].dataType, T.StringType):
        return utc_text_to_instant(col)
    return col.cast(target)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _normal_path(path: str) -> str:
    """A path without its scheme and with single slashes, for comparing locations."""
    if ":" in path.split("/", 1)[0]:
        path = path.split(":", 1)[1]
    while "//" in path:
        path = path.replace("//", "/")
    return path.rstrip("/")


def _reads_location(df: DataFrame, location: str) -> bool:
    prefix = _normal_path(location) + "/"
    return any(_normal_path(path).startswith(prefix) for path in df.inputFiles())


def log_spec(target_database: str) -> TableSpec:
    """The load log of a target database, partitioned by asset."""
    return TableSpec(log_database(target_database), LOAD_LOG_TABLE, LOAD_LOG, ("asset_cd",))


def write_audit(spark: SparkSession, target_database: str, audit: LoadAudit) -> DataFrame:
    """Append one audit row for a load of ``target_database``; return the new row.

    The log database is created, in the shared folder, if it does not exist.
    """
    from gapwatch.session import workspace

    spec = log_spec(target_database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.database}` LOCATION '{workspace(spark, 'db-' + spec.database)}'")
    create_table(spark, spec)
    loaded_at = audit.loaded_at or dt.datetime.now(dt.timezone.utc)
    row = audit_row(spark, audit.table_name, audit.data_context, audit.asset, audit.published_at,
                    audit.valid_from, audit.valid_to, loaded_at)
    row.write.insertInto(spec.qualified)
    return row


def append(spark: SparkSession, spec: TableSpec, df: DataFrame, audit: LoadAudit | None = None) -> None:
    """Append rows matched by column name; writes an audit row only when ``audit`` is given."""
    clustered_for(spec, conform(df, spec.schema)).write.insertInto(spec.qualified)
    if audit is not None:
        write_audit(spark, spec.database, audit)


def append_query(spark: SparkSession, spec: TableSpec, query: str, audit: LoadAudit, args: dict | None = None) -> None:
    """``INSERT INTO`` the result of a query by column position, then write one audit row.

    Partitions for new partition values are created as needed.
    """
    spark.sql(f"INSERT INTO {spec.qualified} {query}", args=args)
    write_audit(spark, spec.database, audit)


def overwrite_partitions(spec: TableSpec, df: DataFrame) -> None:
    """Replace the partitions of ``spec`` present in ``df`` (matched by name); others stay.

    The overwrite mode is set on the session that owns ``df``: inside a
    streaming ``foreachBatch`` that is the stream's own session, and a mode
    set elsewhere would leave the write static and clear every partition.
    """
    rows = clustered_for(spec, conform(df, spec.schema))
    with session_conf(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(spec.qualified, overwrite=True)


def overwrite(spark: SparkSession, spec: TableSpec, df: DataFrame, audit: LoadAudit) -> None:
    """Replace the rows of a table with ``df`` (matched by name), then write one audit row.

    On a partitioned table only the partitions present in ``df`` are
    replaced.  When ``df`` reads the table itself it is checkpointed first.
    """
    rows = conform(df, spec.schema)
    if _reads_location(rows, table_location(spark, spec)):
        rows = materialize(rows)
    try:
        overwrite_partitions(spec, rows)
    except AnalysisException as error:
        # Refused at analysis, before any file is touched: cut the plan and retry.
        if "UNSUPPORTED_OVERWRITE" not in str(error):
            raise
        overwrite_partitions(spec, materialize(rows))
    write_audit(spark, spec.database, audit)


def overwrite_partitions_query(spark: SparkSession, spec: TableSpec, query: str, audit: LoadAudit,
                               args: dict | None = None) -> None:
    """Replace only the partitions that occur in a query's result, then write one audit row."""
    overwrite(spark, spec, spark.sql(query, args=args), audit)


def partition_rows_and_bytes(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """``(partition columns..., row_count, size_bytes)`` computed from the stored files.

    Row counts and file sizes are aggregated on the executors; only the
    per-partition result is small.
    """
    keys = list(spec.partition_by)
    stored = spark.table(spec.qualified).select(*keys, F.col("_metadata.file_path").alias("_path"),
                                                 F.col("_metadata.file_size").alias("_size"))
    per_file = stored.groupBy(*keys, "_path", "_size").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("row_count"), F.sum("_size").cast("long").alias("size_bytes"))


def compute_statistics(spark: SparkSession, spec: TableSpec, values: dict | None = None) -> None:
    """Store row count and size in the catalog, for every partition or for one."""
    if values:
        spark.sql(f"ANALYZE TABLE {spec.qualified} {partition_spec(values)} COMPUTE STATISTICS")
    elif spec.partition_by:
        keys = ", ".join(f"`{c}`" for c in spec.partition_by)
        spark.sql(f"ANALYZE TABLE {spec.qualified} PARTITION ({keys}) COMPUTE STATISTICS")
    else:
        spark.sql(f"ANALYZE TABLE {spec.qualified} COMPUTE STATISTICS")


def cached_view(df: DataFrame, name: str, storage_level=None, broadcast_max_rows: int | None = None) -> DataFrame:
    """Register ``df`` as temp view ``name``, optionally broadcast-hinted and persisted.

    The broadcast hint is applied only after counting ``df`` and finding at
    most ``broadcast_max_rows`` rows, so a view that grows with the data is
    never shipped whole to every executor.
    """
    view = df
    if broadcast_max_rows is not None and df.count() <= broadcast_max_rows:
        view = F.broadcast(df)
    if storage_level is not None:
        view = view.persist(storage_level)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def materialize(df: DataFrame) -> DataFrame:
    """The same rows with the query plan cut, stored under ``spark.checkpoint.dir``."""
    from gapwatch.session import shared_dir

    shared_dir(df.sparkSession)
    # Persist first: the checkpoint write would otherwise compute the plan again.
    cached = df.persist()
    cut = cached.checkpoint(eager=True)
    cached.unpersist()
    return cut


def schema_probe(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """A zero-row dry run of a query; analysis errors surface immediately."""
    return spark.sql(query, args=args).limit(0)

