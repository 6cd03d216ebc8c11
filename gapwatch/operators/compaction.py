"""Merging the stored batches of a detector's history.

Every step stores its requests in partitions of their own, one per log file;
small batches loaded together may share them.
A merge writes all rows of the batches so far under one new batch id, and then appends one
row to the table of merges.  That row is the switch: from then on readers
take the merged partitions and later batches.  A merge that stops before the switch
changes nothing that readers see, and the next one writes the same partitions
again.  One that stops after it leaves partitions that no reader sees and that
the next merge drops.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import increment
from gapwatch.sources import tables as TB

PARTITIONS_PER_STATEMENT = 500


def stored_batches(spark: SparkSession, state: increment.DetectorState) -> DataFrame:
    """Per log file with stored requests: ``file_name, stored_rows, batches, first_ts, last_ts``."""
    rows = state.stored_requests(spark).groupBy("file_name", "batch_id").agg(
        F.count("*").alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    return rows.groupBy("file_name").agg(
        F.sum("n").alias("stored_rows"), F.count("*").alias("batches"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"))


def merge_batches(spark: SparkSession, state: increment.DetectorState, through: int | None = None) -> None:
    """Merge each log file's batches up to ``through`` into one, keeping every row as it is.

    By default these are the batches that the ledger has committed; a batch
    that may still be repeated must not be merged.  A merged batch that is
    stored again adds no row.
    """
    state.refresh(spark)
    last_id, merged_through = state.last_merge(spark)
    if through is None:
        through = increment.next_committed_batch_id(spark, state) - 1
    if through > merged_through:
        rows = state.stored_requests(spark).where(F.col("batch_id") <= through)
        last_id, merged_through = last_id - 1, through
        increment.store_requests(spark, state, rows.select("ip_address", "event_ts", "file_name", F.lit(last_id).cast("long").alias("batch_id")))
        TB.append(spark, state.merges, spark.createDataFrame([(last_id, merged_through)], increment.STATE_MERGES).coalesce(1))
    _drop_merged(spark, state, last_id, merged_through)
    state.refresh(spark)


def _drop_merged(spark: SparkSession, state: increment.DetectorState, merge_id: int, merged_through: int) -> None:
    """Drop the partitions whose rows a merge has replaced, by the catalog's list of partitions."""
    merged = []
    for row in spark.sql(f"SHOW PARTITIONS {state.history.qualified}").toLocalIterator():
        values = dict(part.split("=", 1) for part in row["partition"].split("/"))
        last_batch = int(values["last_batch"])
        if last_batch <= merged_through and last_batch != merge_id:
            merged.append(TB.partition_spec({"file_key": unquote(values["file_key"]), "last_batch": last_batch}))
    for start in range(0, len(merged), PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {state.history.qualified} DROP IF EXISTS {', '.join(merged[start : start + PARTITIONS_PER_STATEMENT])}")
