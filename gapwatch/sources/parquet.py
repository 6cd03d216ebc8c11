"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (one ``<name>.parquet`` per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))
