"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.session import workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recompute,
    and values such as generated row numbers stay the same for every reader.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_evenly(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``values`` per ``key``, without a task that gets all rows of a frequent key.

    ``values`` counts in ``rows`` how many rows have its key.  A key with more than a
    thousandth of all rows is joined by broadcast; there are fewer than a
    thousand of them.  Both tables are read twice, so they should be stored.
    """
    values = stored(values, "values")
    total = values.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    frequent = F.col("rows") * 1000 > total
    few, others = F.broadcast(values.where(frequent).drop("rows")), values.where(~frequent).drop("rows")
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(others, key))


def per_batch(make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function that builds its worker once per task and maps every batch with it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        work = make()
        for batch in batches:
            yield work(batch)

    return run


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null is empty, and lone surrogates are kept."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")
