"""Positions and top-k within groups without funnelling a group into one task.

A window partitioned by a whole group (say, one log file) sorts that group in
a single task.  The helpers here split each group into ordered blocks, number
rows inside blocks, and offset each block by the row counts of the blocks
before it, which come from a small per-block aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    block: Column,
    pos_col: str = "pos",
    weight: str | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in its group by ``order_cols``.

    ``block`` must not decrease along ``order_cols`` within a group (for
    example ``line_no div 65536`` or the second of a timestamp).  Rows tied on
    ``order_cols`` get distinct positions in an unspecified order.  With
    ``weight``, a row stands for that many consecutive positions and
    ``pos_col`` is the first of them.
    """
    size = F.col(weight) if weight else F.lit(1)
    # One shuffle by block serves the block totals, the join and the window,
    # so the input is computed once and its shuffle output is reused.
    blocked = df.withColumn("_block", block).repartition(*group_cols, "_block")
    counts = blocked.groupBy(*group_cols, "_block").agg(F.sum(size).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group_cols, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(starts, [*group_cols, "_block"])
        .withColumn(pos_col, (F.col("_start") + F.coalesce(F.sum(size).over(inner), F.lit(0))).cast("long"))
        .drop("_block", "_start")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt: Column,
    salts: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank_col`` from 1.

    Candidates are first cut to ``k`` per ``(group, salt mod salts)`` slice, so
    the final per-group window sees at most ``k * salts`` rows.  ``order`` must
    be a total order for exact ranks.
    """
    sliced = df.withColumn("_slice", F.pmod(salt, F.lit(salts)))
    first_cut = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first_cut.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return final.where(F.col(rank_col) <= k).drop("_slice", "_r")
