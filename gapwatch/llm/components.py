"""Connected components of a large link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import joined_evenly, stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``a``, the smallest of its neighbours and itself; combined before the shuffle."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def smallest_reachable(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vertices of the links ``ends`` (two columns), and the smallest vertex that each can reach."""
    ids, at = np.unique(ends, return_inverse=True)
    a, b = at.reshape(-1, 2).T
    low = np.arange(len(ids))
    while (low[a] != low[b]).any():
        best = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], best)
        np.minimum.at(low, low[b], best)
        while (low[low] != low).any():
            low = low[low]
    return ids, ids[low]


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = np.concatenate([np.empty((0, 2), np.int64), *(batch.to_numpy(np.int64) for batch in batches)])
    ids, low = smallest_reachable(links)
    yield pd.DataFrame({"a": ids, "b": low})[ids != low]


def components(links: DataFrame, links_per_task: int = 2_000_000) -> DataFrame:
    """Map each linked vertex to the smallest vertex it can reach: (id, component).

    ``links`` has two long columns, ``a`` and ``b``.  Every task first joins the
    links it holds into stars, which settles all of them if one task can hold
    them.  If not, passes over all stars follow.  Each pass moves every link to the smallest neighbour of its ends (alternating large-star and
    small-star), which about halves the depth.  A vertex with very many links
    is handled by a pre-aggregated minimum and a join that can split it, never
    by gathering its neighbours.  Vertices without links don't appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    parts = edges.count() // links_per_task + 1
    edges = stored(edges.repartition(parts).mapInPandas(_stars, "a long, b long"), "stars")
    before = None
    while parts > 1:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def with_smallest_id(rows: DataFrame, linked: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` to ``rows``: the smallest ``doc_id`` among all rows whose keys are linked.

    ``linked`` is what ``components`` returned for the links between keys.  ``rows`` is read several times, so it should be stored.
    No task gets all rows of a frequent key or a large component.
    """
    keys = rows.groupBy(key).agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"))
    keys = keys.join(linked.withColumnRenamed("id", key), key, "left").withColumn("component", F.coalesce("component", key))
    keys = stored(keys, "keys")
    lowest = keys.groupBy("component").agg(F.count("*").alias("rows"), F.min("lowest").alias("component_id"))
    named = joined_evenly(keys.drop("lowest"), lowest, "component").select(key, F.col("copies").alias("rows"), "component_id")
    return joined_evenly(rows, named, key).withColumn("component_id", F.coalesce("component_id", "doc_id"))
