"""Clients that stand out by how they behave: searching for weak points, or unlike all others.

Both reports read access records as ``records.access_records`` returns them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.sources.tables import materialize

def _path() -> Column:
    """The requested path without its query."""
    return F.substring_index("path", "?", 1).alias("path")


def _span_changes(seen: DataFrame, name: str, seconds: int) -> DataFrame:
    """Where the number of distinct values of column ``name`` changes, over all spans by their start.

    A value seen at second ``at`` is new in the spans that start after its
    previous sighting and no later than ``at``.  It adds one where these
    begin and takes it away after them.
    """
    before = F.lag("at").over(Window.partitionBy("ip_address", name).orderBy("at"))
    first = F.greatest(F.col("at") - seconds, before) + 1
    new = seen.select("ip_address", name, "at").distinct().select("ip_address", first.alias("first"), (F.col("at") + 1).alias("after"))
    change = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias(name)), F.struct(F.col("after").alias("at"), F.lit(-1).alias(name))))
    return new.select("ip_address", change.alias("c")).select("ip_address", "c.*")


def probing_clients(records: DataFrame, least_paths: int = 4, seconds: int = 600) -> DataFrame:
    """Clients that asked for at least ``least_paths`` different missing pages within ``seconds``.

    Columns: ip_address, span_start, paths, probes, files.  A span starts at a
    probe (status 404, with a path) and the one with the most paths is
    described, the earliest of equal ones.  Paths are compared without their
    query.

    No span is gathered.  Every sighting is turned into two changes of the
    counts, and running sums over the changes give the counts of all spans
    at once.  Changes are added up per second first, so a client that sends
    a large share of all requests brings one row per second to the sums.
    """
    probes = records.where((F.col("status") == 404) & F.col("path").isNotNull()).select("ip_address", "file_name", _path(), F.unix_seconds("event_ts").alias("at"))
    probes = materialize(probes.groupBy("ip_address", "file_name", "path", "at").agg(F.count("*").alias("n")))
    sent = probes.groupBy("ip_address", "at").agg(F.sum("n").alias("n"))
    enter = F.struct((F.col("at") - seconds + 1).alias("at"), F.col("n").alias("probes"), F.lit(0).alias("starts"))
    here = F.struct(F.col("at").alias("at"), F.lit(0).cast("long").alias("probes"), F.lit(1).alias("starts"))
    leave = F.struct((F.col("at") + 1).alias("at"), (-F.col("n")).alias("probes"), F.lit(0).alias("starts"))
    changes = sent.select("ip_address", F.explode(F.array(enter, here, leave)).alias("c")).select("ip_address", "c.*")
    for name in ("path", "file_name"):
        changes = changes.unionByName(_span_changes(probes, name, seconds), allowMissingColumns=True)
    per_second = changes.groupBy("ip_address", "at").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("path", "file_name", "probes", "starts")])
    until = Window.partitionBy("ip_address").orderBy("at")
    spans = per_second.select("ip_address", "at", "starts", *[F.sum(name).over(until).alias(name) for name in ("path", "file_name", "probes")])
    found = spans.where((F.col("starts") > 0) & (F.col("path") >= least_paths))
    best = found.groupBy("ip_address").agg(F.max(F.struct("path", (-F.col("at")).alias("earlier"), "probes", "file_name")).alias("b"))
    return best.select("ip_address", F.timestamp_seconds(-F.col("b.earlier")).alias("span_start"), F.col("b.path").alias("paths"), "b.probes", F.col("b.file_name").alias("files"))


def _features() -> list[Column]:
    return [F.log1p("requests"), F.log1p("paths"), F.log1p("minutes"), F.col("errors") / F.col("requests")]


def unusual_clients(records: DataFrame, ridge: float = 0.001) -> DataFrame:
    """How far each client's behaviour lies from that of all clients.

    Columns: ip_address, requests, paths, errors (status 400 or above),
    minutes (those with a request), score.  The score is the squared
    Mahalanobis distance of the logarithms of the three counts and the share
    of errors; ``ridge`` is added to the variances, so features that are the
    same for all clients do no harm.  Only the mean and the covariance
    matrix, 20 numbers, reach the driver.
    """
    minute = F.floor(F.unix_seconds("event_ts") / 60).alias("minute")
    failed = F.count_if(F.coalesce(F.col("status") >= 400, F.lit(False)))
    per_minute = records.groupBy("ip_address", minute).agg(F.count("*").alias("n"), failed.alias("failed"))
    counts = per_minute.groupBy("ip_address").agg(F.sum("n").alias("requests"), F.sum("failed").alias("errors"), F.count("*").alias("minutes"))
    paths = records.where(F.col("path").isNotNull()).select("ip_address", _path()).distinct().groupBy("ip_address").agg(F.count("*").alias("paths"))
    clients = counts.join(paths, "ip_address", "left").select("ip_address", "requests", F.coalesce("paths", F.lit(0)).cast("long").alias("paths"), "errors", "minutes")
    clients = materialize(clients)

    x = _features()
    moments = clients.agg(*[F.avg(a) for a in x], *[F.covar_pop(a, b) for a in x for b in x]).first()
    if moments[0] is None:
        return clients.withColumn("score", F.lit(0.0))
    mean, covariance = moments[:4], np.array(moments[4:]).reshape(4, 4) + ridge * np.eye(4)
    # A sum of squares, which rounding can't make negative.
    whiten = np.linalg.inv(np.linalg.cholesky(covariance))
    axes = [sum((a - m) * float(w) for a, m, w in zip(x, mean, row)) for row in whiten]
    return clients.withColumn("score", sum(axis * axis for axis in axes))
