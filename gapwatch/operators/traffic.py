"""Traffic reports over parsed requests: load curves, floods, busiest clients.

Distinct counts are computed as a distinct on the fine key followed by a
map-side combined count on the coarse key, so a minute or file with a huge
number of clients is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.operators.ordering import top_k_per_group


def _minute(ts: str = "event_ts"):
    return F.date_trunc("minute", F.col(ts)).alias("minute_start")


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """``(file_name, minute_start, requests, clients)`` per file and UTC minute."""
    per_client = requests.groupBy("file_name", _minute(), "ip_address").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("file_name", "minute_start").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


def flood_windows(requests: DataFrame, max_requests: int = 20, weight: str | None = None) -> DataFrame:
    """``(ip_address, minute_start, requests)`` where a client sent more than ``max_requests``
    requests in one fixed UTC minute, over all files.  With ``weight``, a row stands for that many requests."""
    counts = requests.groupBy("ip_address", _minute()).agg(F.sum(weight or F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") > max_requests)


def top_clients_per_file(requests: DataFrame, k: int = 3) -> DataFrame:
    """``(file_name, rank, ip_address, requests)``: the ``k`` busiest clients of each file.

    Ties in request count go to the smaller address in binary (code point)
    order, which is how Spark compares strings.
    """
    counts = requests.groupBy("file_name", "ip_address").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(
        counts,
        ["file_name"],
        [F.col("requests").desc(), F.col("ip_address").asc()],
        k,
        salt=F.xxhash64("ip_address"),
    )
    return ranked.select("file_name", F.col("rank").cast("int"), "ip_address", "requests")


def approx_distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(file_name, requests, approx_clients)``: exact requests, estimated distinct clients.

    HyperLogLog++ sketches merge map-side, so the cost is one small row per
    file and task whatever the data volume.
    """
    return requests.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip_address", rsd).cast("double").alias("approx_clients"),
    )


def late_lines(requests: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Requests written after a later-timed request of the same file.

    Columns: file_name, line_no, ip_address, event_ts, lateness_s (the latest
    earlier-written time minus this one, in seconds).  The running maximum is
    computed per block of ``block_lines`` lines and carried across blocks from a
    small per-block aggregate, so no task holds a whole file.  ``requests`` is
    read twice (block maxima and rows), so pass a materialized relation when
    it is expensive to compute.
    """
    from pyspark.sql import Window

    # One shuffle by block serves the block maxima, the join and the window.
    blocked = requests.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines))).repartition(
        "file_name", "_block")
    block_max = blocked.groupBy("file_name", "_block").agg(F.max("event_ts").alias("_bmax"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("file_name", "_block", F.max("_bmax").over(before).alias("_carry"))
    inner = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_carry"), F.max("event_ts").over(inner))
    with_prior = blocked.join(carry, ["file_name", "_block"]).withColumn("_prior", prior)
    return with_prior.where(F.col("_prior") > F.col("event_ts")).select(
        "file_name",
        "line_no",
        "ip_address",
        "event_ts",
        (F.unix_seconds(F.col("_prior")) - F.unix_seconds(F.col("event_ts"))).alias("lateness_s"),
    )


def overload_episodes(requests: DataFrame, factor: int = 3, weight: str | None = None) -> DataFrame:
    """Unbroken runs of minutes in which a file has more than ``factor`` times its usual requests.

    The usual level is a file's requests divided by the minutes that have any.
    Columns: file_name, episode_start, minutes, requests, clients,
    top_client_requests.  Windows see one row per file and minute; clients
    are counted from per-minute counts of the overloaded minutes only.  With
    ``weight``, a row stands for that many requests of its minute.
    """
    per_client = requests.groupBy("file_name", F.floor(F.unix_seconds("event_ts") / 60).alias("minute"), "ip_address").agg(F.sum(weight or F.lit(1)).alias("n"))
    per_minute = per_client.groupBy("file_name", "minute").agg(F.sum("n").alias("in_minute"))
    usual = per_minute.groupBy("file_name").agg(F.sum("in_minute").alias("total"), F.count("*").alias("active"))
    overloaded = per_minute.join(usual, "file_name").where(F.col("in_minute") * F.col("active") > factor * F.col("total"))
    in_order = Window.partitionBy("file_name").orderBy("minute")
    runs = overloaded.select("file_name", "minute", (F.col("minute") - F.row_number().over(in_order)).alias("run"))
    sent = per_client.join(runs, ["file_name", "minute"]).groupBy("file_name", "run", "ip_address").agg(F.sum("n").alias("n"))
    clients = sent.groupBy("file_name", "run").agg(F.sum("n").alias("requests"), F.count("*").alias("clients"), F.max("n").alias("top_client_requests"))
    spans = runs.groupBy("file_name", "run").agg(F.timestamp_seconds(F.min("minute") * 60).alias("episode_start"), F.count("*").alias("minutes"))
    return spans.join(clients, ["file_name", "run"]).drop("run")
