"""Request gaps per client and log file, and what is derived from them.

A gap is the whole seconds between a request and the same client's previous
request in the same log file; requests in the same second give a gap of 0 and
the first request of a client in a file has none.

Scale design.  Requests are first counted per ``(file_name, ip_address,
event_ts)`` ("second buckets").  That aggregation combines map-side, and the
ordered window that follows then sees at most one row per client and second:
a client flooding one file with a third of all requests still reaches the
window task as at most ~86,400 rows per day of log.  Gaps between distinct
seconds are unchanged by the collapse, and a bucket of ``n`` requests carries
exactly ``n - 1`` zero gaps, so every result below is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["file_name", "ip_address"]

DIRECTIONS = ("above", "at_most")


def second_buckets(requests: DataFrame) -> DataFrame:
    """``(file_name, ip_address, event_ts, n)``: requests per client, file and second.

    Every input row counts (callers remove copies of a line beforehand).
    """
    return requests.groupBy("file_name", "ip_address", "event_ts").agg(F.count(F.lit(1)).alias("n"))


def _client_window() -> Window:
    return Window.partitionBy(*KEY).orderBy("event_ts")


def with_previous_second(buckets: DataFrame) -> DataFrame:
    """Buckets with ``prev_ts`` (the client's previous distinct second) and ``lead_gap_s``.

    ``lead_gap_s`` is the gap of the bucket's first request; the other
    ``n - 1`` requests of the bucket have gap 0.
    """
    prev_ts = F.lag("event_ts").over(_client_window())
    return buckets.withColumn("prev_ts", prev_ts).withColumn(
        "lead_gap_s", F.unix_seconds(F.col("event_ts")) - F.unix_seconds(F.col("prev_ts"))
    )


def expand_requests(bucketed: DataFrame) -> DataFrame:
    """One row per request ``(file_name, ip_address, event_ts, prev_ts, gap_s)``."""
    k = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k")
    return bucketed.select(*KEY, "event_ts", "prev_ts", "lead_gap_s", k).select(
        *KEY,
        "event_ts",
        F.when(F.col("k") == 0, F.col("prev_ts")).otherwise(F.col("event_ts")).alias("prev_ts"),
        F.when(F.col("k") == 0, F.col("lead_gap_s")).otherwise(F.lit(0).cast("long")).alias("gap_s"),
    )


def previous_request(requests: DataFrame) -> DataFrame:
    """``(file_name, ip_address, event_ts, prev_ts)`` for every request.

    Among requests of one second, one gets the earlier second (or NULL) and
    the others get the same second, so rows carry no line number.
    """
    return expand_requests(with_previous_second(second_buckets(requests))).select(*KEY, "event_ts", "prev_ts")


def request_gaps(requests: DataFrame) -> DataFrame:
    """``(file_name, ip_address, event_ts, gap_s)`` for every request; NULL gap for the first."""
    return expand_requests(with_previous_second(second_buckets(requests))).select(*KEY, "event_ts", "gap_s")


def _passes(gap, threshold: int, direction: str):
    if direction == "above":
        return gap > F.lit(threshold)
    if direction == "at_most":
        return gap <= F.lit(threshold)
    raise ValueError(f"direction must be one of {DIRECTIONS}")


def _zero_gap_passes(threshold: int, direction: str) -> bool:
    return 0 > threshold if direction == "above" else 0 <= threshold


def gap_violations(requests: DataFrame, threshold: int = 8, direction: str = "above") -> DataFrame:
    """Requests whose gap passes the rule: ``(file_name, ip_address, event_ts, gap_s)``.

    The default rule is ``gap_s > threshold``; ``direction='at_most'`` selects
    ``gap_s <= threshold``.  A NULL gap never passes.  Rows are a multiset.
    """
    bucketed = with_previous_second(second_buckets(requests))
    lead = F.when(_passes(F.col("lead_gap_s"), threshold, direction), 1).otherwise(0)
    zeros = (F.col("n") - 1) if _zero_gap_passes(threshold, direction) else F.lit(0)
    n_out = (lead + zeros).cast("int")
    k = F.explode(F.sequence(F.lit(1), n_out)).alias("k")
    picked = bucketed.where(n_out > 0).select(*KEY, "event_ts", "lead_gap_s", lead.alias("lead"), k)
    gap = F.when((F.col("k") == 1) & (F.col("lead") == 1), F.col("lead_gap_s")).otherwise(F.lit(0).cast("long"))
    return picked.select(*KEY, "event_ts", gap.alias("gap_s"))


def flagged_clients_per_file(requests: DataFrame, threshold: int = 8, direction: str = "above") -> DataFrame:
    """Distinct ``(file_name, ip_address)`` with at least one gap passing the rule."""
    bucketed = with_previous_second(second_buckets(requests))
    hit = _passes(F.col("lead_gap_s"), threshold, direction)
    if _zero_gap_passes(threshold, direction):
        hit = hit | (F.col("n") > 1)
    return bucketed.where(hit).select(*KEY).distinct()


def flagged_ips(requests: DataFrame, threshold: int = 8, direction: str = "above") -> DataFrame:
    """Distinct ``ip_address`` with at least one gap passing the rule in some file.

    Gaps never span files.  The default flags gaps strictly above the
    threshold; ``direction='at_most'`` flags rapid repeats instead.
    """
    return flagged_clients_per_file(requests, threshold, direction).select("ip_address").distinct()


def violations_per_file_ip(requests: DataFrame, threshold: int = 8, tasks: int | None = None) -> DataFrame:
    """``(file_name, ip_address, requests, violations, max_gap_s)`` per client and file.

    With ``tasks``, requests are dealt to that many tasks before they are
    counted and again before they are ordered.  A number that rises with the
    requests keeps the memory of one task the same.
    """
    if tasks is None:
        buckets = second_buckets(requests)
    else:
        buckets = second_buckets(requests.repartition(tasks, *KEY, "event_ts")).repartition(tasks, *KEY)
    bucketed = with_previous_second(buckets)
    zero_violations = (F.col("n") - 1) if 0 > threshold else F.lit(0)
    violations = F.when(F.col("lead_gap_s") > threshold, 1).otherwise(0) + zero_violations
    return bucketed.groupBy(*KEY).agg(
        F.sum("n").alias("requests"),
        F.sum(violations).cast("long").alias("violations"),
        F.greatest(F.max("lead_gap_s"), F.max(F.when(F.col("n") > 1, F.lit(0).cast("long")))).alias("max_gap_s"),
    )


def client_sessions(requests: DataFrame, threshold: int = 8) -> DataFrame:
    """Sessions per client and file, split wherever the gap exceeds the threshold.

    Columns: file_name, ip_address, session_start, session_end, requests.
    """
    if threshold < 0:
        raise ValueError("threshold must be at least 0")
    bucketed = with_previous_second(second_buckets(requests))
    starts = F.when(F.col("lead_gap_s").isNull() | (F.col("lead_gap_s") > threshold), 1).otherwise(0)
    running = Window.partitionBy(*KEY).orderBy("event_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed.withColumn("session_no", F.sum(starts).over(running))
    return numbered.groupBy(*KEY, "session_no").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.sum("n").alias("requests"),
    ).drop("session_no")


def approx_gap_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(file_name, gaps, p50, p90, p99)`` per file with at least one gap.

    Quantiles come from Spark's mergeable percentile sketch, so a file of any
    size aggregates map-side; rank error is about ``1 / accuracy``.
    """
    gaps = request_gaps(requests).where(F.col("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("file_name").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "file_name",
        "gaps",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def gap_bucket(gap):
    """Log-scale bucket of a gap in seconds: 0, 1, 2-3, 4-7, 8-15, ... as (low, high) bounds."""
    estimate = F.pow(F.lit(2), F.floor(F.log2(gap))).cast("long")
    # Correct the floating-point estimate by one step either way, so the bucket is exact.
    power = F.when(estimate > gap, estimate / 2).when(estimate * 2 <= gap, estimate * 2).otherwise(estimate).cast("long")
    low = F.when(gap == 0, F.lit(0).cast("long")).otherwise(power)
    high = F.when(gap == 0, F.lit(0).cast("long")).otherwise(low * 2 - 1)
    return low, high


def gap_histogram(requests: DataFrame) -> DataFrame:
    """``(file_name, bucket_low, bucket_high, gaps)``: exact gap counts per file and log-scale bucket.

    Zero gaps (requests in the same second) form bucket 0; a gap ``g >= 1``
    falls in ``[2^k, 2^(k+1) - 1]`` with ``k = floor(log2 g)``.  Counted from
    second buckets, so a bucket of ``n`` requests adds ``n - 1`` zero gaps
    without expanding rows.
    """
    bucketed = with_previous_second(second_buckets(requests))
    lead = bucketed.where(F.col("lead_gap_s").isNotNull())
    low, high = gap_bucket(F.col("lead_gap_s"))
    leads = lead.select("file_name", low.alias("bucket_low"), high.alias("bucket_high"), F.lit(1).cast("long").alias("n"))
    zeros = bucketed.where(F.col("n") > 1).select(
        "file_name", F.lit(0).cast("long").alias("bucket_low"), F.lit(0).cast("long").alias("bucket_high"),
        (F.col("n") - 1).alias("n"))
    return leads.unionByName(zeros).groupBy("file_name", "bucket_low", "bucket_high").agg(
        F.sum("n").cast("long").alias("gaps"))


def flag_first_seen(requests: DataFrame, threshold: int = 8) -> DataFrame:
    """For each flagged address, the earliest request that completed a gap above ``threshold``.

    Columns: ip_address, file_name, event_ts, gap_s.  Ties in time go to the
    smaller file name.  One map-side combined ``min(struct)`` per address.
    """
    if threshold < 0:
        raise ValueError("threshold must be at least 0")
    bucketed = with_previous_second(second_buckets(requests))
    hits = bucketed.where(F.col("lead_gap_s") > threshold)
    first = hits.groupBy("ip_address").agg(F.min(F.struct("event_ts", "file_name", "lead_gap_s")).alias("m"))
    return first.select("ip_address", "m.file_name", "m.event_ts", F.col("m.lead_gap_s").alias("gap_s"))
