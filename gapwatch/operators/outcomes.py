"""What a detector would have stopped, and what an attack did to other clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.operators.gaps import DIRECTIONS, second_buckets, with_previous_second
from gapwatch.operators.traffic import flood_windows, overload_episodes
from gapwatch.sources.tables import materialize

THRESHOLDS = (1, 2, 4, 8, 16, 32, 64)


def detector_backtest(requests: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS, flood_above: int = 20) -> DataFrame:
    """Per rule and threshold, what blocking each client from its first flag on would have stopped.

    Columns: rule (``above`` or ``at_most``), threshold_s (0 or more),
    flagged (clients), stopped (requests later than the flag's second),
    stopped_flood and passed_flood (requests of a client's minutes with more
    than ``flood_above`` requests).  There is a row for each rule and
    threshold even without requests.

    All rules are judged in one pass over requests counted per second.
    """
    seconds = materialize(with_previous_second(second_buckets(requests)))
    rules = [(rule, limit) for rule in DIRECTIONS for limit in thresholds]

    def flagged_at(rule: str, limit: int) -> Column:
        hit = F.col("lead_gap_s") > limit if rule == "above" else (F.col("lead_gap_s") <= limit) | (F.col("n") > 1)
        return F.min(F.when(hit, F.col("event_ts")))

    first = seconds.groupBy("ip_address").agg(F.array(*[flagged_at(*rule) for rule in rules]).alias("flags"))
    sent = seconds.groupBy("ip_address", "event_ts").agg(F.sum("n").alias("n"))
    in_minute = F.sum("n").over(Window.partitionBy("ip_address", F.date_trunc("minute", "event_ts")))
    sent = sent.select("ip_address", "event_ts", "n", F.when(in_minute > flood_above, F.col("n")).otherwise(0).alias("flood"))

    def total(column: str, k: int | None = None) -> Column:
        counted = F.col(column) if k is None else F.when(F.col("event_ts") > F.col("flags")[k], F.col(column))
        return F.coalesce(F.sum(counted), F.lit(0))

    # A client is flagged in one of its own seconds, so these count the clients.
    totals = [F.struct(F.count_if(F.col("event_ts") == F.col("flags")[k]).alias("flagged"), total("n", k).alias("stopped"), total("flood", k).alias("flood")) for k in range(len(rules))]
    judged = sent.join(first, "ip_address").agg(total("flood").alias("all_flood"), F.array(*totals).alias("by_rule"))
    return judged.select(F.inline(F.array(*[
        F.struct(
            F.lit(rule).alias("rule"), F.lit(limit).cast("long").alias("threshold_s"), found["flagged"].alias("flagged"), found["stopped"].alias("stopped"),
            found["flood"].alias("stopped_flood"), (F.col("all_flood") - found["flood"]).alias("passed_flood"))
        for (rule, limit), found in zip(rules, [F.col("by_rule")[k] for k in range(len(rules))])
    ])))


def attack_impact(records: DataFrame, factor: int = 3, flood_above: int = 20) -> DataFrame:
    """What ordinary clients got from a server during each overload episode, and just before.

    Columns: file_name, episode_start, minutes, requests_before,
    requests_during, errors_before, errors_during (status 500 to 599),
    clients_before, clients_lost (clients from before with no request in the
    file since the episode began).  Before means as many minutes as the
    episode has.  Ordinary clients never send more than ``flood_above``
    requests in a minute.

    ``records`` are access records.  They are read once and counted per file,
    minute and client; episodes, floods and the impact are worked out from
    these counts.
    """
    failed = F.count_if(F.coalesce(F.col("status").between(500, 599), F.lit(False)))
    minute = F.floor(F.unix_seconds("event_ts") / 60).alias("minute")
    counted = records.groupBy("file_name", "ip_address", minute).agg(F.count("*").alias("n"), failed.alias("failed"))
    counted = materialize(counted.withColumn("event_ts", F.timestamp_seconds(F.col("minute") * 60)))
    episodes = materialize(overload_episodes(counted, factor, "n").select("file_name", "episode_start", "minutes"))
    flooding = flood_windows(counted, flood_above, "n").select("ip_address").distinct()
    sent = counted.drop("event_ts").join(flooding, "ip_address", "left_anti")

    start = F.floor(F.unix_seconds("episode_start") / 60)
    around = episodes.select("file_name", "episode_start", start.alias("start"), F.explode(F.sequence(start - F.col("minutes"), start + F.col("minutes") - 1)).alias("minute"))
    before = F.col("minute") < F.col("start")

    def part(column: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    key = ["file_name", "episode_start"]
    per_client = sent.join(around, ["file_name", "minute"]).groupBy(*key, "start", "ip_address").agg(
        part("n", before).alias("requests_before"), part("n", ~before).alias("requests_during"),
        part("failed", before).alias("errors_before"), part("failed", ~before).alias("errors_during"))
    last = sent.groupBy("file_name", "ip_address").agg(F.max("minute").alias("last"))
    earlier = F.col("requests_before") > 0
    sums = ["requests_before", "requests_during", "errors_before", "errors_during"]
    found = per_client.join(last, ["file_name", "ip_address"]).groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in sums], F.count_if(earlier).alias("clients_before"), F.count_if(earlier & (F.col("last") < F.col("start"))).alias("clients_lost"))
    return episodes.join(found, key, "left").select(*key, "minutes", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in [*sums, "clients_before", "clients_lost"]])
