"""Networks of client addresses, from their text by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"^({_NUMBER}\.{_NUMBER}\.{_NUMBER})\.{_NUMBER}\z"
IPV6_GROUPS = r"^[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*\z"


def network(address: Column) -> Column:
    """The /24 network of an IPv4 address or the /64 network of an IPv6 address; NULL for any other text."""
    halves = F.split(F.lower(address), "::", -1)

    def groups(half: int) -> Column:
        text = F.coalesce(F.get(halves, F.lit(half)), F.lit(""))
        return F.when(text == "", F.array().cast("array<string>")).when(text.rlike(IPV6_GROUPS), F.split(text, ":"))

    first, last = groups(0), groups(1)
    left_out = 8 - F.size(first) - F.size(last)
    shortened = (F.size(halves) == 2) & (left_out >= 1)
    valid = first.isNotNull() & last.isNotNull() & (shortened | (F.size(halves) == 1) & (left_out == 0))
    every = F.concat(first, F.array_repeat(F.lit("0"), F.greatest(left_out, F.lit(0))), last)
    prefix = F.transform(F.slice(every, 1, 4), lambda group: F.regexp_replace(group, "^0+(?=.)", ""))
    ipv4 = F.regexp_extract(address, IPV4, 1)
    return F.when(ipv4 != "", F.concat(ipv4, F.lit(".0/24"))).when(valid, F.concat(F.array_join(prefix, ":"), F.lit("::/64")))


def flagged_networks(flagged: DataFrame, requests: DataFrame) -> DataFrame:
    """Networks with flagged addresses: ``network``, ``flagged`` addresses, ``clients`` and their ``requests``.

    ``flagged`` has one ``ip_address`` per row.  Requests are counted per
    address first, so each address is parsed once.
    """
    seen = requests.groupBy("ip_address").agg(F.count("*").alias("requests"), F.lit(0).alias("flagged"))
    both = seen.unionByName(flagged.select("ip_address", F.lit(0).cast("long").alias("requests"), F.lit(1).alias("flagged")))
    per_address = both.groupBy("ip_address").agg(F.sum("requests").alias("requests"), F.max("flagged").alias("flagged"))
    found = per_address.withColumn("network", F.explode(F.array(network(F.col("ip_address"))))).where("network is not null")
    return found.groupBy("network").agg(
        F.sum("flagged").cast("long").alias("flagged"), F.count_if(F.col("requests") > 0).alias("clients"), F.sum("requests").alias("requests")).where("flagged > 0")
