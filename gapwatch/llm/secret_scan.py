"""Secrets in texts: known forms, and strings that pass as random.

Known forms are found by pattern.  Any other long run of letters, digits and
signs is tested for randomness: whether its characters are spread evenly over
the alphabet of its encoding and are centred on its middle, whether it has the
expected number of runs above and below that, and whether neighbours are
independent.
Ordinary words and names fail at once.  How low a result must be to count as
failed is set per band of lengths, so that of the strings given up at most the
chosen share are random after all.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import stored

# Name, pattern, group whose length counts, and its least length.
KNOWN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Letters by how often words use them, digits between, so that words and years crowd at one end.  Random strings are even in any order.
BASE36 = "etaoinsrhldcu0123456789mfpgwybvkxjqz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# The alphabet of a string is that of the first pattern it matches, else BASE64.  Letters of one case without a digit are words.
ALPHABETS = [
    ("^[0-9a-f]+$", HEX),
    ("^[0-9A-F]+$", HEX.upper()),
    ("^[A-Z2-7]+=*$", BASE32),
    ("^(?=.*[0-9])[0-9a-z]+$", BASE36),
    ("^(?=.*[0-9])[0-9A-Z]+$", BASE36.upper()),
]
BINS, STEPS = 8, 300


def _matches(text: Column, hits: Column, pattern: str, group: int, rank: int) -> Column:
    """The matches of one pattern in order, each with the length of what lies before it; only random strings keep their text."""
    gaps, parts = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sized = F.zip_with(hits, parts, lambda hit, part: F.struct(hit.alias("hit"), F.length(part).alias("counted")))
    kept = (lambda hit: hit) if rank == len(KNOWN) else (lambda hit: F.lit(None).cast("string"))
    found = F.zip_with(sized, F.slice(gaps, F.lit(1), F.size(hits)), lambda m, gap: F.struct(
        F.lit(rank).alias("rank"), F.length(gap).alias("gap"), F.length(m["hit"]).alias("length"), m["counted"].alias("counted"), kept(m["hit"]).alias("hit")))
    # Most texts have no match and are searched only once.
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast("array<struct<rank:int,gap:int,length:int,counted:int,hit:string>>"))


def _spans(matches: DataFrame) -> DataFrame:
    """Known forms, and random strings that overlap none: ``row, start, rank, end, counted, hit``.

    Running sums give the places, so the work grows with the number of
    matches, however many one text has.
    """
    least = F.array(*[F.lit(length) for *_, length in [*KNOWN, RANDOM]])
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "rank").orderBy("place")).cast("int")
    spans = matches.repartition("row").withColumn("end", end).where(F.col("counted") >= least[F.col("rank")])
    spans = spans.select("row", (F.col("end") - F.col("length")).alias("start"), "rank", "end", "counted", "hit")
    in_order = Window.partitionBy("row").orderBy("start", "rank")
    known = F.col("rank") < len(KNOWN)
    # Random strings never overlap each other, so what starts next inside one is a known form.
    begun, next_start = F.max(F.when(known, F.col("end"))).over(in_order), F.lead("start").over(in_order)
    overlaps = F.coalesce(begun > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    return spans.withColumn("apart", known | ~overlaps).where("apart").drop("apart")


def _tail(z: Column) -> Column:
    """Chance that a standard normal value is farther from zero than ``z``, by a logistic approximation."""
    z = F.least(F.abs(z), F.lit(20.0))
    return 2 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def failure(token: Column) -> Column:
    """How clearly a string fails the tests: tenths of a decimal order below 1, at most ``STEPS``."""
    alphabet = F.coalesce(*[F.when(token.rlike(pattern), F.lit(signs)) for pattern, signs in ALPHABETS], F.lit(BASE64))
    signs = F.regexp_extract_all(F.translate(token, "-_=", "+/"), F.lit("."), F.lit(0))

    def tested(x: Column) -> Column:
        codes, size, n = x["codes"], x["size"], F.size(x["codes"]).cast("double")
        uneven = F.aggregate(
            F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0.0), lambda total, k: total + F.pow(F.size(F.filter(codes, lambda c: F.floor(c * BINS / size) == k)) - n / BINS, F.lit(2.0))
        ) / (n / BINS)
        free = BINS - 1
        spread = (F.pow(uneven / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = size / 2
        turns = F.size(F.filter(pairs, lambda p: (p["a"] < middle) != (p["b"] < middle)))
        runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        mean, variance = (size - 1) / 2, (size * size - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - mean) * (p["b"] - mean)) / (variance * F.sqrt(n - 1))
        level = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c - mean) / F.sqrt(variance * n)
        return F.least(F.when(spread > 0, _tail(spread)).otherwise(F.lit(1.0)), _tail(runs), _tail(serial), _tail(level)) * 4

    codes = F.transform(F.array(alphabet), lambda a: F.struct(F.transform(signs, lambda c: F.greatest(F.instr(a, c) - 1, F.lit(0)).cast("double")).alias("codes"), F.length(a).cast("double").alias("size")))
    chance = F.transform(codes, tested)[0]
    return F.greatest(F.lit(0), F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest(chance, F.lit(1e-30)))))).cast("int")


def _limits(tests: DataFrame, share: float) -> dict[int, int]:
    """Per band of lengths, the least failure at which a string is given up.

    This is the step-up rule for a false discovery share, on counts per tenth
    of a decimal order.  Its input has at most 32 bands of ``STEPS`` counts.
    """
    worse = Window.partitionBy("band").orderBy(F.desc("fails"))
    counts = tests.groupBy("band", "fails").agg(F.count("*").alias("held"))
    counts = counts.withColumn("as_bad", F.sum("held").over(worse)).withColumn("all", F.sum("held").over(Window.partitionBy("band")))
    given_up = counts.where(F.pow(F.lit(10.0), -F.col("fails") / 10) <= share * F.col("as_bad") / F.col("all"))
    return {row["band"]: row["limit"] for row in given_up.groupBy("band").agg(F.min("fails").alias("limit")).collect()}


def secrets(docs: DataFrame, share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in each text: ``doc_id``, ``base`` and ``random``.

    Both are arrays of spans (start, rank, end) in code points, end exclusive,
    in order; ``rank`` is the place in ``KNOWN``, or 3 for a random string.
    A random string that overlaps a known form is left out.  A null text is
    empty.  Repeated rows and null ids pass through.
    """
    kinds = [*KNOWN, RANDOM]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hits = texts.select("*", *[F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"hits_{name}") for name, pattern, _, _ in kinds])
    matches = F.concat(*[_matches(F.col("text"), F.col(f"hits_{name}"), pattern, group, k) for k, (name, pattern, group, _) in enumerate(kinds)])
    rows = stored(hits.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")), "secret-matches")

    spans = _spans(rows.select("row", F.posexplode("matches").alias("place", "m")).select("row", "place", "m.*"))
    random = F.col("rank") == len(KNOWN)
    tested = stored(spans.select(
        "row", "start", "rank", "end", F.when(random, F.floor(F.log2("counted"))).cast("int").alias("band"), F.when(random, failure(F.col("hit"))).alias("fails")), "secret-spans")

    limits = _limits(tested.where(random), share)
    limit_of = F.create_map(*[F.lit(x) for band in range(32) for x in (band, limits.get(band, STEPS + 1))])
    span = F.struct("start", "rank", "end")
    found = tested.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(~random, span))).alias("base"), F.array_sort(F.collect_list(F.when(random & (F.col("fails") < limit_of[F.col("band")]), span))).alias("random"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", *[F.coalesce(name, none).alias(name) for name in ("base", "random")])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in [*KNOWN, RANDOM]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
