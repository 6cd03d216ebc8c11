"""Exact duplicate texts by deterministic block naming.

Every text is cut into blocks of a fixed number of characters.  The distinct
blocks are sorted and their rank becomes an integer name.  Adjacent names are
then paired, the distinct pairs are sorted into new names, and so on until each
text has a single name.  Two texts get the same name exactly when they are
equal.  A block takes part through its SHA-256 digest, so the texts themselves
are never shuffled: the widest row that moves between executors is about a
hundred bytes, however long the documents are.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _named(keyed: DataFrame, key: list[str]) -> DataFrame:
    """``keyed`` with ``name``, the integer given to each distinct value of ``key`` in sort order.

    The names are stored before use, because a rank would change if a lost
    task sampled its sort ranges anew.
    """
    distinct = keyed.select(*key).distinct().repartitionByRange(*key).sortWithinPartitions(*key)
    names = stored(distinct.withColumn("name", F.monotonically_increasing_id()), "block-names")
    return keyed.join(names, key).drop(*key)


def name_texts(rows: DataFrame) -> DataFrame:
    """Give each row of (row, blocks) one identity: (row, level, name).

    ``blocks`` holds the digests of the text's blocks in order.  A text of n
    blocks is done after ceil(log2 n) pairings, its ``level``; names are
    compared within a level only.  An odd last name is paired with -1, which is
    no name, so a shorter text never meets a longer one.
    """
    exploded = rows.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "digest"))
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    named = _named(exploded, ["digest"])
    done = None
    for level in range(longest.bit_length() + 1):
        single = named.where("n = 1").select("row", F.lit(level).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        if longest == 1:
            break
        pairs = (
            named.where("n > 1")
            .groupBy("row", "n", F.expr("at div 2").alias("pair"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
            .select("row", F.expr("(n + 1) div 2").alias("n"), F.col("pair").alias("at"), "left", "right")
        )
        longest = (longest + 1) // 2
        named = stored(_named(pairs, ["left", "right"]), "pair-names")
    return done


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384) -> DataFrame:
    """Find equal texts and the row of each group that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  Texts are equal when they are identical after each run of ASCII
    white space is one space.  A null text is empty, and all empty texts are
    one group.  A null id sorts after every other id.  Where several rows carry
    the smallest id, exactly one of them stays.  Other columns are ignored; an
    empty table gives no rows.
    """
    text = normalised(F.col(text_col))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(text.cast("binary"), 256).alias("text_sha256"),
            F.transform(blocks, lambda block: F.unhex(F.sha2(block.cast("binary"), 256))).alias("blocks"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "text-blocks",
    )
    named = rows.drop("blocks").join(name_texts(rows), "row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = named.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(order).alias("keep"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
