"""Repair of a conversation's structure by the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant, or nothing at all.  Each turn is kept,
given another role or deleted, and missing turns are inserted without text.
The edits of a conversation are the cheapest path through a lattice: a node is a number of
turns read and the role written last.  Two searches run towards each other, one from the
start and one from the ends.

The work has two steps.  The search sees one letter per turn, never a text.
Then the turns stream past their conversation's edits in order, so a task
holds no conversation's texts either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, stored, text_bytes

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: Role written last -> roles that may follow.  A conversation may end at the start or after the assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}

#: Letters of the search: a turn's role (o: any other), in capitals where the text is truncated, or x for a turn that must go.
MUST_GO = "x"
WORD_SIGN = r"[^\x20\x09-\x0D]"

Node = tuple[int, str]


def _steps(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at a node, in alphabetic order: (edit, cost, next node)."""
    at, last = node
    if at < len(turns):
        yield DELETE, DELETE_COST, (at + 1, last)
    role = FOLLOWS[last][-1]  # only a kept turn can be the system's
    yield INSERT, INSERT_COST, (at, role)
    if at < len(turns) and turns[at] != MUST_GO:
        cut = TRUNCATED_COST * turns[at].isupper()
        if turns[at].lower() in FOLLOWS[last]:
            yield KEEP, cut, (at + 1, turns[at].lower())
        yield REROLE, REROLE_COST + cut, (at + 1, role)


def _steps_back(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """The edits that lead to a node: (edit, cost, node before)."""
    at, role = node
    for before in [(at, last) for last in FOLLOWS] + [(at - 1, last) for last in FOLLOWS if at]:
        for edit, cost, after in _steps(turns, before):
            if after == node:
                yield edit, cost, before


def _settle(heap: list, known: dict[Node, int], settled: dict[Node, int], steps: Callable, ahead: int) -> None:
    """Take the nearest node off a heap and reach its neighbours.

    At equal cost, the node with fewer turns on its side comes first, so a node is settled after all that lead to it for free.
    """
    cost, _, node = heappop(heap)
    if node in settled:
        return
    settled[node] = cost
    for _, more, other in steps(node):
        if cost + more < known.get(other, cost + more + 1):
            known[other] = cost + more
            heappush(heap, (cost + more, ahead * other[0], other))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of several, the first in alphabetic order.

    The searches go on until no path as cheap as the best can be left.  Every cheapest path then
    crosses once from a node settled from the start to one settled from the
    ends.  The walk takes the first edit, in alphabetic order, that stays on such a path, so
    it spells the least of all these paths without writing them out.
    """
    forth, back = partial(_steps, turns), partial(_steps_back, turns)
    ends = [(len(turns), last) for last in MAY_END]
    heaps = [(0, 0, (0, ""))], [(0, -len(turns), end) for end in ends]
    known = {(0, ""): 0}, dict.fromkeys(ends, 0)
    done: tuple[dict, dict] = {}, {}
    best = len(turns) * DELETE_COST
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        node = heaps[side][0][2]
        _settle(heaps[side], known[side], done[side], (forth, back)[side], (1, -1)[side])
        if node in known[1 - side]:
            best = min(best, known[side][node] + known[1 - side][node])

    left = done[1] | dict.fromkeys(ends, 0)  # cost from a node to an end, where a cheapest path passes
    for node, cost in reversed(done[0].items()):
        if node not in left and any(cost + more + left.get(after, best + 1) == best for _, more, after in forth(node)):
            left[node] = best - cost
    node, cost, edits = (0, ""), 0, []
    while cost < best or node not in ends:
        edit, more, node = next(step for step in forth(node) if cost + step[1] + left.get(step[2], best + 1) == best)
        cost += more
        edits.append(edit)
    return best, "".join(edits)


_edits_of_usual_lengths = lru_cache(maxsize=50_000)(cheapest_edits)


def _turns(rows: DataFrame) -> DataFrame:
    """The turns with all that orders them: ``turn``, then the role and a digest of the text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def _faults(rows: DataFrame) -> DataFrame:
    """Per conversation, its faults as counts, its letters for the search and its role initials."""
    blank, cut = ~F.col("text").rlike(WORD_SIGN), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    turns = _turns(rows).select("conv_id", "turn", "role", "digest", blank.alias("blank"), cut.alias("cut")).repartition("conv_id")
    turns = turns.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("cut"), "truncated")
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    turns = turns.select("conv_id", "turn", "role", "digest", "copy", fault.alias("fault"), initial.alias("initial")).withColumn("letter", letter)
    in_order = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "copy", "letter", "initial"))).alias("turns"),
    )
    return in_order.select("*", F.array_join("turns.letter", "").alias("letters"), F.array_join("turns.initial", "").alias("initials")).drop("turns")


def _search(batch: pd.DataFrame) -> pd.DataFrame:
    found = [(_edits_of_usual_lengths if len(turns) <= 64 else cheapest_edits)(turns) for turns in batch.pop("letters")]
    illegal = [sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False)) for initials in batch.pop("initials")]
    return batch.assign(illegal=illegal, cost=[cost for cost, _ in found], audit=[edits for _, edits in found])


def repairs(rows: DataFrame) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``rows`` has ``conv_id, turn, role, text``.  Returns one row per
    conversation: ``conv_id``; the counts ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` (role and text seen earlier), ``truncated`` (no closing
    sign) and ``illegal`` (neighbours whose roles cannot follow each other); and the
    ``cost`` and ``audit`` of the repair, one letter per edit: D(elete), I(nsert),
    K(eep), R(erole).  A turn counts under its first fault only.

    Turns are ordered by ``turn``, nulls first, and rows of one turn by role and a
    digest of the text.  A null role or text is one space.  Rows without a conversation id
    are one conversation.  Other columns are ignored; an empty table gives no
    rows.  A task holds about a kilobyte per turn of the one conversation it
    searches, and no texts.
    """
    counted = _faults(rows)
    id_type = rows.schema["conv_id"].dataType.simpleString()
    keyed = counted.withColumn("conv_id", F.col("conv_id").cast("string"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    found = keyed.mapInPandas(per_batch(lambda: _search), f"conv_id string, {counts}")
    return stored(found.withColumn("conv_id", F.col("conv_id").cast(id_type)), "repairs")


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply edits to a conversation's (role, text) turns as they pass by."""
    last = ""
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NAMES[FOLLOWS[last][-1]]
        last = role[:1]
        yield role, text


def _streamed(write: Callable[[Iterator[tuple[str, str]]], Iterable[tuple]], schema: pa.Schema):
    """A ``mapInArrow`` function that repairs each conversation and writes rows made of the result."""

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for conv_id, turns in groupby(rows, itemgetter(0)):
            edits = next(turns)[1]  # the edits come before the turns
            yield from ((conv_id, *row) for row in write(edited(edits, (turn[2:] for turn in turns))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(conversations(batches), 1_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run


def _apply(rows: DataFrame, found: DataFrame, write: Callable, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    edits = found.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("edits"))
    stream = edits.unionByName(_turns(rows).withColumn("part", F.lit(1)), allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest").select("conv_id", "edits", "role", "text")
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    return stream.mapInArrow(_streamed(write, to_arrow_schema(schema)), schema)


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``found`` is what ``repairs`` returned for the same rows.  An inserted turn has an empty text.
    """
    return _apply(rows, found, lambda turns: ((at, *turn) for at, turn in enumerate(turns)), "position long, role string, text string")


def _digest(turns: Iterator[tuple[str, str]]) -> list[tuple[str]]:
    digest = hashlib.sha256()
    for at, (role, text) in enumerate(turns):
        digest.update(text_bytes(f"{chr(10) * (at > 0)}{role}:{text}"))
    return [(digest.hexdigest(),)]


def repaired_digests(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 of its repaired turns as lines ``role:text``: ``conv_id``, ``repaired_sha256``."""
    return _apply(rows, found, _digest, "repaired_sha256 string")
