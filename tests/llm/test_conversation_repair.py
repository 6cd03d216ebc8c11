"""The conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from gapwatch.llm.conversation_repair import cheapest_edits, repaired, repaired_digests, repairs

SOUND = re.compile("(s?(ua)+)?")


def _all_edits(turns: str) -> tuple[int, str]:
    """Try every edit of every turn and up to two insertions at any place."""
    places = (inserted for inserted in product(range(3), repeat=len(turns) + 1) if sum(inserted) <= 2)
    return min(result for result in (_with_inserted(turns, inserted) for inserted in places) if result)


def _with_inserted(turns: str, inserted: tuple[int, ...]) -> tuple[int, str] | None:
    line = "".join("i" * n + turn for n, turn in zip(inserted, [*turns, ""], strict=True))
    states = {("", 0, "")}
    for turn in line:
        after = set()
        for last, cost, edits in states:
            follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
            if turn == "i":
                after.add((follow[-1], cost + 5, edits + "I"))
                continue
            after.add((last, cost + 2, edits + "D"))
            if turn != "x":
                cut = 5 * turn.isupper()
                after.add((follow[-1], cost + 1 + cut, edits + "R"))
                if turn.lower() in follow:
                    after.add((turn.lower(), cost + cut, edits + "K"))
        states = after
    return min(((cost, edits) for last, cost, edits in states if last in ("", "a")), default=None)


def test_edits_match_all_combinations():
    draw = random.Random(1)
    lines = ["".join(turns) for n in range(4) for turns in product("sauoxSAU", repeat=n)] + ["".join(draw.choices("suaoxSUA", k=5)) for _ in range(60)]
    for turns in lines:
        assert cheapest_edits(turns) == _all_edits(turns), turns


def test_a_long_conversation_is_repaired_in_linear_time():
    assert cheapest_edits("s" + "ua" * 20_000 + "u") == (2, "K" * 40_001 + "D")


def _plain(rows):
    """Faults, edits and repaired lines of each conversation, one row at a time."""
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        groups[conv].append((turn is not None, turn or 0, role, hashlib.md5(text.encode()).hexdigest(), turn, text))
    for conv, turns in groups.items():
        turns.sort()
        seen, letters, counts = set(), "", defaultdict(int)
        for _, _, role, _, _, text in turns:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            if not re.search(r"[^\x20\x09-\x0D]", text):
                counts["blank"] += 1
                letters += "x"
            elif (role, text) in seen:
                counts["duplicate"] += 1
                letters += "x"
            elif text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?":
                counts["truncated"] += 1
                letters += initial.upper()
            else:
                letters += initial
            seen.add((role, text))
        numbers = [t[4] for t in turns if t[4] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, audit = cheapest_edits(letters)
        lines, last, rest = [], "", iter(turns)
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(rest)[2::3]
            if edit != "D":
                lines.append(((role if edit == "K" else {"u": "assistant"}.get(last, "user")), text))
                last = lines[-1][0][:1]
        assert SOUND.fullmatch("".join(role[0] for role, _ in lines))
        yield (conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit), lines


@pytest.fixture
def conversations():
    draw = random.Random(2)
    rows = [(1, None, "user", "A question?"), (1, None, None, None), (1, 5, "assistant", "An answer."), (None, 1, "user", "No id."), (None, 2, "assistant", "None!"), (3, None, "other", "x")]
    for conv in range(10, 60):
        for turn in range(draw.randrange(1, 12)):
            rows.append((conv, draw.choice([turn, turn, turn, None]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), draw.choice(["Yes.", "No! \n", "", None, " \t", "cut off", f"Text {turn}.", f"Ünï {turn} 漢字?"])))
    return rows + rows[:20]


def test_repairs_match_a_plain_walk(spark, conversations):
    frame = spark.createDataFrame([(*row, "x", 1) for row in conversations], "conv_id long, turn int, role string, text string, audit string, part int").repartition(4)
    expected = list(_plain(conversations))
    found = repairs(frame)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((row for row, _ in expected), key=str)
    turns = repaired(frame, found).collect()
    assert sorted(map(tuple, turns), key=str) == sorted(((row[0], at, *line) for row, lines in expected for at, line in enumerate(lines)), key=str)
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repaired_digests(frame, found).collect()}
    assert digests == {row[0]: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest() for row, lines in expected}


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repairs(none).count() == repaired(none, repairs(none)).count() == 0
