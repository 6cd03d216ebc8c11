"""Small documents with nulls, empty and repeated texts, and columns whose names the operators use themselves."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row string, label string, shard string, blocks string, hit string"
WORDS = "the river runs past an old stone mill where people once ground corn for bread each winter day".split()


def invented(seed: int, words: int) -> str:
    """Made-up text of random words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(words))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", None) for i, t in texts], SCHEMA).repartition(3)


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = invented(1, 200).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (5, 60, 199)]
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (9, " ".join(base)), (8, near[0]), (7, near[1]), (6, near[2]),
        (10, " ".join(base)), (10, " ".join(base)), (None, invented(2, 90)), (None, invented(2, 90)), (11, invented(3, 30_000)), (12, "Ünï cödé 漢字 \U0001f600 text"),
    ]
