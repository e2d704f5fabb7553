"""Small made-up tables for the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, line string, score double, text_key int, n_words string"
WORDS = "alpha Beta gamma, délta épsilon zeta 中文 eta; theta iota Kappa lambda mu nu xi".split()
LOW = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def texts(seed: int = 7, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Ids and texts: random ones that share lines and passages, copies, and odd ones."""
    rng = random.Random(seed)
    shared = " ".join(rng.choices(WORDS, k=30))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 4))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, len(parts)), " A Shared LINE\t" if i % 2 else "a shared line")
        if i % 4 == 0:
            parts[-1] += " " + shared
        rows.append((i, "\n".join(parts)))
    long = " ".join(rng.choices(WORDS, k=20_000))
    odd = [(None, "no id"), (None, None), (100, None), (101, ""), (102, " \n\t\n"), (103, long), (104, long.upper()), (3, "the same id"), (105, "x" * 50_000)]
    return rows + odd + rows[:5] + rows[:2]


def frame(spark, rows):
    """A table with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "en", "l", 0.5, 1, "w") for r in rows], SCHEMA).repartition(3)


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, str(type(v)), v) if not isinstance(v, list) else (True, "", str(v)) for v in r])
