"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(n: int = 120, seed: int = 4) -> list[tuple]:
    """Invented documents: copies, near copies, shared lines, junk, and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(1, 8))) for _ in range(400)]
    lines = [" ".join(pick.choices(words, k=pick.randint(1, 14))) for _ in range(60)]
    texts: list[str | None] = []
    for k in range(n):
        kind = k % 6
        if kind == 0 and texts:
            texts.append(pick.choice(texts))
        elif kind == 1 and texts:
            parts = (pick.choice(texts) or "").split(" ")
            parts[pick.randrange(len(parts))] = pick.choice(words)
            texts.append(" ".join(parts))
        else:
            texts.append("\n".join(pick.choice(lines).upper() if pick.random() < 0.1 else "  " * (kind == 3) + pick.choice(lines) + "\t" * (kind == 4) for _ in range(pick.randint(1, 12))))
    texts += [None, "", " \n\n ", "x", "été  ÉTÉ ß Σίσυφος ΟΔΟΣ", "a b c d", "A b C d", "word " * 3000, "\x1c\x0b odd\x85", "<|endoftext|> it's 12 % İx"]
    rows = [(k, t, "en", f"host{k % 5}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, lines[0], None, "host1", None), (None, lines[0], "en", "", 1)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
