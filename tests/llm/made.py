"""Small documents made up for the tests: invented words, with copies, nulls and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, size string, score string"


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('BCDF')}{draw.choice('aeiou')}{draw.randrange(400)}" for _ in range(words))


def edited(text: str, changes: int, seed: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def documents() -> list[tuple]:
    texts = [None, "", " \t\n", "one two", "One  TWO", "é 中 \U0001f600 \\x", prose(3000, 1), prose(3000, 1)]
    for group in range(6):
        base = prose(60 + 20 * group, 100 + group)
        texts += [base, base.upper()] + [edited(base, 1 + k % 4, 10 * group + k) for k in range(8)]
    rows = [(k, t, [None, "b", "a", "c"][k % 4], "clash", "clash") for k, t in enumerate(texts)]
    return rows + [rows[9], rows[9], rows[3]]
