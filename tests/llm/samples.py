"""Documents made up for the tests: all texts, credentials and URLs are invented."""

from __future__ import annotations

import random

WORDS = ["the", "river", "Über", "naïve", "stone", "light", "über", "tree", "x1", "café", "日本", "walk", "LOUD", "end.", "a"]

ODD = [
    None, "", " ", "\n\n  \n", "a", "A b", "one two three four five", "It's we'll 'S they've''ll  x", "\u00a0x\u2003 y\u0085z", "  lead", "trail   ",
    "tab\t\tnew\r\n line", "12345 67,89 ³½", "e\u0301clair \U0001f600\U0001f600 mix", "<|endoftext|> text<|endoftext|>", "\x00\x01 zero\x00",
    "z" * 5000, "ab" * 3000, " " * 3000 + "x", "日本語" * 700, "!?" * 2000,
]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (str(pick.randrange(30)) if pick.random() < 0.6 else "") for _ in range(words))


def texts(count: int = 60) -> list[str | None]:
    """Odd texts, prose, exact copies and near copies."""
    made = [*ODD, *(prose(i, 5 + i * 7) for i in range(count))]
    for i in range(count // 2):
        words = prose(i, 5 + i * 7).split()
        words[len(words) // 2] = "changed"
        made += [" ".join(words), " ".join(words).upper(), prose(i, 5 + i * 7)]
    return made


def documents(spark, rows: list[str | None]):
    """A table of these texts with columns whose names the operators use themselves."""
    made = [(i, t, "x", i, "y", 0) for i, t in enumerate(rows)]
    return spark.createDataFrame(made, "doc_id bigint, text string, row string, n int, gram string, bucket int")
