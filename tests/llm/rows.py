"""Small document rows made up for the tests, odd ones included, and word helpers."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str) -> str:
    """Lower-case A-Z only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéfghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Texts that break careless code."""
    return [None, "", " ", "\n\n", "one", "One  two", "\t\x0b x \x0c\r", "É É É", "a" * 5000, "\U0001f600 ok " * 12,
            "same words here " * 40, "UPPER lower still one word", "nul \x00 inside " * 5]


def frame(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)
