"""Small texts, made up for the tests, with odd rows: nulls, repeats, ties, empty and long texts, and clashing columns."""

from __future__ import annotations

import random
import re

SYLLABLES = ["ta", "ri", "mo", "ken", "shu", "là", "ß", "on", "é", "7"]
COLUMNS = "doc_id long, text string, lang string, row_key string, slot long, tokens int, score string"

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base))
    for i in range(60, 110):  # copies, some in capitals, and copies with a few words changed
        own = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            own[rng.randrange(len(own))] = "other"
        text = " ".join(own)
        rows.append((i, text.upper() if i % 5 == 0 and text.isascii() else text))
    long = sentence(rng, 3000)
    return [*rows, (200, None), (201, ""), (202, "..."), (203, long), (204, long + " end"), (5, base[5]), (5, base[5]), (None, base[6]), (None, None)]


def frame(spark, rows):
    """The rows as documents, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "k", 1, 2, "s") for i, t in rows], COLUMNS)
