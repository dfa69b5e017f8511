"""Made-up text for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> str:
    """Made-up prose: ``count`` random words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(1, 8))) for _ in range(count))
