"""Rows that the tests of the training-data operators share."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "su", "te", "vor", "éa", "na") for b in ("ra", "ti", "no", "pel", "s", "ma", "ß", "do")]


def prose(seed: int, n: int) -> str:
    """n made-up words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts that break careless code: null, empty, white space, repeats, one very long word and text."""
    return [None, "", " \t\n", "one", "one two", "Ünï cödé — words stay joined", "be " * 500, "x" * 200_000,
            prose(1, 60_000), "\r\n\x0b\x0ca\x0cb", prose(2, 40), prose(2, 40)]
