"""Invented sentences for the tests of this folder."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """Makes sentences of invented words; each call goes on with the same random sequence."""
    draw = random.Random(7)

    def sentences(count: int) -> str:
        lines = []
        while count > 0:
            size = min(count, draw.randint(4, 20))
            lines.append(" ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
                                  for _ in range(size)).capitalize() + ".")
            count -= size
        return " ".join(lines)

    return sentences
