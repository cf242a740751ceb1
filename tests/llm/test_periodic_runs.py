"""Periodic runs against a search of every start, end and period."""

from __future__ import annotations

import random
import re

import numpy as np

from ledgerflow.llm.periodic_runs import word_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """`start, length, period` by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_sequences() -> list[list[int]]:
    rng = random.Random(5)
    out = [[rng.randrange(kinds) for _ in range(n)] for kinds in (1, 2, 3, 50) for n in (0, 1, 5, 6, 7, 40, 300)]
    for period in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 100):
        for rounds in (3.9, 4, 4.5, 9):
            part = [rng.randrange(3 if rounds == 9 else 500) for _ in range(period)]
            before, after = ([rng.randrange(4) for _ in range(rng.randrange(30))] for _ in range(2))
            out.append(before + [part[i % period] for i in range(int(period * rounds))] + after)
    inner = [1, 2, 3] * 5
    out.append((inner + [4, 5]) * 6)
    return out


def test_runs_of_every_period():
    for words in made_up_sequences():
        found = [(int(a), int(b - a), int(p)) for a, b, p in word_runs(np.array(words, np.uint64))]
        assert found == all_runs(words), words
