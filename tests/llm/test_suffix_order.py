"""Sorted suffixes and common prefixes against a plain sort, in memory and on disk."""

import random

import numpy as np
import pytest

from hazardlake.llm.suffix_order import common_prefixes, suffix_order

ON_DISK = 64  # bytes held in memory, so that nearly everything is spilled


def small_texts():
    draw = random.Random(5)
    yield []
    yield [1] * 300
    yield [1, 2] * 200
    yield list(range(1, 90)) * 3
    for _ in range(150):
        yield [draw.randint(1, draw.choice([2, 3, 200])) for _ in range(draw.randint(1, 70))]


@pytest.mark.parametrize("memory", [1 << 26, ON_DISK])
def test_order_and_prefixes_match_a_plain_sort(memory):
    for symbols in small_texts():
        text = [*symbols, 0]
        order = suffix_order(np.array(text), memory)
        assert list(order) == sorted(range(len(text)), key=lambda k: text[k:])
        before, shared = common_prefixes(np.array(text), order, memory)
        assert before[order[0]] == -1 and shared[order[0]] == 0
        for a, b in zip(order[:-1], order[1:]):
            same = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert (before[b], shared[b]) == (a, same)


def test_a_text_larger_than_the_memory_allowed():
    draw = np.random.default_rng(3)
    text = np.append(np.tile(draw.integers(1, 30, 40_000), 3), 0)
    held = suffix_order(text)
    assert (suffix_order(text, memory=1 << 16) == held).all()
    before, shared = common_prefixes(text, held, memory=1 << 16)
    assert (np.sort(held) == np.arange(len(text))).all() and shared.max() == 80_000 and shared[before == -1] == 0
