"""The prefix trie against one built from plain tuples, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from finmart.llm.prefix_trie import Parentheses, prefix_trie


def expected(turns: list[tuple], ids: list[int]) -> list[tuple]:
    paths = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0)):
        if conv is not None:
            paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    out = []
    for node, convs in members.items():
        d = len(node)
        below = [x for x in members if x[:d] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == d)))
        out.append((min(convs), d, min(members[node[:-1]]) if d else None, len(convs),
                    sum(len(x) == d + 1 for x in below), sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    rng = np.random.default_rng(4)
    said = ["", "hi", "olá", "ja " * 40, None]
    made = [(c, t, ["user", "bot", None][t % 3], said[int(rng.integers(5))]) for c in range(60) for t in range(int(rng.integers(1, 7)))]
    made += [(c, t, "user", "same") for c in range(100, 130) for t in range(4)]  # copies
    made += [(200, None, "user", "first"), (200, 0, "user", "hi"), (201, 0, "u", "ser"), (202, 0, "us", "er"), (None, 1, "user", "lost")]
    return made + [(203, t, "user", f"{t}") for t in range(60)]


@pytest.mark.parametrize("shard_turns", [9, 60, 10**6])
def test_nodes_equal_plain_prefixes_however_many_shards(spark, turns, shard_turns):
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(7,), (7,), (300,), (301,), (None,)], "conv_id long")
    got = prefix_trie(df.repartition(4), ids, shard_turns).collect()
    assert sorted(map(tuple, got), key=str) == expected(turns, [7, 300, 301])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_closing_parentheses_match_a_stack():
    rng = np.random.default_rng(1)
    for n in (1, 2, 31, 32, 33, 700, 5000):
        for deep in (0.5, 0.9):
            bits, left, level = [], n, 0
            while left or level:
                opening = left and (not level or rng.random() < deep)
                bits.append(bool(opening))
                left, level = left - bool(opening), level + (1 if opening else -1)
            stack, close = [], {}
            for i, opening in enumerate(bits):
                if opening:
                    stack.append(i)
                else:
                    close[stack.pop()] = i
            opens = np.flatnonzero(bits)
            assert Parentheses(np.array(bits)).find_close(opens).tolist() == [close[i] for i in opens]
