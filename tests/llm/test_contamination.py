"""Benchmark passages against a plain scan for every window, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from finmart.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = ["ba", "co", "Di", "ñu", "É", "x1", "the", "of"]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, span=10):
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        n = min(len(words), span)
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in range(1, span + 1):
            for i in range(len(words) - n + 1):
                if (owners := windows.get(tuple(words[i:i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= owners
        ids = sorted(str(x) for x in found if x is not None)
        out.append((doc, len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def cases(short: bool):
    rng = np.random.default_rng(5)
    say = lambda n: " ".join(str(rng.choice(LETTERS)) + str(rng.integers(40)) for _ in range(n))
    items = [(i, say(int(rng.integers(10, 60)))) for i in range(12)]
    items += [(12, items[3][1]), (13, "the of " * 12), (14, None), (15, ""), (None, say(15))]
    if short:
        items += [(20, "ba1 co2"), (21, "É"), (22, "co2 the3 of4"), (23, "ba1 co2"), (24, say(9))]
    docs = [(100 + i, say(200)) for i in range(5)]
    for i, (_, text) in enumerate(items):
        words = (text or "").split()
        docs.append((i, f"{say(20)}, {' '.join(words)}! {say(8)}"))
        docs.append((30 + i, " - ".join(words[1:11]).upper().replace("É", "É") + "?" + say(3)))
        docs.append((60 + i, " ".join(words[2:11]) + " other " + say(12)))
    docs += [(200, None), (201, ""), (202, " .,; "), (203, "ba1"), (204, "of the " * 400), (None, items[0][1]),
             (205, items[1][1]), (205, items[1][1]), (206, say(20000) + " " + items[2][1]), (207, "ba1 co2 the3 of4 É é")]
    return docs, items


@pytest.mark.parametrize("short", [False, True])
def test_hits_equal_a_scan_for_every_window(spark, short):
    docs, items = cases(short)
    got = find_passages(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int"),
                        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert [tuple(r)[:4] for r in find_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, 0)]
