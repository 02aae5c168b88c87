"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

from itertools import product

import numpy as np

from finmart.llm import spelling


def is_near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [] for w in counts}
    for a, b in product(counts, counts):
        if is_near(a, b):
            near[a].append(b)
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    letters = list("abcdeéñß÷xyz")
    counts = {"".join(rng.choice(letters[:4], rng.integers(5, 8))): int(rng.integers(3, 60)) for _ in range(150)}
    for word in list(counts)[:60]:
        place, letter = int(rng.integers(len(word))), str(rng.choice(letters))
        for made in (word[:place] + letter + word[place:], word[:place] + word[place + 1:], word[:place] + letter + word[place + 1:]):
            counts.setdefault(made, int(rng.integers(3, 2000)))
    counts |= {"aaaaa" + "a" * i: 3 * 2**i for i in range(12)}  # a long way from form to form
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, n long, root string")
    assert sorted(map(tuple, spelling.spelling_variants(words).collect())) == expected(counts)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Straße, STRASSE strasse", "strasse;straße\nab ab ab ab", None, "", "12 ÉCOLE école École", "x" * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    got = {r.word: r.n for r in spelling.vocabulary(spelling.document_words(docs), min_count=1).collect()}
    assert got == {"straße": 2, "strasse": 3, "École": 2, "école": 1, "x" * 300_000: 1}
    assert spelling.spelling_variants(spelling.vocabulary(spelling.document_words(docs.limit(0)))).count() == 0
