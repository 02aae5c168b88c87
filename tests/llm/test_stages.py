"""What the stages of the corpus pipeline keep and cut, on documents made up for the test."""

from __future__ import annotations

import numpy as np
from finmart.llm.line_rules import judge

ORDINARY = ["The new catalog in the shop has more pages than the old one had.",
            "They design in steel, glass and wood for the whole valley.",
            "She baked a cookie for each of the children who had helped."]
FURNITURE = ["All rights reserved.", "This site uses cookies.", "Please log in to comment.", "Home | News | Sports | Weather"]


def short_words(rng: np.random.Generator, n: int) -> str:
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(3, 7))) for _ in range(n))


def test_ordinary_sentences_survive_and_page_furniture_goes(spark):
    docs = spark.createDataFrame([(1, "\n".join(ORDINARY + FURNITURE))], "doc_id long, text string")
    assert judge(docs).first().clean_text.split("\n") == ORDINARY
