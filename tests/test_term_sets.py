"""Sets of words in negative reviews against all intersections of the reviews."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lodgeframe.operators.term_sets import complaint_term_sets

SCHEMA = "review_text string, sentiment string"


def brute_force(rows, share):
    """A set that no further word completes is exactly what some reviews have in common."""
    held = {label: [frozenset(text.lower().split()) for text, sentiment in rows if sentiment == label and text] for label in ("negative", "positive")}
    total = sum(sentiment == "negative" for _, sentiment in rows)
    common = set(held["negative"])
    grown = common
    while grown:
        grown = {a & b for a in grown for b in held["negative"]} - common
        common |= grown
    counts = {terms: [sum(terms <= own for own in held[label]) for label in held] for terms in common if len(terms) > 1}
    return {(" ".join(sorted(terms)), *n) for terms, n in counts.items() if n[0] >= share * total - 1e-6}


@pytest.mark.parametrize("seed, words, size, share", [(1, 8, 40, 0.05), (2, 12, 60, 0.1), (3, 5, 10, 0.05), (4, 9, 100, 0.3)])
def test_against_brute_force(spark, seed, words, size, share):
    # Made up: random words, of which the first ones are frequent, with two that always come together.
    pick = random.Random(seed)
    names = ["Éa", "b", "c", "dirty", "e", "f", "g", "h", "i", "j", "k", "l"][:words]
    rows = []
    for _ in range(size):
        text = [w for n, w in enumerate(names) if pick.random() < 0.8 / (1 + n / 3)]
        text += ["noisy", "STREET"] * (pick.random() < 0.4)
        pick.shuffle(text)
        rows.append((" ".join(text + text[:1]), pick.choice(["negative", "negative", "positive", "neutral", None])))
    rows += rows[:3] + [("", "negative"), (None, "negative")]
    got = complaint_term_sets(spark.createDataFrame(rows, SCHEMA).repartition(3), share).collect()
    assert Counter(map(tuple, got)) == Counter(brute_force(rows, share))


@pytest.mark.parametrize("rows", [[], [("all was fine", "positive")], [("bad", "negative")]])
def test_nothing_to_report(spark, rows):
    assert complaint_term_sets(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_a_long_repeated_complaint_is_one_set(spark):
    text = " ".join("w" + chr(97 + n) for n in range(26))
    assert complaint_term_sets(spark.createDataFrame([(text, "negative")] * 30, SCHEMA)).collect() == [(text, 30, 0)]
