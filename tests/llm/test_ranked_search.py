"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lodgeframe.llm import ranked_search

PICK = random.Random(3)
WORDS = ["river", "Stone", "light", "árbol", "Éxito", "x9", "漢字", "the", "a", "of"]
# Made up: copies, ties, nulls, texts without terms, a very long text and marks between words.
TEXTS = [None, "", " ?! ", "the", "THE", "river-stone_light x", "of " * 50_000 + "river", *["river stone"] * 40,
         *(PICK.choice([" ", ", ", "-"]).join(PICK.choices(WORDS, k=PICK.randint(1, 40))) for _ in range(300))]
ITEMS = [(1, "River stone, the LIGHT"), (2, None), (3, "nothing matches"), (4, "árbol éxito 漢字"), (5, "the the of"), (6, ""), (5, "a"), (None, "x9")]


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_version(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    bags = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    n_docs, total = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            score = 0
            for term in set(terms(text)):
                if bag[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, b in bags if b[term]) + 1)))
                    m = 10 + 90 * sum(bag.values()) * n_docs // total
                    score += w * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return found


@pytest.mark.parametrize("top, block", [(10, 1000), (3, 3)])
def test_equals_the_plain_version(spark, monkeypatch, top, block):
    monkeypatch.setattr(ranked_search, "_ITEMS_AT_ONCE", block)
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(9, TEXTS[9], "x"), (None, "river stone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = [tuple(row) for row in ranked_search.search(docs, items, top).collect()]
    assert sorted(found, key=str) == sorted(plain_version(rows, ITEMS, top), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
