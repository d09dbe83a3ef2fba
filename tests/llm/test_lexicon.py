"""Encoding by a lexicon against the tokenizers library, and its automaton against a plain dictionary."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgeframe.llm import lexicon, tokens

PICK = random.Random(5)
PARTS = [" ", " ", " ", "\n", "\t", "  ", " ", "river", "stones", "stone", "don't", "é", "½", "12", "!?", "<|endoftext|>", "漢字", "\x1c", "\0", "."]
# Made up: all kinds of white space, a special token, nulls, empty, repeated and very long texts.
TEXTS = [None, "", " ", "\n", "a", " a", "a ", "a\nb c", "river " * 50_000 + "end", *("".join(PICK.choices(PARTS, k=PICK.randint(1, 15))) for _ in range(600)),
         *(" ".join(PICK.choices(["river", "stones,", "stone.", "rivers", "light", "unseen" + str(n)], k=30)) for n in range(100))]


@pytest.mark.parametrize("limit", [0, 5, 1000])
def test_ids_and_texts_are_those_of_the_library(spark, limit):
    rows = [(i, text, 0) for i, text in enumerate(TEXTS)] + [(8, TEXTS[8], 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    path = tokens.tokenizer_path()
    name = lexicon.build_lexicon(docs, path, limit)
    encoded = lexicon.encode_documents(docs, path, name)
    found = encoded.select("doc_id", "ids", lexicon.decoder(path)("ids").alias("text")).collect()
    library = Tokenizer.from_file(path)
    texts = {i: text or "" for i, text, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    name = lexicon.build_lexicon(docs, tokens.tokenizer_path())
    assert lexicon.encode_documents(docs, tokens.tokenizer_path(), name).count() == 0


def test_automaton_numbers_words_and_shares_endings():
    stems = [f" {a}{b}" for a in "bcdfgl" for b in "aeiou"]
    words = sorted({(stem + end).encode() for stem in stems for end in ("", "ling", "lings", "ring")} | {b" b"})
    arcs, is_word, column = lexicon.compile_automaton(words)
    assert len(arcs) < 25  # a tree of the same words has hundreds of states
    own = object.__new__(lexicon.Lexicon)
    own.arcs, own.is_word, own.column = arcs, is_word, column
    asked = [*words, b" bal", b" x", b" balingss", b" ", b"b"]
    data = np.frombuffer(b"".join(asked), dtype=np.uint8)
    stops = np.cumsum([len(word) for word in asked])
    numbers = own.numbers(data, stops - [len(word) for word in asked], stops)
    assert numbers.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
