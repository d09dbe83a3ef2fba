"""Rearranged documents against a plain version that cuts lists of units."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lodgeframe.llm import infilling

# Made up: nulls, sentinels in the text, letters of many scripts, one unit, a very long text and repeated rows.
TEXTS = ["", None, "a", "!", "Plain words, and 3 more.\n\n End", "é漢字 mixed élan \U0001F600 x", "has <P> inside", "<S", "<P", "<<M", ">S>",
         "tail <S", "word " * 60_000, " \t\x00 odd", "Abc" * 5, *(f"Text {i} of <many> p{'é' * i} words <" for i in range(150))]
ROWS = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "x"), (None, "no id here", "x")]


def plain_version(doc: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at: at + 8], 16) for at in (0, 8, 16, 24))
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("partitions", [1, 7])
def test_rearranged_as_the_plain_version_and_restored(spark, partitions):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, output string").repartition(partitions)
    moved = infilling.rearrange(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form")))
    rows = moved.collect()
    order = lambda row: (str(row[0]), str(row[1:]))
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=order) == sorted(
        ((doc, *plain_version(doc, text)) for doc, text, _ in ROWS), key=order)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    originals = {doc: text or "" for doc, text, _ in ROWS}
    for r in rows:
        assert r.back == originals[r.doc_id]
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()


def test_no_documents(spark):
    assert infilling.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0
