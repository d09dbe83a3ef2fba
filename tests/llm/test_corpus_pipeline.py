"""The stages of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

WORDS = "river stone light garden north winter table quiet market window silver letter forest bridge paper".split()
SCHEMA = "doc_id long, text string, lang string, digest string, row int"  # the last two clash with names inside


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


ITEM = prose(9, 30)
TEXTS = [(1, prose(1, 80)), (2, prose(1, 80).upper()), (2, prose(1, 80)), (2, prose(2, 80)), (3, prose(3, 80)), (3, prose(3, 80)),
         (None, prose(4, 80)), (None, prose(4, 80)), (None, prose(5, 40) + " " + ITEM), (5, prose(6, 80)), (6, prose(6, 80) + " end"),
         (7, ITEM), (8, None), (9, ""), (10, prose(7, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, n) for n, (i, t) in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(result):
    return sorted(((r.doc_id or 0, (r.text or "").lower()) for r in result.collect()))


def test_exact_copies_leave_one_row_of_each_text(spark, docs, folder):
    result = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    assert result.columns == docs.columns
    last = {}
    for doc, text in TEXTS:
        last[(text or "").lower()] = max(last.get((text or "").lower(), 0), doc or 0)
    assert kept(result) == sorted((doc, text) for text, doc in last.items())


def test_near_copies_leave_the_smallest_id(spark, docs, folder):
    distinct = docs.filter("doc_id >= 5")
    result = corpus_pipeline.drop_near_copies(spark, distinct, folder)
    assert result.columns == docs.columns
    assert sorted(r.doc_id for r in result.collect()) == [5, 7, 8, 9, 10]


def test_near_copies_are_judged_row_by_row(spark, docs, folder):
    result = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert result.columns == docs.columns
    # Texts 1 differ in case only; 6 ends in one more word; 2 and null also stand for other texts.
    groups = {}
    for doc, text in TEXTS:
        key = (text or "").lower().removesuffix(" end") or (doc, text)
        groups.setdefault(key, []).append((doc is None, doc or 0, (text or "").lower()))
    assert kept(result) == sorted(min(group)[1:] for group in groups.values())


def test_leaks_go_row_by_row(spark, docs, folder):
    result = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert result.columns == docs.columns
    assert kept(result) == sorted((doc or 0, (text or "").lower()) for doc, text in TEXTS if ITEM not in (text or ""))


def test_stages_take_empty_tables(spark, docs, folder):
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, folder).count() == 0


def test_all_stages_on_generated_documents(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir)
    rows = sequences.select("doc_id", "length").collect()
    known = {r.doc_id for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} < known
