"""Rank all documents for a set of short queries, scoring every distinct bag of query words once.

A score depends only on how often the query's words occur in a document and on the document's length
class m. So documents are reduced to the words of the queries, and those with the same counts and
the same m form one class: Spark groups them by a hash and compares the full counts. Each class is
scored once, and its members take the score in ascending order of id. A class can fill at most
``top`` places of a ranking, so no more members are moved, however many copies a text has.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lodgeframe.session import new_work_path

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TO_TERMS = bytes(byte | 0x20 if 0x41 <= byte <= 0x5A else byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256))
_FLAT_PERCENT = 10  # of a document's m that does not depend on its length
_ITEMS_AT_ONCE = 1000
_CLASSES_AT_ONCE = 512
_BAGS = "doc_id {kind}, n long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, with repeats, in UTF-8."""
    return (text or "").encode().translate(_TO_TERMS).split()


def _bags(docs: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Per document its number of terms and, in order, the numbers and counts of those in ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                own = terms_of(text.as_py())
                seen = Counter(map(numbers.get, own))
                seen.pop(None, None)
                totals.append(len(own))
                for term in sorted(seen):
                    terms.append(term)
                    counts.append(seen[term])
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()),
                                   *(pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, counts))],
                                  names=["doc_id", "n", "terms", "counts"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(count, _BAGS.format(kind=chosen.schema["doc_id"].dataType.simpleString()))


def _best_classes(classes: DataFrame, queries: np.ndarray, weights: np.ndarray, top: int) -> DataFrame:
    """Each task's best ``top`` classes per query: item, score, members.

    ``queries`` has a row per term and a column per query, ones where a query has the term. All
    numbers stay far below 2**53, so that sums of doubles are exact.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in range(queries.shape[1])]
        for whole in batches:
            for at in range(0, whole.num_rows, _CLASSES_AT_ONCE):
                batch = whole.slice(at, _CLASSES_AT_ONCE)
                m, members = batch.column(0).to_numpy(), batch.column(3).to_pylist()
                terms, counts = (batch.column(n).flatten().to_numpy().astype("<i8") for n in (1, 2))
                row = np.repeat(np.arange(len(m)), np.diff(batch.column(1).offsets.to_numpy()))
                parts = np.zeros((len(m), len(weights)))
                parts[row, terms] = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[row]))
                scores = (parts @ queries).astype("<i8")
                for item in range(queries.shape[1]):
                    own = scores[:, item]
                    floor = max(1, np.partition(own, -top)[-top] if len(own) > top else 1,
                                best[item][-1][0] * -1 if len(best[item]) == top else 1)
                    found = np.flatnonzero(own >= floor)
                    if len(found):
                        joined = best[item] + [(-int(own[n]), members[n]) for n in found]
                        best[item] = sorted(joined, key=lambda c: (c[0], c[1][0]["no_id"], c[1][0]["doc_id"]))[:top]
        rows = [(item, -score, members) for item, own in enumerate(best) for score, members in own]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "score", "members"), row)) for row in rows], schema=result)

    kind = classes.schema["members"].dataType.simpleString()
    result = pa.schema([("item", pa.int32()), ("score", pa.int64()), ("members", pa.list_(pa.struct([("no_id", pa.bool_()), ("doc_id", pa.int64())])))])
    return classes.select("m", "terms", "counts", "members").mapInArrow(score, f"item int, score long, members {kind}")


def _search(docs: DataFrame, items: list[Row], top: int, id_column: str, text_column: str) -> DataFrame:
    """Rankings of one block of queries, by the query's place in ``items``."""
    spark = docs.sparkSession
    queries = [set(terms_of(item.text)) for item in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    path = new_work_path(spark, "bags")
    _bags(docs, vocabulary, id_column, text_column).write.parquet(path)
    bags = spark.read.parquet(path)

    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holding.get(number, 0) + 1)))
                        for number in range(len(vocabulary))], dtype="<i8")
    matrix = np.zeros((len(vocabulary), len(items)))
    for column, terms in enumerate(queries):
        matrix[[vocabulary[term] for term in terms], column] = 1

    length_class = F.expr(f"{_FLAT_PERCENT} + ({100 - _FLAT_PERCENT} * n * {total.documents}L) div {max(1, total.terms or 0)}L")
    found = bags.filter(F.size("terms") > 0).withColumn("m", length_class)
    found = found.withColumn("hash", F.xxhash64("m", "terms", "counts")).withColumn("no_id", F.col("doc_id").isNull())
    same = ["hash", "m", "terms", "counts"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("no_id", "doc_id"))
    members = F.sort_array(F.collect_list(F.struct("no_id", "doc_id"))).alias("members")
    classes = found.withColumn("place", place).filter(F.col("place") <= top).groupBy(*same).agg(members)

    scored = _best_classes(classes, matrix, weights, top).select("item", "score", F.inline("members"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "no_id", "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text; any number of them is searched in blocks of fixed size, each against all
    documents. A term weighs more the fewer documents hold it, and counts for less in long documents. Only scores above
    0 are returned, equal scores by ascending document id, rows without an id last. Repeated rows of either table count each.
    Null texts and texts without terms are found by nothing and, as items, find nothing. Document ids are integers.
    The items pass through the driver, which makes its plans from them; the documents never do.
    """
    spark = docs.sparkSession
    parts, block = [], []
    for item in items.select("item_id", "text").toLocalIterator():
        block.append(item)
        if len(block) == _ITEMS_AT_ONCE:
            parts.append(block)
            block = []
    if block or not parts:
        parts.append(block)
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in parts:
        names = spark.createDataFrame([(n, item.item_id) for n, item in enumerate(block)], f"item int, item_id {kind}")
        own = _search(docs, block, top, id_column, text_column).join(F.broadcast(names), "item")  # at most a block's items
        own = own.select("item_id", "rank", F.col("doc_id").cast("long").alias("doc_id"), "score")
        found = own if found is None else found.unionByName(own)
    return found
