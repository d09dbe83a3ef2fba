"""Words that keep turning up together in negative reviews, so that whole complaints show instead of single words.

Reviews are reduced to the frequent words that they hold, and equal ones are counted once. From these
counts the sets grow by one word at a time; every step counts all its sets in one pass. A
set is completed at once with all words that every review holding it holds too, which leaves out the
many smaller sets that say the same.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.operators.trends import TERM_PATTERN, complaint_terms

_SETS_AT_ONCE = 1000


def complaint_term_sets(reviews: DataFrame, share: float = 0.05) -> DataFrame:
    """Sets of two or more words that at least ``share`` of the negative reviews hold, with the reviews of both labels that do.

    A set that always comes with a further word is reported only together with it. Words are those of
    ``complaint_terms``. The driver sees frequent words and sets only: their number depends on ``share`` and on how long
    and how varied reviews are, not on how many there are.
    """
    spark = reviews.sparkSession
    schema = "terms string, negative_reviews long, positive_reviews long"
    least = max(1, math.ceil(share * reviews.filter("sentiment = 'negative'").count() - 1e-6))
    frequent = sorted(row.term for row in complaint_terms(reviews).filter(F.col("negative_reviews") >= least).select("term").collect())
    if len(frequent) < 2:
        return spark.createDataFrame([], schema)

    words = F.regexp_extract_all(F.lower(F.coalesce("review_text", F.lit(""))), F.lit(TERM_PATTERN), F.lit(0))
    baskets = (
        reviews.filter(F.col("sentiment").isin("negative", "positive"))
        .groupBy(F.array_sort(F.array_intersect(words, F.lit(frequent))).alias("held"))
        .agg(F.count_if(F.col("sentiment") == "negative").alias("negative"), F.count_if(F.col("sentiment") == "positive").alias("positive"))
        .withColumn("held", F.transform("held", lambda word: (F.array_position(F.lit(frequent), word) - 1).cast("int")))
        .checkpoint(eager=True)
    )
    found = {terms: n for terms, n in _complete_sets(baskets, len(frequent), least) if len(terms) > 1}
    sets = list(found)
    praise = {row.set: row.reviews for row in _counts(baskets, sets, len(frequent), "positive").filter(F.col("term") == len(frequent)).collect()}
    rows = [(" ".join(frequent[t] for t in terms), found[terms], praise.get(number, 0)) for number, terms in enumerate(sets)]
    return spark.createDataFrame(rows, schema)


def _complete_sets(baskets: DataFrame, width: int, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every set that ``least`` negative reviews hold and no further word completes, once each, with its reviews.

    A set grows only by words after the one added last. If completing it brings in an earlier
    word, the same set also grows from that word, so it is left to that place.
    """
    wave: list[tuple[frozenset[int], int]] = [(frozenset(), -1)]
    while wave:
        together: dict[int, dict[int, int]] = defaultdict(dict)
        for row in _counts(baskets, [tuple(terms) for terms, _ in wave], width, "negative").filter(F.col("reviews") >= least).collect():
            together[row.set][row.term] = row.reviews
        grown = []
        for number, (terms, last) in enumerate(wave):
            counts = together[number]
            n = counts.pop(width)
            complete = frozenset(t for t, count in counts.items() if count == n)
            if any(t < last for t in complete - terms):
                continue
            yield tuple(sorted(complete)), n
            grown += [(complete | {t}, t) for t in counts if t > last and t not in complete]
        wave = grown


def _counts(baskets: DataFrame, sets: list[tuple[int, ...]], width: int, label: str) -> DataFrame:
    """Reviews of a label that hold a set and a further word: set, term, reviews. The word ``width`` stands for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((len(sets), width + 1))
        for number, terms in enumerate(sets):
            wanted[number, list(terms)] = 1
        counts = np.zeros(wanted.shape)
        for batch in batches:
            terms, reviews = batch.column(0), batch.column(1).to_numpy()
            held = np.zeros((batch.num_rows, width + 1))
            held[np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy()), terms.flatten().to_numpy()] = 1
            held[:, width] = 1
            for a in range(0, len(sets), _SETS_AT_ONCE):
                some = wanted[a: a + _SETS_AT_ONCE]
                holds = held @ some.T == some.sum(axis=1)
                counts[a: a + _SETS_AT_ONCE] += (holds * reviews[:, None]).T @ held
        number, term = np.nonzero(counts)
        yield pa.record_batch([pa.array(number), pa.array(term), pa.array(counts[number, term].astype(np.int64))], names=["set", "term", "reviews"])

    parts = baskets.filter(F.col(label) > 0).select("held", label).mapInArrow(run, "set long, term long, reviews long")
    return parts.groupBy("set", "term").agg(F.sum("reviews").alias("reviews"))
