"""Document quality by Bradley-Terry ranking.

The model learns one score per document from pairs: a good document should
score higher than a bad one. That is logistic regression on the difference of
their features. Documents below a quantile of the training scores, the share
of bad ones among the labels, are rejected. Features describe how a text is
written (characters, words, repetition), not what it says.

Every label counts: labels are dealt into blocks, each block learns from all of its
own, and the model is the mean of what the blocks learned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import shingle_hashes, slices, word_bounds, word_hashes
from lodgeframe.sources.tables import broadcast_if_small

ACCEPTED_FROM = 0.3
_BINS = 10


def _characters(*groups: str) -> np.ndarray:
    out = np.zeros((256, len(groups)))
    for k, group in enumerate(groups):
        out[[ord(c) for c in group], k] = 1
    return out


_KINDS = np.hstack([_characters("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\n\r", "\n", ".,;:?'\"-()",
                                "!", "|<>{}[]\\/=_~^`", "#$%&*@+"), (np.arange(256) >= 128)[:, None]])


def features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per text: shares of kinds of characters, lengths of words and lines, and how much is repeated."""
    out = []
    for _, data, starts in slices(texts):
        first, end = word_bounds(data, starts)
        words, firsts = word_hashes(data, starts)
        for a, b, i, j in zip(starts[:-1], starts[1:], firsts[:-1], firsts[1:]):
            size, n = int(b - a), int(j - i)
            kinds = np.bincount(data[a:b], minlength=256) @ _KINDS / max(1, size)
            lengths = (end[i:j] - first[i:j]) if n else np.zeros(1)
            _, counts = np.unique(words[i:j], return_counts=True) if n else (None, np.zeros(1))
            pairs, triples = (len(np.unique(shingle_hashes(words[i:j], k))) / max(1, n - k + 1) for k in (2, 3))
            out.append([*kinds, np.log1p(size), np.log1p(n), lengths.mean(), lengths.std(), lengths.max(),
                        len(counts) / max(1, n), counts.max() / max(1, n), pairs, triples, np.sqrt(n) * (1 - triples),
                        n / (1 + (data[a:b] == 10).sum())])
    return np.array(out).reshape(len(out), -1)


@dataclass(frozen=True)
class QualityModel:
    """Cut points per feature, a weight per bin, and the raw score from which documents are accepted."""

    cuts: np.ndarray
    weights: np.ndarray
    accepted_from: float

    def _binned(self, raw: np.ndarray) -> np.ndarray:
        bins = np.stack([np.searchsorted(cuts, column, side="left") for cuts, column in zip(self.cuts, raw.T)], axis=1)
        return bins + np.arange(raw.shape[1]) * (_BINS + 1)

    def raw_scores(self, raw: np.ndarray) -> np.ndarray:
        """The sum of the weights of each document's features."""
        return self.weights[self._binned(raw)].sum(axis=1)

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """From 0 to 1; ``ACCEPTED_FROM`` and more is accepted."""
        if not len(texts):
            return np.empty(0)
        margin = self.raw_scores(features(texts)) - self.accepted_from
        odds = np.exp(np.clip(margin, -30, 30)) * ACCEPTED_FROM / (1 - ACCEPTED_FROM)
        return odds / (1 + odds)

    def score(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """One row per row of ``docs``: doc_id, score, accepted. Null texts score as empty ones."""
        chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch([batch.column(0), pa.array(self.scores(batch.column(1)))], names=["doc_id", "score"])

        scored = chosen.mapInArrow(run, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, score double")
        return scored.withColumn("accepted", F.col("score") >= ACCEPTED_FROM)

    def accepted(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """The rows of ``docs`` that are not rejected, with all their columns."""
        at = docs.columns.index(text_column)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.scores(batch.column(at)) >= ACCEPTED_FROM))

        return docs.mapInArrow(run, docs.schema)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        block_size: int = 20_000) -> QualityModel:
    """Learn from all ``labels`` (doc_id, label: 1 good, 0 bad); null labels and unknown documents are left out.

    About ``block_size`` labels are learned from together, more if one kind is so rare that blocks would lack it. Without
    documents of both kinds there is nothing to rank: every document then gets the same, accepted score.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("label").cast("int")).dropna().dropDuplicates(["labelled"])
    chosen = docs.join(broadcast_if_small(known, 1_000_000), docs[id_column] == F.col("labelled")).select(
        docs[text_column].alias("text"), F.col("label") == 1, F.xxhash64("labelled"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = features(batch.column(0)).astype("<f8")
                yield pa.record_batch([*batch.columns[1:], pa.array([row.tobytes() for row in own], pa.binary())], names=["good", "place", "own"])

    described = chosen.mapInArrow(describe, "good boolean, place long, own binary").persist()
    try:
        return _fit(described, block_size)
    finally:
        described.unpersist()


def _fit(described: DataFrame, block_size: int) -> QualityModel:
    """Cut points, weights and the accepted score from the features of all labelled documents."""
    width = features(pa.array([""])).shape[1]
    found = {row.good: row["count"] for row in described.groupBy("good").count().collect()}
    if len(found) < 2:
        return QualityModel(np.zeros((width, _BINS)), np.zeros(width * (_BINS + 1)), 0.0)
    total, bad = sum(found.values()), found[False]
    blocks = max(1, min(-(-total // block_size), min(found.values()) // 50))
    dealt = described.withColumn("block", F.pmod("place", F.lit(blocks))).groupBy("block")

    def mean_of_blocks(learn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(block: pa.Table) -> pa.Table:
            block = block.sort_by([("good", "ascending"), ("own", "ascending")])  # the order of arrival must not change the model
            return pa.table({"learned": [learn(_unpacked(block["own"]), block["good"].to_numpy()).astype("<f8").tobytes()]})

        return _unpacked(pa.array(sorted(row.learned for row in dealt.applyInArrow(run, "learned binary").collect()))).mean(axis=0)

    cuts = mean_of_blocks(_cuts).reshape(width, _BINS)
    model = QualityModel(cuts, mean_of_blocks(lambda raw, good: _weights(cuts, raw, good)), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(model.raw_scores(_unpacked(batch.column(0))))], names=["score"])

    around = [(bad - 0.5) / total, (bad + 0.5) / total]  # the last score that is rejected and the first that is accepted
    border = described.select("own").mapInArrow(score, "score double").approxQuantile("score", around, 1e-5)
    return QualityModel(cuts, model.weights, float(np.mean(border)))


def _unpacked(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype="<f8").reshape(len(rows), -1)


def _cuts(raw: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Cut points from both kinds alike, so that a rare kind has bins of its own."""
    both = [np.quantile(part, np.linspace(0, 1, _BINS // 2 + 2)[1:-1], axis=0).T for part in (raw[good], raw[~good])]
    return np.sort(np.hstack(both), axis=1)


def _weights(cuts: np.ndarray, raw: np.ndarray, good: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Gradient descent on the logistic loss of feature differences between good and bad documents, each in one pair or more."""
    model = QualityModel(cuts, np.zeros(raw.shape[1] * (_BINS + 1)), 0.0)
    bins, pairs = model._binned(raw), max(20_000, len(raw))
    pick = np.random.default_rng(0)
    better, worse = (bins[pick.permutation(np.resize(np.flatnonzero(kind), pairs))] for kind in (good, ~good))
    weights, speed = model.weights.copy(), np.full(len(model.weights), 1e-8)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(weights[better].sum(axis=1) - weights[worse].sum(axis=1), -30, 30)))
        each = np.repeat(miss / pairs, bins.shape[1])
        slope = (np.bincount(better.ravel(), each, len(weights)) - np.bincount(worse.ravel(), each, len(weights))
                 - penalty * weights)
        speed += slope ** 2
        weights += 0.3 * slope / np.sqrt(speed)
    return weights
