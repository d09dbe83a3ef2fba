"""Language of texts from a linear-chain conditional random field over their words.

Every word is labelled with a language. Its own evidence comes from the word
itself (a learned lexicon), its beginning and ending, and its n-grams of
characters; learned transition weights carry evidence to its neighbours, so
a short or unknown word follows its context while a passage in another language
keeps its own label. Forward-backward gives each word's label probabilities; the
document's language is the one with the largest sum.

Features are hashed into a table of fixed size. All steps run on whole batches
of words with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import WHITE_SPACE, RunHashes, slices, word_bounds

SEQUENCE_WORDS = 64
_FEATURE_BITS = 17
_NO_FEATURE = 1 << _FEATURE_BITS
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts: hashed features of each word, and of each character n-gram by position."""

    features: np.ndarray  # words x 6
    grams: np.ndarray  # one per byte
    first: np.ndarray  # byte where each word begins
    texts: np.ndarray  # index of each text's first word; one more entry

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray) -> Words:
        first, end = word_bounds(data, starts, WHITE_SPACE)
        hashes = RunHashes(data)
        keys = [hashes(first, end)]
        keys += [hashes(first, np.minimum(first + k, end)) + np.uint64(k) for k in (2, 3)]
        keys += [hashes(np.maximum(end - k, first), end) + np.uint64(10 + k) for k in (2, 3, 4)]
        shift = np.uint64(64 - _FEATURE_BITS)
        spread = np.uint64(0x9E3779B97F4A7C15)
        features = np.stack([((key * spread) >> shift).astype(np.int32) for key in keys], axis=1)
        low = _LOWER[data]
        grams = np.full(len(data), _NO_FEATURE, dtype=np.int32)
        if len(data) > 2:
            code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
            grams[:-2] = (code * np.uint32(2654435761)) >> np.uint32(32 - _FEATURE_BITS)
        # A word's last two bytes, and what lies between words, begin no n-gram of the word.
        between = WHITE_SPACE[data]
        between[end - 1] = True
        between[np.maximum(end - 2, first)] = True
        grams[between] = _NO_FEATURE
        return cls(features, grams, first, np.searchsorted(first, starts))

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Summed feature weights, words x languages."""
        if not len(self.first):
            return np.empty((0, weights.shape[1]), dtype=weights.dtype)
        out = np.add.reduceat(weights[self.grams], self.first, axis=0)
        for column in self.features.T:
            out += weights[column]
        return out


def forward_backward(evidence: np.ndarray, there: np.ndarray, transitions: np.ndarray,
                     count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (sequences x words x languages) and, if asked for, expected transition counts.

    ``there`` marks the words of each sequence; absent ones come last.
    """
    size, steps, kinds = evidence.shape
    scores = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(scores.dtype)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    ones = np.ones((kinds, kinds), dtype=scores.dtype)  # a product with it sums over the languages, faster than sum()
    now = scores[:, 0]
    forward[:, 0] = now / (now @ ones)
    for t in range(1, steps):
        now = (forward[:, t - 1] @ move) * scores[:, t]
        forward[:, t] = now / (now @ ones)
    counts = np.zeros((kinds, kinds))
    for t in range(steps - 2, -1, -1):
        later = scores[:, t + 1] * backward[:, t + 1]
        now = later @ move.T
        ahead = there[:, t + 1, None]
        backward[:, t] = np.where(ahead, now / (now @ ones), 1)
        if count:
            total = (forward[:, t] * now) @ ones
            counts += (forward[:, t] * ahead / total).T @ later * move
    both = forward * backward
    return both / (both @ ones), counts


def _sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words dealt to rows of ``SEQUENCE_WORDS``, no row crossing texts: word numbers and which places are taken."""
    rows = -(-lengths // SEQUENCE_WORDS)
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    row_in_text = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    begin = np.repeat(firsts, rows) + SEQUENCE_WORDS * row_in_text
    left = np.repeat(lengths, rows) - SEQUENCE_WORDS * row_in_text
    places = np.arange(SEQUENCE_WORDS)
    there = places < left[:, None]
    return np.where(there, begin[:, None] + places, begin[:, None]), there


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights (the last row is no feature) and transition weights between ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def label_words(self, words: Words) -> np.ndarray:
        """Probability of every language for every word."""
        if not len(words.first):
            return np.empty((0, len(self.languages)))
        numbers, there = _sequences(np.diff(words.texts))
        evidence = words.evidence(self.weights)[numbers]
        return forward_backward(evidence, there, self.transitions)[0][there]

    def predict_texts(self, texts: pa.Array | pa.ChunkedArray) -> tuple[list[str], list[float]]:
        """The main language of each text and its share of the words that have letters."""
        names, shares = [], []
        for row, data, starts in slices(texts, 1 << 18):
            words = Words.of(data, starts)
            chances = self.label_words(words) if self.languages else np.empty((0, 0))
            letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
            ends = np.append(words.first[1:], len(data))
            foreign = np.concatenate([[0], np.cumsum(data >= 128)])
            spelled = (letters[ends] > letters[words.first]) | (foreign[ends] > foreign[words.first])
            for at, (a, b, i, j) in enumerate(zip(starts[:-1], starts[1:], words.texts[:-1], words.texts[1:])):
                known = letters[b] > letters[a] or foreign[b] > foreign[a] and any(map(str.isalpha, texts[row + at].as_py()))
                if not known or not self.languages:
                    names.append("und")
                    shares.append(0.0)
                    continue
                total = chances[i:j][spelled[i:j]].sum(axis=0)
                best = int(total.argmax())
                names.append(self.languages[best])
                shares.append(min(1.0, float(total[best] / total.sum())))
        return names, shares

    def predict(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """One row per row of ``docs``: doc_id, lang_pred, score. Texts without a letter, or null, are ``und`` with score 0."""
        chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, shares = shared.value.predict_texts(batch.column(1))
                yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                      names=["doc_id", "lang_pred", "score"])

        kind = chosen.schema["doc_id"].dataType.simpleString()
        return chosen.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fit(docs: DataFrame, texts_per_language: int = 400, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from the texts and languages of ``docs``; rows without either are left out.

    For each language at most ``texts_per_language`` different whole texts are used,
    picked by a hash of the text. Without any, the model knows no language and
    answers ``und``.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    languages = tuple(sorted(r.lang for r in labelled.select("lang").distinct().collect()))
    texts, labels = [], []
    order = F.xxhash64("text")
    for number, name in enumerate(languages):
        own = labelled.filter(F.col("lang") == name).select("text")
        # Copies count once. Only hashes are compared over all rows, so few texts move.
        last = own.select(order.alias("hash")).distinct().orderBy("hash").limit(texts_per_language).agg(F.max("hash")).first()[0]
        for row in own.filter(order <= F.lit(last)).distinct().orderBy(order, "text").limit(texts_per_language).collect():
            texts.append(row.text)
            labels.append(number)
    return _fit(languages, texts, np.array(labels, dtype=np.int64))


def _fit(languages: tuple[str, ...], texts: list[str], labels: np.ndarray, rounds: int = 3, batch: int = 64,
         speed: float = 0.2) -> LanguageModel:
    """Ascent on the likelihood of word labels, in batches of sequences that each join pieces of two texts."""
    kinds = len(languages)
    weights = np.zeros((_NO_FEATURE + 1, kinds), dtype=np.float32)
    transitions = np.zeros((kinds, kinds))
    if not texts:
        return LanguageModel(languages, weights, transitions)
    data = "\n".join(texts).encode()
    data = np.frombuffer(data, dtype=np.uint8)
    sizes = np.array([len(t.encode()) + 1 for t in texts])
    starts = np.minimum(np.concatenate([[0], np.cumsum(sizes)]), len(data))
    words = Words.of(data, starts)
    half = SEQUENCE_WORDS // 2
    pieces = [(i, min(i + half, b), label) for a, b, label in zip(words.texts[:-1], words.texts[1:], labels)
              for i in range(a, b, half)]
    seen = np.full(weights.shape, 1e-4, dtype=np.float32)
    moved = np.full(transitions.shape, 1e-4)
    pick = np.random.default_rng(0)
    ends = np.append(words.first[1:], len(data))
    for _ in range(rounds):
        order = pick.permutation(len(pieces))
        for at in range(0, len(order) - len(order) % 2, 2 * batch):
            chosen = [pieces[k] for k in order[at: at + 2 * batch]]
            numbers = np.zeros((len(chosen) // 2, SEQUENCE_WORDS), dtype=np.int64)
            truth = np.zeros(numbers.shape, dtype=np.int64)
            there = np.zeros(numbers.shape, dtype=bool)
            for row, ((a, b, x), (c, d, y)) in enumerate(zip(chosen[::2], chosen[1::2])):
                n, m = b - a, b - a + d - c
                numbers[row, :m] = np.concatenate([np.arange(a, b), np.arange(c, d)])
                truth[row, :n], truth[row, n:m], there[row, :m] = x, y, True
            own = numbers[there]
            spans = ends[own] - words.first[own]
            byte = np.repeat(words.first[own] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            grams = words.grams[byte]
            evidence = np.zeros((*numbers.shape, kinds), dtype=np.float32)
            evidence[there] = (np.add.reduceat(weights[grams], np.cumsum(spans) - spans, axis=0)
                               + weights[words.features[own]].sum(axis=1))
            chances, counts = forward_backward(evidence, there, transitions, count=True)
            miss = np.eye(kinds)[truth[there]] - chances[there]
            keys = np.concatenate([words.features[own].ravel(), grams])
            gains = np.concatenate([np.repeat(miss, words.features.shape[1], axis=0), np.repeat(miss, spans, axis=0)])
            touched, place = np.unique(keys, return_inverse=True)
            slope = np.stack([np.bincount(place, gains[:, k], len(touched)) for k in range(kinds)], axis=1) / len(own)
            slope[touched == _NO_FEATURE] = 0
            seen[touched] += slope ** 2
            weights[touched] += speed * slope / np.sqrt(seen[touched])
            pairs = there[:, 1:]
            real = np.bincount(truth[:, :-1][pairs] * kinds + truth[:, 1:][pairs], minlength=kinds ** 2).reshape(kinds, kinds)
            slope = (real - counts) / len(own)
            moved += slope ** 2
            transitions += speed * slope / np.sqrt(moved)
    return LanguageModel(languages, weights, transitions)
