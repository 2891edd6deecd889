"""Text quality classifier with supervised subword embeddings.

Every word's vector is the mean of learned vectors for the word and its character
n-grams, which share a hashed table. A document is the average of its words'
vectors, and a softmax layer turns that into the probability of each label.
Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from aqualedger.llm.subwords import Ragged, bucket, calibrated, labelled_sample, logistic, sums

SAMPLE = 2000
"""At most so many labelled documents are learned from."""
BUCKETS, WIDTH = 1 << 16, 8
GRAMS = (2, 3)
EPOCHS, BATCH, RATE = 6, 32, 0.1
REMEMBERED_WORDS = 1_000_000
AGAIN = "<again>"


def words(text: str) -> list[str]:
    """The text's words with their punctuation; a word that repeats the one before it becomes ``AGAIN``."""
    found = text.split()
    return [AGAIN if word == before else word for word, before in zip(found, [None, *found])]


def features(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with the word's ends marked."""
    marked = f"<{word}>"
    grams = {marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)}
    return sorted({bucket(gram, BUCKETS) for gram in grams | {marked}})


@dataclass
class QualityModel:
    """The trained network, reduced to one number per bucket: how far its vector moves the softmax towards label 1."""

    weights: list[float]
    slope: float
    offset: float
    known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability of label 1; a null text scores as an empty one."""
        known, total, found = self.known, 0.0, words(text or "")
        for word in found:
            if (weight := known.get(word)) is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                places = features(word)
                weight = known[word] = sum(map(self.weights.__getitem__, places)) / len(places)
            total += weight
        return float(logistic(self.slope * total / max(len(found), 1) + self.offset))


def train(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Learn from whole texts; every fifth one only sets the slope and offset of the scores.

    Without texts of both labels every text scores the share of label 1 (0 without texts).
    """
    labels = np.asarray(labels, int)
    if not 0 < labels.sum() < len(labels):
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-9, 1 - 1e-9)
        return QualityModel([0.0] * BUCKETS, 1.0, float(np.log(share / (1 - share))))
    numbers: dict[str, int] = {}
    docs = Ragged([[numbers.setdefault(word, len(numbers)) for word in words(text)] for text in texts])
    vocabulary = Ragged([features(word) for word in numbers])
    held = np.arange(len(texts)) % 5 == 0
    rng, learned = np.random.default_rng(0), np.flatnonzero(~held)
    table, scale = rng.uniform(-1, 1, (BUCKETS, WIDTH)) / WIDTH, np.full((BUCKETS, WIDTH), 1e-6)
    layer, layer_scale, bias = rng.uniform(-1, 1, (WIDTH, 2)), np.full((WIDTH, 2), 1e-3), np.zeros(2)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // BATCH)):
            used, place = docs.rows(batch)
            share = 1 / np.maximum(docs.sizes[batch], 1)
            distinct, at = np.unique(used, return_inverse=True)
            found, of_word = vocabulary.rows(distinct)
            buckets, where = np.unique(found, return_inverse=True)
            grams = 1 / vocabulary.sizes[distinct]
            vectors = sums(of_word, table[found], len(distinct)) * grams[:, None]
            averages = sums(place, vectors[at], len(batch)) * share[:, None]
            output = np.exp(averages @ layer + bias - (averages @ layer + bias).max(axis=1, keepdims=True))
            error = (output / output.sum(axis=1, keepdims=True) - np.eye(2)[labels[batch]]) / len(batch)
            back = sums(at, (error @ layer.T * share[:, None])[place], len(distinct)) * grams[:, None]
            gradient = sums(where, back[of_word], len(buckets))
            scale[buckets] += gradient ** 2
            table[buckets] -= RATE * gradient / np.sqrt(scale[buckets])
            step = averages.T @ error
            layer_scale += step ** 2
            layer -= RATE * step / np.sqrt(layer_scale)
            bias -= RATE * error.sum(axis=0)
    weights = (table @ (layer[:, 1] - layer[:, 0])).tolist()
    model = QualityModel(weights, 1.0, 0.0)
    raw = np.array([np.log((p := model.score(texts[i])) / (1 - p)) for i in np.flatnonzero(held)])
    slope, offset = calibrated(raw, labels[held])
    return QualityModel(weights, slope, offset)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> QualityModel:
    """Learn ``label`` of ``labels`` from the texts of ``docs``; see :func:`labelled_sample` for the rows used."""
    sample = labelled_sample(docs, labels, label, rows)
    return train(sample.column("text").to_pylist(), sample.column("label").to_numpy())
