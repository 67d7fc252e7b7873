"""A text classifier on averaged subword embeddings, in the manner of fastText.

Every word and every run of three to five characters inside a word, ends
included, has an embedding.  A text is the average of its embeddings, and a
linear softmax on it gives the label.  Embeddings and softmax are trained
together.  A misspelled word still shares most of its character runs with the
word that was seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = 18
BUCKETS = 1 << _BITS
_DIMENSIONS = 8
#: Length of the shortest and the longest character run, word ends included.
_SHORTEST, _LONGEST = 3, 5
#: Characters handled at a time; bounds the memory that a very long text takes.
_CHUNK = 1 << 20
#: Averages are small numbers; this brings them to the size that the optimiser expects.
_SCALE = np.float32(10)


def features(text: str | None) -> np.ndarray:
    """Embedding numbers of all words and character runs of ``text``, in lower case."""
    text = (text or "").lower()
    parts = []
    while len(text) > _CHUNK:
        cut = max(text.rfind(" ", 0, _CHUNK), 0) or _CHUNK
        parts.append(_features(text[:cut]))
        text = text[cut:]
    parts.append(_features(text))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _features(text: str) -> np.ndarray:
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = (points > 0x7F) | (points - np.uint32(0x61) < 26) | (points - np.uint32(0x30) < 10)
    points = points * letter
    run, inner = points, letter[1:]
    found = []
    for n in range(2, _LONGEST + 1):
        run = run[:-1] * np.uint32(0x01000193) + points[n - 1 :]
        if n >= _SHORTEST:
            inner = letter[1 : 1 + len(run)] if n == _SHORTEST else inner[: len(run)] & letter[n - 2 : n - 2 + len(run)]
            found.append(run[inner] + np.uint32(n))
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    sums = np.cumsum(points * points * np.uint32(0x9E3779B1), dtype=np.uint32)
    whole = sums[edges[1::2] - 1] - sums[edges[::2] - 1]
    first = points[edges[::2]] * np.uint32(0x85EBCA6B) + points[edges[1::2] - 1]
    found.append(whole * np.uint32(0x01000193) + first)
    return (np.concatenate(found) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


@dataclass
class Model:
    """What scoring needs: each embedding's part in the difference of the two classes, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words gets the bias alone."""
        found = features(text)
        logit = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(rows: list[tuple[str | None, int]], prior: float, epochs: int = 12, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit embeddings and softmax by Adam on ``rows`` of (text, label).

    ``prior`` is the share of label 1 in the whole collection; rows are
    weighted to it.  Without rows of both labels, every text scores ``prior``.
    """
    labels = np.array([y for _, y in rows], dtype=np.int64)
    share = labels.mean() if len(labels) else 0.0
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bags = [np.unique(features(t), return_counts=True) for t, _ in rows]
    if not 0 < share < 1:
        return Model(np.zeros(BUCKETS, dtype=np.float32), float(np.log(prior / (1 - prior))))
    ids = [b[0].astype(np.int32) for b in bags]
    parts = [(b[1] / max(1, b[1].sum())).astype(np.float32) for b in bags]
    del bags
    weight = np.where(labels == 1, prior / share, (1 - prior) / (1 - share)).astype(np.float32)
    random = np.random.default_rng(seed)
    tables = [
        random.uniform(-0.1, 0.1, (BUCKETS, _DIMENSIONS)).astype(np.float32),
        random.uniform(-1, 1, (_DIMENSIONS, 2)).astype(np.float32),
        np.zeros(2, dtype=np.float32),
    ]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            sizes = [len(ids[i]) for i in chosen]
            at, part = np.concatenate([ids[i] for i in chosen]), np.concatenate([parts[i] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), sizes)
            embeddings, softmax, bias = tables
            bag = np.stack([np.bincount(row, embeddings[at, d] * part, len(chosen)) for d in range(_DIMENSIONS)], axis=1)
            bag = bag.astype(np.float32) * _SCALE
            logits = bag @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1
            p *= weight[chosen, None] / len(chosen)
            back = p @ softmax.T * _SCALE
            slope = np.stack([np.bincount(at, back[row, d] * part, BUCKETS) for d in range(_DIMENSIONS)], axis=1)
            step += 1
            for table, (mean, square), g in zip(tables, moments, (slope, bag.T @ p, p.sum(axis=0))):
                g = g.astype(np.float32)
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    embeddings, softmax, bias = tables
    return Model(embeddings @ (softmax[:, 1] - softmax[:, 0]) * _SCALE, float(bias[1] - bias[0]))

