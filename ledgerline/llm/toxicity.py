"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their first few bytes, so inflected forms share what is
learnt. Besides a weight per term, every term has a small vector, and each
pair of terms in a text adds the product of their vectors. So the model
learns that an insult next to a group's name is worse than either alone,
which additive weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerline.llm.labelled import labelled_sample, score_column
from ledgerline.llm.text_arrays import TextBlock, row_slices, sums_by_row


PREFIXES = (4, 5)  # bytes


def distinct_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(term hashes, terms per document) of each slice; a term counts once in a document."""
    for start, stop in row_slices(texts):
        words, counts, *parts = TextBlock(texts[start:stop]).words(prefixes=PREFIXES)
        row = np.repeat(np.arange(len(counts)), counts)
        hashes, row = np.concatenate([words, *parts]), np.tile(row, 1 + len(parts))
        order = np.argsort(hashes, kind="stable")
        order = order[np.argsort(row[order], kind="stable")]
        hashes, row = hashes[order], row[order]
        new = hashes != 0
        new[1:] &= (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield hashes[new], np.bincount(row[new], minlength=len(counts))


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted 64-bit hashes
    weights: np.ndarray  # one for each term
    factors: np.ndarray  # a vector for each term
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a text without known terms gets the bias alone."""
        out = [self._scores(*x) for x in distinct_terms(texts)]
        return np.concatenate(out) if out else np.zeros(0)

    def _scores(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = np.full(len(counts), self.bias)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            known = self.terms[at] == hashes
            row = np.repeat(np.arange(len(counts)), counts)[known]
            logits += _interactions(self.weights, self.factors, at[known], np.bincount(row, minlength=len(counts)))[0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _interactions(weights, factors, at, counts):
    """Linear and pairwise part of each row's logit, and the rows' summed vectors."""
    v = factors[at]
    summed = sums_by_row(v, counts)
    pairs = 0.5 * (summed**2 - sums_by_row(v**2, counts)).sum(axis=1)
    return sums_by_row(weights[at], counts) + pairs, summed


def _telling(seen: np.ndarray, with_label: np.ndarray, share: float, min_deviation: float) -> np.ndarray:
    """Terms whose rows have the label more or less often than ``share`` by so many standard deviations."""
    return np.abs(with_label - seen * share) >= min_deviation * np.sqrt(seen * share * (1 - share))


def train(
    rows: list[tuple[np.ndarray, int]], rank: int = 4, min_documents: int = 5, min_deviation: float = 4.0,
    epochs: int = 25, batch: int = 128, rate: float = 0.2, decay: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Adaptive gradient descent on log loss over (distinct term hashes, label) rows.

    Terms in fewer than ``min_documents`` rows are left out, and so are terms
    whose share of label 1 is within ``min_deviation`` standard deviations of
    the average: they cannot be told from noise, and in long texts their many
    small errors add up. Terms may be harmless alone but not together, though.
    So rows of label 1 that the model misses are looked at again: terms that
    stand out among these join in a second training, with vectors only.
    Without rows the model answers one half.
    """
    if not rows:
        return FactorizationMachine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, rank)), 0.0)
    y = np.array([label for _, label in rows], float)
    base = float(np.clip(y.mean(), 0.001, 0.999))
    sizes = [len(x) for x, _ in rows]
    terms, which, seen = np.unique(np.concatenate([x for x, _ in rows]), return_inverse=True, return_counts=True)
    count = lambda marked: np.bincount(which, np.repeat(marked.astype(float), sizes), len(terms))
    alone = (seen >= min_documents) & _telling(seen, count(y), base, min_deviation)

    def model_of(used: np.ndarray) -> tuple[FactorizationMachine, np.ndarray]:
        place = np.cumsum(used) - 1
        known = [place[x[used[x]]] for x in np.split(which, np.cumsum(sizes)[:-1])]
        weights, factors, bias = _descend(known, y, alone[used], base, rank, epochs, batch, rate, decay, seed)
        logits = _interactions(weights, factors, np.concatenate(known), np.array(list(map(len, known))))[0] + bias
        return FactorizationMachine(terms[used], weights, factors, bias), (y == 1) & (logits < 0)

    model, missed = model_of(alone)
    among_missed = count(missed)
    together = (among_missed >= min_documents) & _telling(seen, among_missed, missed.mean(), min_deviation) & ~alone
    return model_of(alone | together)[0] if together.any() else model


def _descend(known, y, weighted, base, rank, epochs, batch, rate, decay, seed):
    """Weights, vectors and bias for rows given as arrays of term places; terms not ``weighted`` keep a weight of 0."""
    rng = np.random.default_rng(seed)
    bias, n = float(np.log(base / (1 - base))), len(weighted)
    weights, factors = np.zeros(n), rng.normal(0, 0.01, (n, rank))
    squares, bias_square = np.full((n, rank + 1), 1e-8), 1e-8
    for _ in range(epochs):
        order = rng.permutation(len(known))
        for some in np.split(order, range(batch, len(order), batch)):
            counts = np.array([len(known[i]) for i in some])
            at = np.concatenate([known[i] for i in some])
            logits, summed = _interactions(weights, factors, at, counts)
            wrong = 1 / (1 + np.exp(-np.clip(logits + bias, -30, 30))) - y[some]
            bias_square += wrong.mean() ** 2
            bias -= rate * wrong.mean() / np.sqrt(bias_square)
            if not len(at):
                continue
            each = np.repeat(wrong, counts)[:, None] / len(some)
            slopes = np.hstack([each, each * (np.repeat(summed, counts, axis=0) - factors[at])])
            used, where = np.unique(at, return_inverse=True)
            total = np.stack([np.bincount(where, s, len(used)) for s in slopes.T], axis=1)
            total += decay * np.hstack([weights[used, None], factors[used]])
            squares[used] += total**2
            step = rate * total / np.sqrt(squares[used])
            weights[used] -= step[:, 0] * weighted[used]
            factors[used] -= step[:, 1:]
    return weights, factors, bias


def fit(docs: DataFrame, labels: DataFrame, label: str, use: Column, sample: int = 8_000) -> FactorizationMachine:
    """Train on at most ``sample`` labelled documents for which ``use`` holds.

    Executors turn texts into distinct term hashes; only those reach the driver.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            terms = [
                part.tobytes()
                for hashes, counts in distinct_terms(x["text"])
                for part in np.split(hashes, np.cumsum(counts)[:-1])
            ]
            yield pa.record_batch([pa.array(terms, pa.binary()), x["y"]], ["terms", "y"])

    found = labelled_sample(docs, labels, label, use, sample).mapInArrow(hashed, "terms binary, y int").toArrow()
    rows = sorted(zip(found["terms"].to_pylist(), found["y"].to_pylist(), strict=True))  # the same order on any cluster
    return train([(np.frombuffer(terms, np.uint64), y) for terms, y in rows])


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> Column:
    """A column of scores from 0 to 1 for whole texts; null and empty texts get the base rate."""
    return score_column(docs, text, model)
