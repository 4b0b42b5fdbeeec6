"""Text quality from supervised subword embeddings.

Words, byte 3-grams and 4-grams, and the distance back to a word's previous
use are hashed into buckets; each bucket has a learned vector. A document is
the sum of the average vectors of the four kinds, and a softmax over that
gives its label. Symbols, shouting and menus show in the n-grams, looping
text in the distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerline.llm.labelled import labelled_sample, score_column
from ledgerline.llm.text_arrays import TextBlock, mix, row_slices, sums_by_row

BITS = 16
GAPS = 32
OFFSETS = (0, 1 << BITS, 2 << BITS, 3 << BITS)  # buckets of words, 3-grams, 4-grams, distances
BUCKETS = OFFSETS[-1] + GAPS


def _subwords(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind: the bucket of every feature in text order, and features per document."""
    words, counts = block.words(fold_case=False)
    yield (words >> np.uint64(64 - BITS)).astype(np.int64), counts
    inside = np.repeat(np.arange(block.n), block.sizes)
    inside = np.arange(len(inside)) + len(b"\0\0\0\0") * inside  # places of text bytes, pads skipped
    for n, offset in ((3, OFFSETS[1]), (4, OFFSETS[2])):
        value = block.ngrams(n) * np.uint32(2654435761)
        yield (value[inside] >> np.uint32(32 - BITS)).astype(np.int64) + offset, block.sizes
    same = mix(words + np.repeat(np.arange(block.n, dtype=np.uint64), counts) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(same, kind="stable")
    gap = np.zeros(len(words), np.int64)
    again = np.flatnonzero(same[order[1:]] == same[order[:-1]])
    gap[order[again + 1]] = 1 + np.log2(order[again + 1] - order[again]).astype(np.int64)
    yield np.minimum(gap, GAPS - 1) + OFFSETS[3], counts


@dataclass
class SubwordClassifier:
    """Softmax over two labels needs only the difference of their logits, which is
    linear in each bucket's vector: ``leaning`` holds that value for every bucket."""

    leaning: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; an empty text gets the bias alone."""
        out = [np.zeros(0)]
        for start, stop in row_slices(texts):
            block = TextBlock(texts[start:stop])
            logits = np.full(block.n, self.bias)
            for buckets, counts in _subwords(block):
                logits += sums_by_row(self.leaning[buckets], counts) / np.maximum(counts, 1)
            out.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return np.concatenate(out)


def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct buckets, their shares of their kind) of each document."""
    for start, stop in row_slices(texts, 1 << 20):
        block = TextBlock(texts[start:stop])
        kinds = [np.split(b, np.cumsum(n)[:-1]) for b, n in _subwords(block)]
        for parts in zip(*kinds, strict=True):
            found = [np.unique(x, return_counts=True) for x in parts]
            yield (
                np.concatenate([b for b, _ in found]).astype(np.int32),
                np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32),
            )


def train(
    rows: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8,
    epochs: int = 4, batch: int = 32, rate: float = 0.1, seed: int = 7,
) -> SubwordClassifier:
    """Stochastic gradient descent with per-bucket step sizes on (buckets, shares, label) rows.
    Without rows the model answers one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    out, bias = rng.normal(0, 0.5, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    squares = np.full(BUCKETS, 1e-6, np.float32)
    for _ in range(epochs if rows else 0):
        order = rng.permutation(len(rows))
        for some in np.split(order, range(batch, len(order), batch)):
            counts = np.array([len(rows[i][0]) for i in some])
            buckets = np.concatenate([rows[i][0] for i in some])
            shares = np.concatenate([rows[i][1] for i in some])[:, None]
            document = sums_by_row(shares * vectors[buckets], counts)
            logits = document @ out + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(some)), [rows[i][2] for i in some]] -= 1
            slopes = np.repeat(chance @ out.T, counts, axis=0) * shares
            np.add.at(squares, buckets, (slopes**2).mean(axis=1))
            np.subtract.at(vectors, buckets, rate * slopes / np.sqrt(squares[buckets])[:, None])
            out -= rate * (document.T @ chance) / len(some)
            bias -= rate * chance.mean(axis=0)
    toward = out[:, 1] - out[:, 0]
    return SubwordClassifier((vectors @ toward).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str, use: Column, sample: int = 4_000) -> SubwordClassifier:
    """Train on at most ``sample`` labelled documents for which ``use`` holds.

    Executors turn texts into bags of buckets; only those reach the driver.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            found = list(bags(x["text"]))
            yield pa.record_batch(
                [pa.array([b.tobytes() for b, _ in found], pa.binary()), pa.array([s.tobytes() for _, s in found], pa.binary()), x["y"]],
                ["buckets", "shares", "y"],
            )

    got = labelled_sample(docs, labels, label, use, sample).mapInArrow(hashed, "buckets binary, shares binary, y int").toArrow()
    rows = sorted(zip(*(got[c].to_pylist() for c in ("buckets", "shares", "y")), strict=True))  # the same order on any cluster
    return train([(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), y) for b, s, y in rows])


def quality_scores(docs: DataFrame, model: SubwordClassifier, text: str = "text") -> Column:
    """A column of scores from 0 to 1 for whole texts; null and empty texts get the base rate."""
    return score_column(docs, text, model)
