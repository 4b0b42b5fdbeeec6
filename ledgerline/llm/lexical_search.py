"""Ranked search for many queries at once, bounded by hashed max-sketches.

Every document's terms are stored with their counts. For a search, the
weight-free impacts of a document's terms are folded into a short array by
hash, keeping the largest of those that meet. Looking a query's terms up there
gives a score that the document can't exceed. So documents are scored exactly
in the order of these bounds, until no bound reaches the scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import TextBlock, row_slices
from ledgerline.session import new_work_dir

SLOTS_A_TERM = 8  # of a sketch: more slots, closer bounds
QUERIES_AT_ONCE = 2_000  # whose terms are sent to executors together; more queries take more passes over the index
BOUNDED_TOGETHER = 512  # documents
RESCORED_TOGETHER = 32


def distinct_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges with their distinct terms in ascending order of hash, how often each occurs, and terms per text."""
    for start, stop in row_slices(texts):
        hashes, counts = TextBlock(texts[start:stop]).words()
        row = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        yield start, stop, hashes[at], np.diff(np.append(at, len(hashes))), np.bincount(row[at], minlength=len(counts))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def index_documents(docs: DataFrame, path: str) -> None:
    """Write the terms of all ``docs`` (``doc_id``, ``text``) to ``path``; texts without terms can't be found and are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for start, stop, terms, counts, each in distinct_terms(x["text"]):
                length = np.add.reduceat(np.append(counts, 0), np.cumsum(each) - each) * (each > 0)
                made = [x["doc_id"][start:stop], pa.array(length), _lists(terms.view(np.int64), each), _lists(counts.astype(np.int32), each)]
                yield pa.record_batch(made, ["doc_id", "length", "terms", "counts"]).filter(pa.array(each > 0))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, length long, terms array<long>, counts array<int>").write.parquet(path)


@dataclass
class Queries:
    """Terms of some queries in a row, each distinct term of a query once, with weight times occurrences."""

    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    n_documents: int
    n_terms: int

    def impacts(self, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term that occurs so often adds to the score of a document so long, for each unit of weight."""
        norm = 75 + 25 * lengths * self.n_documents // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * norm)

    def bounds(self, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """For each query the most that a document with these terms (ascending) can score."""
        bits = np.uint64(64 - max(1, math.ceil(math.log2(SLOTS_A_TERM * len(terms)))))
        slot = (terms >> bits).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        sketch = np.zeros(1 << (64 - int(bits)), np.int64)
        sketch[slot[first]] = np.maximum.reduceat(impacts, first)
        return np.add.reduceat(sketch[(self.terms >> bits).astype(np.int64)] * self.weights, self.starts)

    def score(self, query: int, terms: list[np.ndarray], impacts: list[np.ndarray]) -> np.ndarray:
        """Exact scores of some documents for one query."""
        stop = self.starts[query + 1] if query + 1 < len(self.starts) else len(self.terms)
        wanted, weights = self.terms[self.starts[query] : stop], self.weights[self.starts[query] : stop]
        found = np.concatenate(terms)
        at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
        worth = np.where(wanted[at] == found, weights[at], 0) * np.concatenate(impacts)
        return np.add.reduceat(worth, np.cumsum([0, *map(len, terms[:-1])]))


class Best:
    """The highest-scoring documents of one query so far, equal scores by ascending id, nulls last."""

    def __init__(self, most: int):
        self.most, self.found, self.least = most, [], 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.found += [(-int(s), i is None, i) for s, i in zip(scores, ids, strict=True) if s >= self.least]
        if len(self.found) >= self.most:
            self.found = sorted(self.found, key=lambda x: x[: 2 if x[1] else 3])[: self.most]
            self.least = -self.found[-1][0]


def best_documents(queries: Queries, most: int, batches: Iterator[pa.RecordBatch]) -> list[Best]:
    """The best of some indexed documents for each query."""
    best = [Best(most) for _ in queries.starts]
    for x in (b.slice(i, BOUNDED_TOGETHER) for b in batches for i in range(0, b.num_rows, BOUNDED_TOGETHER)):
        each = x["terms"].value_lengths().to_numpy().astype(np.int64)
        impacts = queries.impacts(np.repeat(x["length"].to_numpy(), each), x["counts"].flatten().to_numpy().astype(np.int64))
        terms, impacts = (np.split(v, np.cumsum(each)[:-1]) for v in (x["terms"].flatten().to_numpy().view(np.uint64), impacts))
        bounds = np.stack([queries.bounds(t, i) for t, i in zip(terms, impacts, strict=True)], axis=1)
        for q, top in enumerate(best):
            hopeful = np.flatnonzero(bounds[q] >= top.least)
            hopeful = hopeful[np.argsort(-bounds[q, hopeful], kind="stable")]
            for at in range(0, len(hopeful), RESCORED_TOGETHER):
                some = hopeful[at : at + RESCORED_TOGETHER]
                if bounds[q, some[0]] < top.least:
                    break
                top.add(queries.score(q, [terms[i] for i in some], [impacts[i] for i in some]), x["doc_id"].take(pa.array(some)).to_pylist())
    return best


def search(spark: SparkSession, index: str, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` highest-scoring documents of an index for each query of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only
    where the score is above 0; equal scores go by ascending document id. A
    score grows with the rarity of shared terms and how often they occur,
    less so in long documents. Queries without terms find nothing; rows that
    repeat an item or a document each count.
    """
    indexed = spark.read.parquet(index)
    id_type = indexed.schema["doc_id"].dataType.simpleString()
    n_documents, n_terms = indexed.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    work, parts = new_work_dir(spark, "search"), []
    items = items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id())
    items.write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")

    def blocks() -> Iterator[list]:
        block = []
        for row in items.select("item", "text").toLocalIterator():
            block.append(row)
            if len(block) == QUERIES_AT_ONCE:
                yield block
                block = []
        if block:
            yield block

    for block in blocks():
        read = list(distinct_terms(pa.array([r["text"] for r in block], pa.string())))
        terms, counts, each = (np.concatenate([part[i] for part in read]) for i in (2, 3, 4))
        if not len(terms):
            continue
        wanted = np.unique(terms)

        def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(wanted), np.int64)
            for x in batches:
                found = x["terms"].flatten().to_numpy().view(np.uint64)
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                seen += np.bincount(at[wanted[at] == found], minlength=len(wanted))
            some = np.flatnonzero(seen)
            yield pa.record_batch([pa.array(some), pa.array(seen[some])], ["term", "n"])

        seen = np.zeros(len(wanted), np.int64)
        for row in indexed.select("terms").mapInArrow(occurrences, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            seen[row["term"]] = row["n"]  # one row for each term of the block's queries at most
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in seen.tolist()])
        with_terms = np.flatnonzero(each)
        names = [block[i]["item"] for i in with_terms]
        queries = Queries(terms, weights[np.searchsorted(wanted, terms)] * counts, (np.cumsum(each) - each)[with_terms], n_documents, n_terms)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = best_documents(queries, most, batches)
            rows = [(name, i, -score) for name, top in zip(names, best, strict=True) for score, _, i in top.found]
            columns = [list(c) for c in zip(*rows, strict=True)] or [[], [], []]
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1]), pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

        parts.append(f"{work}/{len(parts)}")
        indexed.select("doc_id", "length", "terms", "counts").mapInArrow(find, f"item long, doc_id {id_type}, score long").write.parquet(parts[-1])

    found = spark.read.schema(f"item long, doc_id {id_type}, score long").parquet(*parts) if parts else spark.createDataFrame([], f"item long, doc_id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
