"""Token ids on disk in patched frame-of-reference blocks.

A shard holds the ids of consecutive documents. Its ids are cut into blocks
of 1024. Each block stores its minimum once and packs the differences at a
width that fits nine tenths of them; the few larger ones stand in exception
lists. An index of block starts allows reading any part alone. Shards are
binary values of a Parquet table in ascending document order, so Spark's own
writer commits them, whatever store they are in and whichever task is rerun.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoded, tokenizer_path

BLOCK, LANES = 1024, 32
ROWS = BLOCK // LANES  # a block is packed in columns of 32 values, each a whole number of 32-bit words
FIT = 0.9
SHARD_IDS = 1 << 20


def pack_ids(ids: np.ndarray) -> bytes:
    """Header (ids, blocks, words, exceptions), block index, packed words, exceptions."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    full = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - n)]).astype(np.uint32).reshape(blocks, BLOCK)
    lowest = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    over = full - lowest[:, None]
    fitting = np.partition(over, int(FIT * BLOCK), axis=1)[:, int(FIT * BLOCK)] if blocks else lowest
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(width * LANES)]).astype(np.uint32)
    words = np.zeros(int(starts[-1]), np.uint32)
    large = over.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    where = np.flatnonzero(large).astype(np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        low = (over[some] & np.uint32(2**w - 1)).reshape(-1, ROWS, LANES)
        packed = np.zeros((len(some), w, LANES), np.uint32)
        for r in range(ROWS):
            word, shift = divmod(r * w, 32)
            packed[:, word] |= low[:, r] << np.uint32(shift)
            if shift + w > 32:
                packed[:, word + 1] |= low[:, r] >> np.uint32(32 - shift)
        words[starts[some][:, None] + np.arange(w * LANES, dtype=np.uint32)] = packed.reshape(len(some), -1)
    return b"".join(
        x.astype("<u4").tobytes()
        for x in (np.array([n, blocks, len(words), len(where)]), starts, lowest, words, where, over.reshape(-1)[where])
    )


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only their blocks are unpacked."""
    n, blocks, n_words, n_large = np.frombuffer(data, "<u4", 4).tolist()
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    at = np.cumsum([16, 4 * (blocks + 1), 4 * blocks, 4 * n_words, 4 * n_large])
    first, last = start // BLOCK, -(-stop // BLOCK)
    starts = np.frombuffer(data, "<u4", blocks + 1, at[0])
    lowest = np.frombuffer(data, "<u4", blocks, at[1])[first:last]
    words = np.frombuffer(data, "<u4", n_words, at[2])
    where, large = np.frombuffer(data, "<u4", n_large, at[3]), np.frombuffer(data, "<u4", n_large, at[4])
    width = np.diff(starts.astype(np.int64))[first:last] // LANES
    over = np.zeros((last - first, ROWS, LANES), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        packed = words[starts[first + some][:, None] + np.arange(w * LANES, dtype=np.uint32)].reshape(len(some), w, LANES)
        for r in range(ROWS):
            word, shift = divmod(r * w, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + w > 32:
                value = value | (packed[:, word + 1] << np.uint32(32 - shift))
            over[some, r] = value & np.uint32(2**w - 1)
    flat = over.reshape(-1)
    lo, hi = np.searchsorted(where, [first * BLOCK, last * BLOCK])
    flat[where[lo:hi] - first * BLOCK] = large[lo:hi]
    return (flat + np.repeat(lowest, BLOCK))[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 2) -> None:
    """Write the ids of all documents (``doc_id``, ``text``) to shards under ``path``, in ascending id order.

    Each document's ids end with ``end``; a null or empty text is that id
    alone. Null ids come first; rows that repeat an id follow one another,
    ordered by their texts' hashes. Only texts are sorted, so tokenising runs
    once, behind the shuffle. A document longer than a shard has one of its own.
    """
    encoder = tokenizer_path(tokenizer)
    rows = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, counts, parts, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([number]), pa.array([size]), pa.array([doc_ids], pa.list_(kind)), pa.array([counts], pa.list_(pa.int64())), pa.array([pack_ids(np.concatenate(parts))], pa.binary())],
                ["shard", "n_ids", "doc_ids", "doc_tokens", "data"],
            )

        for x in batches:
            kind = x["doc_id"].type
            for first, last, ids, each in encoded(x["text"], encoder, end):
                for doc_id, part in zip(x["doc_id"][first:last].to_pylist(), np.split(ids, np.cumsum(each)[:-1]), strict=True):
                    if parts and size + len(part) > SHARD_IDS:
                        yield shard()
                        number += 1
                        doc_ids, counts, parts, size = [], [], [], 0
                    doc_ids.append(doc_id)
                    counts.append(len(part))
                    parts.append(part)
                    size += len(part)
        if parts:
            yield shard()

    schema = f"shard long, n_ids long, doc_ids array<{id_type}>, doc_tokens array<long>, data binary"
    rows.mapInArrow(shards, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """A row for each document under ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit)."""
    table = spark.read.parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = table.select("shard", F.coalesce(before, F.lit(0)).alias("start"))  # a row for each million ids
    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for i in range(len(x)):
                ids = unpack_ids(x["data"][i].as_py())
                counts = x["doc_tokens"][i].values.to_numpy()
                ends = np.cumsum(counts)
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                parts = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        x["doc_ids"][i].values, pa.array(x["start"][i].as_py() + ends - counts), pa.array(counts),
                        pa.array([zlib.crc32(p) for p in parts], pa.int64()), *[pa.array(map(bytes, parts), pa.binary())] * with_ids,
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids],
                )

    return table.join(starts, "shard").select("start", "doc_ids", "doc_tokens", "data").mapInArrow(
        documents, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long{', ids binary' * with_ids}"
    )
