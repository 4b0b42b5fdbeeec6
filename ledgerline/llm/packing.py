"""Packing tokenised documents into training windows of near-equal fill.

A document's ids are cut at multiples of the window size; what is left over
is cut into short pieces and dealt to windows by multiway differencing: the
two partial partitions with the largest imbalances are merged so that their
imbalances oppose each other, until one partition of near-equal windows is
left. If a window exceeds the capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import encoded, tokenizer_path

PIECES_TOGETHER = 1024  # pieces that share one partition: padding is at most a window or two for each such batch


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, so that the windows' sums are near equal."""
    n = len(sizes)
    partial: dict[int, np.ndarray] = {}  # sums of each partial partition, largest first, less the smallest
    for i, size in enumerate(sizes.tolist()):
        partial[i] = np.zeros(windows, np.int64)
        partial[i][0] = size if windows > 1 else 0
    spread = [(-int(sums[0]), i) for i, sums in partial.items()]
    heapq.heapify(spread)
    merges = []
    while len(spread) > 1:
        a, b = heapq.heappop(spread)[1], heapq.heappop(spread)[1]
        sums = partial.pop(a) + partial.pop(b)[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        partial[n + len(merges)] = sums - sums[-1]
        heapq.heappush(spread, (-int(sums[0] - sums[-1]), n + len(merges)))
        merges.append((a, b, order))
    places = {n + len(merges) - 1: np.arange(windows)}  # from a partition's slots to final windows
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        slots = np.empty(windows, np.int64)
        slots[order] = places.pop(n + k)
        places[a], places[b] = slots, slots[::-1]
    return np.array([places[i][0] for i in range(n)], np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; no window holds more than ``capacity`` (nor may a piece)."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        if np.bincount(dealt, sizes, windows).max(initial=0) <= capacity:
            return dealt
        windows += 1


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, piece: int = 512, end: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into windows of at most ``capacity`` token ids.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in that window and, if asked for, ``ids`` (little-endian
    unsigned 32-bit). Each document ends with the id ``end``; a null or empty
    text is that id alone. Every id is in exactly one piece. Rows repeated
    under one id, or without an id, are packed like any other.

    Pieces are packed where they are tokenised, so nothing is shuffled, hot
    sources cost nothing, and memory holds one batch of pieces. A rerun task
    reads the same rows and so numbers its windows alike.
    """
    path = tokenizer_path(tokenizer)
    schema = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long{}".format(
        docs.schema["doc_id"].dataType.simpleString(), ", ids binary" * with_ids
    )
    names = [x.split()[0] for x in schema.split(", ")]

    def rows(pieces: list[tuple], sequences: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(sequences, kind="stable")
        sizes = np.array([p[2] for p in pieces], np.int64)[order]
        sequences = sequences[order]
        before = np.cumsum(sizes) - sizes
        new = np.concatenate([[True], sequences[1:] != sequences[:-1]])
        offsets = before - before[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        columns = [list(x) for x in zip(*(pieces[i] for i in order), strict=True)]
        values = [*columns[:5], sequences, offsets, *columns[5:]]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, kinds(), strict=True)], names)

    def kinds() -> list[pa.DataType]:
        return [id_type[0], *[pa.int64()] * 6, *[pa.binary()] * with_ids]

    id_type: list[pa.DataType] = [pa.null()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        full: list[tuple] = []
        short: list[tuple] = []

        def deal(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal next_id
            dealt = fill_windows(np.array([p[2] for p in pieces], np.int64), capacity)
            used, dealt = np.unique(dealt, return_inverse=True)
            out = rows(pieces, dealt + next_id)
            next_id += len(used)
            return out

        for x in batches:
            id_type[0] = x["doc_id"].type
            doc_ids = x["doc_id"].to_pylist()
            for first, last, ids, counts in encoded(x["text"], path, end):
                data, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), 0
                for doc_id, n in zip(doc_ids[first:last], counts.tolist(), strict=True):
                    whole = n - n % capacity
                    for start in [*range(0, whole, capacity), *range(whole, n, piece)]:
                        size = capacity if start < whole else min(piece, n - start)
                        part = data[4 * (at + start) : 4 * (at + start + size)]
                        found = (doc_id, start, size, zlib.crc32(part), n, *[bytes(part)] * with_ids)
                        (full if start < whole else short).append(found)
                    at += n
                    while len(short) >= PIECES_TOGETHER:
                        yield deal(short[:PIECES_TOGETHER])
                        del short[:PIECES_TOGETHER]
                if full:
                    yield rows(full, np.arange(len(full)) + next_id)
                    next_id += len(full)
                    full.clear()
        if short:
            yield deal(short)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
