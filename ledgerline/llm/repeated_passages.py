"""Removal of long byte strings that occurred before, by suffix sorting.

Suffixes are sorted by the difference-cover algorithm: triples at two of
three places are sorted and named, the names are sorted by recursion, the
remaining suffixes follow from them and are merged in. In that order equal
strings are neighbours, so comparing neighbours' first bytes finds them all.

To distribute it, each start of a string is keyed by the smallest hash among
the string's own 32-byte runs. Equal strings have equal keys, so each key's
passages can be sorted apart from all others, and passages whose key occurs
only once need no sorting at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import TextBlock, mix, row_slices
from ledgerline.session import new_work_dir

RUN = 32
SORTED_TOGETHER = 1 << 20  # bytes of passages that one suffix sort takes, on average
_LIMIT = 1 << 20  # names and ranks below this fit three to a 64-bit value


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of small non-negative numbers, sorted."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    base = int(s.max()) + 1
    _, names = np.unique((s[sample] * base + s[sample + 1]) * base + s[sample + 2], return_inverse=True)
    if names.max() + 1 < len(sample):
        order = suffix_order(names)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    many = len(sample) + 2
    first = lambda at: s[at] * many + rank[at + 1]
    second = lambda at: (s[at] * base + s[at + 1]) * many + rank[at + 2]
    zeros = zeros[np.argsort(first(zeros), kind="stable")]
    before = np.searchsorted(np.sort(first(ones)), first(zeros)) + np.searchsorted(np.sort(second(twos)), second(zeros))
    merged = np.full(len(sample) + len(zeros), -1, np.int64)
    merged[before + np.arange(len(zeros))] = zeros
    merged[merged < 0] = sample[np.argsort(names)]
    return merged[merged < n]


def seen_before(passages: list[bytes], starts: np.ndarray, priority: np.ndarray, length: int) -> np.ndarray:
    """For each start (a place in the joined passages), whether an equal string of ``length``
    bytes starts at one with a smaller priority."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    number = np.full(len(data), -1, np.int64)
    number[starts] = np.arange(len(starts))
    if len(data) < _LIMIT:
        order = suffix_order(data)
        order = number[order[number[order] >= 0]]
        at = starts[order]
        same = np.ones(len(at) - 1, bool)
        for i in range(length):
            left = np.flatnonzero(same)
            same[left] = data[at[left] + i] == data[at[left + 1] + i]
    else:  # a frequent key: too long for one suffix sort, so its strings are sorted as they are
        strings = np.lib.stride_tricks.sliding_window_view(data, length)
        which, used = np.empty(len(starts), np.int64), 0
        for byte in np.unique(data[starts]):  # equal strings start alike, so memory holds a share at a time
            some = np.flatnonzero(data[starts] == byte)
            found, names = np.unique(strings[starts[some]].view(f"V{length}").ravel(), return_inverse=True)
            which[some], used = names + used, used + len(found)
        order = np.argsort(which, kind="stable")
        same = which[order[1:]] == which[order[:-1]]
    begins = np.flatnonzero(np.concatenate([[True], ~same]))
    lowest = np.minimum.reduceat(priority[order], begins)
    out = np.empty(len(starts), bool)
    out[order] = priority[order] > np.repeat(lowest, np.diff(np.append(begins, len(order))))
    return out


def keyed_runs(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring starts with one key: row, first start, last start (in the row), key,
    and whether the run may hold equal strings itself."""
    value, step = mix(block.data.astype(np.uint64) + np.uint64(1)), 1
    while step < RUN:
        value = value[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * step) + value[step:]
        value ^= value >> np.uint64(29)
        step *= 2
    lowest, span, window = value, 1, length - RUN + 1
    while 2 * span <= window:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    lowest = np.minimum(lowest[: len(lowest) - (window - span)], lowest[window - span :])
    counts = np.maximum(block.sizes - length + 1, 0)
    row = np.repeat(np.arange(block.n), counts)
    start = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    at = block.starts[row] + start
    key = lowest[at]
    joined = (row[1:] == row[:-1]) & (key[1:] == key[:-1])
    begins = np.flatnonzero(np.concatenate([[True], ~joined])) if len(row) else np.zeros(0, np.int64)
    ends = np.append(begins[1:], len(row)) - 1
    again = np.concatenate([joined, [False]]) & (value[at] == key) if len(row) else np.zeros(0, bool)
    inner = np.maximum.reduceat(again, begins) if len(begins) else again
    return row[begins], start[begins], start[ends[: len(begins)]], key[begins].view(np.int64), inner


def _blocks(x: pa.RecordBatch) -> Iterator[tuple[int, TextBlock]]:
    for first, last in row_slices(x["text"], 2 << 20):
        yield first, TextBlock(x["text"][first:last])


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of starts whose strings occurred before: ``text_digest``, ``first``, ``last``.

    ``texts`` has ``doc_id``, ``text`` and ``text_digest``. Of equal texts only
    the first takes part.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for first, block in _blocks(x):
                row, _, _, key, inner = keyed_runs(block, length)
                order = np.lexsort((key, row))
                twice = np.zeros(len(row), bool)
                twice[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
                yield pa.record_batch([x["text_digest"].take(pa.array(row + first)), pa.array(key), pa.array(inner | twice)], ["text_digest", "key", "inner"])

    found = texts.mapInArrow(keys, "text_digest long, key long, inner boolean")
    shared = found.groupBy("key").agg(F.min("text_digest").alias("a"), F.max("text_digest").alias("b"), F.max("inner").alias("inner")).where("a != b or inner").select("key")
    wanted = found.select("text_digest", "key").join(shared, "key").groupBy("text_digest").agg(F.collect_set("key").alias("keys"))
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id")
    firsts = texts.groupBy("text_digest").agg(F.min(order).alias("of"))
    work = new_work_dir(texts.sparkSession, "repeated-passages")
    wanted.join(firsts, "text_digest").write.parquet(work)
    wanted = texts.sparkSession.read.parquet(work)
    n_runs = wanted.agg(F.sum(F.size("keys"))).first()[0] or 0
    buckets = 1 + n_runs * (length + RUN) // SORTED_TOGETHER

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for first, block in _blocks(x):
                row, start, last, key, _ = keyed_runs(block, length)
                bounds = np.searchsorted(row, np.arange(block.n + 1))
                use = np.concatenate([np.isin(key[a:b], x["keys"][first + i].values.to_numpy()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))])
                row, start, last, key = row[use], start[use], last[use], key[use]
                at, data = block.starts[row], block.data.tobytes()
                bodies = [data[a:b] for a, b in zip((at + start).tolist(), (at + last + length).tolist(), strict=True)]
                take = pa.array(row + first)
                yield pa.record_batch(
                    [pa.array(mix(key.view(np.uint64)).astype(np.int64) % buckets), x["doc_id"].take(take), x["text_digest"].take(take), pa.array(start), pa.array(bodies, pa.binary())],
                    ["bucket", "doc_id", "text_digest", "start", "passage"],
                )

    def compare(table: pa.Table) -> pa.Table:
        places = np.stack([table["text_digest"].to_numpy(), table["start"].to_numpy()], axis=1)
        table = table.take(np.unique(places, axis=0, return_index=True)[1])  # rows repeated whole give theirs twice
        digest, start = table["text_digest"].to_numpy(), table["start"].to_numpy()
        length_of = pc.binary_length(table["passage"]).to_numpy()
        doc_id = table["doc_id"].to_numpy(zero_copy_only=False)
        order = np.lexsort((start, digest, np.nan_to_num(doc_id), table["doc_id"].is_null().to_numpy()))
        text = table["passage"].combine_chunks().dictionary_encode().indices.to_numpy()
        new = np.zeros(len(start), bool)
        new[order[np.unique(text[order], return_index=True)[1]]] = True  # the first of equal passages; in others every string occurred before
        equal = pa.table({"text_digest": digest[~new], "first": start[~new], "last": (start + length_of - length)[~new]})
        priority = np.empty(len(start), np.int64)
        priority[order] = np.arange(len(start))
        digest, start, order = digest[new], start[new], np.argsort(priority[new])
        bodies = table["passage"].filter(pa.array(new)).to_pylist()
        sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
        counts = sizes - length + 1
        which = np.repeat(np.arange(len(bodies)), counts)
        offset = np.arange(len(which)) - (np.cumsum(counts) - counts)[which]
        place = np.empty(len(bodies), np.int64)
        place[order] = np.cumsum(counts[order]) - counts[order]
        gone = seen_before(bodies, (np.cumsum(sizes) - sizes)[which] + offset, place[which] + offset, length)
        which, offset = which[gone], offset[gone]
        new = np.ones(len(which), bool)
        new[1:] = (which[1:] != which[:-1]) | (offset[1:] != offset[:-1] + 1)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(which))[: len(begins)] - 1
        of = which[begins]
        return pa.concat_tables([equal, pa.table({"text_digest": digest[of], "first": start[of] + offset[begins], "last": start[of] + offset[ends]})])

    chosen = texts.join(wanted, "text_digest").where(F.col("doc_id").eqNullSafe(F.col("of.doc_id"))).select("doc_id", "text", "text_digest", "keys")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    cut = chosen.mapInArrow(passages, f"bucket long, doc_id {id_type}, text_digest long, start long, passage binary")
    return cut.groupBy("bucket").applyInArrow(compare, "text_digest long, first long, last long")


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """A row for each document (``doc_id``, ``text``) without the bytes of earlier strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id (null last), or before it in the
    same one; strings never cross documents and are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes). Null and empty texts have no
    bytes. Rows that repeat a text under one id count as one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_digest", F.xxhash64("text"))
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id")
    stretches = repeated_starts(texts, length).groupBy("text_digest").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    firsts = texts.groupBy("text_digest").agg(F.min(order).alias("of")).join(stretches, "text_digest", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            out = []
            for text, copy, found in zip(x["text"].cast(pa.binary()).to_pylist(), x["copy"].to_pylist(), x["stretches"].to_pylist(), strict=True):
                spans: list[list[int]] = []
                whole = [{"first": 0, "last": len(text) - length}] if copy and len(text) >= length else []
                for s in whole or sorted(found or [], key=lambda s: s["first"]):
                    if spans and s["first"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], s["last"] + length)
                    else:
                        spans.append([s["first"], s["last"] + length])
                edges = [0, *(e for span in spans for e in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(text), len(text) - len(kept), len(spans), kept))
            columns = [list(c) for c in zip(*out, strict=True)] if out else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([x["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.join(firsts, "text_digest").select("doc_id", "text", (~F.col("doc_id").eqNullSafe(F.col("of.doc_id"))).alias("copy"), "stretches")
    return rows.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
