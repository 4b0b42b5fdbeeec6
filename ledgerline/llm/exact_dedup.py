"""Exact duplicates through counting quotient filters.

Every partition counts its texts' 64-bit fingerprints in a quotient filter:
the leading bits choose a block, the rest is kept as sorted remainders with
counts. Blocks of all partitions merge without loss, since merging sorted
remainders adds up counts. Fingerprints with a merged count above one are
candidates; only their rows are compared by the digest and length of the
whole text's bytes, so two texts that share a fingerprint stay apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

BLOCK_ROWS = 1 << 16  # fingerprints that a merged block holds on average


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def partition_filters(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """One row for each partition and block: ``block``, ``remainders`` (sorted) and their ``counts``."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for x in batches:
            new = x["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            seen, counts = add_up(np.concatenate([seen, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        blocks = seen >> shift if quotient_bits else np.zeros(len(seen), np.uint64)
        keys, starts = np.unique(blocks, return_index=True)
        remainders = seen & np.uint64(2 ** (64 - quotient_bits) - 1)
        for some in np.split(np.arange(len(keys)), range(4096, len(keys), 4096)):
            if len(some):
                ends = [*starts[1:], len(seen)]
                yield pa.record_batch(
                    [
                        pa.array(keys[some].astype(np.int64)),
                        pa.array([remainders[starts[i] : ends[i]].tobytes() for i in some], pa.binary()),
                        pa.array([counts[starts[i] : ends[i]].tobytes() for i in some], pa.binary()),
                    ],
                    ["block", "remainders", "counts"],
                )

    return prints.select("fingerprint").mapInArrow(build, "block long, remainders binary, counts binary")


def add_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the partitions' blocks and return each ``fingerprint`` counted more than once."""

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for x in parts:
            values = np.frombuffer(b"".join(x["remainders"].to_pylist()), np.uint64)
            more = np.frombuffer(b"".join(x["counts"].to_pylist()), np.int64)
            seen, counts = add_up(np.concatenate([seen, values]), np.concatenate([counts, more]))
        block = np.uint64(key[0].as_py() << (64 - quotient_bits)) if quotient_bits else np.uint64(0)
        found = (seen[counts > 1] | block).view(np.int64)
        yield pa.record_batch([pa.array(found)], ["fingerprint"])

    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """A row for each document (``doc_id``, ``text``): which copy of its text stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. White space counts as
    ``normalised`` says; null and empty texts are equal. Exactly one row of a
    group is kept: of rows that repeat the smallest id, one. Null ids come
    last, so such a row stays only where no equal text has an id.
    """
    checkpoint_root(docs.sparkSession)  # local sessions may have no checkpoint folder yet
    text = normalised(F.col("text"))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
        .withColumn("fingerprint", F.xxhash64("digest"))
        .checkpoint()  # a few bytes per document, read three times; row numbers stay as they are
    )
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / BLOCK_ROWS)))
    repeated = repeated_fingerprints(partition_filters(rows, bits), bits)
    candidates = rows.join(repeated, "fingerprint", "left_semi")
    first = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")
    groups = (
        candidates.groupBy("digest", "n_bytes").agg(F.min(first).alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    joined = rows.join(groups, ["digest", "n_bytes"], "left")
    alone = F.col("first").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
