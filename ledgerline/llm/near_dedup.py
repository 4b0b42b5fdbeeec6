"""Near duplicates by order-aware MinHash and banded alignment.

Every run of five words is labelled with how often it has occurred before in
its text. For each of several hash functions the two smallest labelled runs
are taken and kept in text order; their hash is a signature. Unlike plain
MinHash it reacts to the order and number of passages, as an edit distance
does. Texts that share a signature are compared with one member of that
group by a banded alignment of their words. At first each text has one such
pair, which brings most members of a large group together; then only texts
that are not in one group yet are compared.

A passage that many texts carry gives them signatures in common and may hide
closer copies among them. So a text that differs from the one it was compared
with gets new signatures from the runs that only it has of the two, and is
compared with texts that share one, until no new pair comes up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.text_arrays import TextBlock, mix, row_slices
from ledgerline.session import new_work_dir, save_stage

SHINGLE = 5
DIGEST = "__text_digest"
FIRST_SIGNATURES = 4  # give each text one pair; all signatures then pair only texts that are not in one group yet
PAIRS_AT_ONCE = 128  # whose words a Python process holds as arrays
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64(2**64 - 1)


def signatures(words: np.ndarray, counts: np.ndarray, functions: int) -> np.ndarray:
    """(documents with words, 2 * functions) signatures: one for each hash function,
    and one for each two functions in a row, which only closer texts share."""
    counts = counts[counts > 0]
    runs = np.maximum(counts - SHINGLE + 1, 1)  # a shorter text is one run
    row = np.repeat(np.arange(len(counts)), runs)
    begins = np.cumsum(runs) - runs
    first = np.arange(len(row)) - begins[row] + (np.cumsum(counts) - counts)[row]
    ends = np.cumsum(counts)[row]
    value = np.zeros(len(row), np.uint64)
    for i in range(SHINGLE):
        at = first + i
        value = mix(value + np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(i)))
    same = mix(value + row.astype(np.uint64) * _STEP)
    order = np.argsort(same, kind="stable")
    new = np.concatenate([[True], same[order[1:]] != same[order[:-1]]])
    nth = np.empty(len(row), np.uint64)
    nth[order] = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    label = mix(value + nth * _STEP)

    def smallest(hashed: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(hashed == np.repeat(np.minimum.reduceat(hashed, begins), runs))
        return at[np.searchsorted(at, begins)]

    found = np.empty((len(counts), 2 * functions), np.uint64)
    for f in range(functions):
        hashed = (label ^ mix(np.uint64([f + 1]) * _STEP)) * np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(32)
        one = smallest(hashed)
        hashed[one] = _MOST
        two = smallest(hashed)
        found[:, f] = mix(label[np.minimum(one, two)] * np.uint64(3) + mix(label[np.maximum(one, two)] + np.uint64(f)))
    found[:, functions:] = mix(found[:, :functions] * np.uint64(5) + np.roll(found[:, :functions], 1, axis=1))
    return found


def own_signatures(text: np.ndarray, other: np.ndarray, functions: int) -> np.ndarray:
    """For each hash function the smallest of the text's word runs that the other text lacks."""

    def runs(words: np.ndarray) -> np.ndarray:
        value = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for i in range(SHINGLE):
            value = mix(value + words[i : i + len(value)].astype(np.uint64))
        return value

    own = np.setdiff1d(runs(text), runs(other))
    if not len(own):
        return own
    salts = mix(np.arange(1, functions + 1, dtype=np.uint64) * _STEP)
    return np.array([mix(own ^ salt).min() for salt in salts])


def within_band(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distances of word sequences, right where at most ``band`` and larger than it elsewhere.

    All pairs advance together, a word of the first text at a time; a row holds
    the distances to the second text's prefixes within the band.
    """
    n = np.array([len(a) for a, _ in pairs])
    m = np.array([len(b) for _, b in pairs])
    width, rows = 2 * band + 1, int(n.max(initial=0))
    left = np.full((len(pairs), rows), -1, np.int64)
    right = np.full((len(pairs), rows + width + 1), -2, np.int64)
    for i, (a, b) in enumerate(pairs):
        left[i, : len(a)] = a
        right[i, band : band + len(b)] = b[: rows + width + 1 - band]
    far, place = np.int32(2**29), np.arange(width, dtype=np.int32)
    cost = np.where(place >= band, place - band, far).astype(np.int32) * np.ones((len(pairs), 1), np.int32)
    out = np.full(len(pairs), far)
    reach = np.abs(m - n) <= band

    def finish(row: int) -> None:
        done = np.flatnonzero((n == row) & reach)
        out[done] = cost[done, (m - n)[done] + band]

    finish(0)
    for i in range(rows):
        step = cost + (right[:, i : i + width] != left[:, i : i + 1])
        if i < band:
            step[:, : band - i] = far
            step[:, band - i - 1] = i + 1  # the second text's empty prefix
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        cost = np.minimum.accumulate(step - place, axis=1) + place
        finish(i + 1)
    return out


def anchored_distance(a: np.ndarray, b: np.ndarray) -> int:
    """An upper bound of the edit distance, exact for edits that stand apart: runs of three
    words that occur once in each text are matched, and all between them is replaced."""
    if min(len(a), len(b)) < 3:
        return max(len(a), len(b))
    runs = [x[:-2] * 1_000_003 + x[1:-1] * 8_191 + x[2:] for x in (a, b)]
    (one, at_a, n_a), (other, at_b, n_b) = (np.unique(x, return_index=True, return_counts=True) for x in runs)
    _, i, j = np.intersect1d(one[n_a == 1], other[n_b == 1], assume_unique=True, return_indices=True)
    i, j = at_a[n_a == 1][i], at_b[n_b == 1][j]
    i, j = i[np.argsort(i)], j[np.argsort(i)]
    same = a[i] == b[j]
    same &= (a[i + 1] == b[j + 1]) & (a[i + 2] == b[j + 2])
    i, j = i[same], j[same]
    if not len(i):
        return max(len(a), len(b))
    rising = np.concatenate([[True], j[1:] > np.maximum.accumulate(j)[:-1]])
    i, j = i[rising], j[rising]
    di, dj = np.diff(np.append(i, len(a))), np.diff(np.append(j, len(b)))
    return int(max(i[0], j[0]) + (np.maximum(di, dj) - np.minimum(3, np.minimum(di, dj))).sum())


def similar(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """Whether each pair's edit distance is at most (1 - similarity) of the longer text's words."""
    out, open_pairs = np.zeros(len(pairs), bool), []
    for i, (a, b) in enumerate(pairs):
        allowed = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
        if abs(len(a) - len(b)) > allowed:
            continue
        if anchored_distance(a, b) <= allowed:
            out[i] = True
            continue
        values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
        shared = np.minimum(np.bincount(which[: len(a)], minlength=len(values)), np.bincount(which[len(a) :], minlength=len(values))).sum()
        if max(len(a), len(b)) - shared > allowed:  # each word without a partner costs an edit
            continue
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[:short] != b[:short])
        head = int(differ[0]) if len(differ) else short
        a, b = a[head:], b[head:]
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
        tail = int(differ[0]) if len(differ) else short
        open_pairs.append((allowed, i, a[: len(a) - tail], b[: len(b) - tail]))
    limit = 8  # the band widens only for pairs that need it
    while open_pairs:
        left = []
        open_pairs.sort(key=lambda p: (min(limit, p[0]), len(p[2])))
        while open_pairs:
            band = max(1, min(limit, open_pairs[-1][0]))
            size = max(1, min(256, 2_000_000 // (2 * band + 2 + len(open_pairs[-1][2]))))
            some, open_pairs = open_pairs[-size:], open_pairs[:-size]
            found = within_band([(a, b) for _, _, a, b in some], band)
            for distance, pair in zip(found.tolist(), some, strict=True):
                if distance <= band:
                    out[pair[1]] = distance <= pair[0]
                elif band < pair[0]:
                    left.append(pair)
        open_pairs, limit = left, 4 * limit
    return out


def near_duplicates(docs: DataFrame, similarity: float = 0.8, functions: int = 24) -> DataFrame:
    """A row for each document (``doc_id``, ``text``): ``doc_id``, ``text_digest``,
    ``group_id`` (the smallest id of its group, nulls last), ``group_size`` and ``kept``.

    Texts are linked when at most a fifth (for 0.8) of the longer one's words
    must be edited; linked texts form a group. Equal texts are one node, so a
    large group of copies costs no pairs. Signatures are random: of texts that
    share half their word runs about one in a thousand is missed with 24
    functions, fewer the closer they are. Where most of a text is a passage
    that many others carry, the runs outside it count: if two such texts share
    a tenth of these, about one pair in twelve is missed, at a third hardly any. Texts without words are never
    duplicates. One row of each group is kept, also where rows repeat its smallest id.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-dedup")
    key = F.unhex(F.md5("text")).alias("text_digest")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for start, stop in row_slices(x["text"], 1 << 20):
                words, counts = TextBlock(x["text"][start:stop]).words()
                some = np.flatnonzero(counts)
                if len(some):
                    found = signatures(words, counts, functions)
                    parts = np.split(words.astype(np.uint32), np.cumsum(counts[some])[:-1])
                    offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * found.shape[1])
                    yield pa.record_batch(
                        [
                            x["doc_id"][start:stop].take(pa.array(some)), x["text_digest"][start:stop].take(pa.array(some)),
                            pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1).view(np.int64))),
                            pa.array([p.tobytes() for p in parts], pa.binary()),
                        ],
                        ["doc_id", "text_digest", "signatures", "words"],
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketched = docs.select("doc_id", key, "text").mapInArrow(sketch, f"doc_id {id_type}, text_digest binary, signatures array<long>, words binary")
    texts = save_stage(sketched.withColumn("row", F.monotonically_increasing_id()), f"{work}/texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in (b.slice(i, PAIRS_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAIRS_AT_ONCE)):
            both = [tuple(np.frombuffer(v, np.uint32).astype(np.int64) for v in p) for p in zip(x["one"].to_pylist(), x["other"].to_pylist(), strict=True)]
            linked = similar(both, similarity)
            again = [own_signatures(b, a, functions).view(np.int64) if more and not same else None for (a, b), more, same in zip(both, x["more"].to_pylist(), linked, strict=True)]
            yield pa.record_batch([x["a"], x["b"], pa.array(linked, pa.bool_()), pa.array(again, pa.list_(pa.int64()))], ["a", "b", "linked", "signatures"])

    # Equal texts are one node, named by the number of one of their written rows.
    named = texts.groupBy("text_digest").agg(F.min("row").alias("id"), F.first("signatures").alias("signatures"), F.first(F.expr("octet_length(words) div 4")).alias("n"))
    nodes = save_stage(named, f"{work}/nodes")
    roots = nodes.select("id", F.col("id").alias("root"))

    def regroup(judged: DataFrame) -> DataFrame:
        found = components(judged.where("linked").select("a", "b").union(roots.where("id != root").select("id", "root"))).select(F.col("node").alias("id"), F.col("root").alias("lowest"))
        return roots.join(found, "id", "left").select("id", F.coalesce("lowest", "root").alias("root"))

    sketches, step, verdicts = nodes.select("id", F.slice("signatures", 1, FIRST_SIGNATURES).alias("signatures")), 0, []
    while True:
        known = nodes.select("id", "n").join(roots, "id")
        shared = sketches.join(known, "id").select("id", "root", "n", F.explode("signatures").alias("signature"))
        centres = shared.groupBy("signature").agg(F.min("id").alias("a"), F.min("root").alias("low"), F.max("root").alias("high"), (F.count("*") > 2).alias("more")).where("low != high")
        centres = centres.select("signature", "a", "more").join(known.select(F.col("id").alias("a"), F.col("root").alias("a_root"), F.col("n").alias("a_n")), "a")
        alike = F.abs(F.col("n") - F.col("a_n")) <= F.greatest("n", "a_n") * (1 - similarity) + 1e-9  # each surplus word costs an edit
        pairs = shared.join(centres, "signature").where(F.col("root") != F.col("a_root"))
        if step == 0:
            pairs = pairs.where(alike).groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a"), F.lit(False).alias("more"))
        else:  # a text of another length is no copy, but needs signatures of its own if others share this one
            pairs = pairs.where(alike | F.col("more")).groupBy("a", F.col("id").alias("b")).agg(F.max("more").alias("more"))
        if step > 1:
            pairs = pairs.join(spark.read.parquet(*verdicts[1:]).select("a", "b"), ["a", "b"], "left_anti")
        pairs = save_stage(pairs, f"{work}/pairs-{step}")
        if step > 1 and pairs.isEmpty():
            break
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        bodies = texts.select("row", "words").join(wanted, "row", "left_semi")
        bodied = pairs.join(bodies.select(F.col("row").alias("a"), F.col("words").alias("one")), "a").join(
            bodies.select(F.col("row").alias("b"), F.col("words").alias("other")), "b"
        )
        verdicts.append(f"{work}/verdicts-{step}")
        judged = save_stage(bodied.select("a", "b", "more", "one", "other").mapInArrow(verify, "a long, b long, linked boolean, signatures array<long>"), verdicts[-1])
        if step < 2:  # later rounds find few links, which are joined to the groups once at the end
            roots = save_stage(regroup(judged), f"{work}/roots-{step}")
        sketches = nodes.select("id", "signatures") if step == 0 else judged.select(F.col("b").alias("id"), F.explode("signatures").alias("s")).distinct().select("id", F.array("s").alias("signatures"))
        step += 1
    if step > 2:
        roots = regroup(spark.read.parquet(*verdicts[2:]))
    roots = nodes.select("text_digest", "id").join(roots, "id").select("text_digest", "root")

    grouped = texts.select("doc_id", "text_digest").join(roots, "text_digest")
    first = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id")
    groups = grouped.groupBy("root").agg(F.min(first).alias("first"), F.count("*").alias("size")).where("size > 1")
    member = grouped.select("text_digest", "root").distinct().join(groups, "root").select(F.col("text_digest").alias("of"), "root", "first", "size")
    alone = F.col("size").isNull()
    rows = docs.select("doc_id", key).join(member, F.col("text_digest") == F.col("of"), "left")
    same_id = Window.partitionBy("doc_id", F.coalesce("root", F.xxhash64("text_digest"))).orderBy("text_digest")  # one row, unless ids repeat
    return rows.withColumn("nth", F.row_number().over(same_id)).select(
        "doc_id", "text_digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("nth") == 1))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``."""
    judged = near_duplicates(docs, similarity).where("group_size > 1").groupBy("doc_id", "text_digest").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    special = save_stage(judged.where("NOT kept OR rows > 1"), new_work_dir(docs.sparkSession, "near-dedup-judged")).select(F.col("doc_id").alias("of"), F.col("text_digest").alias("of_digest"), "kept")
    digest = F.unhex(F.md5(docs["text"]))
    same = docs["doc_id"].eqNullSafe(special["of"]) & (digest == special["of_digest"])
    repeated = docs.withColumn(DIGEST, digest)
    once = special.where("kept")
    repeated = repeated.join(once, repeated["doc_id"].eqNullSafe(once["of"]) & (repeated[DIGEST] == once["of_digest"]), "left_semi")
    return docs.join(special, same, "left_anti").unionByName(repeated.dropDuplicates(["doc_id", DIGEST]).drop(DIGEST))
