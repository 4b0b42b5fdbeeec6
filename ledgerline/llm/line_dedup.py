"""Repeated and nearly repeated lines, as an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent. Two sets that
reach the wanted Jaccard similarity must share a word within short prefixes of
that order, so only prefixes are joined. Each set also has a sketch: 128 bits,
of which every word flips one. Sketches differ in no more bits than the sets
differ in words, so lengths, the places of shared words and sketches rule out
nearly all pairs inside the join, before any is written; the rest are compared
in full. Equal sets are first brought together, so copies never meet in pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import NOT_A_WORD, words
from ledgerline.session import new_work_dir, save_stage

RARITY_BUCKETS = 1 << 17  # hashed word counts: the table of frequencies has this size whatever the corpus's
CLASS_BITS = 5  # log2 of a frequency; a token's other bits are its word's hash
KEY_SHIFT = 20  # a prefix holds the upper 44 bits of its tokens; tokens that agree there only add pairs to compare

_DOCUMENT = ["doc_id", "text_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_A_WORD), "")


def _bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit(RARITY_BUCKETS - 1)).cast("int")


def word_order(docs: DataFrame) -> Column:
    """How frequent each bucket of words is in all documents, as a constant array of log2 counts."""
    counts = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(_bucket(F.col("word")).alias("bucket")).count()
    found = counts.toArrow()  # RARITY_BUCKETS rows at most
    classes = np.zeros(RARITY_BUCKETS, dtype="int64")
    classes[found["bucket"].to_numpy()] = np.minimum(np.frexp(found["count"].to_numpy())[1], 2**CLASS_BITS - 1)
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<long>")


def tokens(line: Column, order: Column) -> Column:
    """The distinct words of a line as numbers, rare ones first."""
    low = 63 - CLASS_BITS
    number = lambda w: F.shiftleft(F.get(order, _bucket(w)), low).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 64 - low))
    return F.sort_array(F.array_distinct(F.transform(_words(line), number)))


def _sketch(tokens: Column, half: int) -> Column:
    """64 of a set's 128 bits: each token flips one bit in one of the halves."""
    in_half = lambda t: F.shiftright(t, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half))
    flipped = lambda t: F.call_function("shiftleft", in_half(t), t.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(flipped(t)))


def _similar(pairs: DataFrame, whole: DataFrame, similarity: float) -> DataFrame:
    """The ``later`` sets of the pairs that reach the similarity, as ``line_set``."""
    later, earlier = (whole.select(F.col("line_set").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in ("later", "earlier"))
    common = F.size(F.array_intersect("later_tokens", "earlier_tokens"))
    similar = common >= (F.size("later_tokens") + F.size("earlier_tokens") - common) * similarity - 1e-9
    return pairs.join(earlier, "earlier").join(later, "later").where(similar).select(F.col("later").alias("line_set"))


def removed_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines whose word set is similar to that of an earlier line: ``doc_id``,
    ``text_hash`` and ``removed`` (line numbers from 0) of the documents that have any.

    Earlier means a smaller document id (null last), then a smaller hash of the
    text, then a smaller line number; lines are judged on the input, not on
    what is left. Lines without words are never removed. A document row that
    is repeated whole counts as one document.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "line-dedup")
    order = word_order(docs)
    of_document = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    n = F.size("tokens")
    shortest = lambda size: F.ceil(size * similarity - 1e-9)  # words that any partner shares at least
    lines = save_stage(
        docs.select(*of_document, F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
        .select(*_DOCUMENT, "line_no", tokens(F.col("line"), order).alias("tokens")).where(n > 0)
        .select(
            *_DOCUMENT, "line_no", F.xxhash64("tokens").alias("line_set"), n.alias("n"), _sketch(F.col("tokens"), 0).alias("low"), _sketch(F.col("tokens"), 1).alias("high"),
            F.transform(F.slice("tokens", F.lit(1), (n - shortest(n) + 1).cast("int")), lambda t: F.shiftright(t, KEY_SHIFT)).alias("prefix"),
        ),
        f"{work}/lines",
    )
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash", "line_no")
    sets = lines.groupBy("line_set", "n").agg(F.min(place).alias("first"), F.count("*").alias("copies"), *[F.min(c).alias(c) for c in ("low", "high", "prefix")])

    prefixes = sets.where(F.col("n") >= 1 / (1 - similarity + 1e-9) - 1).select("line_set", "n", "low", "high", F.posexplode("prefix").alias("at", "token"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    shared = F.least("a.at", "b.at") + F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))  # at most
    needed = (F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-9
    differing = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    pairs = save_stage(
        a.join(
            b,
            (F.col("a.token") == F.col("b.token")) & (F.col("a.line_set") < F.col("b.line_set"))
            & (F.col("a.n") >= shortest(F.col("b.n"))) & (F.col("b.n") >= shortest(F.col("a.n"))) & (shared >= needed)
            & (differing <= F.col("a.n") + F.col("b.n") - 2 * needed),
        ).select(F.col("a.line_set").alias("one"), F.col("b.line_set").alias("other")).distinct(),
        f"{work}/pairs",
    )
    wanted = pairs.select(F.explode(F.array("one", "other")).alias("line_set")).distinct()
    places = sets.join(wanted, "line_set", "left_semi").select("line_set", "first")
    by_document = places.groupBy(F.col("first.doc_id").alias("of"), F.col("first.text_hash").alias("of_hash")).agg(F.collect_list(F.struct("line_set", "first")).alias("sets"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    whole = save_stage(
        docs.select(*of_document, "text").join(by_document, same).dropDuplicates(_DOCUMENT)
        .select(_lines(F.col("text")).alias("lines"), F.explode("sets").alias("of"))
        .select("of.line_set", tokens(F.get("lines", F.col("of.first.line_no")), order).alias("tokens")),
        f"{work}/sets",
    )
    one, other = (places.select(F.col("line_set").alias(side), F.col("first").alias(f"{side}_first")) for side in ("one", "other"))
    late = F.col("one_first") > F.col("other_first")
    ordered = save_stage(
        pairs.join(one, "one").join(other, "other")
        .select(F.when(late, F.col("one")).otherwise(F.col("other")).alias("later"), F.when(late, F.col("other")).otherwise(F.col("one")).alias("earlier"), F.least("one_first", "other_first").alias("first")),
        f"{work}/ordered",
    )
    # In a group of near copies nearly every line matches the group's first one, so the other pairs are compared only where that fails.
    first_tried = ordered.groupBy("later").agg(F.min_by("earlier", "first").alias("earlier"))
    matched = save_stage(_similar(first_tried, whole, similarity), f"{work}/matched")
    rest = ordered.select("later", "earlier").join(matched.withColumnRenamed("line_set", "later"), "later", "left_anti")
    later = matched.unionByName(_similar(rest, whole, similarity).distinct()).withColumn("matched", F.lit(True))
    repeated = sets.select("line_set", "first", "copies").join(later, "line_set", "left").where(F.col("matched") | (F.col("copies") > 1))
    gone = lines.select(*_DOCUMENT, "line_no", "line_set").join(repeated, "line_set").where(F.col("matched").isNotNull() | (place != F.col("first")))
    return gone.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def _with_removed(docs: DataFrame, similarity: float) -> DataFrame:
    found = removed_lines(docs, similarity).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "removed")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("of_hash"))
    return rows.join(found, same, "left")


def line_report(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """A row for each document: ``doc_id``, ``n_lines``, ``n_removed`` and ``removed`` (line numbers from 0)."""
    found = removed_lines(docs, similarity).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "removed")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(_lines(F.col("text"))).cast("long").alias("n_lines"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return rows.join(found, same, "left").select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without lines that match earlier ones, with all their columns.

    A document that loses lines and has no word left is dropped; null, empty
    and wordless texts stay as they are.
    """
    text = F.col("row.text")
    left = F.array_join(F.filter(_lines(text), lambda line, i: ~F.array_contains("removed", i)), "\n")
    rows = _with_removed(docs, similarity).select("row", F.when(F.col("removed").isNull(), text).otherwise(left).alias("left"), F.col("removed").isNotNull().alias("changed"))
    rows = rows.where(~F.col("changed") | (F.size(words(F.col("left"))) > 0))
    return rows.select(*[F.col("left").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
