"""Benchmark passages in documents, as a prefix-filtered set join.

Every run of ``window`` words of a benchmark item is a set to be contained
whole, so its prefix is one word: the one that is rarest in the corpus. Only
document words equal to such a word are looked at, and of those only where
the window fits around them; there the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import words

BROADCAST_ROWS = 200_000  # windows of benchmark items up to which they are sent to every executor


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """Distinct (``item_id`` as text, ``window`` as an array of words); an item with fewer words is one window."""
    item = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return item.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), window).alias("window")).distinct()


def _sent(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def _key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents in which some window occurs: ``doc_id``, ``text_hash``, ``hits``
    (array of the places of all words inside an occurrence, from 1) and
    ``items`` (sorted array of item ids as text)."""
    windows = item_windows(items, window)
    n_rows = windows.count()  # benchmarks are small; beyond the bound, the joins below shuffle instead
    wanted = windows.select(F.explode("window").alias("word")).distinct()
    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    seen = spoken.join(_sent(wanted, n_rows), "word").groupBy("word").count()
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "word"))
    rarest = (
        placed.join(_sent(seen, n_rows), "word")  # a window with a word that no document has can't occur
        .groupBy("window").agg(F.min(F.struct("count", "word", "place")).alias("least"), F.count("*").alias("found"))
        .where(F.col("found") == F.size("window"))
        .select(F.col("least.word").alias("rare"), F.col("least.place").alias("place"), "window", F.size("window").alias("length"))
    )
    texts = docs.select(*_key(), words(F.col("text")).alias("words"))
    if n_rows <= BROADCAST_ROWS:
        each = texts.select("*", F.posexplode("words").alias("at", "word")).withColumn("before", F.col("at"))
    else:  # rows that are shuffled carry the words around theirs, not the whole text's
        begin = F.greatest(F.col("at") + 2 - window, F.lit(1))
        each = texts.select("*", F.posexplode("words").alias("at", "word")).select(
            "doc_id", "text_hash", "at", "word", F.slice("words", begin, 2 * window - 1).alias("words"), (F.col("at") + 1 - begin).alias("before")
        )
    start = F.col("before") - F.col("place")  # words before the window
    fits = (F.col("word") == F.col("rare")) & (start >= 0) & (start + F.col("length") <= F.size("words"))
    matches = each.join(_sent(rarest, n_rows), fits & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window")))
    first = F.col("at") - F.col("place") + 1
    per_document = matches.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct(first.alias("a"), (first + F.col("length") - 1).alias("b"))).alias("spans"), F.collect_set("window").alias("windows")
    )
    hits = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["a"], s["b"]))))
    named = (
        per_document.select("doc_id", "text_hash", F.explode("windows").alias("window")).join(_sent(windows, n_rows), "window")
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    return per_document.join(named, same).select("doc_id", "text_hash", hits.alias("hits"), "items")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """A row for each document (``doc_id``, ``text``): ``n_words``, ``hits`` and ``items``.

    Null and empty texts have no words and no hits. Rows that repeat an id
    are told apart by their texts; repeated rows each give their own row.
    """
    found = passages(docs, items, window).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "hits", "items")
    rows = docs.select(*_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    found = passages(docs, items, window).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, "left_anti")
