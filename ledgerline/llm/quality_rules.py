"""Rule-based cleaning that judges lines first and documents after.

Pages mix good prose with menus, tables of marks and notices. So each line is
tested by itself: too many punctuation marks, a row of separated menu entries,
or a notice that sites put on every page. Failing lines are removed, and only
a document that loses too much of its text this way is rejected. All rules are
column expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
PUNCTUATION = r"[!-&(-+;-@\[-`{-~]"  # ASCII marks other than full stops, commas, colons, hyphens, slashes and apostrophes
SEPARATOR = r"[|»›•·]"  # between the entries of a menu
NOTICES = (
    r"(?i)\b(?:all rights reserved|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie (?:policy|settings)"
    r"|(?:uses?|accept(?: all)?) cookies|enable javascript|sign up for our newsletter|subscribe to our|skip to (?:main )?content"
    r"|lorem ipsum|click here to|share (?:this )?on (?:facebook|twitter))\b"
)
SHORT_NOTICE = 250  # characters up to which a line that has such a phrase is nothing but a notice


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a run of ``window`` words that the array holds twice or more, all of them counted.

    Runs are compared by 64-bit hash within one text. Only where some repeat
    are they sorted, which brings equal ones together, so time grows with
    n log n and not with all pairs.
    """

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def twice(runs: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(runs, i)["run"] == x["run"], F.lit(False))
        return F.filter(runs, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def runs_of(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, window)]))

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        found = _let(F.sort_array(F.transform(_let(placed, twice), lambda x: x["at"])), covered)
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(found)

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs_of), count)


def good_line(line: Column) -> Column:
    """Whether a line passes all rules. A line without words passes.

    * punctuation: no more than one mark of ``PUNCTUATION`` a word, on average;
    * navigation: fewer than three separators, or fewer than one for every three words;
    * boilerplate: not a notice of up to ``SHORT_NOTICE`` characters.
    """

    def passes(n: Column) -> Column:
        separators = _count(line, SEPARATOR)
        return (_count(line, PUNCTUATION) <= n) & ((separators < 3) | (3 * separators < n))

    unmarked = ~line.rlike(f"{PUNCTUATION}|{SEPARATOR}")  # most lines, which need no counts
    notice = (F.char_length(line) <= SHORT_NOTICE) & line.rlike(NOTICES)
    return (unmarked | _let(F.size(_words(line)), passes)) & ~notice


def rule_report(docs: DataFrame, most_lost: float = 0.3, fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The documents (``doc_id``, ``text``) with their counts, cleaned text and verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``cleaned`` (the text
    without failing lines) and ``kept``. A document fails the base test with
    fewer than ``fewest_words`` words or more than ``most_repeated`` percent of
    them in repeated runs. It is kept if it passes and its failing lines hold
    at most ``most_lost`` of its word characters. A null text has no words and
    fails; repeated rows each give theirs.
    """
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.col("lines"), lambda line: line.rlike(WORD))
    solid = lambda words: F.char_length(F.array_join(words, "")).cast("long")
    counted = (
        docs.select("doc_id", text.alias("text")).select("doc_id", "text", _words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"), solid(F.col("words")).alias("word_chars"),
            _count(F.col("text"), SYMBOL).cast("long").alias("n_symbols"),
            _let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.array_join(F.filter("lines", good_line), "\n").alias("cleaned"),
        )
    )
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = solid(_words(F.col("cleaned"))) >= (1 - most_lost) * F.col("word_chars")
    return counted.select("*", failed.alias("base_failed"), (~failed & left).alias("kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept"
    )


def clean_documents(docs: DataFrame, most_lost: float = 0.3, fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The documents that ``rule_report`` keeps, with all their columns and ``text`` without its failing lines."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # the whole row stands in for the id
    kept = rule_report(rows, most_lost, fewest_words, most_repeated).where("kept")
    return kept.select(*[F.col("cleaned").alias("text") if c == "text" else F.col("doc_id").getField(c).alias(c) for c in docs.columns])
