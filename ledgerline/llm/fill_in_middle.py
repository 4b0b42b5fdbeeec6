"""Fill-in-the-middle training texts, rearranged by Arrow's compute functions.

A text is cut into units (a word with the white space before it) and two
random places among them give a prefix, a middle and a suffix. The output
names the parts with marks and puts the middle last, so a model learns to
write text that fits between two others. A whole batch of texts is cut,
sorted into parts and joined again at once, without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import row_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
_END_OF_UNIT = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
_NOT_IN_TEXT = b"\xff"  # a byte that UTF-8 never uses


def units(texts: pa.Array) -> pa.Array:
    """Each text as a list of units, as bytes: white space with the word after it, or the white space that ends the text."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), _END_OF_UNIT, rb"\1" + _NOT_IN_TEXT + rb"\2")
    lists = pc.split_pattern(marked, _NOT_IN_TEXT)
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar([], lists.type), lists)


def _joined(lists: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """The chosen units of each row in one string; ``counts`` says how many each row has."""
    ends = pc.cumulative_sum(counts)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lists.flatten().filter(chosen)), b"").cast(pa.string())


def three_parts(texts: pa.Array, one: pa.Array, other: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Units of each text, and its parts before, between and after the places ``one`` and ``other``.

    Both are any numbers from 0 up; modulo the number of units and one they
    are how many units stand before each cut.
    """
    lists = units(texts)
    n = pc.list_value_length(lists).cast(pa.int64())
    places = pc.add(n, 1)
    cut = [pc.subtract(x, pc.multiply(pc.divide(x, places), places)) for x in (one, other)]
    first, last = pc.min_element_wise(*cut), pc.max_element_wise(*cut)
    parent = pc.list_parent_indices(lists)
    before = pc.subtract(pc.cumulative_sum(n), n)  # units of all earlier texts
    ordinal = pc.subtract(pa.array(np.arange(len(parent))), before.take(parent))
    in_prefix, in_suffix = pc.less(ordinal, first.take(parent)), pc.greater_equal(ordinal, last.take(parent))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    return (
        n, _joined(lists, in_prefix, first), _joined(lists, in_middle, pc.subtract(last, first)),
        _joined(lists, in_suffix, pc.subtract(n, last)),
    )


def rearranged(docs: DataFrame, seed: int = 42, rate: float = 0.5, suffix_first: float = 0.8) -> DataFrame:
    """A row for each document (``doc_id``, ``text``): ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    A share ``rate`` of the texts is rearranged; of these, a share
    ``suffix_first`` has the form ``spm`` (suffix, prefix, middle) and the
    rest ``psm``. All else is ``plain`` and keeps its text: also empty and
    null texts (as '') and those that contain a mark already. Choices depend
    on ``seed`` and the document's id only, so repeated ids are cut alike and
    a lost task repeats its rows exactly. A null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(MARK) | (chance[2] % 100 >= round(100 * rate))
    form = F.when(plain, "plain").when(chance[3] % 100 < round(100 * suffix_first), "spm").otherwise("psm")
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(batch["text"]):
                x = batch.slice(start, stop - start)
                n, prefix, middle, suffix = three_parts(x["text"], x["one"], x["other"])
                psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
                spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
                untouched = pc.equal(x["form"], "plain")
                output = pc.if_else(untouched, x["text"], pc.if_else(pc.equal(x["form"], "spm"), spm, psm))
                none = pa.scalar(None, pa.int64())
                sizes = [pc.if_else(untouched, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
                yield pa.record_batch([x["doc_id"], n, x["form"], *sizes, output], columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text.alias("text"), form.alias("form"), chance[0].alias("one"), chance[1].alias("other")).mapInArrow(
        cut, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output of ``rearranged`` was made from."""

    @F.arrow_udf("string")
    def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        plain = pc.equal(forms, "plain")
        parts = pc.split_pattern_regex(pc.if_else(plain, PREFIX + SUFFIX + MIDDLE, outputs), MARK)
        one, two, middle = (pc.list_element(parts, i) for i in (1, 2, 3))
        psm = pc.equal(forms, "psm")
        text = pc.binary_join_element_wise(pc.if_else(psm, one, two), middle, pc.if_else(psm, two, one), "")
        return pc.if_else(plain, outputs, text)

    return rebuild(output, form)
