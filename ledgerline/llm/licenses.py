"""Licence statements in texts, found by conditional compression.

A passage that mentions a licence is compressed alone and once with each
known licence's full text and wordings as a raw dictionary. The licence that
shrinks it most explains it best. Since licences share much of their wording,
a licence is confirmed only where a statement of it, or its full text, stands
there word by word. All licences are tried for that, as a passage may state
several. A full text may be cut off by the document's start or end, and names
its own holders, but no other word of it may differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.license_texts import FULL_TEXTS

# Statements, standard headers and titles, by SPDX identifier.
WORDINGS = {
    "AGPL-3.0": [
        "the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "CC0 1.0 Universal"],
    "EPL-2.0": ["the terms of the Eclipse Public License 2.0", "the terms of the Eclipse Public License v2.0", "Eclipse Public License - v 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "the GNU General Public License as published by the Free Software Foundation; either version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "the GNU General Public License as published by the Free Software Foundation, either version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "ISC": ["Licensed under the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["the GNU Lesser General Public License as published by the Free Software Foundation; either version 3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
MENTION = r"(?i)\blicen[sc]e|hereby\W+granted\W+free\W+of\W+charge|\bcopyright\W+holder|fee\W+is\W+hereby\W+granted|\bCC0\b|unencumbered\W+software|redistributions\W+in\W+binary\W+form|software\W+is\W+provided"
_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_COMMENT = re.compile(r"(?im)^[ \t]*(?:dnl|rem)\b")  # words that open a comment line; other comment marks are not words
FILLED_IN = 15  # words at most that a project puts in one place of a full text
OPENING = 4  # words by which a full text is found
BEFORE, AFTER = 200, 400  # characters that a passage has before the first and after the last mention, across line ends


def passages(text: str, whole: list[tuple[int, int]] = ()) -> Iterator[tuple[int, str]]:
    """(start, passage) for mentions of licences and the ``whole`` (start, end) of full texts; those close together share a passage."""
    start = stop = -1
    around = [(max(m.start() - BEFORE, 0), min(m.end() + AFTER, len(text))) for m in re.finditer(MENTION, text)]
    for a, b in sorted([*around, *whole]):
        if a > stop:
            if stop >= 0:
                yield start, text[start:stop]
            start = a
        stop = max(stop, b)
    if stop >= 0:
        yield start, text[start:stop]


@lru_cache(maxsize=1)
def _compressors():
    import zstandard

    return zstandard.ZstdCompressor(), {
        name: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict("".join(plain(x) for x in [*FULL_TEXTS.get(name, []), *texts]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        for name, texts in WORDINGS.items()
    }


def words_of(text: str) -> list[str]:
    """The text's words in small letters, without line ends and comment marks."""
    return _WORD.findall(_COMMENT.sub("", text).lower())


def plain(text: str) -> str:
    """The text's words, each between two spaces."""
    return f" {' '.join(words_of(text))} "


def differences(wording: str, passage: str) -> int:
    """Words missing from, added to or changed in the passage's stretch closest to the wording."""
    a, b = words_of(wording), words_of(passage)
    found = [m for m in SequenceMatcher(None, b, a, autojunk=False).get_matching_blocks() if m.size]
    if not found:
        return len(a)
    same = sum(m.size for m in found)
    return len(a) - same + (found[-1].a + found[-1].size - found[0].a - same)


@lru_cache(maxsize=1)
def _plain_wordings() -> list[tuple[str, str]]:
    return [(name, plain(wording)) for name, texts in WORDINGS.items() for wording in texts]


@lru_cache(maxsize=1)
def _templates() -> list[tuple[str, list[str | None]]]:
    """Words of each full text, None where a project fills some in; numbers of clauses are left out."""
    def template(text: str) -> list[str | None]:
        parts = [[w for w in words_of(part) if not (len(w) == 1 and w.isdigit())] for part in text.split("{}")]
        return [w for i, part in enumerate(parts) for w in ([None] if i else []) + part]

    return [(name, template(text)) for name, texts in FULL_TEXTS.items() for text in texts]


def _end_of(template: list[str | None], words: list[str], at: int) -> int | None:
    """Where ``template`` or the document ends, if ``words`` follow it from ``at`` on without a difference."""
    k = 0
    while k < len(template) and at < len(words):
        if template[k] is None:
            after = template[k + 1 : k + 4]
            following = (words[i : i + 3] for i in range(at, at + FILLED_IN + 1))
            filled = next((n for n, found in enumerate(following) if found == after[: len(found)]), None)
            if filled is None:
                return None
            at, k = min(at + filled, len(words)), k + 1
        elif words[at] != template[k]:
            return None
        else:
            at, k = at + 1, k + 1
    return at


def full_texts(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each full licence text in a document, in characters.

    A text that the document's start or end cuts off counts from ten words on.
    """
    found = _WORD.finditer(_COMMENT.sub(lambda m: " " * len(m[0]), text))
    places = [(m[0].lower(), m.start(), m.end()) for m in found if not (len(m[0]) == 1 and m[0].isdigit())]
    words = [w for w, _, _ in places]
    joined, out = f" {' '.join(words)} ", set()
    for name, template in _templates():
        begins, opening, at = [], f" {' '.join(template[:OPENING])} ", -1
        while (at := joined.find(opening, at + 1)) >= 0:
            begins.append((joined.count(" ", 0, at), 0))
        begins += [(0, k) for k in range(1, len(template) - OPENING) if words[:OPENING] == template[k : k + OPENING]]
        for begin, k in begins:
            end = _end_of(template[k:], words, begin)
            if end is not None and end - begin >= 10:
                out.add((name, places[begin][1], places[end - 1][2]))
    return sorted(out)


def identify(passage: str, whole: set[str] = frozenset()) -> list[tuple[str, float, int]]:
    """(licence, share by which its texts shrink the passage, wording differences) of each licence that the
    passage states word by word or whose full text stands there (``whole``), best explanation first.
    If there is none, of the licence that shrinks the passage most."""
    alone, by_name = _compressors()
    words = plain(passage)
    size = len(alone.compress(words.encode()))
    less = {name: 1 - len(c.compress(words.encode())) / size for name, c in by_name.items()}
    ranked = sorted(less, key=lambda name: (-less[name], name))
    stated = {name for name, wording in _plain_wordings() if wording in words} | set(whole)
    if stated:
        return [(name, less[name], 0) for name in ranked if name in stated]
    best = ranked[0]
    return [(best, less[best], max(1, min(differences(w, passage) for w in [*WORDINGS[best], *FULL_TEXTS.get(best, [])])))]


def license_statements(docs: DataFrame) -> DataFrame:
    """Rows for each passage of ``docs`` (``doc_id``, ``text``) that mentions a licence:
    one for every licence it states word by word, or else one for the closest licence.

    Returns ``doc_id``, ``start`` (characters before it), ``passage``,
    ``license``, ``reduction``, ``differences`` and ``confirmed`` (no
    difference). Documents without a mention, null and empty texts give no
    row; repeated rows give theirs again. Spark drops texts without a mention
    before any reaches Python.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            rows = []
            for doc_id, text in zip(x["doc_id"].to_pylist(), x["text"].to_pylist(), strict=True):
                whole = full_texts(text)
                for start, passage in passages(text, [(a, b) for _, a, b in whole]):
                    here = {name for name, a, b in whole if a < start + len(passage) and b > start}
                    rows += [(doc_id, start, passage, *found) for found in identify(passage, here)]
            columns = [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 6
            kinds = [x["doc_id"].type, pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "passage", "license", "reduction", "differences"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text").where(F.col("text").rlike(MENTION))
        .mapInArrow(scan, f"doc_id {id_type}, start long, passage string, license string, reduction double, differences long")
        .withColumn("confirmed", F.col("differences") == 0)
    )
