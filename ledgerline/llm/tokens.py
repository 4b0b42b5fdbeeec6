"""Token ids of whole texts, each distinct word encoded once per executor process.

Byte-level BPE with the usual split pattern never joins a word with the text
before the single space that leads it. So a text may be cut at such spaces,
and its ids are the ids of the pieces in a row. Few words make up most of a
corpus; encoding the distinct ones gives the same ids as encoding the texts,
several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.text_arrays import row_slices

_SPACE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\p{Z}"
_RUNS = f"[{_SPACE}] (?:[{_SPACE}]|$)"  # white space in which some spaces lead no word
_CUT = re.compile(r"(?<=\S)(?= \S)")
CACHED_WORDS = 300_000


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        for i, x in zip(missing, self.tokenizer.encode_batch_fast([pieces[i] for i in missing], add_special_tokens=False), strict=True):
            found[i] = array("I", x.ids).tobytes()
        if len(self.known) < CACHED_WORDS:
            self.known.update((pieces[i], found[i]) for i in missing[: CACHED_WORDS - len(self.known)])
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (unsigned 32-bit) and the number of each text. A null text has none."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, _RUNS)
        words = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        heads = np.cumsum(counts) - counts
        first = coded.dictionary.take(pa.array(which[heads])).to_pylist()  # the word that no space leads
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
            first[i] = texts[int(i)].as_py()
        table = self._pieces([" " + x for x in coded.dictionary.to_pylist()])
        which[heads] = len(table) + np.arange(len(first))
        cut = [_CUT.split(x) for x in first]
        starts = iter(self._pieces([x for parts in cut for x in parts]))
        leading = [b"".join(islice(starts, len(parts))) for parts in cut]
        table += leading
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        begins = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(table), np.uint32)
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        at = np.repeat(begins[which] - (ends - lengths), lengths)
        at += np.arange(len(at))
        per_text = np.diff(np.concatenate([[0], ends[heads + counts - 1]])) if len(heads) else np.zeros(0, np.int64)
        return ids[at], per_text


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python process, kept between tasks."""
    return TextEncoder(path)


def tokenizer_path(path: str | None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(texts: pa.Array, path: str, end: int, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges with the ids of their texts, ``end`` appended to each, and ids per text."""
    for start, stop in row_slices(texts, max_bytes):
        ids, counts = encoder(path)(texts[start:stop])
        counts = counts + 1
        out = np.full(int(counts.sum()), end, np.uint32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(counts) - 1] = False
        out[keep] = ids
        yield start, stop, out, counts
