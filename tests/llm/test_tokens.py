"""Token ids, packing and token files against the tokenizer itself (invented texts)."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.packing import fill_windows, pack_documents
from ledgerline.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from ledgerline.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.conftest import rows

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [(3, "one two  three\n\nfour"), (1, None), (2, ""), (5, "word " * 5000), (4, "one two  three\n\nfour"), (None, "no id"), (3, "the same id")]


def ids_of(text):
    return TextEncoder(tokenizer_path(None)).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts():
    encoder, pick = TextEncoder(tokenizer_path(None)), random.Random(5)
    parts = [" ", " ", "\n", "\t", "a", "Bc1", "é", "!?", "'s", "\xa0", "　", "<|endoftext|>"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(1500))]
    ids, counts = encoder(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_windows_stay_within_capacity_and_fill_well():
    sizes = np.array([random.Random(i).randrange(1, 513) for i in range(900)])
    sums = np.bincount(fill_windows(sizes, 2048), sizes)
    assert sums.max() <= 2048 and len(sums) <= -(-sizes.sum() // 2048) * 1.02
    assert fill_windows(np.array([2048, 2048]), 2048).tolist() in ([0, 1], [1, 0])


def test_each_id_is_in_one_piece(documents):
    got = rows(pack_documents(documents(TEXTS)))
    windows, total = defaultdict(list), 0
    for r in got:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    for _, text in TEXTS:
        total += len(ids_of(text)) + 1
    assert sum(r["length"] for r in got) == total
    long = b"".join(r["ids"] for r in sorted((r for r in got if r["doc_id"] == 5), key=lambda r: r["start"]))
    assert np.frombuffer(long, "<u4").tolist() == [*ids_of("word " * 5000), 1]
    assert pack_documents(documents([])).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_ids_survive_packing(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32) >> np.random.default_rng(1).integers(0, 32, n, np.uint32)
    assert (unpack_ids(pack_ids(ids)) == ids).all()
    assert (unpack_ids(pack_ids(ids), 7, 1500) == ids[7:1500]).all()


def test_token_files_keep_order_and_ids(spark, documents, scratch):
    write_token_files(documents(TEXTS).repartition(3), f"{scratch}/a")
    got = sorted(rows(read_token_files(spark, f"{scratch}/a", with_ids=True)), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 2, 3, 3, 4, 5]
    at = 0
    for r in got:
        assert r["start"] == at and 4 * r["n_tokens"] == len(r["ids"])
        at += r["n_tokens"]
    assert got[-1]["ids_crc32"] == crc([*ids_of("word " * 5000), 2])
    write_token_files(documents([]), f"{scratch}/b")
    assert read_token_files(spark, f"{scratch}/b").count() == 0
