"""Repeated byte strings against a plain search (invented texts)."""

import random

import numpy as np
import pytest

from ledgerline.llm.repeated_passages import remove_repeated_passages, suffix_order
from tests.llm.conftest import rows


@pytest.mark.parametrize("letters", [1, 2, 5, 250])
def test_suffixes_are_sorted(letters):
    pick = np.random.default_rng(letters)
    for n in [*range(12), 50, 301]:
        text = pick.integers(0, letters, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def plain_search(docs, length=100):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, int)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[1 + p : 1 + p + length] = 1
            seen.add(data[p : p + length])
        kept = bytes(b for b, g in zip(data, gone[1:-1], strict=True) if not g)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), kept)
    return out


def test_removed_bytes_match_a_plain_search(documents):
    pick = random.Random(6)
    text = lambda n: "".join(pick.choices("abcdé \n", k=n))
    shared = [text(n) for n in (90, 99, 100, 130, 400)]
    docs = [(i, text(pick.randrange(80)).join(pick.choices(shared, k=pick.randrange(1, 4)))) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "a" * 101), (73, "ab" * 200), (74, "a" * 99), (75, docs[0][1]), (76, text(3000) * 2), (77, shared[4][:250] + "x" + shared[4][250:])]
    got = rows(remove_repeated_passages(documents(docs).repartition(3)))
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == plain_search(docs)


def test_odd_rows(documents):
    text = "0123456789" * 9 + "unique ending of it"
    got = rows(remove_repeated_passages(documents([(None, text), (4, text), (4, text), (4, "other")])))
    assert sorted(r["n_removed"] for r in got) == [0, 0, 0, len(text.encode())]
    assert remove_repeated_passages(documents([])).count() == 0
