"""Search results against scores computed one by one (invented texts)."""

import math
import random
import re

import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import index_documents, search
from tests.llm.conftest import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def one_by_one(docs, items, most):
    read = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, w in read if w), sum(len(w) for _, w in read)
    df = lambda term: sum(term in w for _, w in read)
    out = []
    for item, text in items:
        weights = [(term, math.floor(1000 * math.log((2 * n + 2) / (2 * df(term) + 1)))) for term in terms(text)]
        found = []
        for i, w in read:
            m = 100 - 25 + (25 * len(w) * n) // total
            score = sum(weight * ((10**9 * w.count(term)) // (1000 * w.count(term) + 12 * m)) for term, weight in weights)
            found += [(-score, i is None, i or 0, i)] if score > 0 else []
        out += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [3, 2000])
def test_ranks_match_scores_computed_one_by_one(spark, documents, scratch, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(6)
    vocabulary = ["É", "The", "the", "日本", "x1", *[f"w{i}" for i in range(120)]]
    text = lambda n: pick.choice([" ", ", ", "\n"]).join(vocabulary[int(len(vocabulary) * pick.random() ** 2)] for _ in range(n))
    docs = [(i, text(pick.choice([0, 3, 10, 60, 300]))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "!!!"), (7, "w1 w2 w3"), (7, "w1 w2 w3"), (None, "w1 w2 w3 w4"), (3, "w1 w2 w3"), (503, "w119 " * 300_000)]
    items = [(f"q{i}", text(pick.randrange(1, 30))) for i in range(8)] + [("none", None), ("empty", ""), ("unknown", "nowhere"), ("q1", "w1 w1 w2"), ("q1", "w119")]
    table = documents(docs).repartition(5)
    index_documents(table, f"{scratch}/index")
    found = search(spark, f"{scratch}/index", spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((tuple(r.values()) for r in rows(found)), key=str) == one_by_one(docs, items, 20)


def test_empty_tables(spark, documents, scratch):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    index_documents(documents([]), f"{scratch}/none")
    assert search(spark, f"{scratch}/none", items).count() == 0
    index_documents(documents([(1, "word")]), f"{scratch}/one")
    assert search(spark, f"{scratch}/one", items.limit(0)).count() == 0
    assert [r["doc_id"] for r in rows(search(spark, f"{scratch}/one", items))] == [1]
