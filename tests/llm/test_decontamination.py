"""Benchmark passages against a plain search (invented texts)."""

import random
import re

from ledgerline.llm.decontamination import contamination, drop_contaminated
from tests.llm.conftest import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items, size=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for window in [w[i : i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
            for i in range(len(doc) - len(window) + 1):
                if doc[i : i + len(window)] == window:
                    hit |= set(range(i + 1, i + 1 + len(window)))
                    found.add(str(item))
    return len(doc), sorted(hit), sorted(found)


def test_hits_match_a_plain_search(spark, documents):
    pick = random.Random(2)
    text = lambda n, vocabulary: " ".join(pick.choices(vocabulary, k=n))
    few, many = ["a", "b"], [f"w{i}" for i in range(60)] + ["É", "the"]
    items = [(1, text(30, many)), (2, text(4, many)), (3, ""), (4, None), (5, text(14, few)), (11, text(12, many)), (2, text(10, many))]
    docs = [(i, text(pick.randrange(40), many if i % 2 else few)) for i in range(60)]
    docs += [(100, "Start, " + items[0][1].upper().replace("É", "é") + " end"), (101, items[1][1]), (102, None), (103, ""), (100, "other text"), (None, items[5][1]), (101, items[1][1])]
    got = rows(contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string")))
    assert sorted(map(str, ((r["doc_id"], r["n_words"], sorted(r["hits"]), r["items"]) for r in got))) == sorted(
        str((i, *plain_search(t, items))) for i, t in docs
    )


def test_only_clean_documents_stay(spark, documents):
    passage = " ".join(f"item{i}" for i in range(12))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([(1, f"before {passage} after"), (1, "clean"), (2, None), (None, "clean"), (3, " ".join(passage.split()[:9]))])
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"] is None) for r in rows(kept)))) == ["(1, False)", "(2, True)", "(3, False)", "(None, False)"]
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert drop_contaminated(documents([]), items).count() == 0
