"""Near duplicates: alignment against a full edit distance, groups on planted copies (invented texts)."""

import random

import numpy as np

from ledgerline.llm.components import components
from ledgerline.llm.near_dedup import drop_near_duplicates, near_duplicates, similar
from tests.llm.conftest import rows


def edit_distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j - 1] + (x != y), last[j] + 1, now[-1] + 1))
        last = now
    return last[-1]


def changed(pick, words, edits, vocabulary=10**9):
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words) + 1)
        words[at : at + pick.randrange(2)] = [pick.randrange(vocabulary)] * pick.randrange(2)
    return words


def test_banded_alignment_agrees_with_full_distance():
    pick, pairs = random.Random(4), []
    for _ in range(300):
        a = [pick.randrange(6) for _ in range(pick.randrange(1, 60))]
        pairs.append((a, changed(pick, a, pick.randrange(20), 6) or [1]))
    got = similar([(np.array(a), np.array(b)) for a, b in pairs], 0.8)
    assert got.tolist() == [edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30)]
    got = {r["node"]: r["root"] for r in rows(components(spark.createDataFrame(edges, "a long, b long")))}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 31: 30, 32: 30}


def test_planted_copies_form_groups(documents):
    pick, docs, truth = random.Random(8), [], {}
    for g in range(25):
        base = [pick.randrange(10**9) for _ in range(pick.choice([12, 80, 300, 3000]))]
        for k in range(pick.randrange(1, 5)):
            i = len(docs)
            docs.append((i, " ".join(map(str, changed(pick, base, k * len(base) // 60)))))
            truth[i] = g
    docs += [(900, None), (901, ""), (902, None), (903, "one"), (904, "one"), (None, "one")]
    got = rows(near_duplicates(documents(docs).repartition(4)))
    assert len(got) == len(docs)
    first = {}
    for i, g in sorted(truth.items()):
        first.setdefault(g, i)
    expected = {i: first[g] for i, g in truth.items()} | {900: 900, 901: 901, 902: 902, 903: 903, 904: 903, None: 903}
    assert {r["doc_id"]: r["group_id"] for r in got} == expected
    assert sorted(r["doc_id"] for r in got if r["kept"]) == sorted({*expected.values()})
    kept = drop_near_duplicates(documents(docs))
    assert sorted(r["doc_id"] for r in rows(kept)) == sorted({*expected.values()}) and "count" in kept.columns
    assert near_duplicates(documents([])).count() == 0


def test_copies_are_found_among_texts_with_a_common_passage(documents):
    pick = random.Random(5)
    new = lambda n: [pick.randrange(10**9) for _ in range(n)]
    common, docs = new(316), []
    for _ in range(60):  # pairs of copies; other texts share only the passage, 79 % of the words
        own = new(84)
        docs += [common + own, common + [pick.randrange(10**9) if i % 5 == 2 and i < 55 else w for i, w in enumerate(own)]]
    got = rows(near_duplicates(documents([(i, " ".join(map(str, d))) for i, d in enumerate(docs)])))
    assert {r["doc_id"]: r["group_id"] for r in got} == {i: i - i % 2 for i in range(len(docs))}


def test_one_row_of_a_group_stays_where_ids_repeat(documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, text), (1, text), (1, text + " end"), (2, text), (None, "other words"), (None, "other words"), (None, "single"), (3, None), (3, None)])
    got = rows(near_duplicates(docs))
    assert sum(r["kept"] for r in got if r["group_id"] == 1) == 1 and len(got) == 9
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in rows(kept)]
    assert sorted(found, key=str)[1:] == sorted([(3, None), (3, None), (None, "other words"), (None, "single")], key=str) and found.count((1, text)) + found.count((1, text + " end")) == 1
