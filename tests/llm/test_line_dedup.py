"""Removed lines against a comparison of all pairs (invented texts)."""

import glob
import random
import re

import pytest

from ledgerline.llm.line_dedup import drop_repeated_lines, line_report
from ledgerline.session import checkpoint_root
from tests.llm.conftest import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(docs):
    """Line numbers to remove for each document, in order of distinct ids."""
    seen, out = [], {}
    for i, text in sorted(docs):
        out[i] = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(WORD.findall(line.lower()))
            if words and any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                out[i].append(k)
            if words:
                seen.append(words)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_lines_match_all_pairs(documents, seed):
    pick = random.Random(seed)
    vocabulary = [f"w{int(40 * pick.random() ** 3)}" for _ in range(400)] + [f"rare{i}" for i in range(200)]
    base = [[pick.choice(vocabulary) for _ in range(pick.randrange(0, 14))] for _ in range(40)]

    def line():
        words = list(pick.choice(base))
        for _ in range(pick.randrange(3)):
            if words:
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
        return pick.choice([" ", ", "]).join(words)

    docs = [(i, "\n".join(line() for _ in range(pick.randrange(1, 7)))) for i in range(60)] + [(98, None), (99, ""), (97, "###\n###")]
    assert {r["doc_id"]: r["removed"] for r in rows(line_report(documents(docs).repartition(3)))} == plain_search(docs)


def test_documents_lose_their_repeated_lines(documents):
    docs = documents([(2, "one two three\nnew words"), (1, "first\nOne, two three"), (3, "one two three"), (4, None), (5, "--\n--"), (None, "first\nlast"), (1, "first\nOne, two three")])
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"], r["count"]) for r in rows(kept)), key=str)
    assert got == sorted([(2, "new words", "x"), (4, None, "x"), (5, "--\n--", "x"), (None, "last", "x"), *[(1, "first\nOne, two three", "x")] * 2], key=str)
    assert drop_repeated_lines(documents([])).count() == 0


def test_lines_that_only_share_rare_words_are_not_written_as_pairs(documents, spark):
    """Made-up lines: twenty share their ten rarest words, but too few of the others."""
    pick, often = random.Random(5), [f"often{i}" for i in range(90)]
    names = [f"name{i}" for i in range(10)]
    texts = [(k, " ".join(names + pick.sample(often, 14))) for k in range(20)] + [(99, " ".join(often * 100))]
    folders = lambda: set(glob.glob(f"{checkpoint_root(spark)}/line-dedup-*".removeprefix("file:")))
    before = folders()
    assert all(r["removed"] == [] for r in rows(line_report(documents(texts))))
    (work,) = folders() - before
    assert spark.read.parquet(f"{work}/pairs").count() <= 5
