"""Rearranged texts against a plain reading of the rules (invented texts)."""

import hashlib
import random
import re

from ledgerline.llm.fill_in_middle import rearranged, restored
from tests.llm.conftest import rows

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_by_one(doc_id, text):
    text = text or ""
    cut = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(cut) + 1), h[1] % (len(cut) + 1)))
    prefix, middle, suffix = "".join(cut[:a]), "".join(cut[a:b]), "".join(cut[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(cut), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(cut), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(cut), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_the_rules_and_give_the_text_back(documents):
    pick = random.Random(4)
    parts = ["word", "é", "日本", "\U0001f600", "<", "<S", "P>", " ", "  ", "\n", "\t", "\x0b", "\r", "\xa0", "\x1f", "\0", "."]
    docs = [(i, "".join(pick.choices(parts, k=pick.randrange(12)))) for i in range(400)]
    docs += [(1000 + i, t) for i, t in enumerate(["has <P> inside", "<M>", " ", "x", None, ""] * 8)]
    docs += [(None, "text of no id"), (7, "repeated id"), (7, "repeated id"), (2000, "long text " * 200_000), (2001, "x" * 3_000_000)]
    made = rearranged(documents(docs).repartition(5))
    got = rows(made.select("*", restored("output", "form").alias("back")))
    key = lambda r: (str(r[0]), r[-1])
    wanted = sorted(((i, *one_by_one(i, t), t or "") for i, t in docs), key=key)
    assert sorted((tuple(r.values()) for r in got), key=key) == wanted
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_shares_and_empty_tables(documents):
    docs = documents([(i, "some words to cut") for i in range(500)])
    assert {r["form"] for r in rows(rearranged(docs, rate=1.0, suffix_first=0.0))} == {"psm"}
    assert {r["form"] for r in rows(rearranged(docs, rate=0.0))} == {"plain"}
    assert rearranged(documents([])).count() == 0
