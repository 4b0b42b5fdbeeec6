"""Counts against a plain reading of each text, and what the line rules remove (invented texts)."""

import random
import re

from ledgerline.llm.quality_rules import clean_documents, rule_report
from tests.llm.conftest import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The agents counted every note twice, wrote the sums down and left before noon - as they always do."


def counts(text):
    text = text or ""
    words, lines, seen, repeated = WORD.findall(text), text.split("\n"), set(), set()
    same = sum(1 for line in lines if WORD.search(line) and (line in seen or seen.add(line)))
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            repeated |= {i, i + 1, i + 2}
    n = len(words)
    return {
        "n_words": n, "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": same, "n_repeat_words": len(repeated), "base_failed": n < 50 or 100 * len(repeated) > 50 * n,
    }


def test_counts_match_a_plain_reading(documents):
    pick = random.Random(3)
    parts = ["a", "b", "c", "é", "\U0001f600", "a#", "|", "$%", "\xa0", "word", "\0"]
    docs = [(i, "".join(pick.choice(parts[: pick.choice([3, 11])]) + pick.choice([" ", " ", "\n", "\t ", "\r\n"]) for _ in range(pick.randrange(150)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, " \n \n"), (903, "x"), (904, "x y"), (905, "x y z x y z"), (None, "a b\na b\na b"), (3, "repeated id"), (3, "repeated id")]
    got = [{k: v for k, v in r.items() if k not in ("cleaned", "kept")} for r in rows(rule_report(documents(docs).repartition(4)))]
    wanted = [{"doc_id": i, **counts(t)} for i, t in docs]
    assert sorted(map(str, got)) == sorted(map(str, wanted))


def test_failing_lines_go_and_documents_that_lose_much_are_rejected(documents):
    body = "\n".join(" ".join(f"{word}{i}" for word in PROSE.split()) for i in range(4))
    menu, shout, notice = "Home | Prices | About us | Contact", "BUY!! NOW!! CHEAP!! ***", "This site uses cookies. All rights reserved."
    docs = documents([
        (1, f"{menu}\n{body}\n\n{notice}"), (2, f"{body}\n" + "\n".join(f"{i} {shout} {shout} {shout} {shout}" for i in range(6))),
        (3, body), (3, body), (4, PROSE), (5, None), (6, ""), (None, f"{body}\n{shout}"), (7, body + "\nHe said (twice) that \"a | b\" is an odd name; nobody else thought so."),
    ])
    kept = clean_documents(docs)
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in rows(kept)), key=str)
    assert got == sorted([(1, body + "\n"), (3, body), (3, body), (None, body), (7, rows(docs)[-1]["text"])], key=str)
    assert clean_documents(documents([])).count() == 0


def test_long_texts_are_read_whole(documents):
    text = " ".join(f"w{i}" for i in range(300_000))
    (got,) = rows(rule_report(documents([(1, f"{text} w0 w1 w2")])))
    assert (got["n_words"], got["n_repeat_words"], got["kept"]) == (300_003, 6, True)
