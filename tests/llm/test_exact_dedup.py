import hashlib
import re
from collections import defaultdict

import numpy as np

from ledgerline.llm.exact_dedup import exact_duplicates, partition_filters, repeated_fingerprints
from tests.llm.conftest import rows


def test_copies_match_a_plain_grouping(documents):
    docs = [(5, "a  b"), (2, "a\t\nb"), (9, " a b"), (3, None), (4, ""), (7, "a\xa0b"), (2, "a b"), (None, "a b"), (None, "only"), (None, "only"), (8, "x" * 100_000)]
    groups = defaultdict(list)
    for i, t in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = rows(exact_duplicates(documents(docs).repartition(4)))
    assert len(got) == len(docs)
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for sha, ids in by_text.items():
        found = [r for r in got if r["text_sha256"] == sha]
        assert sorted(str(r["doc_id"]) for r in found) == sorted(map(str, ids))
        assert {r["keep_id"] for r in found} == {min((i for i in ids if i is not None), default=None)}
        assert {r["group_size"] for r in found} == {len(ids)} and sum(r["kept"] for r in found) == 1
    assert exact_duplicates(documents([])).count() == 0


def test_merged_filters_count_like_one(spark):
    values = np.random.default_rng(3).integers(-(2**63), 2**63, 500).tolist()
    prints = spark.createDataFrame([(v,) for v in values * 2 + values[:50] + [2**63 - 1, -1]], "fingerprint long").repartition(5)
    for bits in (0, 3):
        assert sorted(r[0] for r in repeated_fingerprints(partition_filters(prints, bits), bits).collect()) == sorted(values)
