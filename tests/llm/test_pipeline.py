"""The whole pipeline on a few invented documents."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import rows


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect(spark, scratch):
    pick = random.Random(3)
    text = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    junk = lambda: "### | $$$ %%% " * 30
    docs = [(i, junk() if i % 5 == 0 else text(60)) for i in range(300)]
    passage, base = text(15), text(200).split()
    docs += [(1001, f"{text(20)} {passage} {text(20)}"), (1002, " ".join(base)), (1003, " ".join([*base[:100], "new", *base[101:]]))]
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r["doc_id"] for r in rows(corpus_pipeline.run(spark, scratch))}
    assert got == {i for i in range(300) if i % 5} | {1002}
