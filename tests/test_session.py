"""Stage tables, and the shuffle files behind them."""

import os
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.session import save_stage


def test_a_saved_stage_leaves_no_shuffle_files(spark, scratch):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    shuffled = lambda: {p for folder in local.split(",") for p in Path(folder).glob("**/blockmgr-*/*/shuffle_*.data")}
    counts = lambda: spark.range(20_000).groupBy((F.col("id") % 7_000).alias("k")).count()
    before = shuffled()
    counts().write.parquet(f"{scratch}/plain")
    plain = shuffled() - before
    assert plain
    saved = save_stage(counts(), f"{scratch}/saved")
    for _ in range(50):
        if not shuffled() - before - plain:
            break
        time.sleep(0.2)
    assert not shuffled() - before - plain
    assert saved.agg(F.count("*"), F.sum("count")).first() == (7_000, 20_000)
