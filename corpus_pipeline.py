"""From raw documents to training windows: filter, deduplicate, decontaminate, pack.

Each stage reads what the one before it kept, from Parquet in the shared
checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import quality
from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.near_dedup import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.session import new_work_dir, save_stage
from ledgerline.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score 0.3 or more on a classifier trained on the folder's quality labels."""
    model = quality.fit(docs, read_table(spark, folder, "labels"), "quality", F.lit(True))
    return docs.where(quality.quality_scores(docs, model) >= 0.3)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that match earlier ones."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of ten words with the folder's benchmark items."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of windows of at most 2048 token ids, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_lines),
    ("near-duplicate dedup", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's rows."""
    work, docs = new_work_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = save_stage(stage(spark, docs, folder), f"{work}/{i}")
    return docs
