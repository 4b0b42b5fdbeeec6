"""Jobs over a folder of tables: each takes (spark, folder) and returns one row set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import quality, toxicity
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.fill_in_middle import rearranged, restored
from ledgerline.llm.labelled import fold
from ledgerline.llm.lexical_search import index_documents, search
from ledgerline.llm.licenses import license_statements
from ledgerline.llm.line_dedup import line_report
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import rule_report
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table


def _predicted(score: str, threshold: float):
    return (F.col(score) >= threshold).cast("int").alias("predicted")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of windows of at most 2048 ids."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores; the third of the labels whose fold is 1 is never learnt from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 3) == 1
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), "toxic", ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_scores(docs, model).alias("score"))
    return scored.select("*", _predicted("score", 0.7))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores; the fifth of the labels whose fold is 0 is never learnt from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = quality.fit(docs, read_table(spark, folder, "labels"), "quality", ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_scores(docs, model).alias("score"))
    return scored.select("*", _predicted("score", 0.3))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that state or mention a licence, with the licence they match."""
    return license_statements(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, by runs of ten words."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document match earlier lines of any document."""
    return line_report(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which one stays."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_digest")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the cleaning rules count in each document and whether they keep it."""
    return rule_report(read_table(spark, folder, "documents")).drop("cleaned")


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    made = rearranged(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    index = new_work_dir(spark, "search-index")
    index_documents(read_table(spark, folder, "documents"), index)
    return search(spark, index, read_table(spark, folder, "benchmark"))
