"""Preparing text corpora for language-model training: deduplication,
filtering, decontamination, tokenising and packing as Spark jobs."""
