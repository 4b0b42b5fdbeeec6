"""Bounded samples of labelled documents, and models applied as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (a null id: fold of '')."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, use: Column, limit: int
) -> DataFrame:
    """Texts and 0/1 labels of at most ``limit`` labelled documents (``text``, ``y``).

    The sample holds the ids with the smallest hashes, so it is random with
    respect to content and the same on every run. Ids are picked from the
    labels alone; only then are their texts looked up, by a broadcast of at
    most ``limit`` ids. Null ids and null labels are left out; of conflicting
    labels the more frequent counts, 1 on a tie.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & use)
        .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "y")


def score_column(docs: DataFrame, text: str, model: Callable[[pa.Array], np.ndarray]) -> Column:
    """``model`` applied to whole texts in Arrow batches; the model reaches each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value(texts), pa.float64())

    return scores(F.col(text))
