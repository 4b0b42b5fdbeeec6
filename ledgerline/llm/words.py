"""Words of texts as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_A_WORD), "")
