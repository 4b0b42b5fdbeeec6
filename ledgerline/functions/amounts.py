"""Money text cleaning as column expressions.

Statements carry amounts such as ``RWF -1,250.50``, ``--500``, ``n/a`` or
blanks. Cleaning keeps the characters that can belong to a number, collapses
repeated minus signs to the last one, maps nothing-left to 0 and flags what
still is not a number instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"
_SIGNED_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
_UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c: str | Column, signed: bool = True) -> Column:
    """Keep digits, '.' and (when signed) '-', with only the last '-' kept."""
    keep = r"[^0-9.\-]" if signed else r"[^0-9.]"
    text = F.regexp_replace(_c(c), keep, "")
    if signed:
        text = F.regexp_replace(text, r"-(?=.*-)", "")
    return text


def is_bad_amount(c: str | Column, signed: bool = True) -> Column:
    """True when the cleaned text is neither empty nor a plain number."""
    text = amount_text(c, signed)
    pattern = _SIGNED_NUMBER if signed else _UNSIGNED_NUMBER
    return F.coalesce((text != "") & ~text.rlike(pattern), F.lit(False))


def clean_amount(c: str | Column, signed: bool = True) -> Column:
    """Decimal value of money text: empty or null -> 0, not a number -> null."""
    text = amount_text(c, signed)
    pattern = _SIGNED_NUMBER if signed else _UNSIGNED_NUMBER
    return (
        F.when(text.isNull() | (text == ""), F.lit(0).cast(MONEY))
        .when(text.rlike(pattern), text.try_cast(MONEY))
        .otherwise(F.lit(None).cast(MONEY))
    )


def split_signed(amount: str | Column) -> tuple[Column, Column]:
    """(debit, credit) of a signed amount: positive is a credit, negative a
    debit of its magnitude, zero is 0 on both sides."""
    a = _c(amount)
    zero = F.lit(0).cast(MONEY)
    credit = F.when(a > 0, a).otherwise(zero).cast(MONEY)
    debit = F.when(a < 0, -a).otherwise(zero).cast(MONEY)
    return debit, credit


def truncate_whole(amount: str | Column) -> Column:
    """Drop the fraction (towards zero), keeping the money type."""
    a = _c(amount)
    return F.when(a >= 0, F.floor(a)).otherwise(F.ceil(a)).cast(MONEY)
