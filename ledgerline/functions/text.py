"""Text rules for statement rows: phone numbers, labels, classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c: str | Column) -> Column:
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def msisdn(c: str | Column) -> Column:
    """Canonical operator form of a phone number: FRI:<digits>/MSISDN."""
    d = digits(c)
    return F.when(d != "", F.concat(F.lit("FRI:"), d, F.lit("/MSISDN")))


def own_account(amount: str | Column, to_party: str | Column, from_party: str | Column) -> Column:
    """The statement holder's 9-digit account: the receiving party of money in,
    the sending party of money out, without its 3-digit country prefix."""
    a = _c(amount)
    party = F.when(a >= 0, _c(to_party)).when(a < 0, _c(from_party))
    rest = F.substring(digits(party), 4, 1 << 20)
    return F.when(F.length(rest) == 9, rest)


def first_match(c: Column, rules: list[tuple[list[str], str]], default: Column | None = None) -> Column:
    """Label of the first rule holding a substring of ``c``; ``default`` else."""
    expr = None
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = c.contains(needle)
            cond = hit if cond is None else cond | hit
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if default is not None else F.lit(None).cast("string")
    return expr.otherwise(fallback)


# Cut-off wallet type labels and their full names (case-sensitive, in order).
CUT_LABELS: list[tuple[list[str], str]] = [
    (["Float T"], "Float Transfer"),
    (["Batch t"], "Batch transfer"),
    (["External p"], "External payment"),
    (["External t"], "External transfer"),
]


def full_wallet_label(c: str | Column) -> Column:
    col = _c(c)
    return first_match(col, CUT_LABELS, default=col)


# Agent statement classes, on the trimmed lower-cased type, in order.
AGENT_CLASSES: list[tuple[list[str], str]] = [
    (["agent commission"], "Commission"),
    (["float received", "manual bank top up"], "Float Purchase"),
    (["float sent"], "Float Transfer"),
    (["reversal"], "Reversal"),
]


def agent_class(c: str | Column) -> Column:
    return first_match(F.lower(F.trim(_c(c))), AGENT_CLASSES, default=F.lit("Retail Txn"))


def flag_class(is_commission: Column, is_float_transfer: Column, is_float_purchase: Column,
               is_business: Column) -> Column:
    """Class of a JSON statement record from its flags (missing = false)."""
    return (
        F.when(_true(is_commission), F.lit("Commission"))
        .when(_true(is_float_transfer), F.lit("Float Transfer"))
        .when(_true(is_float_purchase), F.lit("Float Purchase"))
        .when(_true(is_business), F.lit("Retail Txn"))
    )


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def party_identifier(c: str | Column) -> Column:
    """Operator identifier in scanned counterparty text, as ``FRI:256793134868``.

    Only ASCII letters, digits, ``:``, ``/`` and ``@`` belong to one. It starts
    at the first capital F, if there is one, and has 16 characters at most.
    """
    kept = F.regexp_replace(_c(c), "[^A-Za-z0-9:/@]", "")
    return F.substring(F.regexp_replace(kept, "^[^F]*(?=F)", ""), 1, 16)
