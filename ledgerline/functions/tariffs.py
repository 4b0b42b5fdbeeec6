"""Operator commission tariffs, compiled to column expressions.

A tariff is a list of amount bands. The first band holds amounts below its
bound, every later band amounts up to and including its bound; amounts above
the last bound have no fee. A fee is a whole amount or a percentage of the
amount (written "4%"), rounded half up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"

# Wallet operator tariff by absolute amount: band bound, then the fee for
# cash in, cash out and utility bill payments.
UMTN_TARIFF = [
    (500, 0, 0, 0),
    (2_500, "4%", 100, 35),
    (5_000, 110, 120, 100),
    (15_000, 175, 200, 200),
    (30_000, 225, 275, 220),
    (45_000, 275, 360, 250),
    (60_000, 325, 450, 285),
    (125_000, 400, 600, 440),
    (250_000, 500, 1_000, 520),
    (500_000, 950, 2_000, 1_000),
    (1_000_000, 1_600, 3_900, 2_000),
    (2_000_000, 3_000, 4_400, 4_000),
    (4_000_000, 3_000, 4_500, 8_000),
    (7_000_000, 3_000, 5_000, 12_000),
]
UMTN_SCHEDULES = {"cash_in": 1, "cash_out": 2, "utility": 3}

# Share of the amount earned on airtime bills of the operator itself.
UMTN_AIRTIME_BILL_RATE = "4.44%"

# Second operator's tariff: band bound, then deposit and withdrawal fees.
AIRTEL_TARIFF = [
    (500, "5%", 100),
    (2_500, "5%", 100),
    (5_000, 125, 125),
    (15_000, 175, 200),
    (30_000, 225, 300),
    (45_000, 275, 400),
    (60_000, 325, 500),
    (125_000, 400, 650),
    (250_000, 500, 1_100),
    (500_000, 950, 2_200),
    (1_000_000, 1_600, 4_400),
    (2_000_000, 3_000, 4_400),
    (4_000_000, 3_000, 4_400),
    (7_000_000, 3_000, 4_400),
]
AIRTEL_SCHEDULES = {"deposit": 1, "withdrawal": 2}


def fee_value(amount: Column, fee) -> Column:
    if isinstance(fee, str) and fee.endswith("%"):
        rate = F.lit(fee[:-1]).cast("decimal(10,4)") / F.lit(100)
        return F.round(amount * rate, 2).cast(MONEY)
    return F.lit(fee).cast(MONEY)


def band_fee(amount: Column, table: list[tuple], column: int) -> Column:
    """Fee of ``amount`` in one schedule column of a band table."""
    expr = None
    for i, row in enumerate(table):
        bound = F.lit(row[0])
        cond = amount < bound if i == 0 else amount <= bound
        value = fee_value(amount, row[column])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast(MONEY))


def umtn_fee(amount: Column, txn_type: Column, description: Column) -> Column:
    """Tariff commission of a wallet workbook row (null without a schedule or above the last band)."""
    desc = F.lower(description)
    own_airtime = F.coalesce(desc.contains("mtn") | desc.contains("africell"), F.lit(False))
    easyload = F.coalesce(desc.contains("easyload"), F.lit(False))
    utility = F.coalesce(desc.contains("umeme") | desc.contains("nwsc"), F.lit(False))
    bill = txn_type == "BILL PAYMENT"
    return (
        F.when(amount > UMTN_TARIFF[-1][0], F.lit(None).cast(MONEY))  # no fee is known beyond the last band, of any schedule
        .when(txn_type.isin("CASH_OUT", "WITHDRAW_MONEY"), band_fee(amount, UMTN_TARIFF, UMTN_SCHEDULES["cash_out"]))
        .when(txn_type.isin("CASH_IN", "DEPOSIT_MONEY"), band_fee(amount, UMTN_TARIFF, UMTN_SCHEDULES["cash_in"]))
        .when(bill & own_airtime & easyload, F.lit(0).cast(MONEY))
        .when(bill & own_airtime, fee_value(amount, UMTN_AIRTIME_BILL_RATE))
        .when(bill & utility, band_fee(amount, UMTN_TARIFF, UMTN_SCHEDULES["utility"]))
        .otherwise(F.lit(None).cast(MONEY))
    )


def airtel_fee(amount: Column, txn_type: Column) -> Column:
    """Tariff commission of a second-operator row (null when no schedule)."""
    return (
        F.when(txn_type == "Deposit Money", band_fee(amount, AIRTEL_TARIFF, AIRTEL_SCHEDULES["deposit"]))
        .when(txn_type == "Withdraw Money", band_fee(amount, AIRTEL_TARIFF, AIRTEL_SCHEDULES["withdrawal"]))
        .otherwise(F.lit(None).cast(MONEY))
    )


def band_fee_sql(amount: str, table: list[tuple], column: int) -> str:
    """The same band lookup as SQL text."""
    parts = []
    for i, row in enumerate(table):
        op = "<" if i == 0 else "<="
        fee = row[column]
        if isinstance(fee, str) and fee.endswith("%"):
            value = f"CAST(round({amount} * {fee[:-1]} / 100, 2) AS DECIMAL(20, 4))"
        else:
            value = f"CAST({fee} AS DECIMAL(20, 4))"
        parts.append(f"WHEN {amount} {op} {row[0]} THEN {value}")
    return "(CASE " + " ".join(parts) + " END)"
