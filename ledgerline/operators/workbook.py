"""Wallet workbook (UMTN) rules: debit/credit sides by type, tariff
commissions for runs that report none, and withholding tax."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions.dates import WORKBOOK_DATE_PATTERN, parse_timestamp
from ledgerline.functions.tariffs import umtn_fee

PROVIDER = "UMTN"
WITHHOLDING_RATE = "0.1"

# Types whose amount is always a debit, and types always a credit.
DEBIT_TYPES = ["CASH_IN", "BILL_PAYMENT", "ADJUSTMENT", "DEBIT"]
CREDIT_TYPES = ["CASH_OUT", "DEPOSIT", "REVERSAL", "TRANSFER_FROM_VOUCHER", "EXTERNAL_TRANSFER", "BATCH_TRANSFER"]


def sides_by_type(amount: Column, txn_type: Column, unsigned_credit: bool = False) -> tuple[Column, Column]:
    """(debit, credit): listed types force the side of the absolute amount;
    others follow the sign (or are credits, for unsigned amounts)."""
    zero = F.lit(0).cast(A.MONEY)
    mag = F.abs(amount).cast(A.MONEY)
    is_debit = F.coalesce(txn_type.isin(*DEBIT_TYPES), F.lit(False))
    is_credit = F.coalesce(txn_type.isin(*CREDIT_TYPES), F.lit(False))
    if unsigned_credit:
        debit = F.when(is_debit, mag).otherwise(zero)
        credit = F.when(is_debit, zero).otherwise(mag)
    else:
        debit = F.when(is_debit, mag).when(is_credit, zero).when(amount < 0, mag).otherwise(zero)
        credit = F.when(is_credit, mag).when(is_debit, zero).when(amount > 0, mag).otherwise(zero)
    return debit.cast(A.MONEY), credit.cast(A.MONEY)


def run_all_zero(rows: DataFrame, value: str, name: str, run_key: str = "run_id") -> DataFrame:
    """Per run: whether every value is 0 (a per-run aggregate)."""
    return rows.groupBy(run_key).agg(F.bool_and(F.coalesce(F.col(value) == 0, F.lit(False))).alias(name))


def with_tariff_fee(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fee", umtn_fee(F.col("amount_u"), F.col("txn_type"), F.col("description")))


def impute_commissions(rows: DataFrame, run_key: str = "run_id") -> DataFrame:
    """``comms_i``/``source``: tariff fees (null as 0) in runs whose reported
    commissions are all 0, else the reported ones."""
    flags = run_all_zero(rows, "comms_u", "_all_zero", run_key)
    j = with_tariff_fee(rows).join(flags, run_key)
    zero = F.lit(0).cast(A.MONEY)
    return j.withColumn(
        "comms_i", F.when(F.col("_all_zero"), F.coalesce(F.col("fee"), zero)).otherwise(F.col("comms_u"))
    ).withColumn(
        "source", F.when(F.col("_all_zero"), F.lit("tariff")).otherwise(F.lit("reported"))
    ).drop("_all_zero")


def deduct_withholding(rows: DataFrame, comms: str, run_key: str = "run_id") -> DataFrame:
    """``tax_n``/``net_comms``: where a run reports no tax at all, tax is 10%
    of the commission; net = commission - tax."""
    flags = run_all_zero(rows, "tax_u", "_no_tax", run_key)
    rate = F.lit(WITHHOLDING_RATE).cast("decimal(2,1)")
    j = rows.join(flags, run_key)
    tax = F.when(F.col("_no_tax"), F.col(comms) * rate).otherwise(F.col("tax_u")).cast(A.MONEY)
    return j.withColumn("tax_n", tax).withColumn("net_comms", (F.col(comms) - F.col("tax_n")).cast(A.MONEY)).drop("_no_tax")


def cleaned(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("amount_u", A.clean_amount("amount", signed=False))
        .withColumn("comms_u", A.clean_amount("comms", signed=False))
        .withColumn("tax_u", A.clean_amount("tax", signed=False))
        .withColumn("balance_c", A.clean_amount("balance"))
        .withColumn("txn_ts", parse_timestamp("txn_date", WORKBOOK_DATE_PATTERN))
    )


def workbook_ledger(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every wallet workbook run, and rejected rows."""
    runs = requests.where(F.col("acc_prvdr_code") == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )
    prep = cleaned(rows.join(runs, "run_id"))
    rejects = prep.where(F.col("txn_ts").isNull()).select(
        "run_id", "stmt_id", "row_no", F.lit("date does not parse").alias("reason")
    )
    # Whether a run reports commissions or tax is asked of all its rows, also those without a valid date.
    netted = deduct_withholding(impute_commissions(prep), "comms_i").where(F.col("txn_ts").isNotNull())
    debit, credit = sides_by_type(F.col("amount_u"), F.col("txn_type"), unsigned_credit=True)
    ledger = netted.select(
        "run_id", "acc_number", "txn_id",
        F.col("txn_ts").alias("txn_date"),
        "txn_type",
        debit.alias("dr_amt"),
        credit.alias("cr_amt"),
        F.col("net_comms").alias("comms"),
        F.lit(False).alias("is_float"),
        F.col("balance_c").alias("balance"),
    )
    return ledger, rejects


# Second scanned layout: commission and tax arrive as rows of their own,
# sharing the transaction id of the row they belong to.
COMMISSION_ROW_TYPE = "COMMISSIONING"
TAX_ROW_TYPE = "CUSTOM_WITHHOLDING_TAX"
# Rows whose type contains one of these earn the paired commission.
PAIRED_TYPE_PARTS = ["CASH_IN", "CASH_OUT", "PAYMENT"]


def pair_commissions(rows: DataFrame, amount: str = "amount_u", order: str = "row_no",
                     run_key: str = "run_id") -> DataFrame:
    """``comms_p``: each cash-in, cash-out or payment row gets the amount of
    the last (by ``order``) commissioning row of its transaction id, else 0;
    other rows get 0. Commission and tax rows are then dropped.

    The pairing is one window per (run, transaction id), which is spread
    over many keys even inside one huge run; rows without an id pair with
    nothing. The commission stays gross: the tax rows are not subtracted.
    """
    txn_type = F.col("txn_type")
    is_comm = F.coalesce(txn_type == COMMISSION_ROW_TYPE, F.lit(False))
    earns = None
    for part in PAIRED_TYPE_PARTS:
        hit = F.coalesce(txn_type.contains(part), F.lit(False))
        earns = hit if earns is None else earns | hit
    per_txn = Window.partitionBy(run_key, "txn_id")
    last_comm = F.max_by(F.when(is_comm, F.col(amount)), F.when(is_comm, F.col(order))).over(per_txn)
    zero = F.lit(0).cast(A.MONEY)
    paired = F.when(earns & F.col("txn_id").isNotNull(), F.coalesce(last_comm, zero)).otherwise(zero)
    return (
        rows.withColumn("comms_p", paired.cast(A.MONEY))
        .where(~F.coalesce(txn_type.isin(COMMISSION_ROW_TYPE, TAX_ROW_TYPE), F.lit(False)))
    )


def audit_commissions(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Reported commissions of each account and month against the tariff.

    Returns ``acc_number``, ``month`` (first day), ``n_txns``, ``reported``
    (before tax) and ``expected``. Runs that report no commission at all say
    nothing and are left out, and so are rows without a valid date. A
    transaction that several uploads hold counts once, as the first upload
    has it, so uploading a workbook again changes nothing.
    """
    prep = cleaned(rows)
    silent = run_all_zero(prep, "comms_u", "silent").where("silent").select("run_id")
    runs = requests.select("run_id", "run_seq", F.trim("acc_number").alias("acc_number"))
    valid = with_tariff_fee(prep.where(F.col("txn_ts").isNotNull())).join(silent, "run_id", "left_anti").join(runs, "run_id")
    order = F.struct("run_seq", "run_id", -F.col("row_no"), "stmt_id")
    once = valid.groupBy("acc_number", "txn_ts", "amount_u", "txn_id").agg(F.min_by(F.struct("comms_u", "fee"), order).alias("first"))
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("decimal(30,4)")
    return once.groupBy("acc_number", F.trunc("txn_ts", "month").alias("month")).agg(
        F.count("*").alias("n_txns"), total("first.comms_u").alias("reported"), total("first.fee").alias("expected")
    )
