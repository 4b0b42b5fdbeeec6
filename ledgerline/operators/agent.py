"""Agent (CCA) statements: statements without a balance column.

Balances are rebuilt from the newest balance marker row (a closing balance):
every transaction's balance is the anchor less the amounts of all newer
transactions, and a run whose lowest rebuilt balance is negative is lifted so
that its minimum is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amounts as A
from ledgerline.functions import text as T
from ledgerline.functions.dates import AGENT_DATE_PATTERN, parse_timestamp
from ledgerline.operators.sequence import running_total_before
from ledgerline.session import new_work_dir, save_stage

PROVIDER = "CCA"


def prepared(rows: DataFrame) -> DataFrame:
    """Cleaned amount, parsed time and marker flag of agent rows."""
    return (
        rows.withColumn("amount_c", A.clean_amount("txn_amount"))
        .withColumn("bad_amount", A.is_bad_amount("txn_amount"))
        .withColumn("txn_ts", parse_timestamp("txn_date", AGENT_DATE_PATTERN))
        .withColumn("is_marker", F.coalesce(F.lower(F.trim("txn_type")).contains("balance"), F.lit(False)))
    )


def rebuild_balances(rows: DataFrame, run_key: str = "run_id") -> tuple[DataFrame, DataFrame]:
    """Rebuilt, lifted balances of non-marker rows, and rejected runs.

    ``rows`` needs ``amount_c``, ``txn_ts``, ``row_no`` and ``is_marker``.
    Returns ``(rows_with_balance, rejects)``. The rows are stored before and
    after their running totals are known, as several steps read them.
    """
    work = new_work_dir(rows.sparkSession, "agent")
    rows = save_stage(rows, f"{work}/rows")
    newest_first = F.struct(F.col("txn_ts"), -F.col("row_no"))
    anchors = rows.where("is_marker").groupBy(run_key).agg(F.max_by("amount_c", newest_first).alias("_anchor"))
    txns = rows.where(~F.col("is_marker"))
    present = txns.select(run_key).distinct().withColumn("_has_txns", F.lit(True))
    runs = rows.select(run_key).distinct().join(anchors, run_key, "left").join(present, run_key, "left")
    rejects = runs.where(F.col("_anchor").isNull() | F.col("_has_txns").isNull()).select(
        run_key,
        F.when(F.col("_has_txns").isNull(), F.lit("no transactions")).otherwise(F.lit("no balance anchor")).alias("reason"),
    )
    newer = running_total_before(
        txns, [run_key],
        [F.col("txn_ts").desc_nulls_last(), F.col("row_no").asc()],
        F.to_date("txn_ts"), "desc", "amount_c", "_newer",
    )
    newer = save_stage(newer, f"{work}/totals")
    # The lowest balance follows from the largest total, so the rows meet one table of runs.
    lowest = newer.groupBy(run_key).agg(F.max("_newer").alias("_most")).join(anchors, run_key).select(
        run_key, "_anchor", (F.col("_anchor") - F.col("_most")).alias("_lowest"))
    lifted = newer.join(lowest, run_key).withColumn(
        "balance_r",
        (F.col("_anchor") - F.col("_newer") - F.least(F.col("_lowest"), F.lit(0))).cast(A.MONEY),
    )
    return lifted.drop("_anchor", "_newer", "_lowest"), rejects


def to_ledger(rows: DataFrame) -> DataFrame:
    """Ledger columns for agent rows with rebuilt balances."""
    klass = T.agent_class("txn_type")
    debit, credit = A.split_signed("amount_c")
    zero = F.lit(0).cast(A.MONEY)
    return rows.withColumn("_class", klass).select(
        "run_id", "acc_number",
        F.col("txn_ref_id").alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.col("_class").alias("txn_type"),
        debit.alias("dr_amt"),
        credit.alias("cr_amt"),
        F.when(F.col("_class") == "Commission", F.col("amount_c")).otherwise(zero).cast(A.MONEY).alias("comms"),
        (F.col("_class") == "Float Purchase").alias("is_float"),
        F.col("balance_r").alias("balance"),
    )


def agent_ledger(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every agent run and the rejects (rows and runs)."""
    runs = requests.where(F.col("acc_prvdr_code") == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )
    prep = prepared(rows.join(runs, "run_id"))
    unparsable = prep.where(F.col("bad_amount") | F.col("txn_ts").isNull())
    row_rejects = unparsable.select(
        "run_id", "stmt_id", "row_no",
        F.when(F.col("bad_amount"), F.lit("amount is not a number")).otherwise(F.lit("date does not parse")).alias("reason"),
    )
    good = prep.where(~F.col("bad_amount") & F.col("txn_ts").isNotNull()).select(
        "run_id", "row_no", "acc_number", "txn_ref_id", "txn_type", "txn_ts", "amount_c", "is_marker")
    balanced, run_rejects = rebuild_balances(good)
    rejects = row_rejects.unionByName(
        run_rejects.select("run_id", F.lit(None).cast("string").alias("stmt_id"),
                           F.lit(None).cast("bigint").alias("row_no"), "reason")
    )
    return to_ledger(balanced), rejects
