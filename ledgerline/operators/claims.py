"""Overlapping uploads staged in the order they came.

Uploads of one account repeat each other's transactions. Each transaction
belongs to the first upload that can stage it, and an upload that fails
leaves its transactions to later ones. All accounts advance together: first
every upload is taken to succeed, then the earliest one of each account that
can't is taken out, and only accounts that had one are looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources.tables import ACCOUNT

TRANSACTION = ["txn_date", "amount", "balance", "txn_ref_id"]  # equal in all of these, nulls alike: one transaction
RUN = ["run_seq", "run_id"]  # uploads of an account are staged in this order

NO_BALANCE, ONLY_BALANCES, NOTHING_NEW = "no balance row", "nothing but balance rows", "no new transactions"


def _balance_error(rows: DataFrame) -> DataFrame:
    """Runs that need a balance row beside other rows and have not both: the account, run and ``error``."""
    counts = rows.groupBy(*ACCOUNT, *RUN).agg(F.count_if("is_balance").alias("balances"), F.count("*").alias("n"), F.max("needs_balance").alias("needs_balance"))
    error = F.when(F.col("balances") == 0, NO_BALANCE).when(F.col("balances") == F.col("n"), ONLY_BALANCES)
    return counts.where("needs_balance").select(*ACCOUNT, *RUN, error.alias("error")).where("error IS NOT NULL")


def stage_in_order(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that each upload stages, and uploads that fail for lack of balance rows.

    ``offers`` has the account, ``run_id``, ``run_seq``, ``stmt_id``,
    ``row_no``, ``TRANSACTION``, ``is_balance`` and ``needs_balance``. Of rows
    that are one transaction in one upload the last counts, by ``row_no`` and
    ``stmt_id``. Returns ``(staged, failed)``: the account, ``run_id``,
    ``stmt_id`` and ``row_no``; and the account, run and ``error``. An upload
    whose transactions are all staged already is in neither.

    Another round is needed for each upload in a row that earlier uploads left
    without a balance row or with nothing else. Transactions are compared by
    key, so an account with many uploads spreads over all tasks.
    """
    spark, work = offers.sparkSession, new_work_dir(offers.sparkSession, "claims")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    last = F.max_by(F.struct("stmt_id", "row_no", "is_balance", "needs_balance"), F.struct("row_no", "stmt_id"))
    offers = saved(offers.groupBy(*ACCOUNT, *RUN, *TRANSACTION).agg(last.alias("row")).select(*ACCOUNT, *RUN, *TRANSACTION, "row.*"), "offers")
    failed = [saved(_balance_error(offers), "failed")]  # whatever the others stage
    pending, staged = offers.join(failed[0], [*ACCOUNT, *RUN], "left_anti"), []
    while True:
        first = F.min_by(F.struct(*RUN, "stmt_id", "row_no", "is_balance", "needs_balance"), F.struct(*RUN))
        claims = saved(pending.groupBy(*ACCOUNT, *TRANSACTION).agg(first.alias("row")).select(*ACCOUNT, "row.*"), f"claims-{len(staged)}")
        earliest = _balance_error(claims).groupBy(*ACCOUNT).agg(F.min(F.struct(*RUN, "error")).alias("run")).select(*ACCOUNT, "run.*")
        out = saved(earliest, f"failed-{len(staged)}")
        staged.append(claims.join(out, ACCOUNT, "left_anti").select(*ACCOUNT, "run_id", "stmt_id", "row_no"))
        if out.isEmpty():
            return reduce(DataFrame.unionByName, staged), reduce(DataFrame.unionByName, failed)
        failed.append(out)
        open_accounts = pending.join(out.select(*ACCOUNT), ACCOUNT, "left_semi").join(out, [*ACCOUNT, *RUN], "left_anti")
        pending = saved(open_accounts, f"pending-{len(staged)}")


def upload_outcomes(runs: DataFrame, staged: DataFrame, failed: DataFrame, rejected: DataFrame) -> DataFrame:
    """``run_id``, ``staged`` (rows) and ``error`` (null if it has any) of every upload.

    ``rejected`` holds uploads whose files could not be used (``run_id``, ``reason``).
    """
    counts = staged.groupBy("run_id").agg(F.count("*").alias("staged"))
    reasons = failed.select("run_id", "error").unionByName(rejected.select("run_id", F.col("reason").alias("error"))).groupBy("run_id").agg(F.min("error").alias("error"))
    n = F.coalesce("staged", F.lit(0))
    return runs.select("run_id").join(counts, "run_id", "left").join(reasons, "run_id", "left").select(
        "run_id", n.alias("staged"), F.when(n == 0, F.coalesce("error", F.lit(NOTHING_NEW))).alias("error")
    )
