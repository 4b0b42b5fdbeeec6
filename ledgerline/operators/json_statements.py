"""JSON wallet (RRTN) statements: one JSON array of records per upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import amounts as A
from ledgerline.functions import text as TX
from ledgerline.functions.dates import offset_to_wall_time
from ledgerline.operators.statements import keep_last

PROVIDER = "RRTN"

# Record layout of a statement body; amounts keep their written decimals.
RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(20, 4)),
    T.StructField("closingBalance", T.DecimalType(20, 4)),
    T.StructField("isBusinessTransaction", T.BooleanType()),
    T.StructField("isFloatPurchase", T.BooleanType()),
    T.StructField("isFloatTransfer", T.BooleanType()),
    T.StructField("isCommission", T.BooleanType()),
    T.StructField("isCredit", T.BooleanType()),
    T.StructField("isDebit", T.BooleanType()),
])
BODY = T.ArrayType(RECORD)

SNAKE = {
    "closingBalance": "closing_balance",
    "isBusinessTransaction": "is_business_transaction",
    "isFloatPurchase": "is_float_purchase",
    "isFloatTransfer": "is_float_transfer",
    "isCommission": "is_commission",
    "isCredit": "is_credit",
    "isDebit": "is_debit",
}


def parse_bodies(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Add ``records`` (null when the body is not a JSON array of objects)."""
    records = F.from_json(F.col(body), BODY, {"mode": "PERMISSIVE"})
    # Parsers stop where the array ends; inside another array, what follows it must be valid as well.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    array = F.regexp_replace(body, r"^\s+", "").startswith("[") & F.coalesce(alone, F.lit(False)) & F.json_array_length(body).isNotNull()
    return bodies.withColumn("records", F.when(array & ~F.exists(records, lambda r: r.isNull()), records))


def explode_records(bodies: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """One typed row per record (``rec_no`` from 0), and rejects for bodies
    that do not parse."""
    parsed = parse_bodies(bodies)
    rejects = parsed.where(F.col("records").isNull()).select(*keys, F.lit("invalid json").alias("reason"))
    rows = parsed.where(F.col("records").isNotNull()).select(
        *keys, F.posexplode("records").alias("rec_no", "rec")
    )
    fields = [F.col(f"rec.{f.name}").alias(SNAKE.get(f.name, f.name)) for f in RECORD.fields]
    return rows.select(*keys, F.col("rec_no").cast("int").alias("rec_no"), *fields), rejects


def record_class() -> F.Column:
    return TX.flag_class(F.col("is_commission"), F.col("is_float_transfer"), F.col("is_float_purchase"),
                         F.col("is_business_transaction"))


def json_ledger(bodies: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of every JSON statement run and rejected runs."""
    runs = requests.where(F.col("acc_prvdr_code") == PROVIDER).select(
        "run_id", F.trim("acc_number").alias("acc_number")
    )
    rows, body_rejects = explode_records(bodies.join(runs, "run_id"), ["run_id", "stmt_id", "acc_number"])
    failed = body_rejects.select("run_id").distinct()
    rows = rows.join(failed, "run_id", "left_anti").withColumn("txn_ts", offset_to_wall_time("date"))
    rows = keep_last(rows, ["run_id", "txn_ts", "amount", "closing_balance", "acc_number"], ["rec_no"])
    zero = F.lit(0).cast(A.MONEY)
    klass = record_class()
    whole = F.abs(A.truncate_whole("amount")).cast("decimal(20,0)").cast("string")
    txn_id = F.concat(F.lit("dummy_"), F.date_format("txn_ts", "yyyyMMddHHmmss"), whole, F.col("acc_number"))
    ledger = rows.withColumn("_class", klass).select(
        "run_id", "acc_number",
        txn_id.alias("txn_id"),
        F.col("txn_ts").alias("txn_date"),
        F.col("_class").alias("txn_type"),
        F.when(F.col("is_debit"), F.abs("amount")).otherwise(zero).cast(A.MONEY).alias("dr_amt"),
        F.when(F.col("is_credit"), F.col("amount")).otherwise(zero).cast(A.MONEY).alias("cr_amt"),
        F.when(F.col("_class") == "Commission", F.col("amount")).otherwise(zero).cast(A.MONEY).alias("comms"),
        F.lit(False).alias("is_float"),
        F.col("closing_balance").alias("balance"),
    )
    return ledger, body_rejects.select("run_id", "reason").distinct()
