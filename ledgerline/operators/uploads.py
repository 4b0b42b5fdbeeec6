"""Upload requests: routing each run's file manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File formats a statement may come in (text after the last '/' of the MIME type).
SUPPORTED_FORMATS = ["csv", "json", "pdf", "zip", "vnd.openxmlformats-officedocument.spreadsheetml.sheet"]
TXN_FILE = "txn_stmt"
COMMS_FILE = "comms_stmt"


def file_format(file_type: Column) -> Column:
    return F.lower(F.trim(F.substring_index(file_type, "/", -1)))


def route(requests: DataFrame) -> DataFrame:
    """One row per chosen file of each run's manifest.

    Works inside each request row with array functions, so routing needs no
    shuffle: the first statement file and every commission file are chosen;
    a missing or unusable statement file yields a failing 'txn_stmt' row.
    """
    files = F.col("files")
    kinds = F.transform(files, lambda f: f["file_of"])
    txn_pos = F.array_position(kinds, TXN_FILE)
    entry = F.when(txn_pos > 0, F.element_at(files, txn_pos.cast("int")))
    fmt = file_format(entry["file_type"])
    ok = F.coalesce(fmt.isin(*SUPPORTED_FORMATS) & entry["file_err"].isNull(), F.lit(False))
    txn_row = F.struct(
        F.lit(TXN_FILE).alias("role"),
        F.when(txn_pos > 0, (txn_pos - 1).cast("int")).alias("file_no"),
        F.when(ok, entry["file_name"]).alias("file_name"),
        fmt.alias("format"),
        ok.alias("ok"),
        F.when(txn_pos == 0, F.lit("missing")).when(~ok, F.lit("unsupported")).alias("reason"),
    )
    comms_rows = F.filter(
        F.transform(
            files,
            lambda f, i: F.struct(
                F.lit(COMMS_FILE).alias("role"),
                i.cast("int").alias("file_no"),
                f["file_name"].alias("file_name"),
                file_format(f["file_type"]).alias("format"),
                F.coalesce(file_format(f["file_type"]).isin(*SUPPORTED_FORMATS) & f["file_err"].isNull(), F.lit(False)).alias("ok"),
                F.lit(None).cast("string").alias("reason"),
                (f["file_of"] == COMMS_FILE).alias("_keep"),
            ),
        ),
        lambda s: F.coalesce(s["_keep"], F.lit(False)),
    )
    comms_rows = F.transform(comms_rows, lambda s: s.dropFields("_keep"))
    chosen = F.concat(F.array(txn_row), comms_rows)
    return requests.select("run_id", F.explode(chosen).alias("r")).select("run_id", "r.*")
