"""Wide and long factor tables on a hand-built scorecard."""

import datetime as dt

from ledgerline.operators.scorecard import factor_records, factor_table

DAY = dt.date(2024, 1, 31)


def test_each_factor_becomes_columns_and_records(spark):
    scores = [
        ("RMTN", "1", "m", "monthly_comms", 12.5, 3), ("RMTN", "1", "m", "30_day_avg_txns", 4.0, 1),
        ("CCA", "1", "m", "monthly_comms", None, 0), ("CCA", "2", "n", "7_day_avg_comms", 0.1, 2),
    ]
    scorecard = spark.createDataFrame([(*s, DAY, DAY, 1, 1) for s in scores], (
        "acc_prvdr_code string, acc_number string, cs_model_code string, csf_type string, g_val double, n_val int, "
        "meta_txn_start_date date, meta_txn_end_date date, meta_txn_days int, meta_cal_days int"
    ))
    wide = {(r["acc_prvdr_code"], r["acc_number"]): r.asDict() for r in factor_table(scorecard).collect()}
    names = {s[3] for s in scores}
    for provider, account in {s[:2] for s in scores}:
        found = {name: (wide[provider, account][f"{name}_g"], wide[provider, account][f"{name}_band"]) for name in names}
        given = {s[3]: s[4:] for s in scores if s[:2] == (provider, account)}
        assert found == {name: given.get(name, (None, None)) for name in names}
        assert wide[provider, account]["meta_txn_end_date"] == DAY
    assert len(wide) == 3
    listed = factor_table(scorecard, sorted(names))
    assert sorted(map(str, listed.collect())) == sorted(map(str, factor_table(scorecard).select(listed.columns).collect()))
    records = {(r["acc_prvdr_code"], r["acc_number"]): [tuple(f) for f in r["factors"]] for r in factor_records(scorecard).collect()}
    assert records == {
        ("RMTN", "1"): [("30_day_avg_txns", 1, 4.0), ("monthly_comms", 3, 12.5)],
        ("CCA", "1"): [("monthly_comms", 0, None)], ("CCA", "2"): [("7_day_avg_comms", 2, 0.1)],
    }
