"""Rules of statement files on hand-built rows (all made up for the test)."""

import json

from pyspark.sql import functions as F

from ledgerline.operators.json_statements import parse_bodies
from ledgerline.operators.scans import is_negative_number


def test_only_json_arrays_of_objects_are_read(spark):
    record = {"date": "2024-01-01T00:00:00.000Z", "amount": 5}
    bodies = [json.dumps([record]), " [] \n", json.dumps(record), "[null]", json.dumps([record]) + " stray", "[{", None]
    got = parse_bodies(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")).orderBy("n").collect()
    assert [None if r["records"] is None else len(r["records"]) for r in got] == [1, 0, None, None, None, None, None]


def test_only_plain_numbers_are_negative(spark):
    texts = ["-5", " -5.25 ", "-.5", "-0", "-5d", "-5f", "-Infinity", "5", "x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_negative_number(F.col("t"))).collect()
    assert [bool(r[0]) for r in got] == [True, True, True, *[False] * 6]
