from pyspark.sql import functions as F

from tallyflow.functions.codec import corrupt_flag, json_decode

# Made-up message values, most of them damaged on purpose.
VALUES = {
    '{"age":1}': {"age": 1}, ' {"age":1} \n': {"age": 1}, "{}": {}, '{"job":1.50}': {"job": "1.50"},
    '{"job":1e5}': {"job": "1e5"}, '{"job":true}': {"job": "true"}, '{"job":"\\"loan\\": 1.50"}': {"job": '"loan": 1.50'},
    '{"age":1} {"age":2}': None, '{"age":1}}': None, "{'age':30}": None, '{"age":1},"x":{"b":2}': None, "null": None,
    "[1]": None, '{"age":1},{"age":2}': None, '{"age":1': None, '{"age":1},': None, "text": None,
}


def test_only_one_complete_object_is_a_record(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "value string")
    got = rows.select("value", json_decode(F.col("value")).alias("d"), corrupt_flag(F.col("value").cast("binary")).alias("bad"))
    for r in got.collect():
        record = None if r["d"] is None else {k: v for k, v in r["d"].asDict().items() if v is not None}
        assert record == VALUES[r["value"]], r["value"]
        assert r["bad"] == (record is None), r["value"]
