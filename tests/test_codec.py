import json

from pyspark.sql import functions as F, types as T

from tallyflow.functions.codec import corrupt_flag, decode_binary_value, format_count, json_encode
from tallyflow.operators.messages import (corrupt_messages, decode_messages, decode_to_store, decode_whole, dedupe_republished,
                                          repeated_values)
from tallyflow.schemas import CONTACT_FIELDS, CONTACT_SCHEMA, INT_FIELDS

SMALL = T.StructType([T.StructField("age", T.IntegerType()), T.StructField("job", T.StringType()),
                      T.StructField("deposit", T.StringType())])

# Made-up message values, malformed on purpose, with the expected decoding and corrupt flag.
MALFORMED = [
    ('{"age":30,"job":"a","deposit":"yes"}', (30, "a", "yes"), False),
    ('{"job":"a"}', (None, "a", None), False),
    ('{"age":30,"job":"a","extra":1}', (30, "a", None), False),
    ('{"AGE":30,"job":"a"}', (None, "a", None), False),
    ('{"age":30,"job":7,"deposit":true}', (30, "7", "true"), False),
    ('{"age":"30","job":"a","deposit":"yes"}', (None, "a", "yes"), True),
    ('{"age":3000000000,"job":"a"}', (None, "a", None), True),
    ('{"age":30,"job":"a"', (None, None, None), True),
    ("not json", (None, None, None), True),
    ('[{"age":1}]', (None, None, None), True),
    ('{"age":1} trailing', (None, None, None), True),
    ("{}", (None, None, None), False),
    ("", (None, None, None), False),
    (None, (None, None, None), False),
    ('{"job":"caf\\u00e9 ", "deposit":" Yes"}', (None, "café ", " Yes"), False),
]


def test_malformed_messages(spark):
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v, _, _ in MALFORMED], "value binary")
    out = df.select(decode_binary_value("value", SMALL).alias("d"), corrupt_flag("value", SMALL).alias("bad"))
    rows = out.select("d.age", "d.job", "d.deposit", "bad").collect()
    for (value, want, bad), r in zip(MALFORMED, rows):
        assert (r["age"], r["job"], r["deposit"]) == want, value
        assert bool(r["bad"]) == bad, value


def test_one_parse_tells_the_record_and_whether_it_is_whole(spark):
    # Made-up values that could pass for a whole record or for a broken one.
    more = ['{"end_of_value":"x","job":"a"}', '{"_corrupt_record":"x","age":1}', '{"job":{"a":1}}', '{"age":1.5}', '{"age":null}', "{'age':1}",
            '{"age":1},{"age":2}', '{"w":[1]}', '{"job":1.50}', '{"age":true,"job":-2}', " ", "null", "[]", "1", '{"age":"1","age":2}']
    values = [None if v is None else v.encode() for v, _, _ in MALFORMED] + [v.encode() for v in more] + [b'{"job":"\xff"}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in decode_whole(df, SMALL).collect()]
    holds = df.select(F.coalesce((F.length("value") > 0) & ~corrupt_flag("value", SMALL), F.lit(False))).collect()
    for value, row, record, (whole,) in zip(values, got, decode_to_store(df, SMALL).collect(), holds, strict=True):
        assert row == (*record, whole), value


def _brute_decode(value: bytes | None):
    """Brute-force decoding of one message value, written with Python's json module."""
    if value is None or len(value) == 0:
        return (None,) * 17, False
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return (None,) * 17, True
    if not isinstance(obj, dict):
        return (None,) * 17, True
    out, corrupt = [], False
    for f in CONTACT_FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS:
            if v is None:
                out.append(None)
            elif isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
                out.append(v)
            else:
                out.append(None)
                corrupt = True
        else:
            if v is None or isinstance(v, str):
                out.append(v)
            else:
                out.append(json.dumps(v))
    return tuple(out), corrupt


def test_decode_and_corrupt_match_brute_force(spark, odd_dir):
    from tallyflow.sources.tables import read_table
    msgs = read_table(spark, odd_dir, "topic_messages")
    decoded = {(r["partition"], r["offset"]): tuple(r[f] for f in CONTACT_FIELDS)
               for r in decode_messages(msgs).collect()}
    corrupt = {(r["partition"], r["offset"]) for r in corrupt_messages(msgs).collect()}
    raw = msgs.select("partition", "offset", "value").collect()
    assert len(decoded) == len({(r["partition"], r["offset"]) for r in raw})
    for r in raw:
        want, bad = _brute_decode(r["value"])
        assert decoded[(r["partition"], r["offset"])] == want, r["value"]
        assert ((r["partition"], r["offset"]) in corrupt) == bad, r["value"]


def test_encode_then_decode_roundtrip(spark, odd_dir):
    from tallyflow.sources.tables import read_table
    rec = read_table(spark, odd_dir, "bank_records").select(*CONTACT_FIELDS)
    encoded = rec.select(json_encode(CONTACT_FIELDS).alias("value"))
    back = encoded.select(decode_binary_value(F.col("value").cast("binary"), CONTACT_SCHEMA).alias("d")).select("d.*")
    assert back.exceptAll(rec).count() == 0 and rec.exceptAll(back).count() == 0


def test_events_roundtrip_keeps_microseconds(spark, odd_dir):
    from tallyflow.plans.bank import events_json_roundtrip
    from tallyflow.sources.tables import read_table
    ev = read_table(spark, odd_dir, "events")
    back = events_json_roundtrip(spark, odd_dir)
    assert back.schema == ev.schema
    assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0


def test_format_count(spark):
    df = spark.createDataFrame([(1234567,), (999,), (0,)], "n bigint")
    assert [r[0] for r in df.select(format_count("n")).collect()] == ["1,234,567", "999", "0"]


def test_repeated_values_and_dedupe(spark, odd_dir):
    from tallyflow.sources.tables import read_table
    msgs = read_table(spark, odd_dir, "topic_messages")
    rep = repeated_values(msgs)
    pdf = msgs.toPandas()
    pdf = pdf[pdf["value"].notna() & (pdf["value"].map(lambda v: v is not None and len(v) > 0))]
    counts = pdf.groupby(pdf["value"].map(bytes)).size()
    assert rep.count() == int((counts > 1).sum())
    # The same value on another topic is another record.
    both = msgs.unionByName(msgs.withColumn("topic", F.lit("another")))
    kept = dedupe_republished(both).where(F.length("value") > 0)
    assert kept.count() == kept.select("topic", "value").distinct().count() == 2 * len(counts)


def test_rows_decoded_to_be_stored_are_the_same(spark):
    # Values made up for the test, some of them damaged on purpose.
    values = [None, b"", b"{}", b"[]", b"null", b'{"age":41,"job":"admin."}', b'{"age":"x","job":1.50}', b'{"job":-7,"deposit":"yes"}',
              b'{"job":"a"} {"job":"b"}', b'{"job":"a"', b"{'job':'a'}", b'{"job":"\xff"}', b'{"job":{"a":1}}', b'{"job":"5 days","month":12}',
              b'{"age":99999999999,"job":"-"}', b'{"job":"a"},{"end_of_value":1}', b'{"job":"/x","contact":null}']
    messages = spark.createDataFrame([(v,) for v in values], "value binary")
    want, got = decode_messages(messages, keep=()), decode_to_store(messages)
    assert got.schema == want.schema and list(map(tuple, got.collect())) == list(map(tuple, want.collect()))
    assert [r["job"] for r in got.collect()][6:8] == ["1.50", "-7"]
