"""Declared schemas of the contact records, messages and partial-count logs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 contact fields in declared order; these seven are 32-bit integers.
CONTACT_FIELDS = [
    "age", "job", "marital", "education", "default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign", "pdays",
    "previous", "poutcome", "deposit",
]
INT_FIELDS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
TEXT_FIELDS = [f for f in CONTACT_FIELDS if f not in INT_FIELDS]

OUTCOME = "deposit"
YES = "yes"
NO = "no"


def _field(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType() if name in INT_FIELDS else T.StringType(), True)


CONTACT_SCHEMA = T.StructType([_field(f) for f in CONTACT_FIELDS])

# Columns that some uploads add. New ones go to the end, so older messages and files keep their meaning.
EXTENDED_SCHEMA = T.StructType([*CONTACT_SCHEMA.fields, T.StructField("channel", T.StringType(), True),
                                T.StructField("score", T.DoubleType(), True)])

BANK_RECORDS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True),
     T.StructField("line_no", T.LongType(), True)] + list(CONTACT_SCHEMA.fields)
)

# Messages as a stream reader sees them (the Kafka source's columns, minus timestampType).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

_B = T.StructField("batch_id", T.LongType(), True)


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


def _l(name: str) -> T.StructField:
    return T.StructField(name, T.LongType(), True)


# The five partial-count logs: one row per group per micro-batch, tagged with batch_id.
LOG_SCHEMAS = {
    "deposit_by_job": T.StructType([_B, _s("job"), _l("nb_depots")]),
    "deposit_by_marital": T.StructType([_B, _s("marital"), _l("nb_depots")]),
    "deposit_by_education": T.StructType([_B, _s("education"), _l("nb_depots")]),
    "yes_rate_by_contact": T.StructType(
        [_B, _s("contact"), _l("total"), _l("yes_count"),
         T.StructField("yes_rate", T.DoubleType(), True)]),
    "deposit_by_housing": T.StructType([_B, _s("housing"), _s("deposit"), _l("nb")]),
}

LOG_TABLES = list(LOG_SCHEMAS)
RAW_TABLE = "bank_data"

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("props", T.StringType(), True),
])

# Schemas of the stored tables, used to read them without inference.
TABLE_SCHEMAS = {
    "bank_records": BANK_RECORDS_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "changed_uploads": LANDING_LINES_SCHEMA,
    "events": EVENTS_SCHEMA,
    **LOG_SCHEMAS,
}
