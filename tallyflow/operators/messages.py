"""Operators over message tables: decoding, quarantine and repeat detection.

A message table has the stream reader's columns (topic, partition, offset,
timestamp, key, value). These functions work on a static table and, except
where noted, on a streaming DataFrame too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from ..functions.codec import (CORRUPT_COLUMN, JSON_TIME_OPTIONS, _alone, _elements, _elements_and_misfit, _exact, corrupt_flag,
                               decode_binary_value, value_text)
from ..schemas import CONTACT_SCHEMA


def decode_value(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Value bytes as text; the key and metadata other than ``keep`` are dropped."""
    return messages.select(*keep, value_text("value").alias("value_text"))


def decode_messages(messages: DataFrame, schema: T.StructType = CONTACT_SCHEMA,
                    keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Each message decoded into the typed fields of ``schema``, keeping ``keep`` columns.

    One output row per message: a field of the wrong type is null on its own;
    a null, empty or malformed value gives a row of nulls.
    """
    data = decode_binary_value("value", schema).alias("_data")
    return messages.select(*keep, data).select(*keep, *[F.col(f"_data.`{f.name}`").alias(f.name) for f in schema.fields])


def decode_to_store(messages: DataFrame, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """The rows of ``decode_messages`` without further columns, for callers that persist or write them at once.

    Each step is a projection of its own, which Spark compiles, so decoding takes less time. But a filter
    on the result may move below the steps, and Spark then works them out once more for it.
    """
    value = F.col("value")
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    return (messages.select(value, _elements(text, schema, JSON_TIME_OPTIONS).alias("_elements"))
            .select(value, _alone(F.col("_elements")).alias("_record"))
            .select(_exact(F.col("_record"), text, schema, JSON_TIME_OPTIONS).alias("_record"))
            .select(*[F.col("_record")[f.name].alias(f.name) for f in schema.fields]))


def decode_whole(messages: DataFrame, schema: T.StructType = CONTACT_SCHEMA, whole: str = "whole") -> DataFrame:
    """The rows of ``decode_to_store`` and a column that tells which messages hold a record that is fully decoded.

    It is false for null and empty values and for those that ``corrupt_messages`` lists. Each value is
    parsed once for both, so use the column in an aggregate; Spark would parse once more for a filter.
    """
    value = F.col("value")
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    parsed = messages.select(value, _elements_and_misfit(text, schema, JSON_TIME_OPTIONS).alias("_parsed"))
    record = _alone(F.col("_parsed")["w"])
    return (parsed.select(value, record.alias("_record"), F.col("_parsed")[CORRUPT_COLUMN].isNull().alias("_typed"))
            .select(_exact(F.col("_record"), text, schema, JSON_TIME_OPTIONS).alias("_record"),
                    (F.col("_record").isNotNull() & F.col("_typed")).alias(whole))
            .select(*[F.col("_record")[f.name].alias(f.name) for f in schema.fields], whole))


def corrupt_messages(messages: DataFrame, schema: T.StructType = CONTACT_SCHEMA,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Messages whose non-empty value cannot be fully decoded, with the value as text."""
    return (messages.where(corrupt_flag("value", schema))
            .select(*keep, value_text("value").alias("value_text")))


def repeated_values(messages: DataFrame) -> DataFrame:
    """Values carried by two or more messages, with copy count and first and last time.

    Grouping is by the value bytes; the partial aggregate combines copies
    before the shuffle, so a value repeated very often costs one row per task.
    """
    return (messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .where(F.col("n_copies") > 1)
            .select(value_text("value").alias("value_text"), "n_copies", "first_time", "last_time"))


def dedupe_republished(messages: DataFrame) -> DataFrame:
    """Keep the earliest message (by time, then partition and offset) of each value on its topic.

    Republished copies repeat an earlier value at a later offset and time. Null
    and empty values (tombstones) are not records and are kept as they are. The
    earliest copy is found with a ``min`` over a struct, an aggregate that is
    combined map-side, so a heavily repeated value never gathers on one task.
    """
    fields = ["timestamp", "partition", "offset", "key"]
    has_value = F.col("value").isNotNull() & (F.length("value") > 0)
    firsts = (messages.where(has_value)
              .groupBy("topic", "value")
              .agg(F.min(F.struct(*fields)).alias("_first")))
    kept = firsts.select(*[F.col(f"_first.{f}").alias(f) for f in fields], "topic", "value")
    blanks = messages.where(~has_value | F.col("value").isNull())
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return kept.select(*cols).unionByName(blanks.select(*cols))


def dedupe_republished_stream(messages: DataFrame, delay: str) -> DataFrame:
    """Streaming form: drop a value seen again on its topic within ``delay`` of event time.

    Null and empty values are not records and all pass. ``delay`` bounds the state: a
    copy republished later than that after the first is kept, and a message that
    arrives more than ``delay`` behind the newest one is dropped as late. So choose a
    delay above the longest time between copies and above the worst lateness.
    """
    has_value = F.coalesce(F.length("value") > 0, F.lit(False))
    records = messages.where(has_value).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "value"])
    return records.unionByName(messages.where(~has_value))
