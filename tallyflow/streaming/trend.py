"""Outcome rate per day of message time, and over the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.codec import outcome_flag, ratio
from ..operators.messages import decode_messages
from ..schemas import OUTCOME, YES

SECONDS_A_DAY = 86_400


def running_days(messages: DataFrame, outcome: str = OUTCOME, value: str = YES) -> DataFrame:
    """Streaming count of messages, and of those with the outcome, per UTC day of their own timestamp.

    Every day stays in the state, one row each, so a message counts however late it comes.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / SECONDS_A_DAY).cast("int"))
    return decode_messages(messages, keep=("timestamp",)).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.sum(outcome_flag(outcome, value)).cast("bigint").alias("yes_count"))


def with_last_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """``daily`` with its rate, and sums and rate over each day and the ``days - 1`` calendar days before it.

    Each day hands its counts to the days that they count for, so one grouping sums
    them and no task needs all days. Days without messages have no row.
    """
    handed = daily.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    own = F.col("_ahead") == 0
    sums = handed.groupBy(F.date_add("day", F.col("_ahead")).alias("day")).agg(
        F.sum(F.when(own, F.col("total"))).alias("total"), F.sum(F.when(own, F.col("yes_count"))).alias("yes_count"),
        F.sum("total").alias(f"total_{days}d"), F.sum("yes_count").alias(f"yes_count_{days}d"))
    return sums.where(F.col("total").isNotNull()).select(
        "day", "total", "yes_count", ratio("yes_count", "total").alias("yes_rate"), f"total_{days}d",
        f"yes_count_{days}d", ratio(f"yes_count_{days}d", f"total_{days}d").alias(f"yes_rate_{days}d"))
