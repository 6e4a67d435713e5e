"""The bank-campaign preset: every job wired to its stored tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame. Jobs that write (topics, stream
checkpoints, result tables) work in a fresh folder below the session's shared
checkpoint folder.

Tables: ``bank_records`` (landed contact records), ``topic_messages`` (the
message topic), ``landing_lines`` (raw uploaded CSV lines), the five
partial-count logs, and ``events`` (a generic table for the codec).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.codec import JSON_TIME_OPTIONS, json_decode, json_encode, ratio
from ..operators import audit, drift, metrics, numbering, profile, reports, spelling
from ..operators.messages import (corrupt_messages, decode_messages, dedupe_republished,
                                  dedupe_republished_stream, repeated_values)
from ..schemas import CONTACT_FIELDS, CONTACT_SCHEMA, EVENTS_SCHEMA, EXTENDED_SCHEMA, LOG_SCHEMAS, RAW_TABLE
from ..session import work_dir
from ..sources import landing
from ..sources.sinks import ParquetStore
from ..sources.tables import read_table, table_path
from ..sources.transport import FolderTopic, table_stream
from ..sources.versions import VersionedStore
from ..streaming import running, summaries, trend, upkeep
from ..streaming.ingest import IngestJob
from ..streaming.publish import CHUNKS_PER_WRITE, ChunkPublisher, UploadNumbers, chunked_messages
from .dashboard import version_tiles

RECORD_ORDER = ("source_file", "line_no")
TOPIC_ORDER = ("partition", "offset")
#: Files that a micro-batch takes at most; later batches take the rest.
FILES_PER_BATCH = 64


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_records")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- per-batch aggregates over the landed records ---------------------------------

def deposit_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filtered_count(_records(spark, tables_dir), "job")


def deposit_by_marital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filtered_count(_records(spark, tables_dir), "marital")


def deposit_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filtered_count(_records(spark, tables_dir), "education")


def yes_rate_by_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rate_by(_records(spark, tables_dir), "contact")


def yes_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rate_by(_records(spark, tables_dir), "month")


def deposit_by_housing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cross_count(_records(spark, tables_dir), ["housing", "deposit"])


def cross_count_loan_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cross_count(_records(spark, tables_dir), ["loan", "deposit"])


def filter_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.filter_outcome(_records(spark, tables_dir), "deposit", "yes")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbering.row_count(_records(spark, tables_dir))


def raw_row_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_row_total(_records(spark, tables_dir))


# ---- numbering and chunks ----------------------------------------------------------

def dense_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir).select(*RECORD_ORDER)
    return numbering.dense_row_id(records, *RECORD_ORDER).select("row_id", *RECORD_ORDER)


def chunk_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir).select(*RECORD_ORDER)
    return numbering.chunk_plan(numbering.dense_row_id(records, *RECORD_ORDER))


def chunk_slice(spark: SparkSession, tables_dir: str, index: int | None = None) -> DataFrame:
    """Records of chunk ``index`` (default: the last chunk), columns unchanged."""
    records = _records(spark, tables_dir)
    if index is None:
        index = numbering.last_chunk_index(records)
    return numbering.chunk_slice(records, *RECORD_ORDER, index=index)


def _published(spark: SparkSession, messages: DataFrame, work: str, chunks_per_write: int) -> DataFrame:
    publisher = ChunkPublisher(spark, FolderTopic(spark, f"{work}/topic", "bank-contacts"), work, chunks_per_write)
    publisher.publish(messages)
    topic = publisher.topic.read(["chunk_id", "row_id"])
    return topic.select("row_id", "chunk_id", F.lit(None).cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"))


def publish_contacts_to_topic(spark: SparkSession, tables_dir: str,
                              chunks_per_write: int = CHUNKS_PER_WRITE) -> DataFrame:
    """Publish every record as a JSON message in chunk order; return what the topic holds."""
    messages = chunked_messages(_records(spark, tables_dir), *RECORD_ORDER)
    return _published(spark, messages, work_dir(spark, "publish"), chunks_per_write)


def per_batch_partials(spark: SparkSession, tables_dir: str, size: int = numbering.CHUNK_SIZE) -> DataFrame:
    """Contact-rate rows per batch of ``size`` consecutive messages (partition, offset order)."""
    decoded = decode_messages(_messages(spark, tables_dir), keep=TOPIC_ORDER)
    numbered = numbering.dense_row_id(decoded.select(*TOPIC_ORDER, "contact", "deposit"), *TOPIC_ORDER)
    batched = numbered.withColumn("batch_id", numbering.chunk_id("row_id", size))
    return (batched.groupBy("batch_id", "contact")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.when(F.col("deposit") == "yes", 1).otherwise(0)).cast("bigint").alias("yes_count"))
            .withColumn("yes_rate", ratio("yes_count", "total")))


def number_new_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the landed records, then the good lines of a new upload after them."""
    numbers = UploadNumbers(spark, work_dir(spark, "numbers"))
    earlier = numbers.number(_records(spark, tables_dir).select(*RECORD_ORDER), "landed", *RECORD_ORDER)
    lines = landing.landing_records(_lines(spark, tables_dir)).select(F.col("file_name").alias("source_file"), "line_no")
    new = numbers.number(lines, "new", *RECORD_ORDER)
    return earlier.unionByName(new).select("row_id", *RECORD_ORDER)


# ---- messages ------------------------------------------------------------------------

def decode_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_messages(spark, tables_dir), CONTACT_SCHEMA, keep=TOPIC_ORDER)


def corrupt_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrupt_messages(_messages(spark, tables_dir), CONTACT_SCHEMA, keep=TOPIC_ORDER)


def repeated_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_values(_messages(spark, tables_dir))


def dedupe_republished_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_republished(_messages(spark, tables_dir))


def events_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every events row as JSON and decode it back with the table's schema."""
    events = read_table(spark, tables_dir, "events")
    encoded = events.select(json_encode([f.name for f in EVENTS_SCHEMA.fields]).alias("value"))
    decoded = encoded.select(json_decode(F.col("value"), EVENTS_SCHEMA, JSON_TIME_OPTIONS).alias("d"))
    return decoded.select("d.*")


# ---- profiles ------------------------------------------------------------------------

def text_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.text_field_profile(_records(spark, tables_dir))


def approx_distinct_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_per_field(_records(spark, tables_dir))


def approx_duration_quantiles_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quantiles_by(_records(spark, tables_dir), "deposit", "duration")


def contact_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the contacts on the topic differ from the landed ones, per field."""
    return drift.drift(_records(spark, tables_dir), decode_messages(_messages(spark, tables_dir), keep=())).toDF(
        "field", "drift", "null_share_records", "null_share_messages")


# ---- merged reports over the partial logs ---------------------------------------------

def housing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.housing_totals(_log(spark, tables_dir, "deposit_by_housing"))


def housing_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.housing_pivot(_log(spark, tables_dir, "deposit_by_housing"))


def housing_pivot_discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.housing_pivot_discovered(_log(spark, tables_dir, "deposit_by_housing"))


def marital_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_of_total(_log(spark, tables_dir, "deposit_by_marital"), "marital")


def education_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_of_total(_log(spark, tables_dir, "deposit_by_education"), "education")


def job_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_totals(_log(spark, tables_dir, "deposit_by_job"))


def job_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_ranking(_log(spark, tables_dir, "deposit_by_job"))


def contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contact_rate(_log(spark, tables_dir, "yes_rate_by_contact"))


def rate_aggregation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_aggregation_audit(_log(spark, tables_dir, "yes_rate_by_contact"))


def partial_logs_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = {n: _log(spark, tables_dir, n) for n in LOG_SCHEMAS}
    return reports.partial_logs_consistency(logs["deposit_by_job"], logs["deposit_by_marital"],
                                            logs["deposit_by_education"], logs["yes_rate_by_contact"],
                                            logs["deposit_by_housing"])


def retried_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.retried_batches(_log(spark, tables_dir, "yes_rate_by_contact"))


def audit_logs_against_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the partial logs beside those of the raw table, to find what was stored twice or lost."""
    return audit.audit_logs(_records(spark, tables_dir), {n: _log(spark, tables_dir, n) for n in LOG_SCHEMAS})


def compact_old_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw table and the partial logs, merge all batches but the newest, and return what the logs then hold."""
    store = VersionedStore(spark, work_dir(spark, "compact"))
    store.overwrite(_records(spark, tables_dir).select(*CONTACT_FIELDS), RAW_TABLE)
    for name in LOG_SCHEMAS:
        store.overwrite(_log(spark, tables_dir, name), name)
    store.commit()
    after = upkeep.merge_old_batches(store)
    rows = numbering.row_count(after.read(RAW_TABLE, CONTACT_SCHEMA))
    nothing = {n: F.lit(None).cast("string").alias(n) for n in ("label", "series")}
    count = rows.select(F.lit("bank_records").alias("log"), F.lit(None).cast("bigint").alias("batch_id"), *nothing.values(),
                        F.col("n").alias("amount"), F.lit(None).cast("bigint").alias("yes_count"))
    return upkeep.stored_lines(after).unionByName(count)


def unify_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with the text fields in their usual spellings."""
    return spelling.unify_spellings(_records(spark, tables_dir))


# ---- landed CSV ----------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def landing_csv_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the uploaded lines to a records table and a quarantine table; return the records."""
    path = work_dir(spark, "landing")
    landing.store_landing(_lines(spark, tables_dir), path)
    return landing.stored_records(spark, path)


def landing_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_bad_lines(_lines(spark, tables_dir))


def schema_from_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of the uploaded files, print it as a tree and return it, one row per column."""
    inferred = landing.infer_landing_schema(_lines(spark, tables_dir))
    # As many rows as the files have columns.
    columns = spark.createDataFrame(inferred.collect(), inferred.schema)
    landing.schema_tree(columns)
    return columns


def publish_landing_files(spark: SparkSession, tables_dir: str,
                          chunks_per_write: int = CHUNKS_PER_WRITE) -> DataFrame:
    """Store the uploaded lines, bad ones apart, publish the good ones in chunks and return what the topic holds."""
    work = work_dir(spark, "publish")
    landing.store_landing(_lines(spark, tables_dir), f"{work}/landing")
    messages = chunked_messages(landing.stored_records(spark, f"{work}/landing"), "file_name", "line_no")
    return _published(spark, messages, work, chunks_per_write)


def ingest_changed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take uploads with headers of their own through the topic into the raw table; return it with the added columns."""
    work = work_dir(spark, "changed-uploads")
    landing.store_landing(read_table(spark, tables_dir, "changed_uploads"), f"{work}/landing", EXTENDED_SCHEMA, any_header=True)
    records = landing.stored_records(spark, f"{work}/landing", EXTENDED_SCHEMA)
    messages = chunked_messages(records, "file_name", "line_no", EXTENDED_SCHEMA.names)
    topic = FolderTopic(spark, f"{work}/topic", "bank-contacts")
    if not ChunkPublisher(spark, topic, work).publish(messages):
        topic.append(messages.select("key", "value"), "none")  # a topic without messages can be read too
    job = IngestJob(VersionedStore(spark, f"{work}/tables"), f"{work}/checkpoint", schema=EXTENDED_SCHEMA)
    job.run(topic.stream())
    return job.raw_table()


# ---- streaming jobs --------------------------------------------------------------------

def topic_source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The stored topic as a stream, from its earliest message."""
    return table_stream(spark, table_path(tables_dir, "topic_messages"), max_files_per_trigger)


def ingest_job(spark: SparkSession, root: str, reset_on_first_batch: bool = True,
               after_write=None, checkpoint: str | None = None) -> IngestJob:
    return IngestJob(ParquetStore(spark, f"{root}/tables"), checkpoint or f"{root}/checkpoint",
                     reset_on_first_batch, after_write)


def ingest_topic_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the whole topic; return the raw table it wrote."""
    job = ingest_job(spark, work_dir(spark, "ingest"))
    job.run(topic_source(spark, tables_dir))
    return job.raw_table()


def stream_batch_progress(spark: SparkSession, tables_dir: str,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    job = ingest_job(spark, work_dir(spark, "ingest"))
    job.run(topic_source(spark, tables_dir, max_files_per_trigger))
    return job.progress()


def stream_running_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "running-rate")
    agg = running.running_rate(topic_source(spark, tables_dir), "contact")
    running.run_complete(agg, f"{work}/result", f"{work}/checkpoint")
    return running.with_rate(running.read_result(agg, f"{work}/result"))


def stream_running_housing_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "running-pivot")
    agg = running.running_pivot(topic_source(spark, tables_dir))
    running.run_complete(agg, f"{work}/result", f"{work}/checkpoint")
    return running.read_result(agg, f"{work}/result")


def backlog_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "backlog")
    agg = running.backlog_accounting(topic_source(spark, tables_dir))
    running.run_complete(agg, f"{work}/result", f"{work}/checkpoint")
    return running.read_result(agg, f"{work}/result")


def daily_yes_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate per day of the topic's messages, and over the last seven days."""
    work = work_dir(spark, "trend")
    days = trend.running_days(topic_source(spark, tables_dir))
    running.run_complete(days, f"{work}/days", f"{work}/checkpoint")
    return trend.with_last_days(running.read_result(days, f"{work}/days"))


def rolling_profile_from_daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different messages and median call duration over 30 days up to each day, from summaries kept by the stream."""
    work = work_dir(spark, "summaries")
    store = VersionedStore(spark, f"{work}/days")
    summaries.run_summaries(topic_source(spark, tables_dir), store, f"{work}/checkpoint")
    return summaries.rolling_profile(store.version())


def stream_dedupe_within_watermark(spark: SparkSession, tables_dir: str, delay: str | None = None) -> DataFrame:
    """Run the topic through the stream that drops republished copies; return the messages that remain.

    Values are remembered for ``delay`` of message time, by default for as long as the
    stored topic lasts, so that no copy passes and no late message is lost.
    """
    if delay is None:
        first, last = _messages(spark, tables_dir).agg(F.unix_seconds(F.min("timestamp")), F.unix_seconds(F.max("timestamp"))).first()
        delay = f"{(last or 0) - (first or 0) + 60} seconds"
    work = work_dir(spark, "stream-dedupe")
    kept = dedupe_republished_stream(topic_source(spark, tables_dir), delay)
    running.run_to_files(kept.select("topic", "partition", "offset", "value"), f"{work}/result", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/result")


def uploads_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store uploaded lines (bad ones apart), publish the good ones, ingest the topic and return all tiles."""
    work = work_dir(spark, "uploads")
    landing.store_landing(_lines(spark, tables_dir), f"{work}/landing")
    messages = chunked_messages(landing.stored_records(spark, f"{work}/landing"), "file_name", "line_no")
    topic = FolderTopic(spark, f"{work}/topic", "bank-contacts")
    if not ChunkPublisher(spark, topic, work).publish(messages):
        topic.append(messages.select("key", "value"), "none")  # a topic without messages can be read too
    job = IngestJob(VersionedStore(spark, f"{work}/tables"), f"{work}/checkpoint")
    job.run(topic.stream())
    return version_tiles(job.store.version())


def message_source_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "message-text")
    running.run_to_files(running.message_text(topic_source(spark, tables_dir)), f"{work}/result",
                         f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/result")


def message_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write key/value of every message to a new folder topic in one job and read it back."""
    topic = FolderTopic(spark, f"{work_dir(spark, 'sink')}/topic", "bank-contacts")
    messages = _messages(spark, tables_dir).select("key", "value")
    topic.append(messages, write_id="0")
    topic.append(messages, write_id="0")  # a retried write of the same id adds nothing
    return topic.read().select("key", "value")


def raw_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the contact fields in a new raw table (overwrite twice) and read it back."""
    store = ParquetStore(spark, work_dir(spark, "raw"))
    rows = _records(spark, tables_dir).select(*CONTACT_FIELDS)
    store.create_if_absent("bank_data", CONTACT_SCHEMA)
    store.overwrite(rows, "bank_data")
    store.overwrite(rows, "bank_data")
    return store.read("bank_data", CONTACT_SCHEMA)


def topic_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate per contact type over the decoded topic (one pass, no stream)."""
    return metrics.rate_by(decode_topic(spark, tables_dir), "contact")
