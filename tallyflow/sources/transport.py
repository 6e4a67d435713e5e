"""Message transports with the same ``key``/``value`` shape: Kafka and a Parquet folder.

``KafkaTopic`` is the production transport (it needs the Kafka connector on
the classpath). ``FolderTopic`` keeps a topic as Parquet files in a shared
folder, one subfolder per write, which a file stream source reads in order of
arrival. It stands in where no broker is reachable and in tests.

Both writers take the same call, ``append(messages, write_id, num_files, order_by)``,
and send a bounded set of messages in one Spark job. The folder shows a write to its
readers only when it is complete, and writing a ``write_id`` again after that is a
no-op, so a retried write neither loses nor adds messages. Kafka's sink has no such
commit: a write that failed half-way and is sent again repeats some messages.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import MESSAGE_SCHEMA


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, old: str, new: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not path(old).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(path(old), path(new)):
        raise OSError(f"{old} could not be renamed to {new}")


def topic_stream(spark: SparkSession, path: str, file_name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a message table stored as Parquet, from its earliest file.

    ``path`` is a folder; ``file_name`` restricts the stream to one file name
    pattern inside it. Files that disappear before they are read are skipped
    (the file form of tolerating lost offsets).
    """
    reader = (spark.readStream.schema(MESSAGE_SCHEMA)
              .option("ignoreMissingFiles", "true"))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


def table_stream(spark: SparkSession, table_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one stored message table given by its file or folder path."""
    parent, _, name = table_file.rstrip("/").rpartition("/")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_file)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return topic_stream(spark, table_file, None, max_files_per_trigger)
    return topic_stream(spark, parent, name, max_files_per_trigger)


@dataclass
class FolderTopic:
    """A topic kept as Parquet files under ``path``, one subfolder per committed write."""

    spark: SparkSession
    path: str
    name: str = "messages"

    def _write_dir(self, write_id: str) -> str:
        return f"{self.path.rstrip('/')}/write-{write_id}"

    def committed(self, write_id: str) -> bool:
        return _fs_exists(self.spark, self._write_dir(write_id))

    def append(self, messages: DataFrame, write_id: str, num_files: int | None = None,
               order_by: list[str] | None = None) -> bool:
        """Write ``messages`` (``key``, ``value`` and optional metadata) as one commit.

        Returns False when ``write_id`` was already committed (nothing is
        written again). ``order_by`` range-partitions the write so that files
        follow that order; ``num_files`` sets how many files it is split into.
        """
        if self.committed(write_id):
            return False
        cols = {f.name for f in MESSAGE_SCHEMA.fields}
        present = set(messages.columns)
        out = messages.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in present else
             (F.lit(self.name) if f.name == "topic" else
              F.current_timestamp() if f.name == "timestamp" else F.lit(None)).cast(f.dataType)).alias(f.name)
            for f in MESSAGE_SCHEMA.fields
        ] + [F.col(c) for c in messages.columns if c not in cols])
        if order_by:
            n = num_files or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        elif num_files:
            out = out.repartition(num_files)
        # Readers skip names that start with an underscore; the finished write appears by one rename.
        staged = f"{self.path.rstrip('/')}/_writing-{write_id}-{uuid.uuid4().hex[:8]}"
        out.write.parquet(staged)
        _rename(self.spark, staged, self._write_dir(write_id))
        return True

    def read(self, extra_columns: list[str] | None = None) -> DataFrame:
        """Every committed message (batch read)."""
        cols = [f.name for f in MESSAGE_SCHEMA.fields] + list(extra_columns or [])
        if not _fs_exists(self.spark, self.path):
            return self.spark.createDataFrame([], MESSAGE_SCHEMA).select(*cols)
        df = self.spark.read.option("recursiveFileLookup", "true").parquet(self.path)
        return df.select(*cols)

    def held(self, spark: SparkSession, column: str) -> DataFrame:
        """Every committed message with a column of its writer."""
        return self.read([column])

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream every committed message, oldest files first."""
        reader = (self.spark.readStream.schema(MESSAGE_SCHEMA)
                  .option("ignoreMissingFiles", "true")
                  .option("recursiveFileLookup", "true"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
        return reader.parquet(self.path)


@dataclass
class KafkaTopic:
    """A Kafka topic; needs the spark-sql-kafka connector on the classpath."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    #: Partitions of the topic; with it, chunks are dealt to partitions and stay in order within each.
    partitions: int | None = None

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic, **self.options}

    def reader_options(self, starting_offsets: str = "earliest", fail_on_data_loss: bool = False,
                       max_offsets_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                "startingOffsets": starting_offsets,
                "failOnDataLoss": "true" if fail_on_data_loss else "false", **self.options}
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
        if min_partitions:
            opts["minPartitions"] = str(int(min_partitions))
        return opts

    def outgoing(self, messages: DataFrame, num_files: int | None = None,
                 order_by: list[str] | None = None) -> DataFrame:
        """The rows as the sink takes them, each topic partition in order within one task."""
        sent = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
        if self.partitions and "chunk_id" in messages.columns:
            dealt = messages.withColumn("_to", F.pmod("chunk_id", F.lit(self.partitions)).cast("int"))
            dealt = dealt.repartition(self.partitions, "_to").sortWithinPartitions(*(order_by or ["chunk_id"]))
            return dealt.select(*sent, F.col("_to").alias("partition"))
        if order_by:
            n = num_files or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            messages = messages.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        return messages.select(*sent)

    def append(self, messages: DataFrame, write_id: str = "", num_files: int | None = None,
               order_by: list[str] | None = None) -> bool:
        """Send ``key``/``value`` rows in one job; the sink delivers at least once, whatever the ``write_id``."""
        self.outgoing(messages, num_files, order_by).write.format("kafka").options(**self.writer_options()).save()
        return True

    def stream(self, spark: SparkSession, **kwargs) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.reader_options(**kwargs)).load()

    def read(self, spark: SparkSession, **kwargs) -> DataFrame:
        opts = self.reader_options(**kwargs)
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load()

    def held(self, spark: SparkSession, column: str) -> DataFrame:
        """Every message; Kafka keeps no further columns of its writer, so ``column`` is null."""
        return self.read(spark).withColumn(column, F.lit(None).cast("bigint"))
