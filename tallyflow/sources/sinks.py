"""Table stores with retry-safe, per-batch writes: Parquet folders and JDBC.

Both stores offer the same calls:

* ``replace_batch(df, table, batch_id, reset=False)``: the rows of one
  micro-batch replace whatever that batch wrote before, so a retried batch
  leaves one copy; with ``reset=True`` the whole table is replaced instead
  (the first batch of a new run).
* ``append(df, table)``: plain append, creating the table when absent.
* ``overwrite(df, table)``: replace the whole table.
* ``read(table, schema)``: the whole table with its declared types.
* ``commit()``: end a group of writes. Here each write shows at once; a
  ``VersionedStore`` (see ``sources.versions``) shows them together.

The Parquet store partitions every table by ``batch_id`` and replaces one
batch with dynamic partition overwrite. The JDBC store deletes a batch's rows
before inserting them again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schemas import CONTACT_SCHEMA, LOG_SCHEMAS
from .tables import jdbc_execute, jdbc_scan, jdbc_table_exists, jdbc_write, no_rows
from .transport import _fs_exists


def _with_batch(df: DataFrame, batch_id: int | None) -> DataFrame:
    if "batch_id" in df.columns:
        return df
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


@dataclass
class ParquetStore:
    """Tables as Parquet folders under ``root``, partitioned by ``batch_id``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return _fs_exists(self.spark, self.path(table))

    def replace_batch(self, df: DataFrame, table: str, batch_id: int | None = None, reset: bool = False) -> None:
        out = _with_batch(df, batch_id)
        mode = "static" if reset else "dynamic"
        (out.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("batch_id").parquet(self.path(table)))

    def commit(self) -> None:
        """Each write shows as soon as it ends, so there is nothing left to do."""

    def append(self, df: DataFrame, table: str) -> None:
        out = _with_batch(df, None)
        out.write.mode("append").partitionBy("batch_id").parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        self.replace_batch(df, table, None, reset=True)

    def create_if_absent(self, table: str, schema: T.StructType) -> None:
        if not self.exists(table):
            empty = self.spark.createDataFrame([], schema)
            self.overwrite(empty, table)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table in ``schema``'s column order; ``batch_id`` is added to the schema if absent."""
        full = schema if "batch_id" in schema.names else T.StructType(
            list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
        if not self.exists(table):
            return self.spark.createDataFrame([], full).select(*schema.names)
        return self.spark.read.schema(full).parquet(self.path(table)).select(*schema.names)

    def read_batch(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """The rows that one batch wrote, without a look at the others."""
        path = f"{self.path(table)}/batch_id={batch_id}"
        return self.spark.read.schema(schema).parquet(path) if _fs_exists(self.spark, path) else no_rows(self.spark, schema)


@dataclass
class JdbcStore:
    """Tables in a JDBC database; per-batch replacement is a DELETE then an INSERT."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int | None = None

    def exists(self, table: str) -> bool:
        return jdbc_table_exists(self.spark, self.url, table, self.properties)

    def replace_batch(self, df: DataFrame, table: str, batch_id: int | None = None, reset: bool = False) -> None:
        out = _with_batch(df, batch_id)
        if reset or not self.exists(table):
            self.overwrite(out, table)
            return
        if batch_id is not None:
            offered = [batch_id]
        else:
            offered = [r[0] for r in out.where(F.col("batch_id").isNotNull()).select("batch_id").distinct().collect()]
        for i in range(0, len(offered), 500):
            ids = ", ".join(str(int(b)) for b in offered[i:i + 500])
            jdbc_execute(self.spark, self.url, f'DELETE FROM {table} WHERE "batch_id" IN ({ids})', self.properties)
        self.append(out, table)

    def commit(self) -> None:
        """Each write shows as soon as it ends, so there is nothing left to do."""

    def append(self, df: DataFrame, table: str) -> None:
        jdbc_write(df, self.url, table, "append", self.properties, self.batch_size, self.num_partitions)

    def overwrite(self, df: DataFrame, table: str) -> None:
        props = dict(self.properties)
        # Keep the declared table (types, grants) and only empty it, where it already exists.
        props["truncate"] = "true"
        jdbc_write(df, self.url, table, "overwrite", props, self.batch_size, self.num_partitions)

    def create_if_absent(self, table: str, schema: T.StructType) -> None:
        if not self.exists(table):
            jdbc_write(self.spark.createDataFrame([], schema), self.url, table, "ignore", self.properties,
                       self.batch_size)

    def read(self, table: str, schema: T.StructType, column: str | None = None,
             num_partitions: int = 1) -> DataFrame:
        df = jdbc_scan(self.spark, self.url, table, self.properties, column, num_partitions)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def declare_tables(store: ParquetStore | JdbcStore, raw_table: str = "bank_data") -> None:
    """Create the raw table and the five partial logs with their declared types, where absent.

    Tables that already exist are left as they are, so declaring again is safe.
    """
    raw = T.StructType(list(CONTACT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])
    store.create_if_absent(raw_table, raw)
    for name, schema in LOG_SCHEMAS.items():
        store.create_if_absent(name, schema)
