"""Reading stored tables with their declared schemas, and JDBC reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table, read with its declared schema when one is known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table of ``schema`` without rows, which Spark reads without starting a task."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header row; types inferred unless ``schema`` is given."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def schema_from_sample(spark: SparkSession, path: str, sep: str = ",") -> T.StructType:
    """The schema inferred from a sample CSV, printed the way the stream decoder will use it."""
    schema = csv_scan(spark, path, sep).schema
    print(schema.treeString())
    return schema


def jdbc_properties(user: str | None = None, password: str | None = None,
                    driver: str | None = None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, num_partitions: int = 1,
              lower_bound: int | None = None, upper_bound: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a whole JDBC table, split into ``num_partitions`` ranges of a numeric column.

    Bounds only shape the ranges, they never filter: the first range also
    takes values below ``lower_bound`` and nulls, the last one values above
    ``upper_bound``, so every row is read exactly once. Without bounds, the
    column's minimum and maximum are fetched with one small query.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    # String predicates are not pushed to the database: some engines store
    # Spark strings as CLOB, which cannot be compared.
    props.setdefault("pushDownPredicate", "false")
    if column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        qcol = f'"{column}"'
        bounds = spark.read.jdbc(url, f"(SELECT MIN({qcol}) AS lo, MAX({qcol}) AS hi FROM {table}) b",
                                 properties=props).first()
        lower_bound = lower_bound if lower_bound is not None else bounds[0]
        upper_bound = upper_bound if upper_bound is not None else bounds[1]
    if lower_bound is None or upper_bound is None or lower_bound >= upper_bound:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound), numPartitions=num_partitions, properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 1000,
               num_partitions: int | None = None) -> None:
    """Write rows over JDBC, creating the table with Spark's type mapping when absent."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def jdbc_execute(spark: SparkSession, url: str, statement: str,
                 properties: dict[str, str] | None = None) -> int:
    """Run one SQL statement (DDL or DELETE) on the database from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return int(stmt.executeUpdate(statement))
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_table_exists(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        for candidate in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, candidate, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False
    finally:
        conn.close()
