"""Parsing uploaded CSV text (one row per physical line) into typed contact records.

Each uploaded file is a set of rows ``(file_name, line_no, line)``. Line 1 is
the header naming the fields (a leading byte-order mark is not part of the
first name). Data lines are split on the JVM (see ``functions.csvtext``), mapped
to fields by the header of their file, and judged:

* ``field_count``: the line does not have exactly as many fields as declared;
* ``number_format``: an integer field is non-empty and not an optionally
  signed decimal integer within 32-bit range, or a decimal field no decimal number.

Good lines become typed records; bad lines are kept aside with their reason.
Blank lines and headers are neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..functions.csvtext import is_blank, split_fields, strict_int, strip_line_end
from ..schemas import CONTACT_SCHEMA

BOM = "\ufeff"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: its header line split into field names."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_line_end("line"), f"^{BOM}", "")
    return first.select(F.col("file_name").alias("_hfile"), split_fields(text).alias("_names"))


def header_index(lines: DataFrame, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """One row per file: the fields in its header, and the 1-based position of each declared one (0 if absent)."""
    names = header_names(lines)
    return names.select("_hfile", F.size("_names").alias("_width"), F.array(*[
        F.array_position(F.col("_names"), F.lit(f.name)).cast("int") for f in schema.fields]).alias("_idx"))


def _data_lines(lines: DataFrame) -> DataFrame:
    body = lines.where(F.col("line_no") > 1).withColumn("_text", strip_line_end("line"))
    return body.where(~is_blank("_text")).withColumn("_fields", split_fields("_text"))


def judged_lines(lines: DataFrame, schema: T.StructType = CONTACT_SCHEMA, any_header: bool = False) -> DataFrame:
    """Every non-blank data line with its typed fields and ``reason`` (null when good).

    A line has as many fields as declared or, with ``any_header``, as many as its file's
    header, which may leave out columns, add others and order them as it likes.
    """
    data = _data_lines(lines)
    # One small row per file, so adaptive execution broadcasts it; the header
    # is resolved to positions once per file, not once per line.
    index = header_index(lines, schema)
    joined = data.join(index, data["file_name"] == index["_hfile"], "left")
    names = [f.name for f in schema.fields]
    positional = F.array(*[F.lit(i + 1) for i in range(len(names))])
    idx = F.coalesce(F.col("_idx"), positional)
    declared = F.lit(len(names))
    raw = joined.select(
        "file_name", "line_no", "line",
        (F.size("_fields") != (F.coalesce("_width", declared) if any_header else declared)).alias("_uneven"),
        *[F.when(idx[i] > 0, F.try_element_at(F.col("_fields"), idx[i])).alias(f"_r{i}")
          for i in range(len(names))])
    bad_number = F.lit(False)
    typed = []
    for i, f in enumerate(schema.fields):
        text = F.col(f"_r{i}")
        if isinstance(f.dataType, T.IntegerType):
            value = strict_int(text)
            bad_number = bad_number | (text.isNotNull() & (text != "") & value.isNull())
            typed.append(value.alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            bad_number = bad_number | ((text != "") & ~text.rlike(_DECIMAL_RE))
            typed.append(text.try_cast("double").alias(f.name))
        else:
            typed.append(text.cast(f.dataType).alias(f.name))
    reason = (F.when(F.col("_uneven"), F.lit("field_count"))
              .when(F.coalesce(bad_number, F.lit(False)), F.lit("number_format")))
    return raw.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def landing_records(lines: DataFrame, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """Typed records of the good lines: file_name, line_no and the declared fields."""
    return (judged_lines(lines, schema).where(F.col("reason").isNull())
            .select("file_name", "line_no", *[f.name for f in schema.fields]))


def landing_bad_lines(lines: DataFrame, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """Quarantine list: file_name, line_no, the stored line text unchanged, and the reason."""
    return (judged_lines(lines, schema).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def store_landing(lines: DataFrame, path: str, schema: T.StructType = CONTACT_SCHEMA, any_header: bool = False) -> None:
    """Judge every line once and write a records table and a quarantine table below ``path``.

    Both come from one write: good lines go to ``is_bad=false``, bad ones to ``is_bad=true``.
    """
    judged_lines(lines, schema, any_header).withColumn("is_bad", F.col("reason").isNotNull()).write.partitionBy("is_bad").parquet(path)


def _stored_lines(spark: SparkSession, path: str, schema: T.StructType, bad: bool) -> DataFrame:
    fields = T.StructType.fromDDL("file_name string, line_no bigint, line string, reason string").fields
    full = T.StructType([*fields, *schema.fields, T.StructField("is_bad", T.BooleanType())])
    return spark.read.schema(full).parquet(path).where(F.col("is_bad") == bad)


def stored_records(spark: SparkSession, path: str, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """The records table that ``store_landing`` wrote."""
    return _stored_lines(spark, path, schema, False).select("file_name", "line_no", *schema.names)


def stored_quarantine(spark: SparkSession, path: str, schema: T.StructType = CONTACT_SCHEMA) -> DataFrame:
    """The quarantine table that ``store_landing`` wrote: place, text and reason."""
    return _stored_lines(spark, path, schema, True).select("file_name", "line_no", "line", "reason")


_INT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_landing_schema(lines: DataFrame) -> DataFrame:
    """Column names from the headers and the narrowest type holding every non-empty value.

    Values belong to the column that their own file's header names, whatever its place;
    fields beyond a header are ignored. Columns stand as in the first file's header,
    followed by those that only later files have.

    Types, narrowest first: int (32-bit), bigint (64-bit), double (decimal
    numbers), boolean (true/false in any case), else string. A column with no
    non-empty value is string. Each data line's fields are exploded with their
    column and classified once; the aggregate per column is combined
    map-side, so the shuffle carries a few rows per task whatever the data size.
    """
    text = strip_line_end("line")
    headers = header_names(lines)
    data = lines.where((F.col("line_no") > 1) & ~is_blank(text)).join(headers, F.col("file_name") == F.col("_hfile"))
    cells = (data.select("_names", F.posexplode(split_fields(text)).alias("pos", "v"))
             .select(F.get("_names", F.col("pos")).alias("column_name"), "v")
             .where(F.col("column_name").isNotNull() & F.col("v").isNotNull() & (F.col("v") != "")))
    v = F.col("v")
    is_int = v.rlike(_INT_RE)
    cls = (F.when(is_int & v.try_cast("int").isNotNull(), F.lit(1))
           .when(is_int & v.try_cast("bigint").isNotNull(), F.lit(2))
           .when(v.rlike(_DOUBLE_RE) & v.try_cast("double").isNotNull(), F.lit(3))
           .when(F.lower(v).isin("true", "false"), F.lit(4))
           .otherwise(F.lit(5)))
    flags = (cells.select("column_name", cls.alias("c"))
             .groupBy("column_name")
             .agg(F.max(F.when(F.col("c") <= 3, F.col("c"))).alias("r"),
                  F.max(F.when(F.col("c") == 4, 1).otherwise(0)).alias("b"),
                  F.max(F.when(F.col("c") == 5, 1).otherwise(0)).alias("s")))
    # One row per column name, so the window that numbers them stays small.
    names = (headers.select("_hfile", F.posexplode("_names").alias("pos", "column_name"))
             .groupBy("column_name").agg(F.min(F.struct("_hfile", "pos")).alias("_first"))
             .select(F.row_number().over(Window.orderBy("_first")).alias("position"), "column_name"))
    r, b, s = F.col("r"), F.col("b"), F.col("s")
    dtype = (F.when((s == 1) | ((b == 1) & r.isNotNull()), F.lit("string"))
             .when(b == 1, F.lit("boolean"))
             .when(r == 1, F.lit("int")).when(r == 2, F.lit("bigint")).when(r == 3, F.lit("double"))
             .otherwise(F.lit("string")))
    joined = names.join(flags, "column_name", "left")
    return joined.select(F.col("position").cast("int"), "column_name", dtype.alias("data_type"),
                         F.lit(True).alias("nullable"))


def schema_tree(schema_rows: DataFrame) -> str:
    """Print and return the inferred schema as a Spark tree string."""
    mapping = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
               "boolean": T.BooleanType(), "string": T.StringType()}
    rows = sorted(schema_rows.collect(), key=lambda r: r["position"])
    schema = T.StructType([T.StructField(r["column_name"], mapping[r["data_type"]], True) for r in rows])
    tree = schema.treeString()
    print(tree)
    return tree
