"""JSON message codec and small scalar helpers, all as built-in Spark expressions.

Everything here returns a ``Column`` so it stays inside whole-stage codegen and
works the same on a static table and on a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, functions as F, types as T

from ..schemas import CONTACT_SCHEMA

# Microsecond, zone-free text forms so timestamps survive a JSON round trip.
JSON_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CORRUPT_COLUMN = "_corrupt_record"


def json_encode(columns: Sequence[str | Column], options: dict[str, str] | None = None) -> Column:
    """One JSON object of the given columns, in order; null fields are left out."""
    opts = dict(JSON_TIME_OPTIONS)
    opts.update(options or {})
    return F.to_json(F.struct(*columns), opts)


def value_text(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text (null stays null, empty stays empty)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


#: Field of the mark that stands behind a wrapped value.
_END = "end_of_value"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _quoted_numbers(text: Column, names: Sequence[str]) -> Column:
    """``text`` with numbers in the fields ``names`` put in quotes, so that ``1.50`` stays as written.

    Inside a JSON string the quotes of a field name are escaped, so only real fields match.
    """
    return F.regexp_replace(text, rf'"({"|".join(names)})"(\s*:\s*)(-?[0-9][0-9.eE+-]*)', '"$1"$2"$3"')


def _marked(text: Column, schema: T.StructType, options: dict[str, str], *more: T.StructField) -> Column:
    """The record in ``text`` and a known mark, as an array ``w`` beside the fields ``more``; see ``_alone``.

    The JSON reader stops after the first value and ignores what follows. So the text
    is read as the first of two array elements: whatever else it holds shifts or breaks
    the second one, the mark. The mark is text, which any value fits: a message may have a field of its name.
    """
    element = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    wrapped = F.concat(F.lit('{"w":['), text, F.lit(f',{{"{_END}":1}}]}}'))
    return F.from_json(wrapped, T.StructType([T.StructField("w", T.ArrayType(element)), *more]),
                       {**options, "allowSingleQuotes": "false"})


def _elements(text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """The array of ``_marked``."""
    return _marked(text, schema, options)["w"]


def _elements_and_misfit(text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """``_marked`` with a text beside the array wherever a typed field holds a value that doesn't fit."""
    return _marked(text, schema, {**options, "columnNameOfCorruptRecord": CORRUPT_COLUMN},
                   T.StructField(CORRUPT_COLUMN, T.StringType()))


def _alone(elements: Column) -> Column:
    """The record of ``_elements``, or null unless its text was exactly one complete JSON object."""
    return F.when((F.size(elements) == 2) & (F.get(elements, 1)[_END] == "1"), F.get(elements, 0))


def _parsed_alone(text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """The record in ``text``, or null unless the text is exactly one complete JSON object."""
    return _once(_elements(text, schema, options), _alone)


def _exact(record: Column, text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """``record`` with numbers in text fields as written in ``text``.

    The reader rewrites numbers; only records with one in a text field are read again, with quotes.
    """
    names = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return record
    again = _parsed_alone(_quoted_numbers(text, names), schema, options)
    # All numbers begin between "-" and "9"; comparing costs less than matching a pattern in every record.
    fields = [record.getField(n) for n in names]
    return F.when(reduce(or_, [(f >= "-") & (f < ":") for f in fields]), again).otherwise(record)


def single_object(text: Column) -> Column:
    """True when the text is exactly one complete JSON object."""
    return _parsed_alone(text, T.StructType([]), {}).isNotNull()


def json_decode(text: Column, schema: T.StructType = CONTACT_SCHEMA,
                options: dict[str, str] | None = None) -> Column:
    """Parse JSON text permissively against a fixed schema.

    A field of the wrong type, or an integer outside its range, becomes null on
    its own; a number in a text field keeps its JSON text; a value that is not one
    complete JSON object gives a null struct.
    """
    opts = dict(JSON_TIME_OPTIONS)
    opts.update(options or {})
    # The mark behind the value is no field of the record.
    record = _once(_parsed_alone(text, schema, opts), lambda r: _exact(r, text, schema, opts))
    return _once(record, lambda r: F.when(r.isNotNull(), F.struct(*(r.getField(f.name).alias(f.name) for f in schema.fields))))


def decode_binary_value(value: str | Column = "value", schema: T.StructType = CONTACT_SCHEMA) -> Column:
    """Decode a binary message value (UTF-8 JSON) into a struct of ``schema``."""
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(raw), json_decode(text, schema))


def corrupt_flag(value: str | Column = "value", schema: T.StructType = CONTACT_SCHEMA) -> Column:
    """True for a non-empty value that cannot be fully decoded against ``schema``.

    Corrupt: not valid UTF-8, not one complete JSON object, or a typed field
    holding a value of the wrong type or range. Missing or extra fields, other
    letter case in names, and ``{}`` are not corrupt; null and empty values are
    not corrupt either.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    parsed = F.from_json(text, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    non_empty = raw.isNotNull() & (F.length(raw) > 0)
    bad = (~F.is_valid_utf8(raw)) | (~single_object(text)) | parsed[CORRUPT_COLUMN].isNotNull()
    return non_empty & bad


def outcome_flag(column: str | Column, value: str = "yes") -> Column:
    """1 when the column equals ``value`` exactly (case-sensitive), otherwise 0, also for null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double fraction; null where the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def format_count(column: str | Column) -> Column:
    """Integer text with a comma every three digits and no decimals."""
    col = F.col(column) if isinstance(column, str) else column
    return F.format_number(col, 0)
