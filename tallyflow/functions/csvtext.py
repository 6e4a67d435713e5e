"""Splitting CSV text lines into fields with built-in expressions.

Lines arrive as text rows (one per physical line), so each is split on the JVM
with a regular expression instead of a Python parser. Rules: fields are
separated by commas; a field wrapped in double quotes may hold commas and
writes a quote as ``""``; an empty unquoted field is null; a quoted empty field
is the empty string; a trailing carriage return belongs to no field.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One field after a leading comma: a quoted field that ends at a comma or the
# end of the line, or else any run of non-comma characters.
_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'
_QUOTED = r'^"(?:[^"]|"")*+"$'
_SIGNED_INT = r"^[+-]?[0-9]+$"


def strip_line_end(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"\r$", "")


def is_blank(line: str | Column) -> Column:
    """True for a line with nothing but white space."""
    col = F.col(line) if isinstance(line, str) else line
    return col.rlike(r"^\s*$")


def split_fields(line: str | Column) -> Column:
    """Array of the line's fields, unquoted; empty unquoted fields are null."""
    col = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(t.rlike(_QUOTED),
                         F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')))
        .when(t == "", F.lit(None).cast("string"))
        .otherwise(t),
    )


def strict_int(text: str | Column) -> Column:
    """The text as a 32-bit int when it is an optionally signed decimal integer in range."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(_SIGNED_INT), col.try_cast("int"))
