"""The CSV dialect of the invoice exports: quoting, missing values and plain decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

ENCODING = "ISO-8859-1"

# Cell values treated as null, whether or not they are quoted.
MISSING_CELLS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'"{_QUOTED_TEXT}"|[^",\r\n]*+'
_PLAIN_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"


def is_well_quoted(record: Column) -> Column:
    """Return false for an unclosed quote, text after a closing quote, or a quote or line break in an unquoted cell."""
    return _is_simple_record(record) | record.rlike(
        rf"\A(?>{_CELL})(?:,(?>{_CELL}))*+\z"
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes. Return null if the quoting is malformed."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return when(_is_simple_record(record), split(record, ",")).when(
        is_well_quoted(record), cells
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line is validly quoted so far but ends inside a quoted cell."""
    return line.contains('"') & line.rlike(rf'\A(?:(?>{_CELL}),)*+"{_QUOTED_TEXT}\z')


def closes_record(line: Column) -> Column:
    """Check whether a line starting inside a quoted cell ends a validly quoted record; null if the record continues."""
    reopened = concat(lit('"'), line)
    return when(
        line.contains('"') & ~has_unclosed_quote(reopened),
        is_well_quoted(strip_carriage_return(reopened)),
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_unambiguous_boundary(record: Column) -> Column:
    """Return false if an unclosed quoted cell or an unquoted line break makes the record's end ambiguous in a file."""
    cell_pattern = rf'"{_QUOTED_TEXT}"[^,\r\n]*+|(?!")[^,\r\n]*+'
    return _is_simple_record(record) | record.rlike(
        rf"\A(?>{cell_pattern})(?:,(?>{cell_pattern}))*+\z"
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_cells` cell and unescape its doubled quotes."""
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*MISSING_CELLS), cell)


def is_plain_decimal(cell: Column) -> Column:
    """Check whether a cell consists of an optional minus sign, digits and an optional fraction."""
    return cell.rlike(_PLAIN_DECIMAL)


def whole_part(cell: Column) -> Column:
    """Truncate a plain decimal toward zero. Return null on 32-bit overflow."""
    return substring_index(cell, ".", 1).try_cast("int")


def _is_simple_record(record: Column) -> Column:
    """Check that a record has no quotes or line breaks. Most qualify and can skip the expensive regexes."""
    return ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
