"""Strict parsing of a single CSV line into fields.

``from_csv`` repairs stray quotes and needs the schema up front. Input files have varying columns,
and a line with malformed quoting must be rejected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def strip_bom_and_cr(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    without_bom = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.substr(line, F.lit(2))
    ).otherwise(line)
    return F.when(
        line.endswith("\r"), F.left(without_bom, F.length(without_bom) - 1)
    ).otherwise(without_bom)


def has_odd_quotes(line: Column) -> Column:
    """Whether the line has unbalanced quotes, as at the start or end of a multiline record."""
    return _count_occurrences(line, '"') % 2 == 1


def opens_quoted_field(line: Column) -> Column:
    """Whether the line could begin a record and end inside a quoted field."""
    return strip_bom_and_cr(F.concat(line, F.lit('"'))).rlike(_VALID_CSV_LINE)


def closes_quoted_field(line: Column) -> Column:
    """Whether the line could begin inside a quoted field and end its record."""
    return strip_bom_and_cr(F.concat(F.lit('"'), line)).rlike(_VALID_CSV_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), quoted_fields
    )


def is_malformed(line: Column) -> Column:
    """Whether the line has invalid CSV quoting."""
    return line.contains('"') & ~line.rlike(_VALID_CSV_LINE)


def field_count(line: Column) -> Column:
    """Count the fields in a well-formed line. Lines without quotes only need a comma count."""
    regex_count = F.regexp_count(F.concat(line, F.lit(",")), F.lit(f"{_FIELD},"))
    return F.when(~line.contains('"'), _count_occurrences(line, ",") + 1).otherwise(
        regex_count
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_fields``."""
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _count_occurrences(line: Column, ascii_char: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(ascii_char)))
