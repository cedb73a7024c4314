"""Expressions for parsing CSV text stored in a column.

``from_csv`` requires a fixed schema and one record per row. Uploaded files each have their own
header and delimiter, so they are parsed with regular expressions. All quantifiers are possessive,
which keeps matching linear and non-recursive regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from grantlake.functions.text import empty_to_null

BYTE_ORDER_MARK = "\ufeff"

# A quote opens a quoted segment only at the start of a field or directly after another segment,
# which handles escaped (doubled) quotes. Any other quote is a literal character.
QUOTED_PATTERN = r'(?<![^;,\n"])"[^"]*+"'
RECORD_PATTERN = rf'(?:[^"\r\n]++|\r(?!\n)|{QUOTED_PATTERN}|")++'


def split_csv_records(content: Column) -> Column:
    """Split file content into non-empty records, header first, preserving quoted newlines."""
    has_bom = content.startswith(BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    return regexp_extract_all(coalesce(text, lit("")), lit(RECORD_PATTERN), 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts outside one."""
    return ~line.rlike(rf'\A(?:[^"]++|{QUOTED_PATTERN}|(?<=[^;,\n"])")*+\z')


def detect_csv_delimiter(header: Column) -> Column:
    """Return ``;`` if the header has an unquoted semicolon, else ``,``. Null for a null header."""
    has_semicolon = regexp_replace(header, QUOTED_PATTERN, "").contains(";")
    return when(has_semicolon, ";").when(header.isNotNull(), ",")


def count_csv_fields(record: Column, delimiter: Column) -> Column:
    """Count the fields in a record."""
    return size(_split_raw_fields(record, delimiter))


def parse_csv_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields and unquote them. Empty fields become null."""
    return transform(
        _split_raw_fields(record, delimiter),
        lambda field: empty_to_null(_unquote(field)),
    )


def _split_raw_fields(record: Column, delimiter: Column) -> Column:
    def split_on(sep: str) -> Column:
        field_pattern = lit(rf'((?:[^"{sep}]++|{QUOTED_PATTERN}|")*+){sep}')
        quote_aware_fields = regexp_extract_all(
            concat(record, lit(sep)), field_pattern, 1
        )
        return when(record.contains('"'), quote_aware_fields).otherwise(
            split(record, sep)
        )

    return when(delimiter.isin(";"), split_on(";")).otherwise(split_on(","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
