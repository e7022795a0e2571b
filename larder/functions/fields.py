"""CSV parsing expressions for files with varying schemas.

``from_csv`` requires a single schema, drops extra fields and silently repairs unclosed quotes.
Files with those errors must be rejected, so these expressions keep them detectable. A field that
starts with a quote extends to its closing quote, with literal quotes escaped by doubling. Quotes
anywhere else are treated as plain text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import contains_only

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_BODY}"'
_FIELD_IN_TEXT = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# In a quoted field, capture the text before the next quote, then either the escaped quote or the rest of the field.
_UP_TO_NEXT_QUOTE = r'(?s)(?:^"|\G(?!^))([^"]*+)"("|.*)'


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces and tabs."""
    return contains_only(record, " \t")


def split_lines(text: Column) -> Column:
    """Split file contents into lines, removing the line terminators."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"))


def split_records(text: Column) -> Column:
    """Split file contents into non-blank CSV records. Quoted fields may span multiple lines."""
    record_pattern = rf"({_FIELD_IN_TEXT}(?:,{_FIELD_IN_TEXT})*+)\r?\n"
    records = F.regexp_extract_all(F.concat(text, F.lit("\r\n")), F.lit(record_pattern))
    return F.filter(records, lambda record: ~is_blank(record))


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or null if it has an unclosed quote."""
    masked = F.regexp_replace(record, f"(?<![^,]){_QUOTED}", "_")
    return F.when(~record.contains('"'), _count_commas(record) + 1).when(
        ~masked.rlike('(?<![^,])"'), _count_commas(masked) + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null for a blank record."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"((?:{_QUOTED})?+[^,]*+),")
    )
    return F.when(record.contains('"'), quote_aware_fields).when(
        ~is_blank(record), F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _UP_TO_NEXT_QUOTE, "$1$2")
    ).otherwise(field)


def column_index(header: Column | str, name: str) -> Column:
    """Return the zero-based index of a column's first occurrence in the header array, or -1 if absent."""
    return (F.array_position(header, name) - 1).cast("int")


def field_at(fields: Column | str, index: Column | str) -> Column:
    """Return the unquoted field at ``index``, or null if the column is absent or the record is too short."""
    return unquote(F.get(fields, index))


def missing_columns(header: Column | str, required_columns: Sequence[str]) -> Column:
    """Return the required columns missing from the header array, in the order given."""
    return F.array_except(F.lit(list(required_columns)), header)


def _count_commas(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
