"""Column expressions for parsing the CSV dialect of the source files.

Fields are comma-delimited and records end in LF or CRLF. A double-quoted field preserves commas and line breaks,
``""`` is an escaped quote, and backslashes are literal. A quote is special only as a field's first character, and
text after the closing quote is appended to the field. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Placeholders that spreadsheets and data tools write for a missing value. Matched exactly, without trimming.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){FIELD}(?:,{FIELD})*+"
QUOTED_PART = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
TRUNCATED_PATTERN = rf'\A{BYTE_ORDER_MARK}?+(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+[,\n])*+"(?:[^"]++|"")*+\z'


def split_records(content: Column) -> Column:
    """Split file content into records, header first, without line endings."""
    return regexp_extract_all(content, lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes within them."""
    inner = substring(field, lit(2), length(field) - 2)
    quoted_part, suffix = (
        regexp_extract(field, QUOTED_PART, group) for group in (1, 2)
    )
    return (
        when(~field.startswith('"'), field)
        .when(field.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(concat(replace(quoted_part, lit('""'), lit('"')), suffix))
    )


def first_record(content: Column) -> Column:
    """Extract the header record from file content."""
    return regexp_extract(content, RECORD, 0)


def column_names(header: Column) -> Column:
    """Parse the column names from a header record."""
    return transform(split_fields(header), unquoted)


def find_column_indices(header: Column, names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


def is_truncated(content: Column) -> Column:
    """Check whether file content ends inside a quoted field."""
    return content.rlike(TRUNCATED_PATTERN)


def is_null_token(text: Column) -> Column:
    """Check whether a field is empty or a null token."""
    return text.isin("", *NULL_TOKENS)


def without_null_tokens(text: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    return when(~is_null_token(text), text)
