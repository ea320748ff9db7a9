"""Timestamp parsing and date arithmetic. Timestamps are timezone-naive and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    convert_timezone,
    format_string,
    hour,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substring,
    to_date,
    when,
)

from retail_lake.functions.numbers import null_if_out_of_range
from retail_lake.functions.text import padded_pattern

# Timestamps outside this inclusive year range are treated as corrupt.
FIRST_YEAR = 2000
LAST_YEAR = 2025

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
UTC_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

# Fast path: nearly all timestamps use this format and can be cast directly.
STANDARD_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
ZONED_TIMESTAMP_PATTERN = padded_pattern(
    f"({ISO_DATE_PATTERN}{ISO_TIME_PATTERN})({UTC_OFFSET})"
)

# (pattern, ISO replacement) pairs for formats without a UTC offset: ISO, yyyy/M/d, M/d/yyyy, d/M/yyyy and
# yyyyMMdd. The first match is used, so ambiguous dates are parsed month first.
LOCAL_FORMATS = (
    (padded_pattern(f"({ISO_DATE_PATTERN}(?:{ISO_TIME_PATTERN})?)"), "$1"),
    (padded_pattern(r"(\d{4})/(\d\d?)/(\d\d?)"), "$1-$2-$3"),
    (padded_pattern(r"(0?\d|1[0-2])/(\d\d?)/(\d{4})"), "$3-$1-$2"),
    (padded_pattern(r"(\d\d)/(\d\d?)/(\d{4})"), "$3-$2-$1"),
    (padded_pattern(r"(\d{4})(\d\d)(\d\d)"), "$1-$2-$3"),
)

# Formats for lenient parsing only: yyyy/M/d, M/d/yyyy, d/M/yyyy and d MMM yyyy, each with optional H:mm or H:mm:ss.
LENIENT_TIME_PATTERN = r"((?: \d\d?:\d\d(?::\d\d)?)?)"
MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()
NAMED_MONTH_PATTERN = padded_pattern(
    rf"(\d\d?) ([A-Za-z]{{3}}) (\d{{4}}){LENIENT_TIME_PATTERN}"
)
LENIENT_FORMATS = (
    (padded_pattern(rf"(\d{{4}})/(\d\d?)/(\d\d?){LENIENT_TIME_PATTERN}"), "$1-$2-$3$4"),
    (
        padded_pattern(rf"(0?\d|1[0-2])/(\d\d?)/(\d{{4}}){LENIENT_TIME_PATTERN}"),
        "$3-$1-$2$4",
    ),
    (padded_pattern(rf"(\d\d)/(\d\d?)/(\d{{4}}){LENIENT_TIME_PATTERN}"), "$3-$2-$1$4"),
)

HOUR = 3600
DAY = 24 * HOUR


def read_time(text: Column) -> Column:
    """Parse a timestamp of any year, converting to UTC if it has an offset. Return null if parsing fails."""
    iso_text = when(text.rlike(STANDARD_TIMESTAMP_PATTERN), text)
    for pattern, replacement in LOCAL_FORMATS:
        iso_text = iso_text.when(
            text.rlike(pattern), regexp_replace(text, pattern, replacement)
        )
    local, offset = (
        regexp_extract(text, ZONED_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    utc_ts = when(
        text.rlike(ZONED_TIMESTAMP_PATTERN),
        convert_timezone(offset, lit("UTC"), _try_cast_timestamp(local)),
    )
    return coalesce(_try_cast_timestamp(iso_text), utc_ts)


def read_time_leniently(text: Column) -> Column:
    """Parse with ``read_time``, falling back to the lenient formats. Month names are English and case-insensitive."""
    day, month_name, year, time = (
        regexp_extract(text, NAMED_MONTH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    month = array_position(lit(MONTH_NAMES), lower(month_name))
    iso_text = when(
        text.rlike(NAMED_MONTH_PATTERN),
        format_string("%s-%d-%s%s", year, month, day, time),
    )
    for pattern, replacement in LENIENT_FORMATS:
        iso_text = iso_text.when(
            text.rlike(pattern), regexp_replace(text, pattern, replacement)
        )
    return coalesce(read_time(text), _try_cast_timestamp(iso_text))


TIMESTAMP_PARSERS = (read_time, read_time_leniently)


def year_bounds(first_year: int, last_year: int) -> tuple[str, str]:
    """Return the inclusive bounds of a year range as timestamp strings."""
    return f"{first_year:04d}-01-01 00:00:00", f"{last_year:04d}-12-31 23:59:59.999999"


def parse_timestamp(
    text: Column, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Parse a timestamp, returning null if it is invalid or outside the year range."""
    return null_if_out_of_range(read_time(text), *year_bounds(first_year, last_year))


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def month_key(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def elapsed(start_col: str, end_col: str, unit_seconds: int = DAY) -> Column:
    """Return the duration from ``start_col`` to ``end_col`` in fractional units of ``unit_seconds`` seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast(
        "double"
    ) / unit_seconds


def _try_cast_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")
