"""Text normalization: trimming, city names, location codes and word extraction."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    substring,
    upper,
    when,
)

# Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_PATTERN = r"[\p{L}\p{M}]+"

# Default country prefix for location codes.
COUNTRY = "BR"


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A{SPACE_PATTERN}*+(?:{pattern}){SPACE_PATTERN}*+\z"


def trimmed(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null for blank text."""
    # Trimming by a character set is slow, so skip it when the text starts and ends with visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(
        nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    )


def upper_case(text: Column) -> Column:
    """Trim and uppercase the text. This is the canonical format for state codes."""
    return upper(trimmed(text))


def lower_case(text: Column) -> Column:
    """Trim and lowercase the text. This is the canonical format for statuses and payment types."""
    return lower(trimmed(text))


def city_form(text: Column) -> Column:
    """Normalize a city name: collapse whitespace and capitalize each space-separated word, preserving accents."""
    return initcap(regexp_replace(trimmed(text), f"{SPACE_PATTERN}+", " "))


def location_code(state: Column, country: str = COUNTRY) -> Column:
    """Build an ISO 3166-2 style code such as ``BR-SP``. The state is not validated."""
    return concat(lit(f"{country}-"), upper_case(state))


def words(text: Column) -> Column:
    """Lowercase the text and extract all runs of letters and combining marks, in order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def without_accents(text: Column) -> Column:
    """Strip accents by applying NFD normalization and removing combining marks.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values, not to every row.
    """

    def remove_marks(value: str) -> str:
        return "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        )

    @pandas_udf("string")
    def strip_accents(values: pd.Series) -> pd.Series:
        return values.map(remove_marks, na_action="ignore")

    return strip_accents(text)
