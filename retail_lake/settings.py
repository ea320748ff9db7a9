"""Marketplace-specific settings, read from the Spark session config so that all its jobs use the same values."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from retail_lake.functions.text import COUNTRY
from retail_lake.functions.times import FIRST_YEAR, LAST_YEAR

FIRST_YEAR_SETTING = "spark.retail_lake.firstYear"
LAST_YEAR_SETTING = "spark.retail_lake.lastYear"
COUNTRY_SETTING = "spark.retail_lake.country"
FALLBACK_TIMESTAMP_FORMATS_SETTING = "spark.retail_lake.furtherTimeForms"


class InvalidSetting(ValueError):
    """Raised when a session setting has an invalid value."""


@dataclass(frozen=True)
class Settings:
    """The valid timestamp year range, the country for location codes, and whether to try fallback timestamp formats."""

    first_year: int
    last_year: int
    country: str
    further_time_forms: bool

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Read and validate the session's settings, using defaults for any that are unset."""
        first_year = _get_year_setting(spark, FIRST_YEAR_SETTING, FIRST_YEAR)
        last_year = _get_year_setting(spark, LAST_YEAR_SETTING, LAST_YEAR)
        if first_year > last_year:
            raise InvalidSetting(
                f"No time lies in the years {first_year} to {last_year}; check {LAST_YEAR_SETTING}."
            )
        fallback_flag = spark.conf.get(
            FALLBACK_TIMESTAMP_FORMATS_SETTING, "false"
        ).lower()
        if fallback_flag not in ("true", "false"):
            raise InvalidSetting(
                f"{FALLBACK_TIMESTAMP_FORMATS_SETTING} must be true or false, not '{fallback_flag}'."
            )
        return cls(
            first_year,
            last_year,
            spark.conf.get(COUNTRY_SETTING, COUNTRY),
            fallback_flag == "true",
        )


def _get_year_setting(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, str(default))
    if not re.fullmatch(r"[1-9][0-9]{3}", value):
        raise InvalidSetting(f"{key} must be a year of four digits, not '{value}'.")
    return int(value)
