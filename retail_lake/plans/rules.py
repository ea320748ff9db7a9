"""Row validation and column parsing rules for each source.

This is the single source of truth for cleaning, quarantine, audits and streaming.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, partial, reduce
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from retail_lake.functions.numbers import (
    Bound,
    is_within,
    parse_double,
    parse_integer,
    null_if_out_of_range,
)
from retail_lake.functions.text import (
    city_form,
    location_code,
    lower_case,
    trimmed,
    upper_case,
)
from retail_lake.functions.times import read_time, read_time_leniently, year_bounds
from retail_lake.schemas import ORDER_TIMES, PRODUCT_MEASURES
from retail_lake.settings import Settings

ColumnParser = Callable[[Column], Column]

# Fallbacks for a missing product category and a missing English translation.
DEFAULT_CATEGORY = "sem_categoria"
DEFAULT_TRANSLATION = "unknown"


@dataclass(frozen=True)
class ColumnRule:
    """A column parser with optional inclusive bounds. Out-of-range values become null."""

    read: ColumnParser
    low: Bound = None
    high: Bound = None

    def __call__(self, text: Column) -> Column:
        return self.in_range(self.read(text))

    def in_range(self, value: Column) -> Column:
        """Return the value if it is within the rule's bounds, otherwise null."""
        return null_if_out_of_range(value, self.low, self.high)

    def accepts(self, text: Column) -> Column:
        """Check whether the text parses to a value within the rule's bounds. The result is never null."""
        return coalesce(is_within(self.read(text), self.low, self.high), lit(False))


def category_name(text: Column) -> Column:
    """Return the trimmed category name, or the default if it is missing."""
    return coalesce(trimmed(text), lit(DEFAULT_CATEGORY))


TEXT = ColumnRule(trimmed)
CITY_NAME = ColumnRule(city_form)
STATE_CODE = ColumnRule(upper_case)
KEYWORD = ColumnRule(lower_case)
CATEGORY_NAME = ColumnRule(category_name)
AMOUNT = ColumnRule(parse_double, low=0)
COORDINATE = ColumnRule(parse_double)
SEQUENCE_NUMBER = ColumnRule(parse_integer)
QUANTITY = ColumnRule(parse_integer, low=0)
SCORE = ColumnRule(parse_integer, low=1, high=5)


@dataclass(frozen=True)
class TableRules:
    """The rules for one source. IDs keep their whitespace and case, and columns without a rule are unchanged."""

    columns: Mapping[str, ColumnRule]
    """The parsing rule for each column."""
    required_ids: tuple[str, ...] = ()
    """A row is dropped if any of these is null."""
    required_values: tuple[str, ...] = ()
    """A row is dropped if any of these is null after parsing and range checks."""
    key: str | None = None
    """The deduplication key. Among valid rows with the same key, only the first loaded is kept."""
    added: Mapping[str, tuple[ColumnParser, str]] = field(default_factory=dict)
    """Derived columns, each mapped to its parser and raw source column."""

    def has_ids(self) -> Column:
        """Check whether a raw row has all required IDs."""
        return reduce(
            and_, (col(name).isNotNull() for name in self.required_ids), lit(True)
        )

    def has_values(self) -> Column:
        """Check whether all required values in a raw row can be parsed and are in range."""
        return reduce(
            and_,
            (self.columns[name].accepts(col(name)) for name in self.required_values),
            lit(True),
        )

    def defect(self) -> Column:
        """Return the row-level rejection reason, ``missing_id`` or ``invalid_amount``, or null for a valid row."""
        return when(~self.has_ids(), "missing_id").when(
            ~self.has_values(), "invalid_amount"
        )

    def read(self, name: str) -> Column:
        """Parse and range-check one raw column."""
        return self.columns[name](col(name))

    def convert(self, raw: DataFrame) -> DataFrame:
        """Apply the column rules to raw rows and add the derived columns."""
        # Check ranges in a separate projection, or Spark would re-parse the text for each comparison.
        return raw.withColumns(self._readings).withColumns(self._range_checks)

    @cached_property
    def _readings(self) -> dict[str, Column]:
        derived_cols = {
            name: parser(col(source_col))
            for name, (parser, source_col) in self.added.items()
        }
        return {
            name: rule.read(col(name)) for name, rule in self.columns.items()
        } | derived_cols

    @cached_property
    def _range_checks(self) -> dict[str, Column]:
        return {name: rule.in_range(col(name)) for name, rule in self.columns.items()}


def get_session_rules(spark: SparkSession) -> Mapping[str, TableRules]:
    """Return the rules for every source, using the session's settings."""
    return _build_all_rules(spark.sparkContext, Settings.of(spark))


def get_source_rules(df: DataFrame, source: str) -> TableRules:
    """Return the rules for one source, using the DataFrame's session."""
    return get_session_rules(df.sparkSession)[source]


@lru_cache(maxsize=8)
def _build_all_rules(
    application: SparkContext, settings: Settings
) -> dict[str, TableRules]:
    """Build and cache rules per ``application``: expressions live in its JVM and take thousands of calls to build."""
    timestamp_parser = read_time_leniently if settings.further_time_forms else read_time
    timestamp_rule = ColumnRule(
        timestamp_parser, *year_bounds(settings.first_year, settings.last_year)
    )
    return {
        "customers": _build_address_rules("customer", settings.country),
        "sellers": _build_address_rules("seller", settings.country),
        "orders": TableRules(
            required_ids=("order_id", "customer_id"),
            key="order_id",
            columns={"order_status": KEYWORD}
            | dict.fromkeys(ORDER_TIMES, timestamp_rule),
        ),
        "order_items": TableRules(
            required_ids=("order_id", "product_id", "seller_id"),
            required_values=("price",),
            columns={
                "order_item_id": SEQUENCE_NUMBER,
                "shipping_limit_date": timestamp_rule,
                "price": AMOUNT,
                "freight_value": AMOUNT,
            },
        ),
        "payments": TableRules(
            required_ids=("order_id",),
            required_values=("payment_value",),
            columns={
                "payment_sequential": SEQUENCE_NUMBER,
                "payment_type": KEYWORD,
                "payment_installments": QUANTITY,
                "payment_value": AMOUNT,
            },
        ),
        "reviews": TableRules(
            required_ids=("review_id", "order_id"),
            key="review_id",
            columns={
                "review_score": SCORE,
                "review_comment_title": TEXT,
                "review_comment_message": TEXT,
                "review_creation_date": timestamp_rule,
                "review_answer_timestamp": timestamp_rule,
            },
        ),
        "products": TableRules(
            required_ids=("product_id",),
            key="product_id",
            columns={"product_category_name": CATEGORY_NAME}
            | dict.fromkeys(PRODUCT_MEASURES, QUANTITY),
        ),
        "category_translation": TableRules(
            columns={
                "product_category_name": TEXT,
                "product_category_name_english": TEXT,
            },
        ),
        "geolocation": TableRules(
            required_values=(
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
            ),
            columns={
                "geolocation_zip_code_prefix": TEXT,
                "geolocation_lat": COORDINATE,
                "geolocation_lng": COORDINATE,
                "geolocation_city": CITY_NAME,
                "geolocation_state": STATE_CODE,
            },
        ),
    }


def _build_address_rules(entity: str, country: str) -> TableRules:
    return TableRules(
        required_ids=(f"{entity}_id",),
        key=f"{entity}_id",
        columns={
            f"{entity}_zip_code_prefix": TEXT,
            f"{entity}_city": CITY_NAME,
            f"{entity}_state": STATE_CODE,
        },
        added={
            f"{entity}_location_code": (
                partial(location_code, country=country),
                f"{entity}_state",
            )
        },
    )
