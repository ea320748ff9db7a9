"""Audits of how the cleaning rules parse and validate raw columns. Counts cover all raw rows, including duplicates."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    trunc,
)

from retail_lake.functions.numbers import parse_double, parse_integer
from retail_lake.functions.text import trimmed
from retail_lake.functions.times import TIMESTAMP_PARSERS
from retail_lake.operators.frames import union_all
from retail_lake.plans.rules import ColumnParser, ColumnRule, get_session_rules
from retail_lake.plans.tables import RawTables

# A predicate that selects columns by their cleaning rule.
RulePredicate = Callable[[ColumnRule], bool]


def uses_parser(*parsers: ColumnParser) -> RulePredicate:
    """Return a predicate matching rules that use any of ``parsers``, regardless of their valid range."""
    return lambda rule: rule.read in parsers


def audit_numbers(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per numeric column, with the valid min and max."""

    def build_numeric_stats(valid_value: Column) -> list[Column]:
        return [
            F.min(valid_value).cast("double").alias("min_value"),
            F.max(valid_value).cast("double").alias("max_value"),
        ]

    return union_all(
        _count_outcomes(*table, build_numeric_stats)
        for table in _iter_selected_rules(
            spark, raw, uses_parser(parse_double, parse_integer)
        )
    )


def audit_times(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per timestamp column, with the valid values' span."""

    def build_timestamp_stats(valid_value: Column) -> list[Column]:
        # The accepted year range bounds the size of the collected set of months.
        month_count = size(collect_set(trunc(valid_value, "month"))).cast("long")
        return [
            F.min(valid_value).alias("earliest"),
            F.max(valid_value).alias("latest"),
            month_count.alias("month_count"),
        ]

    return union_all(
        _count_outcomes(*table, build_timestamp_stats)
        for table in _iter_selected_rules(spark, raw, uses_parser(*TIMESTAMP_PARSERS))
    )


def profile_rule_effects(
    spark: SparkSession,
    raw: RawTables,
    predicate: RulePredicate,
    parser_override: ColumnParser | None = None,
) -> DataFrame:
    """Return the cleaned value and row count for each distinct raw value of the selected columns.

    If given, ``parser_override`` is applied in place of the columns' own rules.
    """

    def profile_column(
        df: DataFrame, source: str, name: str, rule: ColumnRule
    ) -> DataFrame:
        effective_rule = ColumnRule(parser_override) if parser_override else rule
        counts = df.groupBy(col(name).alias("raw_value")).agg(
            count("*").alias("row_count")
        )
        parsed_df = counts.withColumn("value", effective_rule.read(col("raw_value")))
        clean_value = effective_rule.in_range(col("value")).alias("clean_value")
        return parsed_df.select(
            *_label_columns(source, name), "raw_value", clean_value, "row_count"
        )

    tables = _iter_selected_rules(spark, raw, predicate)
    return union_all(
        profile_column(df, source, *column_rule)
        for df, source, rules in tables
        for column_rule in rules.items()
    )


def _iter_selected_rules(
    spark: SparkSession, raw: RawTables, predicate: RulePredicate
) -> Iterator[tuple[DataFrame, str, dict[str, ColumnRule]]]:
    """Yield the raw table, source name and matching column rules for each source with a rule matching ``predicate``."""
    for source, rules in get_session_rules(spark).items():
        if selected_rules := {
            name: rule for name, rule in rules.columns.items() if predicate(rule)
        }:
            yield raw(source), source, selected_rules


def _count_outcomes(
    df: DataFrame,
    source: str,
    rules: Mapping[str, ColumnRule],
    build_extra_stats: Callable[[Column], list[Column]],
) -> DataFrame:
    """Count each column's values by parse outcome in a single scan, applying ``build_extra_stats`` to valid values."""

    def parse_column(name: str) -> Column:
        return struct(
            trimmed(col(name)).alias("text"), rules[name].read(col(name)).alias("value")
        ).alias(name)

    def build_column_stats(name: str) -> Column:
        text = col(name)["text"]
        value = col(name)["value"]
        valid_value = rules[name].in_range(value)
        return struct(
            *_label_columns(source, name),
            (count("*") - count(text)).alias("missing_count"),
            (count(text) - count(value)).alias("unreadable_count"),
            (count(value) - count(valid_value)).alias("out_of_range_count"),
            count(valid_value).alias("valid_count"),
            *build_extra_stats(valid_value),
        )

    stats_df = df.select(*map(parse_column, rules)).agg(
        array(*map(build_column_stats, rules)).alias("columns")
    )
    return stats_df.select(inline("columns"))


def _label_columns(source: str, name: str) -> tuple[Column, Column]:
    return lit(source).alias("table_name"), lit(name).alias("column_name")
