"""DuckDB SQL equivalents of the column functions.

Each package has a ``sql`` module that implements its queries in plain SQL over the raw tables, so that tests can
compare the Spark jobs with an independent reference implementation. No job uses these modules.
"""

from collections.abc import Iterable

SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def with_ctes(query: str, **tables: str) -> str:
    """Wrap the query in a WITH clause that defines each of ``tables`` as a materialized CTE."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items())
        + f"\nFROM ({query})"
    )


def override_tables(query: str, **tables: str) -> str:
    """Shadow the query's source tables with CTEs, which may themselves read the original tables."""
    aliased_query = with_ctes(query, **{name: f"FROM new_{name}" for name in tables})
    return with_ctes(
        aliased_query, **{f"new_{name}": sql for name, sql in tables.items()}
    )


def union(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def trimmed(text: str) -> str:
    """Trim leading and trailing whitespace, returning null for blank text."""
    return f"nullif(regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def city_form(text: str) -> str:
    """Normalize a city name by collapsing whitespace and capitalizing each word."""
    words = f"regexp_split_to_array({trimmed(text)}, '{SPACE}+')"
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ' ')"


def number(text: str) -> str:
    """Parse a finite decimal number, returning null for invalid input."""
    return _bind_value(
        trimmed(text),
        r"""CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END""",
    )


def integer(text: str) -> str:
    """Parse a number and truncate it toward zero."""
    return f"try_cast(trunc({number(text)}) AS BIGINT)"


def non_negative(value: str) -> str:
    """Replace negative values with null."""
    return _bind_value(value, "CASE WHEN v >= 0 THEN v END")


def score(text: str) -> str:
    """Parse an integer score, returning null unless it is between 1 and 5."""
    return _bind_value(integer(text), "CASE WHEN v BETWEEN 1 AND 5 THEN v END")


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in any supported format, without validating the year."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
    seconds = r"regexp_extract(v, '^.{16}:([0-9.]+)', 1)"
    local_ts = f"""try_cast(v[:10] AS DATE)::TIMESTAMP + to_minutes(60 * v[12:13]::INT + v[15:16]::INT)
                + to_microseconds((coalesce(try_cast({seconds} AS DECIMAL(18, 6)), 0) * 1000000)::BIGINT)"""
    return _bind_value(
        trimmed(text),
        f"""CASE
            WHEN regexp_full_match(v, '{date_pattern}') THEN try_cast(v AS DATE)::TIMESTAMP
            WHEN regexp_full_match(v, '{date_pattern}{time_pattern}Z?') THEN {local_ts}
            WHEN regexp_full_match(v, '{date_pattern}{time_pattern}[+-][0-9]{{2}}:[0-5][0-9]') AND v[-5:] <= '18:00'
                THEN {local_ts} - to_minutes((v[-6] || '1')::INT * (60 * v[-5:-4]::INT + v[-2:]::INT))
            WHEN regexp_full_match(v, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime(v, '%Y/%m/%d')
            WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN coalesce(try_strptime(v, '%m/%d/%Y'), try_strptime(v, '%d/%m/%Y'))
            WHEN regexp_full_match(v, '[0-9]{{8}}')
                THEN try_cast(v[:4] || '-' || v[5:6] || '-' || v[7:] AS DATE)::TIMESTAMP
        END""",
    )


def time(text: str) -> str:
    """Parse a timestamp, returning null unless its year is between 2000 and 2025."""
    return _bind_value(
        parse_timestamp(text), "CASE WHEN year(v) BETWEEN 2000 AND 2025 THEN v END"
    )


def days_between(start: str, end: str) -> str:
    """Compute the fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def distance_km(a: str, b: str) -> str:
    """Compute the haversine distance between two rows with ``lat`` and ``lng`` columns."""
    haversine = f"""pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)"""
    return f"(2 * 6371 * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"


def _bind_value(value: str, expression: str) -> str:
    """Build SQL that evaluates ``expression`` with ``v`` bound to ``value``."""
    return f"[{expression} FOR v IN [{value}]][1]"
