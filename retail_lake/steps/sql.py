"""DuckDB SQL equivalents of the individual build steps, run against the raw tables."""

from collections.abc import Callable, Iterable

from retail_lake.functions.sql import (
    city_form,
    integer,
    non_negative,
    number,
    score,
    time,
    trimmed,
    union,
)
from retail_lake.plans.sql import (
    CLEAN_GEOLOCATION,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
    HAS_REQUIRED_IDS,
    HAS_VALID_VALUES,
    ORDER_CUSTOMERS,
    ORDER_LINES,
    ORDER_PRODUCTS,
    ORDER_TOTALS,
    SALES_FACT,
)
from retail_lake.quality.sql import NUMBER_COLUMNS, TIME_COLUMNS
from retail_lake.schemas import ORDER_TIMES

ADDRESS_COLUMN_PREFIXES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}


def _build_rule_effects_sql(
    rule: Callable[[str], str], columns: Iterable[tuple[str, str]]
) -> str:
    return union(
        f"""SELECT '{source}' AS table_name, '{name}' AS column_name, raw_value, {rule("raw_value")} AS clean_value,
                   row_count
            FROM (SELECT {name} AS raw_value, count(*) AS row_count FROM raw_{source} GROUP BY ALL)"""
        for source, name in columns
    )


def _address_columns(suffix: str) -> list[tuple[str, str]]:
    return [
        (source, f"{prefix}_{suffix}")
        for source, prefix in ADDRESS_COLUMN_PREFIXES.items()
    ]


def _number_columns(
    parser: Callable[[str], str], constraint: str | None = None
) -> list[tuple[str, str]]:
    return [
        tuple(column)
        for *column, col_parser, col_constraint in NUMBER_COLUMNS
        if col_parser is parser and constraint in (None, col_constraint)
    ]


TRIMMED_VALUES = _build_rule_effects_sql(
    trimmed,
    [
        *_address_columns("zip_code_prefix"),
        ("reviews", "review_comment_title"),
        ("reviews", "review_comment_message"),
        ("category_translation", "product_category_name"),
        ("category_translation", "product_category_name_english"),
    ],
)
CITY_FORMS = _build_rule_effects_sql(city_form, _address_columns("city"))
UPPER_CASE_VALUES = _build_rule_effects_sql(
    lambda expr: f"upper({trimmed(expr)})", _address_columns("state")
)
LOWER_CASE_VALUES = _build_rule_effects_sql(
    lambda expr: f"lower({trimmed(expr)})",
    [("orders", "order_status"), ("payments", "payment_type")],
)
LOCATION_CODES = _build_rule_effects_sql(
    lambda expr: f"'BR-' || upper({trimmed(expr)})", _address_columns("state")
)
PARSED_NUMBERS = _build_rule_effects_sql(number, _number_columns(number))
PARSED_INTEGERS = _build_rule_effects_sql(integer, _number_columns(integer))
PARSED_TIMES = _build_rule_effects_sql(time, TIME_COLUMNS)
NON_NEGATIVE_VALUES = union(
    [
        _build_rule_effects_sql(
            lambda expr: non_negative(number(expr)), _number_columns(number, "v >= 0")
        ),
        _build_rule_effects_sql(
            lambda expr: non_negative(integer(expr)), _number_columns(integer, "v >= 0")
        ),
    ]
)
VALID_SCORES = _build_rule_effects_sql(score, [("reviews", "review_score")])
FILLED_CATEGORIES = _build_rule_effects_sql(
    lambda expr: f"coalesce({trimmed(expr)}, 'sem_categoria')",
    [("products", "product_category_name")],
)

SOURCE_ORDERS = "SELECT * EXCLUDE (load_seq) FROM raw_orders"

SALES_BY_STATE = f"""
    SELECT customer_state, sum(total_precio) AS total_ventas, count(DISTINCT order_id) AS num_pedidos
    FROM ({SALES_FACT}) GROUP BY ALL ORDER BY round(total_ventas, 6) DESC, customer_state NULLS FIRST"""

SALES_IN_ENGLISH = f"""
    SELECT order_id, product_id, seller_id, customer_unique_id AS buyer_id, product_category_name_en AS category,
           anio_mes AS purchase_month, cantidad AS quantity, precio_unitario AS unit_price, total_precio AS line_total
    FROM ({SALES_FACT})"""

ITEMS_WITH_IDS = (
    f"SELECT * FROM raw_order_items WHERE {HAS_REQUIRED_IDS['order_items']}"
)

ACCEPTED_PAYMENTS = f"SELECT * FROM raw_payments WHERE {HAS_REQUIRED_IDS['payments']} AND {HAS_VALID_VALUES['payments']}"

LINE_TOTALS = f"""
    SELECT order_id, product_id, seller_id, avg(price) * count(order_item_id) AS total_precio, sum(price) AS price_sum
    FROM ({CLEAN_ORDER_ITEMS}) GROUP BY ALL"""

ORDER_MONTHS = f"""
    SELECT order_id, order_purchase_timestamp, strftime(order_purchase_timestamp, '%Y-%m') AS anio_mes
    FROM ({CLEAN_ORDERS})"""

ORDERS_WITH_CUSTOMERS = f"SELECT * EXCLUDE (order_status, {', '.join(ORDER_TIMES)}) FROM ({ORDER_CUSTOMERS})"

LINES_WITH_PRODUCTS = f"""
    SELECT * EXCLUDE (cantidad, precio_unitario, freight_total, total_precio) FROM ({ORDER_PRODUCTS})"""

LINES_WITH_ORDERS = f"""
    SELECT order_id, product_id, seller_id, customer_id, customer_unique_id, customer_city, customer_state,
           customer_location_code, order_status, order_purchase_timestamp
    FROM ({SALES_FACT})"""

LINES_WITH_SELLERS = f"""
    SELECT order_id, product_id, seller_id, seller_city, seller_state, seller_location_code FROM ({SALES_FACT})"""

PRODUCT_CATEGORIES = f"SELECT product_id, product_category_name, product_category_name_en FROM ({CLEAN_PRODUCTS})"

DISTINCT_RAW_ORDERS = "SELECT min(load_seq) AS load_seq, * EXCLUDE (load_seq) FROM raw_orders GROUP BY ALL"

LINE_ROLLUP = f"SELECT * EXCLUDE (total_precio) FROM ({ORDER_LINES})"

ZIP_CENTROIDS = f"SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM ({CLEAN_GEOLOCATION})"

ZIP_MODES = f"SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM ({CLEAN_GEOLOCATION})"

ORDERS_BY_VALUE = (
    f"SELECT * FROM ({ORDER_TOTALS}) ORDER BY round(total_precio, 6) DESC, order_id"
)

LARGEST_ORDERS = f"{ORDERS_BY_VALUE} LIMIT 20"
