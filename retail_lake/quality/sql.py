"""DuckDB SQL equivalents of the data quality audits, run against the raw tables."""

from retail_lake.functions.sql import (
    parse_timestamp,
    city_form,
    days_between,
    distance_km,
    integer,
    number,
    time,
    trimmed,
    union,
    with_ctes,
)
from retail_lake.plans.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_GEOLOCATION,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    CLEAN_SELLERS,
    CLEAN_TABLES,
    CLEAN_TRANSLATION,
    COLUMNS,
    HAS_REQUIRED_IDS,
    HAS_VALID_VALUES,
    ORDER_LINES,
    SALES_FACT,
    VALID_POINTS,
)
from retail_lake.schemas import ORDER_TIMES, PRODUCT_MEASURES, SOURCE_COLUMNS
from retail_lake.sources.sql import (
    DELIVERED_FIELDS,
    LOADABLE_PARTNER_FILES,
    SOURCE_COLUMN_NAMES,
    SPLIT_RECORDS,
)

KEYED_SOURCES = ("customers", "sellers", "orders", "reviews", "products")

# (source, column, parser, validity condition on the parsed value v) for each numeric column.
NUMBER_COLUMNS = (
    ("order_items", "order_item_id", integer, "true"),
    ("order_items", "price", number, "v >= 0"),
    ("order_items", "freight_value", number, "v >= 0"),
    ("payments", "payment_sequential", integer, "true"),
    ("payments", "payment_installments", integer, "v >= 0"),
    ("payments", "payment_value", number, "v >= 0"),
    ("reviews", "review_score", integer, "v BETWEEN 1 AND 5"),
    *(("products", name, integer, "v >= 0") for name in PRODUCT_MEASURES),
    ("geolocation", "geolocation_lat", number, "true"),
    ("geolocation", "geolocation_lng", number, "true"),
)
TIME_COLUMNS = (
    *(("orders", name) for name in ORDER_TIMES),
    ("order_items", "shipping_limit_date"),
    ("reviews", "review_creation_date"),
    ("reviews", "review_answer_timestamp"),
)

COLUMN_PROFILE = union(
    f"""
    SELECT '{source}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(v) - count({trimmed("v")}) AS blank_count, count(DISTINCT v) AS distinct_count,
           max(length(v)) AS max_length, first(v ORDER BY copies DESC, v) AS top_value,
           coalesce(max(copies), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS copies FROM raw_{source})"""
    for source, names in SOURCE_COLUMNS.items()
    for name in names
)

NUMBER_AUDIT = union(
    f"""
    SELECT '{source}' AS table_name, '{name}' AS column_name, count(*) - count(text) AS missing_count,
           count(text) - count(v) AS unreadable_count, count(v) FILTER (NOT ({is_valid})) AS out_of_range_count,
           count(v) FILTER ({is_valid}) AS valid_count, (min(v) FILTER ({is_valid}))::DOUBLE AS min_value,
           (max(v) FILTER ({is_valid}))::DOUBLE AS max_value
    FROM (SELECT {trimmed(name)} AS text, {parse(name)} AS v FROM raw_{source})"""
    for source, name, parse, is_valid in NUMBER_COLUMNS
)

TIME_AUDIT = union(
    f"""
    SELECT '{source}' AS table_name, '{name}' AS column_name, count(*) - count(text) AS missing_count,
           count(text) - count(t) AS unreadable_count, count(t) - count(kept) AS out_of_range_count,
           count(kept) AS valid_count, min(kept) AS earliest, max(kept) AS latest,
           count(DISTINCT date_trunc('month', kept)) AS month_count
    FROM (SELECT *, CASE WHEN year(t) BETWEEN 2000 AND 2025 THEN t END AS kept
          FROM (SELECT {trimmed(name)} AS text, {parse_timestamp(name)} AS t FROM raw_{source}))"""
    for source, name in TIME_COLUMNS
)

NULLED_FIELDS = f"""
    SELECT dataset, file_id, record_no, column_name, coalesce(nullif(text, ''), '(empty)') AS token
    FROM ({DELIVERED_FIELDS}) WHERE value IS NULL"""

NULL_TOKEN_COUNTS = f"SELECT dataset, column_name, token, count(*) AS field_count FROM ({NULLED_FIELDS}) GROUP BY ALL"

FILE_AUDIT = with_ctes(
    """
    SELECT *, CASE WHEN missing_columns IS NULL THEN 'unknown_dataset' WHEN record_count = 0 THEN 'empty'
                   WHEN duplicate_of IS NOT NULL THEN 'duplicate' WHEN missing_columns <> '' THEN 'missing_columns'
                   WHEN ragged_count > 0 THEN 'ragged' ELSE 'ok' END AS status
    FROM measured""",
    records=SPLIT_RECORDS,
    measured=f"""
        SELECT file_id, dataset, file_name, len(coalesce(widths, []))::INT AS record_count,
               len([n FOR n IN coalesce(widths, []) IF n <> len(header)])::INT AS ragged_count,
               array_to_string(list_sort([c FOR c IN names IF c NOT IN coalesce(header, [])]), ',') AS missing_columns,
               CASE WHEN names IS NOT NULL
                    THEN array_to_string(list_sort([c FOR c IN coalesce(header, []) IF c NOT IN names]), ',')
               END AS extra_columns,
               nullif(min(file_id) OVER (PARTITION BY dataset, content), file_id) AS duplicate_of
        FROM landing_files
        LEFT JOIN (SELECT dataset, list(column_name) AS names FROM ({SOURCE_COLUMN_NAMES}) GROUP BY 1) USING (dataset)
        LEFT JOIN (SELECT file_id, first(fields) FILTER (record_no = 0) AS header,
                          list(len(fields)) FILTER (record_no > 0) AS widths
                   FROM records GROUP BY 1) USING (file_id)""",
)


def _is_null_after_cleaning(source: str, column_name: str) -> str:
    """Build a SQL predicate that checks whether the raw text in the ``value`` column is null after cleaning."""
    for *qualified_column, parse, is_valid in NUMBER_COLUMNS:
        if qualified_column == [source, column_name]:
            return f"len([v FOR v IN [{parse('value')}] IF v IS NOT NULL AND {is_valid}]) = 0"
    if (source, column_name) in TIME_COLUMNS:
        return f"{time('value')} IS NULL"
    if (source, column_name) == ("products", "product_category_name"):
        return "false"
    return (
        "value IS NULL"
        if column_name.endswith("_id")
        else f"{trimmed('value')} IS NULL"
    )


DELIVERY_DRIFT = with_ctes(
    """
    SELECT dataset, column_name, n AS delivered_rows, p AS delivered_null_share, q AS loaded_null_share,
           (p - q) / nullif(sqrt((n * p + m * q) * (1 - (n * p + m * q) / (n + m)) / n / m), 0) AS z_score,
           coalesce(abs(z_score) >= 4, false) AS has_drifted
    FROM shares WHERE n > 0""",
    fields=DELIVERED_FIELDS,
    shares=union(
        f"""
        SELECT '{source}' AS dataset, '{name}' AS column_name, count(*) FILTER (new) AS n, avg(lost) FILTER (new) AS p,
               count(*) FILTER (NOT new) AS m, avg(lost) FILTER (NOT new) AS q
        FROM (SELECT new, ({_is_null_after_cleaning(source, name)})::INT AS lost
              FROM (SELECT true AS new, value FROM fields WHERE dataset = '{source}' AND column_name = '{name}'
                    UNION ALL SELECT false, {name} FROM raw_{source}))"""
        for source, names in SOURCE_COLUMNS.items()
        for name in names
    ),
)

FALLBACK_DATE_PATTERN = r"\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d\d? [A-Za-z]{3} \d{4}"
FALLBACK_TIMESTAMP_FORMATS = [
    date_fmt + time_fmt
    for date_fmt in ("%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%d %b %Y")
    for time_fmt in ("", " %H:%M", " %H:%M:%S")
]

RECOVERED_TIMESTAMPS = with_ctes(
    rf"""
    SELECT file_id, record_no, column_name, value AS raw_text,
           CASE WHEN regexp_full_match(bare, '({FALLBACK_DATE_PATTERN})( ([01]?\d|2[0-3]):\d\d(:\d\d)?)?')
                 AND year(try_strptime(bare, {FALLBACK_TIMESTAMP_FORMATS})) BETWEEN 2000 AND 2025
                THEN try_strptime(bare, {FALLBACK_TIMESTAMP_FORMATS}) END AS recovered
    FROM (SELECT *, {trimmed("value")} AS bare FROM ({DELIVERED_FIELDS}) WHERE (dataset, column_name) IN {TIME_COLUMNS})
    WHERE bare IS NOT NULL AND {time("value")} IS NULL""",
    landing_files=LOADABLE_PARTNER_FILES,
)

HEAVY_HITTERS = union(
    f"""
    SELECT '{name}' AS column_name, {name} AS item_value, count(*) AS approx_count,
           (sum(count(*)) OVER ())::BIGINT AS total_count
    FROM raw_{source} WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY approx_count * 200 >= total_count"""
    for source, name in (
        ("order_items", "product_id"),
        ("order_items", "seller_id"),
        ("geolocation", "geolocation_zip_code_prefix"),
    )
)


def _build_rejections_sql(source: str) -> str:
    key = SOURCE_COLUMNS[source][0]
    order_by = "NULL::BIGINT" if source in ("order_items", "payments") else "load_seq"
    reason = f"""CASE
        WHEN row_number() OVER (PARTITION BY {COLUMNS[source]} ORDER BY {order_by}) > 1 THEN 'repeat'
        WHEN NOT ({HAS_REQUIRED_IDS[source]}) THEN 'missing_id'
        WHEN {source in KEYED_SOURCES} AND row_number() OVER (PARTITION BY {key}, ({HAS_REQUIRED_IDS[source]}) ORDER BY {order_by}) > 1
            THEN 'repeated_key'
        WHEN NOT ({HAS_VALID_VALUES[source]}) THEN 'invalid_amount' END"""
    if source == "geolocation":
        reason = f"CASE WHEN NOT ({HAS_VALID_VALUES[source]}) THEN 'invalid_point' END"
    return f"""
        FROM (SELECT '{source}' AS table_name, {order_by} AS load_seq, {key} AS record_id, {reason} AS reason
              FROM raw_{source})
        WHERE reason IS NOT NULL"""


REJECTED_ROWS = union(map(_build_rejections_sql, SOURCE_COLUMNS))


def _build_key_conflicts_sql(source: str) -> str:
    columns = SOURCE_COLUMNS[source]
    differing_columns = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in sorted(columns)
    )
    return f"""
        SELECT '{source}' AS table_name, {columns[0]} AS record_id, count(*) AS row_count,
               count(DISTINCT [{COLUMNS[source]}]) AS version_count, min(load_seq) AS first_seq,
               max(load_seq) AS last_seq, concat_ws(',', {differing_columns}) AS differing_columns
        FROM raw_{source} WHERE {columns[0]} IS NOT NULL GROUP BY {columns[0]} HAVING version_count > 1"""


KEY_CONFLICTS = union(map(_build_key_conflicts_sql, KEYED_SOURCES))

FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("customers", "customer_zip_code_prefix", "geolocation"),
    ("sellers", "seller_zip_code_prefix", "geolocation"),
)


def _build_orphan_keys_sql(table: str, fk_column: str, parent: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{fk_column}' AS column_name, c.{fk_column} AS missing_value, count(*) AS row_count
        FROM ({CLEAN_TABLES[table]}) c ANTI JOIN ({CLEAN_TABLES[parent]}) p ON c.{fk_column} = p.{SOURCE_COLUMNS[parent][0]}
        WHERE c.{fk_column} IS NOT NULL GROUP BY ALL"""


def _build_key_repairs_sql(table: str, fk_column: str, parent: str) -> str:
    def normalize_key(value: str) -> str:
        if parent == "geolocation":
            return f"lpad(nullif(regexp_extract({value}, '^([0-9]{{1,5}})(-[0-9]+)?$', 1), ''), 5, '0')"
        return f"lower({trimmed(value)})"

    return f"""
        SELECT o.*, suggested_value
        FROM ({_build_orphan_keys_sql(table, fk_column, parent)}) o
        JOIN (SELECT {SOURCE_COLUMNS[parent][0]} AS suggested_value FROM ({CLEAN_TABLES[parent]}))
        ON {normalize_key("missing_value")} = {normalize_key("suggested_value")}
        QUALIFY suggested_value = {normalize_key("suggested_value")} OR count(*) OVER (PARTITION BY missing_value) = 1"""


ORPHAN_KEYS = union(
    _build_orphan_keys_sql(*foreign_key) for foreign_key in FOREIGN_KEYS
)

KEY_REPAIRS = union(
    _build_key_repairs_sql(*foreign_key) for foreign_key in FOREIGN_KEYS
)

CATEGORY_COVERAGE = f"""
    SELECT category, english_name, coalesce(entries, 0) AS entry_count, coalesce(products, 0) AS product_count,
           coalesce(sales, 0) AS revenue,
           CASE WHEN products IS NULL THEN 'unused' WHEN entries IS NULL THEN 'no_entry'
                WHEN english_name IS NULL THEN 'null_entry' ELSE 'translated' END AS status
    FROM (SELECT product_category_name AS category, count(*) AS entries,
                 last(product_category_name_english ORDER BY load_seq) AS english_name
          FROM ({CLEAN_TRANSLATION}) WHERE product_category_name IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT product_category_name AS category, count(DISTINCT product_id) AS products,
                      sum(total_precio) AS sales
               FROM ({CLEAN_PRODUCTS}) LEFT JOIN ({ORDER_LINES}) USING (product_id) GROUP BY ALL) USING (category)"""

TIMELINE_VIOLATIONS = with_ctes(
    union(
        f"""SELECT order_id, '{rule}' AS rule, 24 * {days_between(end_column, start_column)} AS gap_hours
            FROM clean_orders WHERE {end_column} < {start_column}"""
        for rule, start_column, end_column in (
            (
                "approved_before_purchase",
                "order_purchase_timestamp",
                "order_approved_at",
            ),
            (
                "shipped_before_approval",
                "order_approved_at",
                "order_delivered_carrier_date",
            ),
            (
                "delivered_before_shipped",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
            ),
            (
                "delivered_before_purchase",
                "order_purchase_timestamp",
                "order_delivered_customer_date",
            ),
        )
    )
    + """ UNION ALL SELECT order_id, 'delivered_without_time', NULL FROM clean_orders
          WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL""",
    clean_orders=CLEAN_ORDERS,
)

REVENUE_STAGES = union(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
               coalesce(sum({amount}), 0) AS amount FROM ({subquery})"""
    for stage, amount, subquery in (
        ("raw", number("price"), "FROM raw_order_items"),
        ("distinct", number("price"), "SELECT DISTINCT * FROM raw_order_items"),
        (
            "with_ids",
            number("price"),
            f"SELECT DISTINCT * FROM raw_order_items WHERE {HAS_REQUIRED_IDS['order_items']}",
        ),
        ("clean", "price", CLEAN_ORDER_ITEMS),
        ("fact", "total_precio", SALES_FACT),
        (
            "dated",
            "total_precio",
            f"FROM ({SALES_FACT}) WHERE order_purchase_timestamp IS NOT NULL",
        ),
    )
)

PAYMENT_RECONCILIATION = f"""
    SELECT order_id, billed, paid, coalesce(payments, 0) AS payment_count,
           CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'unpaid'
                WHEN abs(round(paid - billed, 6)) < 0.005 THEN 'matched'
                WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS status
    FROM (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS billed FROM ({CLEAN_ORDER_ITEMS}) GROUP BY ALL)
    FULL JOIN (SELECT order_id, sum(payment_value) AS paid, count(*) AS payments FROM ({CLEAN_PAYMENTS}) GROUP BY ALL)
    USING (order_id)"""

PRICE_OUTLIERS = with_ctes(
    """
    SELECT order_id, product_id, seller_id, price, median_price, count(*) AS row_count,
           CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
    FROM items
    JOIN (SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
          FROM items GROUP BY product_id HAVING count(*) >= 5) USING (product_id)
    WHERE median_price > 0 AND round(price / median_price, 6) NOT BETWEEN 0.2 AND 5
    GROUP BY ALL""",
    items=CLEAN_ORDER_ITEMS,
)

COORDINATE_OUTLIERS = with_ctes(
    f"""
    SELECT load_seq, zip, lat, lng, 'out_of_range' AS reason, NULL::DOUBLE AS distance_km FROM points WHERE NOT on_globe
    UNION ALL
    SELECT load_seq, zip, p.lat, p.lng, 'far', {distance_km("p", "c")} AS km
    FROM points p JOIN centres c USING (zip) WHERE on_globe AND km > 50""",
    points=f"SELECT *, abs(lat) <= 90 AND abs(lng) <= 180 AS on_globe FROM ({VALID_POINTS})",
    centres="""
        SELECT zip, list_sort(list(lat))[(count(*) + 1) // 2] AS lat, list_sort(list(lng))[(count(*) + 1) // 2] AS lng
        FROM points WHERE on_globe GROUP BY zip""",
)

CITY_COUNTS = f"""
    SELECT state, city, count(*) AS address_count
    FROM (SELECT customer_state, customer_city FROM ({CLEAN_CUSTOMERS})
          UNION ALL SELECT seller_state, seller_city FROM ({CLEAN_SELLERS})) t(state, city)
    WHERE city IS NOT NULL GROUP BY ALL"""

CITY_SPELLINGS = f"""
    SELECT *, count(*) OVER variants AS variant_count,
           first_value(city) OVER (variants ORDER BY address_count DESC, city) AS preferred_city
    FROM ({CITY_COUNTS}) WINDOW variants AS (PARTITION BY state, strip_accents(city))"""

CITY_TYPOS = with_ctes(
    f"""
    SELECT a.*, b.city AS suggested_city, b.address_count AS suggested_count
    FROM cities a JOIN cities b ON a.state IS NOT DISTINCT FROM b.state
    WHERE b.address_count >= 3 * a.address_count
      AND a.city IN [{city_form("b.city[:n] || b.city[n + 2:]")} FOR n IN range(length(b.city))]
    QUALIFY row_number() OVER (PARTITION BY a.state, a.city ORDER BY b.address_count DESC, b.city) = 1""",
    cities=CITY_COUNTS,
)

GEOCODED_CUSTOMERS = f"""
    SELECT customer_id, customer_zip_code_prefix AS zip, CASE WHEN on_globe THEN geolocation_lat END AS lat,
           CASE WHEN on_globe THEN geolocation_lng END AS lng,
           geolocation_city AS zip_city, geolocation_state AS zip_state,
           CASE WHEN zip IS NULL THEN 'no_zip' WHEN geolocation_zip_code_prefix IS NULL THEN 'unknown_zip'
                WHEN customer_state <> zip_state THEN 'state_differs' WHEN customer_city <> zip_city THEN 'city_differs'
                ELSE 'ok' END AS status
    FROM ({CLEAN_CUSTOMERS})
    LEFT JOIN (SELECT *, abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 AS on_globe
               FROM ({CLEAN_GEOLOCATION}))
    ON customer_zip_code_prefix = geolocation_zip_code_prefix"""
