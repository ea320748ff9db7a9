"""DuckDB SQL equivalents of the lake's tables and stage summaries, computed from the raw tables."""

from retail_lake.functions.sql import (
    city_form,
    integer,
    non_negative,
    number,
    override_tables,
    score,
    time,
    trimmed,
    union,
    with_ctes,
)
from retail_lake.schemas import (
    KEYED_SOURCES,
    ORDER_TIMES,
    PRODUCT_MEASURES,
    SOURCE_COLUMNS,
    SOURCES,
    UNORDERED_SOURCES,
)
from retail_lake.sources.sql import (
    DELIVERED_FIELDS,
    DELIVERED_RECORDS,
    EXTRA_FIELDS,
    LOADABLE_DELIVERIES,
    LOADABLE_PARTNER_FILES,
    SOURCE_COLUMN_NAMES,
)

COLUMNS = {source: ", ".join(names) for source, names in SOURCE_COLUMNS.items()}

# Validation predicates: a raw row is kept only if it has its required IDs and valid required values.
HAS_REQUIRED_IDS = dict.fromkeys(SOURCES, "true") | {
    "customers": "customer_id IS NOT NULL",
    "sellers": "seller_id IS NOT NULL",
    "orders": "order_id IS NOT NULL AND customer_id IS NOT NULL",
    "order_items": "order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL",
    "payments": "order_id IS NOT NULL",
    "reviews": "review_id IS NOT NULL AND order_id IS NOT NULL",
    "products": "product_id IS NOT NULL",
}
HAS_VALID_VALUES = dict.fromkeys(SOURCES, "true") | {
    "order_items": f"coalesce({number('price')} >= 0, false)",
    "payments": f"coalesce({number('payment_value')} >= 0, false)",
    "geolocation": f"""{trimmed("geolocation_zip_code_prefix")} IS NOT NULL
        AND {number("geolocation_lat")} IS NOT NULL AND {number("geolocation_lng")} IS NOT NULL""",
}


def _deduplicate_by_key(source: str) -> str:
    return f"""FROM raw_{source} WHERE {HAS_REQUIRED_IDS[source]}
        QUALIFY row_number() OVER (PARTITION BY {SOURCE_COLUMNS[source][0]} ORDER BY load_seq) = 1"""


def _address_columns(entity: str) -> str:
    state = f"upper({trimmed(f'r.{entity}_state')})"
    return f"""{trimmed(f"{entity}_zip_code_prefix")} AS {entity}_zip_code_prefix,
        {city_form(f"{entity}_city")} AS {entity}_city, {state} AS {entity}_state, 'BR-' || {state} AS {entity}_location_code"""


DEDUPLICATED_ORDERS = _deduplicate_by_key("orders")

CLEAN_CUSTOMERS = f"""
    SELECT customer_id, customer_unique_id, {_address_columns("customer")} FROM ({_deduplicate_by_key("customers")}) r"""

CLEAN_SELLERS = f"SELECT seller_id, {_address_columns('seller')} FROM ({_deduplicate_by_key('sellers')}) r"

CLEAN_ORDER_COLUMNS = f"""order_id, customer_id, lower({trimmed("order_status")}) AS order_status,
    {", ".join(f"{time(name)} AS {name}" for name in ORDER_TIMES)}"""

CLEAN_ORDERS = f"SELECT {CLEAN_ORDER_COLUMNS} FROM ({DEDUPLICATED_ORDERS})"

CLEAN_ORDER_ITEMS = f"""
    SELECT order_id, {integer("order_item_id")} AS order_item_id, product_id, seller_id,
           {time("shipping_limit_date")} AS shipping_limit_date, {number("price")} AS price,
           {non_negative(number("freight_value"))} AS freight_value
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE {HAS_REQUIRED_IDS["order_items"]} AND {HAS_VALID_VALUES["order_items"]})"""

CLEAN_PAYMENTS = f"""
    SELECT order_id, {integer("payment_sequential")} AS payment_sequential,
           lower({trimmed("payment_type")}) AS payment_type,
           {non_negative(integer("payment_installments"))} AS payment_installments,
           {number("payment_value")} AS payment_value
    FROM (SELECT DISTINCT * FROM raw_payments WHERE {HAS_REQUIRED_IDS["payments"]} AND {HAS_VALID_VALUES["payments"]})"""

CLEAN_REVIEWS = f"""
    SELECT review_id, order_id, {score("review_score")} AS review_score,
           {trimmed("review_comment_title")} AS review_comment_title,
           {trimmed("review_comment_message")} AS review_comment_message,
           {time("review_creation_date")} AS review_creation_date,
           {time("review_answer_timestamp")} AS review_answer_timestamp
    FROM ({_deduplicate_by_key("reviews")})"""

CLEAN_TRANSLATION = f"""
    SELECT load_seq, {trimmed("product_category_name")} AS product_category_name,
           {trimmed("product_category_name_english")} AS product_category_name_english
    FROM (SELECT min(load_seq) AS load_seq, {COLUMNS["category_translation"]}
          FROM raw_category_translation GROUP BY ALL)"""

CLEAN_PRODUCTS = with_ctes(
    """
    SELECT p.*, coalesce((SELECT product_category_name_english FROM entries e
                          WHERE e.product_category_name = p.product_category_name ORDER BY load_seq DESC LIMIT 1),
                         'unknown') AS product_category_name_en
    FROM measured p""",
    entries=CLEAN_TRANSLATION,
    measured=f"""
        SELECT product_id, coalesce({trimmed("product_category_name")}, 'sem_categoria') AS product_category_name,
               {", ".join(f"{non_negative(integer(name))} AS {name}" for name in PRODUCT_MEASURES)}
        FROM ({_deduplicate_by_key("products")})""",
)

VALID_POINTS = f"""
    SELECT load_seq, {trimmed("geolocation_zip_code_prefix")} AS zip, {number("geolocation_lat")} AS lat,
           {number("geolocation_lng")} AS lng, {city_form("geolocation_city")} AS city,
           upper({trimmed("geolocation_state")}) AS state
    FROM raw_geolocation WHERE {HAS_VALID_VALUES["geolocation"]}"""

CLEAN_GEOLOCATION = with_ctes(
    """
    SELECT zip AS geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng, city AS geolocation_city,
           state AS geolocation_state, 'BR-' || state AS geolocation_location_code
    FROM (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM points GROUP BY zip)
    LEFT JOIN (SELECT zip, city FROM points WHERE city IS NOT NULL GROUP BY zip, city
               QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1) USING (zip)
    LEFT JOIN (SELECT zip, state FROM points WHERE state IS NOT NULL GROUP BY zip, state
               QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) = 1) USING (zip)""",
    points=VALID_POINTS,
)

CLEAN_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "sellers": CLEAN_SELLERS,
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
    "payments": CLEAN_PAYMENTS,
    "reviews": CLEAN_REVIEWS,
    "products": CLEAN_PRODUCTS,
    "category_translation": CLEAN_TRANSLATION,
    "geolocation": CLEAN_GEOLOCATION,
}

ORDER_CUSTOMERS = (
    f"SELECT * FROM ({CLEAN_ORDERS}) LEFT JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)"
)

ORDER_LINES = f"""
    SELECT order_id, product_id, seller_id, count(order_item_id) AS cantidad, avg(price) AS precio_unitario,
           coalesce(sum(freight_value), 0) AS freight_total, avg(price) * count(order_item_id) AS total_precio
    FROM ({CLEAN_ORDER_ITEMS}) GROUP BY ALL"""

ORDER_PRODUCTS = (
    f"SELECT * FROM ({ORDER_LINES}) LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)"
)

SALES_FACT = f"""
    SELECT l.*, customer_id, customer_unique_id, customer_city, customer_state, customer_location_code, order_status,
           order_purchase_timestamp, seller_city, seller_state, seller_location_code,
           strftime(order_purchase_timestamp, '%Y-%m') AS anio_mes
    FROM ({ORDER_PRODUCTS}) l
    LEFT JOIN ({ORDER_CUSTOMERS}) USING (order_id)
    LEFT JOIN ({CLEAN_SELLERS}) USING (seller_id)"""

SALES_BY_CITY = f"""
    SELECT customer_city AS ciudad, sum(total_precio) AS total_ventas, count(DISTINCT order_id) AS num_pedidos
    FROM ({SALES_FACT}) GROUP BY ALL ORDER BY round(total_ventas, 6) DESC, ciudad NULLS FIRST"""

PRODUCT_TOTALS = f"""
    SELECT product_id, product_category_name_en AS categoria, sum(cantidad)::BIGINT AS unidades_vendidas,
           sum(total_precio) AS ingresos
    FROM ({ORDER_PRODUCTS}) GROUP BY ALL"""

TOP_PRODUCTS = f"{PRODUCT_TOTALS} ORDER BY unidades_vendidas DESC, product_id LIMIT 20"

BUYER_TOTALS = f"""
    SELECT customer_unique_id, count(DISTINCT order_id) AS num_pedidos, sum(total_precio) AS total_gastado
    FROM ({SALES_FACT}) GROUP BY ALL"""

BUYER_SORT_ORDER = (
    "num_pedidos DESC, round(total_gastado, 6) DESC, customer_unique_id NULLS FIRST"
)

TOP_CUSTOMERS = f"{BUYER_TOTALS} ORDER BY {BUYER_SORT_ORDER} LIMIT 20"

REPEAT_BUYER_TOTALS = f"{BUYER_TOTALS} HAVING num_pedidos >= 2"

REPEAT_CUSTOMERS = f"{REPEAT_BUYER_TOTALS} ORDER BY {BUYER_SORT_ORDER} LIMIT 10"

SALES_BY_MONTH = f"""
    SELECT anio_mes, sum(total_precio) AS total_ventas, count(DISTINCT order_id) AS num_pedidos
    FROM ({SALES_FACT}) GROUP BY ALL ORDER BY anio_mes NULLS FIRST"""

SALES_BY_CATEGORY = f"""
    SELECT product_category_name_en AS categoria, sum(total_precio) AS total_ventas, sum(cantidad)::BIGINT AS unidades
    FROM ({ORDER_PRODUCTS}) GROUP BY ALL ORDER BY round(total_ventas, 6) DESC, categoria NULLS FIRST"""

ORDER_TOTALS = f"SELECT order_id, sum(total_precio) AS total_precio FROM ({ORDER_LINES}) GROUP BY ALL"

AVERAGE_ORDER_VALUE = f"""
    SELECT avg(total_precio) AS promedio_compra, count(*) AS num_pedidos FROM ({ORDER_TOTALS}) HAVING count(*) > 0"""

SELLER_TOTALS = f"""
    SELECT seller_id, sum(total_precio) AS total_ventas, sum(cantidad)::BIGINT AS unidades,
           count(DISTINCT order_id) AS num_pedidos
    FROM ({ORDER_LINES}) GROUP BY ALL"""

TOP_SELLERS = (
    f"{SELLER_TOTALS} ORDER BY round(total_ventas, 6) DESC, seller_id LIMIT 10"
)

MODEL_TABLES = {
    "pedidos_clientes": ORDER_CUSTOMERS,
    "pedidos_productos": ORDER_PRODUCTS,
    "ventas": SALES_FACT,
}

# Per report table: its query; its label, amount, order count and units columns; and its ORDER BY prefix.
REPORT_TABLES = {
    "ventas_por_ciudad": (
        SALES_BY_CITY,
        "ciudad, total_ventas, num_pedidos, NULL",
        "round(amount, 6) DESC,",
    ),
    "productos_mas_vendidos": (
        TOP_PRODUCTS,
        "product_id, ingresos, NULL, unidades_vendidas",
        "unidades DESC,",
    ),
    "clientes_con_mas_compras": (
        TOP_CUSTOMERS,
        "customer_unique_id, total_gastado, num_pedidos, NULL",
        "num_pedidos DESC, round(amount, 6) DESC,",
    ),
    "ventas_por_mes": (SALES_BY_MONTH, "anio_mes, total_ventas, num_pedidos, NULL", ""),
    "ventas_por_categoria": (
        SALES_BY_CATEGORY,
        "categoria, total_ventas, NULL, unidades",
        "round(amount, 6) DESC,",
    ),
    "promedio_de_compra": (
        AVERAGE_ORDER_VALUE,
        "NULL::VARCHAR, promedio_compra, num_pedidos, NULL",
        "",
    ),
    "top_vendedores": (
        TOP_SELLERS,
        "seller_id, total_ventas, num_pedidos, unidades",
        "round(amount, 6) DESC,",
    ),
    "top10_clientes_recurrentes": (
        REPEAT_CUSTOMERS,
        "customer_unique_id, total_gastado, num_pedidos, NULL",
        "num_pedidos DESC, round(amount, 6) DESC,",
    ),
}

REPORT_LISTING = union(
    f"""
    SELECT '{report}' AS report, row_number() OVER (ORDER BY {order_by} label NULLS FIRST) AS position, label, amount,
           num_pedidos::BIGINT AS num_pedidos, unidades::BIGINT AS unidades
    FROM (SELECT {columns} FROM ({query})) t(label, amount, num_pedidos, unidades)"""
    for report, (query, columns, order_by) in REPORT_TABLES.items()
)

MODEL_SUMMARY = f"""
    SELECT 'pedidos_clientes' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
           NULL::BIGINT AS units, NULL::DOUBLE AS revenue, NULL::DOUBLE AS freight,
           count(DISTINCT customer_unique_id) AS buyer_count
    FROM ({ORDER_CUSTOMERS})
    UNION ALL
    SELECT 'pedidos_productos', count(*), count(DISTINCT order_id), coalesce(sum(cantidad), 0)::BIGINT,
           coalesce(sum(total_precio), 0), coalesce(sum(freight_total), 0), NULL
    FROM ({ORDER_PRODUCTS})
    UNION ALL
    SELECT 'ventas', count(*), count(DISTINCT order_id), coalesce(sum(cantidad), 0)::BIGINT,
           coalesce(sum(total_precio), 0), coalesce(sum(freight_total), 0), count(DISTINCT customer_unique_id)
    FROM ({SALES_FACT})"""

CLEANING_SUMMARY = union(
    f"""
    SELECT '{source}' AS table_name, raw_rows, raw_rows - distinct_rows AS repeated_rows, missing_id_rows,
           valid_rows - clean_rows AS repeated_key_rows, distinct_rows - missing_id_rows - valid_rows AS invalid_rows,
           clean_rows
    FROM (SELECT (SELECT count(*) FROM raw_{source}) AS raw_rows, (SELECT count(*) FROM ({clean_query})) AS clean_rows,
                 count(*) AS distinct_rows, count(*) FILTER (NOT ({HAS_REQUIRED_IDS[source]})) AS missing_id_rows,
                 count(*) FILTER ({HAS_REQUIRED_IDS[source]} AND {HAS_VALID_VALUES[source]}) AS valid_rows
          FROM (SELECT {"" if source == "geolocation" else "DISTINCT"} {COLUMNS[source]} FROM raw_{source}))"""
    for source, clean_query in CLEAN_TABLES.items()
)

INGEST_SUMMARY = f"""
    SELECT dataset, column_name, file_count, count(record_no) AS row_count,
           count(record_no) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS char_count
    FROM (SELECT dataset, count(*) AS file_count FROM landing_files GROUP BY ALL)
    JOIN ({SOURCE_COLUMN_NAMES}) USING (dataset)
    LEFT JOIN ({DELIVERED_FIELDS}) USING (dataset, column_name)
    GROUP BY ALL"""

CAPPED_GEOLOCATION = "SELECT * FROM raw_geolocation ORDER BY load_seq LIMIT 20000"

TABLE_COUNTS = union(
    f"SELECT '{source}' AS table_name, count(*) AS row_count FROM raw_{source}"
    for source in SOURCES
)

FIRST_ROWS = """
    FROM ((SELECT 'first_orders', load_seq, order_id, order_status, order_purchase_timestamp
           FROM raw_orders ORDER BY load_seq LIMIT 10)
          UNION ALL (SELECT 'first_products', load_seq, product_id, product_category_name, NULL
                     FROM raw_products ORDER BY load_seq LIMIT 5)) t(section, load_seq, label, detail, purchased)"""

ORDER_STATUSES = "SELECT DISTINCT order_status FROM raw_orders"

FIRST_CITIES = (
    "SELECT DISTINCT customer_city FROM raw_customers ORDER BY 1 NULLS FIRST LIMIT 10"
)

NULL_COUNTS = union(
    f"""SELECT '{source}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS null_count
        FROM raw_{source}"""
    for source, name in (
        ("orders", "order_approved_at"),
        ("orders", "order_delivered_customer_date"),
        ("products", "product_category_name"),
    )
)

RAW_OVERVIEW = f"""
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY load_seq, label NULLS FIRST) AS position,
           label, detail, purchased, row_count
    FROM (SELECT *, NULL::BIGINT FROM ({FIRST_ROWS})
          UNION ALL SELECT 'table_rows', NULL, table_name, NULL, NULL, row_count FROM ({TABLE_COUNTS})
          UNION ALL SELECT 'statuses', NULL, order_status, NULL, NULL, NULL FROM ({ORDER_STATUSES})
          UNION ALL SELECT 'cities', NULL, customer_city, NULL, NULL, NULL FROM ({FIRST_CITIES})
          UNION ALL SELECT 'nulls', NULL, column_name, NULL, NULL, null_count FROM ({NULL_COUNTS})
    ) t(section, load_seq, label, detail, purchased, row_count)"""

MERGED_ORDERS = with_ctes(
    f"""
    SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM stored) THEN 'inserted'
                   WHEN order_id IN (SELECT order_id
                                     FROM (SELECT {COLUMNS["orders"]} FROM delivered EXCEPT FROM stored))
                   THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM (FROM delivered UNION ALL SELECT *, NULL FROM stored ANTI JOIN delivered USING (order_id))""",
    stored=CLEAN_ORDERS,
    delivered=f"""
        SELECT {CLEAN_ORDER_COLUMNS}, file_id AS source_file_id
        FROM (FROM ({DELIVERED_RECORDS["orders"]}) WHERE {HAS_REQUIRED_IDS["orders"]}
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, record_no) = 1)""",
)


def _after_deliveries(query: str, *sources: str) -> str:
    def append_deliveries(source: str) -> str:
        load_order = "0" if source in UNORDERED_SOURCES else "load_seq"
        union_query = f"""SELECT [0, {load_order}] AS load_seq, {COLUMNS[source]} FROM raw_{source}
            UNION ALL SELECT [1, file_id, record_no], {COLUMNS[source]} FROM ({DELIVERED_RECORDS[source]})"""
        return (
            f"SELECT {COLUMNS[source]} FROM ({union_query})"
            if source in UNORDERED_SOURCES
            else union_query
        )

    return override_tables(
        query, **{f"raw_{source}": append_deliveries(source) for source in sources}
    )


def after_all_deliveries(query: str) -> str:
    """Rewrite the query to read the raw tables with the records from all loadable files appended."""
    return override_tables(
        _after_deliveries(query, *SOURCES), landing_files=LOADABLE_DELIVERIES
    )


def _profile_columns(layer: str, table: str, query: str) -> str:
    def cast_if_type(*types: str) -> str:
        return f"CASE WHEN typeof(COLUMNS(*)) IN {list(types)} THEN try_cast(COLUMNS(*)::VARCHAR AS {types[0]}) END"

    return rf"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, column_name, figures.*
        FROM (SELECT {{row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
                      char_count: sum(length({cast_if_type("VARCHAR")}))::BIGINT, total: sum({cast_if_type("DOUBLE", "BIGINT")}),
                      latest: max({cast_if_type("TIMESTAMP")})}} AS '\0' FROM ({query}))
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))"""


def _extra_column_counts(layer: str, table: str, source: str, from_clause: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, '{source}' AS dataset, column_name, row_count,
               count(*) AS filled_count, count(DISTINCT value) AS distinct_count
        FROM (SELECT row_count, unnest(extra, recursive := true)
              FROM (SELECT count(*) OVER () AS row_count, t.extra FROM {from_clause})) GROUP BY ALL"""


def _deduplicate_raw_rows(source: str) -> str:
    distinct_query = f"SELECT DISTINCT * EXCLUDE load_seq FROM raw_{source} WHERE {HAS_REQUIRED_IDS[source]} AND {HAS_VALID_VALUES[source]}"
    return _deduplicate_by_key(source) if source in KEYED_SOURCES else distinct_query


UPDATED_SALES_FACT = _after_deliveries(SALES_FACT, "customers", "orders", "order_items")

FULLY_UPDATED_SALES_FACT = after_all_deliveries(SALES_FACT)

SALES_CHANGES = with_ctes(
    """
    SELECT order_id, product_id, seller_id, if(a.cantidad IS NULL, 'inserted', 'updated') AS change_type,
           if(a.cantidad IS NULL, NULL, array_to_string(list_sort(
               [name FOR name IN json_keys(b.line) IF (a.line ->> name) IS DISTINCT FROM (b.line ->> name)
                AND (json_type(b.line, name) = 'DOUBLE' AND abs(try_cast(a.line ->> name AS DOUBLE)
                     - try_cast(b.line ->> name AS DOUBLE)) <= 1e-6) IS NOT TRUE]), ',')) AS changed_columns,
           a.total_precio AS old_total, b.total_precio AS new_total, a.anio_mes AS old_month, b.anio_mes AS new_month
    FROM later b LEFT JOIN earlier a USING (order_id, product_id, seller_id)
    WHERE change_type = 'inserted' OR changed_columns <> ''""",
    earlier=f"SELECT *, to_json(t) AS line FROM ({SALES_FACT}) t",
    later=f"SELECT *, to_json(t) AS line FROM ({FULLY_UPDATED_SALES_FACT}) t",
)

MONEY_COLUMNS = {"order_items": "price", "payments": "payment_value"}
MONEY_COLUMNS |= dict.fromkeys(["pedidos_productos", "ventas"], "total_precio")

# The layer, name, query and amount column of every table.
LAKE_TABLES = [
    *(
        ("raw", source, f"SELECT {COLUMNS[source]} FROM raw_{source}", None)
        for source in SOURCES
    ),
    *(
        ("clean", table, query, MONEY_COLUMNS.get(table))
        for table, query in CLEAN_TABLES.items()
    ),
    *(
        ("model", table, query, MONEY_COLUMNS.get(table))
        for table, query in MODEL_TABLES.items()
    ),
    *(
        ("report", table, query, columns.split(", ")[1])
        for table, (query, columns, _) in REPORT_TABLES.items()
    ),
]

EXPORTED_COLUMNS = union(
    _profile_columns(*table_spec)
    for *table_spec, _ in LAKE_TABLES
    if table_spec[0] != "model"
)

TABLE_PROFILES = union(
    f"""
    SELECT layer, table_name, row_count, sum(coalesce(total, 0)) FILTER (column_name = '{amount_col}') AS amount,
           sum(null_count)::BIGINT AS null_count, coalesce(sum(char_count), 0)::BIGINT AS char_count
    FROM ({_profile_columns(*table_spec)}) GROUP BY ALL"""
    for *table_spec, amount_col in LAKE_TABLES
)

ERASED_LAKE = with_ctes(
    override_tables(
        TABLE_PROFILES,
        raw_customers="""
            FROM raw_customers ANTI JOIN lapsed USING (customer_unique_id) ANTI JOIN accounts USING (customer_id)""",
        raw_reviews="""
            FROM raw_reviews ANTI JOIN their_orders USING (order_id) UNION ALL BY NAME
            SELECT * EXCLUDE (review_comment_title, review_comment_message)
            FROM raw_reviews SEMI JOIN their_orders USING (order_id)""",
    ),
    lapsed=f"""
        SELECT customer_unique_id FROM ({ORDER_CUSTOMERS})
        GROUP BY 1 HAVING max(order_purchase_timestamp) < DATE '2023-01-01'""",
    accounts=f"SELECT customer_id FROM ({CLEAN_CUSTOMERS}) JOIN lapsed USING (customer_unique_id)",
    their_orders=f"SELECT order_id FROM ({CLEAN_ORDERS}) JOIN accounts USING (customer_id)",
)

EXTRA_COLUMNS = with_ctes(
    union(
        _extra_column_counts(*table_spec)
        for table_spec in (
            *(("raw", source, source, f"raw_{source} t") for source in SOURCES),
            *(
                ("clean", source, source, f"kept_{source} t")
                for source in SOURCES
                if source != "geolocation"
            ),
            ("model", "pedidos_clientes", "orders", "kept_orders t"),
            (
                "model",
                "pedidos_clientes",
                "customers",
                "kept_orders LEFT JOIN kept_customers t USING (customer_id)",
            ),
            (
                "model",
                "pedidos_productos",
                "products",
                "sold LEFT JOIN kept_products t USING (product_id)",
            ),
            (
                "model",
                "ventas",
                "products",
                "sold LEFT JOIN kept_products t USING (product_id)",
            ),
        )
    ),
    landing_files=LOADABLE_PARTNER_FILES,
    extras=EXTRA_FIELDS,
    **{
        f"raw_{source}": f"""
            SELECT [file_id, record_no] AS load_seq, {COLUMNS[source]}, extra
            FROM ({DELIVERED_RECORDS[source]}) LEFT JOIN extras USING (file_id, record_no)"""
        for source in SOURCES
    },
    **{f"kept_{source}": _deduplicate_raw_rows(source) for source in SOURCES},
    sold="SELECT DISTINCT order_id, product_id, seller_id FROM kept_order_items",
)
