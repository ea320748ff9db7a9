"""DuckDB SQL equivalents of the analytics queries over the raw tables, written for clarity rather than scale."""

from retail_lake.functions.sql import days_between, distance_km, with_ctes
from retail_lake.plans.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_GEOLOCATION,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_REVIEWS,
    CLEAN_SELLERS,
    ORDER_CUSTOMERS,
    ORDER_LINES,
    ORDER_PRODUCTS,
    ORDER_TOTALS,
    PRODUCT_TOTALS,
    SALES_FACT,
)

IS_LATE = "(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)"
DELIVERY_DAYS = days_between(
    "order_purchase_timestamp", "order_delivered_customer_date"
)

DATED_SALES = f"FROM ({SALES_FACT}) WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"

ZIP_POINTS = f"""
    SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
    FROM ({CLEAN_GEOLOCATION}) WHERE abs(lat) <= 90 AND abs(lng) <= 180"""

CUSTOMER_ZIPS = f"""
    SELECT zip, lat, lng, count(*) AS customer_count
    FROM ({CLEAN_CUSTOMERS}) JOIN ({ZIP_POINTS}) ON zip = customer_zip_code_prefix GROUP BY ALL"""

SALES_CUBE = f"""
    SELECT grouping(anio_mes, customer_state, product_category_name_en)::INT AS rollup_level, anio_mes, customer_state,
           product_category_name_en AS category, sum(total_precio) AS revenue, sum(cantidad)::BIGINT AS units,
           count(DISTINCT order_id) AS order_count
    FROM ({SALES_FACT}) GROUP BY CUBE (anio_mes, customer_state, product_category_name_en) HAVING count(*) > 0"""

DAILY_SALES_TREND = with_ctes(
    """
    SELECT d.*, sum(e.revenue) FILTER (e.sale_day > d.sale_day - 7) AS revenue_7d, sum(e.revenue) AS revenue_to_date,
           sum(e.revenue) FILTER (e.sale_day = d.sale_day - 7) AS revenue_week_before
    FROM days d JOIN days e ON d.customer_state IS NOT DISTINCT FROM e.customer_state AND e.sale_day <= d.sale_day
    GROUP BY ALL""",
    days=f"""
        SELECT customer_state, order_purchase_timestamp::DATE AS sale_day, sum(total_precio) AS revenue,
               count(DISTINCT order_id) AS order_count
        FROM ({SALES_FACT}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL""",
)

NET_SALES_BY_MONTH = f"""
    SELECT anio_mes, sum(total_precio) AS gross_revenue,
           sum(if(order_status = 'canceled', total_precio, 0)) AS canceled_revenue,
           sum(if(order_status = 'returned', total_precio, 0)) AS returned_revenue,
           gross_revenue - canceled_revenue - returned_revenue AS net_revenue,
           count(DISTINCT if(order_status IN ('canceled', 'returned'), NULL, order_id)) AS net_orders
    FROM ({SALES_FACT}) GROUP BY anio_mes"""

REVENUE_BRIDGE = with_ctes(
    """
    SELECT strftime(month, '%Y-%m') AS anio_mes, coalesce(sum(a.n), 0)::BIGINT AS units,
           coalesce(sum(a.n * a.price), 0) AS revenue, coalesce(sum(b.n * b.price), 0) AS previous_revenue,
           coalesce(sum((a.n - b.n) * b.price), 0) AS volume_effect,
           coalesce(sum((a.price - b.price) * a.n), 0) AS price_effect,
           sum(if(b.n IS NULL, a.n * a.price, 0)) AS entry_effect,
           sum(if(a.n IS NULL, -b.n * b.price, 0)) AS exit_effect
    FROM sold a FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM sold) b USING (product_id, month)
    WHERE month <= (SELECT max(month) FROM sold) GROUP BY month""",
    sold=f"""
        SELECT product_id, date_trunc('month', order_purchase_timestamp) AS month, sum(cantidad) AS n,
               sum(total_precio) / n AS price
        FROM ({SALES_FACT}) WHERE month IS NOT NULL GROUP BY 1, 2 HAVING n > 0""",
)

PAYMENT_MIX = f"""
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS anio_mes, payment_type, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count, sum(payment_value) AS amount,
           amount / nullif(sum(amount) OVER (PARTITION BY anio_mes), 0) AS month_share,
           avg(payment_installments) AS mean_installments
    FROM ({CLEAN_PAYMENTS}) LEFT JOIN ({CLEAN_ORDERS}) USING (order_id) GROUP BY anio_mes, payment_type"""

ORDER_OVERVIEW = f"""
    SELECT order_id, order_status, customer_unique_id,
           coalesce(COLUMNS(['units', 'revenue', 'freight', 'seller_count']), 0),
           coalesce(COLUMNS(['payment_count', 'paid', 'review_count']), 0),
           last_score, {DELIVERY_DAYS} AS delivery_days, {IS_LATE} AS is_late
    FROM ({ORDER_CUSTOMERS})
    LEFT JOIN (SELECT order_id, sum(cantidad)::BIGINT AS units, sum(total_precio) AS revenue,
                      sum(freight_total) AS freight, count(DISTINCT seller_id) AS seller_count
               FROM ({ORDER_LINES}) GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid
               FROM ({CLEAN_PAYMENTS}) GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS review_count,
                      first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_id)
                      FILTER (review_score IS NOT NULL) AS last_score
               FROM ({CLEAN_REVIEWS}) GROUP BY ALL) USING (order_id)"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id))::INT AS position,
           product_id, units, revenue, units / nullif(sum(units) OVER (PARTITION BY category), 0) AS unit_share
    FROM ({PRODUCT_TOTALS}) t(product_id, category, units, revenue) QUALIFY position <= 20"""

ABC_CLASSES = f"""
    SELECT product_id, revenue, position, (earlier + revenue) / overall AS cumulative_share,
           CASE WHEN earlier / overall < 0.8 THEN 'A' WHEN earlier / overall < 0.95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER ranking AS position, nullif(sum(revenue) OVER (), 0) AS overall,
                 coalesce(sum(revenue) OVER (ranking ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
          FROM ({PRODUCT_TOTALS}) t(product_id, category, units, revenue)
          WINDOW ranking AS (ORDER BY round(revenue, 6) DESC, product_id))"""

PRICE_HISTORY = with_ctes(
    """
    SELECT product_id, seller_id, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY product_id, seller_id ORDER BY min(day)) AS valid_to, price,
           count(*) AS sale_days
    FROM runs GROUP BY product_id, seller_id, price, run""",
    days=f"""
        SELECT product_id, seller_id, order_purchase_timestamp::DATE AS day, min(price) AS price
        FROM ({CLEAN_ORDER_ITEMS}) JOIN ({CLEAN_ORDERS}) USING (order_id) WHERE day IS NOT NULL GROUP BY ALL""",
    runs="""
        SELECT *, row_number() OVER (PARTITION BY product_id, seller_id ORDER BY day)
                  - row_number() OVER (PARTITION BY product_id, seller_id, price ORDER BY day) AS run
        FROM days""",
)

PRODUCT_PAIRS = with_ctes(
    """
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.n AS orders_a, b.n AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2""",
    baskets=f"""
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n
        FROM (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_ITEMS}))""",
)

REPEAT_BUYERS = f"""
    SELECT customer_unique_id, count(DISTINCT order_id) AS num_pedidos, sum(total_precio) AS total_gastado,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
           {days_between("first_purchase", "last_purchase")}
           / nullif(count(DISTINCT order_id) FILTER (order_purchase_timestamp IS NOT NULL) - 1, 0) AS mean_gap_days
    FROM ({SALES_FACT}) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING num_pedidos >= 2"""

CUSTOMER_COHORTS = with_ctes(
    """
    SELECT cohort, months_since, count(DISTINCT customer_unique_id) AS buyer_count, sum(total_precio) AS revenue,
           cohort_size, buyer_count / cohort_size AS retention
    FROM purchases
    JOIN (SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort)
    GROUP BY cohort, months_since, cohort_size""",
    purchases=f"""
        SELECT *, min(anio_mes) OVER person AS cohort,
               datediff('month', min(order_purchase_timestamp) OVER person, order_purchase_timestamp)::INT
               AS months_since
        FROM ({DATED_SALES}) WINDOW person AS (PARTITION BY customer_unique_id)""",
)

CUSTOMER_RFM_METRICS = f"""
    SELECT customer_unique_id,
           (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT
           AS recency_days, count(DISTINCT order_id) AS order_count, sum(total_precio) AS spend
    FROM ({DATED_SALES}) GROUP BY customer_unique_id"""

RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY round(spend, 6)) - 1) // count(*) OVER ())::INT AS m_score
    FROM ({CUSTOMER_RFM_METRICS})"""

DELIVERY_PERFORMANCE = f"""
    SELECT customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS anio_mes, count(*) AS delivery_count,
           count(*) FILTER ({IS_LATE}) AS late_count, avg(days) AS mean_days,
           list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
           list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days
    FROM (SELECT *, {DELIVERY_DAYS} AS days FROM ({ORDER_CUSTOMERS})) WHERE days >= 0 GROUP BY ALL"""

ORDER_BACKLOG = f"""
    SELECT customer_state, day::DATE AS backlog_day, count(*) AS open_orders,
           count(*) FILTER (order_estimated_delivery_date::DATE < day) AS overdue_orders
    FROM (SELECT *, unnest(generate_series(order_purchase_timestamp::DATE,
                                           least(order_delivered_customer_date::DATE - 1, DATE '2024-06-30'),
                                           INTERVAL 1 DAY)) AS day
          FROM ({ORDER_CUSTOMERS}) WHERE order_status IS DISTINCT FROM 'canceled')
    GROUP BY ALL"""

SELLER_SCORECARD = with_ctes(
    f"""
    SELECT seller_id, seller_state,
           coalesce(COLUMNS(['order_count', 'revenue', 'missed_deadlines', 'late_orders', 'review_count']), 0),
           mean_score
    FROM ({CLEAN_SELLERS})
    LEFT JOIN (SELECT seller_id, count(*) AS order_count FROM shipments GROUP BY ALL) USING (seller_id)
    LEFT JOIN (SELECT seller_id, sum(total_precio) AS revenue FROM ({ORDER_LINES}) GROUP BY ALL) USING (seller_id)
    LEFT JOIN (SELECT seller_id, count(*) FILTER (order_delivered_carrier_date > deadline) AS missed_deadlines,
                      count(*) FILTER ({IS_LATE}) AS late_orders
               FROM shipments JOIN ({CLEAN_ORDERS}) USING (order_id) GROUP BY ALL) USING (seller_id)
    LEFT JOIN (SELECT seller_id, count(review_score) AS review_count, avg(review_score) AS mean_score
               FROM shipments JOIN ({CLEAN_REVIEWS}) USING (order_id) GROUP BY ALL) USING (seller_id)""",
    shipments=f"""
        SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM ({CLEAN_ORDER_ITEMS}) GROUP BY ALL""",
)

SHIPPING_LANES = with_ctes(
    """
    SELECT seller_state, customer_state, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           sum(total_precio) AS revenue, sum(freight_total) AS freight, count(km) AS located_count, avg(km) AS mean_km,
           max(km) AS max_km
    FROM routes GROUP BY ALL""",
    zip_points=ZIP_POINTS,
    routes=f"""
        SELECT f.*, {distance_km("a", "b")} AS km
        FROM ({SALES_FACT}) f
        LEFT JOIN ({CLEAN_SELLERS}) USING (seller_id) LEFT JOIN zip_points a ON a.zip = seller_zip_code_prefix
        LEFT JOIN ({CLEAN_CUSTOMERS}) USING (customer_id) LEFT JOIN zip_points b ON b.zip = customer_zip_code_prefix""",
)

SELLERS_NEARBY = f"""
    SELECT zip, customer_count, count(km) AS seller_count,
           first(seller_id ORDER BY round(km, 6), seller_id) AS nearest_seller_id,
           first(km ORDER BY round(km, 6), seller_id) AS nearest_km
    FROM (SELECT c.zip, customer_count, seller_id, {distance_km("c", "s")} AS km
          FROM ({CUSTOMER_ZIPS}) c
          LEFT JOIN (FROM ({CLEAN_SELLERS}) JOIN ({ZIP_POINTS}) ON zip = seller_zip_code_prefix) s
          ON {distance_km("c", "s")} <= 50)
    GROUP BY ALL"""

REVIEW_SCORES_BY_CATEGORY = f"""
    SELECT category, CASE {IS_LATE} WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'undetermined' END AS delivery,
           count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_count, avg(review_score) AS mean_score
    FROM ({CLEAN_REVIEWS})
    JOIN (SELECT DISTINCT order_id, product_category_name_en AS category FROM ({ORDER_PRODUCTS})) USING (order_id)
    LEFT JOIN ({CLEAN_ORDERS}) USING (order_id)
    WHERE review_score IS NOT NULL GROUP BY ALL"""

REVIEW_TERMS = rf"""
    SELECT term, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_count,
           count(*) FILTER (review_score >= 4) AS high_count, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT review_id, review_score,
                 unnest(regexp_split_to_array(lower(review_comment_message), '[^\pL\pM]+')) AS term
          FROM ({CLEAN_REVIEWS}) WHERE review_score IS NOT NULL)
    WHERE term <> '' GROUP BY ALL HAVING count(*) >= 5"""

PURCHASE_SESSIONS = with_ctes(
    """
    SELECT customer_unique_id, session_no, min(time) AS started, max(time) AS ended, count(*) AS order_count,
           coalesce(sum(total_precio), 0) AS revenue
    FROM (SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER so_far AS session_no
          FROM purchases WINDOW so_far AS (PARTITION BY customer_unique_id ORDER BY time))
    GROUP BY ALL""",
    purchases=f"""
        SELECT customer_unique_id, order_purchase_timestamp AS time, total_precio,
               time <= lag(time) OVER (PARTITION BY customer_unique_id ORDER BY time) + INTERVAL 30 MINUTE AS follows
        FROM ({ORDER_CUSTOMERS}) LEFT JOIN ({ORDER_TOTALS}) USING (order_id)
        WHERE customer_unique_id IS NOT NULL AND time IS NOT NULL""",
)

SELLER_TRACK_RECORD = with_ctes(
    """
    SELECT a.order_id, a.seller_id, a.purchased, history.*, opinions.*
    FROM sold a,
         (SELECT count(*) FILTER (b.purchased < a.purchased) AS prior_orders,
                 count(*) FILTER (is_recent) AS recent_deliveries, count(*) FILTER (is_recent AND late) AS recent_late
          FROM (SELECT *, delivered < a.purchased AND delivered >= a.purchased - INTERVAL 90 DAY AS is_recent
                FROM sold WHERE seller_id = a.seller_id AND order_id <> a.order_id) b) history,
         (SELECT count(review_score) AS prior_reviews, avg(review_score) AS mean_score FROM rated
          WHERE seller_id = a.seller_id AND order_id <> a.order_id
            AND review_answer_timestamp < a.purchased) opinions""",
    sold=f"""
        SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS purchased,
               order_delivered_customer_date AS delivered, {IS_LATE} AS late
        FROM ({CLEAN_ORDER_ITEMS}) JOIN ({CLEAN_ORDERS}) USING (order_id) WHERE purchased IS NOT NULL""",
    rated=f"FROM sold JOIN ({CLEAN_REVIEWS}) USING (order_id)",
)
