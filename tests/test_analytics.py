"""Test analytics with no SQL equivalent against brute-force results or error bounds, on edge-case and sample data."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from retail_lake.analytics import queries, sampling
from retail_lake.analytics import sql as analytics_sql
from retail_lake.plans import sql as plans_sql
from retail_lake.plans.tables import open_tables
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def select(
    data_dir: str, columns: str, subquery: str, clauses: str = ""
) -> list[tuple]:
    return run_sql(data_dir, f"SELECT {columns} FROM ({subquery}) {clauses}").fetchall()


def product_links(data_dir: str) -> dict[tuple, int]:
    baskets = brute_force.group_by_key(
        select(data_dir, "order_id, product_id", plans_sql.ORDER_LINES)
    )
    return brute_force.count_frequent_pairs(baskets.values())


def test_copurchase_groups(spark, folder):
    edges = product_links(folder)
    products = select(folder, "DISTINCT product_id", plans_sql.ORDER_LINES)
    groups = {
        product: {product} for (product,) in products
    } | brute_force.find_connected_components(edges)
    degrees = Counter(product for edge in edges for product in edge)
    expected = [
        (product, min(group), len(group), degrees[product])
        for product, group in groups.items()
    ]
    assert_rows(queries.copurchase_groups(spark, folder), expected)


def test_product_centrality(spark, folder):
    edges = product_links(folder)
    products = sorted({product for edge in edges for product in edge})
    weights = np.array(
        [[edges.get((min(a, b), max(a, b)), 0) for a in products] for b in products]
    )
    scores = np.full(len(products), 1 / len(products))
    for _ in range(20):
        scores = 0.15 / len(products) + 0.85 * weights @ (scores / weights.sum(axis=0))
    assert_rows(
        queries.product_centrality(spark, folder),
        zip(products, weights.sum(axis=0).tolist(), scores.tolist()),
    )


def test_frequent_category_sets(spark, folder):
    columns = "order_id, product_category_name_en AS name"
    lines = select(folder, columns, plans_sql.ORDER_PRODUCTS, "WHERE name <> 'unknown'")
    baskets = [sorted(basket) for basket in brute_force.group_by_key(lines).values()]
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(len(basket))
        for itemset in combinations(basket, n + 1)
    )
    frequent = {
        itemset: count
        for itemset, count in counts.items()
        if count >= max(5, len(baskets) / 500)
    }
    expected = [
        ("|".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in frequent.items()
    ]
    assert_rows(queries.frequent_category_sets(spark, folder), expected)


def test_delivery_hubs(spark, folder):
    zips = select(
        folder,
        "zip, customer_count, lat, lng",
        analytics_sql.CUSTOMER_ZIPS,
        "ORDER BY 2 DESC, 1",
    )
    weights = np.array([row[1] for row in zips])
    points = np.array([row[2:] for row in zips])
    hubs = points[:8].copy()
    for _ in range(10):
        nearest = ((points[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        for hub in set(nearest):
            hubs[hub] = np.average(
                points[nearest == hub], axis=0, weights=weights[nearest == hub]
            )
    expected = [
        (*row[:2], hub + 1, *hubs[hub].tolist())
        for row, hub in zip(zips, nearest.tolist())
    ]
    assert_rows(queries.delivery_hubs(spark, folder), expected)


def test_customer_segments_are_compact_and_deterministic(spark, spread, folder):
    segments = queries.customer_segments(spark, folder)
    assert_matches_sql(
        segments.drop("segment"), folder, analytics_sql.CUSTOMER_RFM_METRICS
    )
    customers = segments.toPandas()
    log_features = np.log1p(customers[["recency_days", "order_count", "spend"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assert set(customers.segment) == {1, 2, 3, 4, 5}
    assert (
        np.square(
            scaled - scaled.groupby(customers.segment).transform("mean")
        ).values.sum()
        <= scaled.size / 2
    )
    assert_rows(queries.customer_segments(spread, folder), segments)


def test_approx_distinct_buyers_are_within_error_bounds(spark, folder):
    columns = "product_category_name_en, coalesce(anio_mes, 'all'), count(*), count(DISTINCT customer_unique_id)"
    exact = select(
        folder,
        columns,
        analytics_sql.DATED_SALES,
        "GROUP BY product_category_name_en, ROLLUP (anio_mes)",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_distinct_buyers(spark, folder))
    }
    assert len(estimates) == len(exact)
    for *group_key, buyer_count in exact:
        assert estimates[tuple(group_key)] == pytest.approx(
            buyer_count, rel=0.05, abs=2
        )


def test_approx_order_value_quantiles_are_within_rank_error(spark, folder):
    orders = select(
        folder,
        "customer_state, round(sum(total_precio), 6)",
        plans_sql.SALES_FACT,
        "GROUP BY order_id, 1",
    )
    estimates = collect_rows(queries.approx_order_value_quantiles(spark, folder))
    assert Counter(row[0] for row in estimates) == {state: 5 for state, _ in orders}
    for state, percentile, count, estimate in estimates:
        values = sorted(value for order_state, value in orders if order_state == state)
        ranks = [
            rank
            for rank, value in enumerate(values, 1)
            if math.isclose(value, estimate, abs_tol=1e-6)
        ]
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 100 + 1
        )


def test_sample_has_ten_percent_of_each_month_with_all_related_rows(
    spark, spread, folder
):
    sampled = collect_rows(queries.joinable_order_sample(spark, folder))
    columns = "strftime(order_purchase_timestamp, '%Y-%m'), (count(*) + 9) // 10"
    expected_monthly_counts = select(
        folder, columns, plans_sql.CLEAN_ORDERS, "GROUP BY 1"
    )
    assert Counter(row[1] for row in sampled) == dict(expected_monthly_counts)
    tables = (
        plans_sql.CLEAN_ORDER_ITEMS,
        plans_sql.CLEAN_PAYMENTS,
        plans_sql.CLEAN_REVIEWS,
    )
    related_counts = [Counter(select(folder, "order_id", table)) for table in tables]
    assert [row[2:] for row in sampled] == [
        tuple(counts[row[:1]] for counts in related_counts) for row in sampled
    ]
    assert_rows(queries.joinable_order_sample(spread, folder), sampled)


def test_sample_contains_exactly_the_referenced_dimension_rows(spark, lake, odd_dir):
    tables = open_tables(spark, odd_dir)
    sample = sampling.export_sample(lake, tables)
    for child, parent in (
        ("orders", "customers"),
        ("order_items", "products"),
        ("order_items", "sellers"),
    ):
        foreign_keys = {
            row[0]
            for row in collect_rows(sample[child].select(sample[parent].columns[0]))
        }
        assert_rows(
            sample[parent],
            [
                row
                for row in collect_rows(tables.clean(parent))
                if row[0] in foreign_keys
            ],
        )
