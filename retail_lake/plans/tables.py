"""Access to clean and model tables by name, either read from a lake or derived from raw tables on demand."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from retail_lake.functions.geo import in_range
from retail_lake.operators.joins import semi_join
from retail_lake.operators.skew import has_hot_key
from retail_lake.plans import cleaning, model
from retail_lake.plans.rules import get_source_rules
from retail_lake.schemas import (
    CLEAN,
    LINE_KEY,
    MODEL,
    ORDER_CUSTOMERS,
    ORDER_PRODUCTS,
    PURCHASED,
    RAW,
    SALES,
)
from retail_lake.sources.lake import Lake
from retail_lake.sources.snapshot import Snapshot
from retail_lake.sources.storage import find_paths

RawTables = Callable[[str], DataFrame]


def clean_table(
    source: str, raw: DataFrame, get_clean_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Clean a source's raw table. ``get_clean_table`` supplies any other clean tables it depends on."""
    match source:
        case "products":
            return cleaning.clean_products(raw, get_clean_table("category_translation"))
        case "category_translation":
            return cleaning.clean_translation(raw)
        case "geolocation":
            return cleaning.clean_geolocation(raw)
        case _:
            return cleaning.clean_rows(raw, source)


class Tables:
    """Lazy access to all layers. A table is read from ``lake`` if fully written there, and derived otherwise.

    Unused columns cost nothing to derive: the optimizer prunes the joins and conversions that produce them.
    Deriving eagerly runs one small job to check the raw order items for a hot ``order_id`` key.
    """

    def __init__(self, raw: RawTables, lake: Lake | None = None):
        self.raw = raw
        self._lake = lake
        self._known: dict[tuple[str, str], DataFrame] = {}

    def clean(self, source: str) -> DataFrame:
        """Return the clean table for a source."""
        return self._table(CLEAN, source, lambda: self._derive_clean(source))

    def clean_for(self, source: str, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Return the clean rows whose ``join_key`` is in ``keys_df``, filtering before cleaning where possible."""
        if self._is_stored(CLEAN, source) or get_source_rules(
            keys_df, source
        ).key not in (None, join_key):
            return semi_join(self.clean(source), keys_df, join_key)
        return clean_table(
            source, semi_join(self.raw(source), keys_df, join_key), self.clean
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """One row per order, product and seller, with quantity and amounts only."""
        if self._is_stored(MODEL, ORDER_PRODUCTS):
            return self.order_products.select(*LINE_KEY, *model.LINE_METRIC_COLUMNS)
        return model.order_lines(self.clean("order_items"))

    @property
    def order_customers(self) -> DataFrame:
        """All clean orders, enriched with customer attributes."""
        return self._table(
            MODEL,
            ORDER_CUSTOMERS,
            lambda: model.with_customers(self.clean("orders"), self.clean("customers")),
        )

    @property
    def order_products(self) -> DataFrame:
        """All order lines, enriched with product attributes."""
        return self._table(
            MODEL,
            ORDER_PRODUCTS,
            lambda: model.with_products(self.order_lines, self.clean("products")),
        )

    @property
    def sales(self) -> DataFrame:
        """All order lines, enriched with product, order, customer, seller and month attributes."""
        return self._table(MODEL, SALES, self._derive_sales)

    @cached_property
    def order_sales(self) -> DataFrame:
        """Sales aggregated per order: ``total_precio`` with the buyer, status, purchase timestamp and month."""
        if self._is_stored(MODEL, SALES):
            return model.order_sales(self.sales)
        # Pre-aggregating leaves one row per order on both sides, so the join has no skew and needs no extra shuffle.
        orders = self.clean("orders").select(
            "order_id", "customer_id", "order_status", PURCHASED
        )
        totals = model.order_totals(self.order_lines).join(orders, "order_id", "left")
        return model.with_month(model.with_customers(totals, self.clean("customers")))

    @cached_property
    def zip_points(self) -> DataFrame:
        """Zip code centroids (``zip``, ``lat``, ``lng``) whose coordinates are within the valid range."""
        aliases = {cleaning.ZIP: "zip", cleaning.LAT: "lat", cleaning.LNG: "lng"}
        points = self.clean("geolocation").select(
            *(col(name).alias(alias) for name, alias in aliases.items())
        )
        return points.filter(in_range("lat", "lng"))

    @cached_property
    def _items_by_order(self) -> bool:
        """Whether items can be repartitioned by ``order_id`` up front: they are derived here and have no hot key.

        Deduplication, line and order aggregation, and the join with orders then reuse that single shuffle.
        Otherwise each step handles skew itself by pre-aggregating or splitting the hot key.
        """
        if self._is_stored(CLEAN, "order_items"):
            return False
        return not has_hot_key(
            self.raw("order_items").filter(isnotnull("order_id")), "order_id"
        )

    def _derive_clean(self, source: str) -> DataFrame:
        raw = self.raw(source)
        if source == "order_items" and self._items_by_order:
            raw = raw.filter(isnotnull("order_id")).repartition("order_id")
        return clean_table(source, raw, self.clean)

    def _derive_sales(self) -> DataFrame:
        if self._is_stored(MODEL, ORDER_PRODUCTS):
            return model.sales(
                self.order_products, self.order_customers, self.clean("sellers")
            )
        if self._is_stored(CLEAN, "order_items"):
            # Stored items are not partitioned by order, so buyer IDs, which compress poorly, can be joined last.
            lines = model.build_lines_with_products(
                self.clean("order_items"), self.clean("products")
            )
            return model.sales(lines, self.order_customers, self.clean("sellers"))
        lines = model.with_orders(
            self.order_lines, self.order_customers, self._items_by_order
        )
        return model.build_sales_from_lines(
            lines, self.clean("sellers"), self.clean("products")
        )

    def _is_stored(self, layer: str, table: str) -> bool:
        return self._lake is not None and self._lake.has(layer, table)

    def _table(
        self, layer: str, table: str, derive: Callable[[], DataFrame]
    ) -> DataFrame:
        if (layer, table) not in self._known:
            self._known[layer, table] = (
                self._lake.read(layer, table)
                if self._is_stored(layer, table)
                else derive()
            )
        return self._known[layer, table]


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in a directory containing either a lake or a snapshot of raw tables."""
    if find_paths(spark, data_dir, f"{{{RAW},{CLEAN},{MODEL}}}"):
        lake = Lake(spark, data_dir)
        return Tables(lake.raw, lake)
    return Tables(Snapshot(spark, data_dir).raw)
