"""The eight standard reports.

Revenue is the sum of line totals. It excludes freight, ignores payments and includes orders of every status.
Lines whose order, customer or product is unknown form one null group, which is ranked like any other. Ties are
broken by the grouping key, so a report never depends on how the data is partitioned.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from retail_lake.functions.numbers import round_for_comparison
from retail_lake.operators.frames import union_all
from retail_lake.operators.ranking import with_position
from retail_lake.schemas import CATEGORY, PERSON

MIN_REPEAT_ORDERS = 2


def aggregate_revenue_and_orders(
    orders: DataFrame, group_key: Column | str, revenue_col: str = "total_ventas"
) -> DataFrame:
    """Aggregate revenue and order count per group. The input must have one row per order."""
    return orders.groupBy(group_key).agg(
        F.sum("total_precio").alias(revenue_col), count("*").alias("num_pedidos")
    )


def city_totals(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by customer city. Same-named cities in different states are combined."""
    return aggregate_revenue_and_orders(orders, col("customer_city").alias("ciudad"))


def month_totals(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by purchase month. Months without sales are omitted."""
    return aggregate_revenue_and_orders(orders, "anio_mes")


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count and spend by unique customer, across all of their accounts."""
    return aggregate_revenue_and_orders(orders, PERSON, "total_gastado").select(
        PERSON, "num_pedidos", "total_gastado"
    )


def repeat_buyer_totals(
    orders: DataFrame, min_orders: int = MIN_REPEAT_ORDERS
) -> DataFrame:
    """Return order count and spend for unique customers with at least ``min_orders`` orders."""
    return buyer_totals(orders).filter(col("num_pedidos") >= min_orders)


def mean_order_value(orders: DataFrame) -> DataFrame:
    """Return one row with the average order value and order count, or no rows if there are no orders."""
    summary_df = orders.agg(
        avg("total_precio").alias("promedio_compra"), count("*").alias("num_pedidos")
    )
    return summary_df.filter(col("num_pedidos") > 0)


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue by product, including its English category name."""
    return sales.groupBy("product_id", col(CATEGORY).alias("categoria")).agg(
        F.sum("cantidad").alias("unidades_vendidas"),
        F.sum("total_precio").alias("ingresos"),
    )


def category_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and units by English category name."""
    return sales.groupBy(col(CATEGORY).alias("categoria")).agg(
        F.sum("total_precio").alias("total_ventas"), F.sum("cantidad").alias("unidades")
    )


def seller_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units and order count by seller. A multi-seller order counts once for each seller."""
    return sales.groupBy("seller_id").agg(
        F.sum("total_precio").alias("total_ventas"),
        F.sum("cantidad").alias("unidades"),
        count_distinct("order_id").alias("num_pedidos"),
    )


class Grain(Enum):
    """The grain of a report's input: sales lines joined to products, or sales aggregated per order."""

    LINE = auto()
    ORDER = auto()


@dataclass(frozen=True)
class Report:
    """The definition of a report table. Use ``dataclasses.replace`` for a variant, such as a higher limit."""

    table: str
    totals: Callable[[DataFrame], DataFrame]
    grain: Grain
    label: str | None
    amount: str
    units: str | None = None
    ranked_by: tuple[str, ...] = ()
    """The measures to sort by, descending. Ties are broken by the label, ascending."""
    limit: int | None = None

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the report. Rows are sorted only to apply a limit, since stored tables are unordered."""
        totals_df = self.totals(df)
        return (
            totals_df if self.limit is None else self.sort(totals_df).limit(self.limit)
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Apply the report's sort order."""
        return df.orderBy(*map(desc, self.measures()), self.label) if self.label else df

    def measures(self) -> list[Column]:
        """Return the column expressions used for ranking."""
        return [
            round_for_comparison(name) if name == self.amount else col(name)
            for name in self.ranked_by
        ]


SALES_BY_CITY = Report(
    "ventas_por_ciudad",
    city_totals,
    Grain.ORDER,
    label="ciudad",
    amount="total_ventas",
    ranked_by=("total_ventas",),
)
TOP_PRODUCTS = Report(
    "productos_mas_vendidos",
    product_totals,
    Grain.LINE,
    label="product_id",
    amount="ingresos",
    units="unidades_vendidas",
    ranked_by=("unidades_vendidas",),
    limit=20,
)
TOP_CUSTOMERS = Report(
    "clientes_con_mas_compras",
    buyer_totals,
    Grain.ORDER,
    label=PERSON,
    amount="total_gastado",
    ranked_by=("num_pedidos", "total_gastado"),
    limit=20,
)
SALES_BY_MONTH = Report(
    "ventas_por_mes", month_totals, Grain.ORDER, label="anio_mes", amount="total_ventas"
)
SALES_BY_CATEGORY = Report(
    "ventas_por_categoria",
    category_totals,
    Grain.LINE,
    label="categoria",
    amount="total_ventas",
    units="unidades",
    ranked_by=("total_ventas",),
)
AVERAGE_ORDER_VALUE = Report(
    "promedio_de_compra",
    mean_order_value,
    Grain.ORDER,
    label=None,
    amount="promedio_compra",
)
TOP_SELLERS = Report(
    "top_vendedores",
    seller_totals,
    Grain.LINE,
    label="seller_id",
    amount="total_ventas",
    units="unidades",
    ranked_by=("total_ventas",),
    limit=10,
)
REPEAT_CUSTOMERS = Report(
    "top10_clientes_recurrentes",
    repeat_buyer_totals,
    Grain.ORDER,
    label=PERSON,
    amount="total_gastado",
    ranked_by=("num_pedidos", "total_gastado"),
    limit=10,
)

REPORTS = {
    report.table: report
    for report in (
        SALES_BY_CITY,
        TOP_PRODUCTS,
        TOP_CUSTOMERS,
        SALES_BY_MONTH,
        SALES_BY_CATEGORY,
        AVERAGE_ORDER_VALUE,
        TOP_SELLERS,
        REPEAT_CUSTOMERS,
    )
}


def filter_top_seller_lines(sales: DataFrame) -> DataFrame:
    """Filter sales to the ``TOP_SELLERS``. Ranking needs only revenue, so other sellers' orders are not shuffled."""
    revenue_df = sales.groupBy("seller_id").agg(
        F.sum("total_precio").alias(TOP_SELLERS.amount)
    )
    top_sellers_df = (
        TOP_SELLERS.sort(revenue_df)
        .limit(TOP_SELLERS.limit)
        .select(col("seller_id").alias("leader"))
    )
    return sales.join(
        broadcast(top_sellers_df),
        col("seller_id").eqNullSafe(top_sellers_df["leader"]),
        "left_semi",
    )


def union_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports, keyed by table name, into one DataFrame with each row's position within its report."""

    def to_common_schema(report: Report, df: DataFrame) -> DataFrame:
        def column_or_null(name: str | None, data_type: str) -> Column:
            return col(name) if name in df.columns else lit(None).cast(data_type)

        return df.select(
            lit(report.table).alias("report"),
            column_or_null(report.label, "string").alias("label"),
            col(report.amount).alias("amount"),
            column_or_null("num_pedidos", "long").alias("num_pedidos"),
            column_or_null(report.units, "long").alias("unidades"),
            array(*report.measures()).cast("array<double>").alias("measures"),
        )

    combined_df = union_all(
        to_common_schema(REPORTS[table], df) for table, df in report_dfs.items()
    )
    ranked_df = with_position(combined_df, [desc("measures"), "label"], ["report"])
    return ranked_df.select(
        "report", "position", "label", "amount", "num_pedidos", "unidades"
    )
