"""Forecast daily orders per customer state.

A single state has too few orders to estimate trend or weekly seasonality reliably, so both are fitted on the whole
marketplace. A state's forecast is its recent share of the marketplace forecast, adjusted for its own weekday
seasonality. That adjustment is shrunk toward 1 for states with few orders.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    floor,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    struct,
    try_element_at,
    when,
)

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.functions.times import day_of
from retail_lake.operators.lineage import materialize
from retail_lake.schemas import PURCHASED

DAYS_PER_WEEK = 7
HORIZON_DAYS = 28
# Exponential decay over the full history: each week's weight relative to the following week.
WEEKLY_DECAY = 0.93
# A state's own seasonality outweighs the marketplace's once it has about this many orders on a weekday.
SEASONALITY_PRIOR = 500


def forecast_orders(
    order_customers: DataFrame, first_day: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily orders from ``first_day`` using earlier orders, with actuals and a seasonal naive baseline."""
    # Days are offsets from the first forecast day, so historical days are negative.
    day_offset = datediff(day_of(PURCHASED), lit(first_day)).alias("day")
    daily = materialize(
        order_customers.groupBy("customer_state", day_offset).agg(
            count("*").alias("orders")
        )
    ).dropna()
    weekly_history = _collect_weekly_history(daily)
    market_by_weekday = _decay_weights(weekly_history) @ weekly_history

    day = col("day")
    weekday = col("day") % DAYS_PER_WEEK
    share = col("recent") / (market_by_weekday.sum() or 1.0)
    expected = share * lit(market_by_weekday.tolist())[weekday]
    seasonal_factor = (col("by_weekday")[weekday] + SEASONALITY_PRIOR) / (
        expected + SEASONALITY_PRIOR
    )
    market_forecast = posexplode(
        lit(_extrapolate_trend(weekly_history, horizon))
    ).alias("day", "market")
    state_days = _aggregate_state_history(daily, horizon).select("*", market_forecast)
    return state_days.select(
        "customer_state",
        date_add(lit(first_day), day).alias("forecast_day"),
        or_zero(try_element_at("orders_by_day", day)).alias("actual_orders"),
        or_zero(try_element_at("orders_by_day", weekday - DAYS_PER_WEEK)).alias(
            "naive_orders"
        ),
        (col("market") * share * seasonal_factor).alias("predicted_orders"),
    )


def _collect_weekly_history(daily: DataFrame) -> np.ndarray:
    """Collect historical orders across all states as a week-by-weekday matrix. The date range bounds its size."""
    orders_by_day = dict(daily.filter("day < 0").groupBy("day").sum("orders").collect())
    market_orders = np.zeros(
        -(min(orders_by_day, default=0) // DAYS_PER_WEEK) * DAYS_PER_WEEK
    )
    market_orders[list(orders_by_day)] = list(orders_by_day.values())
    return market_orders.reshape(-1, DAYS_PER_WEEK)


def _decay_weights(weekly_history: np.ndarray) -> np.ndarray:
    return WEEKLY_DECAY ** np.arange(len(weekly_history), 0, -1)


def _aggregate_state_history(daily: DataFrame, horizon: int) -> DataFrame:
    """For each state with history, sum decayed orders overall and by weekday, and collect orders near the forecast."""
    day = col("day")
    decayed = when(
        day < 0, col("orders") * F.pow(WEEKLY_DECAY, -floor(day / DAYS_PER_WEEK))
    )
    by_weekday = (
        sum_or_zero(when(pmod(day, DAYS_PER_WEEK) == weekday, decayed))
        for weekday in range(DAYS_PER_WEEK)
    )
    near_forecast = when(day.between(-DAYS_PER_WEEK, horizon), struct(day, "orders"))
    states = daily.groupBy("customer_state").agg(
        F.min(day).alias("first_order"),
        sum_or_zero(decayed).alias("recent"),
        array(*by_weekday).alias("by_weekday"),
        map_from_entries(collect_list(near_forecast)).alias("orders_by_day"),
    )
    return states.filter("first_order < 0")


def _extrapolate_trend(weekly_history: np.ndarray, horizon: int) -> list[float]:
    """Forecast daily marketplace orders from a weighted Theil-Sen fit to weekly totals, which is robust to spikes."""
    totals = weekly_history.sum(axis=1)
    weights = _decay_weights(weekly_history)
    if not weights @ totals:
        return [0.0] * horizon
    earlier, later = np.triu_indices(len(totals), 1)
    slopes = (totals[later] - totals[earlier]) / (later - earlier)
    slope = (
        _weighted_median(slopes, weights[earlier] * weights[later] * (later - earlier))
        if len(slopes)
        else 0
    )
    level = _weighted_median(totals - slope * np.arange(-len(totals), 0), weights)
    seasonality = weights @ weekly_history / (weights @ totals)
    return [
        float(
            max(level + slope * (day // DAYS_PER_WEEK), 0)
            * seasonality[day % DAYS_PER_WEEK]
        )
        for day in range(horizon)
    ]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]
