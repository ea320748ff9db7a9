"""Tables maintained incrementally from a stream of orders.

An order's preferred version is its valid row with the lowest load sequence, which may arrive out of order. The state
store holds each order's preferred version so far. The journal is queried for rows to retract only when a batch
changes the preferred version of an existing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from retail_lake.functions.times import hour_start
from retail_lake.operators.dedup import keep_first
from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import lookup_join
from retail_lake.plans import cleaning
from retail_lake.schemas import LOAD_SEQ, MODEL, PURCHASED, REPORT
from retail_lake.sources.lake import Lake
from retail_lake.streaming.journal import Journal
from retail_lake.streaming.runner import (
    BATCH_MARK,
    add_to_totals,
    is_new,
    with_batch_mark,
    start,
    materialize_batch,
)

HOURLY_ORDERS = "hourly_orders"
ORDER_PAYMENTS = "order_payments"

# Hash of the raw row. Distinguishes payments whose raw rows differ, even if they are equal after cleaning.
PAYMENT_KEY = "payment_key"
PAYMENT_COLUMNS = ("payment_sequential", "payment_type", "payment_value", PAYMENT_KEY)


def count_hourly_orders(
    raw_orders: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the order and cancellation counts per purchase hour after every batch."""
    is_canceled = col("order_status").eqNullSafe("canceled").cast("int")

    def to_signed_counts(orders_df: DataFrame, sign: int) -> DataFrame:
        signed_df = orders_df.select(
            hour_start(PURCHASED), lit(sign), sign * is_canceled
        )
        return signed_df.toDF("hour_start", "order_count", "canceled_count").dropna()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(lake, HOURLY_ORDERS, batch_df)
        journal = Journal(lake, HOURLY_ORDERS, ["order_id"], batch_id)
        journal.add(staged_df)
        superseded_df = keep_first(
            journal.earlier(staged_df.filter("NOT is_new")), ["order_id"], LOAD_SEQ
        )
        deltas_df = to_signed_counts(staged_df, 1).union(
            to_signed_counts(superseded_df, -1)
        )
        totals_df = add_to_totals(
            lake, HOURLY_ORDERS, deltas_df, "hour_start", batch_id
        )
        lake.write(REPORT, HOURLY_ORDERS, totals_df.filter("order_count > 0"))

    preferred_df = _select_preferred_versions(
        _versions(raw_orders, "order_status", PURCHASED)
    )
    return start(
        preferred_df.filter("has_changed"), lake, HOURLY_ORDERS, process_batch, interval
    )


def match_payments(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert clean payments that have a matching order, enriched with the order's customer and purchase time.

    Either side may arrive arbitrarily late. A plain stream-stream join would pair every payment with every
    version of its order, and could not retract a match once an earlier version arrives.
    """
    valid_df = cleaning.filter_valid_rows(raw_payments.drop(LOAD_SEQ), "payments")
    payments_df = cleaning.apply_column_rules(
        valid_df.withColumn(PAYMENT_KEY, sha2(to_json(struct("*")), 256)), "payments"
    )
    # Each payment updates both its own state and its order's, so the order is emitted in the same batch.
    state_keys = explode(array(struct(*PAYMENT_COLUMNS), lit(None))).alias("payment")
    events_df = union_all(
        [
            _versions(raw_orders, "customer_id", PURCHASED),
            with_batch_mark(payments_df.select("order_id", state_keys)),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(lake, ORDER_PAYMENTS, batch_df)
        new_payments_df = staged_df.filter("payment IS NOT NULL AND is_new").select(
            "order_id", "payment.*"
        )
        journal = Journal(lake, ORDER_PAYMENTS, ["order_id"], batch_id)
        journal.add(new_payments_df)
        pending_df = new_payments_df.union(
            journal.earlier(staged_df.filter("has_changed AND NOT is_new"))
        )
        orders_df = staged_df.filter(isnotnull("customer_id")).select(
            "order_id", "customer_id", PURCHASED
        )
        matched_df = lookup_join(pending_df, orders_df, "order_id", how="inner").select(
            *orders_df.columns, *PAYMENT_COLUMNS
        )
        lake.upsert(MODEL, ORDER_PAYMENTS, matched_df, PAYMENT_KEY)

    return start(
        _select_preferred_versions(events_df, "payment"),
        lake,
        ORDER_PAYMENTS,
        process_batch,
        interval,
    )


def _versions(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """Convert each valid raw order row to a ``version`` struct that sorts by load sequence."""
    orders_df = with_batch_mark(
        cleaning.apply_column_rules(
            cleaning.filter_valid_rows(raw_orders, "orders"), "orders"
        )
    )
    return orders_df.select(
        "order_id", BATCH_MARK, struct(LOAD_SEQ, BATCH_MARK, *columns).alias("version")
    )


def _select_preferred_versions(versions_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the earliest-loaded version of each order in a batch, with ``has_changed`` and ``is_new`` flags."""
    group_keys = ("order_id", *extra_keys)
    preferred_df = with_batch_mark(
        versions_df.groupBy(*group_keys).agg(
            F.min("version").alias("version"), is_new()
        )
    )
    has_changed = col("version")[BATCH_MARK] == col(BATCH_MARK)
    return preferred_df.select(
        *group_keys, "version.*", "is_new", has_changed.alias("has_changed")
    ).drop(BATCH_MARK)
