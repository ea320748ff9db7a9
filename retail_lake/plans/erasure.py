"""Erase the accounts and review comments of inactive buyers while retaining their orders and sales.

Every table that held their data is rewritten, which also drops its earlier updates. The two tables used to identify
inactive buyers are rewritten last, so a rerun after an interruption finds the same buyers.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, lower, split, trim, when

from retail_lake.functions.times import day_of
from retail_lake.operators.joins import (
    transform_matching_rows,
    semi_join,
    anti_join,
    lookup_join,
)
from retail_lake.operators.lineage import materialize
from retail_lake.plans import reports, stages
from retail_lake.plans.ingest import QUARANTINED_FILES_TABLE
from retail_lake.schemas import (
    CLEAN,
    FILE_KEY,
    MODEL,
    ORDER_CUSTOMERS,
    PERSON,
    PURCHASED,
    QUARANTINE,
    RAW,
    SALES,
)
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake

COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")
BUYER_COLUMNS = (PERSON, "customer_city", "customer_state", "customer_location_code")
BUYER_REPORTS = (reports.SALES_BY_CITY, reports.TOP_CUSTOMERS, reports.REPEAT_CUSTOMERS)


def find_inactive_buyers(order_customers: DataFrame, cutoff: date) -> DataFrame:
    """Return the buyers whose latest purchase, of any order status, is before the cutoff date."""
    latest_purchases = (
        order_customers.dropna(subset=PERSON)
        .groupBy(PERSON)
        .agg(F.max(day_of(PURCHASED)).alias("day"))
    )
    return latest_purchases.filter(col("day") < cutoff).select(PERSON)


def erase_buyers(lake: Lake, cutoff: date) -> None:
    """Erase the buyers returned by ``find_inactive_buyers`` from all four layers and from quarantine.

    All versions of their customer rows are deleted, and review titles and messages on their orders are set to null.
    A quarantined customers or reviews file that contains one of their buyer, account or order IDs has its entire
    content set to null.
    """
    order_customers = lake.read(MODEL, ORDER_CUSTOMERS)
    buyer_ids = materialize(find_inactive_buyers(order_customers, cutoff))
    account_ids = materialize(
        semi_join(lake.read(CLEAN, "customers"), buyer_ids, PERSON).select(
            "customer_id"
        )
    )
    order_ids = materialize(
        semi_join(order_customers, buyer_ids, PERSON).select("order_id")
    )

    def drop_accounts(customers: DataFrame) -> DataFrame:
        return anti_join(
            anti_join(customers, buyer_ids, PERSON), account_ids, "customer_id"
        )

    def redact_comments(reviews: DataFrame) -> DataFrame:
        return _nullify_columns(reviews, order_ids, *COMMENT_COLUMNS)

    transforms: dict[tuple[str, str], Callable[[DataFrame], DataFrame]] = {
        **{(layer, "customers"): drop_accounts for layer in (RAW, QUARANTINE)},
        **{(layer, "reviews"): redact_comments for layer in (RAW, QUARANTINE, CLEAN)},
        (QUARANTINE, QUARANTINED_FILES_TABLE): lambda files: _drop_files_containing_ids(
            files, buyer_ids.union(account_ids).union(order_ids)
        ),
        (MODEL, SALES): lambda sales: _nullify_columns(
            sales, order_ids, *BUYER_COLUMNS
        ),
    }
    existing_tables = [table for table in transforms if lake.has(*table)]
    run_concurrently(
        lake.spark,
        lambda table: lake.write(*table, transforms[table](lake.read(*table))),
        existing_tables,
    )
    stages.report(lake, [report.table for report in BUYER_REPORTS])
    lake.write(CLEAN, "customers", drop_accounts(lake.read(CLEAN, "customers")))
    stages.transform(lake, [ORDER_CUSTOMERS])


def _nullify_columns(
    df: DataFrame, keys_df: DataFrame, *column_names: str
) -> DataFrame:
    """Set the given columns to null in rows that match ``keys_df``, whose keys must be unique."""
    redacted_cols = {
        name: when(isnull("_is_erased"), col(name)) for name in column_names
    }

    def redact(candidates: DataFrame) -> DataFrame:
        flagged = lookup_join(
            candidates, keys_df.withColumn("_is_erased", lit(True)), *keys_df.columns
        )
        return flagged.withColumns(redacted_cols).drop("_is_erased")

    return transform_matching_rows(df, keys_df, redact, *keys_df.columns)


def _drop_files_containing_ids(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Set ``content`` to null for quarantined customers and reviews files that contain any of the ``ids``.

    These files cannot be parsed into records, so an ID matches wherever it appears between delimiters.
    """
    pii_files = files.filter(lower(trim("dataset")).isin("customers", "reviews"))
    tokens = pii_files.select(
        *FILE_KEY, explode(split("content", '[,"\r\n]+')).alias("id")
    )
    return _nullify_columns(
        files, semi_join(tokens, ids.toDF("id"), "id").drop("id").distinct(), "content"
    )
