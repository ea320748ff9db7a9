"""Names, columns and keys of the tables in the lake."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

RAW = "raw"
CLEAN = "clean"
MODEL = "model"
REPORT = "report"
QUARANTINE = "quarantine"
STATE = "state"

# Load sequence number of a raw row: a bigint that is unique within its table but not necessarily consecutive.
LOAD_SEQ = "load_seq"

# Landing files are loaded in order of feed (table) number, then file ID. Each raw row loaded from a landing file
# stores that file's key and its 1-based record number within the file.
FEED = "feed_no"
FILE_KEY = (FEED, "file_id")
LINEAGE_COLUMNS = (*FILE_KEY, "record_no")

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED, APPROVED, SHIPPED, DELIVERED, ESTIMATED)

# "lenght" is how the source files spell it.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# File columns for each of the nine sources. The first column is the record identifier.
SOURCE_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "orders": ("order_id", "customer_id", "order_status", *ORDER_TIMES),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": ("product_id", "product_category_name", *PRODUCT_MEASURES),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}
SOURCES = tuple(SOURCE_COLUMNS)

# Cleaning deduplicates these sources on their first column.
KEYED_SOURCES = ("customers", "sellers", "orders", "reviews", "products")

# No rule for these sources depends on load order, so their raw tables need not record it.
UNORDERED_SOURCES = ("order_items", "payments")

# Stored names of the model tables: orders with customers, order lines with products, and sales.
ORDER_CUSTOMERS = "pedidos_clientes"
ORDER_PRODUCTS = "pedidos_productos"
SALES = "ventas"
MODEL_TABLES = (ORDER_CUSTOMERS, ORDER_PRODUCTS, SALES)

LINE_KEY = ("order_id", "product_id", "seller_id")
PERSON = "customer_unique_id"
CATEGORY = "product_category_name_en"

# One row per landing CSV file: arrival order, source dataset, file name and content.
LANDING_SCHEMA = "file_id bigint, dataset string, file_name string, content string"


def raw_schema(source: str) -> StructType:
    """Return a raw table's schema: the load sequence, if order matters, and every source column as a string."""
    fields = [StructField(name, StringType()) for name in SOURCE_COLUMNS[source]]
    if source not in UNORDERED_SOURCES:
        fields.insert(0, StructField(LOAD_SEQ, LongType()))
    return StructType(fields)
