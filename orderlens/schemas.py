"""Declared schemas, keys and integrity rules of the order data model.

The raw tables are read with these schemas and nothing is ever inferred:
inference would turn the zip code ``01151`` into the number 1151 and would
silently widen or narrow money columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_headers": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", ShortType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", DoubleType()),
        ("product_description_lenght", DoubleType()),
        ("product_photos_qty", DoubleType()),
        ("product_weight_g", DoubleType()),
        ("product_length_cm", DoubleType()),
        ("product_height_cm", DoubleType()),
        ("product_width_cm", DoubleType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The seven tables the refresh publishes; the translation lookup is consumed
# by product cleaning and never stored.
CLEAN_TABLES: tuple[str, ...] = (
    "customers",
    "sellers",
    "products",
    "order_headers",
    "order_items",
    "payments",
    "reviews",
)

# Primary keys. review_id alone is not unique: one review can cover two orders.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Tables whose rows may be stored more than once. Rows equal on the key are
# whole copies, so deduplicating on the key columns plus any projection is the
# same as deduplicating whole rows.
REPEATABLE_TABLES: dict[str, tuple[str, ...]] = {
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("order_id", "review_id"),
    "category_translation": ("product_category_name",),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("reviews", "order_id", "order_headers", "order_id"),
)

# Columns the target schema declares NOT NULL or part of a primary key.
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "customer_id"),
    ("customers", "customer_unique_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("products", "product_category_name"),
    ("products", "product_category_name_english"),
    ("order_headers", "order_id"),
    ("order_headers", "customer_id"),
    ("order_headers", "order_status"),
    ("order_headers", "order_purchase_timestamp"),
    ("order_items", "order_id"),
    ("order_items", "order_item_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("payments", "order_id"),
    ("payments", "payment_sequential"),
    ("payments", "payment_type"),
    ("payments", "payment_installments"),
    ("payments", "payment_value"),
    ("reviews", "review_id"),
    ("reviews", "order_id"),
    ("reviews", "review_score"),
)

# Product measures, raw name -> clean name. The raw file misspells two of them.
PRODUCT_MEASURES: tuple[tuple[str, str], ...] = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)

CLEAN_PRODUCTS_SCHEMA = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    *[(clean, IntegerType()) for _, clean in PRODUCT_MEASURES],
    ("product_category_name_english", StringType()),
)


def clean_schema(table: str) -> StructType:
    """Schema of a table as the refresh publishes it."""
    if table == "products":
        return CLEAN_PRODUCTS_SCHEMA
    return RAW_SCHEMAS[table]


# Declared database types of the cleaned tables, as text, per column.
def declared_type_name(table: str, column: str) -> str:
    dtype = clean_schema(table)[column].dataType
    if isinstance(dtype, DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    if isinstance(dtype, ShortType):
        return "smallint"
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, TimestampNTZType):
        return "timestamp_ntz"
    return "text"
