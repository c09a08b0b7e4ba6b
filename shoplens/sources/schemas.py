"""Declared schemas of the marketplace tables; tables are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "buyers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "purchase_lines": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "market_baskets": _schema(
        ("basket_no", L),
        ("goods", T.ArrayType(S, True)),
    ),
    "title_ratings": _schema(
        ("user_name", S),
        ("title", S),
        ("rating", I),
        ("rated_at", TS),
    ),
}

# Keys under which rows that agree are whole copies of each other. Deduplicating on
# the key (after projecting the columns a job needs) therefore equals deduplicating
# on the full row, while shuffling far less data (review texts stay behind).
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "purchases": ("order_id",),
    "buyers": ("customer_id",),
    "purchase_lines": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "reviews": ("order_id", "review_id"),
    "category_names": ("product_category_name",),
    "market_baskets": ("basket_no",),
    "title_ratings": ("user_name", "title", "rated_at"),
}

ORDER_TABLES = ("purchases", "buyers", "purchase_lines", "products", "reviews", "category_names")
