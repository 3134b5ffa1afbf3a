"""Declared schemas of the raw exports and of the tables the package writes.

Readers bind these by column name, so a file whose columns come in another
order, or carry extra columns, still reads correctly.  Timestamps stay text
here: they are validated and parsed by :mod:`orderlens.functions.columns`
so that malformed values become null instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_HEADERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("order_approved_at", S),
    ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", D),
    ("product_description_lenght", D),
    ("product_photos_qty", D),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", I),
    ("seller_city", S),
    ("seller_state", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Source tables by the names they are stored under.
DELIVERY_QUOTES = _schema(
    ("order_id", S),
    ("quoted_at", S),
    ("carrier_name", S),
    ("service_level", S),
    ("quoted_days", I),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
    "delivery_quotes": DELIVERY_QUOTES,
}

# Timestamp text columns per table, written 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_COLUMNS: dict[str, list[str]] = {
    "order_headers": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}

# The order fact: one row per retained order, in output column order.
ORDER_FACT = _schema(
    ("order_id", S),
    ("order_status", S),
    ("Purchase_Year", I),
    ("Purchase_Month_Num", I),
    ("Purchase_Month_Name", S),
    ("Purchase_Quarter", I),
    ("Purchase_Week", I),
    ("Days_To_Ship", L),
    ("Days_In_Transit", L),
    ("Total_Delivery_Days", L),
    ("Is_Late", I),
    ("Days_Early_Or_Late", L),
    ("Delivery_Speed_Bucket", S),
    ("Total_Revenue", D),
    ("Total_Items", L),
    ("Total_Freight", D),
    ("Avg_Item_Price", D),
    ("Freight_Ratio", D),
    ("product_category_name_english", S),
    ("product_weight_g", D),
    ("product_volume_cm3", D),
    ("customer_state", S),
    ("customer_city", S),
    ("seller_state", S),
    ("seller_city", S),
    ("seller_id", S),
    ("review_score", I),
    ("Satisfaction_Label", S),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

FACT_COLUMNS: list[str] = ORDER_FACT.fieldNames()

# The calendar dimension.
DATE_DIMENSION = _schema(
    ("Date", T.DateType()),
    ("Year", I),
    ("Month_Num", I),
    ("Month_Name", S),
    ("Quarter", I),
    ("Quarter_Label", S),
    ("Week_Num", I),
    ("Day_Name", S),
    ("Day_Num", I),
    ("Is_Weekend", I),
    ("Is_Month_Start", I),
    ("Is_Month_End", I),
)
