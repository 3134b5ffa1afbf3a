"""Hand-worked rows pinning the fact's edge semantics.

The rows are made up for the test: order o4 is cancelled and dropped, o5
has a null status and survives; the expected cells follow the rules for
floored day spans, bucket edges, lateness, exact half-to-even rounding,
first-item choice, latest review and largest payment.
"""

from __future__ import annotations

from orderlens.plans.fact import order_fact
from orderlens.sources.readers import FrameSources
from orderlens.sources.schemas import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
)

HEADERS = [
    ("o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 10:30:00", "2017-01-03 09:00:00", "2017-01-09 09:00:00", "2017-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-03-01 12:00:00", "2017-03-01 10:00:00", "2017-03-02 10:00:00", "2017-03-09 12:00:00", "2017-03-09 00:00:00"),
    ("o3", "c1", "shipped", "2017-03-05 00:00:00", "junk", None, None, "2017-03-20 00:00:00"),
    ("o4", "c1", "canceled", "2017-04-01 00:00:00", None, None, None, "2017-04-20 00:00:00"),
    ("o5", "c9", None, "2017-05-01 00:00:00", "2017-06-01 00:00:00", "2017-06-02 00:00:00", "2017-06-10 00:00:00", "2017-06-10 00:00:00"),
]
ITEMS = [
    ("o1", 2, "p2", "s2", "2017-01-05 00:00:00", 30.00, 10.00),
    ("o1", 1, "p1", None, "2017-01-05 00:00:00", 10.00, 10.00),
    ("o2", 1, "p2", "s1", "2017-03-05 00:00:00", 0.00, 0.00),
    ("o2", 2, "p2", "s1", "2017-03-05 00:00:00", 0.25, 0.00),
    ("o5", 1, "p3", "s1", "2017-05-05 00:00:00", None, 5.00),
]
PRODUCTS_ROWS = [
    ("p1", "livros", None, None, None, 100.0, 10.0, 10.0, 10.0),
    ("p2", "jogos", None, None, None, 200.0, 10.0, None, 5.0),
    ("p3", None, None, None, None, 50.0, 1.0, 2.0, 3.0),
]
TRANSLATION = [("livros", "books")]
REVIEWS = [
    ("r1", "o1", 1, None, None, "2017-01-10 00:00:00", None),
    ("r2", "o1", 5, None, None, "2017-01-12 00:00:00", None),
    ("r3", "o2", 3, None, None, "2017-03-10 00:00:00", None),
    ("r4", "o2", 1, None, None, None, None),
    ("r5", "o5", 2, None, None, "2017-06-11 00:00:00", None),
]
PAYMENTS = [
    ("o1", 1, "voucher", 1, 10.00),
    ("o1", 2, "credit_card", 3, 50.00),
    ("o2", 1, "boleto", 1, 0.25),
    ("o5", 1, "voucher", 1, 2.50),
    ("o5", 2, "debit_card", 1, 2.50),
]
SELLERS_ROWS = [("s1", 1000, "alpha", "SP"), ("s2", 2000, "beta", "RJ")]
CUSTOMERS_ROWS = [("c1", "u1", 100, "alpha", "SP"), ("c2", "u2", 200, "gamma", "MG")]

EXPECTED = {
    "Purchase_Week": {"o1": 52, "o2": 9, "o3": 9, "o5": 18},
    "Days_To_Ship": {"o1": 0, "o2": -1, "o3": None, "o5": 31},
    "Days_In_Transit": {"o1": 1, "o2": 1, "o3": None, "o5": 1},
    "Total_Delivery_Days": {"o1": 7, "o2": 8, "o3": None, "o5": 40},
    "Delivery_Speed_Bucket": {"o1": "Fast", "o2": "Normal", "o3": None, "o5": "Very Slow"},
    "Is_Late": {"o1": 0, "o2": 1, "o3": None, "o5": 0},
    "Days_Early_Or_Late": {"o1": 10, "o2": -1, "o3": None, "o5": 0},
    "Total_Revenue": {"o1": 60.0, "o2": 0.25, "o3": None, "o5": 0.0},
    "Total_Items": {"o1": 2, "o2": 2, "o3": None, "o5": 1},
    "Avg_Item_Price": {"o1": 20.0, "o2": 0.12, "o3": None, "o5": None},
    "Freight_Ratio": {"o1": 0.375, "o2": 0.0, "o3": None, "o5": None},
    "product_category_name_english": {"o1": "books", "o2": "jogos", "o3": None, "o5": "uncategorized"},
    "product_volume_cm3": {"o1": 1000.0, "o2": None, "o3": None, "o5": 6.0},
    "seller_id": {"o1": "s2", "o2": "s1", "o3": None, "o5": "s1"},
    "customer_state": {"o1": "SP", "o2": "MG", "o3": "SP", "o5": None},
    "review_score": {"o1": 5, "o2": 3, "o3": None, "o5": 2},
    "Satisfaction_Label": {"o1": "Positive", "o2": "Neutral", "o3": None, "o5": "Negative"},
    "payment_type": {"o1": "credit_card", "o2": "boleto", "o3": None, "o5": "debit_card"},
    "payment_value": {"o1": 60.0, "o2": 0.25, "o3": None, "o5": 5.0},
}


def test_edge_rows(spark):
    tables = {
        "order_headers": spark.createDataFrame(HEADERS, ORDER_HEADERS),
        "order_items": spark.createDataFrame(ITEMS, ORDER_ITEMS),
        "products": spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
        "category_translation": spark.createDataFrame(TRANSLATION, CATEGORY_TRANSLATION),
        "order_reviews": spark.createDataFrame(REVIEWS, ORDER_REVIEWS),
        "order_payments": spark.createDataFrame(PAYMENTS, ORDER_PAYMENTS),
        "sellers": spark.createDataFrame(SELLERS_ROWS, SELLERS),
        "customers": spark.createDataFrame(CUSTOMERS_ROWS, CUSTOMERS),
    }
    rows = {r["order_id"]: r.asDict() for r in order_fact(FrameSources(spark, tables)).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o5"]
    for column, per_order in EXPECTED.items():
        for order_id, value in per_order.items():
            assert rows[order_id][column] == value, (column, order_id, rows[order_id][column], value)
