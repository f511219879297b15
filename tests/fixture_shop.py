"""A small hand-built shop covering the report edge cases.

Two customers share a first name, one has null names and one has no orders.
Product 3 has no category; product 4 is linked to one category twice.
Orders 4 and 5 fall in one Sunday-based week that spans New Year, orders 5
and 6 sit either side of the end bound, order 6 has an unknown status and
order 7 has no items. Item 5 has quantity 3 and item 7 sells product 1 under
another name.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplake import schema as S
from shoplake.sources.tables import Shop


def ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


CUSTOMERS = [(1, "Ada", "Lane"), (2, "Ada", "Moss"), (3, None, None), (4, "Cy", "Noor")]
PRODUCTS = [(1, "Laptop", D("1000.00")), (2, "Mouse", D("25.50")),
            (3, "Gift Card", D("10.00")), (4, "Mini Monitor", D("99.99"))]
CATEGORIES = [(1, "Computers"), (2, "Accessories"), (3, "Monitors"), (4, "Laptops")]
PRODUCT_CATEGORIES = [(1, 1, 1), (2, 4, 1), (3, 2, 2), (4, 2, 4), (5, 2, 4), (6, 3, 4)]
ORDERS = [
    (1, 1, ts("2016-12-31 23:59:59"), D("1025.50"), 3),
    (2, 1, ts("2017-01-01 00:00:00"), D("51.00"), 2),
    (3, 2, ts("2017-01-07 12:00:00"), D("30.00"), 1),
    (4, 3, ts("2017-12-31 08:00:00.250000"), D("99.99"), 2),
    (5, 2, ts("2018-01-01 00:00:00"), D("1900.00"), 1),
    (6, 2, ts("2018-01-01 00:00:01"), D("25.50"), 9),
    (7, 3, ts("2017-06-15 10:00:00"), D("0.00"), 1),
]
ORDER_ITEMS = [
    (1, 1, 1, "Laptop", D("1000.00"), 1),
    (2, 1, 2, "Mouse", D("25.50"), 1),
    (3, 2, 2, "Mouse", D("25.50"), 1),
    (4, 2, 2, "Mouse", D("25.50"), 1),
    (5, 3, 3, "Gift Card", D("10.00"), 3),
    (6, 4, 4, "Mini Monitor", D("99.99"), 1),
    (7, 5, 1, "Laptop Promo", D("900.00"), 1),
    (8, 5, 1, "Laptop", D("1000.00"), 1),
    (9, 6, 2, "Mouse", D("25.50"), 1),
]
BASKETS = [
    (1, 1, None, None, [2, 2, 1]),
    (2, None, "Ada", "Lane", [3]),
    (3, 4, None, None, []),
]
RULES = [
    (1, "MacBook Pro", None, "Computers"),
    (2, "Monitor", None, "Monitors"),
    (3, "Monitor", None, "Accessories"),
    (4, None, D("100.00"), "Accessories"),
]


def build(spark, with_copies: bool = False) -> Shop:
    """The fixture shop; ``with_copies`` adds a delivered-twice copy of item 3."""
    items = list(ORDER_ITEMS) + ([ORDER_ITEMS[2]] if with_copies else [])
    return Shop(
        spark,
        customers=spark.createDataFrame(CUSTOMERS, S.CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS, S.PRODUCTS),
        categories=spark.createDataFrame(CATEGORIES, S.CATEGORIES),
        product_categories=spark.createDataFrame(PRODUCT_CATEGORIES, S.PRODUCT_CATEGORIES),
        shop_orders=spark.createDataFrame(ORDERS, S.SHOP_ORDERS),
        order_items=spark.createDataFrame(items, S.ORDER_ITEMS),
        baskets=spark.createDataFrame(BASKETS, S.BASKETS),
        category_rules=spark.createDataFrame(RULES, S.CATEGORY_RULES),
    )
