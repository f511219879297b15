"""Change-feed reports, the clean shop and returning customers, worked out by hand on made-up shops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixture_shop import build, ts
from shoplake import schema as S
from shoplake.operators.joins import purchase_lines
from shoplake.operators.quality import refuse_rows, violations
from shoplake.plans.categories import category_sales_by_month
from shoplake.plans.lookups import basket_totals
from shoplake.plans.order_changes import delivery_backlog_by_day, restated_monthly_sales, with_new_dates
from shoplake.plans.returning import predict, predict_returning_customers_job, quality


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def with_updates(spark, updates):
    """The fixture shop with changes (update_id, order_id, status, date, changed_at)."""
    feed = [(u, o, status, date and ts(date), ts(at), ts(at)) for u, o, status, date, at in updates]
    return build(spark, with_copies=True).replace(order_updates=spark.createDataFrame(feed, S.ORDER_UPDATES))


def test_backlog_fills_days_without_a_change(spark):
    shop = with_updates(spark, [
        (1, 1, 2, None, "2017-01-02 08:00:00"),
        (2, 1, 3, None, "2017-01-02 09:00:00"),  # the last change of a day counts
        (2, 1, 3, None, "2017-01-02 09:00:00"),
        (3, 3, 2, None, "2017-01-05 00:00:00"),  # before the order's stored date
        (4, 99, 2, None, "2017-01-09 00:00:00"),
        (5, 2, 7, None, "2017-01-09 00:00:00"),
        (6, 2, None, "2017-02-01 00:00:00", "2017-01-09 00:00:00")])
    day = lambda n: dt.date(2017, 1, n)
    assert rows(delivery_backlog_by_day(shop)) == [
        (dt.date(2016, 12, 31), 1, 1), (day(1), 1, 1), (day(2), 3, 1), (day(3), 3, 1), (day(4), 3, 1),
        (day(5), 2, 1), (day(5), 3, 1)]


def test_redated_order_moves_its_sales(spark):
    shop = with_updates(spark, [
        (1, 1, None, "2017-03-01 00:00:00", "2017-01-02 08:00:00"),
        (2, 1, 2, "2017-01-15 00:00:00", "2017-01-03 08:00:00"),
        (3, 1, 7, "2017-05-01 00:00:00", "2017-01-04 08:00:00"),
        (4, 4, None, "2017-12-01 00:00:00", "2018-01-04 08:00:00")])  # stays in its month
    dated = with_new_dates(shop.shop_orders, shop.order_updates)
    assert rows(dated.where("order_date != new_date").select("order_id", "new_date")) == [
        (1, ts("2017-01-15 00:00:00")), (4, ts("2017-12-01 00:00:00"))]
    assert rows(restated_monthly_sales(shop.order_items, dated)) == [
        (1, 201612, D("1000.00"), D("0.00"), 1, 0), (1, 201701, D("0.00"), D("1000.00"), 0, 1),
        (2, 201612, D("25.50"), D("0.00"), 1, 0), (2, 201701, D("51.00"), D("76.50"), 2, 3)]


def test_refused_rows_take_their_dependants_along(spark):
    shop = build(spark, with_copies=True)
    extra = {
        "customers": ([(5, "x" * 51, None)], S.CUSTOMERS),
        "product_categories": ([(7, 77, 1)], S.PRODUCT_CATEGORIES),
        "shop_orders": ([(8, 5, ts("2017-02-01 00:00:00"), D("1.00"), None),
                         (9, 1, ts("2017-02-01 00:00:00"), D("1.00"), None)], S.SHOP_ORDERS),
        "order_items": ([(10, 8, 1, "Laptop", D("1.00"), 1), (11, 9, 1, None, D("1.00"), 1)], S.ORDER_ITEMS),
    }
    shop = shop.replace(**{name: shop.table(name).unionByName(spark.createDataFrame(*made))
                           for name, made in extra.items()})
    accepted, refused = refuse_rows(shop)
    found = {name: rows(df.select(S.KEYS[name], "reason")) for name, df in refused.items()}
    assert found == {
        "customers": [(5, "value")], "products": [], "categories": [],
        "product_categories": [(7, "reference")],
        "shop_orders": [(6, "value"), (8, "reference")],  # order 6 has an unknown status
        "order_items": [(9, "reference"), (10, "reference"), (11, "value")]}
    assert rows(accepted.shop_orders.where("order_id = 9").select("order_status")) == [(1,)]
    assert rows(accepted.order_items.select("order_item_id")) == [(i,) for i in range(1, 9)]
    assert violations(accepted).isEmpty()


def test_basket_totals_at_list_prices(spark):
    assert rows(basket_totals(build(spark))) == [(1, 3, D("1051.00")), (2, 1, D("10.00")), (3, 0, D("0.00"))]


def test_purchase_lines_keep_products_without_category(spark):
    laptop = lambda item, customer: [(item, 1, customer, "Ada", 1, "Computers", 1),
                                     (item, 2, customer, "Ada", 4, "Laptops", 1)]
    mouse = lambda item, customer: [(item, 3, customer, "Ada", 2, "Accessories", 1)]
    assert rows(purchase_lines(build(spark, with_copies=True), keep_uncategorized=True)) == [
        *laptop(1, 1), *mouse(2, 1), *mouse(3, 1), *mouse(4, 1), (5, None, 2, "Ada", None, None, 3),
        (6, 4, 3, None, 2, "Accessories", 1), (6, 5, 3, None, 2, "Accessories", 1),
        (6, 6, 3, None, 3, "Monitors", 1), *laptop(7, 2), *laptop(8, 2), *mouse(9, 2)]


def test_category_sales_count_every_link(spark):
    assert rows(category_sales_by_month(build(spark, with_copies=True))) == [
        (1, "Computers", 201612, D("1000.00"), 1), (1, "Computers", 201801, D("1900.00"), 2),
        (2, "Accessories", 201612, D("25.50"), 1), (2, "Accessories", 201701, D("51.00"), 2),
        (2, "Accessories", 201712, D("199.98"), 2), (2, "Accessories", 201801, D("25.50"), 1),
        (3, "Monitors", 201712, D("99.99"), 1),
        (4, "Laptops", 201612, D("1000.00"), 1), (4, "Laptops", 201801, D("1900.00"), 2)]


def test_regular_customers_are_likelier_to_return(spark):
    start = dt.datetime(2020, 1, 1)
    orders = [(c, start + dt.timedelta(days=30 * k + c % 7)) for c in range(200) for k in range(24)]
    orders += [(c, start + dt.timedelta(days=c % 400)) for c in range(1000, 1200)]  # these bought once
    orders = spark.createDataFrame(orders, "customer_id long, order_date timestamp_ntz")
    last = start + dt.timedelta(days=30 * 20)
    found = predict(orders, last)
    figures = quality(found).first()
    assert figures.customers == 400 and figures.returned == 200
    assert figures.ranked_right > 0.99 and abs(figures.expected - 200) < 30


def test_returning_customers_of_short_histories(spark, tmp_path):
    for name, orders in {"empty": [], "one": [(1, 7, ts("2020-01-01 00:00:00"), D("1.00"), 1)]}.items():
        spark.createDataFrame(orders, S.SHOP_ORDERS).write.parquet(str(tmp_path / name / "shop_orders.parquet"))
        found = predict_returning_customers_job(spark, str(tmp_path / name), str(tmp_path / name / "out"))
        assert rows(found) == ([(7, 0.5)] if orders else [])
