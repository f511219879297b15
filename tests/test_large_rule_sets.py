"""Category rules in large numbers, rules added later, and tables of very many files.

Products, rules and files are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
import time
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import parquet

from shoplake import schema as S
from shoplake.operators.phrases import with_limits_above, with_phrases
from shoplake.plans import categories
from shoplake.sources.tables import Shop, table_path


def _shop(spark, rules, products):
    return Shop(spark, category_rules=spark.createDataFrame(rules, S.CATEGORY_RULES),
                products=spark.createDataFrame(products, S.PRODUCTS),
                product_categories=spark.createDataFrame([], S.PRODUCT_CATEGORIES),
                categories=spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "B")], S.CATEGORIES))


def test_fifty_thousand_rules_equal_testing_each_one(spark):
    draw = random.Random(2)
    text = lambda n: "".join(draw.choices("ab é", k=n))
    price = lambda: Decimal(draw.randrange(0, 5000)) / 100
    rules = [(i, text(draw.randint(1, 9)), draw.choice([None, price()]), draw.choice(["a", "b", "B", "none"]))
             for i in range(50_000)]
    rules += [(50_000, None, Decimal("7.00"), "a"), (50_001, "", Decimal("0.01"), "b"), (50_002, None, None, "b"),
              (50_003, None, Decimal("7.00"), "b")]
    products = [(i, text(14), price()) for i in range(8)] + [(8, "", Decimal("0.00")), (9, None, Decimal("6.99")),
                                                             (10, "ab", None)]
    named = {"a": [1], "b": [2, 3], "B": [4], "none": []}
    expected = sorted((p, r, c) for p, name, cost in products for r, part, below, category in rules
                      if (part is None or (name is not None and part in name))
                      and (below is None or (cost is not None and cost < below)) for c in named[category])
    found = categories.rule_links(_shop(spark, rules, products))
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert sorted(map(tuple, found.collect())) == expected


def test_large_sets_are_searched_in_blocks(spark):
    rows = spark.createDataFrame([(1, "abcd", 5), (2, None, None), (3, "xbx", 9)], "id int, text string, n long")
    phrases = spark.createDataFrame([(x,) for x in ("b", "bc", "cd", "x", "zz", "", None, "b")], "p string")
    found = with_phrases(rows, "text", phrases, block=2).select("id", "phrase").collect()
    assert sorted(map(tuple, found)) == [(1, "b"), (1, "bc"), (1, "cd"), (3, "b"), (3, "x")]
    limits = spark.createDataFrame([(x,) for x in (5, 6, 9, 10, None, 10)], "l long")
    found = with_limits_above(rows, "n", limits, block=2).select("id", "limit").collect()
    assert sorted(map(tuple, found)) == [(1, 6), (1, 9), (1, 10), (3, 10)]
    assert with_phrases(rows, "text", phrases.limit(0)).count() == 0


def test_a_rule_added_later_gets_its_link(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules = [(1, "lamp", None, "a")]
    counts = []
    for more in ([], [], [(2, "la", None, "a"), (3, None, Decimal("2.00"), "b")]):
        rules += more
        shop = _shop(spark, rules, [(1, "lamp", Decimal("1.00")), (2, "lamp", Decimal("3.00"))])
        monkeypatch.setattr(categories, "load", lambda *_, shop=shop: shop)
        categories.categorize_products_job(spark, "", folder)
        links = spark.read.parquet(folder + "/product_categories")
        counts.append((links.count(), links.select("product_category_id").distinct().count()))
    assert counts == [(2, 2), (2, 2), (6, 6)]


def _files(folder, count, bad=()):
    table = table_path(folder, "products")
    os.makedirs(table)
    good = pa.table({"product_id": pa.array([1], pa.int64()), "name": ["lamp"],
                     "price": pa.array([Decimal("1.00")], pa.decimal128(10, 2))})
    for i in range(count):
        parquet.write_table(good if i not in bad else bad[i](good), f"{table}/part-{i:05}.parquet")
    return folder


def test_opening_many_files_is_no_slower_than_opening_few(spark):
    took = {}
    for count in (10, 1000):
        folder = _files(tempfile.mkdtemp(prefix="run-", dir="/tmp"), count)
        start = time.monotonic()
        Shop(spark, folder).table("products")
        took[count] = time.monotonic() - start
    assert took[1000] < took[10] + 3  # seconds; one by one they take over ten
