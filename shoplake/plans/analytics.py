"""Analytics over the order history: sketches, market baskets, models, forecasts.

* Distinct buyers are estimated with mergeable HLL sketches. Sketches are
  built per product first and unioned per category, so the category link
  never multiplies raw item rows.
* Order-total quantiles use ``percentile_approx`` (a mergeable quantile
  summary with rank error 1/accuracy).
* Product sets bought together use Spark ML's FP-growth (parallel FP-growth);
  pairs alone are counted by a self-join of the products that sell often enough.
* Category prediction is a Spark ML pipeline over product-name tokens and
  price; recommendations rank products by how many customers bought them,
  excluding the customer's own purchases with an exact candidate bound.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.periods import month_number, week_number
from shoplake.operators.joins import bounded_broadcast, category_links
from shoplake.operators.keys import with_position
from shoplake.operators.sets import top_per_group
from shoplake.functions.labels import VALID_STATUSES
from shoplake.sources.tables import Shop, distinct_lines, distinct_lines_by_order, distinct_updates, load
from shoplake.session import cut_lineage, run_path

# HLL sketch sizes (log2 of buckets): relative standard error ~ 1.04 / sqrt(2^k).
BUYERS_PER_PRODUCT_MONTH_LG_K = 14
BUYERS_PER_CATEGORY_LG_K = 18


def _buyer_lines(shop: Shop) -> DataFrame:
    items = shop.order_items.select("order_id", "product_id")
    orders = shop.shop_orders.select("order_id", "customer_id", "order_date")
    return items.join(orders, "order_id", "inner")


def approx_buyers_per_product_month(shop: Shop,
                                    lg_k: int = BUYERS_PER_PRODUCT_MONTH_LG_K) -> DataFrame:
    """Estimated distinct buying customers per product and month."""
    lines = _buyer_lines(shop).select(
        "product_id", month_number("order_date").alias("month_number"), "customer_id")
    sketches = lines.groupBy("product_id", "month_number").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"))
    return sketches.select("product_id", "month_number",
                           F.hll_sketch_estimate("_sketch").cast("double").alias("buyers"))


def approx_buyers_by_category(shop: Shop, lg_k: int = BUYERS_PER_CATEGORY_LG_K) -> DataFrame:
    """Estimated distinct customers who ever bought in each category."""
    per_product = (_buyer_lines(shop).groupBy("product_id")
                   .agg(F.hll_sketch_agg("customer_id", lg_k).alias("_sketch")))
    links = shop.product_categories.select("product_id", "category_id")
    categories = shop.categories.select("category_id", F.col("name").alias("category_name"))
    per_category = (per_product.join(links, "product_id", "inner")
                    .groupBy("category_id").agg(F.hll_union_agg("_sketch").alias("_sketch")))
    return per_category.join(categories, "category_id", "inner").select(
        "category_id", "category_name",
        F.hll_sketch_estimate("_sketch").cast("double").alias("buyers"))


def approx_order_total_quantiles(shop: Shop, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (shop.shop_orders.groupBy(month_number("order_date").alias("month_number"))
            .agg(q.alias("_q"))
            .select("month_number", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Market baskets ------------------------------------------------------------

def order_baskets(shop: Shop) -> DataFrame:
    """One row per order in order_items: the set of distinct products on its lines."""
    return (shop.order_items.select("order_id", "product_id").distinct()
            .groupBy("order_id").agg(F.collect_list("product_id").alias("items")))


def frequent_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Every product set contained in at least ``min_count`` baskets (FP-growth).

    ``min_count`` is turned into FP-growth's fractional support with half a
    basket of slack, so that its own rounding up lands exactly on it.
    """
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "products array<bigint>, orders bigint")
    support = (min_count - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("products"),
                                     F.col("freq").cast("bigint").alias("orders"))


def frequent_product_sets(shop: Shop, share: Fraction = Fraction(1, 200)) -> DataFrame:
    """Product sets bought together in at least ceil(share * orders) orders."""
    baskets = order_baskets(shop)
    return frequent_sets(baskets, max(1, math.ceil(share * baskets.count())))


# Product ids sent to every task at most: 32 MB of them.
BROADCAST_IDS = 4_000_000


def product_pairs_bought_together(shop: Shop, min_orders: int = 20) -> DataFrame:
    """Pairs of distinct products found together in at least ``min_orders`` orders.

    Only products in that many orders can be part of such a pair, so all others
    are dropped before pairs are formed. Pairs are counted on the map side first.
    """
    lines = shop.order_items.select("order_id", "product_id").repartition("order_id").distinct()
    often = cut_lineage(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") >= min_orders).select("product_id"))
    # Up to that many ids are sent to the lines, which then stay dealt by order for the pairs.
    lines = lines.join(bounded_broadcast(often, BROADCAST_IDS), "product_id", "left_semi")
    other = lines.select("order_id", F.col("product_id").alias("product_b"))
    return (lines.withColumnRenamed("product_id", "product_a").join(other, "order_id")
            .where("product_a < product_b").groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))


# Recommendations ------------------------------------------------------------

# Popularity ranks joined by broadcast: at most this many product rows.
BROADCAST_RANKS = 10_000

def recommend_products(shop: Shop, top: int = 10, customers: DataFrame | None = None) -> DataFrame:
    """Ten products per buying customer, most-bought first, excluding their own purchases.

    A product's score is the share of customers who bought it. Candidates are
    exact without scoring every customer-product pair: a customer who bought
    b products needs at most the ``top + b`` most popular products to find
    ``top`` new ones, so each customer is joined to exactly that many
    popularity ranks.

    ``customers`` (customer_id) names who gets recommendations, with or without
    purchases; by default every customer whose orders have items.
    """
    lines = (shop.order_items.select("order_id", "product_id")
             .join(shop.shop_orders.select("order_id", "customer_id"), "order_id", "inner"))
    bought = lines.select("customer_id", "product_id").distinct()
    buyers_total = bought.select("customer_id").distinct()
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    products = (shop.products.select("product_id").distinct()
                .join(counts, "product_id", "left")
                .select("product_id", F.coalesce("_buyers", F.lit(0)).alias("_buyers")))
    ranked = with_position(products, [F.col("_buyers").desc(), "product_id"], "_rank")
    n_customers = buyers_total.select(F.count(F.lit(1))).scalar()
    ranked = ranked.select(
        "product_id", "_rank", (F.col("_buyers") / n_customers).cast("double").alias("score"))

    own = bought.join(shop.products.select("product_id"), "product_id", "left_semi")
    recipients = buyers_total if customers is None else customers.select("customer_id").distinct()
    need = (recipients.join(own.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_b")),
                              "customer_id", "left")
            .select("customer_id", (F.lit(top) + F.coalesce("_b", F.lit(0))).alias("_need")))
    wanted = need.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("_need"))).alias("_rank"))
    # Every customer needs the first ranks, so those keys are as hot as the
    # customer count. Ranks up to BROADCAST_RANKS (a table of bounded size)
    # are broadcast; only customers who bought more than that reach further
    # ranks, through an ordinary shuffle join.
    head = wanted.where(F.col("_rank") <= BROADCAST_RANKS).join(
        F.broadcast(ranked.where(F.col("_rank") <= BROADCAST_RANKS)), "_rank", "inner")
    tail = wanted.where(F.col("_rank") > BROADCAST_RANKS).join(
        ranked.where(F.col("_rank") > BROADCAST_RANKS), "_rank", "inner")
    candidates = (head.unionByName(tail)
                  .join(own, ["customer_id", "product_id"], "left_anti"))
    # Ranks are unique, so row numbers over them are exact; the limit is also
    # applied before the shuffle, so a customer with many candidates sends few.
    best = top_per_group(candidates, ["customer_id"], ["_rank"], top, ties=False)
    return best.select("customer_id", "rank", "product_id", "score")


# Category prediction ---------------------------------------------------------

def _labelled_products(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """(labelled rows: one per product and linked existing category, unlabelled products)."""
    links = category_links(shop).select("product_id", "category_id").distinct()
    products = shop.products.select("product_id", "name", "price")
    labelled = products.join(links, "product_id", "inner")
    unlabelled = products.join(links.select("product_id"), "product_id", "left_anti")
    return labelled, unlabelled


def _text(df: DataFrame) -> DataFrame:
    # Price enters as a coarse band token next to the name's words.
    band = F.concat(F.lit(" price_band_"),
                    F.floor(F.log2(F.greatest(F.col("price").cast("double"), F.lit(0.5)))).cast("string"))
    return df.withColumn("_text", F.concat(F.coalesce("name", F.lit("")), band))


def category_model():
    """Tokens of the name (lower-cased, split on non-word characters) and price band,
    TF-IDF weighted, classified by multinomial naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category_id_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 18),
        IDF(inputCol="_tf", outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ])


def predict_product_categories(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """(predictions for products without a usable link, held-out accuracy).

    The held-out check trains without the labelled products whose id ends in
    0 and counts how often the predicted category is one of their own.
    """
    labelled, unlabelled = _labelled_products(shop)
    train = _text(labelled).withColumn("category_id_text", F.col("category_id").cast("string"))

    def fit(rows):
        return category_model().fit(rows)

    def predict(model, rows):
        labels = model.stages[0].labels
        label_ids = F.array(*[F.lit(int(v)) for v in labels])
        scored = model.transform(_text(rows).withColumn("category_id_text", F.lit(labels[0])))
        return scored.select(
            "product_id",
            F.element_at(label_ids, F.col("prediction").cast("int") + 1).cast("bigint")
            .alias("category_id"),
            F.array_max(vector_to_array("probability")).cast("double").alias("score"))

    held_out = F.col("product_id") % 10 == 0
    check_model = fit(train.where(~held_out))
    held_products = labelled.where(held_out).select("product_id", "name", "price").distinct()
    guesses = predict(check_model, held_products)
    own = labelled.where(held_out).select("product_id", F.col("category_id").alias("_own"))
    hits = (guesses.join(own, "product_id", "left")
            .groupBy("product_id").agg(F.max((F.col("category_id") == F.col("_own")).cast("int"))
                                       .alias("_hit")))
    accuracy = hits.agg(F.count(F.lit(1)).alias("held_out_products"),
                        F.avg("_hit").alias("accuracy"))
    model = fit(train)
    return predict(model, unlabelled), accuracy


# Customer segments and demand forecast ---------------------------------------

SEGMENT_RULES = (
    ("champions", "r >= 3 AND f >= 3 AND m >= 3"),
    ("loyal", "f >= 3"),
    ("promising", "r >= 3"),
    ("at_risk", "f >= 2"),
)


def customer_segments(shop: Shop, buckets: int = 4, relative_error: float = 0.001) -> DataFrame:
    """Recency, frequency and money per customer, scored 1-4 by quartile and segmented.

    Quartile cut points come from ``approxQuantile`` (a few numbers on the
    driver), so scoring needs no global sort. Customers without orders form
    the segment 'no_orders'.
    """
    orders = shop.shop_orders
    last_day = orders.select(F.max(F.to_date("order_date"))).scalar()
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.max(F.to_date("order_date")).alias("_latest"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("order_total").alias("monetary"))
                    .select("customer_id", F.datediff(last_day, "_latest").alias("recency_days"),
                            "frequency", "monetary"))
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = per_customer.select(
        F.col("recency_days").cast("double").alias("r"), F.col("frequency").cast("double").alias("f"),
        F.col("monetary").cast("double").alias("m")).approxQuantile(["r", "f", "m"], probabilities,
                                                                     relative_error)

    def score(col, bounds, higher_is_better=True):
        expr = F.lit(1)
        for b in bounds:
            expr = expr + (F.col(col).cast("double") > F.lit(b)).cast("int")
        return expr if higher_is_better else F.lit(buckets + 1) - expr

    scored = per_customer.select(
        "*", score("recency_days", cuts[0], higher_is_better=False).alias("r"),
        score("frequency", cuts[1]).alias("f"), score("monetary", cuts[2]).alias("m"))
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = (F.when(F.expr(rule), F.lit(name)) if segment is None
                   else segment.when(F.expr(rule), F.lit(name)))
    segment = segment.otherwise(F.lit("dormant"))
    scored = scored.select("customer_id", "recency_days", "frequency", "monetary",
                           F.col("r").cast("int").alias("recency_score"),
                           F.col("f").cast("int").alias("frequency_score"),
                           F.col("m").cast("int").alias("monetary_score"),
                           segment.alias("segment"))
    customers = shop.customers.select("customer_id")
    return customers.join(scored, "customer_id", "left").select(
        "customer_id", "recency_days",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("monetary"),
        "recency_score", "frequency_score", "monetary_score",
        F.coalesce("segment", F.lit("no_orders")).alias("segment"))


def weekly_demand_forecast(shop: Shop, history_weeks: int = 12, horizon: int = 4) -> DataFrame:
    """Units per product for the next ``horizon`` weeks from a trend over recent weeks.

    Weeks start on Sunday. For each product ever sold a least-squares line is
    fitted through its units in the last ``history_weeks`` weeks of the orders
    (weeks without sales count as 0) and extended forward, floored at 0, so a
    product that no longer sells gets 0. The fit needs only per-product sums, so
    it is one aggregate; the zero weeks are accounted for in closed form instead
    of being generated.
    """
    week = lambda date: F.date_sub(F.to_date(date), F.dayofweek(date) - 1)
    last_week = shop.shop_orders.select(week(F.max("order_date"))).scalar()
    orders = shop.shop_orders.select("order_id", week(F.col("order_date")).alias("week_start"))
    lines = distinct_lines(shop.order_items.select("order_item_id", "order_id", "product_id", "quantity")
                           .join(orders, "order_id", "inner"))
    n = history_weeks
    # x = 0 .. n-1 for the weeks of the window, n-1 being the last week.
    x = F.lit(n - 1) - F.datediff(last_week, "week_start") / 7
    units = F.when(x >= 0, F.col("quantity")).otherwise(0).cast("bigint")
    sums = lines.groupBy("product_id").agg(
        F.sum(units).cast("double").alias("sy"),
        F.sum(x * units).cast("double").alias("sxy")).withColumn("_last", last_week)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    ahead = sums.select("product_id", "_last", slope.alias("slope"), intercept.alias("intercept"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    week_start = F.date_add("_last", F.col("weeks_ahead") * 7)
    forecast = F.greatest(F.lit(0.0), F.col("intercept")
                          + F.col("slope") * (F.lit(n - 1) + F.col("weeks_ahead")))
    return ahead.select("product_id", "weeks_ahead", week_start.alias("week_start"),
                        week_number(week_start).alias("week_number"),
                        forecast.alias("forecast_units"))


# Jobs over a stored shop: (spark, path) -> DataFrame.

def approx_buyers_per_product_month_job(spark: SparkSession, path: str) -> DataFrame:
    return approx_buyers_per_product_month(load(spark, path))


def approx_buyers_by_category_job(spark: SparkSession, path: str) -> DataFrame:
    return approx_buyers_by_category(load(spark, path))


def approx_order_total_quantiles_job(spark: SparkSession, path: str) -> DataFrame:
    return approx_order_total_quantiles(load(spark, path))


def frequent_product_sets_job(spark: SparkSession, path: str) -> DataFrame:
    return frequent_product_sets(load(spark, path))


def product_pairs_bought_together_job(spark: SparkSession, path: str) -> DataFrame:
    return product_pairs_bought_together(load(spark, path))


def recommend_products_job(spark: SparkSession, path: str) -> DataFrame:
    return recommend_products(load(spark, path))


def predict_product_categories_job(spark: SparkSession, path: str,
                                   output: str | None = None) -> DataFrame:
    """Predictions, with the held-out accuracy written beside them under ``output``."""
    predictions, accuracy = predict_product_categories(load(spark, path))
    output = output or run_path(spark, "predict_product_categories")
    accuracy.write.mode("overwrite").parquet(output + "/held_out_accuracy")
    predictions.write.mode("overwrite").parquet(output + "/predictions")
    return spark.read.schema(predictions.schema).parquet(output + "/predictions")


def customer_segments_job(spark: SparkSession, path: str) -> DataFrame:
    return customer_segments(load(spark, path))


def weekly_demand_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    return weekly_demand_forecast(load(spark, path))


# Retention and basket size ----------------------------------------------------

REPEAT_WINDOWS_DAYS = (30, 90, 365)


def repeat_purchase_rate(shop: Shop, windows=REPEAT_WINDOWS_DAYS) -> DataFrame:
    """Per month of a customer's first order: how many ordered again within N days.

    Customers are the customer ids found in the orders. A customer's first
    order is the earliest by (order_date, order_id), and the second the next
    one in that order; the customer returned within N days when the second
    order is placed at most N days after the first. Only a customer's two
    earliest orders leave each map task, however many there are. Orders
    without a customer id count as one customer who never returned.
    """
    orders = shop.shop_orders.select("customer_id", "order_id", "order_date")
    earliest = top_per_group(orders, ["customer_id"], ["order_date", "order_id"], 2, ties=False)
    placed = F.unix_micros(F.col("order_date").cast("timestamp"))
    per_customer = earliest.groupBy("customer_id").agg(
        F.min(F.when(F.col("rank") == 1, month_number("order_date"))).alias("cohort_month"),
        (F.min(F.when((F.col("rank") == 2) & F.col("customer_id").isNotNull(), placed))
         - F.min(F.when(F.col("rank") == 1, placed))).alias("_gap"))
    counts = [F.count(F.lit(1)).alias("customers")]
    for days in windows:
        within = F.col("_gap") <= F.lit(days * 86_400_000_000)
        counts.append(F.count(F.when(within, F.lit(1))).alias(f"repeat_{days}d"))
    return per_customer.groupBy("cohort_month").agg(*counts)


def basket_size_by_month(shop: Shop) -> DataFrame:
    """Orders with items per month: orders, distinct lines, units, products per order.

    Counts use distinct item lines; an order counts in the month of its
    order_date. products_per_order is the mean number of distinct products
    per order.
    """
    lines = distinct_lines_by_order(shop.order_items.select("order_item_id", "order_id", "product_id",
                                                            "quantity"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("_units"),
        F.countDistinct("product_id").alias("_products"))
    dated = per_order.join(
        shop.shop_orders.select("order_id", month_number("order_date").alias("month_number")),
        "order_id", "inner")
    return dated.groupBy("month_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        (F.sum("_products") / F.count(F.lit(1))).alias("products_per_order"))


def repeat_purchase_rate_job(spark: SparkSession, path: str) -> DataFrame:
    return repeat_purchase_rate(load(spark, path))


def basket_size_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return basket_size_by_month(load(spark, path))


def customer_lifetime_value(shop: Shop) -> DataFrame:
    """Per customer id found in the orders: first and last order, orders, stored value.

    ``order_value`` sums the stored order totals, ``average_order_value`` is
    that sum over the order count (two decimals, rounded half up), and
    ``products_bought`` counts distinct products over the customer's
    distinct item lines. Everything is a per-customer aggregate, combined
    map-side before the shuffle.
    """
    orders = shop.shop_orders
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("order_value"))
    products = (orders.select("order_id", "customer_id")
                .join(shop.order_items.select("order_id", "product_id"), "order_id", "inner")
                .select("customer_id", "product_id").distinct()
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("products_bought")))
    return per_customer.join(products, "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "orders", "order_value",
        F.round(F.col("order_value") / F.col("orders"), 2).cast("decimal(20,2)")
        .alias("average_order_value"),
        F.coalesce("products_bought", F.lit(0)).cast("bigint").alias("products_bought"))


def customer_lifetime_value_job(spark: SparkSession, path: str) -> DataFrame:
    return customer_lifetime_value(load(spark, path))


def status_transitions(shop: Shop) -> DataFrame:
    """Per order, each status it entered from the change feed and how long it stayed.

    Repeated updates count once; updates for unknown orders, with an invalid
    status, or without a status are left out. Per order the status updates
    are taken in the order of ``(changed_at, update_id)``, and an update that
    repeats the status before it is no change. Each change is one row:
    ``step`` (1, 2, ... per order), the status, ``entered_at``, ``left_at``
    (when the next change happened, null for the status the order holds now)
    and ``seconds_in_status`` (null for the current status). Orders whose
    current status is 2 and whose ``entered_at`` is long ago are stuck on
    their way.

    Plan: one shuffle and one sort by order serve all three windows.
    """
    by_order = Window.partitionBy("order_id").orderBy("changed_at", "update_id")
    updates = distinct_updates(shop.order_updates).where(
        F.col("order_status").isin(list(VALID_STATUSES)))
    known = shop.shop_orders.select("order_id")
    changes = (updates.join(known, "order_id", "left_semi")
               .withColumn("_before", F.lag("order_status").over(by_order))
               .where(~F.col("order_status").eqNullSafe(F.col("_before"))))
    left_at = F.lead("changed_at").over(by_order)
    micros = (F.unix_micros(F.col("left_at").cast("timestamp"))
              - F.unix_micros(F.col("entered_at").cast("timestamp")))
    return (changes.select("order_id", F.row_number().over(by_order).alias("step"),
                           F.col("order_status").cast("int").alias("order_status"),
                           F.col("changed_at").alias("entered_at"), left_at.alias("left_at"))
            .withColumn("seconds_in_status", micros / F.lit(1_000_000.0)))


def status_transitions_job(spark: SparkSession, path: str) -> DataFrame:
    return status_transitions(load(spark, path))
