"""Keep the catalogue: take in a supplier's parts, merge duplicates, suggest category rules.

Importing: every part becomes a new product, linked to the categories named like its type; missing
categories are made. New products, categories and links are added together or not at all
(:mod:`shoplake.sources.kept`), beside a record of the parts that made them. Parts taken in
before are left alone, so a list can be imported again, also after a stop.

Merging: products and categories that were entered more than once are reduced to the
oldest, and everything that names the others is pointed there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schema as S
from shoplake.operators.joins import category_links
from shoplake.operators.mutations import append_rows, split_lines
from shoplake.operators.phrases import with_phrases
from shoplake.session import cut_lineage, run_path
from shoplake.sources.kept import KeptTables
from shoplake.sources.tables import Shop, load, write_table

#: Longest name of a product or category, in characters.
MAX_NAME = 100
IMPORTED = T.StructType([
    T.StructField("p_partkey", T.LongType()), *S.PRODUCTS.fields,
    T.StructField("category_name", T.StringType()), T.StructField("links", T.LongType())])


def catalogue_tables(spark: SparkSession, folder: str) -> KeptTables:
    """What imports have added: products, categories, product_categories and the parts imported."""
    return KeptTables(spark, folder, {"products": S.PRODUCTS, "categories": S.CATEGORIES,
                                      "product_categories": S.PRODUCT_CATEGORIES, "imported": IMPORTED})


def _largest(*columns: tuple[DataFrame, str]) -> int:
    """The largest id in any of the columns, so that new ids are named nowhere yet."""
    found = [table.agg(F.max(column).cast("bigint").alias("id")) for table, column in columns]
    return reduce(DataFrame.unionByName, found).agg(F.max("id")).first()[0] or 0


def judged_parts(parts: DataFrame) -> DataFrame:
    """Parts as (p_partkey, name, price, category_name) with the ``reason`` for refusing them, or null.

    Prices are rounded to cents; a missing price takes the product default.
    """
    price = F.col("p_retailprice").try_cast("decimal(10,2)")
    return parts.select(
        "p_partkey", F.col("p_name").alias("name"), price.alias("price"), F.col("p_type").alias("category_name"),
        F.when(F.col("p_name").isNull(), "no_name")
        .when(F.length("p_name") > MAX_NAME, "name_too_long")
        .when(F.length("p_type") > MAX_NAME, "type_too_long")
        .when(F.col("p_retailprice").isNotNull() & price.isNull(), "price_out_of_range").alias("reason"))


def import_parts(shop: Shop, parts: DataFrame, folder: str) -> DataFrame:
    """Import ``parts`` into the tables kept at ``folder``; every part imported so far is returned."""
    kept = catalogue_tables(shop.spark, folder)
    number = kept.last_change() + 1
    held = {name: kept.read(name).drop("part") for name in kept.schemas}
    shop = shop.replace(**{name: shop.table(name).unionByName(held[name])
                           for name in ("products", "categories", "product_categories")})
    new = parts.join(held["imported"].select("p_partkey"), "p_partkey", "left_anti")
    accepted, refused = split_lines(judged_parts(new))
    refused.write.mode("overwrite").parquet(f"{folder}/quarantine/import={number}")

    links, items = shop.product_categories, shop.order_items
    _, products = append_rows(shop, "products", accepted, ["p_partkey"], keep=["p_partkey", "category_name"], after=_largest(
        (shop.products, "product_id"), (links, "product_id"), (items, "product_id")))
    products = cut_lineage(products)
    names = products.select(F.col("category_name").alias("name")).where("name is not null").distinct()
    grown, categories = append_rows(
        shop, "categories", names.join(shop.categories.select("name"), "name", "left_anti"), ["name"],
        after=_largest((shop.categories, "category_id"), (links, "category_id")))
    _, links = append_rows(shop, "product_categories", products.join(
        grown.categories.select("category_id", F.col("name").alias("category_name")), "category_name"),
        ["product_id", "category_id"])
    links = cut_lineage(links)
    counts = links.groupBy("product_id").agg(F.count(F.lit(1)).alias("links"))
    imported = products.join(counts, "product_id", "left").withColumn("links", F.coalesce("links", F.lit(0)))

    added = {"products": products, "categories": cut_lineage(categories), "product_categories": links,
             "imported": imported}
    kept.change(number, {name: (rows.withColumn("part", F.lit(number)), [number])
                         for name, rows in added.items() if not rows.isEmpty()})
    return kept.read("imported").select(IMPORTED.names)


def import_catalogue_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Import the parts list stored beside the shop; one row for each part accepted."""
    parts = spark.read.parquet(f"{path.rstrip('/')}/part.parquet")
    return import_parts(load(spark, path), parts, output or run_path(spark, "import_catalogue"))


def _duplicates(rows: DataFrame, key: str, *same: str) -> DataFrame:
    """(row_id, kept_id) of rows that agree in name and ``same`` with one of a smaller key.

    Names are compared without case and without blanks or tabs at their ends.
    """
    name = F.lower(F.btrim("name", F.lit(" \t")))
    rows = rows.select(F.col(key).alias("row_id"), name.alias("plain"), *same).where("plain != ''")
    kept = rows.groupBy("plain", *same).agg(F.min("row_id").alias("kept_id"), F.max("row_id").alias("last"))
    return rows.join(kept.where("kept_id < last"), ["plain", *same]).where("row_id > kept_id").select("row_id", "kept_id")


def _pointed(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with the ids of removed rows in ``column`` replaced by the kept ones."""
    joined = rows.join(merged.select(F.col("row_id").alias(column), "kept_id"), column, "left")
    return joined.withColumn(column, F.coalesce("kept_id", column)).select(rows.columns)


def merge_duplicates(shop: Shop) -> tuple[Shop, DataFrame]:
    """The shop without duplicate products, categories and links, and what was removed.

    Products are duplicates if name and price agree, categories if their names do. Links
    that then join the same product and category are reduced to the one with the smallest
    id. The report has table_name, row_id and the kept_id that stands for the row. Merging
    again removes nothing.
    """
    products = cut_lineage(_duplicates(shop.products, "product_id", "price"))
    categories = cut_lineage(_duplicates(shop.categories, "category_id"))

    links = _pointed(_pointed(shop.product_categories, "product_id", products), "category_id", categories)
    kept_links = links.groupBy("product_id", "category_id").agg(F.min("product_category_id").alias("kept_id"))
    links = cut_lineage(links.join(kept_links, ["product_id", "category_id"]))
    removed_links = links.where("product_category_id > kept_id").select(
        F.col("product_category_id").alias("row_id"), "kept_id")

    # Only entries that name a removed product are shuffled; their places tell where they go.
    entries = shop.baskets.select("basket_id", F.posexplode("product_ids").alias("place", "row_id"))
    entries = entries.join(products, "row_id").groupBy("basket_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "kept_id"))).alias("new"))
    baskets = shop.baskets.join(entries, "basket_id", "left").withColumn("product_ids", F.when(
        F.col("new").isNotNull(), F.transform("product_ids", lambda x, place: F.coalesce(F.col("new")[place], x)))
        .otherwise(F.col("product_ids")))

    names = shop.categories.select("category_id", "name")
    renamed = (names.join(categories, names.category_id == categories.row_id).select("kept_id", F.col("name").alias("category_name"))
               .join(names.select(F.col("category_id").alias("kept_id"), F.col("name").alias("kept_name")), "kept_id")
               .select("category_name", "kept_name").distinct())
    rules = shop.category_rules.join(renamed, "category_name", "left").withColumn(
        "category_name", F.coalesce("kept_name", "category_name"))

    gone = lambda merged, key: merged.select(F.col("row_id").alias(key))
    merged = shop.replace(
        products=shop.products.join(gone(products, "product_id"), "product_id", "left_anti"),
        categories=shop.categories.join(gone(categories, "category_id"), "category_id", "left_anti"),
        product_categories=links.where("product_category_id = kept_id").select(S.PRODUCT_CATEGORIES.names),
        order_items=_pointed(shop.order_items, "product_id", products),
        baskets=baskets.select(S.BASKETS.names), category_rules=rules.select(S.CATEGORY_RULES.names))
    removed = {"products": products, "categories": categories, "product_categories": removed_links}
    return merged, reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), "row_id", "kept_id") for name, rows in removed.items()])


def merge_duplicate_catalogue_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the six tables that name products or categories after the merge; report the removed rows."""
    merged, removed = merge_duplicates(load(spark, path))
    output = output or run_path(spark, "merge_duplicate_catalogue")
    for name in ("products", "categories", "product_categories", "order_items", "baskets", "category_rules"):
        write_table(merged.table(name), output, name)
    return removed


def suggest_category_rules(shop: Shop, min_products: int = 10, min_percent: int = 90) -> DataFrame:
    """Words in product names that nearly always go with one category.

    A word suggests a category name if at least ``min_products`` products with a category
    contain it, and at least ``min_percent`` of these are in a category of that name.
    Words match anywhere in a name, as category rules do. Rules that the shop has
    already, without a price ceiling, are left out.
    """
    named = category_links(shop).select("product_id", "category_name").distinct()
    products = shop.products.select("product_id", "name").join(named.select("product_id").distinct(), "product_id", "left_semi")
    words = products.select(F.explode(F.split("name", "[ \t]+")))
    found = cut_lineage(with_phrases(products, "name", words, "name_contains").select("product_id", "name_contains"))
    frequent = found.groupBy("name_contains").agg(F.count("*").alias("matched_products")).where(
        F.col("matched_products") >= min_products)
    correct = (found.join(frequent, "name_contains", "left_semi").join(named, "product_id")
               .groupBy("name_contains", "category_name").agg(F.count("*").alias("correct_products")))
    known = shop.category_rules.where("price_below is null").select("name_contains", "category_name")
    return (correct.join(frequent, "name_contains")
            .where(100 * F.col("correct_products") >= min_percent * F.col("matched_products"))
            .join(known, ["name_contains", "category_name"], "left_anti")
            .select("name_contains", "category_name", "matched_products", "correct_products"))


def suggest_category_rules_job(spark: SparkSession, path: str) -> DataFrame:
    return suggest_category_rules(load(spark, path))
