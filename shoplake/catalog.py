"""Every job by name, for the command line and for tests.

Each job takes a Spark session and the folder of a stored shop and returns a
DataFrame; jobs that maintain tables also write them under the session's
output folder (see :mod:`shoplake.session`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import (analytics, catalogue, categories, extract, history, incremental, lookups,
                            maintenance, order_changes, orders, returning, sales)
from shoplake.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sales_report_json": sales.sales_report_json_job,
    "sales_report_json_day": sales.sales_report_json_day_job,
    "sales_report_json_month": sales.sales_report_json_month_job,
    "order_documents_json": history.order_documents_json_job,
    "order_history_json": history.order_history_json_job,
    "purchases_by_category": categories.purchases_by_category_job,
    "purchases_by_category_outer": categories.purchases_by_category_outer_job,
    "create_orders": orders.create_orders_job,
    "categorize_products": categories.categorize_products_job,
    "generate_orders": orders.generate_orders_job,
    "backfill_order_status": maintenance.backfill_order_status_job,
    "load_shop_tables": maintenance.load_shop_tables,
    "check_constraints": maintenance.check_constraints_job,
    "apply_order_updates": maintenance.apply_order_updates_job,
    "cascade_delete_customers": maintenance.cascade_delete_customers_job,
    "cascade_delete_products": maintenance.cascade_delete_products_job,
    "cascade_delete_categories": maintenance.cascade_delete_categories_job,
    "sales_json_export": sales.sales_json_export_job,
    "product_sales_by_day": sales.product_sales_by_day_job,
    "product_sales_by_week": sales.product_sales_by_week_job,
    "product_sales_by_month": sales.product_sales_by_month_job,
    "product_totals": sales.product_totals_job,
    "orders_for_customer": lookups.orders_for_customer_job,
    "customer_by_id": lookups.customer_by_id_job,
    "items_for_order": lookups.items_for_order_job,
    "orders_between": lookups.orders_between_job,
    "sales_lines": sales.sales_lines_job,
    "match_products": lookups.match_products_job,
    "items_with_orders": lookups.items_with_orders_job,
    "purchase_lines": categories.purchase_lines_job,
    "purchase_lines_outer": categories.purchase_lines_outer_job,
    "product_category_pairs": categories.product_category_pairs_job,
    "customers_with_orders": lookups.customers_with_orders_job,
    "customers_without_orders": lookups.customers_without_orders_job,
    "basket_totals": lookups.basket_totals_job,
    "order_counts": lookups.order_counts_job,
    "sorted_weekly_sales": sales.sorted_weekly_sales_job,
    "nth_order": lookups.nth_order_job,
    "replicate_customers": lookups.replicate_customers_job,
    "reconcile_category_reports": categories.reconcile_category_reports_job,
    "order_period_keys": sales.order_period_keys_job,
    "order_status_labels": lookups.order_status_labels_job,
    "order_date_text": lookups.order_date_text_job,
    "item_rows_json": lookups.item_rows_json_job,
    "interpolate_time": orders.interpolate_time_job,
    "local_times_to_utc": lookups.local_times_to_utc_job,
    "category_sales_by_month": categories.category_sales_by_month_job,
    "customer_monthly_orders": lookups.customer_monthly_orders_job,
    "order_total_drift": lookups.order_total_drift_job,
    "uncategorized_products": categories.uncategorized_products_job,
    "product_name_variants": categories.product_name_variants_job,
    "status_by_month": lookups.status_by_month_job,
    "top_products_by_week": sales.top_products_by_week_job,
    "quarantine_order_items": maintenance.quarantine_order_items_job,
    "order_history_lookup": history.order_history_lookup_job,
    "stream_sales_by_day": streams.stream_sales_by_day_job,
    "stream_apply_order_updates": streams.stream_apply_order_updates_job,
    "stream_order_updates_late": streams.stream_order_updates_late_job,
    "stream_create_orders": streams.stream_create_orders_job,
    "stream_order_counts": streams.stream_order_counts_job,
    "stream_quarantine_items": streams.stream_quarantine_items_job,
    "frequent_product_sets": analytics.frequent_product_sets_job,
    "product_pairs_bought_together": analytics.product_pairs_bought_together_job,
    "approx_buyers_per_product_month": analytics.approx_buyers_per_product_month_job,
    "approx_order_total_quantiles": analytics.approx_order_total_quantiles_job,
    "approx_buyers_by_category": analytics.approx_buyers_by_category_job,
    "predict_product_categories": analytics.predict_product_categories_job,
    "recommend_products": analytics.recommend_products_job,
    "customer_segments": analytics.customer_segments_job,
    "weekly_demand_forecast": analytics.weekly_demand_forecast_job,
    "sales_by_day_incremental": incremental.sales_by_day_incremental_job,
    "jdbc_round_trip": maintenance.jdbc_round_trip_job,
    "repeat_purchase_rate": analytics.repeat_purchase_rate_job,
    "basket_size_by_month": analytics.basket_size_by_month_job,
    "customer_lifetime_value": analytics.customer_lifetime_value_job,
    "status_transitions": analytics.status_transitions_job,
    "build_clean_shop": maintenance.build_clean_shop_job,
    "delivery_backlog_by_day": order_changes.delivery_backlog_by_day_job,
    "restate_monthly_sales": order_changes.restate_monthly_sales_job,
    "import_catalogue": catalogue.import_catalogue_job,
    "merge_duplicate_catalogue": catalogue.merge_duplicate_catalogue_job,
    "suggest_category_rules": catalogue.suggest_category_rules_job,
    "extract_test_shop": extract.extract_test_shop_job,
    "redate_orders": order_changes.redate_orders_job,
    "order_history_pages": history.order_history_pages_job,
    "weekly_sales_from_totals": incremental.weekly_sales_from_totals_job,
    "monthly_sales_from_totals": incremental.monthly_sales_from_totals_job,
    "predict_returning_customers": returning.predict_returning_customers_job,
}
