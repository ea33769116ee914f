"""Entry points: each reads the tables under a data folder and runs one query.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per table (``<root>/flights.parquet`` and so on) and returns a lazy
DataFrame; nothing runs until the caller asks for rows. Parameters are the
defaults of the underlying query in ``tallybook.plans``; call the plan
function directly to change them.

Jobs that write tables put them in a new folder under the session's shared
folder (``spark.checkpoint.dir``) and return the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans import associations as assoc
from tallybook.plans import audit as au
from tallybook.plans import database as db
from tallybook.plans import flights as fl
from tallybook.plans import forecast as fc
from tallybook.plans import instants as ins
from tallybook.plans import promotions as pm
from tallybook.plans import quality as qu
from tallybook.plans import recommendations as rec
from tallybook.plans import retail as rt
from tallybook.plans import sales as sa
from tallybook.session import run_dir
from tallybook.sources.schemas import SCHEMAS, SHOP_TABLES
from tallybook.sources.tables import read_table, scan_table
from tallybook.streaming import incremental as inc


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- retail

def customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    (c,) = _t(spark, root, "customers")
    return rt.customers_by_region(c)


def customers_by_region_as_of(spark: SparkSession, root: str) -> DataFrame:
    (c,) = _t(spark, root, "customers")
    return rt.customers_by_region_as_of(c)


def avg_order_value_by_region(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return rt.avg_order_value_by_region(o, c)


def avg_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    (p,) = _t(spark, root, "products")
    return rt.avg_price_by_category(p)


def avg_price_by_region_category(spark: SparkSession, root: str) -> DataFrame:
    p, i, o, c = _t(spark, root, "products", "order_items", "shop_orders", "customers")
    return rt.avg_price_by_region_category(p, i, o, c)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return rt.monthly_revenue(o)


def monthly_revenue_parts(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return rt.monthly_revenue_parts(o)


def monthly_revenue_named(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return rt.monthly_revenue_named(o)


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    p, i = _t(spark, root, "products", "order_items")
    return rt.top_products_by_quantity(p, i)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return rt.repeat_customers(o, c)


def high_discount_categories(spark: SparkSession, root: str) -> DataFrame:
    p, i = _t(spark, root, "products", "order_items")
    return rt.high_discount_categories(p, i)


def order_value_summary(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return rt.order_value_summary(o)


def large_order_count(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return rt.large_order_count(o)


def regions_above_target(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "customers", "shop_orders")
    return rt.regions_above_target(c, o)


def large_orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return rt.large_orders_by_region(o, c)


def above_average_customers(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "customers", "shop_orders")
    return rt.above_average_customers(c, o)


def orders_per_product(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return rt.orders_per_product(i)


def never_sold_products(spark: SparkSession, root: str) -> DataFrame:
    p, i = _t(spark, root, "products", "order_items")
    return rt.never_sold_products(p, i)


def recent_revenue_by_category_region(spark: SparkSession, root: str) -> DataFrame:
    o, c, i, p = _t(spark, root, "shop_orders", "customers", "order_items", "products")
    return rt.recent_revenue_by_category_region(o, c, i, p)


def multi_category_customers(spark: SparkSession, root: str) -> DataFrame:
    c, o, i, p = _t(spark, root, "customers", "shop_orders", "order_items", "products")
    return rt.multi_category_customers(c, o, i, p)


def avg_discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return rt.avg_discount_by_category(i, p)


def units_by_category(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return rt.units_by_category(i, p)


def discount_in_volume_categories(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return rt.discount_in_volume_categories(i, p)


def regions_with_rising_order_value(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return rt.regions_with_rising_order_value(o, c)


def customers_buying_all(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "shop_orders", "order_items", "products")
    return rt.customers_buying_all(o, i, p)


def top_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return rt.top_product_pairs(i)


def category_penetration(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "shop_orders", "order_items", "products")
    return rt.category_penetration(o, i, p)


def most_discounted_products(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return rt.most_discounted_products(i, p)


def approx_buyers_by_category(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "shop_orders", "order_items", "products")
    return rt.approx_buyers_by_category(o, i, p)


# ---------------------------------------------------------------- promotions

def orders_during_promotion(spark: SparkSession, root: str) -> DataFrame:
    c, o, i, pr = _t(spark, root, "customers", "shop_orders", "order_items", "promotions")
    return pm.orders_during_promotion(c, o, i, pr)


def top_promotion_spenders(spark: SparkSession, root: str) -> DataFrame:
    c, o, i, p, pr = _t(spark, root, "customers", "shop_orders", "order_items", "products",
                        "promotions")
    return pm.top_promotion_spenders(c, o, i, p, pr)


def promotion_revenue(spark: SparkSession, root: str) -> DataFrame:
    pr, p, i, o = _t(spark, root, "promotions", "products", "order_items", "shop_orders")
    return pm.promotion_revenue(pr, p, i, o)


def discounted_vs_full_price(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return pm.discounted_vs_full_price(i)


def promotion_baseline(spark: SparkSession, root: str) -> DataFrame:
    pr, p, i, o = _t(spark, root, "promotions", "products", "order_items", "shop_orders")
    return pm.promotion_baseline(pr, p, i, o)


def promotion_incremental_revenue(spark: SparkSession, root: str) -> DataFrame:
    pr, p, i, o = _t(spark, root, "promotions", "products", "order_items", "shop_orders")
    return pm.promotion_incremental_revenue(pr, p, i, o)


def underperforming_discounted_products(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return pm.underperforming_discounted_products(i, p)


def promotion_spend_per_order(spark: SparkSession, root: str) -> DataFrame:
    c, o, i, p, pr = _t(spark, root, "customers", "shop_orders", "order_items", "products",
                        "promotions")
    return pm.promotion_spend_per_order(c, o, i, p, pr)


def promotion_overlaps(spark: SparkSession, root: str) -> DataFrame:
    (pr,) = _t(spark, root, "promotions")
    return pm.promotion_overlaps(pr)


# ---------------------------------------------------------------- flights

def naive_clock_difference(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.naive_clock_difference(f)


def avg_duration_by_airline(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.avg_duration_by_airline(f)


def clock_minutes(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.clock_minutes_decoded(f)


def clock_times(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.clock_times(f)


def elapsed_intervals(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.elapsed_intervals(f)


def typed_flights(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.typed_flights(f)


def raw_clock_duration(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.raw_clock_duration(f)


def overnight_flights(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.overnight_flights(f)


def corrected_clock_duration(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.corrected_clock_duration(f)


def corrected_overnight_flights(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.corrected_overnight_flights(f)


def local_duration_diff(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.local_duration_diff(f)


def local_mismatch_rate(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.local_mismatch_rate(f)


def duration_diff_stats(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.duration_diff_stats(fl.local_duration_diff(f))


def local_diff_histogram(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.local_diff_histogram(f)


def duration_bias(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.duration_bias(fl.local_duration_diff(f))


def utc_flight_times(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.utc_flight_times(f, a)


def utc_duration_diff(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.utc_duration_diff(f, a)


def utc_mismatch_rate(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.utc_mismatch_rate(f, a)


def utc_diff_histogram(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.utc_diff_histogram(f, a)


def utc_mismatch_rate_no_rollover(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.utc_mismatch_rate_no_rollover(f, a)


def duration_match_rate(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.duration_match_rate(f, a)


def paired_duration_t(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.paired_duration_t(f, a)


def airline_duration_bias(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.airline_duration_bias(f, a)


def arrivals_after_utc_midnight(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.arrivals_after_utc_midnight(f, a)


def route_schedule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.route_schedule_accuracy(f, a)


def mismatch_causes(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.mismatch_causes(f, a)


def zone_aware_duration_diff(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.zone_aware_duration_diff(f, a)


def airline_mismatch_rate(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.airline_mismatch_rate(f, a)


def airport_mismatch_rate(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return fl.airport_mismatch_rate(f, a)


def infer_missing_offsets(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return au.infer_missing_offsets(f, a)


def airport_zone_consistency(spark: SparkSession, root: str) -> DataFrame:
    (a,) = _t(spark, root, "airports")
    return au.airport_zone_consistency(a)


def route_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return au.route_duration_quantiles(f)


def predicted_elapsed_time(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "flights", "airports")
    return au.predicted_elapsed_time(f, a)


def departure_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return fl.departure_delay_by_hour(f)


def flight_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return au.flight_audit_report(spark, root, run_dir(spark, "flight_audit_report"))


# ---------------------------------------------------------------- tables and quality

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "flights")


def retail_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    return qu.retail_snapshot_load(spark, root, run_dir(spark, "retail_snapshot"))


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return qu.key_violations(_tables(spark, root, ("customers", "shop_orders", "order_items")))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return qu.foreign_key_orphans(_tables(spark, root, SHOP_TABLES))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return qu.table_profiles(_tables(spark, root, SCHEMAS))


def distinct_clock_values(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _t(spark, root, "flights")
    return qu.distinct_clock_values(f)


def customers_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replaces the table in ``target`` (default: a new folder) whole on every run."""
    (c,) = _t(spark, root, "customers")
    return qu.replace_current_table(qu.current_customers(c), target or run_dir(spark, "customers_current"),
                                    SCHEMAS["customers"])


def orders_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merges the orders into the current table in ``target`` (default: a new folder)."""
    (o,) = _t(spark, root, "shop_orders")
    return qu.upsert_current_orders(o, target or run_dir(spark, "orders_current"))


def order_items_dedup(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return qu.dedup_order_items(i)


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "shop_orders", "order_items")
    return qu.order_total_reconciliation(o, i)


def order_total_differences(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "shop_orders", "order_items")
    return qu.order_total_differences(o, i)


def order_shipping_rule(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "shop_orders", "order_items")
    return qu.order_shipping_rule(o, i)


def flights_clean_load(spark: SparkSession, root: str) -> DataFrame:
    return qu.flights_clean_load(spark, root, run_dir(spark, "flights_clean_load"))


def flight_instants_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the next version of the tables in ``target`` (default: a new folder)."""
    f, a = _t(spark, root, "flights", "airports")
    return ins.load_flight_instants(f, a, target or run_dir(spark, "flight_instants"))


def aircraft_sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loads the flight instants into a new folder and audits them from there."""
    return ins.aircraft_sequence_audit(flight_instants_load(spark, root))


# ---------------------------------------------------------------- sales and versions

def sales_fact_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the next version of the tables in ``target`` (default: a new folder)."""
    i, o, c, p = _t(spark, root, "order_items", "shop_orders", "customers", "products")
    return sa.load_sales(i, o, c, p, target or run_dir(spark, "sales"))


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    i, o, c, p = _t(spark, root, "order_items", "shop_orders", "customers", "products")
    return sa.sales_report(sa.sales_lines(i, o, c, p))


def shop_database_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Publishes to ``database``, stored in a new folder (default: a database with a name of its own)."""
    folder = run_dir(spark, "shop_database")
    return db.publish_shop_database(spark, root, database or f"shop_{folder.rsplit('/', 1)[-1]}", folder)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    p, i, o = _t(spark, root, "products", "order_items", "shop_orders")
    return fc.product_demand_forecast(p, i, o)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "shop_orders", "order_items", "products")
    return rec.product_recommendations(o, i, p)


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return assoc.product_association_rules(i)


def month_close_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "shop_orders")
    return sa.month_close_revenue_changes(o)


def customer_region_history(spark: SparkSession, root: str) -> DataFrame:
    (c,) = _t(spark, root, "customers")
    return sa.customer_region_history(c)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return sa.customer_cohort_retention(o, c)


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "shop_orders", "customers")
    return sa.customer_value_scores(o, c)


# ---------------------------------------------------------------- streaming

def daily_revenue_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues from the table and checkpoint in ``target`` (default: a new folder)."""
    base = target or run_dir(spark, "daily_revenue_stream")
    return inc.run_daily_revenue(spark, root, f"{base}/daily", f"{base}/checkpoint")


def flight_audit_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues from the table and checkpoint in ``target`` (default: a new folder)."""
    base = target or run_dir(spark, "flight_audit_incremental")
    return inc.run_flight_audit(spark, root, f"{base}/daily", f"{base}/checkpoint")
