"""Jobs about change over time: each takes (spark, landing_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import cleaning as C
from shoplake.operators import analytics as A
from shoplake.operators import estimates as E
from shoplake.operators import timelines as TL
from shoplake.operators.dimensions import DEFAULT_CALENDAR
from shoplake.operators.loads import CUSTOMER_ATTRS, judged_tickets
from shoplake.operators.records import distinct_records, keep_first
from shoplake.plans.load_plan import WarehouseLoad
from shoplake.session import materialize
from shoplake.sources.landing import read_landing


def _load(spark: SparkSession, landing_dir: str) -> WarehouseLoad:
    return WarehouseLoad(spark, landing_dir, keys=False)


def campaign_order_attribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order and the marketing mail its customer last clicked before ordering."""
    w = _load(spark, landing_dir)
    return TL.credited_orders(w.orders.table, w.sends.table)


def customer_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each customer, from a stored history that the same files were loaded into twice."""
    landed = read_landing(spark, landing_dir, "customers_master")
    stored = materialize(TL.customer_versions(landed), "customer-history")
    return materialize(TL.customer_versions(landed, stored), "customer-history").select(
        "customer_id", "version", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current")


def monthly_sales_in_dollars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales per customer country, converted at each day's exchange rate."""
    w = _load(spark, landing_dir)
    orders = w.orders.table.select("customer_id", "total_amount", F.to_date("order_date").alias("order_day"),
                                   F.upper(C.strip_ws("currency")).alias("currency"))
    landed = read_landing(spark, landing_dir, "exchange_rates").select(
        F.upper(C.strip_ws("from_currency")).alias("from_currency"),
        F.upper(C.strip_ws("to_currency")).alias("to_currency"),
        F.to_date(C.parse_timestamp("rate_date")).alias("rate_date"),
        C.strip_ws("exchange_rate").alias("rate"), "landed_at", "source_file", "record_no")
    return TL.monthly_sales_in_dollars(orders, w.customers.table, TL.daily_rates(landed))


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each registration-month cohort that orders again in later months."""
    w = _load(spark, landing_dir)
    first, last = DEFAULT_CALENDAR
    return TL.cohort_retention(w.customers.table, w.orders.table, first.year, last.year)


def competitor_price_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    """When each competitor changed its price of a product, and by how much."""
    return TL.price_periods(_load(spark, landing_dir).prices_unkeyed.table)


def active_payers_by_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct payers of the last 7, 30 and 90 days, from stored daily summaries."""
    summaries = materialize(E.daily_payer_summaries(_load(spark, landing_dir).orders.table), "payer-days")
    return E.payers_by_period(summaries, [7, 30, 90], *DEFAULT_CALENDAR)


def ticket_current_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest state of every support ticket, which the warehouse keeps as first seen."""
    w = _load(spark, landing_dir)
    records = judged_tickets(w.landing("support_tickets"), w.customer_keys).where("_reason is null")
    return A.ticket_current_state(distinct_records(records))


def daily_ticket_backlog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Support tickets opened, closed and pending per day, for staffing the support team."""
    return TL.daily_ticket_backlog(ticket_current_state(spark, landing_dir), *DEFAULT_CALENDAR)


def products_reviewed_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Suggestions for each product's page: what its reviewers reviewed as well."""
    return A.products_reviewed_together(_load(spark, landing_dir).reviews_unkeyed.table)


def category_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reviews, price position and stock movement per product category."""
    w = _load(spark, landing_dir)
    category = F.nullif(F.lower(C.strip_ws("category")), F.lit(""))
    catalog = keep_first(read_landing(spark, landing_dir, "product_catalog"), ["product_id"], last=True)
    return A.category_scorecard(
        w.products.select("product_id"), catalog.select("product_id", category.alias("category")),
        w.reviews_unkeyed.table, A.competitor_price_gap(w.prices_unkeyed.table), w.inventory_unkeyed.table)
