"""Named jobs of the warehouse: each takes (spark, landing_dir) and returns a DataFrame.

These are the entry points a data team schedules or inspects. Each builds a
:class:`~shoplake.plans.load_plan.WarehouseLoad` over the landing folder and
returns a lazy result; views also register themselves under their name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import cleaning as C
from shoplake.operators import analytics as A
from shoplake.operators import dimensions as D
from shoplake.operators import estimates as E
from shoplake.operators import identity as I
from shoplake.operators import models as M
from shoplake.operators import quality as Q
from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import extend_key_map
from shoplake.operators.loads import email_owners
from shoplake.operators.records import distinct_records
from shoplake.plans.load_plan import WarehouseLoad
from shoplake.sources import landing as SRC
from shoplake.specs import ENTITY_SOURCE, WAREHOUSE_ORDER

ORDER_COLUMNS = ["order_pk", "order_id", "customer_pk", "customer_id", "total_amount", "currency",
                 "order_date", "status", "date_pk"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "country", "language", "birth_date",
                    "registration_date"]


def _load(spark: SparkSession, landing_dir: str, keys: bool = False) -> WarehouseLoad:
    return WarehouseLoad(spark, landing_dir, keys=keys)


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# --------------------------------------------------------------------------- landing cleaning rules

def normalize_emails(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer mails trimmed of Unicode white space and lower-cased, per landing record."""
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "customers_master"))
    return raw.select("source_file", "record_no", "customer_id",
                      F.col("email").alias("raw_email"), C.normalize_email("email").alias("email"))


def parse_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payment and refund date text parsed to UTC timestamps, per landing record."""
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "payment_transactions"))
    raw = C.with_timestamps(raw, {"payment_ts": "payment_date", "refund_ts": "refund_date"})
    return raw.select("source_file", "record_no", "payment_id", "payment_date", "refund_date",
                      "payment_ts", "refund_ts")


def coerce_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payment amount and fee text parsed to decimal(12,2) money, per landing record."""
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "payment_transactions"))
    return raw.select("source_file", "record_no", "payment_id", "amount", "fees",
                      C.parse_money("amount").alias("amount_value"),
                      C.parse_money("fees").alias("fees_value"))


def split_age_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each campaign's target age range split into minimum and maximum ages."""
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "marketing_campaigns"))
    lo, hi = C.split_age_range(F.col("target_audience.age_range"))
    return raw.select("source_file", "record_no", "campaign_id",
                      F.col("target_audience.age_range").alias("age_range"),
                      lo.alias("age_min"), hi.alias("age_max"))


def standardize_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "customers_master"))
    return raw.select("source_file", "record_no", "customer_id",
                      F.col("address.country").alias("raw_country"),
                      C.standardize_country(F.col("address.country")).alias("country"))


def normalize_language(spark: SparkSession, landing_dir: str) -> DataFrame:
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "customers_master"))
    return raw.select("source_file", "record_no", "customer_id", "preferred_language",
                      C.normalize_language("preferred_language").alias("language"))


def resolve_order_email(spark: SparkSession, landing_dir: str) -> DataFrame:
    raw = distinct_records(SRC.read_landing(spark, landing_dir, "payment_transactions"))
    return raw.select("source_file", "record_no", "payment_id", "transaction_id",
                      C.payer_email("paypal_email", "email").alias("payer_email"))


def conform_order_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Q.conform_order_types(SRC.read_landing(spark, landing_dir, "payment_transactions"))


def date_format_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Q.date_format_profile(SRC.read_all(spark, landing_dir))


def match_payments_to_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every payment record paired with each loaded customer holding its payer mail."""
    w = _load(spark, landing_dir)
    pays = resolve_order_email(spark, landing_dir)
    holders = w.customers.table.select(F.col("email").alias("payer_email"), "customer_id")
    return lookup_join(pays, holders, "payer_email", "left").select(
        "source_file", "record_no", "payment_id", "transaction_id", "payer_email", "customer_id")


def payer_mail_owners(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per payment record: its payer mail, how many customers hold it, and the one who owns it."""
    chosen = _load(spark, landing_dir).customers.chosen
    holders = chosen.groupBy(F.col("email").alias("payer_email")).agg(F.count(F.lit(1)).alias("holders"))
    owners = email_owners(chosen).select("payer_email", "customer_id").join(holders, "payer_email")
    return lookup_join(resolve_order_email(spark, landing_dir), owners, "payer_email", "left").select(
        "source_file", "record_no", "payment_id", "payer_email",
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"), "customer_id")


# --------------------------------------------------------------------------- landing checks

def extract_landing_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    return SRC.landing_profile(spark, landing_dir)


def check_sources_not_empty(spark: SparkSession, landing_dir: str) -> DataFrame:
    return SRC.source_sizes(spark, landing_dir)


def check_required_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return SRC.required_columns_report(spark, landing_dir)


# --------------------------------------------------------------------------- loads

def load_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).customers.table


def assign_customer_keys(spark: SparkSession, landing_dir: str,
                         key_map: DataFrame | None = None) -> DataFrame:
    """Surrogate keys of the loaded customers, continuing ``key_map`` (customer_id, customer_pk)."""
    loaded = _load(spark, landing_dir).customers.chosen.select("customer_id")
    return extend_key_map(loaded, "customer_id", "customer_pk", key_map)


def load_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).orders.table


def quarantine_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir).quarantine


def load_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).reviews.table


def load_competitor_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).prices.table


def load_support_tickets(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).tickets.table


def load_marketing_sends(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).sends.table


def load_campaigns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).campaigns.table


def load_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).inventory.table


def rejects_of(w: WarehouseLoad) -> DataFrame:
    """All refused landing records of a load: entity, record, natural key, reason."""
    parts = [w.entity(e, keyed=False).rejects.select(F.lit(e).alias("entity"), "*")
             for e in ENTITY_SOURCE]
    return reduce(DataFrame.unionByName, parts)


def landing_rejects_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rejects_of(_load(spark, landing_dir)).groupBy("entity", "reason").agg(
        F.count(F.lit(1)).alias("rows"))


def audit_counts_of(w: WarehouseLoad) -> DataFrame:
    """Per entity: records read, loaded, rejected and superseded (read = the other three)."""
    metrics = ("rows_read", "rows_loaded", "rows_rejected")
    parts = []
    for e in ENTITY_SOURCE:
        load = w.entity(e, keyed=False)
        for metric, df in zip(metrics, (load.records, load.new, load.rejects)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(e).alias("entity"), F.lit(metric).alias("metric"), "n"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("entity").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("n"))).cast("long").alias(m) for m in metrics])
    return counts.withColumn("rows_superseded", F.col("rows_read") - F.col("rows_loaded")
                             - F.col("rows_rejected"))


def load_audit_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audit_counts_of(_load(spark, landing_dir))


# --------------------------------------------------------------------------- dimensions

def build_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir).products


def products_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _view(_load(spark, landing_dir).products.drop("created_at", "updated_at"),
                 "products_view")


def build_dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir, keys=True).dim_products


def list_dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The product dimension in key order, without load times."""
    dim = _load(spark, landing_dir, keys=True).dim_products
    return dim.drop("created_at", "updated_at").orderBy("product_pk")


def product_first_last_seen(spark: SparkSession, landing_dir: str) -> DataFrame:
    from shoplake.operators.dimensions import product_first_last_seen as seen
    return seen(_load(spark, landing_dir).product_facts)


def attach_product_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    parts = [w.reviews.table.select(F.lit("reviews").alias("fact"),
                                    F.col("review_id").alias("fact_id"), "product_id",
                                    "product_pk"),
             w.prices.table.select(F.lit("competitor_pricing").alias("fact"),
                                   F.col("snapshot_id").alias("fact_id"), "product_id",
                                   "product_pk"),
             w.inventory.table.select(F.lit("inventory_adjustments").alias("fact"),
                                      F.col("adjustment_id").alias("fact_id"), "product_id",
                                      "product_pk")]
    return reduce(DataFrame.unionByName, parts)


def dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return _view(w.customers.table.drop("created_at", "updated_at"), "dim_customers")


def build_dim_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _load(spark, landing_dir).dim_date


def preview_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 20 loaded customers with the smallest customer_id (a top-k report)."""
    c = _load(spark, landing_dir).customers.table
    return c.select(*CUSTOMER_COLUMNS).orderBy("customer_id").limit(20)


# --------------------------------------------------------------------------- KPIs and views

def sales_per_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return A.sales_per_customer(w.orders.table, w.customers.table)


def orders_per_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return A.orders_per_country(w.orders.table, w.customers.table)


def average_ticket(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.average_ticket(_load(spark, landing_dir).orders.table)


def average_ticket_per_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return A.average_ticket_per_country(w.orders.table, w.customers.table)


def average_ticket_per_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.average_ticket_per_customer(_load(spark, landing_dir).orders.table)


def orders_per_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.orders_per_day(_load(spark, landing_dir).orders.table)


def order_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.order_profile(_load(spark, landing_dir).orders.table)


def customer_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.customer_profile(_load(spark, landing_dir).customers.table)


def vw_sales_by_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_sales_by_customer(w.orders.table, w.customers.table),
                 "vw_sales_by_customer")


def vw_sales_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_sales_by_country(w.orders.table, w.customers.table), "vw_sales_by_country")


def vw_avg_ticket(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _view(A.vw_avg_ticket(_load(spark, landing_dir).orders.table), "vw_avg_ticket")


def vw_sales_by_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_sales_by_date(w.orders.table, w.dim_date), "vw_sales_by_date")


def vw_reviews_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_reviews_by_product(w.products, w.reviews_unkeyed.table),
                 "vw_reviews_by_product")


def vw_competitors_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_competitors_by_product(w.products, w.prices_unkeyed.table),
                 "vw_competitors_by_product")


def vw_inventory_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return _view(A.vw_inventory_by_product(w.products, w.inventory_unkeyed.table),
                 "vw_inventory_by_product")


def vw_marketing_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _view(A.vw_marketing_performance(_load(spark, landing_dir).sends.table),
                 "vw_marketing_performance")


def sales_by_currency_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.sales_by_currency_month(_load(spark, landing_dir).orders.table)


def ticket_resolution_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.ticket_resolution_summary(_load(spark, landing_dir).tickets.table)


def campaign_roi(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return A.campaign_roi(w.campaigns.table, w.sends.table)


def competitor_price_gap(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.competitor_price_gap(_load(spark, landing_dir).prices_unkeyed.table)


def inventory_consistency_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    return A.inventory_consistency_check(_load(spark, landing_dir).inventory_unkeyed.table)


def daily_inventory_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closing stock per product, warehouse and day, for stock-out reports."""
    return A.daily_inventory_snapshot(_load(spark, landing_dir).inventory_unkeyed.table,
                                      *D.DEFAULT_CALENDAR)


def payment_retry_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per payment method, how often a failed payment was followed by a completed one."""
    payments = distinct_records(SRC.read_landing(spark, landing_dir, "payment_transactions"))
    dated = C.with_timestamps(payments, {"paid_at": "payment_date"})
    return A.payment_retry_outcomes(dated.select(
        "transaction_id", "payment_method", F.lower(C.strip_ws("status")).alias("status"),
        F.to_date("paid_at").alias("day")))


def customer_360(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return A.customer_360(w.customers.table, w.orders.table, w.reviews_unkeyed.table,
                          w.tickets.table, w.sends.table)


# --------------------------------------------------------------------------- quality

def orphan_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return Q.orphan_orders(w.orders.table, w.customers.table).select(*ORDER_COLUMNS)


def customers_without_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return Q.customers_without_orders(w.customers.table, w.orders.table).select(
        *CUSTOMER_COLUMNS)


def negative_amounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return Q.negative_amounts(w.orders.table).select(*ORDER_COLUMNS)


def duplicate_emails(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Q.duplicate_emails(_load(spark, landing_dir).customers.table)


def null_critical_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return Q.null_critical_fields(w.orders.table).select(*ORDER_COLUMNS)


def orphan_review_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return Q.orphan_review_products(w.reviews_unkeyed.table, w.products)


def orphan_review_product_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir, keys=True)
    return Q.orphan_review_product_keys(w.reviews.table, w.dim_products)


def warehouse_tables(w: WarehouseLoad) -> dict[str, DataFrame]:
    return {name: w.table(name) for name in WAREHOUSE_ORDER}


def quality_checks_of(tables: dict[str, DataFrame], references: DataFrame, keys: DataFrame) -> DataFrame:
    """The data-quality report over a set of warehouse tables, whose references and keys are checked already."""
    orders, customers = tables["orders"], tables["customers"]
    checks = {
        "orphan_orders": Q.orphan_orders(orders, customers),
        "customers_without_orders": Q.customers_without_orders(customers, orders),
        "negative_amounts": Q.negative_amounts(orders),
        "duplicate_emails": Q.duplicate_emails(customers),
        "null_critical_fields": Q.null_critical_fields(orders),
        "orphan_review_products": Q.orphan_review_products(tables["reviews"], tables["products"]),
        "orphan_review_product_keys": Q.orphan_review_product_keys(tables["reviews"],
                                                                   tables["dim_products"]),
    }
    return Q.data_quality_report(checks, references, keys)


# --------------------------------------------------------------------------- estimates and models

def approx_distinct_payers_per_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    return E.approx_distinct_payers_per_day(_load(spark, landing_dir).orders.table)


def approx_distinct_customers_per_campaign(spark: SparkSession, landing_dir: str) -> DataFrame:
    return E.approx_distinct_customers_per_campaign(_load(spark, landing_dir).sends.table)


def approx_order_amount_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return E.approx_order_amount_quantiles(_load(spark, landing_dir).orders.table)


def approx_top_reviewed_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty most reviewed products (a top-k report)."""
    return E.top_reviewed_products(_load(spark, landing_dir).reviews_unkeyed.table, 20)


def customer_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    return I.identity_clusters(_load(spark, landing_dir).customers.chosen)


def send_conversion_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    w = _load(spark, landing_dir)
    return M.send_conversion_model(w.sends.table, w.campaigns.table)


def review_rating_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    return M.review_rating_model(_load(spark, landing_dir).reviews_unkeyed.table)
