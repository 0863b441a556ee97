"""Declared schemas of the landing tables and the warehouse tables.

Landing tables keep the exports' text: dates and money are strings, and every
table ends with the landing columns ``source_file``, ``record_no`` and
``landed_at``. Warehouse tables carry typed values, a natural key and a
surrogate key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LANDING_COLUMNS = (("source_file", S), ("record_no", L), ("landed_at", NTZ))

ADDRESS = _schema(("street", S), ("city", S), ("state", S), ("country", S))
AUDIENCE = _schema(("countries", T.ArrayType(S)), ("age_range", S),
                   ("interests", T.ArrayType(S)))

LANDING: dict[str, T.StructType] = {
    "customers_master": _schema(
        ("customer_id", S), ("name", S), ("email", S), ("phone", S),
        ("registration_date", S), ("birth_date", S), ("gender", S),
        ("preferred_language", S), ("address", ADDRESS), *LANDING_COLUMNS),
    "payment_transactions": _schema(
        ("payment_id", S), ("transaction_id", S), ("payment_method", S), ("amount", S),
        ("currency", S), ("payment_date", S), ("status", S), ("gateway", S),
        ("card_last4", S), ("card_brand", S), ("paypal_email", S), ("email", S),
        ("bank_name", S), ("fees", S), ("refund_date", S), *LANDING_COLUMNS),
    "customer_reviews": _schema(
        ("review_id", S), ("product_id", S), ("customer_id", S), ("transaction_id", S),
        ("rating", I), ("title", S), ("comment", S), ("review_date", S),
        ("verified_purchase", B), ("helpful_votes", I), ("unhelpful_votes", I),
        *LANDING_COLUMNS),
    "competitor_pricing": _schema(
        ("snapshot_id", S), ("our_product_id", S), ("our_price", S), ("competitor", S),
        ("competitor_price", S), ("competitor_url", S), ("snapshot_date", S),
        ("in_stock", B), ("rating", T.DoubleType()), ("num_reviews", L), *LANDING_COLUMNS),
    "support_tickets": _schema(
        ("ticket_id", S), ("customer_id", S), ("transaction_id", S), ("subject", S),
        ("description", S), ("priority", S), ("status", S), ("category", S),
        ("created_at", S), ("updated_at", S), ("resolved_at", S), ("assigned_to", S),
        ("resolution", S), *LANDING_COLUMNS),
    "email_sends": _schema(
        ("send_id", S), ("campaign_id", S), ("customer_id", S), ("email", S),
        ("sent_date", S), ("opened", B), ("open_date", S), ("clicked", B),
        ("click_date", S), ("converted", B), ("conversion_date", S), ("bounced", B),
        ("bounce_reason", S), ("unsubscribed", B), *LANDING_COLUMNS),
    "inventory_adjustments": _schema(
        ("adjustment_id", S), ("product_id", S), ("date", S), ("type", S),
        ("quantity_change", I), ("previous_stock", I), ("new_stock", I), ("reason", S),
        ("warehouse", S), ("user", S), *LANDING_COLUMNS),
    "marketing_campaigns": _schema(
        ("campaign_id", S), ("name", S), ("channel", S), ("start_date", S),
        ("end_date", S), ("budget", S), ("impressions", L), ("clicks", L),
        ("conversions", L), ("revenue_generated", S), ("target_audience", AUDIENCE),
        *LANDING_COLUMNS),
}

# Tables that loads don't need: shared facts that reports look up.
LOOKUPS: dict[str, T.StructType] = {
    "product_catalog": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S), ("brand", S),
        *LANDING_COLUMNS),
    "exchange_rates": _schema(
        ("rate_date", S), ("from_currency", S), ("to_currency", S), ("exchange_rate", S), ("source", S),
        *LANDING_COLUMNS),
}

# Columns a landing table may lack: the payer mail may come in either field
# (but not neither), and exports without bounces carry no bounce_reason.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "customers_master": {"gender"},
    "payment_transactions": {"paypal_email", "email", "payment_method", "gateway", "card_last4",
                             "card_brand", "bank_name", "fees", "refund_date"},
    "email_sends": {"bounce_reason", "email"},
}
ONE_OF_COLUMNS: dict[str, tuple[str, ...]] = {
    "payment_transactions": ("paypal_email", "email"),
}

# Landing table feeding each warehouse entity.
ENTITY_SOURCE = {
    "customers": "customers_master",
    "orders": "payment_transactions",
    "reviews": "customer_reviews",
    "competitor_pricing": "competitor_pricing",
    "support_tickets": "support_tickets",
    "marketing_sends": "email_sends",
    "campaigns": "marketing_campaigns",
    "inventory_adjustments": "inventory_adjustments",
}

# Date text columns of the landing tables, in table order.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers_master": ("registration_date", "birth_date"),
    "payment_transactions": ("payment_date", "refund_date"),
    "customer_reviews": ("review_date",),
    "competitor_pricing": ("snapshot_date",),
    "support_tickets": ("created_at", "updated_at", "resolved_at"),
    "email_sends": ("sent_date", "open_date", "click_date", "conversion_date"),
    "inventory_adjustments": ("date",),
    "marketing_campaigns": ("start_date", "end_date"),
}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns, natural key and surrogate key."""

    name: str
    schema: T.StructType
    natural_key: str
    surrogate_key: str | None
    audit: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


WAREHOUSE: dict[str, TableSpec] = {
    "customers": TableSpec("customers", _schema(
        ("customer_pk", L), ("customer_id", S), ("full_name", S), ("email", S),
        ("country", S), ("language", S), ("birth_date", D), ("registration_date", NTZ),
        ("created_at", TS), ("updated_at", TS)),
        "customer_id", "customer_pk", ("created_at", "updated_at")),
    "orders": TableSpec("orders", _schema(
        ("order_pk", L), ("order_id", S), ("customer_pk", L), ("customer_id", S),
        ("total_amount", MONEY), ("currency", S), ("order_date", NTZ), ("status", S),
        ("date_pk", D), ("created_at", TS), ("updated_at", TS)),
        "order_id", "order_pk", ("created_at", "updated_at"),
        (("customer_pk", "customers", "customer_pk"), ("date_pk", "dim_date", "date_pk"))),
    "reviews": TableSpec("reviews", _schema(
        ("review_pk", L), ("review_id", S), ("customer_pk", L), ("customer_id", S),
        ("product_id", S), ("transaction_id", S), ("title", S), ("rating", T.DecimalType(2, 1)),
        ("comment", S), ("review_date", NTZ), ("verified_purchase", B),
        ("helpful_votes", I), ("unhelpful_votes", I), ("date_pk", D), ("product_pk", L),
        ("created_at", TS)),
        "review_id", "review_pk", ("created_at",),
        (("customer_pk", "customers", "customer_pk"), ("product_id", "products", "product_id"),
         ("product_pk", "dim_products", "product_pk"), ("date_pk", "dim_date", "date_pk"))),
    "competitor_pricing": TableSpec("competitor_pricing", _schema(
        ("pricing_pk", L), ("snapshot_id", S), ("product_id", S), ("snapshot_date", NTZ),
        ("our_price", MONEY), ("competitor_price", MONEY), ("competitor_name", S),
        ("stock", B), ("num_reviews", MONEY), ("rating", T.DecimalType(3, 2)),
        ("competitor_url", S), ("product_pk", L)),
        "snapshot_id", "pricing_pk", (),
        (("product_id", "products", "product_id"), ("product_pk", "dim_products", "product_pk"))),
    "support_tickets": TableSpec("support_tickets", _schema(
        ("ticket_pk", L), ("ticket_id", S), ("customer_pk", L), ("customer_id", S),
        ("transaction_id", S), ("subject", S), ("description", S), ("priority", S),
        ("status", S), ("category", S), ("created_at", NTZ), ("updated_at", NTZ),
        ("resolved_at", NTZ), ("assigned_to", S), ("resolution", S), ("date_pk", D)),
        "ticket_id", "ticket_pk", (),
        (("customer_pk", "customers", "customer_pk"), ("date_pk", "dim_date", "date_pk"))),
    "marketing_sends": TableSpec("marketing_sends", _schema(
        ("send_pk", L), ("send_id", S), ("customer_pk", L), ("customer_id", S),
        ("campaign_id", S), ("sent_date", NTZ), ("open_date", NTZ), ("click_date", NTZ),
        ("conversion_date", NTZ), ("bounced", B), ("bounce_reason", S), ("opened", B),
        ("clicked", B), ("converted", B), ("unsubscribed", B), ("sent_date_pk", D),
        ("open_date_pk", D)),
        "send_id", "send_pk", (),
        (("customer_pk", "customers", "customer_pk"), ("sent_date_pk", "dim_date", "date_pk"),
         ("open_date_pk", "dim_date", "date_pk"))),
    "campaigns": TableSpec("campaigns", _schema(
        ("campaign_pk", L), ("campaign_id", S), ("name", S), ("channel", S),
        ("budget", MONEY), ("impressions", I), ("clicks", I), ("conversions", I),
        ("revenue_generated", MONEY), ("start_date", NTZ), ("end_date", NTZ),
        ("age_min", I), ("age_max", I), ("start_date_pk", D), ("end_date_pk", D)),
        "campaign_id", "campaign_pk", (),
        (("start_date_pk", "dim_date", "date_pk"), ("end_date_pk", "dim_date", "date_pk"))),
    "inventory_adjustments": TableSpec("inventory_adjustments", _schema(
        ("inv_pk", L), ("adjustment_id", S), ("product_id", S), ("movement_type", S),
        ("quantity_change", I), ("previous_stock", I), ("new_stock", I), ("warehouse", S),
        ("adjustment_date", NTZ), ("user_name", S), ("reason", S), ("date_pk", D),
        ("product_pk", L)),
        "adjustment_id", "inv_pk", (),
        (("product_id", "products", "product_id"), ("product_pk", "dim_products", "product_pk"),
         ("date_pk", "dim_date", "date_pk"))),
    "products": TableSpec("products", _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
        ("brand", S), ("created_at", TS), ("updated_at", TS)),
        "product_id", None, ("created_at", "updated_at")),
    "dim_products": TableSpec("dim_products", _schema(
        ("product_pk", L), ("product_id", S), ("product_name", S), ("category", S),
        ("subcategory", S), ("brand", S), ("first_seen", NTZ), ("last_seen", NTZ),
        ("created_at", TS), ("updated_at", TS)),
        "product_id", "product_pk", ("created_at", "updated_at")),
    "dim_date": TableSpec("dim_date", _schema(
        ("date_pk", D), ("year", I), ("quarter", I), ("month", I), ("month_name", S),
        ("week_of_year", I), ("day_of_month", I), ("day_name", S), ("is_weekend", B)),
        "date_pk", None),
}

# Order in which a full load writes the warehouse tables.
WAREHOUSE_ORDER = ("customers", "orders", "reviews", "competitor_pricing", "support_tickets",
                   "marketing_sends", "campaigns", "inventory_adjustments", "products",
                   "dim_products", "dim_date")
