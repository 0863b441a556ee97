"""Entity loads: landing rows to typed warehouse rows, with rejects and stable keys.

Each load follows the same shape:

1. clean the landing rows with the shared column rules;
2. give every record that breaks a candidate rule its first failing reason;
3. keep the first candidate per natural key in landing order (an aggregation
   with map-side combine, see :mod:`shoplake.operators.records`);
4. skip keys the target table already holds ("insert if absent");
5. number the new keys after the table's greatest surrogate key.

Every load returns an :class:`EntityLoad` holding the rows to write, the
refused records with their reason, and the records superseded by an earlier
copy of their key, so that read = loaded + rejected + superseded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import cleaning as C
from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import greatest_key, number_rows
from shoplake.operators.records import (RECORD, customer_batch_order, distinct_records,
                                        keep_first, not_chosen)
from shoplake.specs import WAREHOUSE

@dataclass
class EntityLoad:
    """Outcome of loading one entity.

    ``table``: rows of the warehouse table after the load (existing + new).
    ``new``: rows this load inserted. ``chosen``: the loaded rows with their
    landing columns. ``rejects``: refused records (source_file, record_no,
    natural_key, reason). ``superseded``: candidate records that lost to an
    earlier copy of their key or to a row already in the table.
    ``records``: distinct landing records read.
    """

    entity: str
    table: DataFrame
    new: DataFrame
    chosen: DataFrame
    rejects: DataFrame
    superseded: DataFrame
    records: DataFrame


def first_reason(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule that holds, else null."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def computed_when_used(cleaned: DataFrame) -> DataFrame:
    """The default ``stage`` of a load: its cleaned and matched rows stay a plan.

    A load whose rejects and counts are wanted too passes a function that writes them once.
    """
    return cleaned


def _run_ts(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def _rejects(df: DataFrame, key: str) -> DataFrame:
    return distinct_records(df.where(F.col("_reason").isNotNull())).select(
        "source_file", "record_no", F.col(key).alias("natural_key"), F.col("_reason").alias("reason"))


def _insert_if_absent(entity: str, cleaned: DataFrame, key: str, existing: DataFrame | None,
                      finish, keys: bool) -> EntityLoad:
    """Shared tail of the fact loads: keep-first, skip present keys, number new keys."""
    spec = WAREHOUSE[entity]
    candidates = cleaned.where(F.col("_reason").isNull()).drop("_reason")
    first = keep_first(candidates, [key])
    if existing is not None:
        first = first.join(existing.select(F.col(spec.natural_key).alias(key)), key, "left_anti")
    if keys:
        first = number_rows(first, key, spec.surrogate_key, greatest_key(existing, spec.surrogate_key))
    else:
        first = first.withColumn(spec.surrogate_key, F.lit(None).cast("long"))
    superseded = distinct_records(not_chosen(candidates, first))
    new = finish(first).select(*spec.columns)
    table = new if existing is None else existing.select(*spec.columns).unionByName(new)
    return EntityLoad(entity, table, new, first, _rejects(cleaned, key), superseded,
                      distinct_records(cleaned.select(*RECORD)))


# --------------------------------------------------------------------------- customers

def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer master rows with the shared cleaning rules applied (one row per landed row)."""
    raw = C.with_timestamps(raw, {"_birth": "birth_date", "_registered": "registration_date"})
    return raw.select(
        "customer_id",
        F.col("name").alias("full_name"),
        C.normalize_email("email").alias("email"),
        C.standardize_country(F.col("address.country")).alias("country"),
        C.normalize_language("preferred_language").alias("language"),
        C.date_key("_birth").alias("birth_date"),
        F.col("_registered").alias("registration_date"),
        "phone", "source_file", "record_no", "landed_at")


CUSTOMER_ATTRS = ["full_name", "email", "country", "language", "birth_date", "registration_date"]


def load_customers(raw: DataFrame, existing: DataFrame | None = None, run_ts=None,
                   keys: bool = True, stage=computed_when_used) -> EntityLoad:
    """Type-1 upsert of customer master rows into the customers table.

    Per customer_id the last batch (source file) holding a loadable row wins,
    and within it the row with the least record_no; it overwrites every
    attribute, nulls included. Rows with a null customer_id or a null
    normalised email are refused. Existing customers keep customer_pk and
    created_at; updated_at moves only when an attribute changes.
    """
    spec = WAREHOUSE["customers"]
    cleaned = stage(clean_customers(raw)).withColumn("_reason", first_reason([
        (F.col("customer_id").isNull(), "null_key"),
        (F.col("email").isNull(), "null_email")]))
    candidates = cleaned.where(F.col("_reason").isNull()).drop("_reason")
    chosen = keep_first(candidates, ["customer_id"], customer_batch_order(), last=True)
    now = _run_ts(run_ts)
    if keys:
        if existing is not None:
            chosen = chosen.join(existing.select("customer_id", "customer_pk"), "customer_id", "left")
        chosen = number_rows(chosen, "customer_id", "customer_pk", greatest_key(existing, "customer_pk"))
    else:
        chosen = chosen.withColumn("customer_pk", F.lit(None).cast("long"))
    superseded = distinct_records(not_chosen(candidates, chosen))

    if existing is None:
        table = chosen.select("customer_pk", "customer_id", *CUSTOMER_ATTRS,
                              now.alias("created_at"), now.alias("updated_at"))
        new = table
    else:
        old = existing.select(*spec.columns).alias("o")
        inc = chosen.select("customer_id", *CUSTOMER_ATTRS, F.col("customer_pk").alias("_new_pk")
                            ).alias("n")
        both = old.join(inc, "customer_id", "full_outer")
        in_new = F.col("n.email").isNotNull()  # every loaded row has a non-null email
        changed = F.lit(False)
        for a in CUSTOMER_ATTRS:
            changed = changed | ~F.col(f"o.{a}").eqNullSafe(F.col(f"n.{a}"))
        table = both.select(
            F.coalesce(F.col("o.customer_pk"), F.col("_new_pk")).alias("customer_pk"),
            "customer_id",
            *[F.when(in_new, F.col(f"n.{a}")).otherwise(F.col(f"o.{a}")).alias(a)
              for a in CUSTOMER_ATTRS],
            F.coalesce(F.col("o.created_at"), now).alias("created_at"),
            F.when(F.col("o.customer_pk").isNull(), now)
             .when(in_new & changed, now)
             .otherwise(F.col("o.updated_at")).alias("updated_at"))
        new = table.join(existing.select("customer_id"), "customer_id", "left_anti")
    return EntityLoad("customers", table.select(*spec.columns), new.select(*spec.columns), chosen,
                      _rejects(cleaned, "customer_id"), superseded,
                      distinct_records(cleaned.select(*RECORD)))


def email_owners(chosen_customers: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """One row per customer email and the customer that owns it.

    Rows of this load come first, in landing order; customers of earlier
    loads that this load did not touch (from ``table``, the customers table
    after the load) follow, lowest customer_pk first.
    """
    batch = chosen_customers.select(
        "email", "customer_id", "customer_pk", F.lit(0).alias("_from"), "landed_at",
        "source_file", "record_no")
    if table is not None:
        earlier = table.join(chosen_customers.select("customer_id"), "customer_id", "left_anti")
        batch = batch.unionByName(earlier.select(
            "email", "customer_id", "customer_pk", F.lit(1).alias("_from"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("long").alias("record_no")))
    order = [F.col("_from"), F.col("landed_at"), F.col("source_file"), F.col("record_no"),
             F.col("customer_pk")]
    owners = keep_first(batch.where(F.col("email").isNotNull()), ["email"], order)
    return owners.select(F.col("email").alias("payer_email"), "customer_id", "customer_pk")


# --------------------------------------------------------------------------- orders

def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with payer mail, parsed amount and date, and the pre-match refusal reason."""
    raw = C.with_timestamps(raw, {"order_date": "payment_date"})
    return raw.select(
        "payment_id", "transaction_id", "amount", "currency", "status", "payment_date",
        C.payer_email("paypal_email", "email").alias("payer_email"),
        C.parse_money("amount").alias("total_amount"),
        "order_date",
        "source_file", "record_no", "landed_at",
    ).withColumn("_reason", first_reason([
        (F.col("transaction_id").isNull(), "null_order_id"),
        (F.col("total_amount").isNull(), "bad_amount"),
        (C.too_long("status", 50) | C.too_long("currency", 10), "too_long"),
        (F.col("payer_email").isNull(), "no_email")]))


def match_payers(payments: DataFrame, owners: DataFrame, **join_opts) -> DataFrame:
    """Attach the owning customer of each payment's payer mail (null when none owns it)."""
    return lookup_join(payments, owners, "payer_email", "left", **join_opts)


def load_orders(raw_payments: DataFrame, chosen_customers: DataFrame,
                existing: DataFrame | None = None, run_ts=None, keys: bool = True,
                customers_table: DataFrame | None = None, stage=computed_when_used,
                owners: DataFrame | None = None, **join_opts) -> tuple[EntityLoad, DataFrame]:
    """Payments to orders, plus the quarantine of every payment record not loaded.

    A payment is a candidate when it has a transaction id, a parseable amount
    that fits decimal(12,2), a status of at most 50 and a currency of at most
    10 characters, and a payer mail some loaded customer holds (the first
    such customer in landing order). Per transaction the first candidate in
    landing order becomes the order. ``customers_table`` (the customers table
    after an incremental load) lets payer mails also match customers loaded
    earlier. ``owners`` is the result of :func:`email_owners` where it is known
    already. Returns (load, quarantine).
    """
    spec = WAREHOUSE["orders"]
    now = _run_ts(run_ts)
    if owners is None:
        owners = email_owners(chosen_customers, customers_table)
    # Payments refused already are matched too: telling them apart first would parse every amount twice.
    matched = stage(match_payers(clean_payments(raw_payments), owners, **join_opts).withColumn(
        "_reason", F.coalesce("_reason", F.when(F.col("customer_id").isNull(), F.lit("unknown_customer")))))

    candidates = matched.where(F.col("_reason").isNull()).drop("_reason")
    first = keep_first(candidates.select("transaction_id", "customer_id", "customer_pk",
                                         "total_amount", "currency", "order_date", "status",
                                         "payment_id", "amount", "payer_email",
                                         "landed_at", "source_file", "record_no"),
                       ["transaction_id"])
    if existing is not None:
        first = first.join(existing.select(F.col("order_id").alias("transaction_id")),
                           "transaction_id", "left_anti")
    if keys:
        first = number_rows(first, "transaction_id", "order_pk", greatest_key(existing, "order_pk"))
    else:
        first = first.withColumn("order_pk", F.lit(None).cast("long"))
    superseded = distinct_records(not_chosen(candidates, first))
    new = first.select(
        "order_pk", F.col("transaction_id").alias("order_id"), "customer_pk", "customer_id",
        "total_amount", "currency", "order_date", "status",
        C.date_key("order_date").alias("date_pk"), now.alias("created_at"),
        now.alias("updated_at")).select(*spec.columns)
    table = new if existing is None else existing.select(*spec.columns).unionByName(new)

    quarantine_cols = ["source_file", "record_no", "payment_id", "transaction_id", "amount",
                       "payer_email"]
    refused = distinct_records(matched.where(F.col("_reason").isNotNull())).select(
        *quarantine_cols, F.col("_reason").alias("reason"))
    present = superseded.select(*quarantine_cols, F.lit("already_present").alias("reason"))
    quarantine = refused.unionByName(present)
    rejects = refused.select("source_file", "record_no",
                             F.col("transaction_id").alias("natural_key"), "reason")
    load = EntityLoad("orders", table, new, first, rejects, superseded,
                      distinct_records(matched.select(*RECORD)))
    return load, quarantine


# --------------------------------------------------------------------------- facts of known customers

def _with_customer(cleaned: DataFrame, customer_keys: DataFrame, **join_opts) -> DataFrame:
    lookup = customer_keys.select("customer_id", "customer_pk", F.lit(True).alias("_known"))
    return lookup_join(cleaned, lookup, "customer_id", "left", **join_opts)


def clean_reviews(raw: DataFrame) -> DataFrame:
    raw = C.with_timestamps(raw, {"review_date": "review_date"})
    return raw.select(
        "review_id", "customer_id", "product_id", "transaction_id", "title",
        F.col("rating").try_cast("decimal(2,1)").alias("rating"), "comment",
        "review_date", "verified_purchase",
        "helpful_votes", "unhelpful_votes", "source_file", "record_no", "landed_at")


def load_reviews(raw: DataFrame, customer_keys: DataFrame, existing: DataFrame | None = None,
                 run_ts=None, keys: bool = True, stage=computed_when_used, **join_opts) -> EntityLoad:
    """Reviews of known customers, first copy per review_id (product keys attached later)."""
    now = _run_ts(run_ts)
    cleaned = stage(_with_customer(clean_reviews(raw), customer_keys, **join_opts).withColumn(
        "_reason", first_reason([(F.col("review_id").isNull(), "null_key"),
                                 (F.col("_known").isNull(), "unknown_customer")])).drop("_known"))

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("date_pk", C.date_key("review_date")) \
                 .withColumn("product_pk", F.lit(None).cast("long")) \
                 .withColumn("created_at", now)
    return _insert_if_absent("reviews", cleaned, "review_id", existing, finish, keys)


def clean_tickets(raw: DataFrame) -> DataFrame:
    raw = C.with_timestamps(raw, {c: c for c in ("created_at", "updated_at", "resolved_at")})
    return raw.select(
        "ticket_id", "customer_id", "transaction_id", "subject", "description", "priority",
        "status", "category", "created_at", "updated_at", "resolved_at", "assigned_to",
        "resolution",
        "source_file", "record_no", "landed_at")


def judged_tickets(raw: DataFrame, customer_keys: DataFrame, stage=computed_when_used,
                   **join_opts) -> DataFrame:
    """Ticket records with their customer's key and, where they can't be loaded, the reason."""
    return stage(_with_customer(clean_tickets(raw), customer_keys, **join_opts).withColumn(
        "_reason", first_reason([
            (F.col("ticket_id").isNull(), "null_key"),
            (F.col("_known").isNull(), "unknown_customer"),
            (C.too_long("priority", 20) | C.too_long("status", 20) | C.too_long("category", 50),
             "too_long")])).drop("_known"))


def load_support_tickets(raw: DataFrame, customer_keys: DataFrame,
                         existing: DataFrame | None = None, keys: bool = True,
                         stage=computed_when_used, **join_opts) -> EntityLoad:
    """Tickets of known customers as first seen; later states of a ticket change nothing."""
    cleaned = judged_tickets(raw, customer_keys, stage, **join_opts)

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("date_pk", C.date_key("created_at"))
    return _insert_if_absent("support_tickets", cleaned, "ticket_id", existing, finish, keys)


def clean_sends(raw: DataFrame) -> DataFrame:
    raw = C.with_timestamps(raw, {c: c for c in ("sent_date", "open_date", "click_date",
                                                  "conversion_date")})
    return raw.select(
        "send_id", "customer_id", "campaign_id", "sent_date", "open_date", "click_date",
        "conversion_date",
        "bounced", "bounce_reason", "opened", "clicked", "converted", "unsubscribed",
        "source_file", "record_no", "landed_at")


def load_marketing_sends(raw: DataFrame, customer_keys: DataFrame,
                         existing: DataFrame | None = None, keys: bool = True,
                         stage=computed_when_used, **join_opts) -> EntityLoad:
    """Mail sends of known customers, first copy per send_id; campaign ids are not checked."""
    cleaned = stage(_with_customer(clean_sends(raw), customer_keys, **join_opts).withColumn(
        "_reason", first_reason([(F.col("send_id").isNull(), "null_key"),
                                 (F.col("_known").isNull(), "unknown_customer")])).drop("_known"))

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("sent_date_pk", C.date_key("sent_date")) \
                 .withColumn("open_date_pk", C.date_key("open_date"))
    return _insert_if_absent("marketing_sends", cleaned, "send_id", existing, finish, keys)


# --------------------------------------------------------------------------- product facts and campaigns

def clean_prices(raw: DataFrame) -> DataFrame:
    raw = C.with_timestamps(raw, {"snapshot_date": "snapshot_date"}, midnight=("snapshot_date",))
    return raw.select(
        "snapshot_id", F.col("our_product_id").alias("product_id"), "snapshot_date",
        C.parse_money("our_price").alias("our_price"),
        C.parse_money("competitor_price").alias("competitor_price"),
        F.col("competitor").alias("competitor_name"), F.col("in_stock").alias("stock"),
        F.col("num_reviews").try_cast("decimal(12,2)").alias("num_reviews"),
        F.col("rating").try_cast("decimal(3,2)").alias("rating"), "competitor_url",
        (C.money_overflows("our_price") | C.money_overflows("competitor_price")).alias("_overflow"),
        "source_file", "record_no", "landed_at")


def load_competitor_prices(raw: DataFrame, existing: DataFrame | None = None,
                           keys: bool = True, stage=computed_when_used) -> EntityLoad:
    """Price snapshots, first copy per snapshot_id (product keys attached later)."""
    cleaned = stage(clean_prices(raw)).withColumn("_reason", first_reason([
        (F.col("snapshot_id").isNull(), "null_key"),
        (F.col("_overflow"), "overflow")])).drop("_overflow")

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("product_pk", F.lit(None).cast("long"))
    return _insert_if_absent("competitor_pricing", cleaned, "snapshot_id", existing, finish, keys)


def clean_inventory(raw: DataFrame) -> DataFrame:
    raw = C.with_timestamps(raw, {"_adjusted": "date"})
    return raw.select(
        "adjustment_id", "product_id", F.col("type").alias("movement_type"), "quantity_change",
        "previous_stock", "new_stock", "warehouse",
        F.col("_adjusted").alias("adjustment_date"), F.col("user").alias("user_name"),
        "reason", (C.too_long("type", 20) | C.too_long("warehouse", 50)).alias("_too_long"),
        "source_file", "record_no", "landed_at")


def load_inventory(raw: DataFrame, existing: DataFrame | None = None,
                   keys: bool = True, stage=computed_when_used) -> EntityLoad:
    """Stock movements, first copy per adjustment_id (product keys attached later)."""
    cleaned = stage(clean_inventory(raw)).withColumn("_reason", first_reason([
        (F.col("adjustment_id").isNull(), "null_key"),
        (F.col("_too_long"), "too_long")])).drop("_too_long")

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("date_pk", C.date_key("adjustment_date")) \
                 .withColumn("product_pk", F.lit(None).cast("long"))
    return _insert_if_absent("inventory_adjustments", cleaned, "adjustment_id", existing, finish,
                             keys)


def clean_campaigns(raw: DataFrame) -> DataFrame:
    age_min, age_max = C.split_age_range(F.col("target_audience.age_range"))
    raw = C.with_timestamps(raw, {"start_date": "start_date", "end_date": "end_date"},
                            midnight=("start_date", "end_date"))
    return raw.select(
        "campaign_id", "name", "channel",
        C.parse_money("budget").alias("budget"),
        F.when(C.fits_int("impressions"), F.col("impressions").cast("int")).alias("impressions"),
        F.when(C.fits_int("clicks"), F.col("clicks").cast("int")).alias("clicks"),
        F.when(C.fits_int("conversions"), F.col("conversions").cast("int")).alias("conversions"),
        C.parse_money("revenue_generated").alias("revenue_generated"),
        "start_date", "end_date",
        age_min.alias("age_min"), age_max.alias("age_max"),
        C.too_long("channel", 50).alias("_too_long"),
        (C.money_overflows("budget") | C.money_overflows("revenue_generated")
         | ~C.fits_int("impressions") | ~C.fits_int("clicks") | ~C.fits_int("conversions")
         ).alias("_overflow"),
        "source_file", "record_no", "landed_at")


def load_campaigns(raw: DataFrame, existing: DataFrame | None = None,
                   keys: bool = True, stage=computed_when_used) -> EntityLoad:
    """Campaign definitions, first copy per campaign_id; later corrected copies are already present."""
    cleaned = stage(clean_campaigns(raw)).withColumn("_reason", first_reason([
        (F.col("campaign_id").isNull(), "null_key"),
        (F.col("_too_long"), "too_long"),
        (F.col("_overflow"), "overflow")])).drop("_too_long", "_overflow")

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn("start_date_pk", C.date_key("start_date")) \
                 .withColumn("end_date_pk", C.date_key("end_date"))
    return _insert_if_absent("campaigns", cleaned, "campaign_id", existing, finish, keys)
