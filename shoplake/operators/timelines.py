"""Values that change over time: what held at a moment, and from when to when.

Windows here run over rows that are first reduced to one per key and day or per key
and batch, so a key with a third of all rows leaves at most a row per day to a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.loads import CUSTOMER_ATTRS, clean_customers
from shoplake.operators.records import keep_first
from shoplake.session import materialize


def with_latest_event(facts: DataFrame, events: DataFrame, key: str, fact_time: str,
                      event_time: str, event_id: str) -> DataFrame:
    """``facts`` with a struct ``event``: the latest event of their key at or before their time.

    Of simultaneous events the greatest ``event_id`` counts. Facts without key, time or earlier
    event get null. Facts never meet their events in pairs: both are sorted together within a key's
    day, and days without an earlier event take the last one of the days before.
    """
    event = F.struct(F.col(event_time).alias("time"), F.col(event_id).alias("id"),
                     F.struct(*events.columns).alias("row"))
    fact = F.struct(*facts.columns)
    happened = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        key, F.col(event_time).alias("time"), event.alias("event"))
    rows = facts.select(key, F.col(fact_time).alias("time"), fact.alias("fact")).unionByName(
        happened, allowMissingColumns=True)
    # The day's order and its summary both need the rows: compute them once.
    rows = materialize(rows.withColumn("day", F.to_date("time")), "timeline")
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(key, "day").agg(F.max("event").alias("last"))
               .select(key, "day", F.max("last").over(before).alias("earlier")))
    so_far = (Window.partitionBy(key, "day").orderBy("time", F.col("fact").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("today", F.max("event").over(so_far)).where("fact is not null")
    latest = F.when(F.col("day").isNotNull(), F.coalesce("today.row", "earlier.row"))
    return found.join(earlier, [key, "day"], "left").select("fact.*", latest.alias("event"))


def _runs(rows: DataFrame, keys: list[str], order: str, value: Column) -> DataFrame:
    """``rows`` with ``run``: 1 for a key's first value, one more with every change of it."""
    in_order = Window.partitionBy(*keys).orderBy(order)
    changed = ~value.eqNullSafe(F.lag(value).over(in_order))
    return (rows.withColumn("_changed", changed.cast("int"))
            .withColumn("run", F.sum("_changed").over(in_order).cast("int")).drop("_changed"))


def customer_versions(landed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every version of each customer, with the time it was valid.

    ``landed`` are rows of the customer master, ``history`` the result of earlier loads. Each export
    file counts with a customer's first loadable row. ``first_batch`` and ``last_batch`` are the
    files that began a version and last confirmed it; a file up to a customer's last one adds
    nothing, so loading it again changes nothing. Files have to be loaded in landing order.
    """
    batch = F.struct("landed_at", "source_file")
    loadable = clean_customers(landed).where("customer_id is not null and email is not null")
    states = keep_first(loadable.drop("phone"), ["customer_id", "landed_at", "source_file"], ["record_no"]).select(
        "customer_id", *CUSTOMER_ATTRS, batch.alias("first_batch"), batch.alias("last_batch"),
        F.lit(False).alias("stored"))
    customer = Window.partitionBy("customer_id")
    if history is not None:
        kept = history.select("customer_id", *CUSTOMER_ATTRS, "first_batch", "last_batch",
                              F.lit(True).alias("stored"))
        known = F.max(F.when(F.col("stored"), F.col("last_batch"))).over(customer)
        states = (states.unionByName(kept).withColumn("known", known)
                  .where("stored or known is null or first_batch > known"))
    attributes = F.struct(*CUSTOMER_ATTRS)
    versions = (_runs(states, ["customer_id"], "first_batch", attributes)
                .groupBy("customer_id", F.col("run").alias("version"))
                .agg(F.min(F.struct("first_batch", attributes.alias("of"))).alias("first"),
                     F.max("last_batch").alias("last_batch")))
    valid_to = F.lead("first.first_batch.landed_at").over(customer.orderBy("version"))
    return versions.select(
        "customer_id", "version", "first.of.*", F.col("first.first_batch.landed_at").alias("valid_from"),
        valid_to.alias("valid_to"), "first.first_batch", "last_batch").withColumn(
            "is_current", F.lead("version").over(customer.orderBy("version")).isNull())


def price_periods(snapshots: DataFrame) -> DataFrame:
    """Periods of unchanged price per product and competitor; days without snapshots don't end one."""
    keys = ["product_id", "competitor_name"]
    days = (snapshots.where("snapshot_date is not null and competitor_price is not null")
            .groupBy(*keys, F.to_date("snapshot_date").alias("day"))
            .agg(F.max(F.struct("snapshot_id", "competitor_price")).alias("last"))
            .select(*keys, "day", "last.competitor_price"))
    periods = (_runs(days, keys, "day", F.col("competitor_price")).groupBy(*keys, "run").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("last_seen"),
        F.first("competitor_price").alias("competitor_price"), F.count(F.lit(1)).alias("days_seen")))
    in_order = Window.partitionBy(*keys).orderBy("run")
    change = F.col("competitor_price") - F.lag("competitor_price").over(in_order)
    return periods.select(
        *keys, "valid_from", "last_seen", F.lead("valid_from").over(in_order).alias("valid_to"),
        "competitor_price", "days_seen", change.cast("decimal(13,2)").alias("price_change"))


def daily_ticket_backlog(tickets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Tickets opened, closed and still pending at the end of each day from ``first`` to ``last``.

    ``tickets`` has created_at and first_resolved_at. A ticket is closed when it is first resolved, not
    before it was opened, and stays closed. Days before the first and after the last change have no
    row; tickets from before ``first`` count as pending.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("first_resolved_at")) / F.lit(1e6)
    opened = F.to_date("created_at")
    closed = F.when(F.col("first_resolved_at").isNotNull(), F.greatest(F.to_date("first_resolved_at"), opened))

    def change(day: Column, opening: int, hours: Column) -> Column:
        return F.struct(day.alias("ticket_day"), F.lit(opening).alias("opening"), hours.alias("hours"))

    changes = tickets.where("created_at is not null").select(F.inline(F.array(
        change(opened, 1, F.lit(None).cast("double")), change(closed, 0, seconds / 3600)))).where("ticket_day is not null")
    # One row per day from here on, written as it is needed for the days and for their sums.
    days = materialize(changes.groupBy("ticket_day").agg(
        F.sum("opening").alias("tickets_opened"), F.sum(1 - F.col("opening")).alias("tickets_closed"),
        F.avg("hours").alias("avg_resolution_hours")), "ticket-days")
    shown = (days.agg(F.min("ticket_day").alias("from"), F.max("ticket_day").alias("to")).where("from is not null")
             .select(F.greatest("from", F.lit(first)).alias("from"), F.least("to", F.lit(last)).alias("to"))
             .where(F.col("from") <= F.col("to"))
             .select(F.explode(F.sequence("from", "to")).alias("ticket_day"), F.lit(True).alias("shown")))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets_opened", "tickets_closed")]
    every = days.join(shown, "ticket_day", "full").select("ticket_day", "shown", *counts, "avg_resolution_hours")
    pending = F.sum(F.col("tickets_opened") - F.col("tickets_closed")).over(Window.orderBy("ticket_day"))
    return every.withColumn("tickets_pending", pending).where("shown").select(
        "ticket_day", "tickets_opened", "tickets_closed", "tickets_pending", "avg_resolution_hours")


def credited_orders(orders: DataFrame, sends: DataFrame) -> DataFrame:
    """Each order with the mail its customer last clicked before it."""
    clicks = sends.where("clicked").select("customer_id", "send_id", "campaign_id", "click_date")
    placed = orders.select("order_id", "customer_id", "total_amount", "order_date")
    return with_latest_event(placed, clicks, "customer_id", "order_date", "click_date", "send_id").select(
        *placed.columns, "event.send_id", "event.campaign_id", "event.click_date")


def daily_rates(landed: DataFrame) -> DataFrame:
    """Units of each currency for one US dollar by day, as last delivered."""
    plain = F.col("rate").rlike(r"^[0-9]+(\.[0-9]+)?$") & (F.col("rate").try_cast("double") > 0)
    usable = landed.where((F.col("from_currency") == "USD") & F.col("rate_date").isNotNull() & plain)
    return keep_first(usable, ["to_currency", "rate_date"], last=True).select(
        F.col("to_currency").alias("currency"), "rate_date", F.col("rate").cast("double").alias("rate"))


def monthly_sales_in_dollars(orders: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales per month and customer country, each order at its day's rate or the latest before.

    ``orders`` has customer_id, total_amount, order_day and currency (upper-case); ``rates`` is the
    result of :func:`daily_rates`. Orders are summed by day, currency and country before they meet
    the rates.
    """
    sums = (orders.groupBy("customer_id", "currency", "order_day")
            .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("n"))
            .join(customers.select("customer_id", "country"), "customer_id", "left")
            .groupBy("country", "currency", "order_day")
            .agg(F.sum("amount").cast("double").alias("amount"), F.sum("n").alias("n")))
    rated = with_latest_event(sums, rates, "currency", "order_day", "rate_date", "rate")
    dollars = F.when(F.col("currency") == "USD", F.when(F.col("order_day").isNotNull(), F.lit(1.0)))
    rated = rated.withColumn("rate", F.coalesce(dollars, F.when(
        ~F.col("currency").eqNullSafe("USD"), F.col("event.rate"))))
    converted = F.col("rate").isNotNull()
    return rated.groupBy(F.trunc("order_day", "MM").alias("month"), "country").agg(
        F.coalesce(F.sum(F.col("amount") / F.col("rate")), F.lit(0.0)).alias("sales_usd"),
        F.sum(F.when(converted, F.col("n")).otherwise(0)).alias("converted_orders"),
        F.sum(F.when(converted, 0).otherwise(F.col("n"))).alias("unconverted_orders"))


def cohort_retention(customers: DataFrame, orders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """How many customers of each registration month order, and order again, in each later month.

    A customer's months with orders are bits of one number, so counting a month or asking for an
    earlier one reads no order twice. Bit 0 stands for all months before ``first_year``.
    """
    months = 12 * (last_year - first_year + 1)

    def month_number(date: str) -> Column:
        return (F.year(date) - first_year) * 12 + F.month(date)

    bit = F.greatest(month_number("order_date"), F.lit(0))
    ordered = (orders.where(month_number("order_date") <= months).groupBy("customer_id")
               .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")))
    cohort = month_number("registration_date")
    seen = customers.join(ordered, "customer_id", "left").select(
        F.when(cohort.between(1, months), cohort).alias("cohort"), F.coalesce("bits", F.lit(0)).alias("bits"))

    def is_set(mask: int) -> Column:
        return F.col("bits").bitwiseAND(F.lit(mask).cast("long")) != 0

    counts = [F.struct(F.lit(m).alias("month"), F.count_if(is_set(1 << m)).alias("ordering"),
                       F.count_if(is_set(1 << m) & is_set((1 << m) - 1)).alias("returning"))
              for m in range(1, months + 1)]
    grid = seen.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"), F.array(*counts).alias("counts"))
    # At most one row per pair of months from here on.
    grid = grid.select("cohort", "size", F.inline("counts"))
    last = F.max(F.when(F.col("ordering") > 0, F.col("month"))).over(Window.partitionBy())

    def first_day(number: str) -> Column:
        return F.make_date(F.lit(first_year) + F.floor((F.col(number) - 1) / 12).cast("int"),
                           (F.col(number) - 1) % 12 + 1, F.lit(1))

    return grid.withColumn("last", last).where("month > cohort and month <= last").select(
        first_day("cohort").alias("cohort_month"), first_day("month").alias("order_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), F.col("size").alias("cohort_size"),
        F.col("ordering").alias("ordering_customers"), F.col("returning").alias("returning_customers"),
        (F.col("returning") / F.col("size")).alias("retention"))
