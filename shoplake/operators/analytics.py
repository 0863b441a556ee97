"""Sales, product and marketing analytics over warehouse tables.

Every function takes warehouse tables as DataFrames and returns a DataFrame.
Facts are aggregated to the grain of the dimension they meet *before* the
join (orders to one row per customer, reviews to one row per product), so the
join never sees a hot key: the bulk account's thousands of orders arrive as
one pre-aggregated row.

Sums of money stay exact: ``sum`` of ``decimal(12,2)`` is ``decimal(22,2)``.
Means are that exact sum divided by the count, as a double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import pairs_within
from shoplake.operators.records import LANDING_ORDER
from shoplake.session import materialize

MONEY_SUM = "decimal(22,2)"


def _mean(total: Column, count: Column) -> Column:
    return (total.cast("double") / count.cast("double"))


def _flag(c: str) -> Column:
    """Count of rows whose flag is true (a null flag counts as false)."""
    return F.count_if(F.coalesce(F.col(c), F.lit(False)))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """One row per ordering customer: exact total, count and order date span."""
    return orders.groupBy("customer_id").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def sales_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales per customer with orders, largest first."""
    per = orders_per_customer(orders)
    return (per.join(customers.select("customer_id", "full_name"), "customer_id")
            .select("customer_id", "full_name", "total_sales")
            .orderBy(F.col("total_sales").desc_nulls_first(), "customer_id"))


def _per_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = orders_per_customer(orders)
    return (per.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country").agg(F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"),
                                    F.sum("total_orders").cast("long").alias("total_orders")))


def orders_per_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count per customer country (null country is a group), largest first."""
    return (_per_country(orders, customers).select("country", "total_orders")
            .orderBy(F.col("total_orders").desc(), F.col("country").asc_nulls_last()))


def average_ticket(orders: DataFrame) -> DataFrame:
    """Mean order amount over all orders; one null row without orders."""
    return orders.agg(_mean(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_ticket"))


def average_ticket_per_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _per_country(orders, customers).select(
        "country", _mean(F.col("total_sales"), F.col("total_orders")).alias("avg_ticket"))


def average_ticket_per_customer(orders: DataFrame) -> DataFrame:
    return orders_per_customer(orders).select(
        "customer_id", _mean(F.col("total_sales"), F.col("total_orders")).alias("avg_ticket"))


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Orders per calendar day (UTC) in date order; the null-date group last."""
    return (orders.groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.col("order_date").asc_nulls_last()))


def order_profile(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        _mean(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_order_value"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"))


def customer_profile(customers: DataFrame) -> DataFrame:
    """Customer count and exact number of distinct non-null countries."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"),
                         F.count_distinct("country").alias("unique_countries"))


def vw_sales_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = orders_per_customer(orders)
    return per.join(customers.select("customer_id", "full_name", "email", "country"),
                    "customer_id").select(
        "customer_id", "full_name", "email", "country", "total_sales", "total_orders",
        _mean(F.col("total_sales"), F.col("total_orders")).alias("avg_ticket"),
        "first_order_date", "last_order_date")


def vw_sales_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _per_country(orders, customers).select(
        "country", "total_sales", "total_orders",
        _mean(F.col("total_sales"), F.col("total_orders")).alias("avg_ticket"))


def vw_avg_ticket(orders: DataFrame) -> DataFrame:
    return orders.agg(_mean(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_ticket_global"))


def vw_sales_by_date(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily sales with calendar attributes for days that have orders.

    Orders are summed per day first; the calendar is broadcast, its size being
    fixed by its two bounds.
    """
    daily = (orders.where(F.col("date_pk").isNotNull()).groupBy("date_pk")
             .agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"),
                  F.count(F.lit(1)).alias("total_orders")))
    cal = dim_date.select("date_pk", "year", "month", "month_name", "week_of_year",
                          "day_of_month")
    return (daily.join(F.broadcast(cal), "date_pk")
            .select("date_pk", "year", "month", "month_name", "week_of_year", "day_of_month",
                    "total_sales", "total_orders")
            .orderBy("date_pk"))


def vw_reviews_by_product(products: DataFrame, reviews: DataFrame) -> DataFrame:
    per = reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.avg(F.col("rating").cast("double")).alias(
            "avg_rating"))
    return products.select("product_id", "product_name").join(per, "product_id", "left").select(
        "product_id", "product_name",
        F.coalesce(F.col("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"),
        "avg_rating")


def vw_competitors_by_product(products: DataFrame, prices: DataFrame) -> DataFrame:
    per = prices.where(F.col("product_id").isNotNull()).groupBy("product_id", "competitor_name").agg(
        F.avg(F.col("competitor_price").cast("double")).alias("avg_competitor_price"),
        F.avg(F.col("our_price").cast("double")).alias("avg_our_price"))
    return products.select("product_id", "product_name").join(per, "product_id", "left").select(
        "product_id", "product_name", "competitor_name", "avg_competitor_price", "avg_our_price")


def vw_inventory_by_product(products: DataFrame, inventory: DataFrame) -> DataFrame:
    per = inventory.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("quantity_change").cast("long")).alias("net_stock_change"),
        F.max("new_stock").alias("latest_stock_level"))
    return products.select("product_id", "product_name").join(per, "product_id", "left").select(
        "product_id", "product_name", "net_stock_change", "latest_stock_level")


def vw_marketing_performance(sends: DataFrame) -> DataFrame:
    """Mail funnel per campaign (null campaign a group); null flags count as false."""
    return sends.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("emails_sent"), _flag("opened").alias("opens"),
        _flag("clicked").alias("clicks"), _flag("converted").alias("conversions"))


def sales_by_currency_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("currency", F.trunc(F.col("order_date"), "month").alias("month")).agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"))


def ticket_resolution_summary(tickets: DataFrame) -> DataFrame:
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("resolved_at")) \
        / F.lit(3_600_000_000.0)
    return tickets.groupBy("priority", "status").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("resolved_at").alias("resolved_tickets"),
        F.avg(hours).alias("avg_resolution_hours"))


def campaign_roi(campaigns: DataFrame, sends: DataFrame) -> DataFrame:
    funnel = vw_marketing_performance(sends.where(F.col("campaign_id").isNotNull()))
    budget = F.col("budget")
    roi = F.when(budget.isNotNull() & F.col("revenue_generated").isNotNull() & (budget != 0),
                 (F.col("revenue_generated") - budget).cast("double") / budget.cast("double"))
    sent = F.coalesce(F.col("emails_sent"), F.lit(0)).cast("long")
    conv = F.coalesce(F.col("conversions"), F.lit(0)).cast("long")
    return campaigns.select("campaign_id", "channel", "budget", "revenue_generated").join(
        funnel, "campaign_id", "left").select(
        "campaign_id", "channel", "budget", "revenue_generated", roi.alias("roi"),
        sent.alias("emails_sent"), conv.alias("conversions"),
        F.when(sent > 0, conv.cast("double") / sent.cast("double")).alias("mail_conversion_rate"))


def competitor_price_gap(prices: DataFrame) -> DataFrame:
    """Latest snapshot per product and competitor (greatest date, then greatest id) and its gap."""
    valid = prices.where(F.col("snapshot_date").isNotNull() & F.col("our_price").isNotNull()
                         & F.col("competitor_price").isNotNull())
    latest = valid.groupBy("product_id", "competitor_name").agg(F.max(F.struct(
        "snapshot_date", "snapshot_id", "our_price", "competitor_price")).alias("l"))
    gap = (F.col("l.competitor_price") - F.col("l.our_price")).cast("decimal(13,2)")
    return latest.select(
        "product_id", "competitor_name", F.col("l.snapshot_id").alias("snapshot_id"),
        F.col("l.snapshot_date").alias("snapshot_date"), F.col("l.our_price").alias("our_price"),
        F.col("l.competitor_price").alias("competitor_price"), gap.alias("gap"),
        F.when(F.col("l.our_price") != 0,
               gap.cast("double") / F.col("l.our_price").cast("double")).alias("gap_pct"))


def inventory_consistency_check(inventory: DataFrame) -> DataFrame:
    prev, chg, new = F.col("previous_stock"), F.col("quantity_change"), F.col("new_stock")
    expected = prev.cast("long") + chg.cast("long")
    problem = (F.when(prev.isNull() | chg.isNull() | new.isNull(), F.lit("null_value"))
               .when(expected != new.cast("long"), F.lit("mismatch"))
               .when(new < 0, F.lit("negative")))
    return inventory.select(
        "adjustment_id", "product_id", "warehouse", "previous_stock", "quantity_change",
        "new_stock", expected.alias("expected_stock"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def daily_inventory_snapshot(inventory: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Closing stock per product, warehouse and day, from a pair's first movement on.

    Days run to the last movement day of all products, within the two bounds. A pair's stock stays
    as its latest movement left it, so each day with movements also stands for the days until the next.
    """
    moved = inventory.where(F.col("adjustment_date").isNotNull())
    pair = ["product_id", "warehouse"]
    days = materialize(moved.groupBy(*pair, F.to_date("adjustment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(F.coalesce(F.col("quantity_change").cast("long"), F.lit(0))).alias("net_change"),
        F.max(F.struct("adjustment_date", "adjustment_id", "new_stock")).alias("last")), "stock-days")
    latest = days.agg(F.max("day")).first()[0]
    end = F.lit(min(latest, last_day) if latest else last_day)
    following = F.lead("day").over(Window.partitionBy(*pair).orderBy("day"))
    until = F.least(F.coalesce(F.date_sub(following, 1), end), end)
    since = F.greatest("day", F.lit(first_day))
    spans = days.withColumn("until", until).withColumn("since", since).where("since <= until")
    own_day = F.col("stock_day") == F.col("day")
    return spans.withColumn("stock_day", F.explode(F.sequence("since", "until"))).select(
        *pair, "stock_day", F.when(own_day, F.col("movements")).otherwise(0).alias("movements"),
        F.when(own_day, F.col("net_change")).otherwise(0).alias("net_change"),
        F.col("last.new_stock").alias("closing_stock"), (F.col("last.new_stock") <= 0).alias("out_of_stock"))


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """How often failed payments were followed by a completed one of the same transaction.

    ``payments`` has transaction_id, payment_method, status (lower-case) and day. A payment without
    a day or transaction neither recovers nor is recovered. Equal payments are counted first, so
    a transaction with very many of them stays small in the window.
    """
    number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    later = (Window.partitionBy("transaction_id").orderBy(number)
             .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    placed = F.col("transaction_id").isNotNull() & F.col("day").isNotNull()
    recovered = F.min(F.when(F.col("status") == "completed", F.col("day"))).over(later)
    relevant = (payments.where(F.col("status").isin("failed", "completed"))
                .groupBy("transaction_id", "payment_method", "status", "day").agg(F.count(F.lit(1)).alias("n")))
    outcomes = relevant.where(placed).withColumn("recovered", recovered).unionByName(
        relevant.where(~placed).withColumn("recovered", F.lit(None).cast("date")))
    return (outcomes.where(F.col("status") == "failed").groupBy("payment_method").agg(
        F.sum("n").alias("failed_payments"),
        F.sum(F.when(F.col("recovered").isNotNull(), F.col("n")).otherwise(0)).alias("recovered_payments"),
        F.sum(F.col("n") * F.datediff("recovered", "day")).alias("days"))
        .select("payment_method", "failed_payments", "recovered_payments",
                (F.col("recovered_payments") / F.col("failed_payments")).alias("recovery_rate"),
                F.try_divide("days", "recovered_payments").alias("avg_days_to_recovery")))


def customer_360(customers: DataFrame, orders: DataFrame, reviews: DataFrame,
                 tickets: DataFrame, sends: DataFrame) -> DataFrame:
    """One profile row per loaded customer; every fact is pre-aggregated per customer."""
    o = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"),
        F.max("order_date").alias("last_order_date"))
    r = reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    t = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(~F.col("status").eqNullSafe(F.lit("resolved"))).alias("open_tickets"))
    s = sends.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sends"), _flag("opened").alias("opens"),
        _flag("clicked").alias("clicks"), _flag("converted").alias("conversions"))
    out = customers.select("customer_id", "country")
    for part in (o, r, t, s):
        out = out.join(part, "customer_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select(
        "customer_id", "country", zero("total_orders"),
        F.coalesce(F.col("total_sales"), F.lit(0).cast(MONEY_SUM)).alias("total_sales"),
        "last_order_date", zero("reviews"), "avg_rating", zero("tickets"), zero("open_tickets"),
        zero("sends"), zero("opens"), zero("clicks"), zero("conversions"))


def ticket_current_state(records: DataFrame) -> DataFrame:
    """The latest state of every ticket, from distinct landed ticket records.

    A record without an update time is older than all others. States are reduced where they are
    read, so a ticket with very many of them costs no task more.
    """
    shown = ["customer_id", "priority", "status", "assigned_to", "updated_at", "resolved_at", "resolution"]
    latest = F.max(F.struct("updated_at", *(F.col(c).alias(f"_{c}") for c in LANDING_ORDER),
                            F.struct(*shown).alias("of")))
    return records.groupBy("ticket_id").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("states"), F.min("created_at").alias("created_at"),
        F.min("resolved_at").alias("first_resolved_at")).select(
            "ticket_id", *(F.col(f"latest.of.{c}") for c in shown), "states", "created_at", "first_resolved_at")


def category_scorecard(products: DataFrame, catalog: DataFrame, reviews: DataFrame, gaps: DataFrame,
                       inventory: DataFrame) -> DataFrame:
    """Reviews, price gap and stock movement per category of the product catalogue.

    ``catalog`` has product_id and category, one row per product. Facts are summed per product first.
    """
    rating = F.col("rating").cast("double")
    parts = [
        catalog,
        reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum(rating).alias("rated"),
                                          F.count("rating").alias("ratings")),
        gaps.groupBy("product_id").agg(F.sum("gap_pct").alias("gap"), F.count("gap_pct").alias("gaps")),
        inventory.groupBy("product_id").agg(F.sum("quantity_change").alias("moved"))]
    for part in parts:
        products = products.join(part, "product_id", "left")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), total("reviews").alias("reviews"),
        F.try_divide(F.sum("rated"), F.sum("ratings")).alias("avg_rating"),
        F.try_divide(F.sum("gap"), F.sum("gaps")).alias("avg_price_gap"),
        total("moved").alias("net_stock_change"))


def _first_per(group: str, order: list, n: int, rows: DataFrame) -> DataFrame:
    """The first ``n`` rows of each ``group``, with their place in it as ``suggestion_rank``."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("suggestion_rank", place).where(F.col("suggestion_rank") <= n)


def products_reviewed_together(reviews: DataFrame, suggestions: int = 10, hot_rows: int = 10_000,
                               busiest: int = 8) -> DataFrame:
    """For each product, the other products that most of its reviewers reviewed as well.

    A customer counts once per product. Ties go to the smaller product id.

    The pairs of a customer's products grow with their square, so those of the ``busiest`` customers
    are not made. Products with the same busy reviewers have as many of them in common with any other
    product. The pairs that only busy customers make are therefore ranked per such class of products,
    and the first few are all that any product of the class can need.
    """
    reviewed = materialize(reviews.where("product_id is not null and customer_id is not null")
                           .select("customer_id", "product_id").distinct(), "reviewed-products")
    busy = F.broadcast(reviewed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
                       .orderBy(F.desc("products"), "customer_id").limit(busiest).select("customer_id"))
    common = (pairs_within(reviewed.join(busy, "customer_id", "left_anti"), "customer_id", "product_id",
                           hot_rows=hot_rows)
              .groupBy(F.col("a.product_id").alias("one"), F.col("b.product_id").alias("two"))
              .agg(F.count(F.lit(1)).alias("others")))
    # Each pair is counted once and suggested both ways.
    ways = F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
                     for a, b in (("one", "two"), ("two", "one"))])

    classes = materialize(reviewed.join(busy, "customer_id").groupBy("product_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("busy")), "busy-reviewers")
    shared = F.array_size(F.array_intersect("busy", "other_busy"))
    # One more than wanted, as a product is no suggestion for itself.
    first = _first_per("busy", ["product_id"], suggestions + 1, classes).select(
        F.col("product_id").alias("other_product_id"), F.col("busy").alias("other_busy"))
    offered = _first_per("busy", [shared.desc(), "other_product_id"], suggestions + 1,
                         classes.select("busy").distinct().join(F.broadcast(first),
                                                                F.arrays_overlap("busy", "other_busy")))
    by_class = classes.join(F.broadcast(offered.select("busy", "other_product_id")), "busy").where(
        "product_id != other_product_id").select(
            F.lit(0).cast("long").alias("others"), "product_id", "other_product_id")

    pairs = (common.select("others", F.inline(ways)).unionByName(by_class)
             .groupBy("product_id", "other_product_id").agg(F.max("others").alias("others"))
             .join(classes, "product_id", "left")
             .join(classes.select(F.col("product_id").alias("other_product_id"), F.col("busy").alias("other_busy")),
                   "other_product_id", "left")
             .select("product_id", "other_product_id",
                     (F.col("others") + F.coalesce(shared, F.lit(0))).alias("common_customers")))
    best = _first_per("product_id", [F.desc("common_customers"), "other_product_id"], suggestions, pairs)
    reviewers = reviewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    return best.join(reviewers, "product_id").select(
        "product_id", "suggestion_rank", "other_product_id", "common_customers",
        (F.col("common_customers") / F.col("reviewers")).alias("share"))
