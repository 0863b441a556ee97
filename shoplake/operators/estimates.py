"""Approximate reports: distinct counts, quantiles and the most reviewed products.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``). Both are mergeable
aggregates, so each input task summarises its rows before the shuffle and a
hot group costs one small sketch, never one task holding all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: estimates stay
# well inside 5% of the exact count (about 5 standard deviations).
DISTINCT_RSD = 0.01
# Size of stored sketches: their standard error is 0.7%, and a row of a report may miss by 5%.
SKETCH_BITS = 14
# Rank accuracy of the quantile summaries: 1 / 10000 of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers_per_day(orders: DataFrame) -> DataFrame:
    """Orders per day and an estimate of their distinct customers (never above the orders)."""
    dated = orders.where(F.col("order_date").isNotNull())
    per_day = dated.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_est"))
    return per_day.select("order_day", "orders",
                          F.least(F.col("_est"), F.col("orders")).cast("long")
                          .alias("payers_estimate"))


def approx_distinct_customers_per_campaign(sends: DataFrame) -> DataFrame:
    per = sends.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_est"))
    return per.select("campaign_id", "sends",
                      F.least(F.col("_est"), F.col("sends")).cast("long")
                      .alias("reached_estimate"))


def approx_order_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile amount per currency; each value is an actual amount."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = orders.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("currency", "orders",
                      *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def top_reviewed_products(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reviewed products with their review counts.

    Counts are exact (a partial aggregation leaves one row per product and
    task); the top-k step merges per-partition candidates, so no task sees
    all products.
    """
    counts = (reviews.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("reviews_estimate")))
    return counts.orderBy(F.col("reviews_estimate").desc(), "product_id").limit(k)


def daily_payer_summaries(orders: DataFrame) -> DataFrame:
    """One row per order day: its orders and a sketch of its customers, to be stored and merged later."""
    return (orders.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("payers")))


def payers_by_period(summaries: DataFrame, lengths: list[int], first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Orders and estimated distinct payers of the ``lengths`` days up to each day, from summaries alone.

    Every day between the first and last summary is reported, within the two bounds.
    """
    span = summaries.agg(F.greatest(F.min("day"), F.lit(first_day)).alias("since"),
                         F.least(F.max("day"), F.lit(last_day)).alias("until")).where("since <= until")
    ends = span.select(F.explode(F.sequence("since", "until")).alias("period_end"))
    periods = ends.withColumn("period_days", F.explode(F.array(*map(F.lit, lengths))))
    wanted = periods.withColumn("day", F.explode(F.sequence(
        F.date_sub("period_end", F.col("period_days") - 1), "period_end")))
    found = wanted.join(summaries, "day", "left").groupBy("period_end", "period_days").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.hll_union_agg("payers").alias("payers"))
    estimate = F.coalesce(F.hll_sketch_estimate("payers"), F.lit(0))
    return found.select("period_end", "period_days", "orders", F.least(estimate, "orders").alias("payers_estimate"))
