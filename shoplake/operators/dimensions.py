"""Product and calendar dimensions, and product keys on the facts.

Products are derived from the facts themselves: every product id seen in
loaded reviews, price snapshots and stock movements. The product dimension
adds a stable surrogate key and the first and last date the product was seen,
taken from the first source (in priority order) that holds it. The calendar
is generated from two bounds, so its size is known before it is built.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import greatest_key, number_rows
from shoplake.specs import WAREHOUSE

# Sources of product ids, in priority order, with the date column each offers.
PRODUCT_SOURCES = (("reviews", "review_date"), ("competitor_pricing", "snapshot_date"),
                   ("inventory_adjustments", "adjustment_date"))

DEFAULT_CALENDAR = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))


def _run_ts(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def product_sightings(facts: dict[str, DataFrame]) -> DataFrame:
    """(product_id, priority, source, seen_at) over the product facts at hand; null ids dropped."""
    parts = []
    for priority, (name, date_col) in enumerate(PRODUCT_SOURCES):
        if name not in facts:
            continue
        parts.append(facts[name].where(F.col("product_id").isNotNull()).select(
            "product_id", F.lit(priority).alias("priority"), F.lit(name).alias("source"),
            F.col(date_col).cast("timestamp_ntz").alias("seen_at")))
    return reduce(DataFrame.unionByName, parts)


def product_ids(facts: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null product ids of the three product facts (case and spaces matter)."""
    return product_sightings(facts).select("product_id").distinct()


def build_products(facts: dict[str, DataFrame], existing: DataFrame | None = None,
                   run_ts=None) -> DataFrame:
    """The products table: existing products unchanged, plus every new product id.

    Name, category, subcategory and brand stay null: no source carries them.
    """
    now = _run_ts(run_ts)
    ids = product_ids(facts)
    if existing is not None:
        ids = ids.join(existing.select("product_id"), "product_id", "left_anti")
    new = ids.select(
        "product_id", *[F.lit(None).cast("string").alias(c)
                        for c in ("product_name", "category", "subcategory", "brand")],
        now.alias("created_at"), now.alias("updated_at"))
    cols = WAREHOUSE["products"].columns
    return new.select(*cols) if existing is None else existing.select(*cols).unionByName(
        new.select(*cols))


def product_first_last_seen(facts: dict[str, DataFrame]) -> DataFrame:
    """Per product: the first source holding it, and the least and greatest date in that source only.

    Two partial aggregations: per (product, source) the date span, then per
    product the span of the highest-priority source.
    """
    per_source = (product_sightings(facts)
                  .groupBy("product_id", "priority", "source")
                  .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")))
    best = per_source.groupBy("product_id").agg(
        F.min(F.struct("priority", "source", "first_seen", "last_seen")).alias("b"))
    return best.select("product_id", F.col("b.source").alias("source"),
                       F.col("b.first_seen").alias("first_seen"),
                       F.col("b.last_seen").alias("last_seen"))


def build_dim_products(facts: dict[str, DataFrame], existing: DataFrame | None = None,
                       run_ts=None, keys: bool = True) -> DataFrame:
    """The product dimension: stable product_pk, null descriptive columns, first and last seen.

    Products already in ``existing`` keep their key; new ids continue after
    its greatest key. First and last seen are recomputed from the facts.
    """
    now = _run_ts(run_ts)
    seen = product_first_last_seen(facts)
    if existing is not None:
        known = existing.select("product_id", "product_pk", F.col("created_at").alias("_created"))
        seen = seen.join(known, "product_id", "left")
    if keys:
        seen = number_rows(seen, "product_id", "product_pk", greatest_key(existing, "product_pk"))
    else:
        seen = seen.withColumn("product_pk", F.lit(None).cast("long"))
    created = F.lit(None).cast("timestamp")
    if existing is not None:
        created = F.col("_created")
    return seen.select(
        "product_pk", "product_id",
        *[F.lit(None).cast("string").alias(c) for c in ("product_name", "category",
                                                          "subcategory", "brand")],
        "first_seen", "last_seen", F.coalesce(created, now).alias("created_at"),
        now.alias("updated_at")).select(*WAREHOUSE["dim_products"].columns)


def attach_product_keys(fact: DataFrame, dim_products: DataFrame, **join_opts) -> DataFrame:
    """Set product_pk on a fact from the dimension; rows without a match keep a null key."""
    lookup = dim_products.select("product_id", F.col("product_pk").alias("_pk"))
    out = lookup_join(fact.drop("product_pk"), lookup, "product_id", "left", **join_opts)
    return out.withColumn("product_pk", F.col("_pk")).drop("_pk").select(*fact.columns)


def build_dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0],
                   end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    The week is ISO (Monday first) while the year is the calendar year, so
    2023-01-01 is year 2023, week 52. Month and day names are English.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_pk"))
    d = F.col("date_pk")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"), F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"))
