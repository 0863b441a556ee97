"""Data-quality checks over warehouse tables and landing records.

Relational checks use anti joins on non-null keys (balanced shuffles), with
the three-valued ``NOT IN`` meaning reproduced where a check promises it: a
null on the outer side is reported only when the inner side is empty, and a
null on the inner side hides every row. Both conditions are computed as
two numbers (the inner side's size and null count) fetched before the anti
join; no rows are collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import cleaning as C
from shoplake.operators.records import distinct_records
from shoplake.specs import DATE_COLUMNS, WAREHOUSE


def not_in(outer: DataFrame, col: str, inner: DataFrame, inner_col: str) -> DataFrame:
    """Rows of ``outer`` whose ``col`` is NOT IN ``inner.inner_col`` (SQL three-valued meaning)."""
    inner_keys = inner.select(F.col(inner_col).alias("_k"))
    # Two numbers about the inner side decide the null cases.
    size, nulls = inner_keys.agg(F.count(F.lit(1)),
                                 F.count_if(F.col("_k").isNull())).first()
    if nulls:
        return outer.where(F.lit(False))
    if size == 0:
        return outer
    # Keys are compared once each; rows are only looked at for keys that are absent.
    absent = (outer.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
              .join(inner_keys.distinct(), "_k", "left_anti"))
    return outer.join(absent, outer[col] == F.col("_k"), "left_semi")


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return not_in(orders, "customer_pk", customers, "customer_pk")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return not_in(customers, "customer_pk", orders, "customer_pk")


def negative_amounts(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("total_amount") < 0)


def duplicate_emails(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("email").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def null_critical_fields(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNull() | F.col("total_amount").isNull())


def orphan_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return not_in(reviews.select("product_id").distinct(), "product_id", products, "product_id")


def orphan_review_product_keys(reviews: DataFrame, dim_products: DataFrame) -> DataFrame:
    keys = reviews.select("product_pk").where(F.col("product_pk").isNotNull()).distinct()
    return keys.join(dim_products.select("product_pk"), "product_pk", "left_anti")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference: rows whose non-null key has no parent row (zero counts listed)."""
    parts = []
    for name in ("orders", "reviews", "support_tickets", "marketing_sends", "competitor_pricing",
                 "inventory_adjustments", "campaigns"):
        spec = WAREHOUSE[name]
        for col, parent, parent_col in spec.references:
            child = (tables[name].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
                     .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows")))
            keys = tables[parent].select(F.col(parent_col).alias("_k"))
            missing = child.join(keys, "_k", "left_anti")
            parts.append(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


KEY_COLUMNS = (
    ("customers", "customer_id"), ("orders", "order_id"), ("reviews", "review_id"),
    ("competitor_pricing", "snapshot_id"), ("support_tickets", "ticket_id"),
    ("marketing_sends", "send_id"), ("campaigns", "campaign_id"),
    ("inventory_adjustments", "adjustment_id"), ("products", "product_id"),
    ("dim_products", "product_id"), ("dim_date", "date_pk"),
    ("customers", "customer_pk"), ("orders", "order_pk"), ("reviews", "review_pk"),
    ("competitor_pricing", "pricing_pk"), ("support_tickets", "ticket_pk"),
    ("marketing_sends", "send_pk"), ("campaigns", "campaign_pk"),
    ("inventory_adjustments", "inv_pk"), ("dim_products", "product_pk"),
)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary, unique and not-null rules per key column: duplicated values and null rows."""
    parts = []
    for name, col in KEY_COLUMNS:
        per_value = tables[name].groupBy(F.col(col).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(per_value.agg(
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("duplicate_values"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("null_rows"),
        ).select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                 "duplicate_values", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit(name).alias("check_name"), "findings")


def data_quality_report(checks: dict[str, DataFrame], fk: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per check with its number of findings (zero counts included)."""
    parts = [count_rows(name, df) for name, df in checks.items()]
    parts.append(fk.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("findings"))
                 .select(F.lit("foreign_key_violations").alias("check_name"), "findings"))
    parts.append(keys.agg(F.coalesce(F.sum(F.col("duplicate_values") + F.col("null_rows")),
                                     F.lit(0)).cast("long").alias("findings"))
                 .select(F.lit("key_violations").alias("check_name"), "findings"))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- landing-level checks

def date_format_profile(landing: dict[str, DataFrame]) -> DataFrame:
    """Per landing date column: records in each accepted shape, unparseable, or null."""
    parts = []
    for table, cols in DATE_COLUMNS.items():
        recs = distinct_records(landing[table].select("source_file", "record_no", *cols))
        parsed = C.with_timestamps(recs, {f"_p{i}": c for i, c in enumerate(cols)})
        stacked = parsed.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"),
                     F.col(f"_p{i}").alias("ts")) for i, c in enumerate(cols)])).alias("v"))
        fmt = (F.when(F.col("v.text").isNull(), F.lit("null"))
               .when(F.col("v.ts").isNull(), F.lit("unparseable"))
               .otherwise(C.date_format_of(F.col("v.text"))))
        parts.append(stacked.groupBy(F.col("v.column_name").alias("column_name"),
                                     fmt.alias("format"))
                     .agg(F.count(F.lit(1)).alias("values"))
                     .select(F.lit(table).alias("table_name"), "column_name", "format", "values"))
    return reduce(DataFrame.unionByName, parts)


def conform_order_types(payments: DataFrame) -> DataFrame:
    """Payment values that cannot fit the orders table's typed, length-limited columns."""
    recs = distinct_records(payments)
    rules = [("transaction_id", C.too_long("transaction_id", 100), "too_long"),
             ("status", C.too_long("status", 50), "too_long"),
             ("currency", C.too_long("currency", 10), "too_long"),
             ("amount", C.money_overflows("amount"), "overflow")]
    found = recs.select("source_file", "record_no", "payment_id", F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem")))
        for field, cond, problem in rules])).alias("r"))
    return found.where(F.col("r").isNotNull()).select(
        "source_file", "record_no", F.col("r.field").alias("field"), "payment_id",
        F.col("r.problem").alias("problem"))
