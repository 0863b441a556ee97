"""Joins that stay balanced when one key holds a large share of the rows.

Facts meet dimensions on keys with very uneven popularity: a bulk-buying
account's mail is on a tenth of all payments, one product dominates reviews,
one campaign holds an eighth of all sends. In a plain shuffle join every row
of such a key lands in one task.

``lookup_join`` joins a many-rows side to a side with at most one row per key:

* rows whose key is null never meet a partner, so they bypass the join
  instead of piling into the one partition where nulls hash;
* keys holding at least ``hot_rows`` rows are found with one partial
  aggregation; there can be at most ``rows / hot_rows`` of them, so their list
  is broadcast. Their rows are spread over ``salt_buckets`` buckets by a hash
  of the row, and only the lookup rows of those keys are replicated once per
  bucket;
* all other keys join on (key, 0) as usual, which adaptive execution may turn
  into a broadcast join when the lookup side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALT_BUCKETS = 32


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Keys with at least ``hot_rows`` rows (at most ``rows / hot_rows`` of them), and ``_rows``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= hot_rows))


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left",
                hot_rows: int = DEFAULT_HOT_ROWS, salt_buckets: int = DEFAULT_SALT_BUCKETS,
                ) -> DataFrame:
    """Join ``facts`` to ``lookup`` (unique on ``keys``) with hot keys salted.

    ``how`` is 'left' (keep every fact row) or 'inner'. Facts with a null key
    are kept unmatched by a left join and dropped by an inner join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = facts.where(has_key)
    buckets = F.greatest(F.ceil(F.col("_rows") / hot_rows).cast("long"), F.lit(salt_buckets).cast("long"))
    hot = F.broadcast(hot_keys(keyed, keys, hot_rows).select(*keys, buckets.alias("_buckets")))

    # The salt is a hash of the row's identity: deterministic, so a recomputed
    # task sends every row to the same bucket again.
    identity = [c for c in ("source_file", "record_no") if c in facts.columns]
    if len(identity) < 2:
        identity = facts.columns
    row_hash = F.xxhash64(*[F.col(c) for c in identity])
    salted_facts = (keyed.join(hot, keys, "left")
                    .withColumn("_salt", F.coalesce(F.pmod(row_hash, F.col("_buckets")),
                                                     F.lit(0).cast("long")))
                    .drop("_buckets"))
    salted_lookup = (lookup.join(hot, keys, "left")
                     .select(*lookup.columns, F.explode(
                         F.sequence(F.lit(0).cast("long"),
                                    F.coalesce(F.col("_buckets"), F.lit(1)) - 1)).alias("_salt")))
    joined = salted_facts.join(salted_lookup, keys + ["_salt"], how).drop("_salt")
    if how == "inner":
        return joined
    extra = [f for f in lookup.schema.fields if f.name not in keys]
    unkeyed = facts.where(~has_key).select(
        *facts.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return joined.unionByName(unkeyed)


def pairs_within(rows: DataFrame, group: str, member: str, wanted: Column | None = None,
                 hot_rows: int = 10_000) -> DataFrame:
    """Pairs of rows of one group as ``a`` and ``b``, where ``a`` has the smaller ``member``.

    ``wanted`` is a further condition on both. A group of more than ``hot_rows`` rows is cut into
    blocks of about that size, and every two blocks meet in a place of their own, so no task has to
    pair a whole large group. ``rows`` should be cheap to read, as they are counted first.
    """
    # Few rows can make very many pairs, so the size of the rows must not decide how many tasks share them.
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // (10 * hot_rows))
    hot = hot_keys(rows, [group], hot_rows).select(
        group, F.ceil(F.col("_rows") / hot_rows).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    # A row goes to its own block's place with each other block.
    spread = rows.join(hot, group, "left").select(
        *rows.columns, F.pmod(F.xxhash64(member), blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    together = [F.col(f"a.{group}") == F.col(f"b.{group}"), F.col("a._own") == F.col("b._other"),
                F.col("a._other") == F.col("b._own"), F.col(f"a.{member}") < F.col(f"b.{member}")]
    if wanted is not None:
        together.append(wanted)
    return (spread.repartition(tasks, group, "_own", "_other").alias("a")
            .join(spread.repartition(tasks, group, "_other", "_own").alias("b"), together))
