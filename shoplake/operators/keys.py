"""Surrogate keys that never change.

New natural keys get ``greatest existing key + rank`` where rank is the key's
position in plain string order among the new keys. The rank is computed
without a single-partition window: the rows are range-partitioned by key, each
range is numbered locally, and a tiny table of per-range counts gives every
range its offset. The rows are written once with their number, to the shared
checkpoint folder, and read back: nothing before them is computed again, and all
uses see the same rows even when a stage is recomputed after a lost executor. The
resulting keys depend only on the data, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize


def number_rows(rows: DataFrame, key: str, key_col: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """``rows`` with ``key_col``: ``start + 1, start + 2, ...`` in the order of their unique ``key``.

    Rows whose ``key_col`` is already set keep it. The rows are computed and written once; later
    steps read them back.
    """
    if key_col not in rows.columns:
        rows = rows.withColumn(key_col, F.lit(None).cast("long"))
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # New keys come first, so that their ranks have no gaps.
    order = [F.col(key_col).isNotNull(), F.col(key)]
    placed = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    # One row per range partition: a bounded table, so a single-partition
    # running sum and a broadcast are safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_id") - F.shiftleft("_part", 33) + (start + 1)
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(key_col, F.coalesce(F.col(key_col), rank.cast("long"))).select(*rows.columns))


def greatest_key(table: DataFrame | None, key_col: str) -> int:
    return 0 if table is None else int(table.agg(F.max(key_col)).first()[0] or 0)


def rank_keys(new_keys: DataFrame, key: str, key_col: str, start: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` as ``start + 1, start + 2, ...`` in key order."""
    ids = new_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return number_rows(ids, key, key_col, start, partitions)


def extend_key_map(keys_seen: DataFrame, key: str, key_col: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Key map (key, key_col) for every key in ``keys_seen``.

    Keys already in ``existing`` keep their value; the others continue after
    its greatest key (after 0 when there is none).
    """
    seen = keys_seen.select(key).where(F.col(key).isNotNull()).distinct()
    if existing is None:
        return rank_keys(seen, key, key_col, 0)
    kept = existing.select(key, key_col).join(seen, key, "left_semi")
    new = seen.join(existing.select(key), key, "left_anti")
    return kept.unionByName(rank_keys(new, key, key_col, greatest_key(existing, key_col)))
