"""Landing order, repeated records and keep-first selection.

Landing order is ascending ``landed_at``, ``source_file``, ``record_no``.
Rows equal in (``source_file``, ``record_no``) are copies of one record (a
chunk of a file read twice), so every job counts such rows once.

Keep-first is an aggregation, not a window: ``min`` of a struct whose leading
fields are the ordering columns picks the first row per key, and Spark computes
it with a map-side partial aggregate. A key that holds a third of all rows is
reduced inside each input task before the shuffle, so no single task receives
the hot key's rows; a ``row_number`` window would sort them all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ["source_file", "record_no"]
LANDING_ORDER = ["landed_at", "source_file", "record_no"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (source_file, record_no): drops re-read copies."""
    return df.dropDuplicates(RECORD)


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str] | None = None,
               last: bool = False) -> DataFrame:
    """The first row per key in ``order`` (landing order by default); ``last=True`` keeps the last.

    Ties on the full order are copies of one record, which are equal.
    Returns the input's columns, one row per distinct key.
    """
    order = order or LANDING_ORDER
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      F.struct(*payload).alias("_row"))
    pick = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*keys).agg(pick.alias("_pick"))
            .select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in payload]))


def customer_batch_order() -> list[Column]:
    """Order for customer upserts: the last batch wins, and in it the least record_no.

    Taken with ``keep_first(..., last=True)``: latest ``landed_at`` and
    ``source_file``, then the smallest ``record_no`` (negated).
    """
    return [F.col("landed_at"), F.col("source_file"), -F.col("record_no")]


def not_chosen(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records whose (source_file, record_no) is not among the chosen rows' records."""
    return records.join(chosen.select(*RECORD), RECORD, "left_anti")
