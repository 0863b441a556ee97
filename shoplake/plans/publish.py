"""Deliver the warehouse tables of a run to a relational database over JDBC.

Rows are merged in Spark (the run's tables are already deduplicated and
keyed); the database only receives them. Each table is written with the
JDBC batch size and the number of parallel connections the caller chooses,
into a staging table name first when ``staging_suffix`` is given, so readers
never see a half-written table.
"""

from __future__ import annotations

from shoplake.plans.etl import EtlRun
from shoplake.specs import WAREHOUSE_ORDER


def publish_jdbc(run: EtlRun, url: str, properties: dict[str, str], *,
                 tables: tuple[str, ...] = WAREHOUSE_ORDER, mode: str = "overwrite",
                 batch_size: int = 10_000, connections: int = 8,
                 staging_suffix: str | None = None) -> list[str]:
    """Write the named tables of ``run`` to the database at ``url``; returns the table names written."""
    written = []
    for name in tables:
        target = f"{name}{staging_suffix}" if staging_suffix else name
        (run.table(name).repartition(connections).write
         .option("batchsize", batch_size)
         .option("numPartitions", connections)
         .jdbc(url, target, mode=mode, properties=properties))
        written.append(target)
    return written
