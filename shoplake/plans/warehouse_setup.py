"""Create an empty warehouse: one typed, empty Parquet table per table spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.specs import WAREHOUSE, WAREHOUSE_ORDER


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write every warehouse table empty, with its schema, under ``folder``.

    Returns one row per table: name, columns, natural key and surrogate key.
    A table that already exists in ``folder`` is an error: resetting means
    creating the warehouse in a new folder, never deleting one.
    """
    rows = []
    for name in WAREHOUSE_ORDER:
        spec = WAREHOUSE[name]
        spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(f"{folder}/{name}")
        rows.append((name, len(spec.columns), spec.natural_key, spec.surrogate_key))
    return spark.createDataFrame(
        rows, "table_name string, columns int, natural_key string, surrogate_key string"
    ).withColumn("folder", F.lit(folder))
