"""Landing tables: read with their declared schemas, and check them before a load.

A landing folder holds one Parquet table per export (``<name>.parquet``).
Reading applies the declared schema from :mod:`shoplake.specs`; a missing
table, a missing column or a column of another type is an error that names
every problem at once. Checking a schema reads only Parquet footers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplake.specs import LANDING, LOOKUPS, ONE_OF_COLUMNS, OPTIONAL_COLUMNS

DECLARED = LANDING | LOOKUPS


class LandingError(RuntimeError):
    """A landing table is missing, empty, or lacks declared columns."""


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, landing_dir: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(landing_dir, name))
    except AnalysisException:
        return None


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        have = {f.name: f.dataType for f in actual.fields}
        return all(f.name in have and _compatible(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _compatible(actual.elementType, declared.elementType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    if isinstance(declared, T.LongType):
        return isinstance(actual, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))
    return type(actual) is type(declared)


def schema_problems(name: str, schema: T.StructType | None,
                    all_columns: bool = False) -> list[tuple[str, str]]:
    """(column, problem) pairs for one landing table's schema; empty when it conforms.

    Columns that no load needs may be absent, unless ``all_columns`` asks for every declared one.
    """
    if schema is None:
        return [("*", "missing_table")]
    have = {f.name: f.dataType for f in schema.fields}
    optional = set() if all_columns else OPTIONAL_COLUMNS.get(name, set())
    problems = []
    for f in DECLARED[name].fields:
        if f.name not in have:
            if f.name not in optional:
                problems.append((f.name, "missing_column"))
        elif not _compatible(have[f.name], f.dataType):
            problems.append((f.name, "wrong_type"))
    group = ONE_OF_COLUMNS.get(name, ())
    if group and not all_columns and not any(c in have for c in group):
        problems.extend((c, "missing_column") for c in group)
    return problems


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns in declared order, adding absent optional ones as null."""
    have = set(df.columns)
    cols = []
    for f in DECLARED[name].fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landing table with its declared schema; raises LandingError when it does not conform."""
    df = _raw(spark, landing_dir, name)
    problems = schema_problems(name, None if df is None else df.schema)
    if problems:
        raise LandingError(f"{name}: " + ", ".join(f"{c} ({p})" for c, p in problems))
    return conform(name, df)


def read_all(spark: SparkSession, landing_dir: str,
             names: tuple[str, ...] | None = None, all_columns: bool = False) -> dict[str, DataFrame]:
    """All (or the named) landing tables; every problem of every table is reported together."""
    names = names or tuple(LANDING)
    frames, problems = {}, []
    for name in names:
        df = _raw(spark, landing_dir, name)
        found = schema_problems(name, None if df is None else df.schema, all_columns)
        if found:
            problems.extend(f"{name}.{c} ({p})" for c, p in found)
        else:
            frames[name] = conform(name, df)
    if problems:
        raise LandingError("landing tables do not conform: " + ", ".join(problems))
    return frames


def required_columns_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per missing required column (source, column_name); reads schemas only."""
    rows = []
    for name in LANDING:
        df = _raw(spark, landing_dir, name)
        if df is None:
            rows.extend((name, f.name) for f in LANDING[name].fields
                        if f.name not in OPTIONAL_COLUMNS.get(name, set()))
            continue
        rows.extend((name, c) for c, p in schema_problems(name, df.schema) if p == "missing_column")
    return spark.createDataFrame(rows, "source string, column_name string")


def require_columns(spark: SparkSession, landing_dir: str) -> None:
    """Stop with an error listing every missing required column of every landing table."""
    missing = []
    for name in LANDING:
        df = _raw(spark, landing_dir, name)
        if df is None:
            missing.append(f"{name} (missing table)")
            continue
        missing.extend(f"{name}.{c}" for c, p in schema_problems(name, df.schema)
                       if p == "missing_column")
    if missing:
        raise LandingError("missing required columns: " + ", ".join(missing))


def _count_or_zero(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    df = _raw(spark, landing_dir, name)
    if df is None:
        return spark.createDataFrame([(name, 0)], "source string, rows long")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")


def source_sizes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count (repeats included) of each landing table; a missing table counts 0 rows."""
    parts = [_count_or_zero(spark, landing_dir, n) for n in LANDING]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("source", "rows", (F.col("rows") > 0).alias("passed"))


def require_not_empty(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stop with an error naming every missing or empty landing table; else return the sizes."""
    sizes = source_sizes(spark, landing_dir)
    failed = [r["source"] for r in sizes.filter(~F.col("passed")).select("source").collect()]
    if failed:
        raise LandingError("empty or missing landing tables: " + ", ".join(sorted(failed)))
    return sizes


def landing_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table: rows, distinct records, files and the landing time span.

    Applies each declared schema; a missing table, a missing column (optional ones included) and
    an empty table stop the run before anything is returned.
    """
    frames = read_all(spark, landing_dir, all_columns=True)
    require_not_empty(spark, landing_dir)
    parts = []
    for name, df in frames.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file", "record_no").alias("distinct_records"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        ).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


def write_landing(frames: dict[str, DataFrame], landing_dir: str) -> str:
    """Write tables, by name, as a new landing folder that a load can read; returns the folder."""
    for name, df in frames.items():
        conform(name, df).write.parquet(table_path(landing_dir, name))
    return landing_dir

