"""The full warehouse load: landing folder in, warehouse tables, rejects, audit and checks out.

Layout under a warehouse folder::

    runs/<run_id>/<table>      one Parquet folder per table, rejects, audit, checks
    manifest                   run_id, step ('started', 'failed:<entity>' or 'complete'), run_ts

A run never writes into a folder another run reads: it reads the previous
complete run's tables and writes a new run folder, and only the final
``complete`` manifest row makes the new version current. A stopped run is
resumed by running it again with the same ``run_id``: tables whose write
committed are read back instead of recomputed, and every key and value
is a function of the data and the run's recorded timestamp, so the resumed
run writes exactly what an uninterrupted one would. Where an entity failed,
the tables that were built without it are built again.

Each landing table is cleaned and written once; its table, rejects, quarantine and counts
come from those rows. Shared intermediate results (the chosen customer rows, the product facts
before product keys) are written once as staging tables and read back, which
cuts the lineage every later table would otherwise recompute. Steps that don't need each other
run at the same time, as few of them keep all cores busy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.operators import loads as LD
from shoplake.operators import quality as Q
from shoplake.plans import queries as QS
from shoplake.plans.load_plan import WarehouseLoad
from shoplake.sources import landing as SRC
from shoplake.specs import ENTITY_SOURCE, WAREHOUSE_ORDER

#: Product facts: name of the load without product keys, its staging table, the keyed load.
PRODUCT_FACTS = {
    "reviews": ("reviews_unkeyed", "_staging_reviews", "reviews"),
    "competitor_pricing": ("prices_unkeyed", "_staging_competitor_pricing", "prices"),
    "inventory_adjustments": ("inventory_unkeyed", "_staging_inventory_adjustments", "inventory"),
}


#: How many steps of a run may work at the same time.
STEPS_AT_ONCE = 4


class EtlError(RuntimeError):
    """One or more entities failed; the audit of the run was still written."""


@dataclass
class EtlRun:
    """A finished (or failed) run: where its tables are and what it wrote."""

    spark: SparkSession
    warehouse_dir: str
    run_id: str
    run_ts: dt.datetime
    failed: dict[str, str] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.warehouse_dir}/runs/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_ORDER}


def _manifest_path(warehouse_dir: str) -> str:
    return f"{warehouse_dir}/manifest"


def read_manifest(spark: SparkSession, warehouse_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_manifest_path(warehouse_dir))
    except AnalysisException:
        return None


def _record(spark: SparkSession, warehouse_dir: str, run_id: str, run_ts: dt.datetime,
            step: str) -> None:
    row = spark.createDataFrame([(run_id, step, run_ts, dt.datetime.now(dt.timezone.utc)
                                  .replace(tzinfo=None))],
                                "run_id string, step string, run_ts timestamp, recorded_at timestamp")
    row.coalesce(1).write.mode("append").parquet(_manifest_path(warehouse_dir))


def latest_complete_run(spark: SparkSession, warehouse_dir: str) -> EtlRun | None:
    """The most recent run whose every step finished, or None for an empty warehouse."""
    manifest = read_manifest(spark, warehouse_dir)
    if manifest is None:
        return None
    last = (manifest.where(F.col("step") == "complete").orderBy(F.col("recorded_at").desc())
            .select("run_id", "run_ts").first())
    if last is None:
        return None
    return EtlRun(spark, warehouse_dir, last["run_id"], last["run_ts"])


def _run_state(spark: SparkSession, warehouse_dir: str, run_id: str) -> tuple[set[str], object]:
    """Manifest steps of a run ('started', 'complete') and its recorded timestamp."""
    manifest = read_manifest(spark, warehouse_dir)
    if manifest is None:
        return set(), None
    rows = manifest.where(F.col("run_id") == run_id).select("step", "run_ts").collect()
    return {r["step"] for r in rows}, (rows[0]["run_ts"] if rows else None)


def _written(run: "EtlRun", name: str) -> bool:
    """True when a step's table was committed: its folder holds the writer's success marker."""
    jvm = run.spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{run.path(name)}/_SUCCESS")
    return marker.getFileSystem(run.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _built_without(failed: set[str]) -> set[str]:
    """Tables that an attempt wrote without the rows of its failed entities."""
    if not failed:
        return set()
    shared = {"rejects", "audit"}
    return shared | {"products", "dim_products", *PRODUCT_FACTS} if failed & set(PRODUCT_FACTS) else shared


def run_etl(spark: SparkSession, landing_dir: str, warehouse_dir: str, *,
            run_id: str | None = None, run_ts: dt.datetime | None = None,
            stop_after: str | None = None) -> EtlRun:
    """Load a landing folder into the warehouse, on top of its latest complete version.

    Returns the run. Raises :class:`EtlError` at the end when an entity
    failed (the others are written, and so is the audit). ``stop_after``
    names a step after which the run stops early, as an interrupted job would.
    """
    SRC.require_columns(spark, landing_dir)
    SRC.require_not_empty(spark, landing_dir)
    run_id = run_id or uuid.uuid4().hex
    state, recorded_ts = _run_state(spark, warehouse_dir, run_id)
    if "complete" in state:
        return EtlRun(spark, warehouse_dir, run_id, recorded_ts)
    run_ts = recorded_ts or run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = EtlRun(spark, warehouse_dir, run_id, run_ts)
    if "started" not in state:
        _record(spark, warehouse_dir, run_id, run_ts, "started")
    previous = latest_complete_run(spark, warehouse_dir)
    existing = previous.tables() if previous is not None else None
    w = WarehouseLoad(spark, landing_dir, keys=True, run_ts=run_ts, existing=existing, write_cleaned=True)

    redo = _built_without({s.removeprefix("failed:") for s in state if s.startswith("failed:")})

    class Stop(Exception):
        pass

    def step(name: str, build) -> DataFrame:
        """Write ``build()`` as table ``name`` once per run and return it read back.

        A resumed run skips tables that were committed, unless they lack an entity that failed.
        """
        if name in redo or not _written(run, name):
            build().write.mode("overwrite").parquet(run.path(name))
            redo.discard(name)
        if stop_after == name:
            raise Stop(name)
        return run.table(name)

    def together(*builds: Callable[[], object]) -> None:
        """Run steps that don't need each other at once; in order if the run is to stop at one of them."""
        if stop_after:
            for build in builds:
                build()
            return
        with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
            for done in [pool.submit(inheritable_thread_target(spark)(build)) for build in builds]:
                done.result()

    recording = Lock()

    def guarded(entity: str, build) -> None:
        """Run ``build``; a failure is kept for the end, so that the other entities go on."""
        try:
            build()
        except Stop:
            raise
        except Exception as exc:
            run.failed[entity] = f"{type(exc).__name__}: {exc}"
            with recording:
                _record(spark, warehouse_dir, run_id, run_ts, f"failed:{entity}")

    def stage(attr: str, staging: str) -> None:
        load = getattr(w, attr)
        staged = step(staging, lambda: load.table)
        w.replace(attr, LD.EntityLoad(load.entity, staged, load.new, load.chosen,
                                      load.rejects, load.superseded, load.records))

    try:
        customers = w.customers
        table = step("customers", lambda: customers.table)
        chosen = step("_staging_customers", lambda: customers.chosen.select(
            "customer_id", "email", "customer_pk", "landed_at", "source_file", "record_no"))
        w.replace("customers", LD.EntityLoad("customers", table, customers.new, chosen,
                                             customers.rejects, customers.superseded,
                                             customers.records))

        def orders() -> None:
            guarded("orders", lambda: step("orders", lambda: w.orders.table))
            if "orders" not in run.failed:
                step("quarantine_payments", lambda: w.quarantine)

        together(
            orders,
            *[partial(guarded, name, lambda n=name, a=attr: step(n, lambda: getattr(w, a).table))
              for name, attr in (("support_tickets", "tickets"), ("marketing_sends", "sends"),
                                 ("campaigns", "campaigns"))],
            *[partial(guarded, name, partial(stage, attr, staging))
              for name, (attr, staging, _) in PRODUCT_FACTS.items()])
        w.left_out = set(run.failed)
        if w.product_facts:
            together(lambda: step("products", lambda: w.products),
                     lambda: w.replace("dim_products", step("dim_products", lambda: w.dim_products)))
        together(*[partial(guarded, name, lambda n=name: step(n, lambda: getattr(w, PRODUCT_FACTS[n][2]).table))
                   for name in w.product_facts],
                 lambda: step("dim_date", lambda: w.dim_date))
        ok = [e for e in ENTITY_SOURCE if e not in run.failed]
        step("rejects", lambda: reduce(DataFrame.unionByName, [
            w.entity(e, keyed=False).rejects.select(F.lit(e).alias("entity"), "*") for e in ok]))
        step("audit", lambda: audit_from_written(run, previous, w, ok))
        if not run.failed:
            together(lambda: step("foreign_key_violations", lambda: Q.foreign_key_violations(run.tables())),
                     lambda: step("key_violations", lambda: Q.key_violations(run.tables())))
            step("data_quality", lambda: QS.quality_checks_of(
                run.tables(), run.table("foreign_key_violations"), run.table("key_violations")))
            register_views(run)
            _record(spark, warehouse_dir, run_id, run_ts, "complete")
    except Stop:
        return run
    if run.failed:
        raise EtlError("entities failed: " + "; ".join(f"{k}: {v}" for k, v in run.failed.items()))
    return run


def audit_from_written(run: EtlRun, previous: EtlRun | None, w: WarehouseLoad,
                       entities: list[str]) -> DataFrame:
    """Per entity: records read, loaded, rejected and superseded, from the written tables.

    Loaded rows are the table's growth over the previous version (loads only
    insert or update), rejected rows come from the written rejects, and the
    records read are the distinct landing records; superseded is the rest.
    """
    parts = []
    for entity in entities:
        before = 0 if previous is None else previous.table(entity).count()
        parts.append(w.entity(entity, keyed=False).records.agg(F.count(F.lit(1)).alias("rows_read"))
                     .select(F.lit(entity).alias("entity"), "rows_read",
                             F.lit(run.table(entity).count() - before).cast("long")
                             .alias("rows_loaded")))
    counts = reduce(DataFrame.unionByName, parts)
    rejected = run.table("rejects").groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows_rejected"))
    return (counts.join(rejected, "entity", "left")
            .select("entity", "rows_read", "rows_loaded",
                    F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long")
                    .alias("rows_rejected"))
            .withColumn("rows_superseded", F.col("rows_read") - F.col("rows_loaded")
                        - F.col("rows_rejected")))


def register_views(run: EtlRun) -> None:
    """Register the analytical views over a run's written tables."""
    from shoplake.operators import analytics as A
    t = run.tables()
    views = {
        "vw_sales_by_customer": A.vw_sales_by_customer(t["orders"], t["customers"]),
        "vw_sales_by_country": A.vw_sales_by_country(t["orders"], t["customers"]),
        "vw_avg_ticket": A.vw_avg_ticket(t["orders"]),
        "vw_sales_by_date": A.vw_sales_by_date(t["orders"], t["dim_date"]),
        "vw_reviews_by_product": A.vw_reviews_by_product(t["products"], t["reviews"]),
        "vw_competitors_by_product": A.vw_competitors_by_product(t["products"],
                                                                 t["competitor_pricing"]),
        "vw_inventory_by_product": A.vw_inventory_by_product(t["products"],
                                                             t["inventory_adjustments"]),
        "vw_marketing_performance": A.vw_marketing_performance(t["marketing_sends"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    t["customers"].drop("created_at", "updated_at").createOrReplaceTempView("dim_customers")
    t["products"].drop("created_at", "updated_at").createOrReplaceTempView("products_view")


def row_counts(run: EtlRun) -> DataFrame:
    """Row count of every warehouse table of a run (from Parquet metadata where possible)."""
    parts = [run.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in WAREHOUSE_ORDER]
    return reduce(DataFrame.unionByName, parts)
