"""The whole load: written tables, reruns, resumes and checks."""

import pytest
from pyspark.sql import functions as F
from shoplake.operators import loads as LD
from shoplake.plans.etl import EtlError, run_etl
from shoplake.session import new_run_folder
from shoplake.specs import WAREHOUSE_ORDER


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_failed_entities_do_not_stop_the_others_and_can_be_resumed(spark, sample, run, monkeypatch):
    warehouse = new_run_folder(spark, "warehouse")

    def broken(*args, **kwargs):
        raise ValueError("made up for the test: " + "x" * 600)

    with monkeypatch.context() as patch:
        patch.setattr(LD, "load_reviews", broken)
        patch.setattr(LD, "load_support_tickets", broken)
        with pytest.raises(EtlError, match="reviews: ValueError.*x{600}"):
            run_etl(spark, sample, warehouse, run_id="again", run_ts=run.run_ts)
    partial = type(run)(spark, warehouse, "again", run.run_ts)
    written = {r["entity"] for r in partial.table("audit").collect()}
    assert written == {"customers", "orders", "marketing_sends", "campaigns", "competitor_pricing",
                       "inventory_adjustments"}

    # A table whose write was cut short has files but no success marker.
    (run.table("support_tickets").limit(3).write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(partial.path("support_tickets")))
    resumed = run_etl(spark, sample, warehouse, run_id="again")
    for name in [*WAREHOUSE_ORDER, "audit", "rejects", "data_quality"]:
        a, b = resumed.table(name), run.table(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


@pytest.fixture(scope="module")
def run(spark, sample):
    return run_etl(spark, sample, new_run_folder(spark, "warehouse"))


def test_audit_balances(spark, run):
    audit = run.table("audit").collect()
    assert len(audit) == 8
    for r in audit:
        assert r["rows_read"] == r["rows_loaded"] + r["rows_rejected"] + r["rows_superseded"]
        assert r["rows_superseded"] >= 0
    views = [t.name for t in spark.catalog.listTables() if t.name.startswith("vw_")]
    assert len(views) == 8
    rejects = run.table("rejects").groupBy("entity").count()
    assert rejects.where(F.col("count") < 0).count() == 0


def test_missing_landing_table_stops_the_load(spark, tmp_path):
    with pytest.raises(Exception) as err:
        run_etl(spark, str(tmp_path), new_run_folder(spark, "warehouse"))
    assert "customers_master" in str(err.value)


def test_create_warehouse_writes_empty_typed_tables(spark):
    from shoplake.plans.warehouse_setup import create_warehouse
    from shoplake.specs import WAREHOUSE
    folder = new_run_folder(spark, "empty-warehouse")
    rows = create_warehouse(spark, folder).collect()
    assert len(rows) == 11
    for r in rows:
        table = spark.read.parquet(f"{folder}/{r['table_name']}")
        assert table.count() == 0
        assert [f.name for f in table.schema.fields] == WAREHOUSE[r["table_name"]].columns
    with pytest.raises(Exception):
        create_warehouse(spark, folder)
