"""What landing tables must hold before a load, and who owns a payer mail (rows made up for the test)."""

import pytest

from shoplake.plans import queries as Q
from shoplake.session import new_run_folder
from shoplake.sources.landing import LandingError, read_all, table_path, write_landing
from shoplake.specs import LANDING
from tests.landing_rows import landing_df


@pytest.fixture()
def tables(spark):
    return {name: landing_df(spark, name, [{}]) for name in LANDING}


def written(spark, tables, without=None):
    """A landing folder of ``tables``; ``without`` is a (table, column) to leave out."""
    folder = new_run_folder(spark, "landing")
    for name, df in tables.items():
        if without and without[0] == name:
            df.drop(without[1]).write.parquet(table_path(folder, name))
        else:
            write_landing({name: df}, folder)
    return folder


@pytest.mark.parametrize("table, column, needed", [
    ("payment_transactions", "amount", True), ("payment_transactions", "gateway", False),
    ("email_sends", "bounce_reason", False), ("payment_transactions", "email", False)])
def test_columns(spark, tables, table, column, needed):
    folder = written(spark, tables, (table, column))
    missing = [tuple(r) for r in Q.check_required_columns(spark, folder).collect()]
    assert missing == ([(table, column)] if needed else [])
    with pytest.raises(LandingError, match=column):
        Q.extract_landing_sources(spark, folder)


def test_empty_table_stops_the_extract_at_once(spark, tables):
    tables["customer_reviews"] = tables["customer_reviews"].limit(0)
    with pytest.raises(LandingError, match="customer_reviews"):
        Q.extract_landing_sources(spark, written(spark, tables))


def test_payer_mail_owners_and_key_map(spark, tables):
    tables["customers_master"] = landing_df(spark, "customers_master", [
        {"customer_id": "C2", "email": "Both@x.example"}, {"customer_id": "C1", "email": "both@x.example "},
        {"customer_id": "C3", "email": " "}, {"customer_id": None, "email": "no@x.example"}])
    tables["payment_transactions"] = landing_df(spark, "payment_transactions", [
        {"payment_id": "P1", "email": "BOTH@x.example"}, {"payment_id": "P2", "email": ""},
        {"payment_id": "P3", "email": "no@x.example"}, {"payment_id": "P4"}])
    folder = written(spark, tables)
    found = {r["payment_id"]: (r["payer_email"], r["holders"], r["customer_id"])
             for r in Q.payer_mail_owners(spark, folder).collect()}
    assert found == {"P1": ("both@x.example", 2, "C2"), "P2": ("", 1, "C3"),
                     "P3": ("no@x.example", 0, None), "P4": (None, 0, None)}
    known = spark.createDataFrame([("C3", 7)], "customer_id string, customer_pk long")
    keys = Q.assign_customer_keys(spark, folder, known)
    pairs = dict(map(tuple, keys.collect()))
    assert pairs["C3"] == 7 and sorted(pairs.values()) == [7, 8, 9]
    assert dict(map(tuple, Q.assign_customer_keys(spark, folder, keys).collect())) == pairs
    assert read_all(spark, folder).keys() == LANDING.keys()
