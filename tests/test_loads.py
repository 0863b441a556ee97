"""Load rules on small hand-built landing rows (all names and mails are made up)."""

import datetime as dt
from functools import partial


from shoplake.operators import loads as LD
from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import rank_keys
from shoplake.operators.quality import not_in
from shoplake.session import materialize
from tests.landing_rows import landing_df

FEB = dt.datetime(2024, 2, 1, 2, 0)
MAR = dt.datetime(2024, 3, 1, 2, 0)


def customers_rows():
    return [
        # first file: C1 twice (the first copy has no mail), C2, a null id, a re-read copy
        {"customer_id": "C1", "email": None, "name": "Uno", "source_file": "f1", "record_no": 0,
         "landed_at": FEB},
        {"customer_id": "C1", "email": " UNO@X.EXAMPLE ", "name": "Uno", "source_file": "f1",
         "record_no": 1, "landed_at": FEB, "address": ("s", "c", "st", " MX ")},
        {"customer_id": "C2", "email": "shared@x.example", "name": "Dos", "source_file": "f1",
         "record_no": 2, "landed_at": FEB, "preferred_language": " PT-BR "},
        {"customer_id": "C2", "email": "shared@x.example", "name": "Dos", "source_file": "f1",
         "record_no": 2, "landed_at": FEB, "preferred_language": " PT-BR "},
        {"customer_id": None, "email": "nobody@x.example", "source_file": "f1", "record_no": 3,
         "landed_at": FEB},
        {"customer_id": "C3", "email": "  ", "name": "Tres", "source_file": "f1", "record_no": 4,
         "landed_at": FEB},
        # second file: C1 changes mail and loses its name; C4 shares C2's mail
        {"customer_id": "C1", "email": "uno2@x.example", "name": None, "source_file": "f2",
         "record_no": 0, "landed_at": MAR},
        {"customer_id": "C4", "email": "SHARED@x.example", "name": "Cuatro", "source_file": "f2",
         "record_no": 1, "landed_at": MAR},
    ]


def test_customer_keep_last_batch_and_reasons(spark):
    load = LD.load_customers(landing_df(spark, "customers_master", customers_rows()))
    got = {r["customer_id"]: r for r in load.table.collect()}
    assert set(got) == {"C1", "C2", "C3", "C4"}
    assert got["C1"]["email"] == "uno2@x.example" and got["C1"]["full_name"] is None
    assert got["C3"]["email"] == ""
    assert got["C2"]["language"] == "pt-br"
    assert sorted(r["customer_pk"] for r in got.values()) == [1, 2, 3, 4]
    assert got["C1"]["customer_pk"] == 1 and got["C4"]["customer_pk"] == 4
    reasons = sorted((str(r["natural_key"]), r["reason"]) for r in load.rejects.collect())
    assert reasons == [("C1", "null_email"), ("None", "null_key")]
    assert load.records.count() == 7
    assert load.superseded.count() == 7 - 4 - 2


def test_customer_upsert_keeps_keys_and_refreshes_changed_rows(spark):
    first = LD.load_customers(landing_df(spark, "customers_master", customers_rows()),
                              run_ts=dt.datetime(2024, 1, 1))
    existing = spark.createDataFrame(first.table.collect(), first.table.schema)
    batch = landing_df(spark, "customers_master", [
        {"customer_id": "C2", "email": "shared@x.example", "name": "Dos", "source_file": "f3",
         "record_no": 0, "preferred_language": "pt-br"},
        {"customer_id": "C4", "email": "new@x.example", "name": "Cuatro", "source_file": "f3",
         "record_no": 1},
        {"customer_id": "C0", "email": "cero@x.example", "source_file": "f3", "record_no": 2},
    ])
    second = LD.load_customers(batch, existing=existing, run_ts=dt.datetime(2024, 6, 1))
    got = {r["customer_id"]: r for r in second.table.collect()}
    before = {r["customer_id"]: r for r in existing.collect()}
    assert set(got) == {"C0", "C1", "C2", "C3", "C4"}
    for cid in ("C1", "C2", "C3", "C4"):
        assert got[cid]["customer_pk"] == before[cid]["customer_pk"]
        assert got[cid]["created_at"] == before[cid]["created_at"]
    assert got["C0"]["customer_pk"] == 5
    assert got["C2"]["updated_at"] == before["C2"]["updated_at"]
    assert got["C4"]["updated_at"] == dt.datetime(2024, 6, 1)
    assert got["C4"]["email"] == "new@x.example"


def test_orders_match_first_customer_and_account_for_every_record(spark):
    customers = LD.load_customers(landing_df(spark, "customers_master", customers_rows()))
    payments = landing_df(spark, "payment_transactions", [
        {"payment_id": "P1", "transaction_id": "T1", "amount": "10.005", "paypal_email": " ",
         "email": "uno2@x.example", "payment_date": "2024-01-05"},
        {"payment_id": "P2", "transaction_id": "T2", "amount": "5", "email": " Shared@X.example"},
        {"payment_id": "P3", "transaction_id": "T2", "amount": "6", "email": "shared@x.example",
         "status": "completed"},
        {"payment_id": "P4", "transaction_id": None, "amount": "1", "email": "uno2@x.example"},
        {"payment_id": "P5", "transaction_id": "T5", "amount": "abc", "email": "uno2@x.example"},
        {"payment_id": "P6", "transaction_id": "T6", "amount": "1", "email": None},
        {"payment_id": "P7", "transaction_id": "T7", "amount": "1", "email": "ghost@x.example"},
        {"payment_id": "P8", "transaction_id": "T8", "amount": "1", "email": "uno2@x.example",
         "currency": "X" * 11},
        {"payment_id": "P9", "transaction_id": "T9", "amount": "98765432109.99",
         "email": "uno2@x.example"},
        {"payment_id": "P10", "transaction_id": "T10", "amount": "-3.50",
         "paypal_email": "UNO2@x.example ", "payment_date": "31/02/2024"},
    ])
    load, quarantine = LD.load_orders(payments, customers.chosen)
    orders = {r["order_id"]: r for r in load.table.collect()}
    assert set(orders) == {"T1", "T2", "T10"}
    assert orders["T1"]["customer_id"] == "C3"  # a blank wallet mail matches the blank mail
    assert orders["T2"]["customer_id"] == "C2" and str(orders["T2"]["total_amount"]) == "5.00"
    assert orders["T10"]["order_date"] is None and str(orders["T10"]["total_amount"]) == "-3.50"
    reasons = {r["payment_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"P3": "already_present", "P4": "null_order_id",
                       "P5": "bad_amount", "P6": "no_email", "P7": "unknown_customer",
                       "P8": "too_long", "P9": "bad_amount"}
    assert load.table.count() + quarantine.count() == payments.count()


def test_lookup_join_salting_matches_plain_join(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(200)]
                                  + [(999, None)], "id long, k string")
    dim = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v long")
    salted = lookup_join(facts, dim, "k", "left", hot_rows=10, salt_buckets=8)
    plain = facts.join(dim, "k", "left").select("id", "k", "v")
    assert sorted(salted.select("id", "k", "v").collect()) == sorted(plain.collect())
    inner = lookup_join(facts, dim, "k", "inner", hot_rows=10, salt_buckets=8)
    assert inner.count() == facts.join(dim, "k").count()


def test_rank_keys_do_not_depend_on_partitioning(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(500)] + [(None,), ("id0001",)],
                                "k string")
    a = sorted(rank_keys(ids, "k", "pk", start=10, partitions=1).collect())
    b = sorted(rank_keys(ids.repartition(7), "k", "pk", start=10, partitions=5).collect())
    assert a == b
    assert [r["pk"] for r in a] == list(range(11, 511))


def test_not_in_three_valued(spark):
    outer = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    inner = spark.createDataFrame([(1,)], "k long")
    assert sorted(r[0] for r in not_in(outer, "k", inner, "k").collect()) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert not_in(outer, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k long")
    assert not_in(outer, "k", empty, "k").count() == 3


def test_facts_of_unknown_customers_are_rejected(spark):
    customers = LD.load_customers(landing_df(spark, "customers_master", customers_rows()))
    keys = customers.table.select("customer_id", "customer_pk")
    reviews = landing_df(spark, "customer_reviews", [
        {"review_id": "R1", "customer_id": "C1", "product_id": "P1", "rating": 5},
        {"review_id": "R1", "customer_id": "C1", "product_id": "P1", "rating": 1,
         "source_file": "later", "landed_at": MAR},
        {"review_id": "R2", "customer_id": "nobody", "rating": 3},
        {"review_id": None, "customer_id": "C1"},
        {"review_id": "R3", "customer_id": None},
    ])
    load = LD.load_reviews(reviews, keys)
    rows = load.table.collect()
    assert [(r["review_id"], str(r["rating"])) for r in rows] == [("R1", "5.0")]
    reasons = sorted((str(r["natural_key"]), r["reason"]) for r in load.rejects.collect())
    assert reasons == [("None", "null_key"), ("R2", "unknown_customer"),
                       ("R3", "unknown_customer")]
    assert load.superseded.count() == 1


def test_later_load_matches_payers_of_earlier_customers(spark):
    first = LD.load_customers(landing_df(spark, "customers_master", customers_rows()),
                              run_ts=dt.datetime(2024, 1, 1))
    table = spark.createDataFrame(first.table.collect(), first.table.schema)
    batch = landing_df(spark, "customers_master", [
        {"customer_id": "C9", "email": "nine@x.example", "source_file": "f9", "record_no": 0}])
    second = LD.load_customers(batch, existing=table, run_ts=dt.datetime(2024, 6, 1))
    payments = landing_df(spark, "payment_transactions", [
        {"payment_id": "P1", "transaction_id": "T1", "amount": "1", "email": "nine@x.example"},
        {"payment_id": "P2", "transaction_id": "T2", "amount": "2", "email": "shared@x.example"},
        {"payment_id": "P3", "transaction_id": "T3", "amount": "3", "email": "uno2@x.example"}])
    load, quarantine = LD.load_orders(payments, second.chosen, customers_table=second.table)
    owners = {r["order_id"]: r["customer_id"] for r in load.table.collect()}
    # the shared mail goes to the lowest existing key among earlier customers (C2 before C4)
    assert owners == {"T1": "C9", "T2": "C2", "T3": "C1"}
    assert quarantine.count() == 0


def test_a_staged_load_matches_customers_once(spark):
    customers = spark.createDataFrame([("C1", 1)], "customer_id string, customer_pk long")
    rows = [{"customer_id": "C1"}, {"customer_id": "C2"}, {"customer_id": None}]
    stage = partial(materialize, purpose="cleaned")
    for table, key, load in (("customer_reviews", "review_id", LD.load_reviews),
                             ("support_tickets", "ticket_id", LD.load_support_tickets),
                             ("email_sends", "send_id", LD.load_marketing_sends)):
        raw = landing_df(spark, table, [row | {key: f"K{i}"} for i, row in enumerate(rows)])
        loaded = load(raw, customers, stage=stage)
        assert "Join" not in loaded.rejects._jdf.queryExecution().optimizedPlan().toString()
        assert {r["natural_key"] for r in loaded.rejects.collect()} == {"K1", "K2"}
        assert [r[key] for r in loaded.table.collect()] == ["K0"]
