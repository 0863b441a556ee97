"""Quality checks on small warehouse tables with violations planted in them."""

import pytest

from shoplake.operators import quality as Q
from shoplake.specs import WAREHOUSE

# Rows name only the columns that a check reads. Every table has one sound row.
SOUND = {
    "customers": {"customer_pk": 1, "customer_id": "c1"},
    "orders": {"order_pk": 1, "order_id": "o1", "customer_pk": 1},
    "reviews": {"review_pk": 1, "review_id": "r1", "customer_pk": 1, "product_id": "p1", "product_pk": 1},
    "competitor_pricing": {"pricing_pk": 1, "snapshot_id": "s1", "product_id": "p1", "product_pk": 1},
    "support_tickets": {"ticket_pk": 1, "ticket_id": "t1", "customer_pk": 1},
    "marketing_sends": {"send_pk": 1, "send_id": "m1", "customer_pk": 1},
    "campaigns": {"campaign_pk": 1, "campaign_id": "k1"},
    "inventory_adjustments": {"inv_pk": 1, "adjustment_id": "i1", "product_id": "p1", "product_pk": 1},
    "products": {"product_id": "p1"},
    "dim_products": {"product_id": "p1", "product_pk": 1},
    "dim_date": {"date_pk": None},
}


@pytest.fixture
def warehouse(spark):
    def build(**planted):
        tables = {}
        for name, sound in SOUND.items():
            rows = ([] if name == "dim_date" else [sound]) + planted.get(name, [])
            spec = WAREHOUSE[name]
            tables[name] = spark.createDataFrame([tuple(row.get(c) for c in spec.columns) for row in rows], spec.schema)
        return tables
    return build


def test_references_without_a_parent(warehouse):
    tables = warehouse(
        orders=[{"order_id": "o2", "customer_pk": 7}, {"order_id": "o3", "customer_pk": 7}, {"order_id": "o4"}],
        reviews=[{"review_id": "r2", "customer_pk": 1, "product_id": "gone", "product_pk": 9}],
        inventory_adjustments=[{"adjustment_id": "i2", "product_id": "gone", "product_pk": 1}])
    found = {(r.table_name, r.column_name): r.violations for r in Q.foreign_key_violations(tables).collect()}
    assert {key: n for key, n in found.items() if n} == {
        ("orders", "customer_pk"): 2, ("reviews", "product_id"): 1, ("reviews", "product_pk"): 1,
        ("inventory_adjustments", "product_id"): 1}
    assert len(found) == sum(len(spec.references) for spec in WAREHOUSE.values())
    assert [r.product_pk for r in Q.orphan_review_product_keys(tables["reviews"], tables["dim_products"]).collect()] == [9]


def test_repeated_and_missing_keys(warehouse):
    tables = warehouse(
        customers=[{"customer_pk": 2, "customer_id": "c1"}, {"customer_pk": 3, "customer_id": "c1"},
                   {"customer_pk": 3, "customer_id": "c3"}],
        campaigns=[{"campaign_pk": 2}, {"campaign_pk": 3}], products=[{"product_id": "p2"}])
    found = {(r.table_name, r.column_name): (r.duplicate_values, r.null_rows)
             for r in Q.key_violations(tables).collect()}
    assert {key: counts for key, counts in found.items() if any(counts)} == {
        ("customers", "customer_id"): (1, 0), ("customers", "customer_pk"): (1, 0), ("campaigns", "campaign_id"): (0, 2)}
    assert set(found) == set(Q.KEY_COLUMNS)


def test_orders_without_id_or_amount(spark):
    orders = spark.createDataFrame([("o1", 5), ("o2", 0), (None, 5), ("o4", None), (None, None)],
                                   "order_id string, total_amount long")
    found = [tuple(r) for r in Q.null_critical_fields(orders).collect()]
    assert sorted(found, key=repr) == [("o4", None), (None, 5), (None, None)]
