"""Pairs within groups: misspelt duplicates and products reviewed together, against all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.operators import analytics
from shoplake.operators.analytics import products_reviewed_together
from shoplake.operators.joins import pairs_within


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def alike(a, b):
    return 5 * edits(a, b) <= max(len(a), len(b))


def all_pairs(customers):
    rows = sorted((i, n.strip().lower(), m) for i, n, m in customers if n and n.strip() and m and m.strip())
    return {(a, b, edits(n, k), edits(m, o)) for a, n, m in rows for b, k, o in rows
            if a < b and alike(n, k) and alike(m, o)}


def misspell(text, rng, times):
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "😀", "zz"]) + text[at + rng.randrange(2):]
    return text


# Names and addresses are made up for the test.
def invented_customers():
    rng = random.Random(5)
    rows = [("null", None, "x@y.example"), ("blank", " ", "x@y.example"), ("no mail", "Ana", None),
            ("short", "Al", "a@b"), ("short too", " al ", "a@b"), ("five", "Maria", "maria@b.example"),
            ("five too", "Marta", "marta@b.example"), ("accent", "José Peña", "jose@b.example"),
            ("no accent", "JOSE PEÑA", "jose@b.example"), ("repeats", "aaaaaaaaaa", "aaaaaaaaaa@a.aa"),
            ("repeats too", "aaaaaaaaaaaa", "aaaaaaaa@a.aa")]
    for i in range(60):
        name = " ".join("".join(rng.choices(["ma", "ri", "lo", "pe", "sa", "n"], k=rng.randint(1, 4))) for _ in "ab")
        mail = f"{name.replace(' ', '.')}{rng.randint(1, 99)}@mail.example"
        rows += [(f"{i}-{k}", misspell(name.title(), rng, k), misspell(mail, rng, k + rng.randrange(3)))
                 for k in range(4)]
    return rows


@pytest.mark.parametrize("hot_rows", [10_000, 3])
def test_products_reviewed_together(spark, hot_rows):
    # One busy customer reviewed all of p0 to p12.
    rows = [("busy", f"p{i}") for i in range(13)] + [("x", "p2"), ("x", "p1"), ("x", "p1"), ("y", "p2"), ("y", "p1"),
                                                     ("z", "p1"), ("z", "p9"), ("z", None), (None, "p1"), ("w", "alone")]
    found = products_reviewed_together(spark.createDataFrame(rows, "customer_id string, product_id string"),
                                       hot_rows=hot_rows).collect()
    of_p1 = sorted(tuple(r[1:]) for r in found if r.product_id == "p1")
    assert of_p1 == [(1, "p2", 3, 0.75), (2, "p9", 2, 0.5)] + [
        (i + 3, p, 1, 0.25) for i, p in enumerate(["p0", "p10", "p11", "p12", "p3", "p4", "p5", "p6"])]
    assert len(found) == 130 and "alone" not in {r.product_id for r in found}


def test_busy_customers_count_without_pairing_all_they_reviewed(spark, monkeypatch):
    rng, paired = random.Random(3), []
    monkeypatch.setattr(analytics, "pairs_within", lambda rows, *args, **options: (
        paired.append(rows) or pairs_within(rows, *args, **options)))
    reviewed = {f"c{i}": rng.sample(range(40), 25 - 3 * i if i < 4 else 3) for i in range(30)}
    table = spark.createDataFrame([(c, f"p{p}") for c, products in reviewed.items() for p in products],
                                  "customer_id string, product_id string")
    found = products_reviewed_together(table, suggestions=4, busiest=4).collect()

    common = Counter((f"p{a}", f"p{b}") for products in reviewed.values() for a in products for b in products if a != b)
    expected = {(a, i + 1, b, n) for product in range(40) for i, (n, a, b) in enumerate(
        sorted((-n, a, b) for (a, b), n in common.items() if a == f"p{product}")[:4])}
    assert {tuple(row)[:4] for row in found} == {(a, i, b, -n) for a, i, b, n in expected}
    assert {row.customer_id for row in paired[0].collect()} == {f"c{i}" for i in range(4, 30)}


def test_pairs_of_few_rows_are_made_by_all_tasks(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 100).alias("shelf"))
    pairs = pairs_within(rows, "shelf", "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(pairs) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row["count"] for row in pairs) == 100 * 20 * 19 // 2
