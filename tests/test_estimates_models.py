"""Estimates within their stated error, clusters against a brute-force union-find,
and models against their held-out quality bars. Names, mails and phones are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.operators import models as M
from shoplake.operators.identity import identity_clusters
from shoplake.plans import queries as Q
from tests.landing_rows import landing_df
from shoplake.operators import loads as LD


def test_distinct_payers_within_error(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    est = {r["order_day"]: r for r in Q.approx_distinct_payers_per_day(spark, landing).collect()}
    orders = Q.load_orders(spark, landing).where(F.col("order_date").isNotNull())
    exact = orders.groupBy(F.to_date("order_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("u")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[r["d"]]
        assert e["orders"] == r["n"] and e["payers_estimate"] <= r["n"]
        assert abs(e["payers_estimate"] - r["u"]) <= max(math.ceil(0.05 * r["u"]), 1)


def test_distinct_customers_per_campaign_within_error(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    est = {r["campaign_id"]: r for r in
           Q.approx_distinct_customers_per_campaign(spark, landing).collect()}
    sends = Q.load_marketing_sends(spark, landing)
    exact = sends.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_distinct("customer_id").alias("u")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[r["campaign_id"]]
        assert e["sends"] == r["n"] and e["reached_estimate"] <= r["n"]
        assert abs(e["reached_estimate"] - r["u"]) <= max(math.ceil(0.05 * r["u"]), 1)


def test_quantiles_within_rank_error(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    got = Q.approx_order_amount_quantiles(spark, landing).collect()
    amounts = {}
    for r in Q.load_orders(spark, landing).select("currency", "total_amount").collect():
        amounts.setdefault(r["currency"], []).append(r["total_amount"])
    assert len(got) == len(amounts)
    for r in got:
        values = amounts[r["currency"]]
        n = len(values)
        assert r["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_top_reviewed_products(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    got = Q.approx_top_reviewed_products(spark, landing).collect()
    reviews = Q.load_reviews(spark, landing).where(F.col("product_id").isNotNull())
    counts = {r["product_id"]: r["c"] for r in
              reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    assert len(got) == min(20, len(counts))
    t = sorted(counts.values(), reverse=True)[len(got) - 1]
    listed = {r["product_id"] for r in got}
    for pid, c in counts.items():
        if c > t + 0.01 * n:
            assert pid in listed
    for r in got:
        assert counts[r["product_id"]] >= t - 0.01 * n
        assert abs(r["reviews_estimate"] - counts[r["product_id"]]) <= 0.01 * n


def brute_force_clusters(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_token = {}
    for r in rows:
        digits = "".join(ch for ch in (r["phone"] or "") if ch.isdigit())
        for token in ([f"e:{r['email']}"] if r["email"] else []) + \
                ([f"p:{digits}"] if len(digits) >= 7 else []):
            by_token.setdefault(token, []).append(r["customer_id"])
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for cid in parent:
        comp.setdefault(find(cid), []).append(cid)
    return {cid: (min(members), len(members)) for members in comp.values() for cid in members}


def test_identity_clusters_match_union_find_on_odd_rows(spark):
    rows = [  # a chain through a mail and a phone, a blank mail, a short phone
        {"customer_id": "A", "email": "x@m.example", "phone": "+52 555 123 4567"},
        {"customer_id": "B", "email": "X@M.example ", "phone": "111"},
        {"customer_id": "C", "email": "c@m.example", "phone": "+52 (555) 123-4567"},
        {"customer_id": "D", "email": " ", "phone": None},
        {"customer_id": "E", "email": "", "phone": "111"},
        {"customer_id": "F", "email": "f@m.example", "phone": "999 9999"},
        {"customer_id": "G", "email": "g@m.example", "phone": "(999) 9999"},
    ]
    customers = LD.load_customers(landing_df(spark, "customers_master", rows), keys=False).chosen
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity_clusters(customers, hot_rows=2, salt_buckets=3).collect()}
    expected = brute_force_clusters([r.asDict() for r in customers.collect()])
    assert got == expected
    assert got["C"] == ("A", 3) and got["D"] == ("D", 1) and got["G"] == ("F", 2)


def test_identity_clusters_on_sample(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in Q.customer_identity_clusters(spark, landing).collect()}
    chosen = Q._load(spark, landing).customers.chosen.collect()
    assert got == brute_force_clusters([r.asDict() for r in chosen])


def test_send_conversion_model_quality(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    pdf = Q.send_conversion_model(spark, landing).toPandas()
    sends = Q.load_marketing_sends(spark, landing).where(F.col("converted").isNotNull())
    train = sends.where(F.substring("send_id", -1, 1).isin([str(d) for d in range(8)]))
    rate = train.agg(F.avg(F.col("converted").cast("double"))).first()[0]
    y = pdf["converted"].astype(int).to_numpy()
    p = pdf["p_convert"].to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    pos, neg = p[y == 1], p[y == 0]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc >= 0.75

    def logloss(q):
        q = np.clip(q, 1e-15, 1 - 1e-15)
        return -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))
    assert logloss(p) < logloss(np.full_like(p, rate))


@pytest.mark.parametrize("name", ["sends", "reviews"])
def test_models_compute_their_rows_once(spark, name):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        computed.add(1)
        return value

    ids = spark.range(100).select(counted(F.col("id").cast("string")).alias("id"), (F.col("id") % 3 == 0).alias("yes"))
    if name == "sends":
        M.send_conversion_model(
            ids.select(F.col("id").alias("send_id"), F.lit("c").alias("campaign_id"),
                       *[F.col("yes").alias(c) for c in ("converted", "opened", "clicked", "bounced")]),
            spark.createDataFrame([("c", "mail")], "campaign_id string, channel string")).collect()
    else:
        M.review_rating_model(ids.select(
            F.col("id").alias("review_id"), F.when(F.col("yes"), 1).otherwise(5).alias("rating"),
            F.when(F.col("yes"), "bad").otherwise("good").alias("title"), F.lit("as told").alias("comment"))).collect()
    assert computed.value == 100


def test_review_rating_model_quality(spark, data_dir):
    landing = f"{data_dir}/sf0.01"
    pdf = Q.review_rating_model(spark, landing).toPandas()
    reviews = Q.load_reviews(spark, landing).where(F.col("rating").isNotNull())
    train = reviews.where(F.substring("review_id", -1, 1).isin([str(d) for d in range(8)]))
    median = float(np.median([float(r[0]) for r in train.select("rating").collect()]))
    rating = pdf["rating"].astype(float)
    assert pdf["predicted_rating"].between(1, 5).all()
    mae = (rating - pdf["predicted_rating"]).abs().mean()
    assert mae <= 0.5 and mae < (rating - median).abs().mean()
