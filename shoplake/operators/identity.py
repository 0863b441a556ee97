"""Customer identity clusters: records of one person or household.

Two customers are linked when they share a non-blank mail address or a phone
number with at least seven digits. Clusters are the connected components of
these links. Instead of pairing customers (a mailbox shared by a third of all
customers would give billions of pairs), each customer is linked to its
tokens (``e:<mail>``, ``p:<digits>``), a bipartite graph with at most two
edges per customer. The customers and their tokens are written once, and the
components are found in a number of rounds that grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import cleaning as C
from shoplake.operators.components import component_roots
from shoplake.operators.joins import lookup_join
from shoplake.session import materialize

MIN_PHONE_DIGITS = 7


def identity_tokens() -> Column:
    """A customer's mail and phone tokens."""
    digits = C.phone_digits("phone")
    return F.array_compact(F.array(
        F.when(F.col("email").isNotNull() & (F.col("email") != ""),
               F.concat(F.lit("e:"), F.col("email"))),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits))))


def identity_clusters(customers: DataFrame, **join_opts) -> DataFrame:
    """customer_id, cluster_id (least id of its component) and cluster_size."""
    people = materialize(customers.select("customer_id", identity_tokens().alias("tokens")), "people")
    # Customers sort before tokens, so the least node of a component is its least customer.
    node = F.concat(F.lit("c:"), F.col("customer_id")).alias("node")
    links = people.select(node, F.explode("tokens").alias("token")).select(
        "node", F.concat(F.lit("t:"), F.col("token")).alias("token"))
    roots = component_roots(links, "node", "token")
    labels = materialize(people.select("customer_id", node).join(roots, "node", "left").select(
        "customer_id", F.coalesce(F.substring("root", 3, 1_000_000), "customer_id").alias("label")), "labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return lookup_join(labels, sizes, "label", "inner", **join_opts).select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size")
