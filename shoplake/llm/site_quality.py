"""Document quality from the text and from what its site usually publishes.

A logistic model, fitted on labelled documents, turns surface measures of a
text into the probability that it is good. Hosts, and paths within hosts, get
posterior means of that probability by empirical Bayes: a group's own mean is
shrunk towards its parent's by as much as the spread between groups fails to
exceed the noise within them, so a site with few documents says little and an
uninformative level says nothing. All group statistics are sums over the whole
table. A document's quality adds its site's log-odds, relative to the overall
log-odds, to its own.

Hosts are values of ``source``, paths are the languages within a source.

Defined results: a null or empty text is scored from zero measures; a null source
or language is a group of its own; repeated rows are scored alike; without
labels of both classes every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Labelled rows to fit on; of more, a sample by the hash of the id is used.
MAX_LABELS = 100_000
#: Beyond so many host-path groups they are joined by shuffle.
BROADCAST_SITES = 500_000
LEVELS = ["host", "path"]


@dataclass(frozen=True)
class SiteModel:
    """Fitted weights, the overall quality and a posterior per host and path."""

    weights: list[float]
    intercept: float
    overall: float
    sites: DataFrame


def text_measures(text: Column) -> Column:
    """An array of surface measures, each between 0 and about 1."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_count(text, F.lit(r"\S+")) + 1
    lines = F.split(text, "\n")
    return F.array(*[measure.cast("double") for measure in (
        F.least(F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / words, F.lit(1.0)),
        F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        F.regexp_count(text, F.lit(r"!")) / words,
        # Words that come twice running.
        F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s(?=\1(?!\S))")) / words,
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
        F.lit(1.0) / words)])


def measured(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, with ``host``, ``path`` and ``measures``."""
    return docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit("")).alias("host"),
                       F.coalesce("lang", F.lit("")).alias("path"),
                       text_measures(F.col("text")).alias("measures"))


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _evidence(weights: list[float], intercept: float) -> Column:
    total = F.lit(intercept)
    for i, weight in enumerate(weights):
        total = total + F.lit(weight) * F.col("measures")[i]
    return 1 / (1 + F.exp(-total))


def _fit(rows: DataFrame, labels: DataFrame, max_labels: int) -> tuple[list[float], float]:
    """Weights and intercept; ones that accept everything if the labels hold one class only."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, max_labels / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = materialize(rows.select(F.col("doc.doc_id").alias("doc_id"), "measures")
                           .join(sample, "doc_id")
                           .select(F.col("quality").cast("double").alias("label"), "measures"), "labels")
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return [0.0] * 6, 20.0
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(
        training.select("label", array_to_vector("measures").alias("features")))
    return [float(w) for w in model.coefficients], float(model.intercept)


def _shrunk(groups: DataFrame, parent_mean: str) -> DataFrame:
    """Add ``posterior``: the group's mean shrunk towards ``parent_mean``.

    ``groups`` has n, total and squares (sums of the evidence and of its squares).
    """
    mean = F.col("total") / F.col("n")
    k, rows, within, between, uneven = groups.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("squares") - F.col("total") * mean),
        F.sum(F.col("n") * F.pow(mean - F.col(parent_mean), 2)),
        F.sum(F.col("n") * F.col("n"))).first()
    strength = None
    if k and rows > k:
        noise = within / (rows - k)
        spread = (between - (k - 1) * noise) / max(rows - uneven / rows, 1e-9)
        strength = noise / spread if spread > 0 else None
    if strength is None:  # groups differ by no more than noise
        return groups.withColumn("posterior", F.col(parent_mean))
    return groups.withColumn("posterior", (F.col("total") + strength * F.col(parent_mean))
                             / (F.col("n") + strength))


def fit_site_model(rows: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> SiteModel:
    """Fit on the output of ``measured``; every row counts towards its site."""
    weights, intercept = _fit(rows, labels, max_labels)
    p = _evidence(weights, intercept)
    paths = materialize(rows.groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")), "sites")
    n, total = paths.agg(F.sum("n"), F.sum("total")).first()
    overall = total / n if n else 0.5
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    hosts = _shrunk(hosts.withColumn("overall", F.lit(overall)), "overall")
    parents = hosts.select("host", F.col("posterior").alias("host_mean"))
    sites = _shrunk(paths.join(parents, "host"), "host_mean").select(
        *LEVELS, F.col("posterior").alias("site_quality"))
    return SiteModel(weights, intercept, overall, materialize(sites, "sites"))


def score(rows: DataFrame, model: SiteModel) -> DataFrame:
    """Add evidence (from the text), site_quality, quality (both together) and kept."""
    sites = model.sites
    if sites.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    overall = log_odds(F.lit(model.overall))
    both = log_odds(F.col("evidence")) + log_odds(F.col("site_quality")) - overall
    return (rows.withColumn("evidence", _evidence(model.weights, model.intercept))
            .join(sites, LEVELS).withColumn("quality", 1 / (1 + F.exp(-both)))
            .withColumn("kept", F.col("quality") >= 0.5))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, evidence, site_quality, quality and kept of each document."""
    wanted = docs.select("doc_id", "text", "source", "lang")
    rows = measured(wanted).withColumn("doc", F.struct("doc.doc_id"))
    rows = materialize(rows, "measures")
    return score(rows, fit_site_model(rows, labels)).select(
        "doc.doc_id", "evidence", "site_quality", "quality", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents to keep, with their own columns."""
    light = measured(docs).withColumn("doc", F.struct("doc.doc_id"))
    model = fit_site_model(materialize(light, "measures"), labels)
    return score(measured(docs), model).where("kept").select("doc.*")
