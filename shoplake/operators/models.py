"""Predictive models trained with Spark ML on warehouse rows.

* Send conversion: logistic regression on a send's funnel flags (opened,
  clicked, bounced; null as false) and its campaign's channel (one-hot,
  'unknown' without a loaded campaign).
* Review rating: multinomial logistic regression on hashed, IDF-weighted
  words of the title and comment; the prediction is the median of the
  predicted rating distribution, which minimises the expected absolute error.

Rows are split by the last digit of their id: 0 to 7 train, 8 and 9 test.
Training and scoring are distributed Spark ML jobs; nothing is collected. They read the rows
many times over, so these are written once first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, \
    VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.session import materialize

TRAIN_DIGITS = [str(d) for d in range(8)]


def _is_train(id_col: str):
    return F.substring(F.col(id_col), -1, 1).isin(TRAIN_DIGITS)


def _is_test(id_col: str):
    return F.substring(F.col(id_col), -1, 1).isin("8", "9")


def send_conversion_model(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """send_id, converted and p_convert for the held-out sends."""
    channels = campaigns.select("campaign_id", "channel")
    sends = materialize(sends.select("send_id", "campaign_id", "converted", "opened", "clicked", "bounced"), "sends")
    rows = lookup_join(sends.where(F.col("converted").isNotNull()), channels, "campaign_id",
                       "left")
    data = materialize(rows.select(
        "send_id", "converted",
        F.col("converted").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(f"f_{c}")
          for c in ("opened", "clicked", "bounced")],
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel")), "sends-to-learn")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix"], outputCols=["channel_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["f_opened", "f_clicked", "f_bounced", "channel_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])
    model = pipeline.fit(data.where(_is_train("send_id")))
    scored = model.transform(data.where(_is_test("send_id")))
    return scored.select("send_id", "converted",
                         vector_to_array("probability")[1].alias("p_convert"))


def review_rating_model(reviews: DataFrame) -> DataFrame:
    """review_id, rating and predicted_rating (1 to 5) for the held-out reviews."""
    text = F.lower(F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                               F.coalesce(F.col("comment"), F.lit(""))))
    data = materialize(reviews.where(F.col("rating").isNotNull()).select(
        "review_id", "rating", text.alias("text"),
        (F.col("rating").cast("int") - 1).cast("double").alias("label")), "reviews-to-learn")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(data.where(_is_train("review_id")))
    scored = model.transform(data.where(_is_test("review_id")))
    probs = vector_to_array("probability")
    # Median of the predicted distribution over ratings 1..5.
    cumulative = F.aggregate(F.slice(probs, 1, 5), F.array().cast("array<double>"),
                             lambda acc, p: F.concat(acc, F.array(
                                 F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + p)))
    median = F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True)
    return scored.select("review_id", "rating",
                         F.least(F.greatest(median.cast("int"), F.lit(1)), F.lit(5))
                         .alias("predicted_rating"))
