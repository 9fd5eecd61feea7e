"""A bag-of-words positive/negative classifier trained on the labelled posts.

Features are hashed token counts (``HashingTF``), so the feature space has a
fixed size and needs no vocabulary pass; the model is multinomial naive
Bayes, whose training is a single distributed aggregation of per-class
token counts. Both are deterministic, so the same input gives the same
model and predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.posts import prepare_posts

NUM_FEATURES = 1 << 18
SMOOTHING = 1.0


def polarity_training_rows(raw: DataFrame) -> DataFrame:
    """Posts labelled 0 or 4 as ``tokens, label`` with label 1.0 for positive."""
    posts = prepare_posts(raw.where(F.col("polarity").isin(0, 4)), keep=["polarity"])
    return posts.select("tokens", (F.col("polarity") == 4).cast("double").alias("label"))


def train_polarity_model(raw: DataFrame) -> PipelineModel:
    """Fit hashed token counts plus naive Bayes on posts labelled 0 or 4."""
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(modelType="multinomial", smoothing=SMOOTHING, labelCol="label"),
        ]
    )
    return pipeline.fit(polarity_training_rows(raw))


def predict_polarity(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Predict posts labelled 0 or 4: ``tweet_id, polarity, predicted, p_positive``.

    ``p_positive`` is the model's probability of label 4; ``predicted`` is
    4 when it exceeds 0.5, else 0. Repeated rows are predicted again.
    """
    posts = prepare_posts(raw.where(F.col("polarity").isin(0, 4)), keep=["polarity"])
    scored = model.transform(posts)
    p_positive = vector_to_array("probability")[1]
    return scored.select(
        "tweet_id",
        F.col("polarity").cast("int"),
        F.when(p_positive > 0.5, F.lit(4)).otherwise(F.lit(0)).alias("predicted"),
        p_positive.alias("p_positive"),
    )


def polarity_classifier(train_raw: DataFrame, eval_raw: DataFrame, model_path: str) -> DataFrame:
    """Train on ``train_raw``, store the model at ``model_path``, predict ``eval_raw``.

    The stored model is loaded back before predicting, so the predictions
    come from what was written.
    """
    train_polarity_model(train_raw).write().overwrite().save(model_path)
    return predict_polarity(PipelineModel.load(model_path), eval_raw)
