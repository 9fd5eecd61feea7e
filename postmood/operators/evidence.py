"""Lexicons that say how far their means can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import scale_polarity
from postmood.functions.text import clean_text, tokenize
from postmood.operators.posts import prepare_posts
from postmood.sources.posts import RAW_POSTS_COLUMNS, require_columns

# Standard deviations on either side of a mean that hold 95% of a normal distribution.
Z = 1.96
MIN_SAMPLES = 2


def lexicon_confidence(raw: DataFrame, z: float = Z) -> DataFrame:
    """Each word's mean label with an interval: ``word, posts, avg_sentiment, lower, upper``.

    Only posts labelled 0, 2 or 4 count, repeated rows once, and a word once
    per post. The interval is the score interval of the mean, which is wide
    for words in few posts and never leaves [-1, 1].
    """
    require_columns(raw, RAW_POSTS_COLUMNS, "raw posts")
    different = raw.where("polarity IN (0, 2, 4)").select(*RAW_POSTS_COLUMNS).distinct()
    words = prepare_posts(different).select("sentiment", F.explode_outer(F.array_distinct("tokens")).alias("word"))
    means = words.where("word IS NOT NULL").groupBy("word").agg(
        F.count("*").alias("posts"), F.avg("sentiment").alias("avg_sentiment")
    )
    n, m = F.col("posts"), F.col("avg_sentiment")
    half = z * F.sqrt((1 - m * m) / n + z * z / (n * n))
    width = 1 + z * z / n
    # Rounding could put a bound just beyond 1 or the mean itself.
    lower = F.greatest(F.lit(-1.0), F.least(m, (m - half) / width))
    upper = F.least(F.lit(1.0), F.greatest(m, (m + half) / width))
    return means.select("word", "posts", "avg_sentiment", lower.alias("lower"), upper.alias("upper"))


def phrase_lexicon(raw: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Two-word phrases that say something neither of their words says.

    Columns: ``phrase, count, avg_sentiment, low, high, evidence``. ``low`` and
    ``high`` are the lower and the higher mean label of the two words.
    ``evidence`` is 0 when the phrase's mean lies between them, and else its
    distance from the nearer one in standard errors. Stop words count, since
    "not good" is a phrase too. Only posts labelled 0, 2 or 4 are used.
    """
    cleaned = raw.where("polarity IN (0, 2, 4)").select(
        scale_polarity("polarity").alias("sentiment"), clean_text("text").alias("clean")
    )
    texts = cleaned.select("sentiment", F.array_remove(tokenize("clean"), "").alias("words"))
    pairs = F.arrays_zip(
        F.col("words").alias("first"), F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))).alias("second")
    )
    # The last word of a text is paired with NULL, so these rows also hold every word once.
    held = texts.select("sentiment", F.explode_outer(pairs).alias("pair")).select("sentiment", "pair.first", "pair.second")
    phrases = (
        held.where("second IS NOT NULL")
        .groupBy("first", "second")
        .agg(F.count("*").alias("count"), F.avg("sentiment").alias("avg_sentiment"))
        .where(F.col("count") >= min_samples)
    )
    words = held.where("first IS NOT NULL").groupBy(F.col("first").alias("word")).agg(F.avg("sentiment").alias("mean"))
    compared = (
        phrases.join(words.select(F.col("word").alias("first"), F.col("mean").alias("first_mean")), "first")
        .join(words.select(F.col("word").alias("second"), F.col("mean").alias("second_mean")), "second")
        .withColumn("low", F.least("first_mean", "second_mean"))
        .withColumn("high", F.greatest("first_mean", "second_mean"))
    )
    mean = F.col("avg_sentiment")
    nearer = F.when(mean < F.col("low"), F.col("low")).when(mean > F.col("high"), F.col("high"))
    errors = (mean - nearer) / F.sqrt((1 - nearer * nearer) / F.col("count"))
    return compared.select(
        F.concat_ws(" ", "first", "second").alias("phrase"), "count", "avg_sentiment", "low", "high",
        F.coalesce(errors, F.lit(0.0)).alias("evidence"),
    )
