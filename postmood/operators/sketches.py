"""Estimates for sizing the data: distinct counts, heavy hitters, quantiles.

The distinct counts use HyperLogLog++ sketches that merge across tasks, so
their memory stays fixed however large the input. Heavy hitters and
quantiles work on per-key counts that are themselves pre-aggregated in each
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.posts import explode_words
from postmood.operators.summaries import user_sentiments
from postmood.sources.posts import require_columns

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.005
ACTIVITY_LEVELS = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the number of values.
QUANTILE_ACCURACY = 10000


def approx_distinct_words(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``distinct_words``, an estimate of the vocabulary size.

    Counts distinct words over all token occurrences; the empty string is a
    word.
    """
    words = explode_words(posts)
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_distinct_users(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``distinct_users``, an estimate of the distinct non-NULL names."""
    require_columns(raw, ["user"], "raw posts")
    return raw.agg(F.approx_count_distinct("user", rsd).cast("double").alias("distinct_users"))


def approx_frequent_words(posts: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences.

    Columns: ``word, est_count, share``. Counts come from one aggregate by
    word, pre-aggregated per task; the total number of occurrences is a
    scalar subquery over those counts, so no row is collected to the driver.
    """
    counts = explode_words(posts).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * total).select(
        "word",
        F.col("occurrences").cast("double").alias("est_count"),
        (F.col("occurrences") / total).cast("double").alias("share"),
    )


def approx_user_activity_quantiles(
    posts: DataFrame,
    levels: Sequence[float] = ACTIVITY_LEVELS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quantiles of posts per author, plus the exact maximum at level 1.0.

    Columns: ``q, posts``. The per-author counts come from the author summary;
    ``percentile_approx`` merges fixed-size summaries across tasks.
    """
    counts = user_sentiments(posts).select("count")
    stats = counts.agg(
        F.percentile_approx("count", list(levels), accuracy).alias("values"),
        F.max("count").alias("maximum"),
    )
    rows = [
        F.struct(F.lit(float(q)).alias("q"), F.col("values")[i].cast("double").alias("posts"))
        for i, q in enumerate(levels)
    ]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("maximum").cast("double").alias("posts")))
    return stats.select(F.inline(F.array(*rows)))
