"""Lookups: one hour, and whole tables of requested words or authors.

A lookup of a table of requests is one left join of the requests with the
summary. Spark's planner, and at run time adaptive query execution, picks a
broadcast of the summary when its measured size is under the broadcast
threshold and a sort-merge join otherwise, with skewed request keys split by
the skew-join handling. Nothing is looped over on the driver.

The summary is aggregated before the join, also when it serves one lookup only:
its partial aggregate turns a key with very many posts into one row per task,
where joining the posts themselves would gather them all in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.time import utc_hour
from postmood.sources.posts import require_columns

HOURS_OF_DAY = range(24)


def check_hour(hour: int) -> int:
    """Return ``hour`` if it is an integer 0-23, else raise ``ValueError``."""
    if isinstance(hour, bool) or not isinstance(hour, int) or hour not in HOURS_OF_DAY:
        raise ValueError(f"hour must be an integer from 0 to 23, got {hour!r}")
    return hour


def sentiment_at_hour(posts: DataFrame, hour: int = 1) -> DataFrame:
    """Mean label of the posts whose UTC time falls in ``hour``, over all dates.

    Exactly one row ``hour, count, total_sentiment, avg_sentiment``; an hour
    with no posts gives count 0 and NULL measures. Posts without an instant
    never match. Raises ``ValueError`` for an hour outside 0-23.
    """
    hour = check_hour(hour)
    require_columns(posts, ["timestamp", "sentiment"], "posts")
    # Conditional measures over every post rather than a filter: one pass,
    # and each date string is parsed once.
    in_hour = F.coalesce(utc_hour("timestamp") == hour, F.lit(False))
    matching = posts.select(in_hour.alias("in_hour"), "sentiment")
    measures = [
        F.count_if(F.col("in_hour")).alias("count"),
        F.sum(F.when(F.col("in_hour"), F.col("sentiment"))).alias("total_sentiment"),
    ]
    return matching.agg(*measures).select(
        F.lit(hour).cast("int").alias("hour"),
        "count",
        "total_sentiment",
        F.try_divide(F.col("total_sentiment"), F.col("count")).alias("avg_sentiment"),
    )


def _lookup(requests: DataFrame, summary: DataFrame, key: str, id_col: str) -> DataFrame:
    entries = summary.select(
        key, F.lit(True).alias("found"), "count", "total_sentiment", "avg_sentiment"
    )
    joined = requests.join(entries, on=key, how="left")
    return joined.select(
        id_col,
        key,
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "total_sentiment",
        "avg_sentiment",
    )


def sentiment_of_words(lexicon: DataFrame, probes: DataFrame) -> DataFrame:
    """Look up a table of requested words (``probe_id, word``) in the lexicon.

    Exact match only: no trimming, case folding or cleaning, so ``Love`` and
    ``love!`` are not found and stop words never are. A NULL word is not
    found. Not found gives count 0 and NULL measures. Columns: ``probe_id,
    word, found, count, total_sentiment, avg_sentiment``.
    """
    require_columns(probes, ["probe_id", "word"], "word probes")
    return _lookup(probes.select("probe_id", "word"), lexicon, "word", "probe_id")


def sentiment_of_users(users: DataFrame, probes: DataFrame) -> DataFrame:
    """Look up a table of requested screen names (``probe_id, user``).

    Names compare exactly, case and spaces included. The mean is the true
    mean ``total_sentiment / count``. Columns as :func:`sentiment_of_words`
    with ``user`` for ``word``.
    """
    require_columns(probes, ["probe_id", "user"], "user probes")
    return _lookup(probes.select("probe_id", "user"), users, "user", "probe_id")


def sentiment_of_word(spark: SparkSession, lexicon: DataFrame, word: str) -> DataFrame:
    """Look up one word; one row, ``found`` false when the lexicon lacks it.

    The lexicon is narrowed to the word before the join; the filter reaches
    below the lexicon's aggregate, so only that word's occurrences are
    shuffled.
    """
    probe = spark.createDataFrame([(0, word)], "probe_id BIGINT, word STRING")
    narrowed = lexicon.where(F.col("word") == F.lit(word))
    return sentiment_of_words(narrowed, probe).drop("probe_id")


def sentiment_of_user(spark: SparkSession, users: DataFrame, user: str) -> DataFrame:
    """Look up one screen name; one row, ``found`` false for an unknown name."""
    probe = spark.createDataFrame([(0, user)], "probe_id BIGINT, user STRING")
    narrowed = users.where(F.col("user") == F.lit(user))
    return sentiment_of_users(narrowed, probe).drop("probe_id")
