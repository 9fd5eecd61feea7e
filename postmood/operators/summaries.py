"""Sentiment summaries: by word (the lexicon), by author, by hour and by date.

Each summary is one grouped aggregate. Spark computes it in two phases: a
partial aggregate inside every scan task, then one shuffle of those partial
rows and a final aggregate. The partial phase means a hot key (a very common
word, or an author with a third of all posts) leaves each task as a single
row, so it cannot overload one reducer.

The measures are the same everywhere: ``count`` counts rows, including rows
with a NULL label; ``total_sentiment`` sums the non-NULL labels (NULL if
there are none); ``avg_sentiment`` is ``total_sentiment / count``, so NULL
labels pull the mean toward 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import scale_polarity
from postmood.functions.time import utc_date, utc_hour
from postmood.operators.posts import explode_words
from postmood.sources.posts import require_columns


def sentiment_measures(sentiment: Column | str = "sentiment") -> list[Column]:
    """The aggregate columns ``count`` and ``total_sentiment``."""
    value = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum(value).alias("total_sentiment"),
    ]


def with_mean(df: DataFrame) -> DataFrame:
    """Append ``avg_sentiment = total_sentiment / count`` (NULL when count is 0)."""
    return df.withColumn("avg_sentiment", F.try_divide(F.col("total_sentiment"), F.col("count")))


def summarize(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, count, total_sentiment, avg_sentiment`` grouped by ``keys``."""
    return with_mean(df.groupBy(*keys).agg(*sentiment_measures()))


def word_sentiments(posts: DataFrame) -> DataFrame:
    """The word lexicon: ``word, count, total_sentiment, avg_sentiment``.

    A word counts once per occurrence, so one post can count several times,
    and the empty string is a word like any other.
    """
    words = explode_words(posts).select("word", "sentiment")
    return summarize(words, ["word"])


def user_sentiments(posts: DataFrame) -> DataFrame:
    """Per author: ``user, count, total_sentiment, avg_sentiment``.

    Names compare exactly (case and spaces matter); posts with a NULL user
    are left out here but their words still count in the lexicon.
    """
    require_columns(posts, ["user", "sentiment"], "posts")
    return summarize(posts.where(F.col("user").isNotNull()).select("user", "sentiment"), ["user"])


def summarize_timed(df: DataFrame, key: str) -> DataFrame:
    """:func:`summarize` by a key derived from the instant, NULL key left out.

    Rows whose instant is NULL form a NULL-key group, which is dropped after
    the aggregate by a condition on the aggregate itself (it has no non-NULL
    key). A plain filter on the key would be pushed back below the
    projection and parse every date string twice.
    """
    grouped = df.groupBy(key).agg(*sentiment_measures(), F.count(key).alias("__timed"))
    return with_mean(grouped.where(F.col("__timed") > 0).drop("__timed"))


def sentiment_by_hour(posts: DataFrame) -> DataFrame:
    """Per UTC hour of day with at least one post: ``hour, count, total, avg``.

    Posts whose date did not parse are left out.
    """
    require_columns(posts, ["timestamp", "sentiment"], "posts")
    hourly = posts.select(utc_hour("timestamp").alias("hour"), "sentiment")
    return summarize_timed(hourly, "hour")


def sentiment_by_date(posts: DataFrame) -> DataFrame:
    """Per UTC calendar date with at least one post: ``date, count, total, avg``.

    Late-arriving rows count on the date of their own instant.
    """
    require_columns(posts, ["timestamp", "sentiment"], "posts")
    daily = posts.select(utc_date("timestamp").alias("date"), "sentiment")
    return summarize_timed(daily, "date")


def column_sum(df: DataFrame, column: str = "sentiment") -> DataFrame:
    """One row: ``rows`` (row count) and ``<column>_sum`` (NULL when no value).

    A lazy global aggregate; nothing is collected to the driver.
    """
    require_columns(df, [column])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(column).alias(f"{column}_sum"))


def word_sentiment_by_hour(posts: DataFrame) -> DataFrame:
    """The lexicon split by UTC hour of day: ``hour, word, count, total, avg``.

    Occurrences in posts without an instant are left out.
    """
    # Posts without an instant contribute no words: their token array is
    # emptied rather than filtered away, so the instant is parsed once, in
    # the same projection that takes its hour.
    timed = posts.select(
        "tweet_id",
        "sentiment",
        utc_hour("timestamp").alias("hour"),
        F.when(F.col("timestamp").isNotNull(), F.col("tokens")).alias("tokens"),
    )
    words = explode_words(timed, carry=["hour"]).select("hour", "word", "sentiment")
    return summarize(words, ["hour", "word"])


def word_sentiment_by_date(posts: DataFrame) -> DataFrame:
    """The lexicon split by UTC date, to follow a word over time: ``date, word, count, total, avg``.

    Occurrences in posts without an instant are left out.
    """
    timed = posts.select(
        "tweet_id",
        "sentiment",
        utc_date("timestamp").alias("date"),
        F.when(F.col("timestamp").isNotNull(), F.col("tokens")).alias("tokens"),
    )
    words = explode_words(timed, carry=["date"]).select("date", "word", "sentiment")
    return summarize(words, ["date", "word"])


def user_sentiment_by_hour(posts: DataFrame) -> DataFrame:
    """Whose mood follows the clock: ``user, hour, count, total, avg`` per UTC hour of day.

    Posts without an author or an instant are left out.
    """
    require_columns(posts, ["user", "timestamp", "sentiment"], "posts")
    timed = posts.where(F.col("user").isNotNull()).select(
        "user", utc_hour("timestamp").alias("hour"), "sentiment"
    )
    grouped = timed.groupBy("user", "hour").agg(*sentiment_measures(), F.count("hour").alias("__timed"))
    return with_mean(grouped.where(F.col("__timed") > 0).drop("__timed"))


def sentiment_by_query(raw: DataFrame) -> DataFrame:
    """Mean label per search term that found the posts: ``query, count, total, avg``.

    Terms compare exactly; NULL and ``NO_QUERY`` are terms like any other.
    """
    require_columns(raw, ["query", "polarity"], "raw posts")
    return summarize(raw.select("query", scale_polarity("polarity").alias("sentiment")), ["query"])


def word_polarity_counts(posts_with_polarity: DataFrame) -> DataFrame:
    """Per word, occurrences in negative, neutral, positive and other posts.

    ``posts_with_polarity`` is a posts table that kept the raw ``polarity``
    column. ``other`` counts any label besides 0, 2 and 4, and NULL, so the
    four counts add up to the word's count in the lexicon.
    """
    require_columns(posts_with_polarity, ["polarity"], "posts")
    words = explode_words(posts_with_polarity, carry=["polarity"])
    polarity = F.col("polarity")
    return words.groupBy("word").agg(
        F.count_if(polarity == 0).alias("negative"),
        F.count_if(polarity == 2).alias("neutral"),
        F.count_if(polarity == 4).alias("positive"),
        F.count_if(~F.coalesce(polarity.isin(0, 2, 4), F.lit(False))).alias("other"),
    )
