"""Top-k reports over the summaries.

A global ``orderBy(...).limit(k)`` with an ordinary ``k`` plans as ``TakeOrderedAndProject``: each
task keeps only its own best ``k`` rows and a single final merge picks the
overall best, so no full sort or shuffle of the summary happens. The rank is
numbered afterwards over at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.sources.posts import require_columns
from postmood.sources.storage import stored

DEFAULT_MIN_SAMPLES = 2
DEFAULT_LIMIT = 20
# Spark keeps the best k rows of every task in a buffer sized by k. Up to this
# k that is the quickest way; longer lists are sorted by all tasks instead.
LONGEST_TOP_K = 100_000
# Ranks are of type INT.
LARGEST_RANK = 2**31 - 1
# monotonically_increasing_id() numbers the rows of each task from a multiple of this.
ROWS_PER_TASK = 1 << 33


def _order(columns: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    flags = [ascending] * len(columns) if isinstance(ascending, bool) else list(ascending)
    return [
        F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last()
        for c, up in zip(columns, flags)
    ]


def top_k(
    df: DataFrame,
    order_by: Sequence[str],
    ascending: bool | Sequence[bool],
    limit: int,
    columns: Sequence[str],
) -> DataFrame:
    """The first ``limit`` rows of ``df`` in the given order, with a 1-based ``rank``.

    A ``limit`` of 0 or below returns no rows, one beyond the number of rows
    returns all of them. The order should be total
    (end with a unique key) for the result to be deterministic.
    """
    order = _order(order_by, ascending)
    if limit > LONGEST_TOP_K:
        listed = numbered(df, order).where(F.col("rank") <= min(limit, LARGEST_RANK))
        return listed.select(F.col("rank").cast("int"), *columns).orderBy("rank")
    best = df.orderBy(*order).limit(max(limit, 0))
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), *columns).orderBy("rank")


def numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in the given order with a 1-based BIGINT ``rank``, however many rows it has.

    Spark sorts into ranges, one per task. The sorted table is stored with the
    place of every row in its range; the rows in earlier ranges are added to
    it. So no task sees more than its range, and the driver only one count
    per range.
    """
    ranges = stored(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("__range"), (F.monotonically_increasing_id() % ROWS_PER_TASK).alias("__place")
        ),
        "ranked",
    )
    counts = ranges.groupBy("__range").count().orderBy("__range").collect()
    starts = [0, *accumulate(row["count"] for row in counts)]
    offsets = [(row["__range"], start) for row, start in zip(counts, starts)]
    first = df.sparkSession.createDataFrame(offsets, "__range int, __start bigint")
    ranked = ranges.join(F.broadcast(first), "__range")
    return ranked.withColumn("rank", F.col("__start") + F.col("__place") + 1).drop("__range", "__place", "__start")


def words_by_sentiment(
    lexicon: DataFrame,
    positive: bool = True,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The most positive (or negative) words seen at least ``min_samples`` times.

    One direction governs all three sort keys ``avg_sentiment, count, word``:
    all descending when positive, all ascending otherwise, so among equal
    means the negative list puts the least frequent word first. There is no
    filter on the sign of the mean. A word whose every occurrence is
    unlabelled has a NULL mean, which counts as the smallest: it comes last
    in the positive list and first in the negative one. Columns: ``rank,
    word, count, total_sentiment, avg_sentiment``.
    """
    require_columns(lexicon, ["word", "count", "total_sentiment", "avg_sentiment"], "lexicon")
    qualified = lexicon.where(F.col("count") >= min_samples)
    return top_k(
        qualified,
        ["avg_sentiment", "count", "word"],
        not positive,
        limit,
        ["word", "count", "total_sentiment", "avg_sentiment"],
    )


def users_by_sentiment(
    users: DataFrame,
    positive: bool = True,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The authors with the most positive (or negative) mean label.

    Same rules as :func:`words_by_sentiment` with ``user`` as the last key.
    """
    require_columns(users, ["user", "count", "total_sentiment", "avg_sentiment"], "author summary")
    qualified = users.where(F.col("count") >= min_samples)
    return top_k(
        qualified,
        ["avg_sentiment", "count", "user"],
        not positive,
        limit,
        ["user", "count", "total_sentiment", "avg_sentiment"],
    )


def most_frequent_words(lexicon: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` words with the most occurrences, ties broken by word.

    Columns: ``rank, word, count, avg_sentiment``.
    """
    columns = ["word", "count", "avg_sentiment"]
    return top_k(lexicon, ["count", "word"], [False, True], limit, columns)


def most_active_users(users: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` authors with the most posts, ties broken by name.

    Columns: ``rank, user, count, avg_sentiment``.
    """
    columns = ["user", "count", "avg_sentiment"]
    return top_k(users, ["count", "user"], [False, True], limit, columns)


def top_words_per_hour(
    hourly_lexicon: DataFrame,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """For every hour, the ``limit`` most positive words seen ``min_samples`` times.

    ``hourly_lexicon`` is :func:`word_sentiment_by_hour`. The filter on the
    row number lets Spark insert a per-task group limit before the shuffle,
    so each task sends at most ``limit`` rows per hour. Columns: ``hour,
    rank, word, count, avg_sentiment``.
    """
    order = _order(["avg_sentiment", "count", "word"], False)
    window = Window.partitionBy("hour").orderBy(*order)
    return (
        hourly_lexicon.where(F.col("count") >= min_samples)
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= limit)
        .select("hour", F.col("rank").cast("int"), "word", "count", "avg_sentiment")
    )


def trending_words(daily_lexicon: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """What each date was about: the ``limit`` words used most beyond their usual share.

    ``daily_lexicon`` is ``word_sentiment_by_date``; it is read three times,
    so pass a stored one. ``excess`` is a word's count on the date minus the
    count expected if it were used evenly, rounded to 9 decimals. Columns:
    ``date, rank, word, count, excess, avg_sentiment``.
    """
    require_columns(daily_lexicon, ["date", "word", "count", "avg_sentiment"], "daily lexicon")
    # One row per date and one row in all, so the broadcasts stay small.
    dates = daily_lexicon.groupBy("date").agg(F.sum("count").alias("on_date"))
    everything = dates.agg(F.sum("on_date").alias("in_all"))
    words = daily_lexicon.groupBy("word").agg(F.sum("count").alias("of_word"))
    # As doubles, since the product of two large counts is beyond a BIGINT.
    expected = F.col("of_word").cast("double") * F.col("on_date") / F.col("in_all")
    compared = (
        daily_lexicon.join(words, "word")
        .join(F.broadcast(dates), "date")
        .join(F.broadcast(everything))
        .withColumn("excess", F.round(F.col("count") - expected, 9))
    )
    best = Window.partitionBy("date").orderBy(F.desc("excess"), "word")
    return (
        compared.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= limit)
        .select("date", F.col("rank").cast("int"), "word", "count", "excess", "avg_sentiment")
    )
