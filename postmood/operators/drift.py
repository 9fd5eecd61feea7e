"""Words whose mean label changes over the period of the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.time import epoch_seconds
from postmood.operators.posts import explode_words
from postmood.operators.rankings import top_k

MIN_SAMPLES = 20
LIMIT = 20


def lexicon_drift(posts: DataFrame, min_samples: int = MIN_SAMPLES, limit: int = LIMIT) -> DataFrame:
    """The words whose mean label differs most between the halves of the period.

    The period runs from the first to the last instant of the posts and is
    halved in time; the middle belongs to the second half. A word needs
    ``min_samples`` occurrences and a mean in both halves. ``drift`` is the
    second mean minus the first, rounded to 9 decimals. Rows are ordered by
    absolute drift, occurrences and word, all descending. Columns: ``rank,
    word, first_count, first_avg, second_count, second_avg, drift``.
    """
    seconds = posts.select(epoch_seconds("timestamp").alias("at"))
    period = seconds.agg(((F.min("at") + F.max("at")) / 2).alias("middle"))
    # One row, so the broadcast has a fixed size.
    timed = posts.select("tweet_id", "sentiment", "tokens", epoch_seconds("timestamp").alias("at")).join(
        F.broadcast(period)
    )
    in_second = (F.col("at") >= F.col("middle")).alias("in_second")
    tokens = F.when(F.col("at").isNotNull(), F.col("tokens")).alias("tokens")
    words = explode_words(timed.select("tweet_id", "sentiment", tokens, in_second), carry=["in_second"])

    def half(name: str, chosen) -> list:
        label = F.when(chosen, F.col("sentiment"))
        return [F.count_if(chosen).alias(f"{name}_count"), F.sum(label).alias(f"{name}_total")]

    halves = words.groupBy("word").agg(*half("first", ~F.col("in_second")), *half("second", F.col("in_second")))
    first = F.try_divide("first_total", "first_count")
    second = F.try_divide("second_total", "second_count")
    compared = (
        halves.where((F.col("first_count") >= min_samples) & (F.col("second_count") >= min_samples))
        .select("word", "first_count", first.alias("first_avg"), "second_count", second.alias("second_avg"))
        .where("first_avg IS NOT NULL AND second_avg IS NOT NULL")
        .withColumn("drift", F.round(F.col("second_avg") - F.col("first_avg"), 9))
        .withColumn("size", F.abs("drift"))
        .withColumn("samples", F.col("first_count") + F.col("second_count"))
    )
    columns = ["word", "first_count", "first_avg", "second_count", "second_avg", "drift"]
    return top_k(compared, ["size", "samples", "word"], False, limit, columns)


def mood_change_points(daily_lexicon: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The date on which a word's mean label shifts most for good.

    ``daily_lexicon`` is ``word_sentiment_by_date``. Every date of a word but its first
    splits its occurrences into those before and those from that date on. The
    change point is the split with the greatest ``strength``, the squared
    difference of the two means times ``n1 * n2 / (n1 + n2)``, and the earliest
    of equals. Words with fewer than ``min_samples`` occurrences or without any
    shift have no row. Columns: ``word, date, before_count, before_avg,
    after_count, after_avg, strength``.
    """
    # A word has at most one row per date, so no window grows with the posts.
    whole = Window.partitionBy("word")
    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce("total_sentiment", F.lit(0.0))
    split = daily_lexicon.select(
        "word", "date",
        F.sum("count").over(whole).alias("count"), F.sum(total).over(whole).alias("total"),
        F.sum("count").over(earlier).alias("before_count"), F.sum(total).over(earlier).alias("before_total"),
    ).where((F.col("count") >= min_samples) & F.col("before_count").isNotNull())
    compared = split.select(
        "word", "date", "before_count", (F.col("before_total") / F.col("before_count")).alias("before_avg"),
        (F.col("count") - F.col("before_count")).alias("after_count"),
        ((F.col("total") - F.col("before_total")) / (F.col("count") - F.col("before_count"))).alias("after_avg"),
    )
    n1, n2 = F.col("before_count").cast("double"), F.col("after_count").cast("double")
    strength = F.round(n1 * n2 / (n1 + n2) * F.pow(F.col("after_avg") - F.col("before_avg"), 2), 9)
    columns = ["date", "before_count", "before_avg", "after_count", "after_avg", "strength"]
    best = F.max_by(F.struct(*columns), F.struct("strength", -F.unix_date("date")))
    return (
        compared.withColumn("strength", strength).where("strength > 0").groupBy("word").agg(best.alias("best"))
        .select("word", "best.*")
    )
