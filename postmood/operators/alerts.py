"""Authors whose mood has dropped: each date's last week against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.time import utc_date
from postmood.sources.posts import require_columns

MIN_POSTS = 5
MIN_DECLINE = 0.5
WEEK = 7


def daily_totals(posts: DataFrame) -> DataFrame:
    """Per author and UTC date: ``user, date, posts, total``, the last being the summed label."""
    require_columns(posts, ["user", "timestamp", "sentiment"], "posts")
    labels = posts.where("user IS NOT NULL").select(
        "user", utc_date("timestamp").alias("date"), F.coalesce("sentiment", F.lit(0.0)).alias("label")
    )
    totals = labels.groupBy("user", "date").agg(F.count("date").alias("posts"), F.sum("label").alias("total"))
    # Posts without an instant form a group of 0 dates; a filter on the date would parse it twice.
    return totals.where("posts > 0")


def compared_weeks(
    days: DataFrame, min_posts: int = MIN_POSTS, min_decline: float = MIN_DECLINE, newest: str | None = None
) -> DataFrame:
    """``user, date, posts, avg_sentiment, decline, alert`` where both weeks hold enough posts.

    ``days`` holds daily totals; those of one author and date may be spread
    over several rows. Only dates with a post of the author are compared.
    Posts are only ever added, so a date that was an alert once stays in this
    table, and ``alert`` turns false if late posts refute it. ``newest`` names
    a column of ``days`` whose maximum over both weeks is returned too.
    """
    measures = [F.sum("posts").alias("posts"), F.sum("total").alias("total")]
    by_date = Window.partitionBy("user").orderBy(F.unix_date("date"))
    last_week = by_date.rangeBetween(1 - WEEK, 0)
    week_before = by_date.rangeBetween(1 - 2 * WEEK, -WEEK)
    both_weeks = by_date.rangeBetween(1 - 2 * WEEK, 0)
    extra = [newest] if newest else []
    totals = days.groupBy("user", "date").agg(*measures, *[F.max(c).alias(c) for c in extra]).select(
        "user",
        "date",
        F.sum("posts").over(last_week).alias("posts"),
        F.sum("total").over(last_week).alias("total"),
        F.sum("posts").over(week_before).alias("earlier_posts"),
        F.sum("total").over(week_before).alias("earlier_total"),
        *[F.max(c).over(both_weeks).alias(c) for c in extra],
    )
    enough = totals.where((F.col("posts") >= min_posts) & (F.col("earlier_posts") >= min_posts))
    mean = F.col("total") / F.col("posts")
    decline = F.round(F.col("earlier_total") / F.col("earlier_posts") - mean, 9)
    compared = enough.select("user", "date", "posts", mean.alias("avg_sentiment"), decline.alias("decline"), *extra)
    return compared.withColumn("alert", F.col("decline") >= min_decline)


def mood_alerts(posts: DataFrame, min_posts: int = MIN_POSTS, min_decline: float = MIN_DECLINE) -> DataFrame:
    """Every author and date whose last week's mean label is ``min_decline`` below the week before."""
    return compared_weeks(daily_totals(posts), min_posts, min_decline).where("alert").drop("alert")
