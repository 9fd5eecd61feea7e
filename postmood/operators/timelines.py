"""What authors do over time: their sessions, and their posts around a mention.

One account can have a large share of all posts, so no step sorts the posts of
an author in one task. Posts are first summed up per author and short stretch
of time, and only these sums, of which an author has a bounded number per day,
are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.operators.posts import prepare_posts
from postmood.operators.relations import mentioned_names

PAUSE_MINUTES = 30
MICROS_PER_MINUTE = 60_000_000
DAY_MINUTES = 24 * 60


def stretch(instant: str, minutes: int) -> Column:
    """The number of the stretch of so many minutes that an instant lies in."""
    return F.floor(F.unix_micros(instant) / F.lit(minutes * MICROS_PER_MINUTE))


def author_moments(posts: DataFrame) -> DataFrame:
    """``user, at, posts, total``: the posts of an author at one instant and their summed labels."""
    return (
        posts.where("user IS NOT NULL")
        .groupBy("user", F.col("timestamp").alias("at"))
        .agg(F.count("*").alias("posts"), F.sum("sentiment").alias("total"))
        .where("at IS NOT NULL")
    )


def author_sessions(posts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each author's sessions: ``user, started, ended, posts, avg_sentiment, change``.

    A post opens a session if it comes more than the pause after the author's
    post before it. ``change`` is the mean label of the posts from the middle
    of the session on minus that of the posts before; it is NULL when either is
    or when the session has one instant only. Posts without an author or an
    instant are left out.
    """
    pause = pause_minutes * MICROS_PER_MINUTE
    moments = author_moments(posts).withColumn("stretch", stretch("at", pause_minutes))
    # Posts in one stretch are never more than the pause apart.
    stretches = moments.groupBy("user", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("user").orderBy("stretch")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    session = Window.partitionBy("user", "session")
    placed = (
        stretches.withColumn("opens", (gap > pause).cast("int"))
        .withColumn("session", F.coalesce(F.sum("opens").over(in_order), F.lit(0)))
        .select("user", "stretch", F.min("first").over(session).alias("started"), F.max("last").over(session).alias("ended"))
    )
    late = 2 * F.unix_micros("at") >= F.unix_micros("started") + F.unix_micros("ended")

    def mean(chosen: Column) -> Column:
        return F.try_divide(F.sum(F.when(chosen, F.col("total"))), F.sum(F.when(chosen, F.col("posts"))))

    return (
        moments.join(placed, ["user", "stretch"])
        .groupBy("user", "started", "ended")
        .agg(
            F.sum("posts").alias("n"),
            F.try_divide(F.sum("total"), F.sum("posts")).alias("avg_sentiment"),
            (mean(late) - mean(~late)).alias("change"),
        )
        .select("user", "started", "ended", F.col("n").alias("posts"), "avg_sentiment", "change")
    )


def mood_around_mentions(raw: DataFrame) -> DataFrame:
    """The mentioned account's last post before and first post after every mention.

    One row per post and different name in it: ``tweet_id, user, mentioned_at,
    mention_sentiment, before_at, before_sentiment, after_at,
    after_sentiment``. ``user`` is the name mentioned. Where several posts of an
    account share an instant, their mean label is given. Posts at the very
    instant of the mention are neither before nor after. Where there is no such
    post, its columns are NULL.
    """
    posts = prepare_posts(raw).select("tweet_id", "user", "timestamp", "sentiment", mentioned_names("text").alias("names"))
    mentions = (
        posts.select("tweet_id", F.col("timestamp").alias("at"), "sentiment", F.explode_outer("names").alias("user"))
        .where("user IS NOT NULL AND at IS NOT NULL")
    )
    own = F.struct("at", F.try_divide("total", "posts").alias("sentiment"))
    moments = author_moments(posts).select("user", "at", own.alias("own"))
    asked = mentions.select("user", "at", F.lit(None).cast(moments.schema["own"].dataType).alias("own"))
    # One row per account and instant, with its posts if it has any there.
    line = (
        moments.unionByName(asked)
        .groupBy("user", "at")
        .agg(F.max("own").alias("own"))
        .withColumn("day", stretch("at", DAY_MINUTES))
    )
    days = line.where("own IS NOT NULL").groupBy("user", "day").agg(F.min("own").alias("first"), F.max("own").alias("last"))
    days = line.select("user", "day").distinct().join(days, ["user", "day"], "left")

    def nearest(column: str, keys: list[str], order: Column) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(earlier)

    days = days.select(
        "user", "day",
        nearest("last", ["user"], F.asc("day")).alias("last_before"),
        nearest("first", ["user"], F.desc("day")).alias("first_after"),
    )
    within = line.select(
        "user", "day", "at",
        nearest("own", ["user", "day"], F.asc("at")).alias("before"),
        nearest("own", ["user", "day"], F.desc("at")).alias("after"),
    )
    around = within.join(days, ["user", "day"]).select(
        "user", "at", F.coalesce("before", "last_before").alias("before"), F.coalesce("after", "first_after").alias("after")
    )
    return mentions.join(around, ["user", "at"]).select(
        "tweet_id",
        "user",
        F.col("at").alias("mentioned_at"),
        F.col("sentiment").alias("mention_sentiment"),
        F.col("before.at").alias("before_at"),
        F.col("before.sentiment").alias("before_sentiment"),
        F.col("after.at").alias("after_at"),
        F.col("after.sentiment").alias("after_sentiment"),
    )
