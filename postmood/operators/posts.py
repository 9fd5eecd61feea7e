"""Build the posts table from raw labelled posts, and explode it into words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import scale_polarity
from postmood.functions.reuse import reused
from postmood.functions.text import add_post_tokens
from postmood.functions.time import parse_timestamp
from postmood.sources.posts import require_columns

POSTS_COLUMNS = ("tweet_id", "user", "text", "timestamp", "sentiment", "tokens")


def prepare_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn raw labelled posts into the posts table, one row per raw row.

    Columns: ``tweet_id, user, text, timestamp, sentiment, tokens`` plus any
    ``keep`` columns copied from ``raw``. ``text`` is the original text; the
    cleaned text only feeds ``tokens``. A date that does not parse gives a
    NULL ``timestamp`` and the row stays. Repeated rows and repeated or NULL
    ids are kept as they are and never paired with each other, so this is a
    projection over the scan with no shuffle. If ``raw`` already has a
    ``timestamp`` column it is used instead of parsing ``datetime``.
    """
    has_timestamp = "timestamp" in raw.columns
    required = ["polarity", "tweet_id", "user", "text"] + ([] if has_timestamp else ["datetime"])
    require_columns(raw, required + list(keep), "raw posts")
    if has_timestamp:
        timestamp = F.col("timestamp").cast("timestamp")
    else:
        sc = raw.sparkSession.sparkContext
        timestamp = reused(sc, "instant_of_datetime", lambda: parse_timestamp(F.col("datetime")))
    posts = raw.select(
        F.col("tweet_id").cast("bigint").alias("tweet_id"),
        F.col("user").cast("string").alias("user"),
        F.col("text").cast("string").alias("text"),
        timestamp.alias("timestamp"),
        scale_polarity("polarity").alias("sentiment"),
        *keep,
    )
    return add_post_tokens(posts, "text", "tokens").select(*POSTS_COLUMNS, *keep)


def explode_words(posts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``tweet_id, pos, sentiment, word`` plus ``carry``.

    ``pos`` is the 0-based position in ``tokens``; a post with no tokens
    gives no rows. ``posexplode_outer`` followed by a NULL filter keeps the
    cleaning chain evaluated once: with a plain ``posexplode`` the optimizer
    infers a non-empty-array filter and inlines the whole text pipeline into
    it a second time.
    """
    require_columns(posts, ["tweet_id", "sentiment", "tokens", *carry], "posts")
    return (
        posts.select(
            "tweet_id",
            F.posexplode_outer("tokens").alias("pos", "word"),
            "sentiment",
            *carry,
        )
        .where(F.col("pos").isNotNull())
        .select("tweet_id", "pos", "sentiment", "word", *carry)
    )
