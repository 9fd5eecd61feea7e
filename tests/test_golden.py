"""A small hand-built corpus through every command, with values worked out by hand.

The eight posts are made up for the test. They cover links, retweet markers,
mentions, HTML entities, accented letters, punctuation-only text, stop-word
only text, a zoned date out of UTC, and user names differing only in case.
"""

from __future__ import annotations

import pytest

from postmood.functions.time import utc_hour
from postmood.operators import (
    explode_words,
    prepare_posts,
    sentiment_at_hour,
    sentiment_by_hour,
    sentiment_of_tweet,
    sentiment_of_user,
    sentiment_of_word,
    user_sentiments,
    users_by_sentiment,
    word_sentiments,
    words_by_sentiment,
)
from postmood.sources.posts import RAW_POSTS_DDL, read_posts_csv, write_posts_csv

CORPUS = [
    (4, 1, "Mon May 11 03:17:40 UTC 2009", "NO_QUERY", "ana", "I love love this phone!"),
    (0, 2, "Mon May 11 03:59:59 UTC 2009", "phone", "ben", "RT I don't love this phone"),
    (4, 3, "Mon May 11 03:00:00 UTC 2009", "NO_QUERY", "ana", "http://example.com/a Great coffee"),
    (2, 4, "Mon May 11 04:00:00 UTC 2009", "NO_QUERY", "cy", "@ana coffee,  #phone https://example.com/b"),
    (0, 5, "Mon Apr 06 22:19:45 PDT 2009", "NO_QUERY", "ben", "Bad café &amp; bad coffee"),
    (0, 6, "Tue May 12 01:10:00 UTC 2009", "NO_QUERY", "Ana", "!!!"),
    (2, 7, "Tue May 12 01:15:00 UTC 2009", "NO_QUERY", "dee", "the and of"),
    (4, 2300000000, "Tue May 12 01:05:00 UTC 2009", "NO_QUERY", "cy", "It is not great"),
]

EXPECTED_POSTS = [
    (1, 3, 1.0, ["love", "love", "phone"]),
    (2, 3, -1.0, ["dont", "love", "phone"]),
    (3, 3, 1.0, ["", "great", "coffee"]),
    (4, 4, 0.0, ["ana", "coffee", "phone"]),
    (5, 5, -1.0, ["bad", "caf", "amp", "bad", "coffee"]),
    (6, 1, -1.0, [""]),
    (7, 1, 0.0, []),
    (2300000000, 1, 1.0, ["great"]),
]

EXPECTED_WORDS = {
    "": (2, 0.0), "amp": (1, -1.0), "ana": (1, 0.0), "bad": (2, -2.0), "caf": (1, -1.0),
    "coffee": (3, 0.0), "dont": (1, -1.0), "great": (2, 2.0), "love": (3, 1.0), "phone": (3, 0.0),
}
EXPECTED_USERS = {"Ana": (1, -1.0), "ana": (2, 2.0), "ben": (2, -2.0), "cy": (2, 1.0), "dee": (1, 0.0)}
EXPECTED_HOURS = {1: (3, 0.0), 3: (3, 1.0), 4: (1, 0.0), 5: (1, -1.0)}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(CORPUS, RAW_POSTS_DDL)


@pytest.fixture(scope="module")
def posts(raw):
    return prepare_posts(raw).cache()


def test_posts_table(posts):
    rows = posts.select("tweet_id", utc_hour("timestamp").alias("hour"), "sentiment", "tokens")
    got = sorted((r.tweet_id, r.hour, r.sentiment, r.tokens) for r in rows.collect())
    assert got == sorted(EXPECTED_POSTS)
    assert posts.columns == ["tweet_id", "user", "text", "timestamp", "sentiment", "tokens"]


def test_posts_keep_original_text(posts, raw):
    assert sorted(r.text for r in posts.collect()) == sorted(r[5] for r in CORPUS)


def test_word_lexicon(posts):
    got = {r.word: (r["count"], r.total_sentiment) for r in word_sentiments(posts).collect()}
    assert got == EXPECTED_WORDS
    for r in word_sentiments(posts).collect():
        assert r.avg_sentiment == r.total_sentiment / r["count"]


def test_author_summary(posts):
    got = {r.user: (r["count"], r.total_sentiment) for r in user_sentiments(posts).collect()}
    assert got == EXPECTED_USERS


def test_hour_summary(posts):
    got = {r.hour: (r["count"], r.total_sentiment) for r in sentiment_by_hour(posts).collect()}
    assert got == EXPECTED_HOURS


def test_word_rankings_in_order(posts):
    lexicon = word_sentiments(posts)
    positive = words_by_sentiment(lexicon).collect()
    assert [r.word for r in positive] == ["great", "love", "phone", "coffee", "", "bad"]
    assert [r.rank for r in positive] == [1, 2, 3, 4, 5, 6]
    negative = words_by_sentiment(lexicon, positive=False).collect()
    assert [r.word for r in negative] == ["bad", "", "coffee", "phone", "love", "great"]


def test_user_rankings_in_order(posts):
    users = user_sentiments(posts)
    assert [r.user for r in users_by_sentiment(users).collect()] == ["ana", "cy", "ben"]
    assert [r.user for r in users_by_sentiment(users, positive=False).collect()] == ["ben", "cy", "ana"]


@pytest.mark.parametrize("limit", [0, -1])
def test_non_positive_limit_gives_no_rows(posts, limit):
    assert words_by_sentiment(word_sentiments(posts), limit=limit).count() == 0


def test_limit_beyond_rows_returns_all(posts):
    lexicon = word_sentiments(posts)
    every = words_by_sentiment(lexicon, min_samples=1, limit=100).collect()
    assert len(every) == 10
    for limit in (1_000_000, 10**9, 10**12):
        assert words_by_sentiment(lexicon, min_samples=1, limit=limit).collect() == every


def test_sentiment_of_tweet_breakdown(spark, posts):
    probe = " Great great  the coffee bad! great"
    rows = sentiment_of_tweet(spark, word_sentiments(posts), probe).collect()
    got = [(r.word, r.found, r.avg_sentiment, r["count"]) for r in rows]
    assert got == [
        ("Great", False, 0.0, 0),
        ("great", True, 1.0, 2),
        ("the", False, 0.0, 0),
        ("coffee", True, 0.0, 3),
        ("bad!", False, 0.0, 0),
        ("great", True, 1.0, 2),
    ]
    assert [r.pos for r in rows] == list(range(6))


def test_sentiment_of_tweet_rejects_long_and_null_text(spark, posts):
    lexicon = word_sentiments(posts)
    assert sentiment_of_tweet(spark, lexicon, "a" * 140).count() == 1
    with pytest.raises(ValueError):
        sentiment_of_tweet(spark, lexicon, "a" * 141)
    with pytest.raises(ValueError):
        sentiment_of_tweet(spark, lexicon, None)
    assert sentiment_of_tweet(spark, lexicon, "").count() == 0


def test_sentiment_of_tweet_returns_every_word(spark, posts):
    text = " ".join(["love"] * 25)
    assert sentiment_of_tweet(spark, word_sentiments(posts), text).count() == 25


def test_user_lookup_uses_true_mean(spark, posts):
    row = sentiment_of_user(spark, user_sentiments(posts), "ana").collect()[0]
    assert (row.found, row["count"], row.avg_sentiment) == (True, 2, 1.0)
    missing = sentiment_of_user(spark, user_sentiments(posts), "nobody").collect()[0]
    assert (missing.found, missing["count"], missing.avg_sentiment) == (False, 0, None)


def test_word_lookup_is_exact(spark, posts):
    lexicon = word_sentiments(posts)
    assert sentiment_of_word(spark, lexicon, "love").collect()[0].found is True
    for word in ("Love", "love!", " love", "the"):
        assert sentiment_of_word(spark, lexicon, word).collect()[0].found is False


def test_hour_lookup(posts):
    row = sentiment_at_hour(posts, 3).collect()[0]
    assert (row.hour, row["count"], row.total_sentiment) == (3, 3, 1.0)
    empty = sentiment_at_hour(posts, 12).collect()[0]
    assert (empty.hour, empty["count"], empty.total_sentiment, empty.avg_sentiment) == (12, 0, None, None)
    for bad in (24, -1, 1.5, True):
        with pytest.raises(ValueError):
            sentiment_at_hour(posts, bad)


def test_repeated_and_null_ids_are_not_paired(spark):
    raw = spark.createDataFrame(
        [
            (4, 9, "Mon May 11 03:17:40 UTC 2009", "q", "u", "good day"),
            (0, 9, "Mon May 11 03:17:40 UTC 2009", "q", "v", "bad day"),
            (4, None, "Mon May 11 03:17:40 UTC 2009", "q", "w", "good"),
        ],
        RAW_POSTS_DDL,
    )
    assert prepare_posts(raw).count() == 3
    assert explode_words(prepare_posts(raw)).count() == 5


def test_null_user_text_and_label(spark):
    raw = spark.createDataFrame(
        [
            (4, 1, "Mon May 11 03:17:40 UTC 2009", "q", None, "good"),
            (4, 2, "Mon May 11 03:17:40 UTC 2009", "q", "x", None),
            (None, 3, "Mon May 11 03:17:40 UTC 2009", "q", "x", "good"),
        ],
        RAW_POSTS_DDL,
    )
    posts = prepare_posts(raw)
    assert {r.tweet_id: r.tokens for r in posts.collect()}[2] == []
    users = {r.user: (r["count"], r.avg_sentiment) for r in user_sentiments(posts).collect()}
    assert users == {"x": (2, 0.5)}
    words = {r.word: (r["count"], r.total_sentiment) for r in word_sentiments(posts).collect()}
    assert words == {"good": (2, 1.0)}


def test_csv_round_trip_with_quotes_and_newlines(spark, scratch):
    # Made-up rows whose texts hold commas, doubled quotes, line breaks and edge spaces.
    rows = CORPUS + [
        (4, 10, "Mon May 11 03:17:40 UTC 2009", "NO_QUERY", "q", 'say "hi", ok'),
        (0, 11, "Mon May 11 03:17:40 UTC 2009", "NO_QUERY", "r", "two\nlines\tand  "),
        (2, 12, "Mon May 11 03:17:40 UTC 2009", "NO_QUERY", "s", "  lead, trail  "),
    ]
    df = spark.createDataFrame(rows, RAW_POSTS_DDL)
    write_posts_csv(df, f"{scratch}/csv")
    back = read_posts_csv(spark, f"{scratch}/csv")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
