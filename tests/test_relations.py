"""Relations between posts, erasure and the place of unlabelled words, with values worked out by hand.

All posts are made up for the test.
"""

from __future__ import annotations

import re

import pyarrow as pa

from postmood.operators import prepare_posts, words_by_sentiment
from postmood.plans.stored_tables import ErasableTables, erase_authors, store_tables, stored_lexicon, stored_posts
from postmood.sources.posts import RAW_POSTS_DDL

WHEN = "Mon May 11 03:17:40 UTC 2009"
POSTS = [
    (4, 1, WHEN, "NO_QUERY", "ana", "sunny day"),
    (4, 1, WHEN, "NO_QUERY", "ana", "sunny day"),
    (0, 2, WHEN, "NO_QUERY", "ben", "sunny @ana @ana a@ben"),
    (None, 3, WHEN, "NO_QUERY", None, "fog fog"),
    (4, 4, WHEN, "NO_QUERY", "cy", None),
]


def test_unlabelled_words_come_first_in_the_negative_list_and_last_in_the_positive(spark):
    lexicon = spark.createDataFrame(
        [("fog", 2, None, None), ("rain", 2, -2.0, -1.0), ("sun", 2, 2.0, 1.0)],
        "word string, count bigint, total_sentiment double, avg_sentiment double",
    )
    assert [r.word for r in words_by_sentiment(lexicon, positive=False).collect()] == ["fog", "rain", "sun"]
    assert [r.word for r in words_by_sentiment(lexicon, positive=True).collect()] == ["sun", "rain", "fog"]


def test_erasing_twice_changes_nothing(spark, scratch):
    posts = prepare_posts(spark.createDataFrame(POSTS, RAW_POSTS_DDL))
    requests = spark.createDataFrame([("ana",), ("ana",), (None,), ("Ben",)], "user string")
    store_tables(spark, posts, f"{scratch}/first")
    erase_authors(spark, f"{scratch}/first", requests, f"{scratch}/second")
    erase_authors(spark, f"{scratch}/second", requests, f"{scratch}/third")
    left = sorted((r.word, r["count"]) for r in stored_lexicon(spark, f"{scratch}/second").collect())
    assert left == [("aben", 1), ("ana", 2), ("fog", 2), ("sunny", 1)]
    again = sorted((r.word, r["count"]) for r in stored_lexicon(spark, f"{scratch}/third").collect())
    assert again == left


def test_no_copy_outlives_an_erasure(spark):
    posts = prepare_posts(spark.createDataFrame(POSTS, RAW_POSTS_DDL))
    tables = ErasableTables(spark, posts)
    first = tables.folder
    tables.erase(spark.createDataFrame([("ana",), (None,)], "user string"))
    assert tables.folder != first
    assert stored_posts(spark, first).count() == 0 and stored_lexicon(spark, first).count() == 0
    assert stored_posts(spark, tables.folder).where("user = 'ana'").count() == 0
    assert stored_posts(spark, tables.folder).count() == posts.where("user IS NULL OR user != 'ana'").count()
