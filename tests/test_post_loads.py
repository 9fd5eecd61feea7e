"""Loading posts once: repeated deliveries change nothing. The posts are made up for the test."""

from __future__ import annotations

from postmood.operators import prepare_posts, word_sentiments
from postmood.plans.post_loads import PostLoads
from postmood.sources.posts import RAW_POSTS_DDL

DATE = "Mon May 10 10:00:00 UTC 2010"
SUN = (4, 1, DATE, "NO_QUERY", "ana", "sun sun")
OTHER_SUN = (4, 1, DATE, "NO_QUERY", "ana", "Sun sun")
RAIN = (0, 2, DATE, None, "ben", "rain")
JUNK = (1, None, "junk", None, "ben", "fog")
NAMELESS = (4, 3, DATE, None, None, "mist")


def _words(lexicon):
    return sorted(tuple(row) for row in lexicon.collect())


def test_loads_add_up_and_repeat_nothing(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, RAW_POSTS_DDL)
    loads = PostLoads(spark, f"{scratch}/tables")
    first = [SUN, SUN, OTHER_SUN, JUNK, JUNK]
    assert loads.load(frame(first)) == {"loaded": 2, "quarantined": 2, "copies": 1}
    before = _words(loads.lexicon())
    assert before == _words(word_sentiments(prepare_posts(frame([SUN, OTHER_SUN]))))
    assert loads.load(frame(first)) == {"loaded": 0, "quarantined": 0, "copies": 5}
    assert _words(loads.lexicon()) == before and loads.loads().count() == 1
    assert loads.load(frame([RAIN, SUN, NAMELESS, JUNK])) == {"loaded": 1, "quarantined": 1, "copies": 2}
    assert _words(loads.lexicon()) == _words(word_sentiments(prepare_posts(frame([SUN, OTHER_SUN, RAIN]))))
    assert loads.posts().count() == 3
    assert sorted(row.reasons for row in loads.quarantine().collect()) == [
        ["null_id", "bad_polarity", "bad_datetime"], ["null_id", "bad_polarity", "bad_datetime"], ["null_user"]
    ]


def test_an_empty_load(spark, scratch):
    loads = PostLoads(spark, f"{scratch}/tables")
    assert loads.load(spark.createDataFrame([], RAW_POSTS_DDL)) == {"loaded": 0, "quarantined": 0, "copies": 0}
    assert loads.posts().count() == loads.quarantine().count() == loads.lexicon().count() == 0
    assert loads.load(spark.createDataFrame([SUN], RAW_POSTS_DDL))["loaded"] == 1
