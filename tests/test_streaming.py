"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor repeat.

Input files are written by the test, a few rows at a time, to play the part
of arriving data. The posts are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postmood.operators import (
    prepare_posts,
    sentiment_by_hour,
    sentiment_of_tweets,
    user_sentiments,
    word_sentiments,
    words_by_sentiment,
)
from postmood.operators.alerts import mood_alerts
from postmood.sources.posts import PROBE_TEXTS_DDL, RAW_POSTS_DDL
from postmood.streaming import (
    probe_texts_stream,
    raw_posts_stream,
    read_latest_batch,
    read_latest_rows,
    start_event_time_windows,
    start_ingest_posts,
    start_mood_alerts,
    start_score_texts,
    start_sentiment_by_hour,
    start_top_words,
    start_user_sentiments,
    start_word_sentiments,
)
from postmood.streaming.jobs import ALERT_COLUMNS, HOUR_COLUMNS, LEXICON_COLUMNS, RANKING_COLUMNS, USER_COLUMNS

WORDS = ["good", "bad", "happy", "sad", "coffee", "rain", "sun", "love", "hate", "day"]
ZONES = ["PDT", "UTC", "EST", "PST"]


def _posts(first: int, count: int):
    rows = []
    for i in range(first, first + count):
        words = " ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 2 + i % 4))
        polarity = None if i % 37 == 0 else (0, 2, 4)[i % 3]
        user = None if i % 41 == 0 else ("busy" if i % 3 == 0 else f"user{i % 7}")
        text = None if i % 43 == 0 else ("" if i % 47 == 0 else f"RT {words}!")
        date = "junk" if i % 53 == 0 else f"Mon May {10 + i % 5:02d} {i % 24:02d}:{i % 60:02d}:00 {ZONES[i % 4]} 2010"
        rows.append((polarity, 1000 + i, date, "NO_QUERY", user, text))
    # A row delivered twice, as the feed sometimes does.
    rows.append(rows[0])
    return rows


def _deliver(spark, source: str, name: str, rows, ddl: str = RAW_POSTS_DDL) -> None:
    out = f"{source}-scratch/{name}"
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.makedirs(source, exist_ok=True)
    os.link(os.path.join(out, part), os.path.join(source, f"{name}.parquet"))


@pytest.fixture()
def arrivals(spark, scratch):
    """Three files; the job runs after the first two, then restarts for the third."""
    source = f"{scratch}/source"
    batches = [_posts(0, 40), _posts(40, 40), _posts(80, 60)]
    return source, batches


def _run_with_restart(spark, source, batches, start):
    _deliver(spark, source, "a", batches[0])
    _deliver(spark, source, "b", batches[1])
    start().awaitTermination()
    _deliver(spark, source, "c", batches[2])
    start().awaitTermination()
    start().awaitTermination()
    return spark.createDataFrame([r for b in batches for r in b], RAW_POSTS_DDL)


def _same(a, b):
    assert sorted(a.collect()) == sorted(b.collect())


def test_ingest_posts_exactly_once(spark, scratch, arrivals):
    source, batches = arrivals
    out, cp = f"{scratch}/posts", f"{scratch}/cp"

    def start():
        return start_ingest_posts(raw_posts_stream(spark, source, max_files_per_trigger=1), out, cp)

    everything = _run_with_restart(spark, source, batches, start)
    _same(spark.read.parquet(out), prepare_posts(everything))


def test_word_sentiments_stream(spark, scratch, arrivals):
    source, batches = arrivals
    table, cp = f"{scratch}/lexicon", f"{scratch}/cp"

    def start():
        return start_word_sentiments(raw_posts_stream(spark, source, max_files_per_trigger=1), table, cp)

    everything = _run_with_restart(spark, source, batches, start)
    got = read_latest_rows(spark, table, ["word"], LEXICON_COLUMNS)
    _same(got, word_sentiments(prepare_posts(everything)).select(*LEXICON_COLUMNS))


def test_user_sentiments_stream(spark, scratch, arrivals):
    source, batches = arrivals
    table, cp = f"{scratch}/users", f"{scratch}/cp"

    def start():
        return start_user_sentiments(raw_posts_stream(spark, source, max_files_per_trigger=1), table, cp)

    everything = _run_with_restart(spark, source, batches, start)
    got = read_latest_rows(spark, table, ["user"], USER_COLUMNS)
    _same(got, user_sentiments(prepare_posts(everything)).select(*USER_COLUMNS))


def test_sentiment_by_hour_stream(spark, scratch, arrivals):
    source, batches = arrivals
    table, cp = f"{scratch}/hours", f"{scratch}/cp"

    def start():
        return start_sentiment_by_hour(raw_posts_stream(spark, source, max_files_per_trigger=1), table, cp)

    everything = _run_with_restart(spark, source, batches, start)
    got = read_latest_rows(spark, table, ["hour"], HOUR_COLUMNS)
    _same(got, sentiment_by_hour(prepare_posts(everything)).select(*HOUR_COLUMNS))


def test_top_words_stream(spark, scratch, arrivals):
    source, batches = arrivals
    table, cp = f"{scratch}/ranking", f"{scratch}/cp"

    def start():
        return start_top_words(raw_posts_stream(spark, source, max_files_per_trigger=1), table, cp)

    everything = _run_with_restart(spark, source, batches, start)
    got = read_latest_batch(spark, table, RANKING_COLUMNS).orderBy("rank").collect()
    want = words_by_sentiment(word_sentiments(prepare_posts(everything))).select(*RANKING_COLUMNS)
    assert got == want.collect()


def test_score_texts_stream(spark, scratch):
    lexicon_rows = [("good", 4, 3.0, 0.75), ("bad", 2, -2.0, -1.0)]
    lexicon = spark.createDataFrame(lexicon_rows, "word STRING, count BIGINT, total_sentiment DOUBLE, avg_sentiment DOUBLE")
    texts = [
        (1, "good bad Good"), (2, None), (3, "x" * 141), (4, ""), (5, "  good  "), (6, "good bad Good"),
    ]
    source, out, cp = f"{scratch}/texts", f"{scratch}/scores", f"{scratch}/cp"
    _deliver(spark, source, "a", texts[:3], PROBE_TEXTS_DDL)

    def start():
        return start_score_texts(lexicon, probe_texts_stream(spark, source, 1), out, cp)

    start().awaitTermination()
    _deliver(spark, source, "b", texts[3:], PROBE_TEXTS_DDL)
    start().awaitTermination()
    start().awaitTermination()
    want = sentiment_of_tweets(lexicon, spark.createDataFrame(texts, PROBE_TEXTS_DDL))
    _same(spark.read.parquet(out), want)
    assert spark.read.parquet(out).count() == 7


def test_event_time_windows_drop_late_rows(spark, scratch):
    def post(i, date):
        return (4, i, date, "q", "u", "good")

    early = [post(1, "Mon May 10 10:15:00 UTC 2010"), post(2, "Mon May 10 10:45:00 UTC 2010")]
    later = [post(3, "Mon May 10 20:00:00 UTC 2010")]
    # Arrives after the watermark passed its window: dropped.
    late = [post(4, "Mon May 10 10:30:00 UTC 2010"), post(5, "Mon May 10 23:30:00 UTC 2010")]
    source, out, cp = f"{scratch}/source", f"{scratch}/windows", f"{scratch}/cp"

    def start():
        stream = raw_posts_stream(spark, source, max_files_per_trigger=1)
        return start_event_time_windows(stream, out, cp, window="1 hour", allowed_lateness="2 hours")

    _deliver(spark, source, "a", early)
    _deliver(spark, source, "b", later)
    start().awaitTermination()
    _deliver(spark, source, "c", late)
    start().awaitTermination()
    rows = spark.read.parquet(out).orderBy("window_start").collect()
    got = [(r.window_start.strftime("%H:%M"), r["count"]) for r in rows]
    assert ("10:00", 2) in got
    assert all(start != "10:00" or count == 2 for start, count in got)


def test_stream_reads_csv_sources(spark, scratch):
    source = f"{scratch}/csv"
    df = spark.createDataFrame(_posts(0, 20), RAW_POSTS_DDL)
    from postmood.sources.posts import write_posts_csv

    write_posts_csv(df, source)
    out, cp = f"{scratch}/posts", f"{scratch}/cp"
    start_ingest_posts(raw_posts_stream(spark, source, fmt="csv"), out, cp).awaitTermination()
    got = spark.read.parquet(out).select("tweet_id", "sentiment", F.size("tokens").alias("n"))
    want = prepare_posts(df).select("tweet_id", "sentiment", F.size("tokens").alias("n"))
    _same(got, want)


@pytest.mark.parametrize("stop_after", [0.0, 1.5, 4.0])
def test_stop_at_any_moment_then_restart(spark, scratch, stop_after):
    """Stop a continuously triggered job at an arbitrary moment, then finish the rest."""
    import time

    source = f"{scratch}/source"
    batches = [_posts(i * 30, 30) for i in range(5)]
    for i, rows in enumerate(batches):
        _deliver(spark, source, f"f{i}", rows)
    posts_dir, lexicon_dir = f"{scratch}/posts", f"{scratch}/lexicon"

    def start(continuous: bool):
        trigger = {"processing_time": "0 seconds"} if continuous else {}
        return (
            start_ingest_posts(
                raw_posts_stream(spark, source, max_files_per_trigger=1), posts_dir, f"{scratch}/cp1", **trigger
            ),
            start_word_sentiments(
                raw_posts_stream(spark, source, max_files_per_trigger=1), lexicon_dir, f"{scratch}/cp2", **trigger
            ),
        )

    running = start(continuous=True)
    time.sleep(stop_after)
    for query in running:
        query.stop()
    for query in start(continuous=False):
        query.awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], RAW_POSTS_DDL)
    _same(spark.read.parquet(posts_dir), prepare_posts(everything))
    got = read_latest_rows(spark, lexicon_dir, ["word"], LEXICON_COLUMNS)
    _same(got, word_sentiments(prepare_posts(everything)).select(*LEXICON_COLUMNS))


def test_mood_alerts_follow_late_posts(spark, scratch):
    source, table, cp = f"{scratch}/source", f"{scratch}/alerts", f"{scratch}/cp"

    def posts(day: int, polarity: int, count: int, user: str = "ana"):
        return [(polarity, day * 100 + i, f"Mon May {day:02d} 12:00:00 UTC 2010", None, user, "day") for i in range(count)]

    def start():
        return start_mood_alerts(raw_posts_stream(spark, source, max_files_per_trigger=1), table, cp)

    def alerts():
        rows = read_latest_rows(spark, table, ["user", "date"], ALERT_COLUMNS)
        return sorted((r.user, r.date.day, r.posts, r.avg_sentiment, r.decline) for r in rows.where("alert").collect())

    batches = [posts(3, 4, 5) + posts(10, 0, 5) + posts(11, 0, 1) + posts(10, 0, 9, "ben"), posts(4, 0, 15), posts(3, 4, 40)]
    _deliver(spark, source, "a", batches[0])
    start().awaitTermination()
    # On the 11th, the week before begins on the 29th of April and still holds the 3rd of May.
    assert alerts() == [("ana", 10, 5, -1.0, 2.0), ("ana", 11, 6, -1.0, 2.0)]
    _deliver(spark, source, "b", batches[1])
    start().awaitTermination()
    late = alerts()
    _deliver(spark, source, "c", batches[2])
    start().awaitTermination()
    start().awaitTermination()
    for rows, got in ((batches[0] + batches[1], late), (sum(batches, []), alerts())):
        want = mood_alerts(prepare_posts(spark.createDataFrame(rows, RAW_POSTS_DDL))).collect()
        assert got == sorted((r.user, r.date.day, r.posts, r.avg_sentiment, r.decline) for r in want)
    assert ("ana", 11, 6, -1.0, 2.0) not in late and late != alerts()


def test_mood_alerts_remember_one_row_per_author_and_date_of_a_batch(spark, scratch):
    source, table, cp = f"{scratch}/source", f"{scratch}/alerts", f"{scratch}/cp"
    # Posts made up for the test: two dates of one author, then one of them again.
    first = [(4, i, f"Mon May {3 + i % 2:02d} 12:00:00 UTC 2010", None, "ana", "day") for i in range(10)]
    for name, rows in (("a", first), ("b", first[:1])):
        _deliver(spark, source, name, rows)
        start_mood_alerts(raw_posts_stream(spark, source), table, cp).awaitTermination()
    kept = spark.read.parquet(f"{cp}/daily_totals").orderBy("batch_id", "date").collect()
    assert [(r.batch_id, r.user, r.date.day, r.posts, r.total) for r in kept] == [
        (0, "ana", 3, 5, 5.0), (0, "ana", 4, 5, 5.0), (1, "ana", 3, 1, 1.0)
    ]
