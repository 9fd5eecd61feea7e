"""Stored lexicon merges, estimates against exact answers, quality reports, classifier, CLI."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postmood import cli
from postmood.operators import (
    approx_distinct_users,
    approx_distinct_words,
    approx_frequent_words,
    approx_user_activity_quantiles,
    datetime_zone_profile,
    duplicate_tweet_ids,
    explode_words,
    polarity_profile,
    prepare_posts,
    quarantine_bad_rows,
    sample_tweets,
    user_sentiments,
    word_sentiments,
)
from postmood.functions.time import epoch_seconds, parse_timestamp
from postmood.operators.classifier import polarity_classifier
from postmood.operators.drift import lexicon_drift
from postmood.plans import LexiconStore
from postmood.plans import table_jobs
from postmood.sources.posts import RAW_POSTS_DDL, read_table


@pytest.fixture(scope="module")
def tweets(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01/tweets.parquet", RAW_POSTS_DDL)


@pytest.fixture(scope="module")
def manual(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01/manual_tweets.parquet", RAW_POSTS_DDL)


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_lexicon_store_merge_equals_rebuild(spark, scratch, tweets, manual):
    store = LexiconStore(spark, f"{scratch}/lexicon")
    store.store(word_sentiments(prepare_posts(tweets)), batch_id="tweets")
    merged = store.merge_posts(prepare_posts(manual), batch_id="manual")
    rebuilt = word_sentiments(prepare_posts(tweets.unionByName(manual)))
    assert _sorted(merged) == _sorted(rebuilt.select(*merged.columns))
    assert store.ledger() == [("tweets", 0), ("manual", 1)]


def test_lexicon_store_replayed_batch_changes_nothing(spark, scratch, manual):
    store = LexiconStore(spark, f"{scratch}/lexicon")
    first = _sorted(store.merge_posts(prepare_posts(manual), batch_id="b1"))
    again = _sorted(store.merge_posts(prepare_posts(manual), batch_id="b1"))
    assert first == again
    assert store.version() == 0


def test_lexicon_store_ignores_uncommitted_snapshot(spark, scratch, manual):
    store = LexiconStore(spark, f"{scratch}/lexicon")
    store.merge_posts(prepare_posts(manual), batch_id="b1")
    committed = _sorted(store.read())
    # A merge that wrote its snapshot but died before its ledger entry.
    spark.createDataFrame([("junk", 1, 1.0, 1.0)], "word STRING, count BIGINT, total_sentiment DOUBLE, avg_sentiment DOUBLE").write.parquet(f"{scratch}/lexicon/v000001")
    assert _sorted(store.read()) == committed
    store.merge_posts(prepare_posts(manual), batch_id="b2")
    words = {r.word: r["count"] for r in store.read().collect()}
    assert "junk" not in words


def test_distinct_estimates_within_five_percent(tweets):
    posts = prepare_posts(tweets)
    exact_words = explode_words(posts).select("word").distinct().count()
    exact_users = tweets.where(F.col("user").isNotNull()).select("user").distinct().count()
    assert abs(approx_distinct_words(posts).first()[0] / exact_words - 1) <= 0.05
    assert abs(approx_distinct_users(tweets).first()[0] / exact_users - 1) <= 0.05


def test_frequent_words_bounds(tweets):
    words = explode_words(prepare_posts(tweets))
    total = words.count()
    counts = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    got = {r.word: r for r in approx_frequent_words(prepare_posts(tweets)).collect()}
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, row in got.items():
        assert abs(row.est_count / counts[word] - 1) <= 0.05
        assert math.isclose(row.share, row.est_count / total)


def test_activity_quantiles_rank_bounds(tweets):
    counts = sorted(r["count"] for r in user_sentiments(prepare_posts(tweets)).collect())
    n = len(counts)
    rows = {r.q: r.posts for r in approx_user_activity_quantiles(prepare_posts(tweets)).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 1.0]
    assert rows[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        lo = sum(1 for c in counts if c < rows[q])
        hi = sum(1 for c in counts if c <= rows[q])
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_sample_is_reproducible_subset(tweets):
    a = _sorted(sample_tweets(tweets, 0.01, seed=7))
    b = _sorted(sample_tweets(tweets, 0.01, seed=7))
    assert a == b
    total = tweets.count()
    assert abs(len(a) - 0.01 * total) <= 5 * math.sqrt(total * 0.01 * 0.99)
    everything = {tuple(r) for r in tweets.collect()}
    assert all(tuple(r) in everything for r in a)


def test_quality_reports_laws(tweets):
    total = tweets.count()
    assert sum(r.rows for r in polarity_profile(tweets).collect()) == total
    zones = datetime_zone_profile(tweets).collect()
    assert sum(r.rows for r in zones) == total
    parsed = prepare_posts(tweets).where(F.col("timestamp").isNotNull()).count()
    assert sum(r.parsed for r in zones) == parsed
    quarantined = quarantine_bad_rows(tweets)
    assert all(len(r.reasons) > 0 for r in quarantined.collect())
    dups = duplicate_tweet_ids(tweets).collect()
    assert all(r.rows >= 2 and r.conflicting == (r.distinct_rows > 1) for r in dups)


def test_duplicate_ids_brute_force(spark):
    rows = [
        (4, 1, "d", "q", "u", "t"), (4, 1, "d", "q", "u", "t"),
        (0, 2, "d", "q", "u", "t"), (4, 2, "d", "q", "u", "t"),
        (4, 3, None, "q", None, "t"), (4, 3, None, "q", None, "t"),
        (4, None, "d", "q", "u", "t"), (4, None, "d", "q", "u", "t"),
        (4, 4, "d", "q", "u", "t"),
    ]
    df = spark.createDataFrame(rows, RAW_POSTS_DDL)
    got = {r.tweet_id: (r.rows, r.distinct_rows, r.conflicting) for r in duplicate_tweet_ids(df).collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, True), 3: (2, 1, False)}


def test_quarantine_reasons_in_order(spark):
    rows = [
        (None, None, "junk", "q", None, None),
        (4, 1, "Mon May 11 03:17:40 UTC 2009", "q", "u", "fine"),
        (3, 2, "Mon May 11 03:17:40 UTC 2009", "q", "u", "odd label"),
    ]
    got = {r.text: r.reasons for r in quarantine_bad_rows(spark.createDataFrame(rows, RAW_POSTS_DDL)).collect()}
    assert got == {
        None: ["null_id", "bad_polarity", "bad_datetime", "null_user", "null_text"],
        "odd label": ["bad_polarity"],
    }


def test_classifier_held_out_accuracy(spark, scratch, tweets):
    train, test = tweets.randomSplit([0.8, 0.2], seed=3)
    predictions = polarity_classifier(train, test, f"{scratch}/model").cache()
    n = predictions.count()
    assert n >= 1000
    accuracy = predictions.where(F.col("predicted") == F.col("polarity")).count() / n
    assert accuracy >= 0.65
    assert predictions.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0
    again = polarity_classifier(train, test, f"{scratch}/model2")
    assert _sorted(again) == _sorted(predictions)


def test_command_line_prints_rankings(spark, data_dir, capsys):
    posts = f"{data_dir}/sf0.001/tweets.parquet"
    assert cli.main(["--posts", posts, "words-by-sentiment", "--negative", "--max", "3"], spark) == 0
    out = capsys.readouterr().out
    assert "rank" in out and "(3 rows)" in out
    assert cli.main(["--posts", posts, "sentiment-at-hour", "24"], spark) == 2
    assert cli.main(["--posts", posts, "sentiment-of-tweet", "good day"], spark) == 0


def test_jobs_read_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    occurrences = table_jobs.word_occurrences(spark, folder).count()
    lexicon = table_jobs.lexicon_table(spark, folder)
    assert lexicon.agg(F.sum("count")).first()[0] == occurrences
    means = lexicon.where(F.col("avg_sentiment").isNotNull()).agg(F.min("avg_sentiment"), F.max("avg_sentiment")).first()
    assert -1.0 <= means[0] <= means[1] <= 1.0


def test_ingest_writes_posts_and_quarantine(spark, scratch, data_dir):
    from postmood.operators import quarantine_bad_rows as bad_rows
    from postmood.plans.ingest import ingest_path, store_lexicon

    raw_path = f"{data_dir}/odd/tweets.parquet"
    counts = {r.reason: r.rows for r in ingest_path(spark, raw_path, f"{scratch}/out").collect()}
    raw = read_table(spark, raw_path, RAW_POSTS_DDL)
    quarantined = bad_rows(raw)
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == quarantined.count()
    assert spark.read.parquet(f"{scratch}/out/posts").count() == raw.count()
    passing = spark.read.parquet(f"{scratch}/out/posts/passed=true")
    assert passing.count() == raw.count() - quarantined.count()
    assert passing.where("tweet_id IS NULL OR user IS NULL OR text IS NULL OR timestamp IS NULL OR sentiment IS NULL").count() == 0
    exploded = quarantined.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
    assert counts == {r.r: r["count"] for r in exploded}
    lexicon = store_lexicon(spark, f"{scratch}/out/posts", f"{scratch}/lexicon")
    posts = spark.read.parquet(f"{scratch}/out/posts")
    assert lexicon.agg(F.sum("count")).first()[0] == posts.agg(F.sum(F.size("tokens"))).first()[0]


def test_reports_from_stored_posts_equal_those_from_raw_posts(spark, scratch, data_dir, capsys):
    raw_path = f"{data_dir}/odd/tweets.parquet"
    assert cli.main(["--posts", raw_path, "ingest", f"{scratch}/out"], spark) == 0
    capsys.readouterr()
    commands = (["words-by-sentiment"], ["users-by-sentiment", "--negative"], ["sentiment-of-word", "love"],
                ["sentiment-of-user", "moodcast_daily"], ["sentiment-at-hour", "3"])
    for command in commands:
        printed = []
        for path in (raw_path, f"{scratch}/out/posts"):
            assert cli.main(["--posts", path, *command], spark) == 0
            printed.append(capsys.readouterr().out)
        assert printed[0] == printed[1]


def test_a_table_without_the_columns_is_refused(spark, data_dir, capsys):
    assert cli.main(["--posts", f"{data_dir}/sf0.001/nation.parquet", "sentiment-at-hour", "3"], spark) == 2
    assert "lacks required column" in capsys.readouterr().err


def test_storing_over_merged_batches_is_refused(spark, scratch):
    rows = lambda word: spark.createDataFrame([(word, 1, 1.0, 1.0)], "word string, count bigint, total_sentiment double, avg_sentiment double")
    store = LexiconStore(spark, f"{scratch}/kept")
    store.store(rows("a"), "first")
    store.merge_counts(rows("b"), "second")
    with pytest.raises(ValueError):
        store.store(rows("c"), "third")
    assert {r.word for r in store.merge_counts(rows("b"), "second").collect()} == {"a", "b"}
    assert store.read().agg(F.sum("count")).first()[0] == 2


def test_dates_parse_alike_under_every_parser_policy(spark):
    dates = ["Sat Jun 05 14:02:09 PDT 2010", "Tue Feb 30 10:00:00 UTC 2010", "Sat Jun 05 14:02:60 PDT 2010", "junk", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    for policy in ("LEGACY", "CORRECTED", "EXCEPTION"):
        spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
        try:
            found = [r[0] for r in df.select(epoch_seconds(parse_timestamp("d"))).collect()]
        finally:
            spark.conf.unset("spark.sql.legacy.timeParserPolicy")
        assert found == [1275771729, None, None, None, None]


def test_drift_of_words_between_the_halves(spark):
    days = [f"Mon Mar {d:02d} 00:00:00 UTC 2010" for d in (1, 2, 3, 9, 10, 11)]
    rows = [(0 if d < 3 else 4, d, day, "NO_QUERY", "u", "coffee rain") for d, day in enumerate(days)]
    rows += [(4, 9, day, "NO_QUERY", "u", "sun") for day in days] + [(4, 9, None, "NO_QUERY", "u", "coffee")]
    posts = prepare_posts(spark.createDataFrame(rows, RAW_POSTS_DDL))
    found = [tuple(r) for r in lexicon_drift(posts, min_samples=3).collect()]
    assert found == [(1, "rain", 3, -1.0, 3, 1.0, 2.0), (2, "coffee", 3, -1.0, 3, 1.0, 2.0), (3, "sun", 3, 1.0, 3, 1.0, 0.0)]
    assert lexicon_drift(posts, min_samples=4).count() == 0


def test_shared_dir_is_a_fresh_folder_per_run(spark):
    from postmood.sources import new_run_dir, shared_dir

    root = shared_dir(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
