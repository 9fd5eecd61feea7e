"""Plan shapes that the design relies on at scale.

Each test reads the physical plan that ``explain`` prints and checks one
property: no Python UDF anywhere, the cleaning chain evaluated once, one
shuffle per summary, pruned scans, top-k without a full sort, and the
single-text lexicon narrowed below its aggregate.
"""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from postmood.operators import (
    explode_words,
    prepare_posts,
    sentiment_of_tweet,
    user_sentiments,
    word_sentiment_by_hour,
    word_sentiments,
    words_by_sentiment,
)
from postmood.operators import rankings
from postmood.operators.rankings import top_words_per_hour
from postmood.plans import table_jobs
from postmood.sources.posts import RAW_POSTS_DDL, read_table

PLAIN_JOBS = [
    "cleaned_texts", "tokenized_texts", "stop_words_removed", "parsed_timestamps", "probe_words",
    "posts_table", "word_occurrences", "lexicon_table", "author_table", "hourly_sentiment",
    "daily_sentiment", "hourly_lexicon", "word_label_counts", "sentiment_at_default_hour",
    "requested_words", "requested_users", "top_positive_words", "top_negative_users",
    "probe_text_scores", "example_text_scores", "probe_text_totals", "cleaned_probe_scores",
    "manual_post_scores", "heldout_accuracy", "zone_profile", "repeated_ids",
    "quarantined_rows", "vocabulary_estimate", "heavy_hitter_words", "author_activity_quantiles",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def wide_raw(spark, folder):
    """The tweets written as many files, so the scan has many partitions as a large input would."""
    target = tempfile.mkdtemp(prefix="postmood-wide-") + "/tweets"
    raw = read_table(spark, f"{folder}/tweets.parquet", RAW_POSTS_DDL)
    raw.repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(target)
    wide = read_table(spark, target, RAW_POSTS_DDL)
    assert wide.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    return wide


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udf(spark, folder, name):
    plan = plan_of(getattr(table_jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_prepare_posts_adds_no_shuffle_on_wide_input(wide_raw):
    assert "Exchange" not in plan_of(prepare_posts(wide_raw))


def test_table_jobs_add_no_shuffle_for_small_inputs(spark, folder):
    assert "Exchange" not in plan_of(table_jobs.posts_table(spark, folder))


def test_requests_meet_aggregated_summaries(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, key in ((table_jobs.requested_users, "user"), (table_jobs.requested_words, "word")):
            physical = plan_of(job(spark, folder)).split("== Physical Plan ==")[-1]
            before = physical[: physical.index("partial_count")]
            assert before.count(f"Exchange hashpartitioning({key}") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_scored_texts_are_cleaned_once(spark, folder):
    for job in (table_jobs.cleaned_probe_scores, table_jobs.manual_post_scores):
        physical = plan_of(job(spark, folder)).split("== Physical Plan ==")[-1]
        assert physical.count("^rt ") == 2


def test_cleaning_chain_appears_once(wide_raw):
    for df in (prepare_posts(wide_raw), explode_words(prepare_posts(wide_raw)), word_sentiments(prepare_posts(wide_raw))):
        physical = plan_of(df).split("== Physical Plan ==")[-1]
        assert physical.count("^rt ") == 1


def test_word_lexicon_shuffles_once_after_partial_aggregate(wide_raw):
    plan = plan_of(word_sentiments(prepare_posts(wide_raw)))
    assert plan.count("Exchange hashpartitioning(word") == 1
    assert plan.count("Exchange") == 1
    assert "partial_count(1)" in plan and "partial_sum(sentiment" in plan


def test_ranking_is_top_k_not_full_sort(wide_raw):
    plan = plan_of(words_by_sentiment(word_sentiments(prepare_posts(wide_raw))))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "Exchange rangepartitioning" not in plan


def test_top_words_per_hour_limits_before_shuffle(wide_raw):
    plan = plan_of(top_words_per_hour(word_sentiment_by_hour(prepare_posts(wide_raw))))
    assert "WindowGroupLimit" in plan


def test_author_queries_do_not_read_text(spark, folder):
    raw = read_table(spark, f"{folder}/tweets.parquet", RAW_POSTS_DDL)
    plan = plan_of(user_sentiments(prepare_posts(raw)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("text" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(user)]" in plan


def test_single_text_narrows_lexicon_below_aggregate(spark, wide_raw):
    lexicon = word_sentiments(prepare_posts(wide_raw))
    physical = plan_of(sentiment_of_tweet(spark, lexicon, "good coffee today")).split("== Physical Plan ==")[-1]
    partial = physical.index("partial_count(1)")
    narrowing = physical.index("word#", physical.index("IN (coffee,good,today)") - 40)
    assert narrowing > partial
    assert "Exchange rangepartitioning" not in physical


def test_token_pipeline_stays_in_code_generation(wide_raw):
    lexicon = word_sentiments(prepare_posts(wide_raw))
    lexicon.collect()
    # Once run, the adaptive plan prints its final form with stage markers.
    physical = plan_of(lexicon).split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]
    assert "lambdafunction" not in physical
    token_lines = [line for line in physical.splitlines() if "Project" in line and "UDF(" in line]
    assert token_lines and all("*(" in line for line in token_lines)


def test_long_rankings_are_sorted_and_numbered_in_parallel(spark, monkeypatch):
    labels = ["-1.0D", "0.0D", "0.5D", "NULL"]
    lexicon = spark.range(0, 5_000, numPartitions=7).selectExpr(
        "concat('w', id % 3000, '-', id) AS word", "id % 9 AS count", "1.0D AS total_sentiment",
        f"element_at(array({', '.join(labels)}), int(id % 4) + 1) AS avg_sentiment",
    )
    for positive in (True, False):
        expected = words_by_sentiment(lexicon, positive, 2, 4_000).collect()
        everything = words_by_sentiment(lexicon, positive, 2, 99_999).collect()
        with monkeypatch.context() as patched:
            patched.setattr(rankings, "LONGEST_TOP_K", 10)
            ranked = words_by_sentiment(lexicon, positive, 2, 4_000)
            assert ranked.collect() == expected
            assert "SinglePartition" not in plan_of(ranked)
            assert words_by_sentiment(lexicon, positive, 2, 10**12).collect() == everything
            assert words_by_sentiment(lexicon.where("false"), positive, 2, 50).count() == 0
