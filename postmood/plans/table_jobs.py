"""Jobs over a folder of Parquet tables, one function per report.

Each job takes a SparkSession and the folder that holds the tables
(``tweets.parquet``, ``manual_tweets.parquet``, ``probe_texts.parquet``,
``word_probes.parquet``, ``user_probes.parquet``) and returns a lazy
DataFrame over the whole of them. Jobs that write (a stored model, a stored
lexicon) write under a fresh folder inside the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.functions.labels import scale_polarity
from postmood.functions.text import clean_text, remove_stop_words, tokenize
from postmood.functions.time import epoch_seconds, parse_timestamp
from postmood.operators import (
    alerts,
    audience,
    drift,
    evidence,
    influence,
    lookups,
    posts,
    quality,
    rankings,
    relations,
    scoring,
    sketches,
    spreading,
    summaries,
    timelines,
)
from postmood.operators.classifier import polarity_classifier
from postmood.plans import stored_tables
from postmood.plans.ingest import ingest_posts
from postmood.plans.lexicon_store import LexiconStore
from postmood.plans.post_loads import PostLoads
from postmood.sources.posts import (
    PROBE_TEXTS_DDL,
    RAW_POSTS_DDL,
    USER_PROBES_DDL,
    WORD_PROBES_DDL,
    read_table,
)
from postmood.sources.storage import new_run_dir, stored

# The text the scoring command is shown with in the examples.
EXAMPLE_TEXT = " Great great  the coffee bad! great"


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/tweets.parquet", RAW_POSTS_DDL)


def manual_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/manual_tweets.parquet", RAW_POSTS_DDL)


def probe_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/probe_texts.parquet", PROBE_TEXTS_DDL)


def word_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/word_probes.parquet", WORD_PROBES_DDL)


def user_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/user_probes.parquet", USER_PROBES_DDL)


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.prepare_posts(raw_posts(spark, tables_dir))


def lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.word_sentiments(posts_table(spark, tables_dir))


def author_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.user_sentiments(posts_table(spark, tables_dir))


# Text and column steps, each over every post.


def cleaned_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_posts(spark, tables_dir)
    return raw.select("tweet_id", "text", clean_text("text").alias("clean"))


def tokenized_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_posts(spark, tables_dir)
    cleaned = raw.select("tweet_id", clean_text("text").alias("clean"))
    return cleaned.select("tweet_id", "clean", tokenize("clean").alias("tokens"))


def stop_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_posts(spark, tables_dir)
    cleaned = raw.select("tweet_id", clean_text("text").alias("clean"))
    tokens = cleaned.select("tweet_id", tokenize("clean").alias("tokens_in"))
    return tokens.select("tweet_id", "tokens_in", remove_stop_words("tokens_in").alias("tokens"))


def scaled_polarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_posts(spark, tables_dir)
    return raw.select("tweet_id", "polarity", scale_polarity("polarity").alias("sentiment"))


def parsed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_posts(spark, tables_dir)
    instant = epoch_seconds(parse_timestamp("datetime"))
    return raw.select("tweet_id", "datetime", instant.alias("epoch_seconds"))


def probe_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.split_texts(probe_texts(spark, tables_dir))


def probe_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.probe_length_guard(probe_texts(spark, tables_dir))


# Tables and summaries.


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.explode_words(posts_table(spark, tables_dir))


def label_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.column_sum(posts_table(spark, tables_dir), "sentiment")


def hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sentiment_by_hour(posts_table(spark, tables_dir))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sentiment_by_date(posts_table(spark, tables_dir))


def hourly_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.word_sentiment_by_hour(posts_table(spark, tables_dir))


def daily_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.word_sentiment_by_date(posts_table(spark, tables_dir))


def hourly_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.user_sentiment_by_hour(posts_table(spark, tables_dir))


def search_term_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = raw_posts(spark, tables_dir).unionByName(manual_posts(spark, tables_dir))
    return summaries.sentiment_by_query(found)


def drifting_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.lexicon_drift(posts_table(spark, tables_dir))


def word_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = posts.prepare_posts(raw_posts(spark, tables_dir), keep=["polarity"])
    return summaries.word_polarity_counts(prepared)


# The command-line reports, run over whole tables.


def sentiment_at_default_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.sentiment_at_hour(posts_table(spark, tables_dir), hour=1)


def top_positive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.words_by_sentiment(lexicon_table(spark, tables_dir), positive=True)


def top_negative_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.words_by_sentiment(lexicon_table(spark, tables_dir), positive=False)


def top_positive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.users_by_sentiment(author_table(spark, tables_dir), positive=True)


def top_negative_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.users_by_sentiment(author_table(spark, tables_dir), positive=False)


def requested_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.sentiment_of_words(
        lexicon_table(spark, tables_dir), word_probes(spark, tables_dir)
    )


def requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.sentiment_of_users(
        author_table(spark, tables_dir), user_probes(spark, tables_dir)
    )


def probe_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.sentiment_of_tweets(
        lexicon_table(spark, tables_dir), probe_texts(spark, tables_dir)
    )


def example_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.sentiment_of_tweet(spark, lexicon_table(spark, tables_dir), EXAMPLE_TEXT)


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.most_frequent_words(lexicon_table(spark, tables_dir))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.most_active_users(author_table(spark, tables_dir))


def best_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_words_per_hour(hourly_lexicon(spark, tables_dir))


# Scoring of new texts and held-out posts.


def probe_text_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.probe_text_summary(
        lexicon_table(spark, tables_dir), probe_texts(spark, tables_dir)
    )


def cleaned_probe_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_texts_cleaned(
        lexicon_table(spark, tables_dir), probe_texts(spark, tables_dir)
    )


def manual_post_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_posts(lexicon_table(spark, tables_dir), manual_posts(spark, tables_dir))


def heldout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.lexicon_heldout_accuracy(
        lexicon_table(spark, tables_dir), manual_posts(spark, tables_dir)
    )


def classifier_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_path = f"{new_run_dir(spark, 'polarity-model')}/model"
    return polarity_classifier(
        raw_posts(spark, tables_dir), manual_posts(spark, tables_dir), model_path
    )


def merged_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lexicon of the main posts, then merge the hand-labelled batch.

    The batch is applied twice to show that a replayed batch changes nothing.
    """
    store = LexiconStore(spark, new_run_dir(spark, "lexicon"))
    store.store(lexicon_table(spark, tables_dir), batch_id="tweets")
    batch = posts.prepare_posts(manual_posts(spark, tables_dir))
    store.merge_posts(batch, batch_id="manual_tweets")
    return store.merge_posts(batch, batch_id="manual_tweets")


# Data-quality reports.


def polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.polarity_profile(raw_posts(spark, tables_dir))


def zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.datetime_zone_profile(raw_posts(spark, tables_dir))


def repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_tweet_ids(raw_posts(spark, tables_dir))


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw posts, and return the quarantine that was written."""
    folder = new_run_dir(spark, "ingest")
    ingest_posts(spark, raw_posts(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/quarantine")


def sampled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sample_tweets(raw_posts(spark, tables_dir))


# Estimates.


def vocabulary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_words(posts_table(spark, tables_dir))


def author_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users(raw_posts(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_frequent_words(posts_table(spark, tables_dir))


def author_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_user_activity_quantiles(posts_table(spark, tables_dir))



# Relations between posts, and reports from stored tables.


def mentioned_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.mention_sentiments(raw_posts(spark, tables_dir))


def audited_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.label_audit(raw_posts(spark, tables_dir))


def companions_of_requested_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.word_companions(posts_table(spark, tables_dir), word_probes(spark, tables_dir))


def reports_from_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store posts and lexicon once, then make every standing report from them."""
    folder = new_run_dir(spark, "reports")
    stored_tables.store_tables(spark, posts_table(spark, tables_dir), folder)
    return stored_tables.standing_reports(spark, folder)


def lexicon_after_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store posts and lexicon, erase the requested authors, and return the lexicon that is left."""
    tables = stored_tables.ErasableTables(spark, posts_table(spark, tables_dir))
    tables.erase(user_probes(spark, tables_dir))
    return stored_tables.stored_lexicon(spark, tables.folder)


# Authors, accounts and words over time.


def sessions_of_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.author_sessions(posts_table(spark, tables_dir))


def posts_around_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.mood_around_mentions(raw_posts(spark, tables_dir))


def accounts_by_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.influential_accounts(raw_posts(spark, tables_dir))


def change_points_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.mood_change_points(daily_lexicon(spark, tables_dir))


def intervals_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.lexicon_confidence(raw_posts(spark, tables_dir))


def telling_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.phrase_lexicon(raw_posts(spark, tables_dir))


def monthly_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary per date, then answer every range of months from the summaries."""
    daily = stored(audience.daily_audience(posts_table(spark, tables_dir)), "daily-audience")
    return audience.audience_by_months(daily)


def words_of_the_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.trending_words(stored(daily_lexicon(spark, tables_dir), "daily-lexicon"))


def authors_in_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.mood_alerts(posts_table(spark, tables_dir))


def values_of_unlabelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spreading.spread_lexicon(posts_table(spark, tables_dir), probe_texts(spark, tables_dir))


def lexicon_of_posts_loaded_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw posts so that repeated rows count once, and return the lexicon of the loaded ones."""
    loads = PostLoads(spark, new_run_dir(spark, "loads"))
    loads.load(raw_posts(spark, tables_dir))
    return loads.lexicon()
