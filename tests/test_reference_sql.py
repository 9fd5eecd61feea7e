"""Every table job against its reference SQL in DuckDB, on whole tables.

Rows are compared as multisets; doubles may differ only by rounding in the
last bits, since sums can be added up in a different order.
"""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest

from postmood.plans import table_jobs as jobs
from postmood.plans import table_sql as sql

TABLES = ("tweets", "manual_tweets", "probe_texts", "word_probes", "user_probes")

PAIRS = {
    "cleaned_texts": (jobs.cleaned_texts, sql.CLEANED_TEXTS_SQL),
    "tokenized_texts": (jobs.tokenized_texts, sql.TOKENIZED_TEXTS_SQL),
    "stop_words_removed": (jobs.stop_words_removed, sql.STOP_WORDS_REMOVED_SQL),
    "scaled_polarities": (jobs.scaled_polarities, sql.SCALED_POLARITIES_SQL),
    "parsed_timestamps": (jobs.parsed_timestamps, sql.PARSED_TIMESTAMPS_SQL),
    "probe_words": (jobs.probe_words, sql.PROBE_WORDS_SQL),
    "probe_lengths": (jobs.probe_lengths, sql.PROBE_LENGTHS_SQL),
    "word_occurrences": (jobs.word_occurrences, sql.WORD_OCCURRENCES_SQL),
    "lexicon_table": (jobs.lexicon_table, sql.WORD_LEXICON_SQL),
    "author_table": (jobs.author_table, sql.AUTHOR_SUMMARY_SQL),
    "hourly_sentiment": (jobs.hourly_sentiment, sql.HOURLY_SENTIMENT_SQL),
    "daily_sentiment": (jobs.daily_sentiment, sql.DAILY_SENTIMENT_SQL),
    "mentioned_accounts": (jobs.mentioned_accounts, sql.MENTIONED_ACCOUNTS_SQL),
    "audited_labels": (jobs.audited_labels, sql.AUDITED_LABELS_SQL),
    "companions_of_requested_words": (jobs.companions_of_requested_words, sql.REQUESTED_COMPANIONS_SQL),
    "reports_from_stored_tables": (jobs.reports_from_stored_tables, sql.STORED_REPORTS_SQL),
    "lexicon_after_erasure": (jobs.lexicon_after_erasure, sql.LEXICON_AFTER_ERASURE_SQL),
    "label_sum": (jobs.label_sum, sql.LABEL_SUM_SQL),
    "hourly_lexicon": (jobs.hourly_lexicon, sql.HOURLY_LEXICON_SQL),
    "daily_lexicon": (jobs.daily_lexicon, sql.DAILY_LEXICON_SQL),
    "hourly_authors": (jobs.hourly_authors, sql.HOURLY_AUTHORS_SQL),
    "search_term_sentiment": (jobs.search_term_sentiment, sql.SEARCH_TERM_SENTIMENT_SQL),
    "word_label_counts": (jobs.word_label_counts, sql.WORD_LABEL_COUNTS_SQL),
    "sentiment_at_default_hour": (jobs.sentiment_at_default_hour, sql.SENTIMENT_AT_DEFAULT_HOUR_SQL),
    "requested_words": (jobs.requested_words, sql.REQUESTED_WORDS_SQL),
    "requested_users": (jobs.requested_users, sql.REQUESTED_USERS_SQL),
    "top_positive_words": (jobs.top_positive_words, sql.TOP_POSITIVE_WORDS_SQL),
    "top_negative_words": (jobs.top_negative_words, sql.TOP_NEGATIVE_WORDS_SQL),
    "top_positive_users": (jobs.top_positive_users, sql.TOP_POSITIVE_USERS_SQL),
    "top_negative_users": (jobs.top_negative_users, sql.TOP_NEGATIVE_USERS_SQL),
    "frequent_words": (jobs.frequent_words, sql.FREQUENT_WORDS_SQL),
    "active_users": (jobs.active_users, sql.ACTIVE_USERS_SQL),
    "best_words_per_hour": (jobs.best_words_per_hour, sql.BEST_WORDS_PER_HOUR_SQL),
    "probe_text_scores": (jobs.probe_text_scores, sql.PROBE_TEXT_SCORES_SQL),
    "example_text_scores": (jobs.example_text_scores, sql.EXAMPLE_TEXT_SCORES_SQL),
    "probe_text_totals": (jobs.probe_text_totals, sql.PROBE_TEXT_TOTALS_SQL),
    "cleaned_probe_scores": (jobs.cleaned_probe_scores, sql.CLEANED_PROBE_SCORES_SQL),
    "manual_post_scores": (jobs.manual_post_scores, sql.MANUAL_POST_SCORES_SQL),
    "heldout_accuracy": (jobs.heldout_accuracy, sql.HELDOUT_ACCURACY_SQL),
    "merged_lexicon": (jobs.merged_lexicon, sql.MERGED_LEXICON_SQL),
    "polarity_counts": (jobs.polarity_counts, sql.POLARITY_COUNTS_SQL),
    "zone_profile": (jobs.zone_profile, sql.ZONE_PROFILE_SQL),
    "repeated_ids": (jobs.repeated_ids, sql.REPEATED_IDS_SQL),
    "sessions_of_authors": (jobs.sessions_of_authors, sql.AUTHOR_SESSIONS_SQL),
    "posts_around_mentions": (jobs.posts_around_mentions, sql.MOOD_AROUND_MENTIONS_SQL),
    "change_points_of_words": (jobs.change_points_of_words, sql.MOOD_CHANGE_POINTS_SQL),
    "intervals_of_words": (jobs.intervals_of_words, sql.LEXICON_CONFIDENCE_SQL),
    "telling_phrases": (jobs.telling_phrases, sql.PHRASE_LEXICON_SQL),
    "words_of_the_day": (jobs.words_of_the_day, sql.WORDS_OF_THE_DAY_SQL),
    "authors_in_decline": (jobs.authors_in_decline, sql.AUTHORS_IN_DECLINE_SQL),
    "lexicon_of_posts_loaded_once": (jobs.lexicon_of_posts_loaded_once, sql.POSTS_LOADED_ONCE_SQL),
    "quarantined_rows": (jobs.quarantined_rows, sql.QUARANTINED_ROWS_SQL),
}

# Jobs whose rows come in a defined order, compared in that order.
ORDERED = {"example_text_scores"}


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    # Doubles are coarsened only for ordering; the comparison below uses a tolerance.
    return tuple(
        (v is None, repr(type(v)), round(v, 6) if isinstance(v, float) else (v if v is not None else 0))
        for v in row
    )


def _rows(rows, ordered):
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return normed if ordered else sorted(normed, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, reference = PAIRS[name]
    df = job(spark, folder)
    got = _rows(df.collect(), name in ORDERED)
    result = con.sql(reference)
    assert [c.lower() for c in result.columns] == [c.lower() for c in df.columns]
    want = _rows(result.fetchall(), name in ORDERED)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not mismatched, mismatched[:5]
