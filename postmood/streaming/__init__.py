"""Streaming jobs over arriving files, with checkpointed, exactly-once sinks."""

from postmood.streaming.jobs import (
    probe_texts_stream,
    raw_posts_stream,
    start_event_time_windows,
    start_ingest_posts,
    start_mood_alerts,
    start_score_texts,
    start_sentiment_by_hour,
    start_top_words,
    start_user_sentiments,
    start_word_sentiments,
)
from postmood.streaming.tables import batch_writer, read_latest_batch, read_latest_rows

__all__ = [
    "batch_writer",
    "probe_texts_stream",
    "raw_posts_stream",
    "read_latest_batch",
    "read_latest_rows",
    "start_event_time_windows",
    "start_ingest_posts",
    "start_mood_alerts",
    "start_score_texts",
    "start_sentiment_by_hour",
    "start_top_words",
    "start_user_sentiments",
    "start_word_sentiments",
]
