"""Column-level building blocks: text cleaning, tokenizing, dates and labels."""

from postmood.functions.labels import is_valid_polarity, scale_polarity
from postmood.functions.text import (
    ENGLISH_STOP_WORDS,
    add_post_tokens,
    clean_text,
    post_tokens,
    remove_stop_words,
    split_probe_words,
    split_probe_words_py,
    tokenize,
)
from postmood.functions.time import epoch_seconds, parse_timestamp, utc_date, utc_hour

__all__ = [
    "ENGLISH_STOP_WORDS",
    "add_post_tokens",
    "clean_text",
    "epoch_seconds",
    "is_valid_polarity",
    "parse_timestamp",
    "post_tokens",
    "remove_stop_words",
    "scale_polarity",
    "split_probe_words",
    "split_probe_words_py",
    "tokenize",
    "utc_date",
    "utc_hour",
]
