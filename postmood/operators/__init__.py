"""DataFrame-to-DataFrame operators: posts, summaries, rankings, lookups, scoring."""

from postmood.operators.lookups import (
    sentiment_at_hour,
    sentiment_of_user,
    sentiment_of_users,
    sentiment_of_word,
    sentiment_of_words,
)
from postmood.operators.posts import explode_words, prepare_posts
from postmood.operators.quality import (
    datetime_zone_profile,
    duplicate_tweet_ids,
    polarity_profile,
    quarantine_bad_rows,
    sample_tweets,
)
from postmood.operators.rankings import (
    most_active_users,
    most_frequent_words,
    top_words_per_hour,
    users_by_sentiment,
    words_by_sentiment,
)
from postmood.operators.scoring import (
    lexicon_heldout_accuracy,
    probe_length_guard,
    probe_text_summary,
    score_posts,
    score_texts_cleaned,
    sentiment_of_tweet,
    sentiment_of_tweets,
    split_texts,
)
from postmood.operators.sketches import (
    approx_distinct_users,
    approx_distinct_words,
    approx_frequent_words,
    approx_user_activity_quantiles,
)
from postmood.operators.summaries import (
    column_sum,
    sentiment_by_date,
    sentiment_by_hour,
    user_sentiments,
    word_polarity_counts,
    word_sentiment_by_hour,
    word_sentiments,
)

__all__ = [
    "approx_distinct_users",
    "approx_distinct_words",
    "approx_frequent_words",
    "approx_user_activity_quantiles",
    "column_sum",
    "datetime_zone_profile",
    "duplicate_tweet_ids",
    "explode_words",
    "lexicon_heldout_accuracy",
    "most_active_users",
    "most_frequent_words",
    "polarity_profile",
    "prepare_posts",
    "probe_length_guard",
    "probe_text_summary",
    "quarantine_bad_rows",
    "sample_tweets",
    "score_posts",
    "score_texts_cleaned",
    "sentiment_at_hour",
    "sentiment_by_date",
    "sentiment_by_hour",
    "sentiment_of_tweet",
    "sentiment_of_tweets",
    "sentiment_of_user",
    "sentiment_of_users",
    "sentiment_of_word",
    "sentiment_of_words",
    "split_texts",
    "top_words_per_hour",
    "user_sentiments",
    "users_by_sentiment",
    "word_polarity_counts",
    "word_sentiment_by_hour",
    "word_sentiments",
    "words_by_sentiment",
]
