"""Score texts word by word against the lexicon.

Texts are split, exploded with their positions, and left-joined to the
lexicon by word in one plan, however many texts there are. The lexicon has
one row per word, so the join never multiplies rows; whether it is broadcast
or shuffled is left to the planner and adaptive execution, which measure it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import add_post_tokens, split_probe_words, split_probe_words_py
from postmood.operators.posts import prepare_posts
from postmood.sources.posts import require_columns

MAX_PROBE_CHARS = 140
# Word means lie in [-1, 1]; summing them as decimals with 18 fractional
# digits is exact, so a text's sum does not depend on the order rows arrive.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(c: Column) -> Column:
    """Sum of doubles that is the same whatever order Spark adds them in."""
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")


def probe_length_guard(texts: DataFrame, max_chars: int = MAX_PROBE_CHARS) -> DataFrame:
    """Which texts the scoring command accepts: ``text_id, chars, accepted``.

    ``chars`` counts Unicode code points (an emoji counts 1), NULL for NULL
    text. A text is accepted when it is not NULL and has at most
    ``max_chars`` characters; the empty text is accepted.
    """
    require_columns(texts, ["text_id", "text"], "texts")
    chars = F.char_length("text").cast("int")
    return texts.select(
        "text_id",
        chars.alias("chars"),
        F.coalesce(chars <= max_chars, F.lit(False)).alias("accepted"),
    )


def accepted_texts(texts: DataFrame, max_chars: int = MAX_PROBE_CHARS) -> DataFrame:
    """The texts that pass :func:`probe_length_guard`."""
    require_columns(texts, ["text_id", "text"], "texts")
    return texts.where(F.col("text").isNotNull() & (F.char_length("text") <= max_chars))


def split_texts(texts: DataFrame) -> DataFrame:
    """``text_id, words``: each non-NULL text split on runs of Unicode white space."""
    require_columns(texts, ["text_id", "text"], "texts")
    return texts.where(F.col("text").isNotNull()).select(
        "text_id", split_probe_words("text").alias("words")
    )


def _lexicon_entries(lexicon: DataFrame) -> DataFrame:
    require_columns(lexicon, ["word", "count", "avg_sentiment"], "lexicon")
    return lexicon.select(
        "word",
        F.lit(True).alias("found"),
        F.col("avg_sentiment").alias("entry_avg"),
        F.col("count").alias("entry_count"),
    )


def _score_words(words: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join exploded ``keys, pos, word`` rows to the lexicon."""
    joined = words.join(_lexicon_entries(lexicon), on="word", how="left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return joined.select(
        *keys,
        "pos",
        "word",
        found.alias("found"),
        F.when(found, F.col("entry_avg")).otherwise(F.lit(0.0)).alias("avg_sentiment"),
        F.when(found, F.col("entry_count")).otherwise(F.lit(0).cast("bigint")).alias("count"),
    )


def _explode(df: DataFrame, keys: list[str], array: Column) -> DataFrame:
    # The outer form keeps the optimizer from copying the text pipeline into a filter.
    words = df.select(*keys, F.posexplode_outer(array).alias("pos", "word"))
    return words.where(F.col("pos").isNotNull())


def sentiment_of_tweets(
    lexicon: DataFrame, texts: DataFrame, max_chars: int = MAX_PROBE_CHARS
) -> DataFrame:
    """Every word of every accepted text with its lexicon entry, in order.

    Words are split as the scoring command splits them: on runs of Unicode
    white space with no cleaning, so ``Great`` and ``bad!`` match only
    exactly. Repeats are kept and every word is returned. NULL and over-long
    texts give no rows. Columns: ``text_id, pos, word, found,
    avg_sentiment, count``; unknown words have 0.0 and 0.
    """
    words = _explode(accepted_texts(texts, max_chars), ["text_id"], split_probe_words("text"))
    return _score_words(words, lexicon, ["text_id"])


def sentiment_of_tweet(
    spark: SparkSession, lexicon: DataFrame, text: str, max_chars: int = MAX_PROBE_CHARS
) -> DataFrame:
    """Score one text: ``pos, word, found, avg_sentiment, count``, in order.

    Raises ``ValueError`` for a NULL text or one over ``max_chars``
    characters. The lexicon is first narrowed to the text's words, a filter
    that reaches below the lexicon's aggregate, so only those words'
    occurrences are counted and shuffled.
    """
    if text is None:
        raise ValueError("the text to score is NULL")
    if len(text) > max_chars:
        raise ValueError(f"texts must be at most {max_chars} characters, got {len(text)}")
    words = sorted(set(split_probe_words_py(text)))
    narrowed = lexicon.where(F.col("word").isin(words)) if words else lexicon.limit(0)
    one = spark.createDataFrame([(0, text)], "text_id BIGINT, text STRING")
    scored = sentiment_of_tweets(narrowed, one, max_chars).drop("text_id")
    # At most max_chars / 2 rows: one partition sorted in place, no range shuffle.
    return scored.coalesce(1).sortWithinPartitions("pos")


def probe_text_summary(
    lexicon: DataFrame, texts: DataFrame, max_chars: int = MAX_PROBE_CHARS
) -> DataFrame:
    """Per accepted text: how many words it has and how the lexicon rates them.

    Columns ``text_id, words, found_words, found_sentiment_sum,
    found_sentiment_mean``; texts with no words get a row too. The final
    group by text is pre-aggregated inside each task, where a text's words
    sit together, so the shuffle carries about one row per text.
    """
    accepted = accepted_texts(texts, max_chars).select(
        "text_id", F.posexplode_outer(split_probe_words("text")).alias("pos", "word")
    )
    scored = accepted.join(_lexicon_entries(lexicon), on="word", how="left")
    found = F.coalesce(F.col("found"), F.lit(False))
    summary = scored.groupBy("text_id").agg(
        F.count("word").cast("int").alias("words"),
        F.count_if(found).cast("int").alias("found_words"),
        exact_sum(F.when(found, F.col("entry_avg"))).alias("found_sentiment_sum"),
    )
    any_found = F.col("found_words") > 0
    total = F.col("found_sentiment_sum")
    return summary.select(
        "text_id",
        "words",
        "found_words",
        F.when(any_found, total).alias("found_sentiment_sum"),
        F.when(any_found, F.try_divide(total, F.col("found_words"))).alias("found_sentiment_mean"),
    )


def score_texts_cleaned(
    lexicon: DataFrame, texts: DataFrame, max_chars: int = MAX_PROBE_CHARS
) -> DataFrame:
    """Score accepted texts after the same cleaning as the labelled posts.

    Tokens are ``remove_stop_words(tokenize(clean_text(text)))``, so
    ``Great!`` becomes ``great`` and links vanish. Columns as
    :func:`sentiment_of_tweets`; texts without tokens give no rows.
    """
    tokenized = add_post_tokens(accepted_texts(texts, max_chars), "text", "tokens")
    words = _explode(tokenized, ["text_id"], F.col("tokens"))
    return _score_words(words, lexicon, ["text_id"])


def score_posts(lexicon: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Look up every token of raw labelled posts in a lexicon built elsewhere.

    The posts go through :func:`prepare_posts`, so tokens are cleaned.
    Columns: ``tweet_id, polarity, pos, word, found, count,
    avg_sentiment``; repeated rows give their rows again.
    """
    posts = prepare_posts(raw_posts, keep=["polarity"])
    words = _explode(posts, ["tweet_id", "polarity"], F.col("tokens"))
    scored = _score_words(words, lexicon, ["tweet_id", "polarity"])
    return scored.select(
        "tweet_id", "polarity", "pos", "word", "found", "count", "avg_sentiment"
    )


def lexicon_heldout_accuracy(lexicon: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """How well summed word means predict the labels of held-out posts.

    For each post labelled 0 or 4 the score is the sum of ``avg_sentiment``
    over its tokens found in the lexicon; the prediction is 4 above 0, 0
    below 0, and none at 0 or when nothing is found. One row per label 0
    and 4: ``polarity, rows, predicted, correct, accuracy`` with accuracy
    ``correct / predicted`` (NULL when nothing was predicted).

    Posts have no reliable key (ids repeat or are NULL), so each row gets a
    row id before its tokens are exploded and scored, and the per-post sums
    are grouped back by that id.
    """
    require_columns(raw_posts, ["polarity"], "raw posts")
    labelled = raw_posts.where(F.col("polarity").isin(0, 4)).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    posts = prepare_posts(labelled, keep=["polarity", "row_id"])
    words = posts.select(
        "row_id", "polarity", F.posexplode_outer("tokens").alias("pos", "word")
    )
    scored = words.join(_lexicon_entries(lexicon), on="word", how="left")
    per_post = scored.groupBy("row_id", "polarity").agg(
        exact_sum(F.when(F.col("found"), F.col("entry_avg"))).alias("score")
    )
    predicted = per_post.select(
        "polarity",
        F.when(F.col("score") > 0, F.lit(4))
        .when(F.col("score") < 0, F.lit(0))
        .alias("predicted"),
    )
    stats = predicted.groupBy("polarity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("predicted").alias("predicted"),
        F.count_if(F.col("predicted") == F.col("polarity")).alias("correct"),
    )
    labels = raw_posts.sparkSession.createDataFrame([(0,), (4,)], "polarity INT")
    return labels.join(stats, on="polarity", how="left").select(
        F.col("polarity").cast("int"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("predicted", F.lit(0).cast("bigint")).alias("predicted"),
        F.coalesce("correct", F.lit(0).cast("bigint")).alias("correct"),
        F.try_divide(F.col("correct"), F.col("predicted")).alias("accuracy"),
    )
