"""Mean labels for words without labelled posts, taken from the words around them.

The value of such a word is the mean value of all words that its occurrences
share a text with, other unknown words included. That is a sparse symmetric
system of linear equations with one row per unknown word. It is solved by
conjugate gradients: every round is one pass over the occurrences of unknown
words that share a text, grouped by text and then by word. Pairs of words are
never written, so long texts cost no more than their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions.text import add_post_tokens
from postmood.operators.posts import explode_words
from postmood.sources.storage import stored

# Rounds end when no equation is off by more than this share of its weight.
TOLERANCE = 1e-13
# Values nearer to 0 than this are given as 0.
NEXT_TO_ZERO = 1e-5


def words_in_texts(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """``text, word, times, count, value`` for every different word of the texts that hold an unknown one.

    ``value`` is the word's mean label in ``posts``, NULL for unknown words;
    ``count`` is how often it occurs in all texts.
    """
    labelled = posts.select("sentiment", "tokens", F.lit(True).alias("labelled"))
    new = add_post_tokens(texts.select("text")).select(
        F.lit(None).cast("double").alias("sentiment"), "tokens", F.lit(False).alias("labelled")
    )
    # Stored, so that the ids given to the texts stay the same.
    both = labelled.unionByName(new).select(F.monotonically_increasing_id().alias("tweet_id"), "*")
    both = stored(both, "tokenized-texts")
    vocabulary = explode_words(both, carry=["labelled"]).groupBy("word").agg(
        F.count("*").alias("count"),
        F.try_divide(F.sum("sentiment"), F.count_if("labelled")).alias("value"),
    )
    vocabulary = stored(vocabulary, "words-of-texts")
    unknown = vocabulary.where("value IS NULL").select("word")
    holders = explode_words(both).join(unknown, "word", "left_semi").select("tweet_id").distinct()
    return (
        explode_words(both.join(holders, "tweet_id", "left_semi"))
        .groupBy(F.col("tweet_id").alias("text"), "word")
        .agg(F.count("*").alias("times"))
        .join(vocabulary, "word")
    )


def around(links: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Per word, the sum of ``column`` over all pairs with another unknown word in a text."""
    placed = links.join(values.select("word", column), "word")
    share = F.col("times") * F.col(column)
    # A window holds the words of one text.
    others = F.sum(share).over(Window.partitionBy("text")) - share
    return placed.select("word", (F.col("times") * others).alias("around")).groupBy("word").agg(F.sum("around").alias("around"))


def linked_to_known(words: DataFrame, links: DataFrame) -> DataFrame:
    """The words of ``words`` that a chain of shared texts joins to a known word."""
    reached = words.select("word", (F.col("known_pairs") > 0).cast("double").alias("reached"))
    n_reached, before = reached.agg(F.sum("reached")).first()[0], None
    while n_reached != before:
        near = around(links, reached, "reached")
        reached = stored(
            reached.join(near, "word", "left").select(
                "word", F.when((F.col("reached") > 0) | (F.col("around") > 0), 1.0).otherwise(0.0).alias("reached")
            ),
            "reached-words",
        )
        n_reached, before = reached.agg(F.sum("reached")).first()[0], n_reached
    return reached.where("reached > 0").select("word")


def solved(words: DataFrame, links: DataFrame) -> DataFrame:
    """``word, value`` such that each word's value is the mean of its partners' values."""
    state = words.select(
        "word", "pairs", F.lit(0.0).alias("value"), F.col("known_total").alias("rest"),
        (F.col("known_total") / F.col("pairs")).alias("step"),
    )
    # How far the equations are off: weighted for the next step, and at most.
    off = [F.sum(F.col("rest") ** 2 / F.col("pairs")), F.max(F.abs("rest") / F.col("pairs"))]
    size, largest = state.agg(*off).first()
    while largest is not None and largest > TOLERANCE:
        change = F.col("pairs") * F.col("step") - F.coalesce("around", F.lit(0.0))
        state = stored(
            state.join(around(links, state, "step"), "word", "left").select(
                "word", "pairs", "value", "rest", "step", change.alias("change")
            ),
            "spread-values",
        )
        length = size / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.select(
            "word", "pairs", "step",
            (F.col("value") + length * F.col("step")).alias("value"),
            (F.col("rest") - length * F.col("change")).alias("rest"),
        )
        before = size
        size, largest = state.agg(*off).first()
        state = state.withColumn("step", F.col("rest") / F.col("pairs") + size / before * F.col("step"))
    return state.select("word", "value")


def spread_lexicon(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """``word, count, avg_sentiment`` for every word of ``posts`` and ``texts`` that no labelled post uses.

    ``avg_sentiment`` is the mean value of the word's partners: pair each of
    its occurrences with each occurrence of another word in the same text. It
    is NULL if no chain of shared texts joins the word to a known one.
    """
    terms = stored(words_in_texts(posts, texts), "words-in-texts")
    known = F.col("value").isNotNull()
    per_text = terms.groupBy("text").agg(
        F.sum("times").alias("n_words"),
        F.sum(F.when(known, F.col("times")).otherwise(0)).alias("n_known"),
        F.coalesce(F.sum(F.col("times") * F.col("value")), F.lit(0.0)).alias("known_total"),
        F.count_if(~known).alias("n_unknown"),
    )
    placed = stored(terms.where(~known).drop("value").join(per_text, "text"), "unknown-words")
    words = stored(
        placed.groupBy("word", "count").agg(
            F.sum(F.col("times") * (F.col("n_words") - F.col("times"))).cast("double").alias("pairs"),
            F.sum(F.col("times") * F.col("n_known")).alias("known_pairs"),
            F.sum(F.col("times") * F.col("known_total")).alias("known_total"),
        ),
        "unknown-word-totals",
    )
    # Only words that meet other unknown words need the rounds.
    links = stored(placed.where("n_unknown > 1").select("text", "word", "times"), "unknown-neighbours")
    meeting = links.select("word").distinct()
    together = stored(words.join(meeting, "word", "left_semi"), "unknown-words-together")
    together = stored(together.join(linked_to_known(together, links), "word", "left_semi"), "unknown-words-linked")
    alone = words.join(meeting, "word", "left_anti").select("word", F.try_divide("known_total", "pairs").alias("value"))
    values = alone.unionByName(solved(together, links))
    value = F.when(F.abs("value") < NEXT_TO_ZERO, 0.0).otherwise(F.col("value"))
    return words.join(values, "word", "left").select("word", "count", value.alias("avg_sentiment"))
