"""Group words that are spelled alike with the commonest spelling.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. To find them without comparing all words, letters are hashed to a
few symbols. The words spelled in symbols have few one-edit neighbours, so all
of these can be listed and looked up among the words spelled in symbols. What
is found is verified on the words themselves.
"""

from __future__ import annotations

import string
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.scratch import stored

# Words are runs of these letters; only A-Z are lower-cased.
LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times more frequent a spelling must be to be the form of another.
DOMINANCE = 5
SYMBOLS = "012345"


def word_counts(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word, n``: the words of at least ``min_letters`` letters that occur ``min_count`` times.

    A word is a whole run of letters. NULL texts have no words.
    """
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    run = f"[a-z\\u00C0-\\u00FF]{{{min_letters},}}"
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(run), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def in_symbols(word: Column) -> Column:
    """The word with every letter hashed to one of ``SYMBOLS``."""
    symbols = "".join(SYMBOLS[zlib.crc32(letter.encode()) % len(SYMBOLS)] for letter in LETTERS)
    return F.translate(word, LETTERS, symbols)


def one_edit_away(word: str) -> Column:
    """Every string of symbols that is the column ``word`` or one edit away from it."""
    symbols = ", ".join(f"'{s}'" for s in SYMBOLS)
    return F.expr(
        f"""array_distinct(flatten(transform(sequence(1, length({word}) + 1), i -> flatten(transform(
            array({symbols}, ''), s -> array(
                concat(substring({word}, 1, i - 1), s, substring({word}, i)),
                concat(substring({word}, 1, i - 1), s, substring({word}, i + 1))))))))"""
    )


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words: ``word``, ``near`` and ``near_n``, the count of the latter."""
    spelled = stored(words.withColumn("code", in_symbols(F.col("word"))), "words-in-symbols")
    codes = spelled.select("code").distinct()
    listed = codes.select("code", F.explode(one_edit_away("code")).alias("near_code"))
    alike = listed.join(codes.withColumnRenamed("code", "near_code"), "near_code")
    near = spelled.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (
        spelled.select("code", "word")
        .join(alike, "code")
        .join(near, "near_code")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near", "near_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a ``form``: where following the forms ends.

    A form is several times more frequent than its word, so chains are short,
    and every round doubles the part of a chain that is followed.
    """
    steps = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(steps.join(further, "root", "left"), "followed-forms")
        steps = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further IS NOT NULL").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """One row per word of :func:`word_counts`: ``word, form, root, n, n_near, form_n``.

    ``n_near`` is the number of near words among them. ``form`` is the one with
    the largest count ``form_n`` (of equals the first in code-point order), if
    that is at least ``DOMINANCE`` times the word's own count ``n``, else NULL.
    ``root`` is where following the forms ends, the word itself without a form.
    ``options`` go to :func:`word_counts`.
    """
    words = stored(word_counts(docs, text, **options), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    dominant = -F.col("best.order") >= DOMINANCE * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(dominant, F.col("best.near")).alias("form"),
            F.when(dominant, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
