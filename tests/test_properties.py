"""Properties: the text pipeline against a plain-Python version, and summary laws.

Texts are generated by Hypothesis from an alphabet rich in the cases that
matter (white space of every kind, retweet markers, links, punctuation,
accented and non-Latin letters); each batch runs as one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmood.functions import ENGLISH_STOP_WORDS, clean_text, remove_stop_words, split_probe_words, tokenize
from postmood.operators import explode_words, prepare_posts, user_sentiments, word_sentiments
from postmood.sources.posts import RAW_POSTS_DDL, read_table

WS = " \t\n\x0b\x0c\r"
PIECES = [
    "a", "B", "z", "0", "9", "rt ", "RT ", "http://", "https://", "www.", "x.co/p", "don't", "&amp;",
    "café", "İ", "K", "ß", "Σ", "東京", "😀", "!", ",", "#", "@", "_", "\xa0", " ", "　",
    "\x1f", "​", "the", "not", "i", "love",
] + list(WS)

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=60)


def py_clean(text: str) -> str:
    text = text.lower()
    text = re.sub(r"^rt ", "", text)
    text = re.sub(r"https?://[^ \t\n\x0b\x0c\r]+", "", text)
    text = re.sub(r"[^a-z0-9 \t\n\x0b\x0c\r]", "", text)
    return re.sub(r"[ \t\n\x0b\x0c\r]{2,}", " ", text)


def py_tokenize(text: str) -> list[str]:
    text = text.lower()
    if text == "":
        return [""]
    pieces = re.split(r"[ \t\n\x0b\x0c\r]", text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def py_remove_stop_words(tokens: list[str]) -> list[str]:
    stop = set(ENGLISH_STOP_WORDS)
    return [t for t in tokens if t.lower() not in stop]


@settings(max_examples=25, deadline=None)
@given(texts)
def test_text_pipeline_matches_python(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id INT, text STRING")
    cleaned = df.select("id", "text", clean_text("text").alias("clean"))
    tokens = cleaned.select("id", "text", "clean", tokenize("clean").alias("tokens"))
    out = tokens.select(
        "id", "text", "clean", "tokens", remove_stop_words("tokens").alias("kept"),
        split_probe_words("text").alias("words"),
    )
    for row in out.collect():
        assert row.clean == py_clean(row.text)
        assert row.tokens == py_tokenize(row.clean)
        assert row.kept == py_remove_stop_words(row.tokens)
        assert row.words == row.text.split()


def test_summaries_do_not_depend_on_partitioning(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd/tweets.parquet", RAW_POSTS_DDL)
    for parts in (1, 3, 16):
        shuffled = raw.repartition(parts)
        assert sorted(word_sentiments(prepare_posts(shuffled)).collect()) == sorted(
            word_sentiments(prepare_posts(raw)).collect()
        )
        assert sorted(user_sentiments(prepare_posts(shuffled)).collect()) == sorted(
            user_sentiments(prepare_posts(raw)).collect()
        )


def test_summary_laws_on_odd_rows(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd/tweets.parquet", RAW_POSTS_DDL)
    posts = prepare_posts(raw)
    assert posts.count() == raw.count()
    occurrences = explode_words(posts).count()
    tokens = posts.agg(F.sum(F.size("tokens"))).first()[0]
    lexicon = word_sentiments(posts)
    assert lexicon.agg(F.sum("count")).first()[0] == occurrences == tokens
    users = user_sentiments(posts)
    assert users.agg(F.sum("count")).first()[0] == raw.where(F.col("user").isNotNull()).count()
    bounds = lexicon.where(F.col("avg_sentiment").isNotNull()).agg(
        F.min("avg_sentiment"), F.max("avg_sentiment")
    ).first()
    assert -1.0 <= bounds[0] <= bounds[1] <= 1.0
