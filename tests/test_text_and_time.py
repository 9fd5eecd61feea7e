"""Column functions: differential against Spark ML, and hand-worked edge cases."""

from __future__ import annotations

import itertools

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from postmood.functions import (
    ENGLISH_STOP_WORDS,
    clean_text,
    epoch_seconds,
    parse_timestamp,
    remove_stop_words,
    scale_polarity,
    split_probe_words,
    split_probe_words_py,
    tokenize,
    utc_date,
    utc_hour,
)


def test_stop_words_equal_spark_ml_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenize_matches_spark_ml_tokenizer(spark):
    # Every string of up to four characters over one letter and the six white-space characters.
    alphabet = ["a", " ", "\t", "\n", "\x0b", "\x0c", "\r"]
    texts = [
        "".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    expected = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    got = df.select("id", tokenize("text").alias("tokens"))
    assert sorted(got.collect()) == sorted(expected.select("id", "tokens").collect())


def test_remove_stop_words_matches_spark_ml(spark):
    rows = [(1, ["the", "dont", "not", "love", "the", "", "i", "im"]), (2, []), (3, ["THE", "Love"])]
    df = spark.createDataFrame(rows, "id INT, tokens ARRAY<STRING>")
    expected = StopWordsRemover(inputCol="tokens", outputCol="kept").transform(df)
    got = df.select("id", remove_stop_words("tokens").alias("kept"))
    assert sorted(got.collect()) == sorted(expected.select("id", "kept").collect())


@pytest.mark.parametrize(
    "text, clean",
    [
        ("RT I don't love this", "i dont love this"),
        ("rt rt twice", "rt twice"),
        ("a rt b", "a rt b"),
        ("see http://x.co/a?b=1 and https://y.io now", "see and now"),
        ("bare www.example.com stays", "bare wwwexamplecom stays"),
        ("http:// alone", "http alone"),
        ("Café &amp; crème", "caf amp crme"),
        ("tab\there", "tab\there"),
        ("two\t\tspaces  here", "two spaces here"),
        ("ＬＯＶＥ full width", " full width"),
        ("", ""),
        ("!!!", ""),
    ],
)
def test_clean_text_cases(spark, text, clean):
    got = spark.createDataFrame([(text,)], "t STRING").select(clean_text("t")).first()[0]
    assert got == clean


def test_clean_text_null_and_tokenize_null(spark):
    row = spark.createDataFrame([(None,)], "t STRING").select(
        clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")
    ).first()
    assert row.c is None and row.k == []


@pytest.mark.parametrize(
    "text, words",
    [
        (" Great great  the coffee bad! great", ["Great", "great", "the", "coffee", "bad!", "great"]),
        ("a b c　d e\x1ff", ["a", "b", "c", "d", "e", "f"]),
        ("zero​width stays", ["zero​width", "stays"]),
        ("  ", []),
        ("", []),
    ],
)
def test_split_probe_words(spark, text, words):
    got = spark.createDataFrame([(text,)], "t STRING").select(split_probe_words("t")).first()[0]
    assert got == words
    assert split_probe_words_py(text) == words
    assert text.split() == words


@pytest.mark.parametrize(
    "text, expected_utc",
    [
        ("Mon May 11 03:17:40 UTC 2009", "2009-05-11 03:17:40"),
        ("Mon Apr 06 22:19:45 PDT 2009", "2009-04-07 05:19:45"),
        ("Mon Apr 06 22:19:45 PST 2009", "2009-04-07 06:19:45"),
        ("Sun Nov 01 01:30:00 PST 2009", "2009-11-01 09:30:00"),
        ("Fri May 11 03:17:40 UTC 2009", "2009-05-11 03:17:40"),
        ("Sat Jun 05 14:02:09 EDT 2010", "2010-06-05 18:02:09"),
        ("Sat Jun 05 14:02:09 CST 2010", "2010-06-05 20:02:09"),
        ("Sat Jun 05 14:02:09 GMT 2010", "2010-06-05 14:02:09"),
        ("junk", None),
        ("", None),
        (None, None),
        ("Mon Feb 30 10:00:00 UTC 2009", None),
        ("Mon May 11 25:17:40 UTC 2009", None),
        ("2010-06-05T14:02:09Z", None),
        ("Mon May 11 03:17:40 UTC 2009\n", None),
        ("Mon  May 11 03:17:40 UTC 2009", None),
    ],
)
def test_parse_timestamp(spark, text, expected_utc):
    df = spark.createDataFrame([(text,)], "d STRING")
    row = df.select(
        F.date_format(F.to_utc_timestamp(parse_timestamp("d"), "UTC"), "yyyy-MM-dd HH:mm:ss").alias("s")
    ).first()
    assert row.s == expected_utc


def test_parse_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("Mon Apr 06 22:19:45 PDT 2009",)], "d STRING")
    before = df.select(epoch_seconds(parse_timestamp("d"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(
            epoch_seconds(parse_timestamp("d")),
            utc_hour(parse_timestamp("d")),
            utc_date(parse_timestamp("d")).cast("string"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after[0] == 1239081585
    assert after[1] == 5 and after[2] == "2009-04-07"


def test_utc_hour_before_1970(spark):
    df = spark.createDataFrame([("Wed Dec 31 23:30:00 UTC 1969",)], "d STRING")
    assert df.select(utc_hour(parse_timestamp("d"))).first()[0] == 23


@pytest.mark.parametrize("polarity, sentiment", [(0, -1.0), (2, 0.0), (4, 1.0), (1, -0.5), (3, 0.5), (None, None)])
def test_scale_polarity(spark, polarity, sentiment):
    df = spark.createDataFrame([(polarity,)], "p INT")
    assert df.select(scale_polarity("p")).first()[0] == sentiment
