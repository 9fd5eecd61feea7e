"""Posts and their lexicon stored together, the reports made from them, and erasure.

A folder holds ``posts`` (every raw row, converted) and ``lexicon`` (a
``LexiconStore`` built from those posts). ``erase_authors`` writes the remaining
tables to a new folder, and the caller removes the old one. ``ErasableTables``
makes its own folders and empties the old one itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.rankings import users_by_sentiment, words_by_sentiment
from postmood.operators.summaries import sentiment_by_hour, user_sentiments
from postmood.plans.ingest import store_lexicon
from postmood.plans.lexicon_store import LexiconStore
from postmood.sources.storage import new_run_dir


def stored_posts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/posts")


def stored_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return LexiconStore(spark, f"{folder}/lexicon").read()


def store_tables(spark: SparkSession, posts: DataFrame, folder: str) -> None:
    """Write the posts table to a new ``folder``, then the lexicon of the written posts."""
    posts.write.parquet(f"{folder}/posts")
    store_lexicon(spark, f"{folder}/posts", f"{folder}/lexicon")


def standing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly means and the four rankings, from the stored tables alone.

    Columns: ``report, position, name, count, total_sentiment, avg_sentiment``.
    ``position`` is the UTC hour or the rank; ``name`` is the word or author.
    """
    posts, lexicon = stored_posts(spark, folder), stored_lexicon(spark, folder)
    users = user_sentiments(posts)
    lines = [
        (sentiment_by_hour(posts), "hour", "hour", F.lit(None).cast("string")),
        (words_by_sentiment(lexicon, positive=True), "words_positive", "rank", F.col("word")),
        (words_by_sentiment(lexicon, positive=False), "words_negative", "rank", F.col("word")),
        (users_by_sentiment(users, positive=True), "users_positive", "rank", F.col("user")),
        (users_by_sentiment(users, positive=False), "users_negative", "rank", F.col("user")),
    ]
    first, *others = [
        rows.select(
            F.lit(report).alias("report"),
            F.col(position).alias("position"),
            name.alias("name"),
            "count",
            "total_sentiment",
            "avg_sentiment",
        )
        for rows, report, position, name in lines
    ]
    for rows in others:
        first = first.unionByName(rows)
    return first


def erase_authors(spark: SparkSession, folder: str, requests: DataFrame, new_folder: str) -> None:
    """Write the stored tables without the posts of the authors in ``requests.user``.

    Names compare exactly; NULL requests and unknown names change nothing, and
    posts without an author stay. The lexicon is built from the remaining
    posts, so words that only erased authors used are gone.
    """
    erased = requests.where("user IS NOT NULL").select("user").distinct()
    store_tables(spark, stored_posts(spark, folder).join(erased, "user", "left_anti"), new_folder)


class ErasableTables:
    """Stored posts and lexicon of which no copy outlives an erasure.

    ``folder`` names the tables in force. It is a new folder under the
    session's shared folder, and another one after each erasure.
    """

    def __init__(self, spark: SparkSession, posts: DataFrame):
        self.spark = spark
        self.folder = new_run_dir(spark, "posts")
        store_tables(spark, posts, self.folder)

    def erase(self, requests: DataFrame) -> None:
        """Remove the posts of the authors in ``requests.user``, and their words from the lexicon.

        The remaining tables are written first and then take over. Only after
        that are the old ones, which this object wrote, overwritten with empty
        tables, so a stopped erasure loses nothing and can be repeated.
        """
        before, after = self.folder, new_run_dir(self.spark, "posts")
        erase_authors(self.spark, before, requests, after)
        self.folder = after
        for table in (f"{before}/posts", LexiconStore(self.spark, f"{before}/lexicon").snapshot()):
            empty = self.spark.createDataFrame([], self.spark.read.parquet(table).schema)
            empty.write.mode("overwrite").parquet(table)
