"""Command line: the six sentiment commands over a table of labelled posts.

Usage (with ``spark-submit`` or plain ``python -m postmood``)::

    python -m postmood --posts PATH [--format parquet|csv] COMMAND [ARGS]

Commands:

    sentiment-at-hour HOUR
    sentiment-of-word WORD
    sentiment-of-user USER
    words-by-sentiment [--positive|--negative] [--min-samples N] [--max N]
    users-by-sentiment [--positive|--negative] [--min-samples N] [--max N]
    sentiment-of-tweet TEXT
    ingest OUT_DIR            write OUT_DIR/posts and OUT_DIR/quarantine

PATH holds raw posts in the six-column layout (polarity, tweet_id, datetime,
query, user, text), or a posts table that ``ingest`` wrote. Results are printed as
tables, every row of them.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postmood.operators import lookups, rankings, scoring, summaries
from postmood.operators.posts import POSTS_COLUMNS, prepare_posts
from postmood.plans.ingest import ingest_path
from postmood.sources.posts import read_raw_posts


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postmood", description="Sentiment of labelled posts.")
    parser.add_argument("--posts", required=True, help="file or folder of labelled posts")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    commands = parser.add_subparsers(dest="command", required=True)

    hour = commands.add_parser("sentiment-at-hour", help="mean label of posts in one UTC hour")
    hour.add_argument("hour", type=int, nargs="?", default=1)

    word = commands.add_parser("sentiment-of-word", help="mean label of one word")
    word.add_argument("word")

    user = commands.add_parser("sentiment-of-user", help="mean label of one author")
    user.add_argument("user")

    for name, what in (("words-by-sentiment", "words"), ("users-by-sentiment", "authors")):
        ranking = commands.add_parser(name, help=f"most positive or negative {what}")
        direction = ranking.add_mutually_exclusive_group()
        direction.add_argument("--positive", dest="positive", action="store_true", default=True)
        direction.add_argument("--negative", dest="positive", action="store_false")
        ranking.add_argument("--min-samples", type=int, default=rankings.DEFAULT_MIN_SAMPLES)
        ranking.add_argument("--max", type=int, default=rankings.DEFAULT_LIMIT)

    tweet = commands.add_parser("sentiment-of-tweet", help="lexicon entry of each word of a text")
    tweet.add_argument("tweet")

    ingest = commands.add_parser(
        "ingest", help="write the posts table and a quarantine of bad rows"
    )
    ingest.add_argument("out_dir")
    return parser


def read_posts(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The posts table at ``path``, or the one prepared from raw posts there."""
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        if set(POSTS_COLUMNS) <= set(stored.columns):
            return stored.select(*POSTS_COLUMNS)
    return prepare_posts(read_raw_posts(spark, path, fmt))


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The result of one parsed command, as a DataFrame."""
    if args.command == "ingest":
        return ingest_path(spark, args.posts, args.out_dir, args.format)
    posts = read_posts(spark, args.posts, args.format)
    if args.command == "sentiment-at-hour":
        return lookups.sentiment_at_hour(posts, args.hour)
    if args.command == "sentiment-of-word":
        return lookups.sentiment_of_word(spark, summaries.word_sentiments(posts), args.word)
    if args.command == "sentiment-of-user":
        return lookups.sentiment_of_user(spark, summaries.user_sentiments(posts), args.user)
    if args.command == "words-by-sentiment":
        return rankings.words_by_sentiment(
            summaries.word_sentiments(posts), args.positive, args.min_samples, args.max
        )
    if args.command == "users-by-sentiment":
        return rankings.users_by_sentiment(
            summaries.user_sentiments(posts), args.positive, args.min_samples, args.max
        )
    if args.command == "sentiment-of-tweet":
        return scoring.sentiment_of_tweet(spark, summaries.word_sentiments(posts), args.tweet)
    raise ValueError(f"unknown command {args.command}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName("postmood").getOrCreate()
    try:
        result = run(session, args)
    except ValueError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    # Every command's result is small (one row, a top-k list, or the words of
    # one short text), so collecting and printing all of it is safe.
    print(format_table(result.columns, result.collect()))
    return 0


def format_table(columns: Sequence[str], rows: Sequence[Sequence[object]]) -> str:
    """Rows as a plain-text table with a header line."""
    cells = [[repr(v) if isinstance(v, str) else str(v) for v in row] for row in rows]
    widths = [max([len(c)] + [len(r[i]) for r in cells]) for i, c in enumerate(columns)]
    line = lambda values: " | ".join(v.ljust(w) for v, w in zip(values, widths))
    out = [line(columns), "-+-".join("-" * w for w in widths)] + [line(r) for r in cells]
    out.append(f"({len(rows)} row{'s' if len(rows) != 1 else ''})")
    return "\n".join(out)
