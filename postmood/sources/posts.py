"""Reading and writing the labelled-post tables.

Every reader declares its schema, so no pass over the data is spent on type
inference and a column always has the same type whatever the file holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The fixed six-column layout of labelled posts, bound by position.
RAW_POSTS_DDL = (
    "polarity INT, tweet_id BIGINT, datetime STRING, query STRING, user STRING, text STRING"
)
RAW_POSTS_COLUMNS = ("polarity", "tweet_id", "datetime", "query", "user", "text")

PROBE_TEXTS_DDL = "text_id BIGINT, text STRING"
WORD_PROBES_DDL = "probe_id BIGINT, word STRING"
USER_PROBES_DDL = "probe_id BIGINT, user STRING"

# CSV layout of labelled posts: headerless, comma-separated, every field in
# double quotes with inner quotes doubled, records free to span lines.
POSTS_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail early when ``df`` lacks a column the caller is about to use.

    This matters for a column named ``user``: if it is missing, Spark would
    resolve ``col("user")`` to the ``current_user()`` function instead.
    """
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference, columns pruned).

    Parquet reads a declared column that the files lack as NULL, so the files'
    own column names are compared first; that reads a footer, not the data.
    """
    declared = [field.split()[0] for field in ddl.split(", ")]
    require_columns(spark.read.parquet(path), declared, path)
    return spark.read.schema(ddl).parquet(path)


def read_raw_posts(
    spark: SparkSession, path: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read labelled posts in the six-column layout from Parquet or CSV."""
    if fmt == "csv":
        return read_posts_csv(spark, path, **options)
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    return read_table(spark, path, RAW_POSTS_DDL)


def read_posts_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read headerless quoted CSV of labelled posts, bound by position.

    The declared schema names and types the six columns, so there is no
    inference pass. Defaults follow the layout in ``POSTS_CSV_OPTIONS``;
    keyword arguments override them. Empty fields read as NULL.
    """
    opts = {**POSTS_CSV_OPTIONS, **options}
    return spark.read.schema(RAW_POSTS_DDL).options(**opts).csv(path)


def write_posts_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write labelled posts as headerless quoted CSV that ``read_posts_csv`` reads back.

    Every field is quoted and inner quotes are doubled, so commas, quotes and
    line breaks inside a text survive. Leading and trailing spaces are kept.
    """
    require_columns(df, RAW_POSTS_COLUMNS, "posts")
    (
        df.select(*RAW_POSTS_COLUMNS)
        .write.mode(mode)
        .options(
            header="false",
            sep=",",
            quote='"',
            escape='"',
            quoteAll="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )


def with_declared_types(df: DataFrame) -> DataFrame:
    """Project the six raw columns with their declared types, in order."""
    require_columns(df, RAW_POSTS_COLUMNS, "raw posts")
    types = {
        "polarity": "int",
        "tweet_id": "bigint",
        "datetime": "string",
        "query": "string",
        "user": "string",
        "text": "string",
    }
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
