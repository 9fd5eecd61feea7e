"""Data-quality profiles and checks over raw labelled posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.labels import is_valid_polarity
from postmood.functions.time import parse_timestamp
from postmood.sources.posts import RAW_POSTS_COLUMNS, require_columns

# Names of the row checks, in the order they are reported.
QUARANTINE_CHECKS = ("null_id", "bad_polarity", "bad_datetime", "null_user", "null_text")

DEFAULT_SAMPLE_FRACTION = 0.001
DEFAULT_SAMPLE_SEED = 42


def polarity_profile(raw: DataFrame) -> DataFrame:
    """Rows per polarity value (NULL is one value), flagging values outside 0, 2, 4."""
    require_columns(raw, ["polarity"], "raw posts")
    return raw.groupBy("polarity").agg(F.count(F.lit(1)).alias("rows")).select(
        "polarity", "rows", is_valid_polarity("polarity").alias("valid")
    )


def datetime_zone(c: str = "datetime") -> Column:
    """The fifth of six space-separated fields of the date string, else NULL."""
    parts = F.split(F.col(c), " ")
    return F.when(F.size(parts) == 6, F.get(parts, 4))


def datetime_zone_profile(raw: DataFrame) -> DataFrame:
    """Rows per zone abbreviation of the date strings, and how many of them parse.

    Strings that are not six space-separated fields (NULL, empty, other
    layouts) fall under a NULL zone. Columns: ``zone, rows, parsed``.
    """
    require_columns(raw, ["datetime"], "raw posts")
    return (
        raw.select(datetime_zone().alias("zone"), parse_timestamp("datetime").alias("instant"))
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("instant").alias("parsed"))
    )


def duplicate_tweet_ids(raw: DataFrame) -> DataFrame:
    """Ids held by two or more raw rows, and whether those rows differ.

    Columns: ``tweet_id, rows, distinct_rows, conflicting``. Rows compare on
    all six columns, NULL equal to NULL. Computed as two grouped aggregates:
    first by id and a digest of the row (so copies collapse inside each task
    and no text is shuffled), then by id over the distinct rows. Both phases are
    pre-aggregated, so an id held by a huge number of rows still leaves
    every task as a single partial row.
    """
    require_columns(raw, RAW_POSTS_COLUMNS, "raw posts")
    distinct_rows = (
        raw.where(F.col("tweet_id").isNotNull())
        # JSON leaves NULL fields out, which tells them from empty strings.
        .select("tweet_id", F.sha2(F.to_json(F.struct(*RAW_POSTS_COLUMNS)), 256).alias("row"))
        .groupBy("tweet_id", "row")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = distinct_rows.groupBy("tweet_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2).select(
        "tweet_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``reasons`` array naming every check they fail."""
    require_columns(raw, RAW_POSTS_COLUMNS, "raw posts")
    failures = {
        "null_id": F.col("tweet_id").isNull(),
        "bad_polarity": ~is_valid_polarity("polarity"),
        "bad_datetime": parse_timestamp("datetime").isNull(),
        "null_user": F.col("user").isNull(),
        "null_text": F.col("text").isNull(),
    }
    reasons = F.array_compact(
        F.array(*[F.when(failures[name], F.lit(name)) for name in QUARANTINE_CHECKS])
    )
    return raw.select(*RAW_POSTS_COLUMNS, reasons.alias("reasons"))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """The raw rows failing at least one check, with the failed check names.

    Checks, in order: ``null_id``, ``bad_polarity`` (NULL or not 0/2/4),
    ``bad_datetime`` (the date does not parse), ``null_user``,
    ``null_text``. Repeated rows and reused ids are not failures.
    """
    return quarantine_reasons(raw).where(F.size("reasons") > 0)


def sample_tweets(
    raw: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """Keep each raw row independently with probability ``fraction``.

    Bernoulli sampling inside each task, so nothing is shuffled or counted
    first; the same input files and seed give the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    require_columns(raw, RAW_POSTS_COLUMNS, "raw posts")
    columns = raw.select(*RAW_POSTS_COLUMNS)
    return columns.sample(withReplacement=False, fraction=fraction, seed=seed)
