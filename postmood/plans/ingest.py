"""Batch ingest: raw labelled posts in, posts table and quarantine report out.

Every raw row is converted and written to the posts table, so that reports
from it equal those from the raw rows. The rows that pass all checks are a
partition of their own, ``posts/passed=true``. Rows failing a basic check (NULL id,
label outside 0/2/4, unparsable date, NULL author or text) are also written to
a quarantine folder with the names of the checks they failed. Later jobs read
the stored posts table instead of cleaning the raw text again, and can store
the lexicon built from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.posts import prepare_posts
from postmood.operators.quality import quarantine_bad_rows, quarantine_reasons
from postmood.operators.summaries import word_sentiments
from postmood.plans.lexicon_store import LexiconStore
from postmood.sources.posts import read_raw_posts


def ingest_posts(
    spark: SparkSession, raw: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``out_dir/quarantine`` and ``out_dir/posts``; return counts per reason.

    The counts (``reason, rows``, one row per failed check that occurred) are
    read back from the written quarantine, so they describe what was
    stored. A row failing several checks counts once under each.
    """
    out = out_dir.rstrip("/")
    quarantine_bad_rows(raw).write.mode(mode).parquet(f"{out}/quarantine")
    checked = quarantine_reasons(raw).withColumn("passed", F.size("reasons") == 0)
    prepare_posts(checked, keep=["passed"]).write.mode(mode).partitionBy("passed").parquet(f"{out}/posts")
    stored = spark.read.parquet(f"{out}/quarantine")
    return stored.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def ingest_path(
    spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """:func:`ingest_posts` over raw posts read with the declared schema."""
    raw = read_raw_posts(spark, raw_path, fmt)
    return ingest_posts(spark, raw, out_dir)


def store_lexicon(spark: SparkSession, posts_dir: str, lexicon_dir: str) -> DataFrame:
    """Build the lexicon from a stored posts table and store it in a new folder for lookups.

    A folder that already holds a lexicon is refused; merge new posts into it
    with ``LexiconStore.merge_posts`` instead.
    """
    lexicon = word_sentiments(spark.read.parquet(posts_dir))
    return LexiconStore(spark, lexicon_dir).store(lexicon, batch_id=f"posts:{uuid.uuid4().hex}")
