"""A word lexicon stored as a table that new batches of posts are merged into.

Layout under the store's folder::

    v000000/, v000001/, ...   one Parquet snapshot of the lexicon per version
    _batches/                 ledger: one row (batch_id, version) per commit

A merge writes the next snapshot and then appends its ledger row. Readers
only see versions named in the ledger, so a merge interrupted before the
ledger write leaves the store as it was, and re-running it overwrites the
half-written snapshot. A batch id already in the ledger is skipped, which
makes applying the same batch twice a no-op. One writer at a time is
assumed.

Each snapshot is a full copy. That is cheap here because the lexicon has one
row per distinct word, and the vocabulary stays bounded as posts grow.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.summaries import with_mean, word_sentiments

LEXICON_COLUMNS = ("word", "count", "total_sentiment", "avg_sentiment")
LEDGER_DDL = "batch_id STRING, version INT"


class LexiconStore:
    """Versioned word lexicon at ``path`` with idempotent, batch-keyed merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/_batches"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def ledger(self) -> list[tuple[str, int]]:
        """Committed ``(batch_id, version)`` pairs, oldest first."""
        try:
            rows = self.spark.read.schema(LEDGER_DDL).parquet(self._ledger_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(((r.batch_id, r.version) for r in rows), key=lambda r: r[1])

    def version(self) -> int | None:
        """The latest committed version, or None for an empty store."""
        entries = self.ledger()
        return entries[-1][1] if entries else None

    def applied(self, batch_id: str) -> bool:
        """Whether the batch has already been merged."""
        return any(b == batch_id for b, _ in self.ledger())

    def snapshot(self) -> str:
        """The folder of the latest committed version."""
        version = self.version()
        if version is None:
            raise ValueError(f"no lexicon has been stored at {self.path}")
        return self._snapshot_path(version)

    def read(self) -> DataFrame:
        """The lexicon as of the latest committed version."""
        return self.spark.read.parquet(self.snapshot()).select(*LEXICON_COLUMNS)

    def _commit(self, lexicon: DataFrame, batch_id: str) -> DataFrame:
        current = self.version()
        version = 0 if current is None else current + 1
        snapshot = self._snapshot_path(version)
        lexicon.select(*LEXICON_COLUMNS).write.mode("overwrite").parquet(snapshot)
        entry = self.spark.createDataFrame([(batch_id, version)], LEDGER_DDL)
        entry.coalesce(1).write.mode("append").parquet(self._ledger_path)
        return self.read()

    def store(self, lexicon: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Store a whole lexicon as the first version.

        Skipped if this batch is already stored. A store that holds other
        batches raises ``ValueError``: replacing it would lose them, while the
        ledger would still count them as merged.
        """
        if self.applied(batch_id):
            return self.read()
        if self.version() is not None:
            raise ValueError(f"{self.path} already holds a lexicon; merge into it or use a new folder")
        return self._commit(lexicon, batch_id)

    def merge_posts(self, posts: DataFrame, batch_id: str) -> DataFrame:
        """Merge a batch of prepared posts into the stored lexicon, by word.

        Each word's occurrences and summed label are added to its stored row,
        and new words are inserted; the mean is recomputed. The result equals
        the lexicon built from all posts merged so far. The batch's own
        lexicon is aggregated first, so only one row per word of the batch
        meets the stored table.
        """
        if self.applied(batch_id):
            return self.read()
        return self.merge_counts(word_sentiments(posts), batch_id)

    def merge_counts(self, batch_lexicon: DataFrame, batch_id: str) -> DataFrame:
        """Merge a lexicon-shaped batch (``word, count, total_sentiment``)."""
        if self.applied(batch_id):
            return self.read()
        parts = batch_lexicon.select("word", "count", "total_sentiment")
        if self.version() is not None:
            parts = self.read().select("word", "count", "total_sentiment").unionByName(parts)
        merged = parts.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("total_sentiment").alias("total_sentiment")
        )
        return self._commit(with_mean(merged), batch_id)
