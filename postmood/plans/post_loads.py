"""A posts table that raw posts are loaded into once, however often they are delivered.

Layout under the folder::

    posts/load=0/, ...        the converted posts that each load added
    quarantine/load=0/, ...   the rows that failed a check, with the reasons
    loads/                    ledger: one row of counts per committed load
    lexicon/                  a ``LexiconStore`` that takes up one load after another

Readers see only loads named in the ledger. A load that stops before its
ledger row is written leaves the tables as they were, and the next one
overwrites what it left. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.posts import POSTS_COLUMNS, prepare_posts
from postmood.operators.quality import quarantine_reasons
from postmood.plans.lexicon_store import LexiconStore
from postmood.sources.posts import RAW_POSTS_COLUMNS

LEDGER_DDL = "load INT, loaded BIGINT, quarantined BIGINT, copies BIGINT"


class PostLoads:
    """Posts, quarantine and lexicon at ``folder``, filled by :meth:`load`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._lexicon = LexiconStore(spark, f"{self.folder}/lexicon")

    def loads(self) -> DataFrame:
        """``load, loaded, quarantined, copies`` of every load that brought something new."""
        try:
            return self.spark.read.schema(LEDGER_DDL).parquet(f"{self.folder}/loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER_DDL)

    def _committed(self, table: str) -> DataFrame:
        last = self.loads().agg(F.max("load")).first()[0]
        if last is None:
            raise ValueError(f"no posts have been loaded into {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{table}").where(F.col("load") <= last)

    def posts(self) -> DataFrame:
        """The posts table: every different row that passes all checks, once."""
        return self._committed("posts").select(*POSTS_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The raw rows that failed a check, repeated ones repeated, with the reasons."""
        return self._committed("quarantine").drop("load")

    def lexicon(self) -> DataFrame:
        """The lexicon of the posts table."""
        return self._lexicon.read()

    def load(self, raw: DataFrame) -> dict[str, int]:
        """Load ``raw`` and return how many rows were loaded, quarantined and dropped as copies.

        Rows are copies if they are equal in all six raw columns, NULL equal
        to NULL; posts that only share an id are different posts. Rows that
        an earlier load has stored or quarantined are copies too, so loading
        the same rows again changes nothing.
        """
        # JSON leaves NULL fields out, which tells them from empty strings.
        digest = F.sha2(F.to_json(F.struct(*RAW_POSTS_COLUMNS)), 256).alias("digest")
        checked = quarantine_reasons(raw)
        passed = checked.where(F.size("reasons") == 0).select(*RAW_POSTS_COLUMNS, digest).dropDuplicates(["digest"])
        failed = checked.where(F.size("reasons") > 0)
        earlier = self.loads().agg(F.max("load")).first()[0]
        if earlier is not None:
            passed = passed.join(self._committed("posts").select("digest"), "digest", "left_anti")
            failed = failed.exceptAll(self.quarantine().select(*failed.columns))
        number = 0 if earlier is None else earlier + 1
        posts_dir, quarantine_dir = (f"{self.folder}/{table}/load={number}" for table in ("posts", "quarantine"))
        prepare_posts(passed, keep=["digest"]).write.mode("overwrite").parquet(posts_dir)
        failed.write.mode("overwrite").parquet(quarantine_dir)
        loaded, quarantined = (self.spark.read.parquet(path).count() for path in (posts_dir, quarantine_dir))
        counts = {"loaded": loaded, "quarantined": quarantined, "copies": raw.count() - loaded - quarantined}
        if earlier is None or loaded or quarantined:
            entry = self.spark.createDataFrame([(number, *counts.values())], LEDGER_DDL)
            entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")
        self._take_up_loads()
        return counts

    def _take_up_loads(self) -> None:
        """Merge the posts of each committed load into the lexicon, also of one that stopped before this step."""
        for row in self.loads().orderBy("load").collect():
            posts = self._committed("posts").where(F.col("load") == row["load"])
            self._lexicon.merge_posts(posts, batch_id=f"load {row['load']}")
