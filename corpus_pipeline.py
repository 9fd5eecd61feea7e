"""From raw documents to training tokens, in stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
writes each result as Parquet and hands the reread table to the next stage, so
a lost executor never repeats an earlier stage. All stages but the last keep
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import bpe, decontamination, jobs, near_duplicates, repeated_passages, toxicity
from postmood.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = jobs.severity_model(spark, folder)
    graded = toxicity.with_severity(docs, model, column="_severity")
    return graded.where(~F.col("_severity.is_toxic")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other keep the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a hash of id and
    text. Rows equal in both are copies too, and any one of them stays. Texts
    without words are copies of nothing.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("row"), "doc_id", "text")
    groups = near_duplicates.group_near_duplicates(rows, key="row").distinct()
    ids = rows.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    copies = F.when(F.col("n_shingles") > 0, F.col("copies")).otherwise(1).alias("copies")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row", copies)).alias("first")
    kept = stored(groups.join(ids, "row").groupBy("component_id").agg(first).select("first.row", "first.copies"), "kept-rows")
    # The columns are kept in a struct, so no name can clash with the hash.
    whole = docs.select(row.alias("row"), F.struct("*").alias("document"))
    once = whole.join(kept.where("copies = 1"), "row", "left_semi")
    repeated = whole.join(kept.where("copies > 1"), "row", "left_semi").dropDuplicates(["row"])
    return once.unionByName(repeated).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop documents of which nothing is left."""
    return repeated_passages.with_passages_removed(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    tokens = bpe.encode(docs, bpe.read_ranks(bpe.default_rank_file()))
    return tokens.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
