"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding, label), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import (
    bpe,
    decontamination,
    main_text,
    near_duplicates,
    near_vectors,
    nearest,
    repeated_passages,
    sharding,
    site_quality,
    token_alignment,
    toxicity,
)

# Every twentieth vector is a query.
QUERY_STEP = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = main_text.extract_main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, allowing for small edits."""
    return decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    ranks = bpe.read_ranks(bpe.default_rank_file())
    tokens = bpe.decode(bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    sample = toxicity.training_sample(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.fit_severity(toxicity.with_grades(sample))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document and whether it is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    graded = toxicity.with_severity(docs, severity_model(spark, folder))
    return graded.select("doc_id", "severity.expected", "severity.is_toxic")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), k=20)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard within its byte limit."""
    return sharding.assign_shards(table(spark, folder, "documents")).select("doc_id", "n_bytes", "shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, from its text, its source and the source's language section."""
    docs = table(spark, folder, "documents")
    return site_quality.judge_quality(
        docs, site_quality.fit_text_quality(docs, table(spark, folder, "labels"))
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words removed as repeats of earlier documents, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    words = F.regexp_replace(F.coalesce("kept", F.lit("")), r"[ \t-\r]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links of 85 % shared four-word shingles."""
    return near_duplicates.group_near_duplicates(
        table(spark, folder, "documents"), shingle_words=4, percent=85
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of every vector among those of its label with a cosine of 0.98 or more."""
    return near_vectors.link_near_vectors(table(spark, folder, "embeddings"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how the tokens of two tokenizers align, and how usual their links are."""
    return token_alignment.token_links(table(spark, folder, "documents"), token_alignment.default_tokenizers())
