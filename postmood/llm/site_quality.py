"""Judge document quality from the text and from the site it comes from.

A classifier reads each text on its own. Documents of one site tend to be
alike, so the mean of a site, and of each section of it, says something about
a document as well. How much a mean counts follows from the data (empirical
Bayes): a site is shrunk towards the mean of all sites, a section towards its
site, and the fewer documents there are, the stronger. The document itself is
left out of the means it is combined with.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.scratch import stored

# Labelled texts that the classifier is fitted on at most.
MAX_TRAINING_ROWS = 20_000
# Bounds on the number of documents that a prior counts for.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 10_000.0
# A probability this near to 0 or 1 is as sure as a text alone can make it.
SUREST = 1e-4


def text_figures(text: Column) -> dict[str, Column]:
    """Figures that differ between prose and shouting, noise, tables and repetition."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    length = F.greatest(F.length(text), F.lit(1))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    spaces = F.size(words) - 1
    return {
        "capitals": capitals / F.greatest(letters, F.lit(1)),
        "symbols": (length - letters - spaces) / length,
        "different": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "word_length": F.least(length / F.size(words), F.lit(40)),
        "words": F.log1p(F.size(words)),
    }


def fit_text_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> PipelineModel:
    """A classifier of good (1) and poor (0) texts, from at most ``max_rows`` labelled ones."""
    picked = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    figures = text_figures(F.col("text"))
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(picked), "key")
        .select("label", *[c.alias(name) for name, c in figures.items()])
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(figures), outputCol="figures"),
            StandardScaler(inputCol="figures", outputCol="features", withMean=True),
            LogisticRegression(regParam=1e-3),
        ]
    ).fit(rows)


def logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(SUREST)), F.lit(1 - SUREST))
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, mean: float) -> float:
    """For how many documents a group's prior counts, by the method of moments.

    ``groups`` has ``n`` documents each with probabilities that add up to
    ``good`` and squares to ``squares``. The spread of the group means beyond
    what their size explains is the true spread; the smaller it is, the more a
    single group is held to the common mean.
    """
    n, own = F.col("n"), F.col("good") / F.col("n")
    noise = F.greatest(F.col("squares") / n - own * own, F.lit(0.0)) / n
    row = groups.where("n > 1").agg(
        F.sum(n * ((own - mean) * (own - mean) - noise)) / F.sum(n)
    ).first()
    spread = max(row[0] or 0.0, 1e-9)
    return min(max(mean * (1 - mean) / spread - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def judge_quality(
    docs: DataFrame,
    classifier: PipelineModel,
    key: str = "doc_id",
    site: str = "source",
    section: str = "lang",
    text: str = "text",
) -> DataFrame:
    """One row per document with the probability that it is good.

    Returns ``key``, ``site``, ``section``, ``text_quality`` (from the text
    alone), ``site_quality`` (expected from the other documents of the section
    and site), ``quality`` (both combined) and ``is_good`` (``quality`` over a
    half). NULL sites and sections are groups like any other; a site with one
    document has the mean of all. NULL texts are judged as empty ones, and
    repeated rows count again.
    """
    figures = text_figures(F.col("text"))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"),
        F.col(text).alias("text"),
    ).select("key", "site", "section", *[c.alias(name) for name, c in figures.items()])
    p = vector_to_array("probability")[1]
    judged = stored(
        classifier.transform(rows).select("key", "site", "section", p.alias("p")), "text-quality"
    )

    sections = judged.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")
    )
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
    total = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = min(max(total or 0.5, SUREST), 1 - SUREST)
    site_prior, section_prior = prior_strength(sites, mean), prior_strength(sections, mean)

    groups = sections.select("site", "section", "n", "good").join(
        sites.select("site", F.col("n").alias("site_n"), F.col("good").alias("site_good")), "site"
    )
    own = F.col("p")
    by_site = (site_prior * mean + F.col("site_good") - own) / (site_prior + F.col("site_n") - 1)
    by_section = (section_prior * by_site + F.col("good") - own) / (section_prior + F.col("n") - 1)
    evidence = logit(own) - logit(F.lit(mean)) + logit(F.col("site_quality"))
    return (
        judged.join(groups, ["site", "section"])
        .withColumn("site_quality", by_section)
        .withColumn("quality", 1 / (1 + F.exp(-evidence)))
        .select(
            F.col("key").alias(key),
            F.col("site").alias(site),
            F.col("section").alias(section),
            F.col("p").alias("text_quality"),
            "site_quality",
            "quality",
            (F.col("quality") > 0.5).alias("is_good"),
        )
    )
