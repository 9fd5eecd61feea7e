"""Grade how toxic texts are by ordinal regression on their words.

One set of word weights serves all thresholds between the ordered grades; each
threshold has only an offset of its own: P(grade > j) = sigmoid(weights . words
+ offset j). The model is fitted as a logistic regression over one row per
text and threshold, in which the threshold is one more feature. The expected
severity is the sum of the probabilities over the thresholds.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.scratch import stored

# Labelled texts that the model is fitted on at most.
MAX_TRAINING_ROWS = 20_000
# A word needs so many of them, and this share of them above the lowest grade,
# to get a weight.
MIN_TEXTS = 5
TELLING_SHARE = 0.5
PENALTY = 1e-4
# A text with so many different words that only toxic texts use is severe.
SEVERE_WORDS = 3
TOXIC_SHARE = 0.9


class SeverityModel(NamedTuple):
    """What weighs the words of a text, and an offset per threshold to add to their weight.

    ``features`` turns a column ``words`` into a vector and ``weigher`` that
    into a margin; both are NULL when no word has a weight.
    """

    offsets: list[float]
    features: PipelineModel | None = None
    weigher: LogisticRegressionModel | None = None


def all_words(text: Column) -> Column:
    """Lower-cased words made of letters only, in order; NULL is an empty text."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def training_sample(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """(``words``, ``label``) of at most ``max_rows`` labelled texts, picked by hash."""
    picked = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.array_distinct(all_words(F.col(text))).alias("words"))
    return texts.join(F.broadcast(picked), "key").select("words", "label")


def with_grades(sample: DataFrame) -> DataFrame:
    """(``words``, ``grade``): 0 for clean texts, 1 for toxic and 2 for severely toxic ones.

    The labels only say whether a text is toxic. How much so is taken from the
    number of different words in it that occur almost only in toxic texts.
    """
    marked = (
        sample.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("texts"), F.avg((F.col("label") > 0).cast("int")).alias("share"))
        .where((F.col("texts") >= MIN_TEXTS) & (F.col("share") >= TOXIC_SHARE))
        .agg(F.collect_list("word").alias("marked"))
    )
    n_marked = F.size(F.array_intersect("words", "marked"))
    grade = F.when(F.col("label") <= 0, 0).when(n_marked < SEVERE_WORDS, 1).otherwise(2)
    return sample.crossJoin(F.broadcast(marked)).select("words", grade.alias("grade"))


def fit_severity(graded: DataFrame, min_texts: int = MIN_TEXTS, penalty: float = PENALTY) -> SeverityModel:
    """Fit on rows of ``words`` (different words, an array) and ``grade`` (0, 1, 2, ...).

    Only words of which at least half the texts are above the lowest grade get
    a weight. With a single grade there is nothing to tell apart; the model
    then has no words and gives every text that grade.
    """
    graded = stored(graded, "graded-texts")
    top = graded.agg(F.max("grade"), F.min("grade")).first()
    highest, lowest = top[0] or 0, top[1] or 0
    if highest == lowest:
        return SeverityModel([30.0] * highest)
    telling = (
        graded.select((F.col("grade") > lowest).cast("int").alias("above"), F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("texts"), F.avg("above").alias("share"))
        .where((F.col("texts") >= min_texts) & (F.col("share") >= TELLING_SHARE) & (F.col("word") != ""))
        .orderBy("word")
    )
    # Words of the training sample only, so their number does not grow with the corpus.
    vocabulary = [row.word for row in telling.collect()]
    if not vocabulary:
        return SeverityModel([-30.0] * highest)
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "words", "counts").setBinary(True)
    # The size is given, as it cannot be taken from the first row of an empty table.
    sized = VectorSizeHint(inputCol="thresholds", size=highest)
    features = PipelineModel(
        [counter, sized, VectorAssembler(inputCols=["counts", "thresholds"], outputCol="features")]
    )
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(highest - 1))).alias("threshold")
    is_threshold = [(F.col("threshold") == j).cast("double") for j in range(1, highest)]
    stacked = graded.select("words", "grade", thresholds).select(
        "words",
        array_to_vector(F.array(F.lit(0.0), *is_threshold)).alias("thresholds"),
        (F.col("grade") > F.col("threshold")).cast("double").alias("label"),
    )
    weigher = LogisticRegression(regParam=penalty, standardization=False, maxIter=50).fit(
        features.transform(stacked).select("features", "label")
    )
    # A text at the first threshold has the intercept in its margin already.
    return SeverityModel(weigher.coefficients.toArray().tolist()[len(vocabulary) :], features, weigher)


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text", column: str = "severity") -> DataFrame:
    """``docs`` with ``column``: a struct of the expected grade and whether the text is toxic.

    ``expected`` lies between 0 and the highest grade; ``is_toxic`` says that a
    grade above 0 is likelier than not. NULL and empty texts hold no words and
    get the offsets' low severity.
    """
    others = [c for c in docs.columns if c != column]
    # The columns of ``docs`` are kept in a struct, so no name can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), all_words(F.col(text)).alias("words"))
    if model.weigher is None:
        weighed = rows.withColumn("weight", F.lit(0.0))
    else:
        at_first = array_to_vector(F.array_repeat(F.lit(0.0), len(model.offsets)))
        weighed = model.weigher.transform(model.features.transform(rows.withColumn("thresholds", at_first))).withColumn(
            "weight", vector_to_array("rawPrediction")[1]
        )
    above = [1 / (1 + F.exp(-(F.col("weight") + offset))) for offset in model.offsets] or [F.lit(0.0)]
    severity = F.struct(
        reduce(Column.__add__, above).alias("expected"), (above[0] > 0.5).alias("is_toxic")
    )
    return weighed.select(*[F.col("row")[c].alias(c) for c in others], severity.alias(column))
