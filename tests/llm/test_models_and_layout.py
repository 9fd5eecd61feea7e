"""Toxicity, site quality, nearest vectors and sharding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmood.llm import decontamination, nearest, sharding, site_quality, toxicity


def test_severity_on_held_out_texts(docs, prose, spark):
    text, _ = prose
    pick = random.Random(3)
    # "badone" to "badfour" stand in for abuse in these made-up texts.
    abuse = ["badone", "badtwo", "badthree", "badfour"]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = text(40).split() + (pick.sample(abuse, 1 + i % 3) if toxic else [])
        rows.append((i, " ".join(w.strip("0123456789") + "abcdefghij"[i % 10] if w[0] == "w" else w for w in words)))
        labels.append((i, int(toxic)))
    table, marks = docs(rows), spark.createDataFrame(labels, "doc_id int, toxic int")
    sample = toxicity.training_sample(table, marks.where("doc_id < 200"))
    model = toxicity.fit_severity(toxicity.with_grades(sample))
    assert model.offsets[0] > model.offsets[1]
    judged = toxicity.with_severity(table, model).join(marks, "doc_id").where("doc_id >= 200")
    assert judged.where("severity.is_toxic != (toxic = 1)").count() == 0
    empty = toxicity.with_severity(docs([(1, None), (2, "")]), model).collect()
    assert [r.severity.is_toxic for r in empty] == [False, False]
    assert toxicity.with_severity(table.limit(0), model).count() == 0
    clashing = table.selectExpr("*", "1 AS _total", "2 AS weight", "3 AS features", "4 AS rawPrediction", "5 AS row")
    kept = toxicity.with_severity(clashing, model)
    assert kept.columns == [*clashing.columns, "severity"]
    assert kept.drop("severity").exceptAll(clashing).isEmpty()


def test_every_telling_word_has_a_weight(docs, spark):
    # 12,000 made-up words, each in five toxic texts and nowhere else.
    toxic = [(i, " ".join("bad" + "".join(chr(97 + int(d)) for d in str(w)) for w in range(i % 20, 12_000, 20))) for i in range(100)]
    table = docs(toxic + [(i, "kind words") for i in range(100, 200)])
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id < 100) AS toxic")
    model = toxicity.fit_severity(toxicity.with_grades(toxicity.training_sample(table, labels)))
    assert len(model.features.stages[0].vocabulary) == 12_000
    assert toxicity.with_severity(table, model).where("severity.is_toxic != (doc_id < 100)").count() == 0


def test_severity_with_one_grade_or_no_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id int, toxic int")
    table = docs([(1, "a b"), (2, None)])
    for labels in (none, spark.createDataFrame([(1, 0)], "doc_id int, toxic int")):
        model = toxicity.fit_severity(toxicity.with_grades(toxicity.training_sample(table, labels)))
        assert toxicity.with_severity(table, model).where("severity.is_toxic").count() == 0


def test_site_quality_shrinks_small_sites(docs, prose, spark):
    text, _ = prose
    rows = [(i, text(60) if i % 10 < 7 else "NOISE!!! " * 60) for i in range(300)]
    sites = F.expr("CASE WHEN doc_id < 280 THEN if(doc_id % 10 < 7, 'good', 'bad') ELSE concat('s', doc_id) END")
    table = docs(rows).withColumn("source", sites)
    labels = spark.createDataFrame([(i, int(i % 10 < 7)) for i in range(0, 300, 2)], "doc_id int, quality int")
    model = site_quality.fit_text_quality(table, labels)
    judged = site_quality.judge_quality(table, model)
    assert judged.where("is_good != (doc_id % 10 < 7)").count() == 0
    means = {r.source: r.m for r in judged.groupBy("source").agg(F.avg("site_quality").alias("m")).collect()}
    assert means["bad"] < 0.1 < 0.6 < means["s281"] < 0.8 < means["good"]
    odd = site_quality.judge_quality(docs([(None, None), (1, ""), (1, "")]).withColumn("source", F.lit(None).cast("string")), model)
    assert odd.count() == 3
    assert site_quality.judge_quality(table.limit(0), model).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    made = np.random.default_rng(2).standard_normal((3000, 32))
    made[100:140] = made[100]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (5004, [None] * 32)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 3000, 20))
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        scores = (made * made[query]).sum(axis=1)
        assert np.allclose(part["score"], scores[part["vec_id"]], rtol=0, atol=1e-12)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        if query in (100, 120):
            assert part["vec_id"].tolist() == best.tolist()
    assert hits >= 0.9 * len(found)


def test_vectors_worse_than_those_of_earlier_blocks_are_left_out():
    made = np.random.default_rng(5).standard_normal((600, 32))
    products = made @ made[0]
    products[0] = -np.inf
    lines = np.random.default_rng(nearest.SEED).standard_normal((33, nearest.LINES))
    block = nearest.Block(np.arange(600), made, float(np.sqrt((made**2).sum(axis=1)).max()), lines)
    order = np.argsort(-products)
    ids, scores = block.search(0, made[0], 10, known=products[order[2]])
    assert ids.tolist() == order[:3].tolist() and np.allclose(scores, products[order[:3]])


def test_nearest_vectors_of_small_tables(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5])], "vec_id int, embedding array<float>")
    assert nearest.nearest_vectors(two, two).orderBy("query_id").collect() == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert nearest.nearest_vectors(two.limit(0), two).count() == 0


@pytest.mark.parametrize("limit", [300, 2_000, 10**9])
def test_shards_fit_their_limit(docs, prose, limit):
    text, _ = prose
    rows = [(i, text(i % 50)) for i in range(1, 400)] + [(None, None), (None, "x")]
    # A third of the rows have one key, and one text is over every small limit.
    rows += [(7, "copy " * 10)] * 200 + [(9000, "long " * 500)]
    placed = sharding.assign_shards(docs(rows), max_bytes=limit)
    assert placed.count() == len(rows)
    shards = placed.groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
    assert shards.where((F.col("size") > limit) & (F.col("n") > 1)).count() == 0
    if limit == 10**9:
        assert shards.count() == 1
    assert sharding.assign_shards(docs([]), max_bytes=limit).count() == 0


def test_shards_and_matches_keep_clashing_columns(docs, prose, spark):
    text, _ = prose
    names = ["_hash", "_cell", "_depth", "_fits", "_n_rows", "row", "cell_bytes"]
    table = docs([(i, text(30)) for i in range(50)]).selectExpr("*", *[f"doc_id AS {name}" for name in names])
    shards = sharding.assign_shards(table, max_bytes=500)
    assert shards.columns == [*table.columns, "n_bytes", "shard"]
    assert shards.drop("n_bytes", "shard").exceptAll(table).isEmpty() and shards.count() == 50
    items = table.where("doc_id = 7").selectExpr("doc_id AS item_id", "text")
    renamed = table.withColumnRenamed("text", "body").withColumn("text", F.lit("none"))
    found = decontamination.find_contamination(renamed, items, text="body")
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(7, 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_written_shards_hold_every_row_with_its_columns(docs, prose, spark, scratch):
    text, _ = prose
    table = docs([(i % 7, text(20)) for i in range(60)])
    sharding.write_shards(table, f"{scratch}/shards", max_bytes=500)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.select("shard").distinct().count() > 7
    assert sorted(written.select(*table.columns).collect()) == sorted(table.collect())
