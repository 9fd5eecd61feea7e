"""Link vectors of one label that point almost the same way.

Vectors are turned into binary codes by iterative quantisation: principal
components of a sample are rotated until the signs of the coordinates lose as
little as possible, which also balances the bits. Vectors with a small angle
between them differ in few bits, so when a code is cut into short pieces they
agree on some piece entirely. There is a table for every piece; the vectors
that share an entry are compared by their cosine.

A pair can share entries in several tables. It counts in the first of them
only, so links are added up without ever listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.near_duplicates import connect
from postmood.llm.scratch import stored

COSINE = 0.98
# At a cosine of 0.98 two vectors agree on a bit with probability 0.936, so on
# one of 14 pieces of 14 bits with 0.997.
TABLES, PIECE_BITS = 14, 14
# The rotations are fitted on at most so many different vectors.
SAMPLE = 10_000
ROUNDS = 30
# Vectors of one entry that are compared in one task; larger entries are cut
# into blocks, and every pair of blocks is a task of its own.
BLOCK = 8_192
STRIP = 256
SEED = 7


def fit_rotations(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of a sample and directions whose signs are the bits of a code.

    One rotation gives at most as many bits as there are components, so
    several are learned, each from another random start.
    """
    mean = sample.mean(axis=0)
    _, _, components = np.linalg.svd(sample - mean, full_matrices=False)
    flat = (sample - mean) @ components.T
    random = np.random.default_rng(SEED)
    directions = []
    while sum(d.shape[1] for d in directions) < TABLES * PIECE_BITS:
        rotation, _ = np.linalg.qr(random.standard_normal((flat.shape[1], flat.shape[1])))
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        directions.append(components.T @ rotation)
    return mean, np.concatenate(directions, axis=1)[:, : TABLES * PIECE_BITS]


def code_pieces(vectors: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """For each vector the number that each piece of its code spells."""
    bits = ((vectors - mean) @ directions > 0).reshape(len(vectors), TABLES, PIECE_BITS)
    return bits @ (1 << np.arange(PIECE_BITS, dtype=np.int32))


def unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled first, so that the squares of tiny or huge components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point all that the links (``a``, ``b``) connect to one and the same row."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_entry(table: int, vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, blocks: np.ndarray):
    """Compare all vectors of one entry: links of each, and the row it is connected to.

    Pairs that share an entry in an earlier table have been counted there.
    With two blocks, only pairs across them are compared.
    """
    links, roots = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    across = blocks.min() != blocks.max()
    for start in range(0, len(vectors), STRIP):
        a, b = np.nonzero(vectors[start : start + STRIP] @ vectors[start:].T >= COSINE)
        a, b = a[a < b] + start, b[a < b] + start
        new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        if across:
            new &= blocks[a] != blocks[b]
        a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        join_roots(roots, a, b)
    return links, roots


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL or zero and has only finite components."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda v: v != 0), F.lit(False))


def link_near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``key, n_links, component_id, kept``.

    Two vectors are linked if their labels are equal and not NULL and their
    cosine is at least ``COSINE``. ``n_links`` is the number of vectors linked
    to this one, ``component_id`` the smallest key that a chain of links leads
    to, the vector itself included, and ``kept`` whether that is its own.
    Vectors that are NULL, zero or hold NULL or non-finite components are
    linked with nothing. Shorter vectors are compared as if they ended in
    zeros. Repeated rows are linked with each other. The search is
    approximate: a link is missed when the codes agree on no piece.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("bigint").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")
    )
    fit = F.col("label").isNotNull() & usable(F.col("vector"))
    # Two hashes of 64 bits tell different vectors apart.
    hashes = [
        F.when(fit, F.xxhash64("label", "vector")).alias("h1"),
        F.when(fit, F.xxhash64("vector", F.lit(1), "label")).alias("h2"),
    ]
    length = rows.where(fit).agg(F.max(F.size("vector")).alias("length")).first()["length"] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("float"), F.lit(length) - F.size("vector")))
    different = stored(
        rows.where(fit)
        .select(*hashes, "key", "label", F.when(F.size("vector") < length, filled).otherwise(F.col("vector")).alias("vector"))
        .groupBy("h1", "h2")
        .agg(
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "different-vectors",
    )
    sample = different.orderBy("h1", "h2").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        found = spark.createDataFrame([], "node bigint, n_links bigint, root bigint")
    else:
        found = stored(linked_in_tables(different, *fit_rotations(unit_vectors(sample))), "vector-links")
    groups = connect(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = (
        different.select("h1", "h2", "node", "first", "copies")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    firsts = known.groupBy("group").agg(F.min("first").alias("component_id"))
    described = stored(
        known.join(firsts, "group").select(
            "h1", "h2", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "described-vectors",
    )
    component = F.coalesce("component_id", "key")
    return rows.select("key", *hashes).join(described, ["h1", "h2"], "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )


def linked_in_tables(different: DataFrame, mean: np.ndarray, directions: np.ndarray) -> DataFrame:
    """``node, n_links, root``: the links found for a vector in one entry, and a vector it is connected to."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pieces = code_pieces(unit_vectors(batch.column("vector")), mean, directions)
                codes = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, pieces.size + 1, TABLES, dtype=np.int32)), pa.array(pieces.ravel(), pa.int32())
                )
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label"), codes], ["node", "label", "codes"])

    label_type = different.schema["label"].dataType.simpleString()
    codes = stored(
        different.select("node", "label", "vector").mapInArrow(
            encode, f"node bigint, label {label_type}, codes array<int>"
        ),
        "vector-codes",
    )
    entry = ["label", "place", "piece"]
    entries = codes.select("node", "label", F.posexplode("codes").alias("place", "piece"))
    # Only vectors that share an entry are sent there.
    shared = stored(
        entries.groupBy(*entry).agg(F.count("*").alias("n")).where("n > 1")
        .select(*entry, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
        "shared-entries",
    )
    meeting = (
        entries.join(shared, entry)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", *entry, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    task = [*entry, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, task):
            place = table.column("place")[0].as_py()
            column = {name: table.column(name).combine_chunks() for name in ("node", "vector", "codes", "copies", "block")}
            nodes = column["node"].to_numpy()
            pieces = column["codes"].flatten().to_numpy().reshape(len(nodes), TABLES)
            links, roots = link_entry(
                place, unit_vectors(column["vector"]), pieces, column["copies"].to_numpy(), column["block"].to_numpy()
            )
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(links[some]), pa.array(nodes[roots[some]])], ["node", "n_links", "root"]
            )

    return (
        meeting.join(different.select("node", "vector", "copies").join(codes.select("node", "codes"), "node"), "node")
        .repartition(*task)
        .sortWithinPartitions(*task)
        .mapInArrow(compare, "node bigint, n_links bigint, root bigint")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys``, however the rows are cut into batches."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
            start = 0
            for value, run in groupby(values):
                length = sum(1 for _ in run)
                yield value, batch.slice(start, length)
                start += length

    for _, run in groupby(pieces(), key=lambda piece: piece[0]):
        yield pa.Table.from_batches([batch for _, batch in run])
