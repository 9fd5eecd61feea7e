"""Group documents whose word shingles are mostly the same.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a limit, and a group is everything that links connect. Candidates come
from PartEnum signatures. Sets are put into bands of similar size. Within a
band, linked sets differ in at most ``k`` shingles. The shingles are dealt into
more than ``k / 2`` parts, so linked sets differ in at most one shingle of some
part. Each part is cut into three cells, and two of those must then agree: the
hash of every two cells of a part is a signature.

A large group of near copies has a number of pairs that grows with its square,
but few of them matter. First every set is compared with a single partner, a
central set that it shares many signatures with, which links most of a group.
Then only pairs that are still in different groups are considered, and a
parity sketch, which can only understate how much two sets differ, drops the
hopeless ones inside the join. The rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.llm.scratch import stored
from postmood.llm.shingles import mix, run_hashes, word_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BAND_GROWTH = 1.4
PARITY_BITS = 512
PARITY_WORDS = PARITY_BITS // 64
# Sets over this size also have a wider sketch, since theirs differ in more
# shingles than the short one has bits to tell apart. It grows with the set.
LARGE_SET = 800
# A part of a set has so many cells, and some part of two linked sets differs in
# at most so many of them.
CELLS = 3
DIFFERING_CELLS = 1
# The choices of cells that may agree, as a mask each.
AGREEING = np.array([[cell not in out for cell in range(CELLS)] for out in combinations(range(CELLS), DIFFERING_CELLS)])
# How many of its smallest signatures are kept with a set, to see whether a
# pair has already met under a smaller one.
LOWEST = 5


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = words_of(text, lower=True)
    return np.unique(run_hashes(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64)[None] + np.uint64(len(shingles)))[0].view(np.int64))


def parity(shingles: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it.

    A shingle that only one of two sets has changes one bit, so two sketches
    never differ in more bits than the sets differ in shingles.
    """
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def wide_parity(shingles: np.ndarray) -> np.ndarray | None:
    """For large sets, a sketch of at least as many bits as shingles, a power of two."""
    return parity(shingles, 1 << len(shingles).bit_length()) if len(shingles) > LARGE_SET else None


def most_differences(total_size: int, percent: int) -> int:
    """In how many shingles two linked sets can differ, given the sum of their sizes."""
    return (100 - percent) * total_size // (100 + percent)


def size_bands(largest: int) -> np.ndarray:
    """The largest set size of each band, up to one that holds ``largest``."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_GROWTH)))
    return np.array(tops)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, at least one of which every linked set shares.

    A set belongs to the band of its own size and to those of larger sets that
    it may be linked with. A band in which linked sets are equal needs no
    signatures.
    """
    size = len(shingles)
    tops = size_bands(100 * size // percent)
    mixed, found = mix(shingles), [np.empty(0, dtype=np.uint64)]
    content = mix(mixed)
    for band in range(int(np.searchsorted(tops, size)), len(tops)) if size else ():
        differences = most_differences(2 * int(tops[band]), percent)
        if not differences:
            continue
        parts = differences // (DIFFERING_CELLS + 1) + 1
        cell = (mixed % np.uint64(parts * CELLS)).astype(np.int64)
        sums = np.zeros(parts * CELLS, dtype=np.uint64)
        np.add.at(sums, cell, content)
        cells = sums.reshape(parts, CELLS)
        agreeing = np.stack([cells[:, mask].sum(axis=1, dtype=np.uint64) for mask in AGREEING], axis=1).ravel()
        place = np.arange(len(agreeing), dtype=np.uint64)
        found.append(mix(mix(agreeing + np.uint64(band)) + place))
    return np.concatenate(found).view(np.int64)


def folded(sketch: Column, length: Column) -> Column:
    """``sketch`` at half its width if it is longer than ``length``.

    A bit of the narrower sketch is the parity of the two it stands for. Sets
    near enough in size to be linked have widths that differ at most twofold.
    """
    halves = F.zip_with(
        F.slice(sketch, 1, length), F.slice(sketch, length + 1, length), lambda x, y: x.bitwiseXOR(y)
    )
    return F.when(F.array_size(sketch) > length, halves).otherwise(sketch)


def link_limit(size_a: Column, size_b: Column, percent: int) -> Column:
    return F.floor((100 - percent) * (size_a + size_b) / (100 + percent))


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that a chain of links leads to, the
    document itself included. Sets are linked when 100 times the size of their
    intersection is at least ``percent`` times that of their union. Documents
    without words are linked with nothing. A NULL key is never the smallest.
    """
    # Keys may be missing or repeated, so texts are looked up by their hash.
    rows = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([wide_parity(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "hash", "n", "set", "parity", "wide"],
            )

    described = stored(
        rows.mapInArrow(
            describe, "id bigint, hash bigint, n bigint, set bigint, parity array<bigint>, wide array<bigint>"
        ),
        "shingle-sets",
    )
    members = stored(shared_signatures(rows, shingle_words, percent), "signatures")
    wanted = (
        described.join(members.select("set").distinct(), "set")
        .groupBy("set")
        .agg(F.min("hash").alias("hash"), *[F.first(c).alias(c) for c in ("n", "parity", "wide")])
    )
    # Equal sets have equal shingles, so any of their texts stands for all.
    different = rows.select("hash", "text").dropDuplicates(["hash"])
    texts = stored(wanted.join(different, "hash").select("set", "n", "parity", "wide", "text"), "candidates")

    tried = stored(central_partners(members), "partners")
    groups = connect(linked(tried, texts, shingle_words, percent))
    rest = pairs_across_groups(members, texts, groups, percent).join(tried, ["a", "b"], "left_anti")
    found = linked(rest, texts, shingle_words, percent)
    joined = (
        found.join(groups.select(F.col("node").alias("a"), F.col("group").alias("ga")), "a", "left")
        .join(groups.select(F.col("node").alias("b"), F.col("group").alias("gb")), "b", "left")
        .select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b"))
    )
    merged = connect(joined)
    group = (
        described.select("id", "n", "set")
        .join(groups.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("node", F.coalesce("group", "set"))
        .drop("group")
        .join(merged, "node", "left")
        .select("id", "n", F.coalesce("group", "node").alias("group"))
    )
    first = group.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("first"))
    return group.join(first, "group", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("first", "id").alias("component_id"),
    )


def shared_signatures(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(``signature``, ``set``, ``n_rows``) for signatures that different sets have."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                if len(shingles):
                    found.append(signatures(shingles, percent))
                    keys.append(np.full(len(found[-1]), set_key(shingles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))], ["signature", "set"]
            )

    same = Window.partitionBy("signature")
    return (
        rows.select("text")
        .mapInArrow(sign, "signature bigint, set bigint")
        .withColumn("lowest", F.min("set").over(same))
        .withColumn("highest", F.max("set").over(same))
        .withColumn("n_rows", F.count("*").over(same))
        .where("lowest < highest")
        .select("signature", "set", "n_rows")
        .distinct()
    )


def central_partners(members: DataFrame) -> DataFrame:
    """At most one pair (``a``, ``b``) per set: itself and a central set much like it.

    A set is central when many others have its signatures, as the original of
    a group of edited copies has. Each signature has a most central set; a set
    is paired with the one that is so for most of its own signatures.
    """
    weights = members.groupBy("set").agg(F.sum("n_rows").alias("weight"))
    ranked = members.select("signature", "set").join(weights, "set")
    centres = ranked.groupBy("signature").agg(F.max(F.struct("weight", "set")).alias("centre"))
    return (
        ranked.join(centres, "signature")
        .where("centre.set != set")
        .groupBy("set", "centre")
        .agg(F.count("*").alias("shared"))
        .groupBy("set")
        .agg(F.max(F.struct("shared", "centre")).alias("best"))
        .select(
            F.least("set", "best.centre.set").alias("a"), F.greatest("set", "best.centre.set").alias("b")
        )
        .distinct()
    )


def pairs_across_groups(members: DataFrame, texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a signature and may be similar enough."""
    grouped = (
        members.select("signature", "set")
        .join(groups.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("group", F.coalesce("group", "set"))
    )
    # Sets that share one signature often share many. Of signatures with the
    # same sets one is enough; two digests of a signature's sets tell which.
    mixed = (
        grouped.groupBy("signature")
        .agg(
            F.min("group").alias("g1"),
            F.max("group").alias("g2"),
            F.bit_xor("set").alias("sets"),
            F.bit_xor(F.xxhash64("set")).alias("sets_again"),
        )
        .where("g1 < g2")
        .groupBy("sets", "sets_again")
        .agg(F.min("signature").alias("signature"))
    )
    sketches = texts.select("set", "n", "wide", *[F.col("parity")[i].alias(f"p{i}") for i in range(PARITY_WORDS)])
    # With the rows of a set side by side, its repeated sketches compress well.
    own = Window.partitionBy("set")
    open_rows = (
        grouped.join(mixed.select("signature"), "signature")
        .repartition("set")
        .withColumn("place", F.row_number().over(own.orderBy("signature")))
        .withColumn("lowest", F.collect_list(F.when(F.col("place") <= LOWEST, F.col("signature"))).over(own))
        .drop("place")
    )
    sides = stored(open_rows.join(sketches, "set").sortWithinPartitions("set"), "open-signatures")
    a, b = sides.alias("a"), sides.alias("b")
    differing = reduce(
        Column.__add__,
        [F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(PARITY_WORDS)],
    )
    limit = link_limit(F.col("a.n"), F.col("b.n"), percent)
    wide_a, wide_b = F.col("a.wide"), F.col("b.wide")
    differing_widely = F.aggregate(
        F.zip_with(
            folded(wide_a, F.array_size(wide_b)),
            folded(wide_b, F.array_size(wide_a)),
            lambda x, y: F.bit_count(x.bitwiseXOR(y)),
        ),
        F.lit(0),
        lambda n, x: n + x,
    )
    # A pair often shares many signatures, and its first shared one is enough.
    first_shared = F.array_min(F.array_intersect("a.lowest", "b.lowest"))
    may_link = (
        (F.abs(F.col("a.n") - F.col("b.n")) <= limit)
        & (differing <= limit)
        & F.coalesce(first_shared >= F.col("a.signature"), F.lit(True))
        & F.coalesce(differing_widely <= limit, F.lit(True))
    )
    return (
        a.join(
            b,
            (F.col("a.signature") == F.col("b.signature"))
            & (F.col("a.set") < F.col("b.set"))
            & (F.col("a.group") != F.col("b.group"))
            & may_link,
        )
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
        .distinct()
    )


def linked(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"], strict=True):
                a, b = shingle_set(text_a, shingle_words), shingle_set(text_b, shingle_words)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.loc[similar, ["a", "b"]]

    return (
        pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(compare, "a bigint, b bigint")
    )


def connect(edges: DataFrame) -> DataFrame:
    """(``node``, ``group``) for every node of the edges (``a``, ``b``).

    Each round points every node to its smallest neighbour and draws the edges
    between the nodes pointed to, until none are left. Nodes are hashes, so
    chains of ever smaller neighbours are short and few rounds are needed.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    groups = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups"
        )
        if groups is None:
            groups = smallest
        else:
            step = smallest.select(F.col("node").alias("group"), F.col("group").alias("next"))
            groups = stored(
                groups.join(step, "group", "left").select("node", F.coalesce("next", "group").alias("group")), "groups"
            )
        to_a = smallest.select(F.col("node").alias("a"), F.col("group").alias("ga"))
        to_b = smallest.select(F.col("node").alias("b"), F.col("group").alias("gb"))
        edges = stored(
            edges.join(to_a, "a").join(to_b, "b").where("ga != gb").select(F.col("ga").alias("a"), F.col("gb").alias("b")).distinct(),
            "edges",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")) if groups is None else groups
