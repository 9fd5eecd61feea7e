"""Deal rows into shards of bounded size by extendible hashing.

Each row's key is hashed. A directory, indexed by the leading bits of the
hash, says how many of those bits name the row's shard. The directory starts
as one bucket for everything, and only buckets over the byte limit are split
on one more bit, so small parts of the hash space are not cut up because
another part is full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_SHARD_BYTES = 64 * 1024 * 1024
# The directory looks this many bits beyond the depth that equal buckets need.
EXTRA_BITS = 4
MAX_BITS = 40
# Rows that one task puts in order when hash bits cannot separate them.
ROWS_PER_RUN = 100_000


def assign_shards(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """``docs`` with ``n_bytes`` of the text and ``shard``.

    ``shard`` names a group of rows with at most ``max_bytes`` of UTF-8 text;
    a text over the limit has a shard of its own. It is ``b`` followed by the
    hash bits that its rows share. Where many rows have one key (or the same
    leading bits), no further bit can split them; they are then packed in
    runs, and a run and page number follow the bits. NULL texts count 0 bytes,
    NULL keys are a key like any other, and an empty table gives no rows.
    """
    # The columns are numbered for the while, so no name can clash with those added here.
    names = {f"column{i}": c for i, c in enumerate(docs.columns) if c not in ("n_bytes", "shard")}
    own = [F.col(number).alias(c) for number, c in names.items()]
    rows = docs.select(
        *[F.col(f"`{c}`").alias(number) for number, c in names.items()],
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.xxhash64(*keys).alias("_hash"),
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(MAX_BITS, max(1, math.ceil(math.log2(max(1.0, total / max_bytes))) + EXTRA_BITS))
    rows = rows.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - bits))

    directory = split_directory(rows, bits, max_bytes)
    placed = rows.join(directory, "_cell")
    prefix = F.lpad(F.conv(F.col("_cell").cast("string"), 10, 2), bits, "0")
    name = F.concat(F.lit("b"), F.substring(prefix, F.lit(1), F.col("_depth")))
    by_bits = placed.where("_fits").select(*own, "n_bytes", name.alias("shard"))

    # Numbering restarts in every run, so no task orders a whole hot key.
    run = F.pmod(F.monotonically_increasing_id(), F.ceil(F.col("_n_rows") / ROWS_PER_RUN))
    order = Window.partitionBy("_cell", "_run").orderBy("_is_large", "_hash", "n_bytes")
    half = max(1, max_bytes // 2)
    before = F.sum(F.when(F.col("_is_large"), 0).otherwise(F.col("n_bytes"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    page = F.when(
        F.col("_is_large"), F.concat(F.lit("large"), F.row_number().over(order).cast("string"))
    ).otherwise(F.floor(F.coalesce(before, F.lit(0)) / half).cast("string"))
    packed = (
        placed.where("NOT _fits")
        .withColumn("_run", run)
        .withColumn("_is_large", F.col("n_bytes") > half)
        .withColumn("_page", page)
        .select(*own, "n_bytes", F.concat_ws("-", name, "_run", "_page").alias("shard"))
    )
    return by_bits.unionByName(packed)


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder and file per shard."""
    assign_shards(docs, **options).repartition("shard").write.partitionBy("shard").parquet(path)


def split_directory(rows: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Per ``_cell`` (the first ``bits`` hash bits): the depth of its bucket.

    The depth is the first at which the rows that share that many leading bits
    fit the limit; every bucket above it was over the limit and split. Where
    even the full ``bits`` do not fit, ``_fits`` is false.
    """
    cells = rows.groupBy("_cell").agg(
        F.sum("n_bytes").alias("cell_bytes"), F.count("*").alias("_n_rows")
    )
    levels = cells.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("_depth")
    ).withColumn("prefix", F.expr(f"shiftright(_cell, {bits} - _depth)"))
    sizes = levels.groupBy("_depth", "prefix").agg(F.sum("cell_bytes").alias("bucket_bytes"))
    fitting = F.when(F.col("bucket_bytes") <= max_bytes, F.col("_depth"))
    return (
        levels.join(sizes, ["_depth", "prefix"])
        .groupBy("_cell", "_n_rows")
        .agg(F.min(fitting).alias("_depth"))
        .select(
            "_cell",
            "_n_rows",
            F.coalesce("_depth", F.lit(bits)).alias("_depth"),
            F.col("_depth").isNotNull().alias("_fits"),
        )
    )
