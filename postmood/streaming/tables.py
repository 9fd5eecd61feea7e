"""Tables that streaming jobs keep up to date, written once per micro-batch.

Each micro-batch writes its rows into its own folder ``batch_id=<n>`` with
overwrite. If a batch is replayed after a failure (the checkpoint recorded
it as started but not committed), the replay overwrites the same folder, so
every batch lands exactly once however often it runs.

Keyed tables hold, per batch, the rows whose running values changed;
:func:`read_latest_rows` resolves each key to its newest row. Published
tables (a ranking) hold a whole result per batch; :func:`read_latest_batch`
returns the newest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_writer(
    path: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    return write


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_latest_rows(
    spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Each key's row from the newest batch that wrote it.

    One grouped aggregate with ``max_by``, pre-aggregated per task, so a key
    updated in many batches still leaves each task as one row.
    """
    df = _read(spark, path)
    if df is None:
        raise ValueError(f"no batches have been written to {path}")
    values = [c for c in columns if c not in keys]
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("newest")
    )
    return newest.select(*keys, *[F.col(f"newest.{c}").alias(c) for c in values]).select(*columns)


def read_latest_batch(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The rows of the newest batch written to ``path``."""
    df = _read(spark, path)
    if df is None:
        raise ValueError(f"no batches have been written to {path}")
    newest = df.select(F.max(BATCH_COLUMN)).scalar()
    return df.where(F.col(BATCH_COLUMN) == newest).select(*columns)
