"""Tables written once so that later steps read them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postmood.sources.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    This cuts the lineage: when an executor is lost, later steps reread the
    files instead of repeating the work that made them. The files stay until
    the shared folder is emptied.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
