"""Where jobs keep the tables, models and streaming checkpoints they write.

On a cluster this must be shared storage that every executor and a restarted
driver can reach, never a machine-local temporary folder. The session's
``spark.checkpoint.dir`` names it; jobs read it from there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this raises when the session names none, rather than
    falling back to a machine-local folder that other executors could not
    see. A ``local`` master runs every task on this machine, so there a
    fresh temporary folder is made the session's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postmood-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that all "
            "executors can reach (for example an HDFS or object-store path)"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/postmood/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of its own and read it back.

    Later steps then read the files instead of repeating the work, also when
    an executor is lost. The files stay until the shared folder is emptied.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
