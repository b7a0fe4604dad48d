"""Where jobs keep the tables they write.

A job that stores a table, a quarantine or an export needs a folder that every
executor can reach. The folder is taken from the session's
``spark.checkpoint.dir`` setting, which a cluster points at shared storage;
each run gets its own new subfolder so runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder on storage "
            "that all executors share"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/custos/{purpose}-{uuid.uuid4().hex}"
