"""Where intermediate results go: the folder that all executors share."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A single-process session without the setting
    gets a temporary folder; a cluster without it is an error, as its executors share none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _own_folder()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="duskfall-")


def new_folder(spark: SparkSession, kind: str) -> str:
    """An unused path below the shared folder."""
    return f"{shared_folder(spark)}/{kind}-{uuid.uuid4().hex}"


def durable(df: DataFrame, rows_per_batch: int | None = None) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps survive the
    loss of the executors that made it. ``rows_per_batch`` limits what Python workers get at
    once, for large rows."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    shared_folder(df.sparkSession)
    if rows_per_batch is None:
        return df.checkpoint()
    before = conf.get(name)
    conf.set(name, rows_per_batch)
    try:
        return df.checkpoint()
    finally:
        conf.set(name, before)
