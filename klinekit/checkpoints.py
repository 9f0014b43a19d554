"""Shared work folder of a session and lineage cuts written there.

Jobs keep their intermediate tables, plans and streaming checkpoints under the
folder the cluster names in ``spark.checkpoint.dir``; it must be shared by all
executors, so a lost executor never loses written state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingWorkDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; also registers it for
    ``DataFrame.checkpoint`` when the context has none yet."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        raise MissingWorkDir("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), "klinekit", purpose, uuid.uuid4().hex)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small, expensive-to-derive tables (such as parsed requests) that
    several branches of a plan read: they are computed once, and the optimizer
    no longer inlines their expressions into every branch.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
