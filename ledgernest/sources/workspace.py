"""Shared folders for intermediate and published tables.

Jobs that store a table and read it back (the account summary before the
customer document, stream state and outputs) place it in the shared folder
the cluster names in ``spark.checkpoint.dir``. Every executor and the Spark
driver can reach that folder, and a written table there cuts the lineage: a
lost executor never forces a recomputation from the raw inputs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder that every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` run over ``inputs``.

    The same job over the same inputs always gets the same folder, so a rerun
    replaces the previous run's output instead of piling up new folders.
    """
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ledgernest/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, for tables that only this run reads.

    Two runs never share it, so a result stays readable after the job runs again.
    """
    return f"{checkpoint_root(spark)}/ledgernest/{job}/run-{uuid.uuid4().hex}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of each write within are deleted as soon as it ends, not when Spark notices that nobody needs them.

    For steps whose result is read back from storage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
