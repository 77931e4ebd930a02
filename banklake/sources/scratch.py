"""Scratch directories on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from banklake.errors import MissingInputError
from banklake.sources.files import FileSystemClient

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# While ``tidy_run`` is active, this session config gives all threads the parent of their scratch directories.
RUN_DIR_SETTING = "spark.banklake.runFolder"
# Name prefix for the directories and databases of scratch lakehouses.
SCRATCH_LAKE = "lake"
LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not LOCAL_MASTER_PATTERN.fullmatch(context.master):
        raise MissingInputError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="banklake-"))
    return context.getCheckpointDir()


class ScratchDirectory:
    """A uniquely named scratch directory, deleted on exit when used as a context manager."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._files = FileSystemClient(
            spark,
            parent or spark.conf.get(RUN_DIR_SETTING, None) or get_shared_dir(spark),
        )
        self.name = f"{prefix}_{uuid.uuid4().hex[:16]}"
        self.path = f"{self._files.root}/{self.name}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to a new subdirectory and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex[:16]}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. Its name is unique to this instance, so it holds no pre-existing data."""
        self._files.remove(self.path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives downstream steps accurate size statistics and allows column pruning.
    """
    return ScratchDirectory(df.sparkSession, prefix).store(df)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Place scratch directories created in the block under one run directory, and delete it on exit.

    Databases of scratch lakehouses in that directory are dropped too. Lazy DataFrames may read from
    scratch directories, so they must be written or shown inside the block.
    """
    previous_run_dir = spark.conf.get(RUN_DIR_SETTING, "")
    with ScratchDirectory(spark, "run") as run_dir:
        spark.conf.set(RUN_DIR_SETTING, run_dir.path)
        try:
            yield
        finally:
            spark.conf.set(RUN_DIR_SETTING, previous_run_dir)
            for database in spark.catalog.listDatabases(f"{SCRATCH_LAKE}_*"):
                if f"/{run_dir.name}/" in database.locationUri:
                    spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
