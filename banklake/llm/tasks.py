"""Helpers for running vectorised Python in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from banklake.llm.ragged import ragged_from_strings
from banklake.sources.files import FileSystemClient
from banklake.sources.scratch import ScratchDirectory, get_shared_dir

# Intermediate arrays are tens of times larger than the input text.
TEXT_BATCH_BYTES = 2**20
# For functions that process each text independently and do not benefit from larger batches.
SMALL_BATCH_BYTES = 2**18
# Transferring a batch to Python keeps several copies of it in off-heap buffers that grow by
# doubling. This limit leaves headroom for the batch's last row within 8 MiB.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", 7 * 2**20)
# Session config that records the last batch size set by this library, to distinguish it from a user override.
CHOSEN_BATCH_SETTING = "spark.banklake.chosenBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
BatchColumns = Sequence[object]


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = (
        ScratchDirectory(spark, package_dir.name, parent=get_shared_dir(spark)).path
        + ".zip"
    )
    FileSystemClient(spark, path).write_new(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_builder(schema: str) -> Callable[[BatchColumns], pa.RecordBatch]:
    """Return a function that tasks can call to build a record batch with this schema from columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: BatchColumns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def release_memory() -> None:
    """Release unused Arrow and NumPy allocator memory, which would accumulate as workers are reused across tasks."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(
            pool
        )  # PyArrow only releases the default pool, whichever pool the call is made on.
        pool.release_unused()


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[BatchColumns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each record batch; it may yield any number of output batches."""
    ship_library(df.sparkSession)
    build_batch = batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_batch, work(batch))
            release_memory()

    return df.mapInArrow(process_partition, schema)


def bound_arrow_batches(
    spark: SparkSession, slice_bytes: int = TEXT_BATCH_BYTES
) -> None:
    """Limit Arrow batches to a few slices of ``slice_bytes`` bytes, unless the user has configured a limit."""
    config_key, max_bytes = ARROW_BATCH_BYTES
    batch_bytes = min(
        max_bytes, max_bytes * max(slice_bytes, SMALL_BATCH_BYTES) // TEXT_BATCH_BYTES
    )
    if spark.conf.get(config_key, None) in (
        None,
        spark.conf.get(CHOSEN_BATCH_SETTING, None),
    ):
        for setting in (config_key, CHOSEN_BATCH_SETTING):
            spark.conf.set(setting, str(batch_bytes))


def avoid_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads if the shared directory is a local mount, unless explicitly configured.

    A vectored read of a local file copies a whole column chunk through an off-heap buffer, which each
    reader thread then retains. Object stores benefit from vectored reads, so they stay enabled there.
    """
    is_configured = any(
        spark.conf.get(prefix + VECTORED_READS_SETTING, None)
        for prefix in ("", "spark.hadoop.")
    )
    if not is_configured and FileSystemClient(
        spark, get_shared_dir(spark)
    ).root.startswith("file:"):
        spark.conf.set(VECTORED_READS_SETTING, "false")


def text_slices(
    texts: pa.Array, slice_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices that each hold at most ``slice_bytes`` bytes plus one text. Texts are never split."""
    byte_offsets = ragged_from_strings(texts).offsets[:-1]
    start_rows = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    slice_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to batches with about ``slice_bytes`` bytes in their ``text`` column, which must be non-null."""
    bound_arrow_batches(df.sparkSession, slice_bytes)
    return map_batches(
        df,
        lambda batch: (
            work(batch[rows]) for rows in text_slices(batch["text"], slice_bytes)
        ),
        schema,
    )


def map_groups(
    groups: GroupedData, work: Callable[[pa.RecordBatch], BatchColumns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group as a single batch. The caller is responsible for limiting group size."""
    ship_library(groups.session)
    build_batch = batch_builder(schema)
    return groups.applyInArrow(
        lambda group: pa.table(
            build_batch(work(pa.concat_batches(group.to_batches())))
        ),
        schema,
    )
