"""Read WARC archives in parallel byte ranges, without an index and without relying on magic bytes alone.

A payload can contain arbitrary bytes, including whole archives, so a task that starts mid-file cannot
distinguish a top-level record from an embedded one. Each task therefore only lists candidates: offsets
at which a well-formed record begins, each with the offset of its successor. The actual records are those
reachable from the start of the file. Pointer jumping finds them in O(log n) steps, using arrays within
a range and joins over about one row per range across ranges. The records are read in a final pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from banklake.errors import BanklakeError
from banklake.llm.task_files import open_file
from banklake.llm.tasks import TEXT_BATCH_BYTES, BatchColumns, map_batches
from banklake.llm.warc_format import GZIP_MAGIC, PLAIN_MAGIC, read_record
from banklake.operators.columns import project
from banklake.sources.scratch import ScratchDirectory

RANGE_BYTES = 4 * 2**20
RANGES_PER_TASK = 8


class CorruptArchiveError(BanklakeError):
    """Raised when the record chain breaks before the end of an archive."""


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each archive in a directory or matching a glob pattern."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return project(files, "path", size="length")


def _build_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate to the one 1, 2, 4, ... records ahead, capped at its chain's end in the range."""
    jump_table = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _find_candidates(
    range_bytes: int, ranges: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Yield each range's candidate offsets, their successors, and the offset where each chain exits or breaks."""
    for path, size, range_no in zip(*ranges.to_pydict().values()):
        with open_file(path) as file:
            is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            magic, start = GZIP_MAGIC if is_gzip else PLAIN_MAGIC, file.seek(
                range_no * range_bytes
            )
            content = file.read(range_bytes + len(magic) - 1)
            matches = (
                start + match.start()
                for match in re.finditer(re.escape(magic), content)
            )
            links = [
                (pos, record.successor)
                for pos in matches
                if (record := read_record(file, size, pos, is_gzip, False))
            ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        *_, chain_ends = _build_jump_tables(offsets, successors)
        yield [path], [size], [range_no], [is_gzip], [offsets], [successors], [
            successors[chain_ends]
        ]


def _find_entry_offsets(
    candidates: DataFrame, range_bytes: int, max_ranges: int, work: ScratchDirectory
) -> DataFrame:
    """Return the offsets at which the chain from each file's start enters a range, breaks, or reaches EOF."""
    starts = project(candidates.filter("range_no = 0"), "path", offset="0L")
    exits = project(candidates, "path", offset="explode(array_distinct(exits))")
    edges = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    edges = work.store(edges.join(starts.union(exits), ["path", "offset"], "left_semi"))

    # After n iterations an edge spans 2^n ranges, and all entries within 2^n hops of the start are marked.
    # A row with a null target marks a reachable offset.
    first_hops = project(edges.filter("offset = 0"), "path", offset="target")
    state = edges.union(project(starts.union(first_hops), "*", target="NULL"))
    for _ in range((max_ranges - 1).bit_length()):
        next_edges = project(
            state.filter("target IS NOT NULL"), "path", via="offset", beyond="target"
        )
        jumped = project(state, "*", via="coalesce(target, offset)").join(
            next_edges, ["path", "via"]
        )
        jumped = project(
            jumped,
            "path",
            offset="nvl2(target, offset, beyond)",
            target="nvl2(target, beyond, NULL)",
        )
        state = work.store(jumped.union(state.filter("target IS NULL")).distinct())
    return project(
        state.filter("target IS NULL"),
        "path",
        range_no=f"offset DIV {range_bytes}",
        entry="offset",
    )


def _read_record_chain(
    allow_broken: bool, ranges: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Yield batches of the records that are reachable from each range's entry offset."""
    for row_index in range(ranges.num_rows):
        path, size, is_gzip, entry, offsets, successors = (
            column[row_index].as_py() for column in ranges.columns
        )
        if entry not in offsets:
            if entry != size and not allow_broken:
                raise CorruptArchiveError(
                    f"{path} holds no whole record at offset {entry}"
                )
            continue
        offsets = np.array(offsets)
        is_reachable = offsets == entry
        for jump_table in _build_jump_tables(offsets, np.array(successors)):
            is_reachable[jump_table[is_reachable]] = True

        with open_file(path) as file:
            rows, buffered_bytes = [], 0
            for offset in offsets[is_reachable].tolist():
                if buffered_bytes >= TEXT_BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
                record = read_record(file, size, offset, is_gzip, True)
                header_values = map(
                    record.fields.get,
                    ("warc-type", "warc-record-id", "warc-target-uri"),
                )
                rows.append(
                    (path, offset, *header_values, record.fields, record.payload)
                )
                buffered_bytes += len(record.block)
            yield list(zip(*rows))


def read_warc(
    archives: DataFrame, *, range_bytes: int = RANGE_BYTES, allow_broken: bool = False
) -> DataFrame:
    """Read the archives, given as rows of ``path`` and ``size``, into one row per record.

    The output columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, all header ``fields``
    keyed by lowercase name, and the ``payload`` without its HTTP header. Archives may be uncompressed or
    gzipped per record. Empty files and null paths are skipped, and duplicate paths are read once.
    A broken record chain raises ``CorruptArchiveError``; with ``allow_broken``, the records before the
    break are returned instead.
    """
    spark = archives.sparkSession
    work = ScratchDirectory(archives.sparkSession, "record_chains")
    files = (
        archives.filter("path IS NOT NULL AND size > 0")
        .select("path", "size")
        .distinct()
    )
    ranges = project(
        files, "*", range_no=f"explode(sequence(0L, (size - 1) DIV {range_bytes}))"
    )
    num_ranges, max_ranges = ranges.selectExpr(
        "count(*)", "coalesce(max(range_no), 0) + 1"
    ).first()
    num_tasks = max(
        num_ranges // RANGES_PER_TASK,
        min(num_ranges, spark.sparkContext.defaultParallelism),
        1,
    )

    schema = "path string, size long, range_no long, is_gzip boolean, "
    schema += "offsets array<long>, successors array<long>, exits array<long>"
    candidates = work.store(
        map_batches(
            ranges.repartition(num_tasks),
            partial(_find_candidates, range_bytes),
            schema,
        )
    )
    with_entries = candidates.join(
        _find_entry_offsets(candidates, range_bytes, max_ranges, work),
        ["path", "range_no"],
    )
    return map_batches(
        with_entries.select(
            "path", "size", "is_gzip", "entry", "offsets", "successors"
        ).repartition(num_tasks),
        partial(_read_record_chain, allow_broken),
        "path string, offset long, record_type string, record_id string, url string, "
        "fields map<string, string>, payload binary",
    )
