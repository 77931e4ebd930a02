"""Exact deduplication with stateful Structured Streaming, using only Spark SQL.

Two streaming queries run in sequence. The first reads each new Parquet file once and logs every
document's digest, ID and locator (file path and row index). The second keeps one non-expiring RocksDB
entry per digest: the group size, the ID to retain, and the locator of the reference document
(``witness``), which is the first one seen with that digest. When a document matches an entry, both texts
are fetched by locator and compared byte for byte to detect hash collisions. Texts are not held in the
state store, so source files must not be moved. Bitmaps filter the files down to the required rows
during the scan, so texts with a unique digest are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, struct
from pyspark.sql.streaming import DataStreamWriter

from banklake.errors import MissingInputError
from banklake.llm.columns import ascii_lower, select_id_and_text, filter_kept_rows
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.skew import MAX_HOT_KEYS
from banklake.session import settings
from banklake.sources.files import FileSystemClient
from banklake.sources.scratch import ScratchDirectory, materialize

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # This memory is off-heap, and state stores stay open for a while after the stream ends, overlapping later work.
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates 4 MB of local disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Target duplicates per salt and maximum salts per digest when comparing against the reference document.
COPIES_PER_SALT = 64
MAX_SALTS = 2**16
SALT_COUNT_EXPR = (
    f"CAST(least(ceil(group_size / {COPIES_PER_SALT}), {MAX_SALTS}) AS INT)"
)
# Files are scanned in batches of this many bitmap words (64 rows each), which is a 16 MB broadcast.
BITMAP_WORDS_PER_SCAN = 2**20

GLOB_METACHARACTER = re.compile(r"[][{}*?,\\]")
TEXT_SHA256 = f"sha2({ascii_lower('text')}, 256)"
ARRIVALS_SCHEMA = "digest string, doc_id long, text_sha256 string, locator struct<file: string, row: long>"
GROUPS_SCHEMA = "digest string, group_size long, keep_id long"
COLLISIONS_SCHEMA = (
    "digest string, locator struct<file: string, row: long>, text string"
)


def _path_to_glob(path: str) -> str:
    """Return a glob matching only this path, since a file stream accepts a directory or glob but not a single file."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return folder + separator + "{" + GLOB_METACHARACTER.sub(r"\\\g<0>", name) + "}"


class DedupStream:
    """Incrementally deduplicate the Parquet documents at ``source``, storing state and results in ``folder``.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
    largest ID in each group is retained, so a later document can supersede an earlier one. Lowering
    ``digest_chars`` shortens the state keys at the cost of more comparisons; it must not change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest_chars: int = 64,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder
        self._id_column = id_column
        self._text_column = text_column
        self._digest_chars = digest_chars
        self._schema = spark.read.parquet(source).select(id_column, text_column).schema

    def catch_up(self, bytes_per_batch: int = 2**38) -> None:
        """Process files added since the last call, resuming from checkpoints after a failure or in a new session."""
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        )
        source = (
            _path_to_glob(self._source)
            if FileSystemClient(self._spark, self._source).is_file(self._source)
            else self._source
        )
        docs = self._located(
            reader.schema(self._schema).parquet(source, recursiveFileLookup=True)
        )
        hashed = project(docs, "doc_id", "locator", text_sha256=TEXT_SHA256)
        digests = project(
            hashed, "*", digest=f"left(text_sha256, {self._digest_chars})"
        )
        self._drain(
            digests.writeStream.format("parquet").option(
                "path", f"{self._folder}/arrivals"
            ),
            "reading",
        )

        arrivals = reader.schema(ARRIVALS_SCHEMA).parquet(
            f"{self._folder}/arrivals", recursiveFileLookup=False
        )
        # Order by the micro-batch timestamp, which is stable on replay, so the reference document never changes.
        entries = aggregate_by(
            project(arrivals, "*", seen="struct(current_timestamp() AS at, locator)"),
            ["digest"],
            group_size="count(*)",
            keep_id="max(doc_id)",
            witness="min(seen).locator",
        )
        updates = union_by_name(
            [entries.filter("group_size > 1"), arrivals.select("digest", "locator")]
        )
        with settings(self._spark, ROCKSDB_STATE_CONFIG):
            self._drain(
                updates.writeStream.outputMode("update").foreachBatch(self._check_hits),
                "state",
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row processed so far.

        Duplicate rows are counted and returned individually. A null ID is kept only if its text has no other ID.
        Texts are compared in full, other columns are not read, and empty input produces empty output.
        """
        # State values never decrease, so the maximum logged values are the latest.
        group_log = self._read("groups", GROUPS_SCHEMA)
        groups = aggregate_by(
            group_log, ["digest"], group_size="max(group_size)", largest="max(keep_id)"
        )
        rows = self._read("arrivals", ARRIVALS_SCHEMA)
        collisions = self._read("collisions", COLLISIONS_SCHEMA)
        if not collisions.isEmpty():
            # Resolve hash collisions: texts that differ from their reference document are grouped by full text.
            rows = rows.join(collisions.distinct(), ["digest", "locator"], "left")
            rows = with_columns(rows, digest="concat_ws(':', digest, text)")
            groups = aggregate_by(
                rows, ["digest"], group_size="count(*)", largest="max(doc_id)"
            )
        return _salted_join_on_digest(rows, groups, "left").selectExpr(
            "doc_id",
            "coalesce(largest, doc_id) AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "doc_id <=> coalesce(largest, doc_id) AS kept",
            "text_sha256",
        )

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = f"{self._folder}/checkpoints/{name}"
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _read(self, table: str, schema: str) -> DataFrame:
        FileSystemClient(self._spark, self._folder).make_folder(
            f"{self._folder}/{table}"
        )
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._folder}/{table}")
            .drop("batch")
        )

    def _located(self, files: DataFrame) -> DataFrame:
        metadata = files.metadataColumn("_metadata")
        locator = struct(
            metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
        )
        return select_id_and_text(
            files, self._id_column, self._text_column, locator.alias("locator")
        )

    def _check_hits(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the duplicate groups updated by a micro-batch, along with any hash collisions.

        Results are appended. Replaying a batch is safe because readers deduplicate the repeated rows.
        """
        with ScratchDirectory(
            batch_df.sparkSession, "batch", parent=self._folder
        ) as work:
            batch_df = work.store(batch_df)
            entries = batch_df.filter("witness IS NOT NULL").drop("locator")
            arrivals = batch_df.filter("witness IS NULL").select("digest", "locator")
            matches = _salted_join_on_digest(
                arrivals, with_columns(entries, salts=SALT_COUNT_EXPR), "inner"
            ).filter("locator <> witness")
            exploded = project(
                matches,
                "digest",
                "salts",
                "witness",
                locator="explode(array(locator, witness))",
            )
            locators = work.store(
                project(
                    exploded,
                    "digest",
                    "salts",
                    "locator",
                    is_witness="locator = witness",
                ).distinct()
            )
            if not locators.isEmpty():
                texts = work.store(
                    self._fetch(locators, work).join(locators, "locator")
                )
                if texts.count() != locators.count():
                    raise MissingInputError(
                        f"files in {self._source} were changed after they had been read"
                    )
                _find_hash_collisions(texts).write.mode("append").parquet(
                    f"{self._folder}/collisions/batch={batch_id}"
                )
                entries.drop("witness").write.mode("append").parquet(
                    f"{self._folder}/groups/batch={batch_id}"
                )

    def _fetch(self, locators: DataFrame, work: ScratchDirectory) -> DataFrame:
        """Return the ``locator`` and normalised ``text`` of the requested rows, scanning only files that contain them.

        Bitmap words are keyed by hash, so a collision can cause false positives but never false negatives.
        """
        word_key = "xxhash64(locator.file, locator.row DIV 64)"
        bit_mask = "shiftleft(1L, CAST(locator.row % 64 AS INT))"
        row_bits = project(
            locators,
            path="url_decode(replace(locator.file, '+', '%2B'))",
            word=word_key,
            bits=bit_mask,
        )
        bitmaps = work.store(
            aggregate_by(row_bits, ["path", "word"], bits="bit_or(bits)")
        )
        words_per_file = aggregate_by(bitmaps, ["path"], words="count(*)").collect()
        for paths in _batch_by_size(sorted(words_per_file), BITMAP_WORDS_PER_SCAN):
            bitmap = aggregate_by(
                bitmaps.filter(col("path").between(paths[0], paths[-1])),
                ["word"],
                bits="bit_or(bits)",
            )
            docs = self._located(
                locators.sparkSession.read.schema(self._schema).parquet(*paths)
            )
            matched_docs = (
                with_columns(docs, word=word_key)
                .join(broadcast(bitmap), "word")
                .filter(f"bits & {bit_mask} <> 0")
            )
            project(matched_docs, "locator", text=ascii_lower("text")).write.mode(
                "append"
            ).parquet(f"{work.path}/fetched")
        return locators.sparkSession.read.parquet(f"{work.path}/fetched")


def _batch_by_size(sizes: list[tuple[str, int]], max_size: int) -> Iterator[list[str]]:
    """Yield batches of names with a total size of at most ``max_size``; an oversized item gets its own batch."""
    batch, batch_size = [], 0
    for name, size in sizes:
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(name)
        batch_size += size
    if batch:
        yield batch


def _salted_join_on_digest(rows: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to ``entries`` on digest, salting the keys with the largest ``group_size`` to mitigate skew."""
    large_groups = entries.filter(f"group_size > {COPIES_PER_SALT}").orderBy(
        desc("group_size"), "digest"
    )
    hot_keys = project(
        large_groups.limit(MAX_HOT_KEYS), "group_size", hot="xxhash64(digest)"
    )
    salt_counts = broadcast(
        aggregate_by(hot_keys, ["hot"], ways=f"max({SALT_COUNT_EXPR})")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return project(
            with_columns(df, hot="xxhash64(digest)").join(salt_counts, "hot", "left"),
            *df.columns,
            way=salt_expr,
        )

    salted_rows = add_salt(rows, "pmod(hash(locator), coalesce(ways, 1))")
    return salted_rows.join(
        add_salt(entries, "explode(sequence(0, coalesce(ways, 1) - 1))"),
        ["digest", "way"],
        how,
    )


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    """Return the fetched documents whose bytes differ from the reference document with the same digest."""
    references = project(
        texts.filter("is_witness"),
        "digest",
        original="text",
        salt="explode(sequence(0, salts - 1))",
    )
    candidates = project(
        texts.filter("NOT is_witness"),
        "digest",
        "locator",
        "text",
        salt="pmod(hash(locator), salts)",
    )
    pairs = candidates.join(references.hint("merge"), ["digest", "salt"])
    return pairs.filter("CAST(text AS BINARY) <> CAST(original AS BINARY)").select(
        "digest", "locator", "text"
    )


def exact_duplicates(
    spark: SparkSession,
    source: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``DedupStream.decisions`` for the current contents of a Parquet file or directory, then discard the state."""
    with ScratchDirectory(spark, "dedup") as work:
        stream = DedupStream(
            spark, source, work.path, id_column=id_column, text_column=text_column
        )
        stream.catch_up()
        return materialize(stream.decisions(), "exact_duplicates")


def _parquet_source(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain, full scan of one Parquet file or directory, otherwise ``None``."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    root_paths = plan.relation().location().rootPaths()
    files = sorted(docs.inputFiles())
    if (
        root_paths.size() != 1
        or not files
        or GLOB_METACHARACTER.search(source := root_paths.head().toString())
    ):
        return None
    recursive_scan = docs.sparkSession.read.parquet(source, recursiveFileLookup=True)
    return (
        source
        if (recursive_scan.schema, sorted(recursive_scan.inputFiles()))
        == (docs.schema, files)
        else None
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove exact duplicates from ``docs``, preserving all columns.

    Repeated rows are reduced to one, and all rows with a null ID are retained. Different texts sharing
    an ID are evaluated independently. Documents read directly from Parquet are streamed from their
    source files. Other inputs are staged to Parquet first, since locators refer to rows in files.
    """
    spark = docs.sparkSession
    if source := _parquet_source(docs):
        decisions = exact_duplicates(
            spark, source, id_column=id_column, text_column=text_column
        )
    else:
        with ScratchDirectory(spark, "arriving") as work:
            select_id_and_text(docs, id_column, text_column).write.parquet(work.path)
            decisions = exact_duplicates(spark, work.path)
    return filter_kept_rows(
        docs,
        with_columns(decisions, fingerprint="text_sha256"),
        TEXT_SHA256,
        id_column,
        text_column,
    )
