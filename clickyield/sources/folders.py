"""List, read, write and move raw files on the executors.

Spark's file sources silently skip empty files and names that start with `_` or `.`, and they
cannot move files. Loads must account for every file, so they use these functions instead.
"""

import hashlib
import math
import os
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import batched, chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from clickyield import filesystem
from clickyield.schemas import INBOX_FILE_SCHEMA, build_schema
from clickyield.scratch import materialize, new_scratch_path
from clickyield.session import limit_arrow_batch_bytes

LISTING_SCHEMA = StructType(
    [INBOX_FILE_SCHEMA["file_name"], INBOX_FILE_SCHEMA["arrived_at"]]
)
FILES_PER_TASK = 2_000
LISTING_PAGE = 50_000

_ENTRY_SCHEMA = build_schema(file_name=StringType(), milliseconds=LongType())
_LISTING_TASKS = 8
_MAX_CONCURRENT_CALLS = 8
_BATCH_ROWS = 10_000
# A Python worker holds several copies of a batch, and retains that memory across tasks.
_BATCH_BYTES = 2 * 1024 * 1024
_MAX_NAME_BYTES = 255


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a file system and path. For use inside executor tasks."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def sanitize_file_name(name: str) -> str:
    """Return `name` if it is a valid file name, otherwise a name derived from its hash.

    Names may come from input data, so this also prevents path traversal.
    """
    is_valid = name not in ("", ".", "..") and not re.search("[/\0]", name)
    if is_valid and len(name.encode()) <= _MAX_NAME_BYTES:
        return name
    return f"renamed-{hashlib.sha256(name.encode()).hexdigest()}"


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sys.getsizeof(row.get("body"))
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, to_arrow_schema(schema))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, to_arrow_schema(schema))


def _for_each_file(
    files: DataFrame,
    folder: str,
    action: Callable[[FileSystem, str, dict], dict | None],
    schema: StructType = LISTING_SCHEMA,
) -> DataFrame:
    """Return the rows produced by `action(fs, path, row)`, called concurrently within each task."""
    uri = filesystem.qualified_uri(files.sparkSession, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(uri)

        def apply_action(file: dict) -> dict | None:
            return action(fs, f"{root}/{sanitize_file_name(file['file_name'])}", file)

        groups = batched(
            (file for batch in batches for file in batch.to_pylist()),
            _MAX_CONCURRENT_CALLS,
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            results = chain.from_iterable(map(partial(pool.map, apply_action), groups))
            yield from _to_record_batches(filter(None, results), schema)

    return files.mapInArrow(process_partition, schema)


def _repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on file count, since each tiny row represents a whole file."""
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(cores, math.ceil(listing.count() / FILES_PER_TASK)), "file_name"
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` of every top-level file, with its modification time as `arrived_at`.

    The listing is streamed to a scratch table, so no process holds all of it in memory.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = filesystem.qualified_uri(spark, folder)
    is_mounted = uri.startswith("file:")
    entries = (
        _list_mounted_entries(spark, uri)
        if is_mounted
        else _list_paginated_entries(spark, folder)
    )
    return entries.select(
        "file_name", F.timestamp_millis("milliseconds").alias("arrived_at")
    )


def _list_mounted_entries(spark: SparkSession, uri: str) -> DataFrame:
    """List a mounted folder. Each task scans all names (cheap) but stats only its own shard."""

    def scan_shard(shard_id: int) -> Iterator[dict]:
        with os.scandir(resolve_filesystem(uri)[1]) as entries:
            for entry in entries:
                in_shard = (
                    zlib.crc32(os.fsencode(entry.name)) % _LISTING_TASKS == shard_id
                )
                if in_shard and entry.is_file():
                    with suppress(FileNotFoundError):
                        mtime_ms = entry.stat().st_mtime_ns // 1_000_000
                        yield {"file_name": entry.name, "milliseconds": mtime_ms}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_ids = (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        )
        return _to_record_batches(
            chain.from_iterable(map(scan_shard, shard_ids)), _ENTRY_SCHEMA
        )

    shards = spark.range(_LISTING_TASKS, numPartitions=_LISTING_TASKS)
    return materialize(shards.mapInArrow(process_partition, _ENTRY_SCHEMA))


def _list_paginated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a remote folder. Pagination is sequential, so each page is saved as it arrives."""
    location = new_scratch_path(spark, "listing")
    filesystem.make_folder(spark, location)
    for page in batched(filesystem.iterate_files(spark, folder), LISTING_PAGE):
        spark.createDataFrame(list(page), _ENTRY_SCHEMA).write.mode("append").parquet(
            location
        )
    return spark.read.schema(_ENTRY_SCHEMA).parquet(location)


def read_files(listing: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Return the listed files that still exist, reading the `body` of those ending in `suffix`.

    Permission errors and invalid UTF-8 produce a null body. Other errors fail the task, so that a
    transient outage is retried instead of being mistaken for a bad file.
    """

    def read_file(fs: FileSystem, path: str, file: dict) -> dict | None:
        if not file["file_name"].endswith(suffix):
            return file if fs.get_file_info(path).is_file else None
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                return file | {"body": stream.read().decode()}
        except FileNotFoundError:
            return None
        except (PermissionError, UnicodeDecodeError):
            return file

    return _for_each_file(
        _repartition_listing(listing.select(*LISTING_SCHEMA.names)),
        folder,
        read_file,
        INBOX_FILE_SCHEMA,
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each (file_name, body) row as a file in a new folder. Null bodies give empty files."""
    if filesystem.exists(files.sparkSession, folder):
        raise FileExistsError(folder)
    filesystem.make_folder(files.sparkSession, folder)

    def write_file(fs: FileSystem, path: str, file: dict) -> None:
        with fs.open_output_stream(path, compression=None) as stream:
            stream.write((file["body"] or "").encode())

    with limit_arrow_batch_bytes(files.sparkSession, _BATCH_BYTES):
        _force_evaluation(
            _for_each_file(files.select("file_name", "body"), folder, write_file)
        )


def move_files(files: DataFrame, source: str, targets: Mapping[str, Column]) -> None:
    """Move each listed file to the first target folder whose condition its row matches, if any.

    The folders must be on the same file system. Name collisions get a numeric suffix, so nothing
    is overwritten. A missing file is treated as already moved, which makes retries idempotent.
    """
    spark = files.sparkSession
    source_fs, _ = resolve_filesystem(filesystem.qualified_uri(spark, source))
    destinations = []
    for target, condition in targets.items():
        target_fs, target_root = resolve_filesystem(
            filesystem.qualified_uri(spark, target)
        )
        if not source_fs.equals(target_fs):
            raise ValueError(f"{source} and {target} are on different file systems")
        filesystem.make_folder(spark, target)
        destinations.append(F.when(condition, target_root))

    def move_file(fs: FileSystem, path: str, file: dict) -> None:
        names = chain(
            [file["file_name"]],
            (f"{file['file_name']}.{suffix}" for suffix in count(1)),
        )
        candidates = (f"{file['target']}/{sanitize_file_name(name)}" for name in names)
        target_path = next(
            candidate
            for candidate in candidates
            if fs.get_file_info(candidate).type == FileType.NotFound
        )
        try:
            fs.move(path, target_path)
        except OSError:
            if fs.get_file_info(path).is_file:
                raise

    files_to_move = files.select(
        "file_name", F.coalesce(*destinations).alias("target")
    ).dropna()
    _force_evaluation(
        _for_each_file(_repartition_listing(files_to_move), source, move_file)
    )
