"""Files of a landing directory, listed, inspected and read by tasks.

Spark's readers skip hidden files, fail on files that are not Parquet, and list all paths on
the driver. Upkeep of a landing needs every file, whatever its name or state, so these
functions hand folders and files to tasks as rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from landfall import workspace

PARQUET, EMPTY, OTHER = "parquet", "zero_bytes", "garbage"
#: Rows that a task holds at a time when it reads a file.
BATCH = 1 << 16
#: Small files that are read or rewritten in one task, and the bytes of larger ones.
TASK_FILES, TASK_BYTES = 100, 1 << 25
_FILES = "file_path string, size bigint"


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def spread(rows: DataFrame, *keys: str, each: int = 1) -> DataFrame:
    """Deal rows that stand for work on whole files to tasks, ``each`` a task on average."""
    return rows.repartition(max(1, min(-(-rows.count() // each), 100_000)), *keys)


def files_per_task(files: DataFrame) -> int:
    """How many files of the given ``size`` a task reads whole. A task costs more than the
    work on a small file, so small files share one; large files have their own."""
    mean = files.agg(F.avg("size")).first()[0] or 0
    return max(1, min(TASK_FILES, int(TASK_BYTES / max(mean, 1))))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` (below the root) and ``size`` of every file under ``root``, hidden ones
    included. Tasks list one level of folders at a time. A missing root has no files."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                     pa.array([None if f.type == pafs.FileType.Directory else f.size for f in found], pa.int64())], names=["file_path", "size"])

    workspace.shared_root(spark)
    folders, files = spark.createDataFrame([("",)], "file_path string"), None
    while True:
        found = folders.mapInArrow(names, _FILES).checkpoint()
        here = found.where("size IS NOT NULL")
        files = here if files is None else files.union(here)
        folders = found.where("size IS NULL").select("file_path")
        if folders.isEmpty():
            return files
        folders = spread(folders, "file_path", each=100)


def with_footers(files: DataFrame, root: str) -> DataFrame:
    """``files`` with ``kind`` (``parquet``, ``zero_bytes`` or ``garbage``) and ``row_count``
    (0 unless it is Parquet), both from the end of each file. A missing file fails the job."""
    def inspect(path: str, system: pafs.FileSystem) -> tuple[str, int]:
        with system.open_input_file(path) as f:
            if not f.size():
                return EMPTY, 0
            try:
                return PARQUET, pq.read_metadata(f).num_rows
            except pa.ArrowInvalid:
                return OTHER, 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root)
        for batch in batches:
            kinds = [inspect(f"{base}/{p}", system) for p in batch.column("file_path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k for k, _ in kinds], pa.string()),
                                              pa.array([n for _, n in kinds], pa.int64())], names=[*batch.schema.names, "kind", "row_count"])

    return spread(files, "file_path", each=100).mapInArrow(read, T.StructType([*files.schema, T.StructField("kind", T.StringType()),
                                                                              T.StructField("row_count", T.LongType())]))


def read_files(files: DataFrame, root: str, columns: T.StructType) -> DataFrame:
    """The rows of the Parquet files named by ``file_path``, with that path and the given
    columns. ``size`` is the length of each file."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_file(f"{base}/{path}") as f:
                    for rows in pq.ParquetFile(f).iter_batches(BATCH, columns=names):
                        rows = rows.select(names)
                        yield pa.RecordBatch.from_arrays([pa.array([path] * rows.num_rows, pa.string()), *rows.columns], names=["file_path", *names])

    names = columns.fieldNames()
    workspace.shared_root(files.sparkSession)
    # Kept, as it is counted first: finding the files may mean opening each of them.
    files = files.select("file_path", "size").checkpoint()
    return spread(files, "file_path", each=files_per_task(files)).mapInArrow(read, T.StructType([T.StructField("file_path", T.StringType()), *columns]))


def folder_of(path: str = "file_path"):
    """The folder of a file's path."""
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def replace(system: pafs.FileSystem, path: str, staged: str, write: Callable[[pa.NativeFile], None]) -> None:
    """Write a file at ``staged`` and move it to ``path``, where readers see the old or the
    new file, never a part. A checksum file that Hadoop keeps beside a local file is emptied
    first, which switches the check off."""
    with system.open_output_stream(staged) as out:
        write(out)
    folder, _, name = path.rpartition("/")
    checksum = f"{folder}/.{name}.crc"
    if system.get_file_info(checksum).type == pafs.FileType.File:
        with system.open_output_stream(checksum):
            pass
    system.move(staged, path)
