"""Upkeep of a landing: rows removed for good, and small files merged.

Both jobs plan with file footers and hand whole files to tasks, so rows are never shuffled."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from landfall import workspace
from landfall.sources import file_tree as tree

log = logging.getLogger(__name__)

#: Rows that a merged file's row group holds at least.
GROUP_ROWS = 1 << 17
_STREAM_LOG = "_spark_metadata"


#: Ways to write a file that must not grow: the second has the least overhead.
_SMALL = ({"compression": "zstd"}, {"compression": "zstd", "use_dictionary": False, "write_statistics": False, "store_schema": False})


def _without(source: pa.NativeFile, column: str, values: pa.Array, **options):
    """Writes the rows of a Parquet file but those with one of the values, one row group at a
    time, compressed as before or as the options say."""
    def write(out: pa.NativeFile) -> None:
        file = pq.ParquetFile(source)
        before = file.metadata.row_group(0).column(0).compression.lower()
        with pq.ParquetWriter(out, file.schema_arrow, **{"compression": before.replace("uncompressed", "none"), **options}) as writer:
            for i in range(file.num_row_groups):
                rows = file.read_row_group(i)
                writer.write_table(rows.filter(pc.invert(pc.is_in(rows[column], values))))
    return write


def _widened(source: pa.NativeFile, size: int):
    """Writes a Parquet file with unused bytes before its footer, so that it has ``size`` bytes."""
    def write(out: pa.NativeFile) -> None:
        source.seek(source.size() - 8)
        footer = int.from_bytes(source.read(4), "little") + 8
        source.seek(0)
        left = source.size() - footer
        while left:
            left -= out.write(source.read(min(left, 1 << 22)))
        for start in range(0, size - source.size(), 1 << 22):
            out.write(bytes(min(1 << 22, size - source.size() - start)))
        out.write(source.read(footer))
    return write


def erase_rows(spark: SparkSession, root: str, column: str, values: list[str]) -> DataFrame:
    """Remove the rows whose ``column`` equals one of ``values`` from every Parquet file
    under ``root``, whatever its name, and return ``file_path`` and ``removed_rows`` of the
    changed files.

    Other files stay as they are, byte for byte. A changed file keeps its path, also if no
    row is left; it is written next to the root and then takes the old one's place, so after
    an interruption each file is whole and a second run does the rest. Files that a stream
    has recorded with their size keep that size. Rows with null stay. No writer may be at
    work on the same files."""
    wanted, staging = pa.array(values, pa.string()), f"{root.rstrip('/')}-erasing-{uuid.uuid4().hex[:12]}"
    match = ds.field(column).isin(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = tree.filesystem(root)
        for batch in batches:
            found = []
            for path in batch.column("file_path").to_pylist():
                data = ds.dataset(f"{base}/{path}", filesystem=system, format="parquet")
                found.append(data.count_rows(filter=match) if column in data.schema.names else 0)
            yield pa.RecordBatch.from_arrays([batch.column("file_path"), batch.column("size"), pa.array(found, pa.int64())],
                                             names=["file_path", "size", "removed_rows"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = tree.filesystem(root)
        _, stage = tree.filesystem(staging)
        for batch in batches:
            for path, size in zip(batch.column("file_path").to_pylist(), batch.column("size").to_pylist()):
                new = f"{stage}/{uuid.uuid4().hex}"
                with system.open_input_file(f"{base}/{path}") as old:
                    if not keep_size:
                        tree.replace(system, f"{base}/{path}", new, _without(old, column, wanted))
                        continue
                    for options in _SMALL:
                        with system.open_output_stream(new) as out:
                            _without(old, column, wanted, **options)(out)
                        if system.get_file_info(new).size <= size:
                            break
                with system.open_input_file(new) as smaller:
                    if smaller.size() > size:
                        raise ValueError(f"{path} can't keep its {size} bytes without the removed rows")
                    tree.replace(system, f"{base}/{path}", f"{new}-wide", _widened(smaller, size))
            yield batch.select(["file_path"])

    files = tree.list_tree(spark, root)
    keep_size = not files.where(F.col("file_path").contains(f"{_STREAM_LOG}/")).isEmpty()
    parquet = tree.with_footers(files, root).where(F.col("kind") == tree.PARQUET)
    path = workspace.fresh_dir(spark, "erased_rows")
    parquet.mapInArrow(count, "file_path string, size bigint, removed_rows bigint").where("removed_rows > 0").write.parquet(path)
    removed = spark.read.parquet(path)
    system, folder = workspace.hadoop_fs(spark, staging)
    system.mkdirs(folder)
    try:
        tree.spread(removed, "file_path", each=tree.files_per_task(removed)).mapInArrow(rewrite, "file_path string").write.format("noop").mode("overwrite").save()
    finally:
        system.delete(folder, True)
    return removed.select("file_path", "removed_rows")


def _each(total: Column, most: int) -> Column:
    """Rows for each of as few files as ``most`` rows a file allow."""
    return F.ceil(total / F.ceil(total / most))


def compact_landing(spark: SparkSession, root: str, committed: DataFrame, new_root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the files that ``committed`` names by ``file_path`` into few large ones in the
    same folders below ``new_root``, and return ``bucket``, ``rows``, ``files_before`` and
    ``files_after`` of each folder.

    A folder with n rows gets n / ``rows_per_file`` files at most, rounded up, of equal
    length. Recorded files that are missing or not Parquet fail the job; empty ones add
    nothing. The old root is only read. ``new_root`` must not exist and appears in one step,
    when it is complete; where folders can't be renamed in one step, wait for this job."""
    if workspace.path_exists(spark, new_root):
        raise ValueError(f"{new_root} exists")
    known = tree.with_footers(committed.select("file_path").distinct(), root)
    path = workspace.fresh_dir(spark, "files_to_merge")
    known.withColumn("row_count", F.when(F.col("kind") == tree.OTHER, F.raise_error(F.concat(F.lit("not a Parquet file: "), "file_path")))
                     .otherwise(F.col("row_count"))).withColumn("bucket", tree.folder_of()).write.parquet(path)
    files = spark.read.parquet(path)

    # Where each old file's rows lie among the rows of its folder, and so in which new file.
    order, folder = Window.partitionBy("bucket").orderBy("file_path"), Window.partitionBy("bucket")
    placed = (files.where("row_count > 0")
              .withColumns({"end": F.sum("row_count").over(order), "each": _each(F.sum("row_count").over(folder), rows_per_file)})
              .withColumn("start", F.col("end") - F.col("row_count"))
              .withColumn("part", F.explode(F.sequence(F.floor(F.col("start") / F.col("each")), F.floor((F.col("end") - 1) / F.col("each"))))))
    source = F.struct("start", "file_path", F.greatest(F.lit(0), F.col("part") * F.col("each") - F.col("start")).alias("first"),
                      F.least("row_count", (F.col("part") + 1) * F.col("each") - F.col("start")).alias("last"))
    merged = placed.groupBy("bucket", "part").agg(F.array_sort(F.collect_list(source)).alias("sources"))
    staging = f"{new_root.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"

    def rows_of(file: pq.ParquetFile, first: int, last: int) -> Iterator[pa.Table]:
        start = 0
        for i in range(file.num_row_groups):
            size = file.metadata.row_group(i).num_rows
            lo, hi = max(first - start, 0), min(last - start, size)
            if lo < hi:
                yield file.read_row_group(i).slice(lo, hi - lo)
            start += size

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = tree.filesystem(root)
        _, stage = tree.filesystem(staging)
        for batch in batches:
            for bucket, part, sources in zip(*(c.to_pylist() for c in batch.columns)):
                def write(out: pa.NativeFile) -> None:
                    writer, held = None, []
                    for s in sources:
                        with system.open_input_file(f"{base}/{s['file_path']}") as f:
                            for rows in rows_of(pq.ParquetFile(f), s["first"], s["last"]):
                                writer = writer or pq.ParquetWriter(out, rows.schema)
                                held.append(rows.select(writer.schema.names).cast(writer.schema))
                                if sum(t.num_rows for t in held) >= GROUP_ROWS:
                                    writer.write_table(pa.concat_tables(held))
                                    held = []
                    if held:
                        writer.write_table(pa.concat_tables(held))
                    writer.close()

                system.create_dir(f"{stage}/root/{bucket}")
                tree.replace(system, f"{stage}/root/{bucket}/part-{part:05}.parquet", f"{stage}/parts/{uuid.uuid4().hex}", write)
            yield batch.select(["bucket"])

    system, unfinished = workspace.hadoop_fs(spark, f"{staging}/root")
    system.mkdirs(unfinished)
    system.mkdirs(workspace.hadoop_fs(spark, f"{staging}/parts")[1])
    try:
        tree.spread(merged, "bucket", "part").mapInArrow(merge, "bucket string").write.format("noop").mode("overwrite").save()
        if not system.rename(unfinished, workspace.hadoop_fs(spark, new_root)[1]):
            raise RuntimeError(f"could not rename {staging}/root to {new_root}")
    finally:
        system.delete(unfinished.getParent(), True)
    report = (files.groupBy("bucket").agg(F.sum("row_count").alias("rows"), F.count("*").alias("files_before"))
              .withColumn("files_after", F.when(F.col("rows") > 0, F.ceil(F.col("rows") / _each(F.col("rows"), rows_per_file))).otherwise(0)))
    for r in report.orderBy(F.desc("rows")).limit(20).collect():
        log.info("merged %s: %d rows, %d files before, %d after", *r)
    return report
