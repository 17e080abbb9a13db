"""Audits of a landing directory.

Two views of which files hold landed rows:

* by name: every file below the root whose name
  starts with ``part-``, does not contain ``.inprogress`` and is not empty,
  whether or not any commit recorded it;
* by commit record: only the files that a table of commits names.

Listing is Spark's parallel file listing (the ``binaryFile`` source, which
reads no file content unless asked); row counts come from a Parquet scan that
reads no data columns, grouped by ``_metadata.file_path`` - a partial count per
task and one small shuffle of per-file counts. Files with no rows are kept by
joining the counts back onto the listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from landfall import workspace
from landfall.sources import file_tree as tree

FINISHED_PREFIX = "part-"
UNFINISHED_MARK = ".inprogress"
COMMIT_LOG = "_spark_metadata"
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"

FILE_COUNTS = T.StructType([T.StructField("file_path", T.StringType()),
                            T.StructField("row_count", T.LongType())])


def _plain_path(c: Column) -> Column:
    """A path without scheme and authority, so listings and logs compare."""
    return F.regexp_replace(c, _SCHEME, "")


def _root_prefix(spark: SparkSession, root: str) -> str:
    fs, jpath = workspace.hadoop_fs(spark, root)
    qualified = str(fs.makeQualified(jpath).toUri().getPath())
    return qualified.rstrip("/") + "/"


def _relative(c: Column, prefix: str) -> Column:
    p = _plain_path(c)
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30)).otherwise(p)


def _has_entries(spark: SparkSession, root: str) -> bool:
    return bool(workspace.list_names(spark, root))


def list_files(spark: SparkSession, root: str, include_empty: bool = False,
               name_glob: str | None = None) -> DataFrame:
    """Files below ``root``: ``path`` (absolute), ``file_path`` (relative to the
    root), ``name`` and ``size``. A missing or empty root lists nothing.

    The root is read through a glob of its entries, so an output's commit log
    does not filter the listing. Spark's scans skip zero-byte files; with
    ``include_empty`` the file index's full listing is joined in to keep them
    (that listing passes through the driver, so it is used only when needed).
    """
    schema = "path string, file_path string, name string, size bigint"
    if not workspace.path_exists(spark, root) or not _has_entries(spark, root):
        return spark.createDataFrame([], schema)
    prefix = _root_prefix(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    source = reader.load(f"{root.rstrip('/')}/*")
    sized = source.select(_plain_path(F.col("path")).alias("plain"), F.col("path"), F.col("length"))
    if include_empty:
        every = spark.createDataFrame([(p,) for p in source.inputFiles()], "path string")
        listing = (every.withColumn("plain", _plain_path(F.col("path")))
                   .join(sized.drop("path"), "plain", "left"))
    else:
        listing = sized
    return listing.select(
        F.col("path"),
        _relative(F.col("path"), prefix).alias("file_path"),
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("name"),
        F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("size"),
    )


def finished_by_name(name: Column) -> Column:
    return name.startswith(FINISHED_PREFIX) & ~name.contains(UNFINISHED_MARK)


def chosen_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the name-based audit reads: finished names with more than zero bytes."""
    files = list_files(spark, root, name_glob=FINISHED_PREFIX + "*")
    return files.where(finished_by_name(F.col("name")) & (F.col("size") > 0))


def finished_scan(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every finished file below ``root``, read straight from the
    root: file names are filtered on ``_metadata.file_name``, which Spark applies
    while listing, so unfinished and foreign files are never opened and no list
    of paths passes through the driver. The explicit schema avoids inferring
    it from an arbitrary file."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", FINISHED_PREFIX + "*").parquet(f"{root.rstrip('/')}/*")
            .where(finished_by_name(F.col("_metadata.file_name"))))


def rows_per_file(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows in each file chosen by name; a valid file with no rows reports 0.
    A chosen file that is not valid Parquet fails the job."""
    from landfall.schemas import RETAIL_LANDED
    chosen = chosen_files(spark, root)
    if not workspace.path_exists(spark, root) or not _has_entries(spark, root):
        return spark.createDataFrame([], FILE_COUNTS)
    prefix = _root_prefix(spark, root)
    scan = finished_scan(spark, root, schema or RETAIL_LANDED).select(F.col("_metadata.file_path").alias("p"))
    counts = (scan.groupBy("p").agg(F.count(F.lit(1)).alias("row_count"))
              .select(_relative(F.col("p"), prefix).alias("file_path"), "row_count"))
    return (chosen.select("file_path").join(counts, "file_path", "left")
            .select("file_path", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def total_rows(spark: SparkSession, per_file: DataFrame) -> DataFrame:
    """The sum of per-file counts as one 64-bit number (0 when there are none)."""
    return per_file.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total_rows"))


def audit_landing(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts plus a total row (``file_path`` null). Nothing at all when
    no file is chosen or the root is missing."""
    per_file = rows_per_file(spark, root).cache()
    total = per_file.agg(F.lit(None).cast("string").alias("file_path"),
                         F.sum("row_count").cast("long").alias("row_count")).where(F.col("row_count").isNotNull())
    return per_file.unionByName(total)


def committed_file_scan(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every file chosen by name, with the file's path relative to the root."""
    out = T.StructType([T.StructField("file_path", T.StringType())] + schema.fields)
    if not workspace.path_exists(spark, root) or not _has_entries(spark, root):
        return spark.createDataFrame([], out)
    prefix = _root_prefix(spark, root)
    return finished_scan(spark, root, schema).select(
        _relative(F.col("_metadata.file_path"), prefix).alias("file_path"), *schema.fieldNames())


def rows_per_bucket(per_file: DataFrame) -> DataFrame:
    """Chosen files and their rows per directory (the text before the last slash)."""
    bucket = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    return (per_file.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("rows")))


#: Landed rows that a task combines, on average; they may all differ, and the task holds each once.
COMBINED_ROWS = 1_000_000


def record_differences(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Every distinct record that ``landed`` holds more or less often than ``expected``,
    with both counts. All columns of ``landed`` count, and null equals null. Both sides are
    combined in each task before the shuffle, so a record that is repeated very often costs
    one row a task. Landed files are packed so well that one split of them can hold many
    millions of rows; these are dealt to more tasks first."""
    columns = landed.columns
    tasks = -(-landed.count() // COMBINED_ROWS)
    if landed.rdd.getNumPartitions() < tasks:
        landed = landed.repartition(tasks)
    both = (expected.select(*columns, F.lit(1).alias("expected"), F.lit(0).alias("landed"))
            .union(landed.select(*columns, F.lit(0), F.lit(1))))
    return (both.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("landed").alias("landed"))
            .where("expected <> landed"))


# ------------------------------------------------------------------ by commit record

def logged_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` (below the root) of the files with rows that a stream has committed to
    ``root``, as Spark's own reader of such an output sees them."""
    if not workspace.path_exists(spark, f"{root}/{COMMIT_LOG}"):
        return spark.createDataFrame([], "file_path string")
    return (spark.read.parquet(root).select(_relative(F.col("_metadata.file_path"), _root_prefix(spark, root)).alias("file_path"))
            .distinct())


def committed_rows_per_file(root: str, committed: DataFrame) -> DataFrame:
    """``committed``, a table of recorded files (``file_path`` below the root), with the
    ``row_count`` of each, read from its footer; 0 for files that are empty or not Parquet.
    Files outside the record never count."""
    return tree.with_footers(committed, root).drop("kind")


def orphan_files(spark: SparkSession, root: str, committed: DataFrame) -> DataFrame:
    """Files with finished names that ``committed`` does not name: what a name-based audit
    counts and a commit-based reader ignores. ``kind`` is ``parquet``, ``zero_bytes`` or
    ``garbage``; ``row_count`` counts the rows of Parquet files (0 for the others)."""
    named = tree.list_tree(spark, root).where(finished_by_name(F.regexp_extract("file_path", r"([^/]*)$", 1)))
    orphans = named.join(committed.select("file_path"), "file_path", "left_anti")
    return tree.with_footers(orphans.select("file_path"), root)
