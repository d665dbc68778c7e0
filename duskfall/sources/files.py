"""Raw episode files: which files count, and their provenance.

A file listing has the columns of Spark's ``binaryFile`` source
(path, modification time, length, content). A file is *read* when the last
segment of its path ends in ``.json``, does not start with ``_``, and the file
is not empty. Content is never decoded here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of Spark's binaryFile source; the streaming reader needs it up front.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


class UnreadableFiles(RuntimeError):
    """The landing folder holds episode files that Spark's file source passes over."""


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_episode_file(path: Column, length: Column) -> Column:
    """True for files the ingest reads: ``*.json``, not ``_``-prefixed, non-empty."""
    name = file_name(path)
    return name.endswith(".json") & ~name.startswith("_") & (length > 0)


def from_listing(listing: DataFrame) -> DataFrame:
    """Normalize a listing table or a binaryFile frame to path/modification_time/length/content."""
    cols = listing.columns
    mtime = "modification_time" if "modification_time" in cols else "modificationTime"
    return listing.select(
        F.col("path"),
        F.col(mtime).alias("modification_time"),
        F.col("length").cast("bigint").alias("length"),
        F.col("content"),
    )


def read_listing(spark: SparkSession, parquet_path: str) -> DataFrame:
    """A file listing stored as a Parquet table (path, modification_time, length, content)."""
    return from_listing(spark.read.parquet(parquet_path))


def _entries(spark: SparkSession, pattern: str):
    """What lies at a path pattern, as the Hadoop file system lists it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []


def whole_folder(spark: SparkSession, folder: str) -> str:
    """A path pattern for a folder with everything in it, at any depth.

    Spark's listing leaves out names that start with ``_`` or ``.`` or end in ``._COPYING_``,
    folders included, unless they are named as roots. So the pattern names the folder and all such
    entries, level by level. A file with such a name is left out even so; if it is an episode file,
    the listing fails and names it.
    """
    folder, hidden, level = folder.rstrip("/"), [], ""
    while len(_entries(spark, f"{folder}{level}/*")):
        unread = [str(entry.getPath()) for entry in _entries(spark, f"{folder}{level}/.*.json")
                  if entry.isFile() and entry.getLen() > 0]
        if unread:
            raise UnreadableFiles(f"rename files whose names start with a dot: {', '.join(unread)}")
        hidden += [f"{level}/[_.]*", f"{level}/*._COPYING_"]
        level += "/*"
    return f"{folder}{{{','.join(['', *hidden])}}}" if hidden else folder


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of a landing folder, recursively, with the same file rule as the stream."""
    raw = (spark.read.format("binaryFile")
           .option("pathGlobFilter", "*.json")
           .option("recursiveFileLookup", "true")
           .schema(BINARY_FILE_SCHEMA)
           .load(whole_folder(spark, folder)))
    return from_listing(raw)


def spread_files(listing: DataFrame, min_partitions: int) -> DataFrame:
    """Hash-spread a listing that arrives in fewer partitions than ``min_partitions``.

    Parsing costs far more per byte than moving bytes, so a listing packed into a few
    row groups is worth one shuffle. Listings already split finer (a binaryFile scan
    of many files) are returned as they are.
    """
    if listing.rdd.getNumPartitions() >= min_partitions:
        return listing
    return listing.repartition(min_partitions, "path")


def episode_files(listing: DataFrame) -> DataFrame:
    """Only the rows the ingest reads."""
    return listing.where(is_episode_file(F.col("path"), F.col("length")))


def with_provenance(files: DataFrame) -> DataFrame:
    """Add source_path, source_sha256 (of the exact bytes, BOM included) and source_bytes."""
    return (files
            .withColumn("source_path", F.col("path"))
            .withColumn("source_sha256", F.sha2(F.col("content"), 256))
            .withColumn("source_bytes", F.octet_length(F.col("content")).cast("bigint")))


def file_provenance(listing: DataFrame) -> DataFrame:
    """One row per read file: its path, content hash and byte count."""
    return with_provenance(episode_files(listing)).select(
        "source_path", "source_sha256", "source_bytes")
