"""Raw episode files to bronze, incrementally, surviving stops and restarts.

The stream reads each ``*.json`` file of a landing folder whole (any depth),
once per path: the file source's checkpoint remembers processed paths, so a
restart reads only unseen paths, and later overwrites or deletions change
nothing. ``maxFileAge`` is set far out because, by default, a late file whose
modification time is older than a week behind the newest one would be skipped
silently.

Each file becomes one bronze row holding its four record arrays. A file that
normalization rejects fails its micro-batch before anything is committed, and
the error names the file and the broken rule. Batch and stream runs share the
same plan (``bronze_rows``), so they produce the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duskfall.plans.documents import normalize
from duskfall.sources.files import BINARY_FILE_SCHEMA, from_listing, read_landing, whole_folder

BRONZE_COLUMNS = ("episode_id", "episodes", "players", "actions", "events", "source_path",
                  "source_sha256", "source_bytes")
# Far enough that no real file counts as too old for the stream.
MAX_FILE_AGE = "36500d"
# Files per micro-batch: bounds a batch (about 50 GB of 5 MB documents) so a restart redoes
# at most one batch and no task holds an unbounded share of a backlog.
DEFAULT_FILES_PER_BATCH = 10_000


class IngestFailed(RuntimeError):
    """A file could not be normalized; nothing of its batch was committed."""


def bronze_rows(files: DataFrame) -> DataFrame:
    """One bronze row per read file; evaluation fails on the first rejected file."""
    n = normalize(files)
    # The check rides in a column that is always written, so it cannot be pruned, and
    # no filter on the computed status is pushed down into the normalization.
    checked_path = F.when(F.col("status") == "ok", F.col("source_path")).otherwise(
        F.raise_error(F.concat(F.lit("rejected episode file "), F.col("source_path"),
                               F.lit(": "), F.col("status"))))
    return n.select(*[checked_path.alias(c) if c == "source_path" else c
                      for c in BRONZE_COLUMNS])


def bronze_batch(spark: SparkSession, landing: str) -> DataFrame:
    """The batch form of the ingest over a whole landing folder."""
    return bronze_rows(read_landing(spark, landing))


def file_stream(spark: SparkSession, landing: str,
                max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.json")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return from_listing(reader.load(whole_folder(spark, landing)))


def start_ingest(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> StreamingQuery:
    """Start a triggered (available-now) append of new files into the bronze Parquet table."""
    rows = bronze_rows(file_stream(spark, landing, max_files_per_trigger))
    return (rows.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(bronze))


def run_ingest(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
               max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> None:
    """Ingest every unseen file and wait; raise ``IngestFailed`` naming a rejected file."""
    query = start_ingest(spark, landing, bronze, checkpoint, max_files_per_trigger)
    try:
        query.awaitTermination()
    except Exception as exc:
        raise IngestFailed(_reason(exc)) from exc
    failure = query.exception()
    if failure is not None:
        raise IngestFailed(_reason(failure))


_REJECTED = re.compile(r"rejected episode file (\S+): ([a-z_0-9]+)")


def _reason(exc: BaseException) -> str:
    """The rejected file and rule, searched through the exception and its causes."""
    seen = exc
    while seen is not None:
        found = _REJECTED.search(str(seen))
        if found:
            return f"rejected episode file {found.group(1)}: {found.group(2)}"
        seen = seen.__cause__ or seen.__context__
    text = str(exc)
    return text.splitlines()[0] if text else type(exc).__name__


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return spark.read.parquet(bronze)


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Per bronze row: episode, provenance and the number of records of each kind."""
    return bronze.select(
        "episode_id", "source_path", "source_sha256", "source_bytes",
        F.size("players").cast("bigint").alias("player_count"),
        F.size("actions").cast("bigint").alias("action_count"),
        F.size("events").cast("bigint").alias("event_count"))
