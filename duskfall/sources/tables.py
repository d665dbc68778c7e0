"""Record tables stored as one Parquet dataset per table in a folder.

A folder holds ``game_episodes``, ``game_players``, ``game_actions``,
``game_events`` and the raw listing ``game_files`` (``<name>.parquet``).
Only the columns a job selects are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = ("episodes", "players", "actions", "events")


class GameTables:
    """Lazily opened record tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/game_{name}.parquet")

    def episodes(self) -> DataFrame:
        return self.table("episodes")

    def players(self) -> DataFrame:
        return self.table("players")

    def actions(self) -> DataFrame:
        return self.table("actions")

    def events(self) -> DataFrame:
        return self.table("events")

    def files(self) -> DataFrame:
        """The raw file listing: path, modification_time, length, content."""
        return self.table("files")


def qualified_name(namespace: str, name: str) -> str:
    """``name`` in a two-part ``catalog.schema`` namespace, every identifier back-quoted, so that
    names are never spliced into SQL text. Any other namespace shape is rejected."""
    parts = namespace.split(".")
    if len(parts) != 2 or not all(parts):
        raise ValueError(f"namespace must look like catalog.schema, got {namespace!r}")
    return ".".join("`" + part.replace("`", "``") + "`" for part in [*parts, name])


def read_layer(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan the table or view ``name`` of a ``catalog.schema`` namespace."""
    return spark.read.table(qualified_name(namespace, name))
