"""Bronze to the four record tables.

Identical contents under several paths collapse to the smallest path. After
that, an episode claimed by two distinct contents (even ones differing only in
white space) blocks the rebuild until one is removed and a full refresh runs.
Event times are parsed and must be valid wherever text is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskfall.functions.times import parse_event_time
from duskfall.operators.expectations import Rule, enforce
from duskfall.plans.performance import flag_alive_winner
from duskfall.plans.reports import time_rule

RECORD_NAMES = ("episodes", "players", "actions", "events")


def surplus_files(bronze: DataFrame) -> DataFrame:
    """The files whose rows must not all stay: ``source_sha256``, ``source_path`` and ``is_kept``.

    Those are the copies under larger paths, and kept files that bronze holds more than once. Only
    hashes, paths and episode ids are read and shuffled. Fails on conflicting contents.
    """
    files = bronze.groupBy("source_sha256", "source_path").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("episode_id").alias("episode_id"))
    contents = files.groupBy("source_sha256").agg(
        F.min("source_path").alias("kept_path"), F.any_value("episode_id").alias("episode_id"))
    counted = contents.withColumn(
        "sources", F.count(F.lit(1)).over(Window.partitionBy("episode_id")))
    checked = enforce(counted, [Rule("one_source_per_episode", F.col("sources") == 1)])
    is_kept = F.col("source_path") == F.col("kept_path")
    return (files.select("source_sha256", "source_path", "n")
            .join(checked.select("source_sha256", "kept_path"), "source_sha256")
            .where(~is_kept | (F.col("n") > 1))
            .select("source_sha256", "source_path", is_kept.alias("is_kept")))


def unique_contents(bronze: DataFrame, surplus: DataFrame | None = None) -> DataFrame:
    """Bronze rows with identical content collapsed to the smallest path, checked for conflicts.

    Copies are few, so they are taken out by their names and the record arrays stay where they are.
    ``surplus`` is the stored result of ``surplus_files``, if several tables share it.
    """
    surplus = surplus_files(bronze) if surplus is None else surplus
    file = ["source_sha256", "source_path"]
    once = bronze.join(surplus, file, "left_anti")
    repeated = bronze.join(surplus.where("is_kept"), file, "left_semi").dropDuplicates(file)
    return once.unionByName(repeated)


def record_tables(bronze: DataFrame, surplus: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four record tables, each expanded from its array of the checked bronze rows."""
    unique = unique_contents(bronze, surplus)

    def expand(name: str) -> DataFrame:
        return unique.select(F.inline(name))

    events = expand("events").withColumn("created_at", parse_event_time(F.col("created_at_raw")))
    return {
        "episodes": expand("episodes"),
        "players": flag_alive_winner(expand("players")),
        "actions": expand("actions"),
        "events": enforce(events, [time_rule()]),
    }
