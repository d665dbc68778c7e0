"""Query entry points over a folder of record tables.

Each function takes a SparkSession and the folder holding the ``game_*``
Parquet tables and returns a lazy DataFrame. They only wire tables to the
plans; the logic lives in ``duskfall.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from duskfall.sources.tables import GameTables


# --- checked base and cohorts ------------------------------------------------


# --- performance tables -------------------------------------------------------


# --- timeline -----------------------------------------------------------------


# --- reports --------------------------------------------------------------------

def _record_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = GameTables(spark, folder)
    return {"episodes": t.episodes(), "players": t.players(), "actions": t.actions(),
            "events": t.events()}


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.dataset_counts(_record_tables(spark, folder))


def episode_summary(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.episode_summary(t.episodes(), t.players(), t.actions(), t.events())


def duplicate_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.duplicate_record_keys(_record_tables(spark, folder))


def action_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.action_type_counts(GameTables(spark, folder).actions())


def failed_actions(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.failed_actions(GameTables(spark, folder).actions())


def orphan_actions(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.orphan_actions(t.actions(), t.players())


def public_transcript(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.public_transcript(GameTables(spark, folder).events())


def vote_records(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.vote_records(GameTables(spark, folder).events())


def vote_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.vote_target_counts(reports.vote_records(GameTables(spark, folder).events()))


def check_initial_roles(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.check_initial_roles(t.events(), t.players())


def usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.usage_totals(GameTables(spark, folder).actions())


def failed_action_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.failed_action_rate_by_model(t.actions(), t.players())


def token_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.token_usage_quantiles(t.actions(), t.players())


def village_vote_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.village_vote_accuracy(reports.vote_records(t.events()), t.players())


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.parse_event_times(GameTables(spark, folder).events())


def episode_time_span(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    return reports.episode_time_span(reports.parse_event_times(GameTables(spark, folder).events()))


def record_expectations(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.record_expectations(t.episodes(), t.players(), t.events())


# --- raw episode files -----------------------------------------------------------

def _listing(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.sources.files import from_listing, spread_files
    return spread_files(from_listing(GameTables(spark, folder).files()),
                        spark.sparkContext.defaultParallelism)


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import normalize
    return normalize(_listing(spark, folder))


def file_provenance(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.sources.files import file_provenance as provenance
    return provenance(_listing(spark, folder))


def decode_episode_files(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import decode_report
    return decode_report(_listing(spark, folder))


def validate_episode_files(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import validation_report
    return validation_report(_normalized(spark, folder))


def resolve_seats(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import resolve_seats as seats
    return seats(_normalized(spark, folder))


def extract_episode_rows(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import episode_rows
    return episode_rows(_normalized(spark, folder))


def extract_player_rows(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import player_rows
    return player_rows(_normalized(spark, folder))


def extract_action_rows(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import action_rows
    return action_rows(_normalized(spark, folder))


def extract_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import event_rows
    return event_rows(_normalized(spark, folder))


def compact_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import compacted_payloads
    return compacted_payloads(_normalized(spark, folder))


def payload_compaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import payload_compaction_summary as summary
    return summary(_normalized(spark, folder))


def dedupe_files_by_content(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import dedupe_by_content
    return dedupe_by_content(_normalized(spark, folder))


def episode_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import dedupe_by_content, source_conflicts
    return source_conflicts(dedupe_by_content(_normalized(spark, folder)))


def file_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans.documents import file_status_summary as summary
    return summary(_listing(spark, folder))


# --- published layers ------------------------------------------------------------

def _run_folder(spark: SparkSession, kind: str) -> str:
    import uuid

    from duskfall.session import shared_scratch
    return f"{shared_scratch(spark)}/duskfall-{kind}-{uuid.uuid4().hex}"


def seer_inspection_yield(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import reports
    t = GameTables(spark, folder)
    return reports.seer_inspection_yield(t.actions(), t.players())


def payload_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from duskfall.plans import payload_fields
    t = GameTables(spark, folder)
    return payload_fields.payload_field_inventory(
        payload_fields.stored_payloads(t.episodes(), t.actions(), t.events()))


def recover_audit_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the clean listing, then look its action records' texts up in the same files."""
    from duskfall.plans.audit_text import recover_audit_text as recover
    from duskfall.plans.records import record_tables
    from duskfall.sources.files import from_listing, spread_files
    from duskfall.streaming.ingest import bronze_rows
    files = spread_files(from_listing(GameTables(spark, folder).table("files_clean")),
                         spark.sparkContext.defaultParallelism)
    bronze = _run_folder(spark, "bronze")
    bronze_rows(files).write.parquet(bronze)
    return recover(record_tables(spark.read.parquet(bronze))["actions"], files)
