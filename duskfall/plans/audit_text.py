"""The full text behind stored actions, read back from the archived episode files.

Action records hold pointers in place of prompts and completions. Each file is parsed once for all
pointers into it, and only its actions go through the shuffle, not the rest of the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.plans.documents import decode_in_jvm

_ACTIONS = "try_variant_get(doc, '$.steps', 'array<array<struct<action: variant>>>')"


def _text_at(pointer: str, key: str) -> str:
    """SQL for the text at ``/steps/<step>/<seat>/action/kwargs/<key>``."""
    place = lambda part: f"CAST(split_part({pointer}, '/', {part}) AS INT)"
    return (f"CASE WHEN {pointer} IS NOT NULL THEN variant_get(get(get(found_actions, {place(3)}), "
            f"{place(4)}).action, '$.kwargs.{key}', 'string') END")


def recover_audit_text(actions: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per action with a pointer: ``raw_prompt`` and ``raw_completion`` as its source file
    has them, and ``source_status``: 'ok', 'missing' without such a file in ``archive`` (a file
    listing), or 'changed' if the file is not the recorded one any more."""
    pointers = ["raw_prompt_pointer", "raw_completion_pointer"]
    wanted = (actions.where(F.coalesce(*pointers).isNotNull())
              .groupBy("source_path", "source_sha256").agg(F.collect_list(F.struct(
                  "episode_id", "step_index", "seat_index", *pointers)).alias("wanted")))
    files = decode_in_jvm(archive).select(
        "source_path", F.col("source_sha256").alias("found_sha256"),
        F.expr(_ACTIONS).alias("found_actions"))
    status = (F.when(F.col("found_sha256").isNull(), "missing")
              .when(F.col("found_sha256") != F.col("source_sha256"), "changed").otherwise("ok"))
    read = wanted.join(files, "source_path", "left").withColumn("source_status", status)
    return read.select(F.inline(F.expr(f"""transform(wanted, w -> named_struct(
        'episode_id', w.episode_id, 'step_index', w.step_index, 'seat_index', w.seat_index,
        'source_path', source_path, 'source_status', source_status,
        'raw_prompt', IF(source_status = 'ok',
                         {_text_at("w.raw_prompt_pointer", "raw_prompt")}, NULL),
        'raw_completion', IF(source_status = 'ok',
                             {_text_at("w.raw_completion_pointer", "raw_completion")}, NULL)))""")))
