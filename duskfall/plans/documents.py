"""Episode documents to records, as stateless Spark expressions over a file table.

Each file is decoded and parsed once into a VARIANT. Validation and
extraction then run inside the row with higher-order functions (no shuffle,
so the same plan serves batch reads and the append stream), producing one
*normalized* row per file:

* ``decode_status`` and ``status`` (``'ok'`` or the first broken rule),
* the four record arrays ``episodes``, ``players``, ``actions``, ``events``
  for accepted files, shaped like the record tables.

Seats, roles and teams come from each seat's own observations, never from the
configured names; the roster order is irrelevant. Only event payloads with
audit keys nested below their top level reach Python (see ``jsontext``).

Rules, checked in this order (the first broken one is the status):
decode problems, unsupported_schema_version, bad_episode_id, missing_field,
empty, seat_count, identity_changed, duplicate_roster_id, unresolved_seat,
reward_count, player_mismatch, bad_action, batch_count, bad_event,
initial_role_mismatch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.functions import jsontext as J
from duskfall.functions.times import parse_event_time
from duskfall.sources.files import episode_files, is_episode_file, with_provenance

# Event names of per-action telemetry whose ``dict`` copies lose their description.
TELEMETRY_EVENTS = ("discussion", "vote_action", "eliminate_proposal_action", "heal_action",
                    "inspect_action", "no_op_action")

# Validation rules in the order they are reported.
RULES = (
    "unsupported_schema_version", "bad_episode_id", "missing_field", "empty", "seat_count",
    "identity_changed", "duplicate_roster_id", "unresolved_seat", "reward_count",
    "player_mismatch", "bad_action", "batch_count", "bad_event", "initial_role_mismatch",
)

# Status of a file that is valid JSON but holds a key or number too long for Spark's parser, or is
# nested too deeply or too large for it as a whole. Strings may have any length.
PARSER_LIMIT = "parser_limit"

_INTS = J._sql_list(J.INTEGER_VARIANT_TYPES)

# Step records keep only what normalization reads; observation history is never copied.
_RECORD_TYPE = ("array<array<struct<observation: struct<raw_observation: "
                "struct<player_id: string, role: string, team: string>>, action: variant>>>")

E = F.expr


def decode_in_jvm(files: DataFrame) -> DataFrame:
    """Provenance, BOM flag and strict parse of each read file, all in the JVM.

    ``_decode_jvm`` is 'ok' or 'not_utf8' when the JVM can tell, and null for the rare
    file that is valid UTF-8 but not strict JSON; only such files keep their bytes, in
    ``_reject_body``, for ``name_decode_problems`` to classify later on a slim row.
    """
    f = with_provenance(files)
    body = J.without_bom(F.col("content"))
    f = f.select("*", J.has_bom(F.col("content")).alias("has_bom"), body.alias("_body"))
    f = f.drop("content").select("*", F.col("_body").cast("string").alias("_text"))
    f = f.select("*", E("is_valid_utf8(_text)").alias("_utf8"),
                 E(J.wrapped_parse_sql("_text", "source_sha256")).alias("_wrapped"))
    f = (f.select("*", E(J.unwrap_sql("_wrapped", "source_sha256")).alias("doc"))
          .drop("_wrapped", "_text"))
    jvm = (F.when(~F.col("_utf8"), F.lit("not_utf8"))
            .when(F.col("doc").isNotNull(), F.lit(J.DECODE_OK)))
    rejected = F.when(F.col("_utf8") & F.col("doc").isNull(), F.col("_body"))
    return f.select("*", jvm.alias("_decode_jvm"), rejected.alias("_reject_body")).drop(
        "_body", "_utf8")


def _problem_name() -> F.Column:
    named = J.classify_json_bytes(F.col("_reject_body"))
    return F.when(named.isin(J.DECODE_OK, *J.DECODE_PROBLEMS), named).otherwise(
        F.lit("malformed"))


def name_decode_problems(df: DataFrame) -> DataFrame:
    """Add ``decode_status``, naming the problem of files the JVM rejected."""
    named = df.select("*", _problem_name().alias("_named"))
    return named.withColumn("decode_status", F.coalesce("_decode_jvm", "_named")).drop(
        "_named", "_reject_body", "_decode_jvm")


def decode(files: DataFrame) -> DataFrame:
    """Provenance, BOM flag, strict parse and ``decode_status`` of each read file."""
    return name_decode_problems(decode_in_jvm(files))


def _parts(decoded: DataFrame) -> DataFrame:
    """Typed pieces of each document, each extracted once."""
    return decoded.select(
        "*",
        E("variant_get(doc, '$.info.GAME_END')").alias("_end"),
        E(f"try_variant_get(doc, '$.steps', '{_RECORD_TYPE}')").alias("_records"),
        E("try_variant_get(doc, '$.info.GAME_END.all_players', 'array<variant>')").alias("_roster"),
        E("try_variant_get(doc, '$.rewards', 'array<double>')").alias("_rewards"),
        E("try_variant_get(doc, '$.info.MODERATOR_OBSERVATION', 'array<array<variant>>')")
        .alias("_batches"),
        E(f"schema_of_variant(variant_get(doc, '$.info.EpisodeId')) IN ({_INTS})").alias("_id_ok"),
    ).select(
        "*",
        E("CASE WHEN _id_ok THEN variant_get(doc, '$.info.EpisodeId', 'bigint') END")
        .alias("episode_id"),
        E("""filter(flatten(transform(_records, (b, i) -> transform(b, (r, j) ->
               named_struct('seat', CAST(j AS BIGINT), 'o', r.observation.raw_observation)))),
             x -> x.o IS NOT NULL)""").alias("_obs"),
        E("transform(_roster, p -> variant_get(p, '$.id', 'string'))").alias("_ids"),
        E("try_variant_get(_end, '$.all_players_and_role', 'map<string,string>')").alias("_apr"),
        E("try_variant_get(_end, '$.scores', 'map<string,double>')").alias("_scores"),
    ).select(
        "*",
        E("array_distinct(transform(_obs, x -> named_struct('seat', x.seat, 'pid', x.o.player_id)))")
        .alias("_seats"),
        E("""array_distinct(transform(_obs, x -> named_struct('pid', x.o.player_id,
               'role', x.o.role, 'team', x.o.team)))""").alias("_idents"),
        E("""flatten(transform(_batches, (b, i) -> transform(b, (w, j) -> named_struct(
               'batch', CAST(i AS BIGINT), 'entry', CAST(j AS BIGINT), 'w', w))))""")
        .alias("_wrappers"),
    )


_SEAT_OF = "try_element_at(filter(_seats, s -> s.pid = {pid}), 1).seat"
_PID_AT = "try_element_at(filter(_seats, s -> s.seat = {seat}), 1).pid"
_IDENT_OF = "try_element_at(filter(_idents, d -> d.pid = {pid}), 1)"


def _events(parts: DataFrame) -> DataFrame:
    """Strictly decode each moderator entry once (inside the row)."""
    text = "variant_get(x.w, '$.json_str', 'string')"
    wrapped = f"""transform(_wrappers, x -> named_struct(
        'batch', x.batch, 'entry', x.entry,
        'has_type', variant_get(x.w, '$.data_type') IS NOT NULL,
        'data_type', variant_get(x.w, '$.data_type', 'string'),
        'is_text', schema_of_variant(variant_get(x.w, '$.json_str')) = 'STRING',
        'nonce', concat('e', CAST(xxhash64({text}) AS STRING)),
        'wrapped', {J.wrapped_parse_sql(text, "concat('e', CAST(xxhash64(" + text + ") AS STRING))")}))"""
    parsed = f"""transform(_wrapped_evs, y -> named_struct(
        'batch', y.batch, 'entry', y.entry, 'has_type', y.has_type, 'data_type', y.data_type,
        'is_text', y.is_text, 'ev', {J.unwrap_sql("y.wrapped", "y.nonce")}))"""
    return (parts.select("*", E(wrapped).alias("_wrapped_evs"))
                 .select("*", E(parsed).alias("_evs")).drop("_wrapped_evs"))


def _rule_columns() -> dict[str, str]:
    """SQL predicate per rule that is true when the rule is *broken*."""
    seat_of = _SEAT_OF.format(pid="p_id")
    ident_of = _IDENT_OF.format(pid="p_id")
    start_ident = _IDENT_OF.format(pid="variant_get(e.ev, '$.data.player_id', 'string')")
    return {
        "unsupported_schema_version":
            f"NOT coalesce(schema_of_variant(variant_get(doc, '$.schema_version')) IN ({_INTS}) "
            "AND variant_get(doc, '$.schema_version', 'bigint') = 1, false)",
        "bad_episode_id": "NOT coalesce(_id_ok, false)",
        "missing_field": " OR ".join(
            f"variant_get(doc, '{p}') IS NULL" for p in (
                "$.configuration", "$.steps", "$.rewards", "$.info.GAME_END",
                "$.info.GAME_END.all_players", "$.info.GAME_END.winner_team",
                "$.info.GAME_END.last_day", "$.info.GAME_END.last_phase",
                "$.info.MODERATOR_OBSERVATION")),
        "empty": "NOT coalesce(size(_records) > 0 AND size(_roster) > 0, false)",
        "seat_count": "NOT forall(_records, b -> b IS NOT NULL AND size(b) = size(_roster))",
        "identity_changed":
            "size(_seats) <> size(array_distinct(transform(_obs, x -> x.seat))) "
            "OR size(_idents) <> size(array_distinct(transform(_obs, x -> x.o.player_id)))",
        "duplicate_roster_id": "size(array_distinct(_ids)) <> size(_ids)",
        "unresolved_seat":
            "size(_seats) <> size(_roster) "
            "OR size(array_except(transform(_seats, s -> s.pid), _ids)) > 0 "
            "OR size(array_except(_ids, transform(_seats, s -> s.pid))) > 0",
        "reward_count": "NOT coalesce(size(_rewards) = size(_roster), false)",
        "player_mismatch": f"""NOT forall(transform(_roster, p -> named_struct(
                'id', variant_get(p, '$.id', 'string'),
                'agent_id', variant_get(p, '$.agent.id', 'string'),
                'agent_role', variant_get(p, '$.agent.role', 'string'))), q -> (
              (q.id) IS NOT NULL AND
              {_IDENT_OF.format(pid='q.id')} IS NOT NULL AND
              q.agent_id <=> q.id AND
              q.agent_role <=> {_IDENT_OF.format(pid='q.id')}.role AND
              element_at(_apr, q.id) <=> {_IDENT_OF.format(pid='q.id')}.role AND
              coalesce(map_contains_key(_scores, q.id), false) AND
              element_at(_scores, q.id) <=>
                       try_element_at(_rewards, CAST({_SEAT_OF.format(pid='q.id')} AS INT) + 1)))""",
        "bad_action": f"""exists(flatten(transform(_records, (b, i) -> transform(b, (r, j) ->
              named_struct('seat', CAST(j AS BIGINT), 'a', r.action)))), x ->
              x.a IS NOT NULL AND NOT is_variant_null(x.a) AND schema_of_variant(x.a) <> 'OBJECT<>'
              AND NOT coalesce(schema_of_variant(x.a) LIKE 'OBJECT%'
                  AND schema_of_variant(variant_get(x.a, '$.action_type')) = 'STRING'
                  AND variant_get(x.a, '$.action_type', 'string') <> ''
                  AND variant_get(x.a, '$.kwargs.actor_id', 'string') = {_PID_AT.format(seat='x.seat')},
                  false))""",
        "batch_count": "NOT coalesce(size(_batches) = size(_records), false)",
        "bad_event": """NOT forall(_batches, b -> b IS NOT NULL) OR exists(_evs, e ->
              NOT coalesce(e.has_type AND e.is_text AND e.ev IS NOT NULL
                  AND schema_of_variant(e.ev) LIKE 'OBJECT%'
                  AND variant_get(e.ev, '$.event_name') IS NOT NULL, false))""",
        "initial_role_mismatch": f"""exists(_evs, e ->
              variant_get(e.ev, '$.event_name', 'string') = 'game_start' AND NOT coalesce(
                {start_ident} IS NOT NULL
                AND {start_ident}.role <=> variant_get(e.ev, '$.data.role', 'string')
                AND {start_ident}.team <=> variant_get(e.ev, '$.data.team', 'string'), false))""",
    }


def validate(decoded: DataFrame) -> DataFrame:
    """Add ``status``: 'ok' or the first broken rule (decode problems first).

    Accepts ``decode_in_jvm`` output, where a file still to be classified has a null
    status (filled from its decode problem later), or fully decoded files.
    """
    parts = _events(_parts(decoded))
    rules = _rule_columns()
    decoded_as = "_decode_jvm" if "_decode_jvm" in decoded.columns else "decode_status"
    status = (F.when(F.col(decoded_as).isNull(), F.lit(None).cast("string"))
               .when(F.col(decoded_as) != J.DECODE_OK, F.col(decoded_as)))
    for name in RULES:
        status = status.when(F.coalesce(E(rules[name]), F.lit(True)), F.lit(name))
    return parts.withColumn("status", status.otherwise(F.lit("ok")))


# --- extraction --------------------------------------------------------------

def _canonical(v: str) -> str:
    return f"to_json({v})"


EPISODE_STRUCT = f"""array(named_struct(
    'episode_id', episode_id,
    'uuid', variant_get(doc, '$.id', 'string'),
    'name', variant_get(doc, '$.name', 'string'),
    'title', variant_get(doc, '$.title', 'string'),
    'game_version', variant_get(doc, '$.version', 'string'),
    'module_version', variant_get(doc, '$.module_version', 'string'),
    'schema_version', variant_get(doc, '$.schema_version', 'bigint'),
    'seed', try_variant_get(doc, '$.configuration.seed', 'bigint'),
    'configuration_json', {_canonical("variant_get(doc, '$.configuration')")},
    'winner_team', variant_get(_end, '$.winner_team', 'string'),
    'final_day', try_variant_get(_end, '$.last_day', 'bigint'),
    'final_phase', variant_get(_end, '$.last_phase', 'string'),
    'terminated_with_agent_error', try_variant_get(_end, '$.terminated_with_agent_error', 'boolean'),
    'source_path', source_path,
    'source_sha256', source_sha256,
    'source_bytes', source_bytes))"""

PLAYER_STRUCTS = f"""transform(_roster, p -> named_struct(
    'episode_id', episode_id,
    'player_id', variant_get(p, '$.id', 'string'),
    'seat_index', {_SEAT_OF.format(pid="variant_get(p, '$.id', 'string')")},
    'model_name', variant_get(p, '$.agent.display_name', 'string'),
    'role', {_IDENT_OF.format(pid="variant_get(p, '$.id', 'string')")}.role,
    'team', {_IDENT_OF.format(pid="variant_get(p, '$.id', 'string')")}.team,
    'role_params_json', coalesce({_canonical("variant_get(p, '$.agent.role_params')")}, '{{}}'),
    'is_alive_final', try_variant_get(p, '$.alive', 'boolean'),
    'eliminated_during_day', try_variant_get(p, '$.eliminated_during_day', 'bigint'),
    'eliminated_during_phase', variant_get(p, '$.eliminated_during_phase', 'string'),
    'score', element_at(_scores, variant_get(p, '$.id', 'string')),
    'is_winner', coalesce(array_contains(
        try_variant_get(_end, '$.winner_ids', 'array<string>'),
        variant_get(p, '$.id', 'string')), false)))"""

_POINTER = ("CASE WHEN variant_get(x.a, '$.kwargs.{key}') IS NOT NULL THEN concat('/steps/', "
            "x.step, '/', x.seat, '/action/kwargs/{key}') END")

ACTION_STRUCTS = f"""transform(filter(flatten(transform(_records, (b, i) -> transform(b, (r, j) ->
      named_struct('step', CAST(i AS BIGINT), 'seat', CAST(j AS BIGINT), 'a', r.action)))),
    x -> x.a IS NOT NULL AND NOT is_variant_null(x.a) AND schema_of_variant(x.a) <> 'OBJECT<>'),
  x -> named_struct(
    'episode_id', episode_id,
    'step_index', x.step,
    'seat_index', x.seat,
    'actor_id', variant_get(x.a, '$.kwargs.actor_id', 'string'),
    'action_type', variant_get(x.a, '$.action_type', 'string'),
    'day', try_variant_get(x.a, '$.kwargs.day', 'bigint'),
    'phase', variant_get(x.a, '$.kwargs.phase', 'string'),
    'target_id', variant_get(x.a, '$.kwargs.target_id', 'string'),
    'message', variant_get(x.a, '$.kwargs.message', 'string'),
    'reasoning', variant_get(x.a, '$.kwargs.reasoning', 'string'),
    'perceived_threat_level', variant_get(x.a, '$.kwargs.perceived_threat_level', 'string'),
    'prompt_tokens', try_variant_get(x.a, '$.kwargs.prompt_tokens', 'bigint'),
    'completion_tokens', try_variant_get(x.a, '$.kwargs.completion_tokens', 'bigint'),
    'reported_cost', try_variant_get(x.a, '$.kwargs.cost', 'double'),
    'error', variant_get(x.a, '$.kwargs.error', 'string'),
    'kwargs_json', to_json(to_variant_object(map_filter(
        try_variant_get(x.a, '$.kwargs', 'map<string,variant>'),
        (kk, kv) -> kk NOT IN ('raw_prompt', 'raw_completion')))),
    'source_path', source_path,
    'source_sha256', source_sha256,
    'raw_prompt_pointer', {_POINTER.format(key='raw_prompt')},
    'raw_completion_pointer', {_POINTER.format(key='raw_completion')}))"""


def _event_stage_sql() -> str:
    """Per entry: fields, canonical raw data, description rule and the JVM compaction."""
    m = "try_variant_get(variant_get(e.ev, '$.data'), '$', 'map<string,variant>')"
    raw = ("CASE WHEN variant_get(e.ev, '$.data') IS NULL THEN 'null' "
           "ELSE to_json(variant_get(e.ev, '$.data')) END")
    return f"""transform(_evs, e -> named_struct(
    'batch_index', e.batch, 'entry_index', e.entry, 'data_type', e.data_type,
    'event_name', variant_get(e.ev, '$.event_name', 'string'),
    'source', variant_get(e.ev, '$.source', 'string'),
    'created_at_raw', variant_get(e.ev, '$.created_at', 'string'),
    'day', try_variant_get(e.ev, '$.day', 'bigint'),
    'phase', variant_get(e.ev, '$.phase', 'string'),
    'detailed_phase', variant_get(e.ev, '$.detailed_phase', 'string'),
    'public', try_variant_get(e.ev, '$.public', 'boolean'),
    'visible_to', try_variant_get(e.ev, '$.visible_to', 'array<string>'),
    'visible_in_ui', try_variant_get(e.ev, '$.visible_in_ui', 'boolean'),
    'raw_description', variant_get(e.ev, '$.description', 'string'),
    'telemetry', (e.data_type = 'dict'
                  AND variant_get(e.ev, '$.event_name', 'string') IN ({J._sql_list(TELEMETRY_EVENTS)}))
                 OR variant_get(e.ev, '$.data.raw_prompt') IS NOT NULL
                 OR variant_get(e.ev, '$.data.raw_completion') IS NOT NULL,
    'raw_json', {raw},
    'map', CASE WHEN ({raw}) RLIKE '{J.REMOVABLE_KEY_IN_TEXT}' THEN {m} END,
    'scan', ({raw}) RLIKE '{J.REMOVABLE_KEY_IN_TEXT}'))"""


def _event_compact_sql() -> str:
    deep = f"(s.scan AND (s.map IS NULL OR {J.nested_removable_sql('s.map')}))"
    return f"""transform(_ev_stage, s -> named_struct(
    's', s,
    'deep', {deep},
    'jvm', CASE WHEN NOT s.scan THEN s.raw_json
                WHEN {deep} THEN NULL
                ELSE {J.top_level_compaction_sql('s.map')} END))"""


def normalize(files: DataFrame) -> DataFrame:
    """One normalized row per read file: provenance, statuses and the four record arrays.

    Episode, player and action arrays are built first and the parsed document is
    dropped, so the rows buffered around the Python compaction stage stay small.
    """
    v = validate(decode_in_jvm(episode_files(files)))
    ok = F.col("status") == "ok"
    seat_map = E("""transform(array_sort(_seats), s -> named_struct('seat_index', s.seat,
        'player_id', s.pid, 'role', """ + _IDENT_OF.format(pid="s.pid") + """.role,
        'team', """ + _IDENT_OF.format(pid="s.pid") + """.team))""")
    built = v.select(
        "path", "modification_time", "length", "source_path", "source_sha256", "source_bytes",
        "has_bom", "_decode_jvm", "_reject_body", "status", "episode_id",
        F.when(ok, E(EPISODE_STRUCT)).alias("episodes"),
        F.when(ok, E(PLAYER_STRUCTS)).alias("players"),
        F.when(ok, E(ACTION_STRUCTS)).alias("actions"),
        F.when(ok, seat_map).alias("_seat_map"),
        F.when(ok, E(_event_stage_sql())).alias("_ev_stage"))
    staged = built.select("*", E(_event_compact_sql()).alias("_ev_c")).drop("_ev_stage")
    slow_in = E("transform(_ev_c, c -> CASE WHEN c.deep THEN c.s.raw_json END)")
    # Both Python helpers run in one Arrow stage over rows that no longer hold the document.
    staged = staged.select("*", J.compact_json_arrays(slow_in).alias("_ev_py"),
                           _problem_name().alias("_named"))
    staged = (staged.withColumn("decode_status", F.coalesce("_decode_jvm", "_named"))
                    .withColumn("status", F.coalesce(
                        "status", F.when(F.col("decode_status") == J.DECODE_OK, PARSER_LIMIT)
                        .otherwise(F.col("decode_status")))))
    events = E("""zip_with(_ev_c, _ev_py, (c, py) -> named_struct(
        'episode_id', episode_id,
        'batch_index', c.s.batch_index, 'entry_index', c.s.entry_index,
        'data_type', c.s.data_type, 'event_name', c.s.event_name, 'source', c.s.source,
        'created_at_raw', c.s.created_at_raw, 'day', c.s.day, 'phase', c.s.phase,
        'detailed_phase', c.s.detailed_phase, 'public', c.s.public,
        'visible_to', c.s.visible_to, 'visible_in_ui', c.s.visible_in_ui,
        'description', CASE WHEN c.s.telemetry THEN NULL ELSE c.s.raw_description END,
        'data_json', coalesce(py, c.jvm)))""")
    stats = E("""named_struct(
        'raw_data_bytes', aggregate(_ev_c, 0L, (acc, c) -> acc + octet_length(c.s.raw_json)),
        'descriptions_cleared', size(filter(_ev_c, c -> c.s.telemetry AND c.s.raw_description IS NOT NULL)))""")
    return staged.select(
        "path", "modification_time", "length", "source_path", "source_sha256", "source_bytes",
        "has_bom", "decode_status", "status", "episode_id", "episodes", "players", "actions",
        events.alias("events"), F.when(F.col("_ev_c").isNotNull(), stats).alias("_payload_stats"),
        "_seat_map")


# --- per-file reports and record rows -------------------------------------------
#
# Rejected files carry null arrays. Rows are expanded with the *outer* generators and
# the padding row dropped by a filter on a generated field (episode_id is never null in
# an accepted file). A filter on ``status``, or the size filter Spark infers in front of
# a plain explode/inline, would be pushed down through the projections and re-evaluate
# the whole validation inside its condition.

def _expand(df: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """One row per element of ``array_col`` (struct fields become columns)."""
    return (df.select(*keep, F.inline_outer(array_col))
              .where(F.col("episode_id").isNotNull()))


def _optional_row(df: DataFrame, col: F.Column) -> DataFrame:
    """One row from a struct column that has ``episode_id``; none when it is null."""
    return (df.select(F.inline_outer(F.when(col.isNotNull(), F.array(col))))
              .where(F.col("episode_id").isNotNull()))


def decode_report(files: DataFrame) -> DataFrame:
    return decode(episode_files(files)).select("source_path", "has_bom", "decode_status")


def validation_report(normalized: DataFrame) -> DataFrame:
    return normalized.select("source_path", "episode_id", "status")


def resolve_seats(normalized: DataFrame) -> DataFrame:
    return (normalized.select("source_path", "episode_id",
                              F.explode_outer("_seat_map").alias("s"))
            .where(F.col("s").isNotNull())
            .select("source_path", "episode_id", "s.seat_index", "s.player_id", "s.role",
                    "s.team"))


def episode_rows(normalized: DataFrame) -> DataFrame:
    rows = _expand(normalized, "episodes")
    return rows.select("source_path", "episode_id", "uuid", "name", "title", "game_version",
                       "module_version", "schema_version", "seed", "configuration_json",
                       "winner_team", "final_day", "final_phase", "terminated_with_agent_error",
                       "source_sha256", "source_bytes")


def player_rows(normalized: DataFrame) -> DataFrame:
    rows = _expand(normalized, "players", "source_path")
    return rows.withColumn(
        "is_alive_winner",
        F.coalesce(F.col("is_alive_final") & F.col("is_winner"), F.lit(False)))


def action_rows(normalized: DataFrame) -> DataFrame:
    return _expand(normalized, "actions").select(
        "source_path", "episode_id", "step_index", "seat_index", "actor_id", "action_type", "day",
        "phase", "target_id", "message", "reasoning", "perceived_threat_level", "prompt_tokens",
        "completion_tokens", "reported_cost", "error", "kwargs_json", "source_sha256",
        "raw_prompt_pointer", "raw_completion_pointer")


def event_rows(normalized: DataFrame) -> DataFrame:
    rows = _expand(normalized, "events", "source_path")
    return rows.withColumn("created_at", parse_event_time(F.col("created_at_raw")))


def compacted_payloads(normalized: DataFrame) -> DataFrame:
    return (_expand(normalized, "events", "source_path")
            .select("source_path", "episode_id", "batch_index", "entry_index",
                    F.col("data_json").alias("compact_json")))


def payload_compaction_summary(normalized: DataFrame) -> DataFrame:
    summary = F.when(F.col("events").isNotNull(), F.struct(
        F.col("source_path"), F.col("episode_id"),
        F.size("events").cast("bigint").alias("events"),
        F.col("_payload_stats.raw_data_bytes").cast("bigint").alias("raw_data_bytes"),
        E("aggregate(events, 0L, (acc, e) -> acc + octet_length(e.data_json))")
        .cast("bigint").alias("compact_data_bytes"),
        F.col("_payload_stats.descriptions_cleared").cast("bigint")
        .alias("descriptions_cleared")))
    return _optional_row(normalized, summary)


def ingest_summary(normalized: DataFrame) -> DataFrame:
    return normalized.select(
        "episode_id", "source_path", "source_sha256", "source_bytes",
        F.size("players").cast("bigint").alias("player_count"),
        F.size("actions").cast("bigint").alias("action_count"),
        F.size("events").cast("bigint").alias("event_count"))


# --- content de-duplication --------------------------------------------------------

def accepted_contents(normalized: DataFrame) -> DataFrame:
    """(source_sha256, source_path, episode_id) of each accepted file."""
    row = F.when(F.col("episodes").isNotNull(),
                 F.struct("source_sha256", "source_path", "episode_id"))
    return _optional_row(normalized, row)


def dedupe_by_content(normalized: DataFrame) -> DataFrame:
    """One row per distinct accepted content: smallest path, episode and number of copies."""
    return accepted_contents(normalized).groupBy("source_sha256").agg(
        F.min("source_path").alias("kept_path"),
        F.any_value("episode_id").alias("episode_id"),
        F.count(F.lit(1)).alias("copies"))


def source_conflicts(contents: DataFrame) -> DataFrame:
    """Episodes claimed by two or more distinct contents (blocks the record rebuild)."""
    return (contents.groupBy("episode_id")
            .agg(F.count(F.lit(1)).alias("contents"),
                 F.sort_array(F.collect_list("kept_path")).alias("kept_paths"))
            .where(F.col("contents") >= 2))


def file_status_summary(listing: DataFrame) -> DataFrame:
    """Landing-folder triage: files, bytes, episodes and duplicate copies per status.

    Equal contents are summed up first, so thousands of copies or empty files are one row each
    before anything is shuffled by status.
    """
    read = normalize(listing).select("status", "source_sha256", "length", "episode_id")
    is_read = F.coalesce(is_episode_file(F.col("path"), F.col("length")), F.lit(False))
    skipped = listing.where(~is_read).select(
        F.lit("skipped").alias("status"), F.sha2("content", 256).alias("source_sha256"), "length",
        F.lit(None).cast("bigint").alias("episode_id"))
    contents = read.unionByName(skipped).groupBy("status", "source_sha256").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
        F.any_value("episode_id").alias("episode_id"))
    return contents.groupBy("status").agg(
        F.sum("n").alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("episode_id").alias("episodes"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_copies"))
