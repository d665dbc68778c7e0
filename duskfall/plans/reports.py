"""Acceptance checks, audits and usage reports over the record tables.

These answer the questions a data team asks after a load: are the tables the
expected size, are keys unique, which actions failed or have no player, what
was said and voted, who died, how much did it cost, and do the event clocks
agree with source order. Counts always come from actions, never from event
copies, since most actions are recorded as both a private and a public event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskfall.functions.times import parse_event_time, valid_time_holds
from duskfall.operators.expectations import Rule, enforce, violation_counts
from duskfall.operators.ordering import max_before, ordinal_within
from duskfall.plans.performance import flag_alive_winner, is_completed

DATASET_KEYS = {
    "episodes": ("episode_id",),
    "players": ("episode_id", "player_id"),
    "actions": ("episode_id", "step_index", "seat_index"),
    "events": ("episode_id", "batch_index", "entry_index"),
}


def has_error(col: str = "error") -> F.Column:
    """An agent error: text that is neither null nor empty (white space counts)."""
    return F.col(col).isNotNull() & (F.col(col) != "")


# --- load checks ----------------------------------------------------------------

def dataset_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct("episode_id").alias("distinct_episodes"))
             .select(F.lit(name).alias("dataset"), "row_count", "distinct_episodes")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def episode_summary(episodes: DataFrame, players: DataFrame, actions: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Per episode: rows in each record table, public chats and result facts.

    Each table is pre-aggregated by episode (map-side), then the small partial
    counts are unioned and summed, so a very large episode costs one row per task.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("string")

    def counts(df, column, extra=None):
        agg = df.groupBy("episode_id").agg(F.count(F.lit(1)).alias(column),
                                           *([extra] if extra is not None else []))
        return agg

    p = counts(players, "players")
    a = counts(actions, "actions")
    e = counts(events, "events", F.count_if((F.col("event_name") == "discussion")
                                            & (F.col("data_type") == "ChatDataEntry")
                                            & F.col("public")).alias("public_chats"))
    facts = episodes.select("episode_id", "winner_team", "final_phase", "source_path")
    cols = ["players", "actions", "events", "public_chats"]
    parts = [
        p.select("episode_id", "players", *[zero.alias(c) for c in cols[1:]],
                 none.alias("winner_team"), none.alias("final_phase"), none.alias("source_path")),
        a.select("episode_id", zero.alias("players"), "actions", zero.alias("events"),
                 zero.alias("public_chats"), none.alias("winner_team"), none.alias("final_phase"),
                 none.alias("source_path")),
        e.select("episode_id", zero.alias("players"), zero.alias("actions"), "events",
                 "public_chats", none.alias("winner_team"), none.alias("final_phase"),
                 none.alias("source_path")),
        facts.select("episode_id", *[zero.alias(c) for c in cols], "winner_team", "final_phase",
                     "source_path"),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.where(F.col("episode_id").isNotNull())
            .groupBy("episode_id").agg(
                *[F.sum(c).cast("bigint").alias(c) for c in cols],
                F.max("winner_team").alias("winner_team"),
                F.max("final_phase").alias("final_phase"),
                F.max("source_path").alias("source_path")))


def duplicate_record_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Logical keys occurring two or more times in any record table (nulls group together)."""
    rest = {
        "episodes": F.lit(""),
        "players": F.col("player_id"),
        "actions": F.concat_ws(":", F.col("step_index").cast("string"),
                               F.col("seat_index").cast("string")),
        "events": F.concat_ws(":", F.col("batch_index").cast("string"),
                              F.col("entry_index").cast("string")),
    }
    out = None
    for name, df in tables.items():
        keys = DATASET_KEYS[name]
        dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") >= 2)
               .select(F.lit(name).alias("dataset"), "episode_id",
                       rest[name].alias("key_rest"), "occurrences"))
        out = dup if out is None else out.unionByName(dup)
    return out


def action_type_counts(actions: DataFrame) -> DataFrame:
    return actions.groupBy("episode_id", "action_type").agg(
        F.count(F.lit(1)).alias("action_count"))


def failed_actions(actions: DataFrame) -> DataFrame:
    return actions.where(has_error()).select("episode_id", "step_index", "seat_index",
                                             "actor_id", "action_type", "error")


def orphan_actions(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Actions whose actor is no player of the episode, or sits in another seat."""
    seats = players.groupBy("episode_id", F.col("player_id").alias("actor_id")).agg(
        F.min("seat_index").alias("player_seat_index"),
        F.collect_set("seat_index").alias("_seats"))
    a = actions.select("episode_id", "step_index", "seat_index", "actor_id")
    joined = a.join(seats, ["episode_id", "actor_id"], "left")
    orphan = F.col("_seats").isNull() | ~F.array_contains("_seats", F.col("seat_index"))
    return joined.where(orphan).select("episode_id", "step_index", "seat_index", "actor_id",
                                       "player_seat_index")


# --- what happened ----------------------------------------------------------------

def public_transcript(events: DataFrame) -> DataFrame:
    chats = events.where((F.col("event_name") == "discussion")
                         & (F.col("data_type") == "ChatDataEntry") & F.col("public"))
    lines = chats.select(
        "episode_id", "batch_index", "entry_index", "day", "phase",
        F.get_json_object("data_json", "$.actor_id").alias("speaker_id"),
        F.get_json_object("data_json", "$.message").alias("message"))
    numbered = ordinal_within(lines, ["episode_id"], ["batch_index", "entry_index"], "_line")
    return numbered.select("episode_id", "batch_index", "entry_index", "day", "phase",
                           "speaker_id", "message",
                           (F.col("_line") + 1).cast("bigint").alias("line_number"))


VOTE_TYPES = {"DayExileVoteDataEntry": "day", "WerewolfNightVoteDataEntry": "night"}


def vote_records(events: DataFrame) -> DataFrame:
    votes = events.where(F.col("data_type").isin(*VOTE_TYPES))
    return votes.select(
        "episode_id", "batch_index", "entry_index", "day", "phase",
        F.when(F.col("data_type") == "DayExileVoteDataEntry", "day").otherwise("night")
         .alias("vote_kind"),
        F.get_json_object("data_json", "$.actor_id").alias("voter_id"),
        F.get_json_object("data_json", "$.target_id").alias("target_id"))


def vote_target_counts(votes: DataFrame) -> DataFrame:
    return votes.groupBy("episode_id", "day", "phase", "vote_kind", "target_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("voter_id").alias("voters"))


def elimination_log(outcomes: DataFrame, players: DataFrame) -> DataFrame:
    deaths = outcomes.where((F.col("marker_kind") == "elimination")
                            & F.col("target_id").isNotNull() & (F.col("target_id") != "-1"))
    roster = players.select("episode_id", F.col("player_id").alias("target_id"), "role", "team",
                            "model_name")
    joined = deaths.select("episode_id", "batch_index", "entry_index", "day", "phase",
                           "target_id").join(roster, ["episode_id", "target_id"], "left")
    w = Window.partitionBy("episode_id").orderBy("batch_index", "entry_index")
    return joined.select("episode_id", "batch_index", "entry_index", "day", "phase",
                         F.col("target_id").alias("eliminated_player_id"), "role", "team",
                         "model_name",
                         F.row_number().over(w).cast("bigint").alias("elimination_number"))


def reconcile_eliminations(deaths: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's final state beside their deaths in the event log, and whether the two agree.

    ``deaths`` are rows of ``elimination_log``. Deaths of somebody who is no player of the game have
    a row of their own. Of several deaths of a player, the first one counts for day and phase.
    """
    place = F.struct("batch_index", "entry_index")
    logged = deaths.groupBy("episode_id", F.col("eliminated_player_id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("logged_deaths"),
        F.min_by(F.struct("day", "phase"), place).alias("first"))
    roster = players.select("episode_id", "player_id", "seat_index", "is_alive_final",
                            "eliminated_during_day", "eliminated_during_phase",
                            F.lit(True).alias("is_player"))
    both = roster.join(logged, ["episode_id", "player_id"], "full").select(
        "*", F.col("first.day").alias("logged_day"), F.col("first.phase").alias("logged_phase"))
    alive, is_logged = F.col("is_alive_final"), F.col("logged_deaths").isNotNull()
    same = (F.col("eliminated_during_day").eqNullSafe(F.col("logged_day"))
            & F.col("eliminated_during_phase").eqNullSafe(F.col("logged_phase")))
    status = (F.when(F.col("is_player").isNull(), "unknown_player")
              .when(F.col("player_id").isNull() | alive.isNull(), "incomplete")
              .when(alive & is_logged, "logged_but_alive")
              .when(~alive & ~is_logged, "not_logged")
              .when(~alive & ~same, "differs").otherwise("agrees"))
    return both.select("episode_id", "player_id", "seat_index",
                       F.coalesce("logged_deaths", F.lit(0)).cast("bigint").alias("logged_deaths"),
                       "logged_day", "logged_phase", status.alias("status"))


def check_initial_roles(events: DataFrame, players: DataFrame) -> DataFrame:
    """Game-start announcements naming an unknown player or a different role or team."""
    starts = events.where(F.col("event_name") == "game_start").select(
        "episode_id", "batch_index", "entry_index",
        F.from_json("data_json", "player_id string, role string, team string").alias("d"))
    starts = starts.select("episode_id", "batch_index", "entry_index", "d.player_id", "d.role",
                           "d.team")
    roster = players.select("episode_id", "player_id", F.col("role").alias("p_role"),
                            F.col("team").alias("p_team"), F.lit(True).alias("_known"))
    joined = starts.join(roster, ["episode_id", "player_id"], "left")
    agrees = (F.coalesce(F.col("_known"), F.lit(False))
              & F.coalesce(F.col("role") == F.col("p_role"), F.lit(False))
              & F.coalesce(F.col("team") == F.col("p_team"), F.lit(False)))
    return joined.where(~agrees).select("episode_id", "batch_index", "entry_index", "player_id",
                                        "role", "team")


# --- usage ------------------------------------------------------------------

def usage_totals(actions: DataFrame) -> DataFrame:
    return actions.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
        F.sum("reported_cost").alias("reported_cost"),
        F.count_if(has_error()).alias("failed"),
        F.count_if(F.col("reported_cost").isNull()).alias("unpriced"))


def _acting_models(actions: DataFrame, players: DataFrame) -> DataFrame:
    seats = players.select("episode_id", F.col("player_id").alias("actor_id"), "model_name",
                           "team")
    return actions.join(seats, ["episode_id", "actor_id"])


def failed_action_rate_by_model(actions: DataFrame, players: DataFrame) -> DataFrame:
    acted = _acting_models(actions.select("episode_id", "actor_id", "action_type", "error"),
                           players)
    agg = acted.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(has_error()).alias("failed"),
        F.count_if(F.col("action_type") == "NoOpAction").alias("noop_actions"))
    return agg.select("model_name", "actions", "failed",
                      (F.col("failed") / F.col("actions")).alias("failure_rate"), "noop_actions")


def token_usage_quantiles(actions: DataFrame, players: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of prompt tokens per model (rank error <= n/accuracy)."""
    acted = _acting_models(actions.where(F.col("prompt_tokens").isNotNull())
                           .select("episode_id", "actor_id", "prompt_tokens"), players)
    agg = acted.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("prompt_tokens", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("model_name", "n", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def village_vote_accuracy(votes: DataFrame, players: DataFrame) -> DataFrame:
    """How often a model's day votes as a villager hit an actual werewolf."""
    day = votes.where(F.col("vote_kind") == "day").select("episode_id", "voter_id", "target_id")
    voters = players.select("episode_id", F.col("player_id").alias("voter_id"), "model_name",
                            F.col("team").alias("voter_team"))
    targets = players.select("episode_id", F.col("player_id").alias("target_id"),
                             F.col("team").alias("target_team"))
    joined = (day.join(voters, ["episode_id", "voter_id"])
                 .where(F.col("voter_team") == "Villagers")
                 .join(targets, ["episode_id", "target_id"], "left"))
    abstain = F.col("target_id").isNull() | (F.col("target_id") == "-1")
    agg = joined.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("day_votes"), F.count_if(abstain).alias("abstentions"),
        F.count_if(F.col("target_team") == "Werewolves").alias("votes_on_werewolves"))
    cast_votes = F.col("day_votes") - F.col("abstentions")
    return agg.select("model_name", "day_votes", "abstentions", "votes_on_werewolves",
                      F.when(cast_votes != 0, F.col("votes_on_werewolves") / cast_votes)
                       .alias("accuracy"))


# --- role play ------------------------------------------------------------------

def doctor_save_rate(actions: DataFrame, outcomes: DataFrame, players: DataFrame) -> DataFrame:
    """How often each model's heals land on the player the wolves chose that night.

    A heal counts as targeted when its target is among the wolves' elected targets of the
    same episode and day (night vote results). Nights without a recorded wolf choice count
    as heals without a target to guard.
    """
    heals = actions.where(F.col("action_type") == "HealAction").select(
        "episode_id", "day", "actor_id", F.col("target_id").alias("healed_id"))
    chosen = (outcomes.where((F.col("marker_kind") == "vote_result")
                             & (F.col("vote_category") == "wolf_vote")
                             & F.col("target_id").isNotNull() & (F.col("target_id") != "-1"))
              .groupBy("episode_id", "day").agg(F.collect_set("target_id").alias("_chosen")))
    doctors = players.select("episode_id", F.col("player_id").alias("actor_id"), "model_name")
    joined = heals.join(doctors, ["episode_id", "actor_id"]).join(chosen, ["episode_id", "day"],
                                                                  "left")
    agg = joined.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("heals"),
        F.count_if(F.col("_chosen").isNotNull()).alias("guarded_nights"),
        F.count_if(F.coalesce(F.array_contains("_chosen", F.col("healed_id")), F.lit(False)))
        .alias("targeted_heals"))
    return agg.select("model_name", "heals", "guarded_nights", "targeted_heals",
                      F.when(F.col("guarded_nights") > 0,
                             F.col("targeted_heals") / F.col("guarded_nights")).alias("save_rate"))


def seer_inspection_yield(actions: DataFrame, players: DataFrame) -> DataFrame:
    """How often each model's inspections uncover a werewolf (target on team Werewolves)."""
    inspections = actions.where(F.col("action_type") == "InspectAction").select(
        "episode_id", "actor_id", "target_id")
    seers = players.select("episode_id", F.col("player_id").alias("actor_id"), "model_name")
    targets = players.select("episode_id", F.col("player_id").alias("target_id"),
                             F.col("team").alias("target_team"))
    joined = inspections.join(seers, ["episode_id", "actor_id"]).join(
        targets, ["episode_id", "target_id"], "left")
    agg = joined.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("target_team") == "Werewolves").alias("werewolf_hits"))
    return agg.select("model_name", "inspections", "werewolf_hits",
                      (F.col("werewolf_hits") / F.col("inspections")).alias("hit_rate"))


# --- event times ---------------------------------------------------------------

def time_rule() -> Rule:
    return Rule("valid_event_timestamp", valid_time_holds(F.col("created_at_raw"),
                                                          F.col("created_at")))


def parse_event_times(events: DataFrame) -> DataFrame:
    """Raw time text with its UTC instant; the query fails if any non-null text is invalid."""
    parsed = events.select("episode_id", "batch_index", "entry_index", "created_at_raw",
                           parse_event_time(F.col("created_at_raw")).alias("created_at"))
    return enforce(parsed, [time_rule()])


def episode_time_span(times: DataFrame) -> DataFrame:
    """First and last event time per episode, and events whose clock runs behind earlier ones."""
    timed = times.where(F.col("created_at").isNotNull())
    scanned = max_before(timed, ["episode_id"], ["batch_index", "entry_index"], "created_at",
                         "_latest_before")
    agg = scanned.groupBy("episode_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("timed_events"),
        F.count_if(F.col("created_at") < F.col("_latest_before")).alias("out_of_order_events"))
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return agg.select("episode_id", "first_at", "last_at", span.alias("span_seconds"),
                      "timed_events", "out_of_order_events")


# --- expectations over the record tables ----------------------------------------

def record_expectations(episodes: DataFrame, players: DataFrame, events: DataFrame) -> DataFrame:
    """Violations of the nine record expectations; every rule appears, 0 when clean."""
    def single(name: str, count_col: F.Column, df: DataFrame) -> DataFrame:
        return df.agg(count_col.alias("violations")).select(F.lit(name).alias("rule"),
                                                            F.col("violations").cast("bigint"))

    ep_dupes = episodes.groupBy("episode_id").agg(F.count(F.lit(1)).alias("n"))
    pl_dupes = players.groupBy("episode_id", "player_id").agg(F.count(F.lit(1)).alias("n"))
    known = episodes.where(F.col("game_version").isNotNull()).select("episode_id")
    missing = players.join(known, "episode_id", "left_anti")
    flagged = flag_alive_winner(players)
    done = episodes.where(is_completed()).select("episode_id", "winner_team").dropDuplicates(
        ["episode_id"])
    completed_players = players.join(done, "episode_id")
    teams = completed_players.groupBy("episode_id", "team").agg(
        F.count_distinct("is_winner").alias("values"))
    c = F.col
    player_rules = [
        Rule("identity_present", c("episode_id").isNotNull() & c("player_id").isNotNull()
             & c("model_name").isNotNull() & c("role").isNotNull() & c("team").isNotNull()),
        Rule("outcome_present", c("is_winner").isNotNull() & c("is_alive_final").isNotNull()),
        Rule("alive_winner_consistent", c("is_alive_winner").isNotNull()
             & (c("is_alive_winner") == (c("is_alive_final") & c("is_winner")))),
    ]
    times = events.select(c("created_at_raw"),
                          parse_event_time(c("created_at_raw")).alias("created_at"))
    parts = [
        single("unique_episode", F.coalesce(F.sum(F.when(c("n") > 1, c("n"))), F.lit(0)), ep_dupes),
        single("unique_player", F.coalesce(F.sum(F.when(c("n") > 1, c("n"))), F.lit(0)), pl_dupes),
        single("episode_exists", F.count(F.lit(1)), missing),
        violation_counts(flagged, player_rules),
        single("winner_matches_faction",
               F.count_if(~F.coalesce(c("is_winner") == (c("team") == c("winner_team")),
                                      F.lit(False))), completed_players),
        single("consistent_team_outcomes", F.count_if(c("values") != 1), teams),
        violation_counts(times, [time_rule()]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the record tables, used by the tests.

DATASET_COUNTS_SQL = """
SELECT 'episodes' AS dataset, count(*) AS row_count, count(DISTINCT episode_id) AS distinct_episodes FROM game_episodes
UNION ALL SELECT 'players', count(*), count(DISTINCT episode_id) FROM game_players
UNION ALL SELECT 'actions', count(*), count(DISTINCT episode_id) FROM game_actions
UNION ALL SELECT 'events', count(*), count(DISTINCT episode_id) FROM game_events
"""

EPISODE_SUMMARY_SQL = """
WITH ids AS (
  SELECT episode_id FROM game_episodes UNION SELECT episode_id FROM game_players
  UNION SELECT episode_id FROM game_actions UNION SELECT episode_id FROM game_events)
SELECT i.episode_id,
  (SELECT count(*) FROM game_players p WHERE p.episode_id = i.episode_id) AS players,
  (SELECT count(*) FROM game_actions a WHERE a.episode_id = i.episode_id) AS actions,
  (SELECT count(*) FROM game_events e WHERE e.episode_id = i.episode_id) AS events,
  (SELECT count(*) FROM game_events e WHERE e.episode_id = i.episode_id
     AND e.event_name = 'discussion' AND e.data_type = 'ChatDataEntry' AND e.public) AS public_chats,
  g.winner_team, g.final_phase, g.source_path
FROM ids i LEFT JOIN game_episodes g USING (episode_id)
WHERE i.episode_id IS NOT NULL
"""

ACTION_TYPE_COUNTS_SQL = """
SELECT episode_id, action_type, count(*) AS action_count FROM game_actions GROUP BY ALL
"""

FAILED_ACTIONS_SQL = """
SELECT episode_id, step_index, seat_index, actor_id, action_type, error
FROM game_actions WHERE error IS NOT NULL AND error <> ''
"""

DUPLICATE_RECORD_KEYS_SQL = """
SELECT 'episodes' AS dataset, episode_id, '' AS key_rest, count(*) AS occurrences
FROM game_episodes GROUP BY episode_id HAVING count(*) > 1
UNION ALL SELECT 'players', episode_id, player_id, count(*) FROM game_players
GROUP BY episode_id, player_id HAVING count(*) > 1
UNION ALL SELECT 'actions', episode_id, concat_ws(':', step_index, seat_index), count(*)
FROM game_actions GROUP BY episode_id, step_index, seat_index HAVING count(*) > 1
UNION ALL SELECT 'events', episode_id, concat_ws(':', batch_index, entry_index), count(*)
FROM game_events GROUP BY episode_id, batch_index, entry_index HAVING count(*) > 1
"""

ORPHAN_ACTIONS_SQL = """
SELECT a.episode_id, a.step_index, a.seat_index, a.actor_id,
  (SELECT min(p.seat_index) FROM game_players p
   WHERE p.episode_id = a.episode_id AND p.player_id = a.actor_id) AS player_seat_index
FROM game_actions a
WHERE NOT EXISTS (SELECT 1 FROM game_players p WHERE p.episode_id = a.episode_id
                  AND p.player_id = a.actor_id AND p.seat_index = a.seat_index)
"""

PUBLIC_TRANSCRIPT_SQL = """
SELECT episode_id, batch_index, entry_index, day, phase,
  json_extract_string(data_json, '$.actor_id') AS speaker_id,
  json_extract_string(data_json, '$.message') AS message,
  row_number() OVER (PARTITION BY episode_id ORDER BY batch_index, entry_index) AS line_number
FROM game_events
WHERE event_name = 'discussion' AND data_type = 'ChatDataEntry' AND public
"""

VOTE_RECORDS_SQL = """
SELECT episode_id, batch_index, entry_index, day, phase,
  CASE WHEN data_type = 'DayExileVoteDataEntry' THEN 'day' ELSE 'night' END AS vote_kind,
  json_extract_string(data_json, '$.actor_id') AS voter_id,
  json_extract_string(data_json, '$.target_id') AS target_id
FROM game_events WHERE data_type IN ('DayExileVoteDataEntry', 'WerewolfNightVoteDataEntry')
"""

VOTE_TARGET_COUNTS_SQL = f"""
WITH votes AS ({VOTE_RECORDS_SQL})
SELECT episode_id, day, phase, vote_kind, target_id, count(*) AS votes,
  count(DISTINCT voter_id) AS voters
FROM votes GROUP BY ALL
"""

USAGE_TOTALS_SQL = """
SELECT episode_id, count(*) AS actions,
  CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
  CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens,
  sum(reported_cost) AS reported_cost,
  CAST(count_if(error IS NOT NULL AND error <> '') AS BIGINT) AS failed,
  CAST(count_if(reported_cost IS NULL) AS BIGINT) AS unpriced
FROM game_actions GROUP BY episode_id
"""

FAILED_ACTION_RATE_BY_MODEL_SQL = """
SELECT p.model_name, count(*) AS actions,
  CAST(count_if(a.error IS NOT NULL AND a.error <> '') AS BIGINT) AS failed,
  CAST(count_if(a.error IS NOT NULL AND a.error <> '') AS BIGINT) / count(*) AS failure_rate,
  CAST(count_if(a.action_type = 'NoOpAction') AS BIGINT) AS noop_actions
FROM game_actions a JOIN game_players p ON a.episode_id = p.episode_id AND a.actor_id = p.player_id
GROUP BY p.model_name
"""

VILLAGE_VOTE_ACCURACY_SQL = f"""
WITH votes AS ({VOTE_RECORDS_SQL}), counted AS (
  SELECT v.model_name, count(*) AS day_votes,
    CAST(count_if(d.target_id IS NULL OR d.target_id = '-1') AS BIGINT) AS abstentions,
    CAST(count_if(t.team = 'Werewolves') AS BIGINT) AS votes_on_werewolves
  FROM votes d
  JOIN game_players v ON v.episode_id = d.episode_id AND v.player_id = d.voter_id
  LEFT JOIN game_players t ON t.episode_id = d.episode_id AND t.player_id = d.target_id
  WHERE d.vote_kind = 'day' AND v.team = 'Villagers'
  GROUP BY v.model_name)
SELECT *, CASE WHEN day_votes - abstentions <> 0
  THEN votes_on_werewolves / (day_votes - abstentions) END AS accuracy FROM counted
"""

CHECK_INITIAL_ROLES_SQL = """
WITH starts AS (
  SELECT episode_id, batch_index, entry_index,
    json_extract_string(data_json, '$.player_id') AS player_id,
    json_extract_string(data_json, '$.role') AS role,
    json_extract_string(data_json, '$.team') AS team
  FROM game_events WHERE event_name = 'game_start')
SELECT s.* FROM starts s
LEFT JOIN game_players p ON p.episode_id = s.episode_id AND p.player_id = s.player_id
WHERE p.player_id IS NULL OR s.role IS DISTINCT FROM p.role OR s.team IS DISTINCT FROM p.team
  OR s.role IS NULL OR s.team IS NULL
"""

_TIMES_SQL = r"""
SELECT episode_id, batch_index, entry_index, created_at_raw,
  CASE WHEN regexp_matches(created_at_raw,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
    THEN try_cast(
      regexp_replace(
        CASE WHEN regexp_matches(created_at_raw, '(Z|[+-]\d{2}:\d{2})$') THEN created_at_raw
             ELSE created_at_raw || 'Z' END,
        '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS created_at
FROM game_events
"""

PARSE_EVENT_TIMES_SQL = _TIMES_SQL

EPISODE_TIME_SPAN_SQL = f"""
WITH t AS ({_TIMES_SQL}), timed AS (
  SELECT *, max(created_at) OVER (PARTITION BY episode_id ORDER BY batch_index, entry_index
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM t WHERE created_at IS NOT NULL)
SELECT episode_id, min(created_at) AS first_at, max(created_at) AS last_at,
  (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1000000.0 AS span_seconds,
  count(*) AS timed_events, CAST(count_if(created_at < latest_before) AS BIGINT) AS out_of_order_events
FROM timed GROUP BY episode_id
"""

RECORD_EXPECTATIONS_SQL = f"""
WITH done AS (
  SELECT DISTINCT episode_id, winner_team FROM game_episodes
  WHERE final_phase = 'Game Over' AND winner_team IN ('Villagers', 'Werewolves')
    AND terminated_with_agent_error = false),
cp AS (SELECT p.*, d.winner_team FROM game_players p JOIN done d USING (episode_id)),
t AS ({_TIMES_SQL})
SELECT 'unique_episode' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
  FROM (SELECT count(*) AS n FROM game_episodes GROUP BY episode_id HAVING count(*) > 1)
UNION ALL SELECT 'unique_player', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM game_players GROUP BY episode_id, player_id HAVING count(*) > 1)
UNION ALL SELECT 'episode_exists', count(*) FROM game_players p
  WHERE NOT EXISTS (SELECT 1 FROM game_episodes e WHERE e.episode_id = p.episode_id
                    AND e.game_version IS NOT NULL)
UNION ALL SELECT 'identity_present', CAST(count_if(episode_id IS NULL OR player_id IS NULL
  OR model_name IS NULL OR role IS NULL OR team IS NULL) AS BIGINT) FROM game_players
UNION ALL SELECT 'outcome_present', CAST(count_if(is_winner IS NULL OR is_alive_final IS NULL) AS BIGINT) FROM game_players
UNION ALL SELECT 'alive_winner_consistent',
  CAST(count_if(coalesce(coalesce(is_alive_final AND is_winner, false) = (is_alive_final AND is_winner), false) = false) AS BIGINT)
  FROM game_players
UNION ALL SELECT 'winner_matches_faction',
  CAST(count_if(coalesce(is_winner = (team = winner_team), false) = false) AS BIGINT) FROM cp
UNION ALL SELECT 'consistent_team_outcomes', CAST(count_if(v <> 1) AS BIGINT)
  FROM (SELECT count(DISTINCT is_winner) AS v FROM cp GROUP BY episode_id, team)
UNION ALL SELECT 'valid_event_timestamp', CAST(count_if(created_at_raw IS NOT NULL AND created_at IS NULL) AS BIGINT) FROM t
"""

SEER_INSPECTION_YIELD_SQL = """
SELECT s.model_name, count(*) AS inspections, CAST(count_if(t.team = 'Werewolves') AS BIGINT) AS werewolf_hits,
  CAST(count_if(t.team = 'Werewolves') AS BIGINT) / count(*) AS hit_rate
FROM game_actions a
JOIN game_players s ON s.episode_id = a.episode_id AND s.player_id = a.actor_id
LEFT JOIN game_players t ON t.episode_id = a.episode_id AND t.player_id = a.target_id
WHERE a.action_type = 'InspectAction'
GROUP BY s.model_name
"""
