"""Made-up episode documents for tests: a tiny three-player game, plus helpers to turn
them into a file listing. Names, text and numbers are invented for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

ROSTER = [("Ann", "Werewolf", "Werewolves", "model-x"),
          ("Bo", "Seer", "Villagers", "model-y"),
          ("Cy", "Villager", "Villagers", "model-x")]


def _event(name, data=None, public=False, **extra):
    body = {"event_name": name, "source": "moderator", "created_at": "2026-01-02T03:04:05.123456789Z",
            "day": 1, "phase": "Day", "detailed_phase": "DAY_TEST", "public": public,
            "visible_to": None if public else ["Ann"], "visible_in_ui": True,
            "description": f"{name} happened", "data": data}
    body.update(extra)
    return body


def episode(episode_id: int = 7001) -> dict:
    """A valid finished game: seats 0..2 hold Cy, Ann, Bo (roster order differs)."""
    seats = ["Cy", "Ann", "Bo"]
    ident = {p: (r, t) for p, r, t, _ in ROSTER}

    def record(seat, action=None):
        pid = seats[seat]
        return {"observation": {"raw_observation": {"player_id": pid, "role": ident[pid][0],
                                                    "team": ident[pid][1], "history": ["x"]}},
                "action": action, "reward": 0, "status": "ACTIVE"}

    chat = {"action_type": "ChatAction",
            "kwargs": {"actor_id": "Ann", "day": 1, "phase": "Day", "message": " hi\n",
                       "reasoning": "because", "perceived_threat_level": "LOW",
                       "prompt_tokens": 10, "completion_tokens": 5, "cost": 0.25, "error": None,
                       "raw_prompt": None, "raw_completion": "said hi",
                       "nested": {"raw_prompt": "kept in kwargs"}}}
    vote1 = {"action_type": "VoteAction",
             "kwargs": {"actor_id": "Cy", "day": 1, "phase": "Day", "target_id": "Ann"}}
    vote2 = {"action_type": "VoteAction",
             "kwargs": {"actor_id": "Bo", "day": 1, "phase": "Day", "target_id": "-1",
                        "error": "timeout"}}
    steps = [
        [record(0), record(1, chat), record(2, {})],
        [record(0, vote1), record(1), record(2, vote2)],
    ]
    telemetry = {"actor_id": "Ann", "message": " hi\n", "raw_prompt": "secret prompt text",
                 "reasoning": "r", "error": "", "action_json_schema": {"type": "object"}}
    batch0 = [_event("game_start", {"player_id": p, "role": r, "team": t}) for p, r, t, _ in ROSTER]
    batch0 += [_event("discussion", telemetry, data_type="dict"),
               _event("discussion", {"actor_id": "Ann", "message": " hi\n"}, public=True)]
    batch1 = [_event("vote_action", {"actor_id": "Cy", "target_id": "Ann", "error": None}),
              _event("vote_result", {"elected_target_player_id": "Ann"}, public=True,
                     created_at=None),
              _event("phase_change", None, public=True, created_at="2026-01-02 03:05:00")]
    wrappers = [[{"data_type": e.pop("data_type", "dict" if e["event_name"] in ("vote_action",) else "Entry"),
                  "json_str": json.dumps(e)} for e in batch] for batch in (batch0, batch1)]
    rewards = [1.0, 0.0, 1.0]
    return {
        "id": "abc", "name": "hidden_roles", "title": None, "version": "1.0.0",
        "module_version": "0.1", "schema_version": 1,
        "configuration": {"seed": 42, "discussion_protocol": {"name": "RoundRobin", "params": {"b": 2, "a": 1}},
                          "actTimeout": 60, "zeta": "ü"},
        "rewards": rewards,
        "steps": steps,
        "info": {"EpisodeId": episode_id, "GAME_END": {
            "winner_team": "Villagers", "last_day": 1, "last_phase": "Game Over",
            "terminated_with_agent_error": False,
            "winner_ids": ["Bo", "Cy"], "scores": {"Ann": 0, "Bo": 1, "Cy": 1.0},
            "all_players_and_role": {p: r for p, r, _, _ in ROSTER},
            "all_players": [{"id": p, "alive": p != "Ann", "eliminated_during_day": 1 if p == "Ann" else -1,
                             "eliminated_during_phase": "Day" if p == "Ann" else None,
                             "agent": {"id": p, "role": r, "display_name": m,
                                       **({"role_params": {"k": [1, 2]}} if p == "Bo" else {})}}
                            for p, r, t, m in ROSTER]},
            "MODERATOR_OBSERVATION": wrappers},
    }


def mutated(fn) -> dict:
    doc = copy.deepcopy(episode())
    fn(doc)
    return doc


def listing(spark, files: dict[str, bytes]):
    when = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(path, when, len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


def encode(doc: dict) -> bytes:
    return json.dumps(doc).encode("utf-8")
