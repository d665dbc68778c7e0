"""What actors had seen, against a loop over all earlier events of the game."""

import json
from collections import defaultdict

from pyspark.sql import Row
from pyspark.sql import functions as F
from duskfall.plans.knowledge import decision_contexts


def by_hand(actions, events):
    games, out = defaultdict(list), {}
    for e in events:
        games[e.episode_id].append(e)
    for a in actions:
        seen = sorted((e.batch_index, e.entry_index, e) for e in games[a.episode_id]
                      if (e.batch_index, e.entry_index) < tuple(a.action_position)
                      and (e.public or a.actor_id is not None and a.actor_id in (e.visible_to or [])))
        roles = {}
        for _, _, e in seen:
            data = json.loads(e.data_json)
            key = {"game_start": "player_id", "inspect_result": "target_id",
                   "elimination": "elected_player_id" if e.data_type == "DayExileElectedDataEntry"
                   else "eliminated_player_id"}.get(e.event_name)
            if key and isinstance(data, dict) and data.get("role") is not None and data.get(key) is not None:
                roles[data[key]] = data["role"]
        chats = sum(e.event_name == "discussion" and e.data_type == "ChatDataEntry" for _, _, e in seen)
        out[a.episode_id, a.step_index, a.seat_index] = (
            len(seen), chats, len(roles), roles.get(a.target_id))
    return out


def measures(rows):
    return {(r.episode_id, r.step_index, r.seat_index):
            (r.events_seen, r.chats_seen, r.roles_known, r.known_target_role) for r in rows}


def test_unknown_actors_private_events_and_changed_roles(spark):
    tell = lambda at, role, public, to, name="inspect_result": Row(  # made-up events
        episode_id=1, batch_index=at, entry_index=0, event_name=name, data_type="dict", public=public,
        visible_to=to, data_json=json.dumps({"role": role, "target_id": "t", "eliminated_player_id": "t"}))
    events = [tell(0, "Seer", True, []), tell(1, "Doctor", False, ["a", "a"]), tell(2, None, True, None),
              tell(3, "Villager", None, ["b"], "elimination"), tell(4, "Werewolf", True, None)]
    acts = [(1, step, seat, actor, "t", (at, -1)) for step, (at, seat, actor) in enumerate(
        [(0, 0, "a"), (1, 0, "a"), (2, 0, "a"), (4, 1, "b"), (5, 2, None), (9, 0, "a")])]
    acts += [(1, 7, 0, "a", None, (4, 0)), (2, 0, 0, "a", "t", (3, 0))]
    schema = ("episode_id bigint, step_index bigint, seat_index bigint, actor_id string, "
              "target_id string, action_position struct<batch: bigint, entry: bigint>")
    rows = spark.createDataFrame(events, "episode_id bigint, batch_index bigint, entry_index bigint, "
                                 "event_name string, data_type string, public boolean, "
                                 "visible_to array<string>, data_json string")
    positioned = spark.createDataFrame(acts, schema)
    found = measures(decision_contexts(positioned, rows).collect())
    assert found == by_hand(positioned.collect(), events)
    assert found[1, 2, 0] == (2, 0, 1, "Doctor") and found[1, 4, 2] == (3, 0, 1, "Werewolf")
    assert found[2, 0, 0] == (0, 0, 0, None)
