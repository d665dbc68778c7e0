"""A made-up game of four players for the timeline tests. Places are (batch, entry)."""

import json

ACTIONS = ("episode_id long, step_index long, seat_index long, actor_id string, action_type string, "
           "day long, phase string, target_id string, message string, reasoning string, "
           "perceived_threat_level string, prompt_tokens long, completion_tokens long, "
           "reported_cost double, error string")
EVENTS = ("episode_id long, batch_index long, entry_index long, data_type string, event_name string, "
          "day long, phase string, detailed_phase string, public boolean, description string, "
          "data_json string, created_at_raw string")
PLAYERS = ("episode_id long, player_id string, seat_index long, model_name string, role string, "
           "team string")
NAMES = ("Ida", "Olof", "Per", "Runa")
TELEMETRY = {"ChatAction": "discussion", "VoteAction": "vote_action", "HealAction": "heal_action"}
# step, seat, action, target; the chat in step 5 has no event.
MOVES = ((2, 3, "ChatAction", None), (3, 1, "ChatAction", None), (4, 3, "ChatAction", None),
         (5, 0, "ChatAction", None), (7, 1, "VoteAction", "Per"), (8, 0, "VoteAction", "-1"))


def _event(batch, entry, kind, name, data, phase="Day"):
    return (77, batch, entry, kind, name, 3, phase, None, False, "", json.dumps(data),
            f"2031-05-06T07:{batch:02}:{entry:02}Z")


def frames(spark):
    actions = [(77, step, seat, NAMES[seat], kind, 3, "Day", target, f"says {step}", None, None,
                1, 2, 0.5, None) for step, seat, kind, target in MOVES]
    events = [_event(step, 4, "dict", TELEMETRY[kind],
                     {"actor_id": NAMES[seat], "target_id": target, "message": f"says {step}"})
              for step, seat, kind, target in MOVES if step != 5]
    events += [
        _event(1, 0, "DiscussionOrderDataEntry", "discussion_order",
               {"chat_order_of_player_ids": ["Runa", "Ida", "Olof", "Per"]}),
        _event(6, 0, "VoteOrderDataEntry", "vote_order",
               {"vote_order_of_player_ids": ["Olof", "Per", "Ida"]}),
        _event(9, 0, "DayExileElectedDataEntry", "elimination", {"elected_player_id": "Per"}),
        _event(9, 1, "DayExileElectedDataEntry", "elimination", {"elected_player_id": "Per"}),
        _event(11, 0, "DoctorSaveDataEntry", "heal_result", {"saved_player_id": "Ida"}, "Night"),
    ]
    players = [(77, name, seat, f"model {seat}", "Villager", "Villagers")
               for seat, name in enumerate(NAMES)]
    return (spark.createDataFrame(actions, ACTIONS), spark.createDataFrame(events, EVENTS),
            spark.createDataFrame(players, PLAYERS))
