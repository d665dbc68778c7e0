from duskfall import queries
from duskfall.plans.reports import reconcile_eliminations


def test_every_status(spark):
    players = spark.createDataFrame(
        [(1, "ann", 0, True, -1, None), (1, "bo", 1, True, -1, None), (1, "cy", 2, False, 1, "Day"),
         (1, "di", 3, False, 1, "Day"), (1, "ed", 4, False, 2, None), (1, None, 5, True, -1, None),
         (1, "flo", 6, None, 1, "Day"), (2, "ann", 0, False, 1, "Night")],
        "episode_id bigint, player_id string, seat_index bigint, is_alive_final boolean, "
        "eliminated_during_day bigint, eliminated_during_phase string")
    deaths = spark.createDataFrame(
        [(1, 5, 0, "bo", 1, "Day"), (1, 7, 0, "di", 2, "Day"), (1, 6, 3, "di", 1, "Night"),
         (1, 8, 0, "ed", 2, None), (1, 9, 0, "ANN", 2, "Day"), (2, 3, 1, "ann", 1, "Night")],
        "episode_id bigint, batch_index bigint, entry_index bigint, eliminated_player_id string, "
        "day bigint, phase string")
    found = {(r.episode_id, r.player_id, r.seat_index): tuple(r)[3:]
             for r in reconcile_eliminations(deaths, players).collect()}
    assert found == {
        (1, "ann", 0): (0, None, None, "agrees"), (1, "bo", 1): (1, 1, "Day", "logged_but_alive"),
        (1, "cy", 2): (0, None, None, "not_logged"), (1, "di", 3): (2, 1, "Night", "differs"),
        (1, "ed", 4): (1, 2, None, "agrees"), (1, None, 5): (0, None, None, "incomplete"),
        (1, "flo", 6): (0, None, None, "incomplete"), (2, "ann", 0): (1, 1, "Night", "agrees"),
        (1, "ANN", None): (1, 2, "Day", "unknown_player")}
