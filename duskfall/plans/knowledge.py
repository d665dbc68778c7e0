"""What players had been told before they acted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskfall.operators.ordering import position

EVENTS_A_TASK = 40_000  # every event becomes a row for each player who saw it
TOLD = ("role string, player_id string, target_id string, elected_player_id string, "
        "eliminated_player_id string")


def _told_player() -> Column:
    """Whose role an event tells, else null."""
    name, told = F.col("event_name"), F.col("told")
    exile = F.col("data_type") == "DayExileElectedDataEntry"
    player = (F.when(name == "game_start", told["player_id"])
              .when(name == "inspect_result", told["target_id"])
              .when((name == "elimination") & exile, told["elected_player_id"])
              .when(name == "elimination", told["eliminated_player_id"]))
    return F.when(told["role"].isNotNull(), player)


def decision_contexts(positioned: DataFrame, events: DataFrame) -> DataFrame:
    """For each action, how much its actor had seen before it and which roles they knew.

    ``positioned`` are actions with their ``action_position``. Events go to each actor of their
    game who sees them, beside the actor's own actions in order of position, so running counts
    give all measures and no action meets every earlier event. An unknown actor sees public
    events only.
    """
    chat = (F.col("event_name") == "discussion") & (F.col("data_type") == "ChatDataEntry")
    shown = events.withColumn("told", F.from_json("data_json", TOLD)).select(
        "episode_id", position("batch_index", "entry_index").alias("at"), "public", "visible_to",
        F.coalesce(chat, F.lit(False)).alias("is_chat"), _told_player().alias("player"),
        F.col("told.role").alias("role"))
    viewers = positioned.select("episode_id", F.col("actor_id").alias("viewer")).distinct()
    sees = F.coalesce("public", F.lit(False)) | F.coalesce(
        F.array_contains("visible_to", F.col("viewer")), F.lit(False))
    seen = shown.join(viewers, "episode_id").where(sees).select(
        "episode_id", "viewer", "at", F.lit(1).alias("is_event"), "is_chat", "player",
        F.when(F.col("player").isNotNull(), F.col("role")).alias("role"))
    acts = positioned.select(
        "episode_id", F.col("actor_id").alias("viewer"), F.col("action_position").alias("at"),
        F.lit(0).alias("is_event"), F.lit(False).alias("is_chat"),
        F.col("target_id").alias("player"), "step_index", "seat_index")
    # Both windows use this partitioning. An event at an action's own position comes after it. These
    # rows are many times larger in memory than in a shuffle, by whose size Spark would join
    # partitions, so their number is fixed and follows the number of events.
    tasks = 1 + events.count() // EVENTS_A_TASK
    rows = seen.unionByName(acts, allowMissingColumns=True).repartition(
        tasks, "episode_id", "viewer")
    about = Window.partitionBy("episode_id", "viewer", "player").orderBy("at", "is_event")
    before = Window.partitionBy("episode_id", "viewer").orderBy("at", "is_event")
    tells = F.col("role").isNotNull()
    return (rows
            .withColumn("known", F.last("role", ignorenulls=True).over(about))
            .withColumn("is_news", tells & (F.count_if(tells).over(about.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)) == 1))
            .withColumn("events_seen", F.sum("is_event").over(before))
            .withColumn("chats_seen", F.count_if("is_chat").over(before))
            .withColumn("roles_known", F.count_if("is_news").over(before))
            .where("is_event = 0")
            .select("episode_id", "step_index", "seat_index", "events_seen", "chats_seen",
                    "roles_known",
                    F.when(F.col("player").isNotNull(), F.col("known")).alias("known_target_role")))
