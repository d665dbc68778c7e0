"""Game-log analytics on Apache Spark.

Turns raw episode files of hidden-role team games (Villagers against
Werewolves, played by language-model agents) into checked record tables,
cohort performance tables and per-game timelines, using DataFrames, Spark SQL
and Structured Streaming.

Packages:
    sources    readers for raw episode files and the record tables
    functions  column-level helpers: strict JSON, canonical JSON, time parsing
    operators  generic DataFrame operators (top-1, expectations, interval
               assignment, wrap-counted rounds, skew-safe ordinals, summaries)
    plans      the game-specific jobs built from those operators
    streaming  the incremental file-to-bronze ingest
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
