"""Event time parsing.

Accepted text is an ISO 8601 date and time with ``T`` or a space, an optional
fraction of 1 to 9 digits (cut to microseconds), and an optional zone, ``Z`` or
a signed ``hh:mm`` offset. Text without a zone is UTC. Anything else is not a
time. Timestamps never define order inside an episode; positions do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def parse_event_time(raw: Column) -> Column:
    """UTC timestamp of ``raw``; null for null or for text that is not a valid time."""
    zoned = F.when(raw.rlike(ZONE_SUFFIX), raw).otherwise(F.concat(raw, F.lit("Z")))
    return F.when(raw.rlike(TIME_TEXT), F.try_to_timestamp(zoned))


def valid_time_holds(raw: Column, parsed: Column) -> Column:
    """The ``valid_event_timestamp`` rule: raw is null or it parsed."""
    return raw.isNull() | parsed.isNotNull()


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``created_at`` from ``created_at_raw`` unless the frame already has it."""
    if "created_at" in events.columns:
        return events
    return events.withColumn("created_at", parse_event_time(F.col("created_at_raw")))
