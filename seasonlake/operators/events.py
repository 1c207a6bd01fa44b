"""Enrich matches with event metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.functions.lookup import lookup
from seasonlake.functions.matches import is_played, is_standard_event, winning_score
from seasonlake.league import EVENT_TYPE_LABELS


def get_standard_event_results(
    matches: DataFrame, events: DataFrame, labels: Mapping[int, str] = EVENT_TYPE_LABELS
) -> DataFrame:
    """Return the played matches of standard events, with their winning ``score``.

    Also adds ``event_name``, ``event_type`` and the type's label, ``event_type_enum``. The events table
    grows with the archive, so the join has no broadcast hint: Spark broadcasts the table while it is
    small enough, and otherwise splits the skewed partition of a very large event.
    """
    event_type = F.col("event_type")
    standard_events_df = events.filter(
        is_standard_event() & event_type.isin(*labels)
    ).select(
        F.col("key").alias("event_key"),
        F.col("name").alias("event_name"),
        event_type,
        lookup(labels, event_type).alias("event_type_enum"),
    )
    return (
        matches.filter(is_played())
        .withColumn("score", winning_score())
        .join(standard_events_df, "event_key")
    )
