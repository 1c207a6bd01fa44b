"""Graph analysis of teams connected by shared events and alliances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.functions.matches import is_played, roster_teams
from seasonlake.operators.alliances import roster_places, sides
from seasonlake.operators.graphs import connected_components, hop_distances
from seasonlake.schemas import MATCHES
from seasonlake.sources.lake import Lake


def season_team_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Group each season's teams into circuits: connected components of teams linked by shared events.

    Each circuit is labelled with its minimum team key. Results are only comparable within a circuit.
    Graph nodes are events rather than teams: each team adds an edge from each of its events to one
    anchor event, which keeps the graph small and avoids generating team pairs.
    """
    roster_slots = roster_places(
        Lake(spark, root).read(MATCHES), "year", "event_key"
    ).distinct()
    team_events = checkpoint(
        roster_slots.selectExpr("year", "team", "concat(year, '/', event_key) AS event")
    )
    anchor_events = save_with_metrics(
        team_events.groupBy("year", "team").agg(F.min("event").alias("node"))
    )
    edges = team_events.join(anchor_events.for_join(), ["year", "team"]).selectExpr(
        "event AS a", "node AS b"
    )
    components = save_with_metrics(connected_components(edges))

    members = anchor_events.rows.join(components.for_join(), "node", "left")
    members = members.selectExpr("year", "team", "nvl(component, node) AS component")
    circuits = save_with_metrics(
        members.groupBy("component").agg(
            F.min("team").alias("circuit"), F.count("*").alias("circuit_size")
        )
    )
    return members.join(circuits.for_join(), "component").drop("component")


def partner_distance(
    spark: SparkSession, root: str, *, team: str = "team7"
) -> DataFrame:
    """Return each team's hop distance from ``team`` in the alliance partner graph, or null if unreachable."""
    played_matches = Lake(spark, root).read(MATCHES).filter(is_played())
    alliances = (
        sides(played_matches)
        .select(F.sort_array(roster_teams("teams")).alias("members"))
        .distinct()
    )
    return hop_distances(alliances, team).withColumnRenamed("node", "team")
