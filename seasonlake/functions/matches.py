"""Column expressions for the matches and events tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlake.league import LAST_STANDARD_EVENT_TYPE, QUALIFICATION


def is_played() -> Column:
    """Check whether a match was played. Unplayed matches have negative or null scores."""
    return F.expr("red_score >= 0 AND blue_score >= 0")


def both_alliances_scored() -> Column:
    return F.expr("red_score > 0 AND blue_score > 0")


def has_valid_time() -> Column:
    """Check that the match time is positive. Zero and negative values are placeholders."""
    return F.col("time") > 0


def is_qualification() -> Column:
    return F.col("comp_level") == QUALIFICATION


def in_season(season: int | None) -> Column:
    """Match rows in the given season, or all rows if ``season`` is None."""
    return F.lit(True) if season is None else F.col("year") == season


def winning_score() -> Column:
    return F.greatest("red_score", "blue_score")


def has_team(team: str) -> Column:
    return F.array_contains("red_teams", team) | F.array_contains("blue_teams", team)


def roster_teams(roster: Column | str) -> Column:
    """Return the distinct non-null teams in a roster."""
    return F.array_except(roster, F.expr("array(CAST(NULL AS string))"))


def roster_entries() -> Column:
    """Concatenate the red and blue rosters as listed, treating a null roster as empty."""
    return F.expr("concat(nvl(red_teams, array()), nvl(blue_teams, array()))")


def is_standard_event() -> Column:
    return F.col("event_type").between(0, LAST_STANDARD_EVENT_TYPE)
