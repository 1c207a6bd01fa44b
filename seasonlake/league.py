"""League constants that are not defined in the source data."""

FIRST_SEASON = 2005

# Season used by the analyses when none is specified.
DEFAULT_SEASON = 2026

# A team key is this prefix followed by the team number.
TEAM_PREFIX = "team"

# The comp_level of qualification matches; every other level is a playoff.
QUALIFICATION = "qm"

# Playoff levels played as numbered series, ordered from the earliest round to the final.
PLAYOFF_LEVELS = ("ef", "qf", "sf", "f")
FINAL = PLAYOFF_LEVELS[-1]

# Award code for event winners.
WINNER_AWARD = 1

RED, BLUE = "Red", "Blue"

# Event type codes and their labels.
EVENT_TYPE_LABELS = {
    0: "Regional",
    1: "District",
    2: "District Championship",
    3: "Championship Division",
    4: "Championship Finals",
    5: "District Championship Division",
    6: "Festival of Champions",
    7: "Remote",
}

# Event type codes from 0 through this value are standard competitions.
LAST_STANDARD_EVENT_TYPE = 5

CHAMPIONSHIP_EVENT_TYPES = (3, 4)
