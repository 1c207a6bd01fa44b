"""Dashboard filter predicates. An unset filter is ``None`` and matches every row."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlake.functions.text import WHITE_SPACE, team_key

Selection = Column | None


def in_range(column: str, bounds: Sequence | None) -> Selection:
    """Match values in an inclusive range, such as a histogram brush selection."""
    return F.col(column).between(*bounds) if bounds else None


def in_values(column: str, values: Sequence | None) -> Selection:
    """Match any of ``values``, which may include None to match nulls."""
    if not values:
        return None
    condition = F.col(column).isin([value for value in values if value is not None])
    return condition | F.col(column).isNull() if None in values else condition


def contains_text(columns: Sequence[str], text: str | None) -> Selection:
    """Match a case-sensitive substring in any of the columns. ``%`` and ``_`` act as SQL LIKE wildcards."""
    pattern = (text or "").strip(WHITE_SPACE).replace("\\", "\\\\")
    return (
        any_of(F.col(column).like(f"%{pattern}%") for column in columns)
        if pattern
        else None
    )


def roster_contains_team(roster: Column | str, team: str | None) -> Selection:
    """Match rosters that contain ``team``, given as a team key or a team number."""
    return (
        F.array_contains(roster, team_key(F.lit(team)))
        if (team or "").strip(WHITE_SPACE)
        else None
    )


def any_of(selections: Iterable[Selection]) -> Column:
    """Combine the active filters with OR. Matches every row if none is set."""
    return _combine_selections(operator.or_, selections)


def all_of(selections: Iterable[Selection]) -> Column:
    """Combine the active filters with AND. Matches every row if none is set."""
    return _combine_selections(operator.and_, selections)


def _combine_selections(op, selections: Iterable[Selection]) -> Column:
    active = [selection for selection in selections if selection is not None]
    return reduce(op, active) if active else F.lit(True)
