"""DuckDB SQL equivalents of the ``phase_traces`` queries with their default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES
from seasonlake.operators.documents_sql import SIDE_POINTS_CTE

_TRACE_TABLES = f"""
    {APPEARANCE_CTES}, {SIDE_POINTS_CTE},
    staged AS (
        SELECT *, unnest([
            (1, 'Initial', 0),
            (2, 'Auto', list_sum([0, auto])),
            (3, 'Transition', list_sum([0, auto, transition])),
            (4, '1st Shift', list_sum([0, auto, transition, early])),
            (5, '2nd Shift', list_sum([0, auto, transition, early, late])),
            (NULL, 'Final', total)
        ]::STRUCT(stage_order INTEGER, stage_name VARCHAR, running BIGINT)[], recursive := true)
        FROM side_points WHERE score > 0 AND other_score > 0
    ),
    opposed AS (
        SELECT own.*, other.running AS other_running
        FROM staged AS own JOIN staged AS other USING (key, stage_name) WHERE own.alliance <> other.alliance
    ),
    traces AS (
        SELECT comp_level, teams, key AS match, event_key AS event, stage_name, stage_order, alliance,
               key || '_' || alliance AS match_key, running AS score, other_running AS other_score,
               running - other_running AS delta, total AS total_score
        FROM opposed WHERE event_key IN (SELECT key FROM lake_events)
    )
"""

PHASE_SCORE_TRACES = f"WITH {_TRACE_TABLES} FROM traces"

PHASE_TRACES_FILTERED = f"""
    WITH {_TRACE_TABLES} FROM traces
    WHERE 'team7' IN teams AND (contains(match, 'qm') OR contains(event, 'qm')) AND total_score BETWEEN 100 AND 300
"""

PHASE_SCORE_HISTOGRAM = f"""
    WITH {_TRACE_TABLES}
    SELECT floor(total_score / 20)::BIGINT * 20 AS bin_lo, bin_lo + 20 AS bin_hi, count(*) AS n
    FROM traces WHERE total_score IS NOT NULL GROUP BY ALL
"""

PHASE_COMEBACK_RATES = f"""
    WITH {_TRACE_TABLES}
    SELECT stage_name, (other_running - running) // 10 * 10 AS deficit_lo, count(*) AS match_count,
           count(*) FILTER (score > other_score) AS comebacks, comebacks / match_count AS comeback_rate
    FROM opposed WHERE stage_order > 1 AND running < other_running
    GROUP BY stage_name, deficit_lo
"""
