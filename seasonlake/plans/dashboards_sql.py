"""DuckDB reference queries for the examples in ``dashboards``."""

from seasonlake.plans.momentum_sql import EVENT_MOMENTUM
from seasonlake.plans.phase_traces_sql import PHASE_SCORE_TRACES
from seasonlake.plans.winning_scores_sql import WINNING_SCORES_ALL_YEARS

CHART_ORDERED_BARS = f"""
    WITH chosen AS (FROM ({WINNING_SCORES_ALL_YEARS}) WHERE year = 2026),
    cells AS (
        SELECT 'types' AS chart, event_type_enum AS bar, comp_level AS stack, count(*)::DOUBLE AS value
        FROM chosen GROUP BY ALL
        UNION ALL SELECT 'levels', comp_level, NULL, count(*) FROM chosen GROUP BY comp_level
        UNION ALL SELECT 'events', event_name, NULL, sum(score)::DOUBLE / count(*) FROM chosen GROUP BY event_name
    ),
    bars AS (
        SELECT chart, bar, sum(value) AS height, rank() OVER (PARTITION BY chart ORDER BY height DESC) AS position
        FROM cells GROUP BY chart, bar
    )
    SELECT cells.*, height, position
    FROM cells JOIN bars ON cells.chart = bars.chart AND cells.bar IS NOT DISTINCT FROM bars.bar
"""

CHART_LINES_AND_ARROWS = f"""
    SELECT 'line' AS mark, match_key AS series, coalesce(stage_order, 6) AS point, delta::DOUBLE AS x1,
           NULL::DOUBLE AS x2, NULL::DOUBLE AS y1, NULL::DOUBLE AS y2, stage_name AS y_label,
           alliance AS stroke_label, NULL::DOUBLE AS stroke_value
    FROM ({PHASE_SCORE_TRACES}) WHERE total_score BETWEEN 150 AND 250
    UNION ALL
    SELECT 'arrow', event_name, 1, avg_start_percentile, avg_end_percentile, team_count, team_count, NULL, NULL,
           avg_momentum
    FROM ({EVENT_MOMENTUM})
"""
