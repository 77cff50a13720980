"""DuckDB SQL equivalents of the coverage analyses, run on views named after the input tables."""

from gridtally.plans.history.sql import (
    CALENDAR,
    CELL_PAIRS,
    CELLS,
    LEVEL_LIST,
    LEVEL_PAIRS,
    first_day_sql,
)
from gridtally.plans.uploads.sql import PROJECT_STATES
from gridtally.schemas import MEASURES

_CELL_LEVELS = f"""
SELECT partitioned, id, change_from, pos, unnest({list(MEASURES)}) AS measure,
       unnest(range({len(MEASURES)})) AS place, unnest(levels) AS level
FROM ({CELLS})
"""

COVERAGE_SHARE_TREND = f"""
WITH shares AS (
    SELECT partitioned, change_from, pos, measure, count(*) AS cells,
           count(*) FILTER (level > 0.5) AS served, served / cells AS share
    FROM ({_CELL_LEVELS}) GROUP BY change_from, pos, measure, ROLLUP (partitioned)
)
SELECT n.* EXCLUDE (pos), n.share - o.share AS share_change
FROM shares n LEFT JOIN shares o
  ON o.partitioned IS NOT DISTINCT FROM n.partitioned AND o.measure = n.measure
 AND o.pos = n.pos - 1
"""

FORECAST_COVERAGE_SHARE = f"""
SELECT partitioned, measure, count(*) AS points, regr_intercept(share, x) AS fitted_share,
       least(1, greatest(0, fitted_share + 3 * regr_slope(share, x))) AS forecast_share
FROM (SELECT *, date_diff('month', (SELECT max(valid_from::DATE) FROM ({CALENDAR})),
                          {first_day_sql("change_from")}) AS x
      FROM ({COVERAGE_SHARE_TREND}))
WHERE partitioned IS NOT NULL AND x IS NOT NULL AND measure IN ('lte', 'nr', 'nr_sa')
GROUP BY partitioned, measure HAVING points >= 3
"""

LEVEL_TRANSITIONS = f"""
SELECT *, cells / sum(cells) OVER (PARTITION BY change_from, measure, old_level) AS share
FROM (SELECT change_from, measure, old_level, new_level, count(*) AS cells
      FROM ({LEVEL_PAIRS}) GROUP BY ALL)
"""

UNSTABLE_CELLS = f"""
SELECT partitioned, id, measure, count(*) FILTER (flip) AS flips,
       count(*) FILTER (flip AND old_level > 0.5) AS losses, count(*) AS pairs,
       max(change_from) FILTER (flip) AS last_flip
FROM (SELECT *, (old_level > 0.5) <> (new_level > 0.5) AS flip FROM ({LEVEL_PAIRS}))
GROUP BY ALL HAVING flips >= 2
"""

ROLLOUT_COHORTS = f"""
SELECT partitioned, first_lte, first_nr, count(*) AS cells,
       date_diff('month', {first_day_sql("first_lte")}, {first_day_sql("first_nr")})::INT AS months_between
FROM (SELECT partitioned, id, min(change_from) FILTER (lte > 0.5) AS first_lte,
             min(change_from) FILTER (nr > 0.5) AS first_nr
      FROM ({CELLS}) GROUP BY ALL)
GROUP BY partitioned, first_lte, first_nr
"""

DUPLICATE_CELL_KEYS = f"""
SELECT partitioned, change_from, id, count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       count(DISTINCT {LEVEL_LIST}) AS variants, variants > 1 AS conflicting,
       max(row_id) AS kept_row_id
FROM coverage_rows WHERE id IS NOT NULL GROUP BY partitioned, change_from, id HAVING copies > 1
"""

DELIVERY_QUALITY_PROFILE = f"""
SELECT partitioned, change_from, measure, count(*) AS row_count,
       count(*) FILTER (v IS NULL) AS "nulls", count(*) FILTER (NOT isfinite(v)) AS non_finite,
       count(*) FILTER (isfinite(v) AND v < 0) AS negatives,
       count(*) FILTER (isfinite(v) AND v <> floor(v)) AS fractions,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       avg(v) FILTER (isfinite(v)) AS mean_value, count(v) = 0 AS omitted
FROM (SELECT partitioned, change_from, unnest({list(MEASURES)}) AS measure,
             unnest([{", ".join(MEASURES)}]) AS v
      FROM coverage_rows)
GROUP BY ALL
"""

DELIVERY_GAPS = f"""
WITH delivered AS (
    SELECT partitioned AS kennung, change_from, count(*) AS n, count(DISTINCT loaded_at) AS times,
           min(loaded_at) AS first_loaded_at
    FROM coverage_rows GROUP BY ALL
),
states AS (SELECT kennung FROM state_bridge UNION SELECT kennung FROM delivered)
SELECT s.kennung, c.change_from, coalesce(n, 0) AS row_count, coalesce(times, 0) AS loads,
       first_loaded_at,
       CASE WHEN n IS NULL THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM delivered o
                         WHERE o.kennung = d.kennung AND o.change_from > d.change_from
                           AND o.first_loaded_at < d.first_loaded_at) THEN 'late'
            WHEN times > 1 THEN 'reloaded' ELSE 'ok' END AS verdict
FROM states s JOIN ({CALENDAR}) c ON true
LEFT JOIN delivered d ON d.kennung = s.kennung AND d.change_from = c.change_from
"""

BORDER_CELL_CONFLICTS = f"""
SELECT id, change_from, states, first_state, last_state,
       string_agg(measure, ',' ORDER BY place) AS measures
FROM (SELECT id, change_from, measure, place, count(*) AS states, min(partitioned) AS first_state,
             max(partitioned) AS last_state
      FROM ({_CELL_LEVELS}) GROUP BY ALL HAVING min(level) < max(level))
GROUP BY ALL
"""

UNUSUAL_DELIVERIES = f"""
WITH rates AS (
    SELECT partitioned, change_from, count(*) AS compared,
           count(*) FILTER (levels <> old_levels) AS changed, changed / compared AS change_rate
    FROM ({CELL_PAIRS}) GROUP BY partitioned, change_from
),
centred AS (SELECT *, median(change_rate) OVER (PARTITION BY change_from) AS median_rate FROM rates)
SELECT *, median(abs(change_rate - median_rate)) OVER (PARTITION BY change_from) AS spread,
       abs(change_rate - median_rate) - 5 * spread > 1e-9 AS unusual
FROM centred
"""

SWAPPED_MEASURE_COLUMNS = f"""
SELECT partitioned, change_from, a.measure || ',' || b.measure AS measures,
       count(*) AS telling_cells,
       count(*) FILTER (a.new_level = b.old_level AND b.new_level = a.old_level) AS swapped_cells
FROM ({LEVEL_PAIRS}) a JOIN ({LEVEL_PAIRS}) b USING (partitioned, id, change_from)
WHERE a.place < b.place AND a.old_level <> b.old_level
GROUP BY ALL HAVING swapped_cells > telling_cells / 2
"""

MISSPELLED_CELL_IDS = r"""
WITH repaired AS (
    SELECT *, regexp_replace(id, '(?i)^[ \t\r\n]*100mN(\d{5})E(\d{5})[ \t\r\n]*$', '100mN\1E\2')
              AS grid_id
    FROM coverage_rows
)
SELECT partitioned, change_from, grid_id, id, count(*) AS row_count,
       bool_or(id = grid_id) OVER (PARTITION BY partitioned, change_from, grid_id) AS also_delivered
FROM repaired GROUP BY partitioned, change_from, grid_id, id QUALIFY id <> grid_id
"""

FUNDING_VERSUS_COVERAGE = f"""
WITH newest AS (SELECT partitioned, max(change_from) AS change_from FROM coverage_rows GROUP BY ALL)
SELECT kennung, bundesland, n.change_from AS "release", count(id) AS cells,
       count(id) FILTER (lte < 1 AND nr < 1) AS dead_cells, coalesce(funded, 0) AS projects,
       projects / nullif(dead_cells, 0) AS projects_per_dead_cell
FROM state_bridge
LEFT JOIN newest n ON n.partitioned = kennung
LEFT JOIN ({CELLS}) c ON c.partitioned = kennung AND c.change_from = n.change_from
LEFT JOIN (SELECT state, count(*) AS funded FROM ({PROJECT_STATES}) GROUP BY ALL) ON state = kennung
GROUP BY kennung, bundesland, n.change_from, funded
"""

_SQUARES_AND_STEPS = f"""
squares AS MATERIALIZED (
    SELECT id, try_cast(id[6:10] AS BIGINT) * 1000000 + try_cast(id[12:16] AS BIGINT) AS place,
           bool_or(lte > 0.5 OR nr > 0.5) AS served
    FROM ({CELLS})
    WHERE next_release IS NULL AND regexp_full_match(id, '100mN[0-9]{{5}}E[0-9]{{5}}')
    GROUP BY id
),
steps AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM (SELECT id, place + unnest([1, -1, 1000000, -1000000]) AS beside FROM squares) a
    JOIN squares b ON b.place = a.beside AND NOT b.served
)
"""

DEAD_ZONE_REGIONS = f"""
WITH RECURSIVE {_SQUARES_AND_STEPS},
reached(id, origin) AS (
    SELECT id, id FROM squares WHERE NOT served
    UNION
    SELECT target, origin FROM reached JOIN steps ON source = id WHERE origin < target
)
SELECT id, min(origin) AS zone_id, count(*) OVER (PARTITION BY min(origin)) AS zone_cells
FROM reached GROUP BY id
"""

DISTANCE_TO_COVERAGE = f"""
WITH RECURSIVE {_SQUARES_AND_STEPS},
reached(id, hops, nearest_id) USING KEY (id) AS (
    SELECT id, 0, id FROM squares WHERE served
    UNION ALL
    SELECT target, min(r.hops) + 1, min(r.nearest_id)
    FROM reached r JOIN steps ON source = r.id
    WHERE target NOT IN (SELECT id FROM recurring.reached) GROUP BY target
)
SELECT id, hops, nearest_id FROM squares LEFT JOIN reached USING (id) WHERE NOT served
"""
