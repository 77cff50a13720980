"""DuckDB SQL equivalents of the history jobs and views, run on views named after the inputs."""

from gridtally.schemas import MEASURES

_MEASURE_COLUMNS = ", ".join(MEASURES)


def _level_sql(name: str) -> str:
    return f"if({name} IS NULL OR isnan({name}), 0, round_even({name}, 0))"


LEVELS = ", ".join(f"{_level_sql(name)} AS {name}" for name in MEASURES)
LEVEL_LIST = "[" + ", ".join(map(_level_sql, MEASURES)) + "]"


def first_day_sql(release_expr: str) -> str:
    """Build SQL for the first day of the release month in `release_expr`, or null if invalid."""
    is_valid_month = f"regexp_full_match({release_expr}, '[0-9]{{4}}(0[1-9]|1[0-2])')"
    return f"if({is_valid_month}, try_strptime({release_expr} || '01', '%Y%m%d')::DATE, NULL)"


def calendar_sql(relation: str) -> str:
    """Build SQL listing each release in `relation` with adjacent releases and validity dates."""
    start_date = first_day_sql("change_from")
    next_start_date = first_day_sql("next_release")
    return f"""
    SELECT *, {start_date}::VARCHAR AS valid_from,
           if(next_release IS NULL, last_day(make_date(9999, month({start_date}), 1)),
              {next_start_date} - 1)::VARCHAR AS valid_to
    FROM (SELECT change_from, (row_number() OVER w)::INT AS pos,
                 lag(change_from) OVER w AS prev_release, lead(change_from) OVER w AS next_release
          FROM (SELECT DISTINCT change_from FROM {relation}) WINDOW w AS (ORDER BY change_from))
    """


def history_sql(relation: str) -> str:
    """Build SQL for the change history of `relation`, which has the `coverage_rows` schema."""
    return f"""
    WITH kept AS (
        SELECT row_id, partitioned, id, change_from, {LEVEL_LIST} AS levels FROM {relation}
        QUALIFY id IS NULL OR row_id = max(row_id) OVER (PARTITION BY partitioned, id, change_from)
    )
    SELECT k.row_id, k.partitioned, k.id, k.change_from,
           CASE WHEN pos = 1 THEN 'initial' WHEN p.id IS NULL THEN 'new'
                WHEN p.levels = k.levels THEN 'unchanged' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'new' THEN '888888'
                WHEN change_type = 'unchanged' THEN prev_release
                WHEN next_release IS NULL THEN '999999' ELSE k.change_from END AS change_to,
           next_release IS NULL AS actual, valid_from, valid_to
    FROM kept k JOIN ({calendar_sql(relation)}) c ON k.change_from = c.change_from
    LEFT JOIN kept p
           ON p.partitioned = k.partitioned AND p.id = k.id AND p.change_from = prev_release
    """


CALENDAR = calendar_sql("coverage_rows")

CELLS = f"""
SELECT *, [{_MEASURE_COLUMNS}] AS levels
FROM (SELECT partitioned, id, change_from, row_id, {LEVELS} FROM coverage_rows WHERE id IS NOT NULL
      QUALIFY row_id = max(row_id) OVER (PARTITION BY partitioned, id, change_from))
JOIN ({CALENDAR}) USING (change_from)
"""

CELL_PAIRS = f"""
SELECT n.*, o.levels AS old_levels FROM ({CELLS}) n
JOIN ({CELLS}) o ON o.partitioned = n.partitioned AND o.id = n.id AND o.pos = n.pos - 1
"""

LEVEL_PAIRS = f"""
SELECT partitioned, id, change_from, prev_release, next_release,
       unnest({list(MEASURES)}) AS measure, unnest(range({len(MEASURES)})) AS place,
       unnest(old_levels) AS old_level, unnest(levels) AS new_level
FROM ({CELL_PAIRS})
"""

HISTORIZE_BACKFILL = history_sql("coverage_rows")

HISTORIZE_ADDED_MEASURE = f"""
SELECT n.row_id, n.partitioned, n.id, n.change_from, o.change_to AS old_change_to, n.change_to
FROM ({HISTORIZE_BACKFILL}) n
JOIN ({history_sql("(SELECT * REPLACE (0::DOUBLE AS nr_sa) FROM coverage_rows)")}) o
  ON o.row_id = n.row_id AND o.change_type <> n.change_type
"""

RELEASE_CALENDAR = f"""
SELECT change_from AS "release", pos, prev_release, next_release,
       concat_ws(',', change_from, next_release) AS pair,
       pos >= count(*) OVER () - 1 AS in_last_two, valid_from, valid_to, states
FROM ({CALENDAR})
JOIN (SELECT change_from, count(DISTINCT partitioned) AS states FROM coverage_rows GROUP BY ALL)
USING (change_from)
"""

PENDING_RELEASE_GATE = """
WITH flagged AS (
    SELECT *, loaded_at > TIMESTAMP '2024-01-15 00:00:00' AS pending FROM coverage_rows
),
ranked AS (
    SELECT *, max(change_from) FILTER (pending) OVER () AS newest_pending,
           max(change_from) FILTER (NOT pending) OVER (PARTITION BY partitioned) AS so_far
    FROM flagged
)
SELECT partitioned, count(*) FILTER (pending) AS pending_rows, newest_pending,
       count(*) FILTER (pending AND change_from = newest_pending) > 0 AS must_run,
       string_agg(DISTINCT change_from, ',' ORDER BY change_from)
           FILTER (pending OR change_from = so_far) AS open_releases
FROM ranked GROUP BY partitioned, newest_pending
"""

COMPARE_LATEST_RELEASES = f"""
SELECT partitioned, id, prev_release, change_from AS "release",
       bool_or(old_level <> new_level) AS changed,
       coalesce(string_agg(measure, ',' ORDER BY place) FILTER (old_level <> new_level), '')
           AS changed_measures,
       (count(*) FILTER (new_level > old_level))::INT AS risen,
       (count(*) FILTER (new_level < old_level))::INT AS fallen
FROM ({LEVEL_PAIRS}) WHERE next_release IS NULL GROUP BY ALL
"""

UNMATCHED_IDS = f"""
WITH seen AS (
    SELECT *, lag(change_from) OVER w AS earlier, lead(change_from) OVER w AS later
    FROM ({CELLS}) WINDOW w AS (PARTITION BY partitioned, id ORDER BY pos)
)
SELECT partitioned, id, change_from, if(earlier IS NULL, 'appeared', 'returned') AS event,
       earlier AS last_seen
FROM seen WHERE pos > 1 AND earlier IS DISTINCT FROM prev_release
UNION ALL
SELECT partitioned, id, next_release, 'vanished', change_from
FROM seen WHERE next_release IS NOT NULL AND later IS DISTINCT FROM next_release
"""

_CHANGE_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (kind = '{kind}') AS n_{kind}"
    for kind in (
        "initial",
        "new",
        "changed",
        "unchanged",
        "vanished",
        "null_id",
        "superseded",
    )
)

CHANGE_COUNTS = f"""
WITH kinds AS (
    SELECT r.partitioned, r.change_from,
           if(r.id IS NULL, 'null_id', coalesce(change_type, 'superseded')) AS kind
    FROM coverage_rows r LEFT JOIN ({HISTORIZE_BACKFILL}) h ON h.row_id = r.row_id
    UNION ALL
    SELECT partitioned, change_from, event FROM ({UNMATCHED_IDS})
)
SELECT partitioned, change_from, {_CHANGE_COUNT_EXPRS}
FROM (SELECT * FROM (SELECT DISTINCT partitioned FROM coverage_rows), ({CALENDAR}))
LEFT JOIN kinds USING (partitioned, change_from) GROUP BY ALL
"""

MEASURE_CHANGE_LOG = f"""
SELECT partitioned, id, change_from, measure, prev_release, old_level, new_level
FROM ({LEVEL_PAIRS}) WHERE old_level <> new_level
"""

HISTORY_VERSIONS = f"""
WITH runs AS (
    SELECT partitioned, id, {_MEASURE_COLUMNS}, min(change_from) AS first_release,
           max(change_from) AS last_release, count(*)::INT AS releases,
           arg_max_null(next_release, pos) AS after_run
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY partitioned, id, levels ORDER BY pos)
                    AS island
          FROM ({CELLS}))
    GROUP BY partitioned, id, {_MEASURE_COLUMNS}, island
)
SELECT partitioned, id, (row_number() OVER w)::INT AS version_no, first_release, last_release,
       releases,
       CASE WHEN lead(first_release) OVER w = after_run THEN 'changed'
            WHEN after_run IS NOT NULL THEN 'vanished' END AS ended_by, {_MEASURE_COLUMNS}
FROM runs WINDOW w AS (PARTITION BY partitioned, id ORDER BY first_release)
"""

COVERAGE_AS_OF = f"""
SELECT partitioned, id, change_from, row_id, {LEVELS} FROM coverage_rows
WHERE loaded_at <= TIMESTAMP '2023-05-15 00:00:00'
  AND {first_day_sql("change_from")} <= DATE '2023-02-15'
QUALIFY id IS NOT NULL AND change_from = max(change_from) OVER (PARTITION BY partitioned)
    AND row_id = max(row_id) OVER (PARTITION BY partitioned, id, change_from)
"""

CURRENT_COVERAGE_UPSERT = f"""
SELECT partitioned, id, change_from, row_id,
       min(change_from) OVER (PARTITION BY partitioned, id) AS first_release,
       change_from < max(change_from) OVER (PARTITION BY partitioned) AS retired, {LEVELS}
FROM coverage_rows
QUALIFY id IS NOT NULL
    AND row_number() OVER (PARTITION BY partitioned, id ORDER BY change_from DESC, row_id DESC) = 1
"""
