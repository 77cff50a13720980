"""DuckDB SQL equivalents of the queue jobs and reports, over views named after the input tables.

A sync may assign any unused gid to new entries, so the sync queries omit that column.
"""

from gridtally.plans.queue.sync import REPORT_TEXTS
from gridtally.plans.uploads.sql import (
    ENRICHED_GROUPS,
    LATEST_PROJECT_SNAPSHOT,
    UPLOAD_REPORT,
    UPLOAD_ROWS,
    report_columns_sql,
)

WITHIN_QUEUE_TEXT_LIMIT = " AND ".join(
    f'coalesce(length("{name}"), 0) <= 30' for name in REPORT_TEXTS
)

_PRECEDENCE = "list_position(['np', 'ads', 'mitt', 'vn'], source), fid"


def _count_queued_sql(*columns: str) -> str:
    match_condition = " AND ".join(
        f"q.{name} IS NOT DISTINCT FROM r.{name}" for name in columns
    )
    return f"(SELECT count(*) FROM upload_queue q WHERE {match_condition})"


def _new_entries_sql(
    is_new: str, groups_sql: str = ENRICHED_GROUPS, order_by: str = _PRECEDENCE
) -> str:
    return f"""
    SELECT * EXCLUDE (source, fid, last_upload) FROM ({groups_sql}) r WHERE {is_new} AND {WITHIN_QUEUE_TEXT_LIMIT}
    QUALIFY row_number() OVER (PARTITION BY fod_id, vs, uploaded ORDER BY {order_by}) = 1
    """


_KEY_MATCH_COUNT = _count_queued_sql("fod_id", "vs", "uploaded")

NEW_PER_COLUMN = _new_entries_sql(
    f"{_count_queued_sql('fod_id')} + {_count_queued_sql('vs')} + {_count_queued_sql('uploaded')} = 0"
)

NEW_BY_KEY = _new_entries_sql(f"{_KEY_MATCH_COUNT} = 0")

_TEXTS_WITH_NULL_PLACEHOLDER = ", ".join(
    f"""coalesce("{name}", 'None') AS "{name}" """ for name in REPORT_TEXTS
)

REBUILT_ENTRIES = f"SELECT * REPLACE ({_TEXTS_WITH_NULL_PLACEHOLDER}) FROM ({_new_entries_sql('true')})"

_DAILY_GROUPS = f"""
SELECT run_at, source, fid, vs, project, phase, max(ts) AS last_upload,
       (CASE WHEN source = 'ads' THEN 1 ELSE count(DISTINCT layer) END)::INT AS lyrcount
FROM ({UPLOAD_ROWS})
JOIN generate_series(TIMESTAMP '2025-09-30 12:00:00', TIMESTAMP '2025-10-09 12:00:00',
                     INTERVAL 1 DAY) runs(run_at) ON ts <= run_at
WHERE NOT excluded AND (source = 'ads' OR ts >= run_at - INTERVAL 1 MONTH)
GROUP BY run_at, source, fid, vs, project, phase
"""

QUEUE_SYNC_DAILY_RUNS = f"""
SELECT fod_id, vs, uploaded, run_at, phase, lyrcount
FROM ({_new_entries_sql(f"{_KEY_MATCH_COUNT} = 0", report_columns_sql(_DAILY_GROUPS), f"run_at, {_PRECEDENCE}")})
"""

QUEUE_VIEW = """
SELECT gid, fod_id, vs, antragsteller, regionalschluessel, eakte, foerdergegenstand, status,
       eingereicht,
       if(regexp_matches(lower(vdsl), 'vdsl|vectoring'), 'VDSL', NULL) AS vdsl,
       if(contains(lower(fttc), 'fttc'), 'FTTC', NULL) AS fttc,
       CASE WHEN contains(lower(ftth), 'ftth') THEN 'FTTH'
            WHEN ftth IS NULL AND fod_id IS NOT NULL
            THEN if(fod_id < 1000000, 'FTTH/B', 'FTTH') END AS ftth,
       if(contains(lower(fttb), 'fttb'), 'FTTB', NULL) AS fttb,
       phase, coalesce(nullif("call", 'NULL'), '0.unbekannt') AS "call",
       coalesce(lyrcount, 1) AS lyrcount, coalesce(uploaded, 'unbekannt') AS uploaded
FROM upload_queue
"""

QUEUE_DIFF_REPORT = f"""
SELECT *, CASE WHEN queue_rows > 0 THEN 'queued'
               WHEN project_known OR version_known OR time_known THEN 'missed'
               ELSE 'new' END AS verdict
FROM (SELECT *, {_KEY_MATCH_COUNT} AS queue_rows, {_count_queued_sql("fod_id")} > 0 AS project_known,
             {_count_queued_sql("vs")} > 0 AS version_known, {_count_queued_sql("uploaded")} > 0 AS time_known
      FROM (SELECT fod_id, vs, uploaded, count(*) AS report_rows
            FROM ({UPLOAD_REPORT}) GROUP BY ALL) r)
"""

QUEUE_MARK_DELETED = f"""
SELECT gid, fod_id, vs, q.uploaded AS old_uploaded, 'unbekannt' AS uploaded
FROM upload_queue q
WHERE fod_id IS NOT NULL AND q.uploaded IS DISTINCT FROM 'unbekannt' AND NOT EXISTS (
    SELECT 1 FROM ({UPLOAD_ROWS}) u
    WHERE ts IS NOT NULL AND project = fod_id AND coalesce(u.vs, 'None') = coalesce(q.vs, 'None'))
"""

QUEUE_REFRESH_DETAILS = f"""
SELECT gid, q.fod_id, s.antragsteller, s.eakte, s.status, s.rs_antragsteller AS regionalschluessel,
       concat_ws(',',
           if(s.antragsteller IS DISTINCT FROM q.antragsteller, 'antragsteller', NULL),
           if(s.eakte IS DISTINCT FROM q.eakte, 'eakte', NULL),
           if(s.status IS DISTINCT FROM q.status, 'status', NULL),
           if(s.rs_antragsteller IS DISTINCT FROM q.regionalschluessel, 'regionalschluessel', NULL)
       ) AS changed_columns
FROM upload_queue q JOIN ({LATEST_PROJECT_SNAPSHOT}) s ON q.fod_id = s.fod_id
WHERE imported_at IS NULL AND changed_columns <> ''
  AND greatest(0, length(s.antragsteller), length(s.eakte), length(s.status),
               length(s.rs_antragsteller)) <= 30
"""

QUEUE_COMPACT = """
SELECT *, count(*) OVER same AS copies
FROM (SELECT gid, fod_id, nullif(vs, 'None') AS vs, nullif(uploaded, 'None') AS uploaded,
             nullif(status, 'None') AS status, nullif("call", 'None') AS "call", imported_at
      FROM upload_queue)
WINDOW same AS (PARTITION BY fod_id, vs, uploaded, if(uploaded <> 'unbekannt', NULL, gid))
QUALIFY row_number() OVER (same ORDER BY imported_at IS NULL, gid) = 1
"""

TIMED_ENTRIES = """
SELECT * REPLACE (nullif(phase, 'None') AS phase),
       if(strftime(parsed, '%d.%m.%Y, %H:%M:%S') = uploaded, parsed, NULL) AS upload_time
FROM (SELECT *, try_strptime(uploaded, '%d.%m.%Y, %H:%M:%S') AS parsed FROM upload_queue)
"""

QUEUE_BACKLOG = f"""
SELECT phase,
       CASE WHEN import_error IS NOT NULL THEN 'failed'
            WHEN imported_at IS NOT NULL THEN 'imported'
            WHEN server3_pruef_prod IS NOT NULL THEN 'checked'
            WHEN geonode IS NOT NULL THEN 'published'
            ELSE 'waiting' END AS stage,
       count(*) AS entries, count(DISTINCT fod_id) AS projects,
       count(*) - count(upload_time) AS undated, min(upload_time) AS oldest_upload,
       avg(epoch(TIMESTAMP '2025-10-09 12:00:00') - epoch(upload_time)) / 86400 AS mean_age_days
FROM ({TIMED_ENTRIES}) GROUP BY ALL
"""

QUEUE_STAGE_FAULTS = f"""
SELECT gid, fod_id, stage, prev_stage, if(earlier IS NULL, 'skipped', 'out_of_order') AS fault,
       reached_at
FROM (SELECT gid, fod_id, unnest(['published', 'checked', 'imported']) AS stage,
             unnest(['uploaded', 'published', 'checked']) AS prev_stage,
             unnest([geonode, server3_pruef_prod, imported_at]) AS reached_at,
             unnest([upload_time, geonode, server3_pruef_prod]) AS earlier
      FROM ({TIMED_ENTRIES}))
WHERE reached_at < earlier OR (reached_at IS NOT NULL AND earlier IS NULL AND stage <> 'published')
"""
