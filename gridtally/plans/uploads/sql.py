"""DuckDB SQL versions of the upload and project reports, over views named after the input tables."""

from gridtally.schemas import SNAPSHOT_TEXT_COLUMNS

_TEXT_TIEBREAK_ORDER = ", ".join(
    f'"{name}" DESC NULLS LAST' for name in SNAPSHOT_TEXT_COLUMNS
)

_FEATURES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, properties['fod_id'] AS fid, properties['version'] AS vs,
               properties['layer'] AS layer, "timestamp" AS ts, feature_id
        FROM {source}_uploads"""
    for source in ("np", "mitt", "vn")
)

UPLOAD_ROWS = f"""
SELECT *,
       CASE WHEN regexp_full_match(fid, ' *[+-]?[0-9]{{1,18}} *') THEN trim(fid)::BIGINT END
           AS project,
       CASE WHEN length(vs) = 1 OR vs[2] = '0' THEN '1 Antragstellung'
            WHEN vs[2] = '1' THEN '2 Planung'
            WHEN vs[2] = '2' THEN '3 Zwischennachweis'
            WHEN vs[2] = '3' THEN '4 Verwendungsnachweis' END AS phase,
       source = 'np' AND (vs IS NULL OR vs IN ('531', '631', '931')) AS excluded
FROM ({_FEATURES}
      UNION ALL
      SELECT 'ads', fod_id::VARCHAR, np_version, NULL, created_at, NULL FROM ads_uploads)
"""

LATEST_PROJECT_SNAPSHOT = f"""
SELECT fod_id, * EXCLUDE (fod_id) FROM project_snapshots WHERE fod_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY fid DESC NULLS FIRST, {_TEXT_TIEBREAK_ORDER}) = 1
"""

_RECENT_GROUPS = f"""
SELECT source, fid, vs, project, phase, max(ts) AS last_upload,
       (CASE WHEN source = 'ads' THEN 1 ELSE count(DISTINCT layer) END)::INT AS lyrcount
FROM ({UPLOAD_ROWS})
WHERE NOT excluded AND (source = 'ads' OR ts >= TIMESTAMP '2025-09-09 12:00:00')
GROUP BY source, fid, vs, project, phase
"""

UPLOAD_SUMMARY = (
    f"SELECT source, fid, vs, last_upload, lyrcount FROM ({_RECENT_GROUPS})"
)


def report_columns_sql(groups_sql: str) -> str:
    """Build a query that selects the report columns, then the other columns of `groups_sql`."""
    return f"""
    SELECT project AS fod_id, vs, antragsteller, rs_antragsteller AS regionalschluessel, eakte,
           foerdergegenstand, status, eingereicht,
           CASE WHEN regexp_matches(lower(technology), 'vdsl|vectoring') THEN 'VDSL' END AS vdsl,
           CASE WHEN contains(lower(technology), 'fttc') THEN 'FTTC' END AS fttc,
           CASE WHEN contains(lower(technology), 'ftth') THEN 'FTTH'
                WHEN technology IS NULL AND project IS NOT NULL
                THEN if(project < 1000000, 'FTTH/B', 'FTTH') END AS ftth,
           CASE WHEN contains(lower(technology), 'fttb') THEN 'FTTB' END AS fttb,
           g.phase, coalesce(nullif("call", 'NULL'), '0.unbekannt') AS "call", lyrcount,
           strftime(last_upload, '%d.%m.%Y, %H:%M:%S') AS uploaded,
           g.* EXCLUDE (project, vs, phase, lyrcount)
    FROM ({groups_sql}) g LEFT JOIN ({LATEST_PROJECT_SNAPSHOT}) s ON g.fid = s.fod_id::VARCHAR
    WHERE last_upload IS NOT NULL AND (g.fid IS NULL OR project IS NOT NULL)
    """


ENRICHED_GROUPS = report_columns_sql(_RECENT_GROUPS)

UPLOAD_REPORT = f"SELECT * EXCLUDE (source, fid, last_upload) FROM ({ENRICHED_GROUPS})"

UPLOAD_QUALITY_AUDIT = f"""
SELECT source,
       CASE WHEN ts IS NULL THEN 'undated'
            WHEN source <> 'ads' AND ts < TIMESTAMP '2025-09-09 12:00:00' THEN 'too_old'
            WHEN excluded THEN 'excluded_version'
            WHEN fid IS NULL THEN 'no_project'
            WHEN project IS NULL THEN 'bad_project'
            WHEN known IS NULL THEN 'no_snapshot'
            ELSE 'ok' END AS outcome,
       count(*) AS row_count, count(DISTINCT fid) AS projects
FROM ({UPLOAD_ROWS})
LEFT JOIN (SELECT DISTINCT fod_id::VARCHAR AS known FROM project_snapshots) ON fid = known
GROUP BY ALL
"""

_FIELD_PAIRS = " UNION ALL ".join(f"""SELECT fod_id, fid, '{field}' AS field,
               lag(fid) OVER (PARTITION BY fod_id ORDER BY fid) AS prev_fid,
               lag("{field}") OVER (PARTITION BY fod_id ORDER BY fid) AS old_value,
               "{field}" AS new_value
        FROM kept""" for field in ("status", "technology", "call", "antragsteller"))

SNAPSHOT_FIELD_CHANGES = f"""
WITH kept AS (
    SELECT * FROM project_snapshots WHERE fod_id IS NOT NULL AND fid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fod_id, fid ORDER BY {_TEXT_TIEBREAK_ORDER}) = 1
)
SELECT * FROM ({_FIELD_PAIRS}) WHERE prev_fid IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

PROJECT_STATES = f"""
SELECT *, CASE WHEN regexp_full_match(rs_antragsteller, '[0-9]{{12}}')
               THEN rs_antragsteller[:2]::BIGINT END AS state
FROM ({LATEST_PROJECT_SNAPSHOT})
"""

TECHNOLOGY_MIX_BY_CALL = f"""
SELECT kennung, coalesce(nullif(p."call", 'NULL'), '0.unbekannt') AS "call", count(*) AS projects,
       count(*) FILTER (regexp_matches(lower(technology), 'vdsl|vectoring')) AS vdsl,
       count(*) FILTER (contains(lower(technology), 'fttc')) AS fttc,
       count(*) FILTER (contains(lower(technology), 'ftth')) AS ftth,
       count(*) FILTER (contains(lower(technology), 'fttb')) AS fttb,
       count(*) FILTER (technology IS NULL AND fod_id >= 1000000) AS assumed_ftth,
       count(*) FILTER (technology IS NULL AND fod_id < 1000000) AS assumed_ftth_b
FROM ({PROJECT_STATES}) p LEFT JOIN state_bridge ON state = kennung
GROUP BY 1, 2
"""

PROJECT_FAMILIES = """
WITH RECURSIVE
uses AS (
    SELECT fod_id, 'file ' || eakte AS shared FROM project_snapshots WHERE eakte <> ''
    UNION
    SELECT fod_id, 'key ' || rs_antragsteller FROM project_snapshots WHERE rs_antragsteller <> ''
),
spokes AS (
    SELECT fod_id AS a, min(fod_id) OVER (PARTITION BY shared) AS b
    FROM uses WHERE fod_id IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(fod_id, origin) AS (
    SELECT fod_id, fod_id FROM project_snapshots WHERE fod_id IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON fod_id = a WHERE origin < b
)
SELECT fod_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY fod_id
"""

PROJECT_PHASE_PROGRESS = f"""
SELECT *, lag(phase) OVER w AS prev_phase,
       (first_upload::DATE - lag(first_upload::DATE) OVER w)::INT AS days_after_prev
FROM (SELECT project AS fod_id, phase, min(ts) AS first_upload, max(ts) AS last_upload,
             count(DISTINCT vs) AS versions
      FROM ({UPLOAD_ROWS})
      WHERE ts IS NOT NULL AND project IS NOT NULL AND phase IS NOT NULL
      GROUP BY ALL)
WINDOW w AS (PARTITION BY fod_id ORDER BY phase)
"""

PLAN_LAYER_CHANGES = f"""
WITH versions AS (
    SELECT fid, vs, min(ts) AS since, list_sort(list_distinct(list(layer))) AS own
    FROM ({UPLOAD_ROWS})
    WHERE source = 'np' AND ts IS NOT NULL AND fid IS NOT NULL AND vs IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(vs) OVER w AS prev_vs, lag(own) OVER w AS earlier
    FROM versions WINDOW w AS (PARTITION BY fid ORDER BY since, vs)
)
SELECT fid, vs, prev_vs, len(own) AS layers,
       CASE WHEN prev_vs IS NOT NULL THEN coalesce(
           array_to_string([x FOR x IN own IF NOT list_contains(earlier, x)], '|'), '')
       END AS added,
       CASE WHEN prev_vs IS NOT NULL THEN coalesce(
           array_to_string([x FOR x IN earlier IF NOT list_contains(own, x)], '|'), '')
       END AS dropped
FROM paired
"""
