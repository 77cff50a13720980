"""Input table schemas and column groups shared across jobs."""

# Number of networks covering a grid cell: 2G, 4G, 3G, any 5G, and three 5G variants.
MEASURES = ("gsm_out", "lte", "umts", "nr", "nr_dss", "nr_nsa_sa", "nr_sa")

# Columns that archives may contain but that are never stored in the coverage table.
EXCLUDED_COLUMNS = ("geom", "nr_gesamt", "nr_alle")

STATE = "partitioned"
RELEASE = "change_from"
CELL_KEY = (STATE, "id")
DELIVERY_KEY = (STATE, RELEASE)

SNAPSHOT_TEXT_COLUMNS = (
    "aktuelle_projecttitleversion",
    "antragsteller",
    "rs_antragsteller",
    "eakte",
    "foerdergegenstand",
    "status",
    "eingereicht",
    "technology",
    "phase",
    "call",
)

QUEUE_TEXT_LIMIT = 30

# Schema of the queue table, mapping column names to data types.
QUEUE_COLUMNS = {
    "gid": "bigint",
    "fod_id": "bigint",
    "vs": "string",
    "eakte": "string",
    "antragsteller": "string",
    "uploaded": "string",
    "eingereicht": "string",
    "added_queue": "string",
    "foerdergegenstand": "string",
    "status": "string",
    "call": "string",
    "phase": "string",
    "vdsl": "string",
    "fttc": "string",
    "ftth": "string",
    "fttb": "string",
    "lyrcount": "int",
    "regionalschluessel": "string",
    "geonode": "timestamp_ntz",
    "server3_pruef_prod": "timestamp_ntz",
    "imported_at": "timestamp_ntz",
    "import_error": "string",
}

QUEUE_DDL = ", ".join(
    f"{name} varchar({QUEUE_TEXT_LIMIT})" if dtype == "string" else f"{name} {dtype}"
    for name, dtype in QUEUE_COLUMNS.items()
)

_FEATURE_UPLOADS_DDL = (
    "feature_id bigint, properties map<string,string>, timestamp timestamp_ntz"
)
_SNAPSHOT_TEXT_DDL = ", ".join(f"{name} string" for name in SNAPSHOT_TEXT_COLUMNS)
_MEASURES_DDL = ", ".join(f"{name} double" for name in MEASURES)

SCHEMAS = {
    "np_uploads": _FEATURE_UPLOADS_DDL,
    "mitt_uploads": _FEATURE_UPLOADS_DDL,
    "vn_uploads": _FEATURE_UPLOADS_DDL,
    "ads_uploads": "fod_id bigint, np_version string, created_at timestamp_ntz",
    "project_snapshots": f"fid bigint, fod_id bigint, {_SNAPSHOT_TEXT_DDL}",
    "upload_queue": ", ".join(
        f"{name} {dtype}" for name, dtype in QUEUE_COLUMNS.items()
    ),
    "state_bridge": "kennung bigint, bundesland string, data_format string, last_upload string",
    "portal_pages": (
        "fetch_id bigint, url string, status int, fetched_at timestamp_ntz, html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "release_archives": "url string, status int, fetched_at timestamp_ntz, content binary",
    "landed_pieces": "piece_id bigint, path string, data binary",
    "coverage_rows": (
        f"row_id bigint, id string, {_MEASURES_DDL}, "
        "change_from string, partitioned bigint, loaded_at timestamp_ntz"
    ),
    "catalog_columns": (
        "table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string"
    ),
}
