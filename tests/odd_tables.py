"""Small input tables of edge-case values. All data, including the corrupt files, is synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta

from gridtally.plans.catalog.columns import HISTORY_COLUMNS
from gridtally.schemas import MEASURES

NAN = float("nan")
PORTAL_URL = "https://portal.example"
DOWNLOAD_LINK_CLASS = "downloadLink Publication FTzip"

PROJECT_IDS = [None, -3, 0, 7, 8, 42, 999_999, 1_000_000, 1_000_001, 2**63 - 1]
PROJECT_ID_STRINGS = [
    *map(str, PROJECT_IDS),
    None,
    "",
    "007",
    " 42 ",
    "+42",
    "42.0",
    "42\n",
    "٤٢",
    "55",
]
VERSIONS = [None, "", "5", "101", "111", "121", "131", "191", "531"]
VERSIONS += [" 531", "None", "9" * 31, "😀0"]
LAYERS = [None, "", "a", "A", "a ", "é", "é", "x|y", "😀", "Ａ"]
TEXTS = [None, "", "None", "NULL", "null", "Amt", "amt ", "O'Neil", "ä" * 30, "😀" * 30]
TECHNOLOGIES = [
    None,
    "",
    "FTTH",
    "ftth/FTTB",
    "Vectoring, FTTC",
    "vDSL",
    "Funk",
    "FTTH/B",
    "None",
]
REGIONAL_KEYS = [
    None,
    "",
    "010000000001",
    "020000000002",
    "990000000003",
    "10000000001",
    "x",
]
UPLOAD_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 8, 30, 12),
    datetime(2025, 9, 9, 11, 59, 59, 999_999),
    datetime(2025, 9, 9, 12),
    datetime(2025, 9, 9, 12, 30),
    datetime(2025, 9, 9, 13, 0, 0, 1),
    datetime(2025, 10, 2, 12),
    datetime(2025, 10, 2, 12, 0, 0, 400_000),
    datetime(2025, 10, 26, 2, 30),
]
UPLOAD_TIME_STRINGS = [
    None,
    "None",
    "unbekannt",
    "30.03.2025, 02:30:00",
    "09.09.2025, 12:00:00",
    "01.12.2025, 00:00:00",
    "31.02.2025, 10:00:00",
    "01.09.2025, 24:00:00",
    "1.9.2025, 10:00:00",
    "2025-09-01 10:00:00",
]
MEASURE_VALUES = [None, NAN, -1.0, -0.4, 0.0, 0.5, 0.6, 1.0, 1.5, 2.0, 2.5, 3.0, 7.0]
RELEASES = ["", "202210", "202301", "202304", "202313", "202401", "202404"]
STATES = [
    (1, "Velmar", ".zip", "202404"),
    (2, "Velmar-Anrode", ".zip", "202401"),
    (3, "Niedervelmar", ".zip", None),
    (4, None, ".zip", "202404"),
    (5, "Brisk", ".zip", "202410"),
]


def build_zip(*members, method=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given (name, text or bytes) members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_csv_zip(text):
    return build_zip(("data.csv", text))


def build_listing_page(*hrefs):
    """Return an HTML page with a download link for each of `hrefs`."""
    return "".join(
        f'<a class="{DOWNLOAD_LINK_CLASS}" href="{href}">zip</a>' for href in hrefs
    )


ARCHIVE_BODIES = [
    build_csv_zip("id,lte,nr\nA,1,0\nB,2.5,\nA,3,1\n,1,1\n"),
    build_csv_zip(
        '﻿"nr","id"\r\n"1",""\r\n-2e0,"a ""b"",\r\nc"\r\n+.5, padded \r\n1.,\\'
    ),
    build_csv_zip(
        'id,lte,geom,nr_gesamt,nr_alle\nA,1,"POLYGON((1 1,2 2))",2.00,TRUE\nC,,,3,false\n'
    ),
    build_csv_zip("id\nA\n\nB\n"),
    build_csv_zip("lte\n9223372036854775807\n9223372036854775808\n"),
    build_csv_zip("id,lte\n"),
    build_csv_zip('id,lte_innen,url\nA,1,x\nB,,x\nC,"",2024-01-01\n'),
    build_zip(("b.csv", "lte,id\nB,2\nA,0\n"), ("a.csv", "id,lte\nA,1"), ("c.csv", "")),
    build_zip(
        ("d/", ""),
        ("d/x.csv", "x"),
        ("../y.csv", "y"),
        ("/z.csv", "z"),
        ("ü.csv", "id\nü"),
    ),
    build_zip(
        ("KOPIE.CSV", "id\nA"), (".hidden.csv", "id\nA"), ("erläuterung.txt", "-")
    ),
    build_zip(("a.csv", "id,lte\nA,1\n"), ("b.csv", "id,lte\nü,1\n".encode("latin-1"))),
    build_zip(("a.csv", "id\nA\n"), ("b.txt", "intact"), method=0).replace(
        b"intact", b"broken"
    ),
    build_csv_zip("id,lte\nA,1\n")[:-9],
    build_zip(),
    b"",
    None,
    build_csv_zip(""),
    build_csv_zip("id,id\nA,B\n"),
    build_csv_zip("id,LTE\nA,1,2\n"),
    build_csv_zip("id,actual\nA,true\n"),
    build_csv_zip("id;lte\nA;1\n"),
    build_csv_zip("id,lte\nA,k.A.\nB\n"),
    build_csv_zip("id,lte\nA,1\n\nB,1\n"),
    build_csv_zip('id,lte\n"A,1\nB,2\n'),
    build_csv_zip('id,lte\nA,""\n'),
    build_csv_zip("id,lte\nA,NaN\n"),
    build_csv_zip("id,lte\nA, 1\n"),
]

HTML_SAMPLES = [
    f"<A HREF='../d/202407_0_Velmar.zip' CLASS=' {DOWNLOAD_LINK_CLASS}\t'><a class='{DOWNLOAD_LINK_CLASS}'>",
    f'<a title="a > b href=no" data-href=no\nclass="{DOWNLOAD_LINK_CLASS}" href = /ü.zip?a=1&amp;b=&#50;>',
    f"<!-- {build_listing_page('comment')} --><script>'{build_listing_page('script')}'</script ><STYLE>{build_listing_page('s')}",
    f"<img alt='{build_listing_page('attribute')}'><abbr class='{DOWNLOAD_LINK_CLASS}' href=no><p>1 < 2 <a href=plain>",
    f'<a class="Publication downloadLink FTzip" href=no><a class="{DOWNLOAD_LINK_CLASS} draft" href=no>',
    '<a class="downloadlink publication ftzip" href=no><a href="FTzip"><a title="&#65;">',
    '<a class="downloadLink&#32;Publication FT&#122;ip" href=encoded.zip />',
    build_listing_page(
        "",
        "?v=2",
        "//other.example/a/b.zip",
        "http://[broken/x.zip",
        "same.zip",
        "same.zip",
    ),
    '<ul><li><a class="downloadLink',
    "",
    None,
]


def build_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    archives = _generate_archives(rng)
    state_columns = ("kennung", "bundesland", "data_format", "last_upload")
    return {
        **{f"{source}_uploads": _features(rng) for source in ("np", "mitt", "vn")},
        "ads_uploads": _generate_addresses(rng),
        "project_snapshots": _generate_snapshots(rng),
        "upload_queue": _generate_queue(rng),
        "state_bridge": [dict(zip(state_columns, state)) for state in STATES],
        "portal_pages": _generate_portal_pages(
            rng, [archive["url"] for archive in archives]
        ),
        "pages": [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate(HTML_SAMPLES)
        ],
        "release_archives": archives,
        "coverage_rows": _generate_coverage(rng),
        "catalog_columns": _generate_catalog(rng),
    }


def _sample_rows(rng, count, **column_values):
    return [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(count)
    ]


def _features(rng):
    property_maps = _sample_rows(
        rng, 500, fod_id=PROJECT_ID_STRINGS, version=VERSIONS, layer=LAYERS
    )
    property_maps += [None, {}, {"fod_id": "7"}, {"version": "101"}] * 3
    return _sample_rows(
        rng,
        700,
        feature_id=range(200),
        properties=property_maps,
        timestamp=UPLOAD_TIMES,
    )


def _generate_addresses(rng):
    return _sample_rows(
        rng, 120, fod_id=PROJECT_IDS, np_version=VERSIONS, created_at=UPLOAD_TIMES
    )


def _generate_snapshots(rng):
    text_columns = dict.fromkeys(("antragsteller", "foerdergegenstand", "call"), TEXTS)
    return 2 * _sample_rows(
        rng,
        30,
        fid=[None, -1, 1, 2, 3, 4, 2**62],
        fod_id=[p for p in PROJECT_IDS if p != 8],
        rs_antragsteller=REGIONAL_KEYS + [None] * 6,
        eakte=[None, "", "x", *"abcdefghijklmnopqrstuvw"],
        status=[None, "angelegt", "Angelegt", "x" * 31],
        technology=TECHNOLOGIES,
        **text_columns,
    )


def _generate_queue(rng):
    stage_columns = dict.fromkeys(
        ("geonode", "server3_pruef_prod", "imported_at"), UPLOAD_TIMES[::9]
    )
    entries = _sample_rows(
        rng,
        250,
        fod_id=[None, 7, 42, 77, 999_999, 1_000_000],
        vs=[None, "None", "101", "111", "777"],
        uploaded=UPLOAD_TIME_STRINGS,
        lyrcount=[None, 0, 3],
        import_error=[None, None, None, "", "None"],
        phase=[None, "None", "2 Planung"],
        **dict.fromkeys(("antragsteller", "status", "call"), TEXTS),
        **dict.fromkeys(("vdsl", "fttc", "ftth", "fttb"), TECHNOLOGIES),
        **stage_columns,
    )
    return [{"gid": 3 * index - 5, **entry} for index, entry in enumerate(entries)]


def _generate_archives(rng):
    names = [
        f"{release}_{index}_{state}.zip"
        for release, state in (("202407", "Velmar"), ("202404", "Velmar-Anrode"))
        for index in range(len(ARCHIVE_BODIES))
    ]
    bodies = dict(zip(names, 2 * ARCHIVE_BODIES))
    for name in (
        "202401_late_Brisk.zip",
        "202404_loaded_Velmar.zip",
        "202410_a_Velmar.zip?ersetzt=202404",
        "202410_b_Niedervelmar.zip?nachbar=Velmar.zip",
        "202410_Velmar.zip",
        "202413_c_Velmar.zip",
        "Stand%2024_d_Velmar.zip",
        "202407_e_velmar.zip",
        "202407_it's_${env:HOME}.zip",
    ):
        bodies[name] = ARCHIVE_BODIES[0]
    bodies["202301_empty_Velmar.zip"] = build_csv_zip("id,lte\n")
    responses = [(name, 200, body) for name, body in bodies.items()]
    responses += [
        (f"202407_{status}_Velmar.zip", status, ARCHIVE_BODIES[0])
        for status in (404, None)
    ]
    rng.shuffle(responses)
    fetched_at = datetime(2024, 11, 1)
    return [
        {
            "url": f"{PORTAL_URL}/d/{name}",
            "status": status,
            "fetched_at": fetched_at,
            "content": body,
        }
        for name, status, body in responses
    ]


def _generate_portal_pages(rng, archive_urls):
    partial_listings = [
        build_listing_page(*rng.sample(archive_urls[:5], 3)) for _ in range(8)
    ]
    bodies = [
        build_listing_page(*archive_urls, "/d/202407_dead_Velmar.zip"),
        *HTML_SAMPLES,
        *partial_listings,
    ]
    responses = [(200, html) for html in bodies]
    responses += [
        (status, build_listing_page("error.zip")) for status in (None, 503)
    ] * 3
    rng.shuffle(responses)
    return [
        {
            "fetch_id": fetch_id,
            "url": f"{PORTAL_URL}/lists/{rng.choice('aAb')}.html?page=1",
            "status": status,
            "fetched_at": datetime(2024, rng.randint(6, 9), 1),
            "html": html,
        }
        for fetch_id, (status, html) in enumerate(responses)
    ]


def _generate_coverage(rng):
    grid_ids = [
        f"100mN{north:05}E{east:05}"
        for north in (126, 127, 128)
        for east in (0, 1, 99_999)
    ]
    cell_ids = [
        None,
        None,
        "",
        "A",
        "B",
        "a",
        " A",
        "100MN00127E00002",
        f"{grid_ids[0]} ",
        *grid_ids,
    ]
    rows = []
    for state in (-1, 1, 2, 5):
        measures_by_cell = {cell: dict.fromkeys(MEASURES) for cell in cell_ids}
        for release_index, release in enumerate(RELEASES):
            if (state, release) in ((2, "202301"), (5, "202404"), (5, "")):
                continue
            base_load_time = datetime(2022, 9, 1) + timedelta(
                days=100 * release_index + rng.choice([0, 0, 0, 150])
            )
            for cell in (
                [None]
                if (state, release) == (-1, "202404")
                else rng.choices(cell_ids, k=30)
            ):
                if rng.random() < 0.6:
                    measures_by_cell[cell][rng.choice([*MEASURES, "lte", "nr"])] = (
                        rng.choice(MEASURE_VALUES)
                    )
                key_fields = {"partitioned": state, "change_from": release, "id": cell}
                loaded_at = base_load_time + timedelta(days=rng.random() < 0.02)
                rows.append(
                    {**key_fields, **measures_by_cell[cell], "loaded_at": loaded_at}
                )
    rng.shuffle(rows)
    return [{"row_id": index - 10, **row} for index, row in enumerate(rows)]


def _generate_catalog(rng):
    edge_case_columns = [
        "geom",
        "Geom",
        "geom ",
        "nr_alle",
        'a"b',
        "a,b",
        "ID",
        "ä",
        "😀",
        "Ａ",
    ]
    tables = {
        ("roh", "coverage_1"): HISTORY_COLUMNS,
        ("roh", "Coverage_1"): [*HISTORY_COLUMNS[2:], *edge_case_columns],
        ("roh", "old coverage_'2'"): ["geom"],
        ("roh", "coverage_BRIDGE"): ["kennung"],
        ("roh", "coverageX1"): ["id"],
        ("ROH", "coverage_1"): edge_case_columns,
    }
    return [
        {
            "table_schema": schema,
            "table_name": table,
            "column_name": column,
            "ordinal_position": rng.randint(1, 12),
            "data_type": rng.choice(["text", "bigint"]),
        }
        for (schema, table), columns in tables.items()
        for column in columns
    ]
