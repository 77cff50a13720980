"""Reference ingestion logic that reads one page or archive at a time with stdlib parsers."""

import csv
import io
import math
import re
import zipfile
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin

from gridtally.schemas import MEASURES
from tests.odd_tables import DOWNLOAD_LINK_CLASS
from tests.support import read_rows

KNOWN_COLUMNS = {"id", *MEASURES, "geom", "nr_gesamt", "nr_alle"}
RESERVED_COLUMN_PATTERN = "row_id|change_from|partitioned|loaded_at|actual|source_url|change_to|valid_from|valid_to"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Archive(NamedTuple):
    verdict: str
    header: list | None = None
    records: list | None = None


def extract_hrefs(html, css_class=DOWNLOAD_LINK_CLASS):
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            values = {name: value or "" for name, value in reversed(attributes)}
            if tag == "a" and css_class in (
                None,
                " ".join(values.get("class", "").split()),
            ):
                hrefs.append(values.get("href"))

    LinkParser().feed(html or "")
    return hrefs


def extract_page_links(page):
    """Return the (href, resolved link) pairs of a fetched page."""

    def resolve(href):
        try:
            return None if href is None else urljoin(page["url"], href)
        except ValueError:
            return None

    return (
        [(href, resolve(href)) for href in extract_hrefs(page["html"])]
        if page["status"] == 200
        else []
    )


def offered(page):
    return {link for _, link in extract_page_links(page) if link is not None}


def parse_release(link):
    return link.rsplit("/", 1)[-1].split("_")[0]


def is_valid_month(release):
    return bool(re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", release))


def get_stage_name(link):
    parts = link.rsplit("/", 1)[-1].partition(".zip")[0].split("_")
    return (
        f"stage_{parts[2].lower().replace('-', '_')}_{parts[0]}"
        if len(parts) > 2
        else None
    )


def find_matching_states(data_dir, link):
    named_states = (
        s for s in read_rows(data_dir, "state_bridge") if s["bundesland"] is not None
    )
    return [
        state
        for state in named_states
        if state["bundesland"] + state["data_format"] in link
    ]


def matches(data_dir):
    """Left join links to states and yield (link, kennung, is_new, release, stage_table) rows."""
    for link in set().union(*map(offered, read_rows(data_dir, "portal_pages"))):
        state_matches = [
            (
                state["kennung"],
                state["last_upload"] is None or state["last_upload"] not in link,
            )
            for state in find_matching_states(data_dir, link)
        ]
        for state_match in state_matches or [(None, None)]:
            yield link, *state_match, parse_release(link), get_stage_name(link)


def read_zip_members(response):
    """Return the (name, bytes) members in directory order, or None if there is no readable ZIP."""
    if response["status"] != 200:
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(response["content"]))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except zipfile.BadZipFile:
        return None


def is_data_file(name):
    return bool(re.fullmatch(r"[^./][^/]*\.csv", name))


def read_data_members(response):
    return [
        content
        for name, content in sorted(read_zip_members(response) or [])
        if is_data_file(name)
    ]


def parse_csv(content):
    """Parse CSV bytes into rows. On a malformed row, append an empty list and stop."""
    stream = io.StringIO(content.decode("utf-8-sig"), newline="")
    rows = []
    try:
        for row in csv.reader(stream, strict=True, quoting=csv.QUOTE_NOTNULL):
            rows.append(row or [None])
    except csv.Error:
        rows.append([])
    return rows


def read_archive(response, accept_new=False):
    if response["status"] != 200 or response["content"] is None:
        return Archive("http")
    if read_zip_members(response) is None:
        return Archive("zip")
    try:
        files = [parse_csv(content) for content in read_data_members(response)]
    except UnicodeDecodeError:
        return Archive("encoding")
    if not files:
        return Archive("no_csv")
    header = files[0][0] if files[0] else []
    unknown_columns = set(header) - KNOWN_COLUMNS
    if accept_new:
        unknown_columns = {
            n
            for n in unknown_columns
            if not re.fullmatch(f"(?!({RESERVED_COLUMN_PATTERN})$)[a-z][a-z0-9_]*", n)
        }
    if not header or unknown_columns or len(set(header)) < len(header):
        return Archive("header")
    rows = [row for file in files for row in file[1:]]
    if any(len(row) != len(header) for row in rows):
        return Archive("fields")
    records = [dict.fromkeys(KNOWN_COLUMNS) | dict(zip(header, row)) for row in rows]
    numeric_fields = [
        (record, m) for record in records for m in MEASURES if record[m] is not None
    ]
    if not all(NUMBER.fullmatch(record[m]) for record, m in numeric_fields):
        return Archive("number")
    for record, measure in numeric_fields:
        record[measure] = float(record[measure])
    return Archive("ok", header, records)


def archives(data_dir, accept_new=False):
    responses = sorted(
        read_rows(data_dir, "release_archives"), key=lambda row: row["url"]
    )
    return {
        response["url"]: read_archive(response, accept_new) for response in responses
    }


def loads(data_dir, accept_new=False):
    """Return the (kennung, release, link, records) tuples that ingestion loads, sorted by link."""
    archives_by_url = archives(data_dir, accept_new)
    return [
        (kennung, release, link, archives_by_url[link].records)
        for link, kennung, is_new, release, stage_table in sorted(
            matches(data_dir), key=lambda m: m[0]
        )
        if is_new
        and stage_table
        and is_valid_month(release)
        and link in archives_by_url
        and archives_by_url[link].verdict == "ok"
    ]


def published(data_dir):
    """Return the same tuples as `loads` for all valid archives, including unlinked ones."""
    return [
        (state["kennung"], parse_release(url), url, archive.records)
        for url, archive in archives(data_dir).items()
        for state in find_matching_states(data_dir, url)
        if archive.verdict == "ok"
    ]


def build_expected_coverage(existing_rows, loaded_archives):
    """Return the coverage rows after `loaded_archives` overwrite their (state, release) deliveries."""
    new_rows = [
        {**record, "partitioned": state, "change_from": release}
        for state, release, _, records in loaded_archives
        for record in records
    ]
    overwritten_keys = {(row["partitioned"], row["change_from"]) for row in new_rows}
    retained_rows = [
        row
        for row in existing_rows
        if (row["partitioned"], row["change_from"]) not in overwritten_keys
    ]
    return retained_rows + [
        {**row, "row_id": 10**12 + index} for index, row in enumerate(new_rows)
    ]


def infer_column_types(data_dir):
    """Yield (url, pos, column_name, sql_type) rows inferred from each archive's first CSV file."""
    for response in read_rows(data_dir, "release_archives"):
        try:
            header, *rows = parse_csv(read_data_members(response)[0])
        except (IndexError, ValueError):
            continue
        if all(len(row) == len(header) for row in rows):
            for index, name in enumerate(header):
                values = [row[index] or "" for row in rows]
                yield response["url"], index + 1, name, _infer_sql_type(values)


def get_measure_levels(row):
    return tuple(
        0 if row[m] is None or math.isnan(row[m]) else round(row[m]) for m in MEASURES
    )


def _infer_sql_type(values):
    type_checks = {
        "int8": lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63,
        "float8": lambda v: not v or NUMBER.fullmatch(v),
        "bool": lambda v: v.lower() in ("true", "false"),
    }
    matching_types = (
        name
        for name, is_valid in type_checks.items()
        if values and all(map(is_valid, values))
    )
    return next(matching_types, "varchar(100)")
