"""Test the ingest queries against a plain Python reference implementation."""

import hashlib
from collections import Counter, defaultdict
from itertools import pairwise

from gridtally.plans.history.sql import HISTORIZE_BACKFILL
from gridtally.plans.ingest import queries
from gridtally.schemas import MEASURES
from tests import plain_ingest as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    mark_query,
    read_rows,
    write_tables,
)


@mark_query(queries.extract_download_links)
def test_download_links(result, data_dir):
    expected = [
        (page["fetch_id"], pos, page["url"], *link)
        for page in read_rows(data_dir, "portal_pages")
        for pos, link in enumerate(plain.extract_page_links(page))
    ]
    assert_same_rows(result, expected)


@mark_query(queries.extract_page_anchors)
def test_page_anchors(result, data_dir):
    expected = [
        (page["page_id"], *anchor)
        for page in read_rows(data_dir, "pages")
        for anchor in enumerate(plain.extract_hrefs(page["html"], css_class=None))
    ]
    assert_same_rows(result, expected)


@mark_query(queries.portal_layout_check)
def test_layout_check(result, data_dir):
    pages = [
        (page, len(plain.extract_page_links(page)))
        for page in read_rows(data_dir, "portal_pages")
    ]
    expected = []
    for page, link_count in pages:
        verdict = (
            "unreachable"
            if page["status"] != 200
            else "ok" if link_count else "layout_changed"
        )
        ok_times = [
            other["fetched_at"]
            for other, n in pages
            if n and other["url"] == page["url"]
        ]
        last_ok = max(
            (time for time in ok_times if time <= page["fetched_at"]), default=None
        )
        expected.append((page["fetch_id"], page["url"], link_count, verdict, last_ok))
    assert_same_rows(result, expected)


@mark_query(queries.portal_link_changes)
def test_link_changes(result, data_dir):
    fetches = sorted(
        (page["url"], page["fetched_at"], page["fetch_id"], links)
        for page in read_rows(data_dir, "portal_pages")
        if (links := plain.offered(page))
    )
    expected = [
        (
            fetch_id,
            link,
            url,
            fetched_at,
            prev_fetch_id,
            "added" if link in curr_links else "removed",
        )
        for (prev_url, _, prev_fetch_id, prev_links), (
            url,
            fetched_at,
            fetch_id,
            curr_links,
        ) in pairwise(fetches)
        for link in prev_links ^ curr_links
        if prev_url == url
    ]
    assert_same_rows(result, expected)


@mark_query(queries.match_release_links)
def test_link_matching(result, data_dir):
    assert_same_rows(result, plain.matches(data_dir))


@mark_query(queries.download_archives)
def test_download(result, data_dir):
    responses_by_url = {
        response["url"]: response
        for response in read_rows(data_dir, "release_archives")
    }

    def get_expected_outcome(link):
        if link not in responses_by_url:
            return "missing", None, None
        body = responses_by_url[link]["content"]
        if responses_by_url[link]["status"] != 200 or body is None:
            return "failed", None, None
        return "saved", len(body), hashlib.sha256(body).hexdigest()

    expected = {
        (link, *get_expected_outcome(link))
        for link, _, is_new, *_ in plain.matches(data_dir)
        if is_new
    }
    assert_same_rows(result, expected)


@mark_query(queries.unpack_archives)
def test_unpack(result, data_dir):
    def classify_member(name, content):
        if plain.is_data_file(name):
            return "data", hashlib.sha256(content).hexdigest()
        return "unsafe" if name[0] == "/" or "/../" in f"/{name}/" else "ignored", None

    expected = [
        (response["url"], pos, name, len(content), *classify_member(name, content))
        for response in read_rows(data_dir, "release_archives")
        for pos, (name, content) in enumerate(plain.read_zip_members(response) or [])
        if name[-1] != "/"
    ]
    assert_same_rows(result, expected)


@mark_query(queries.validate_archives)
def test_validation(result, data_dir):
    expected = [
        (url, verdict, len(records) if verdict == "ok" else None)
        for url, (verdict, _, records) in plain.archives(data_dir).items()
    ]
    assert_same_rows(result, expected)


@mark_query(queries.infer_archive_schemas)
def test_type_inference(result, data_dir):
    assert_same_rows(result, plain.infer_column_types(data_dir))


@mark_query(queries.archive_schema_drift)
def test_schema_drift(result, data_dir):
    schemas = defaultdict(lambda: defaultdict(dict))
    for url, _, column, sql_type in plain.infer_column_types(data_dir):
        if (release := plain.parse_release(url)).isdigit() and len(release) == 6:
            schemas[release][column].setdefault(url, set()).add(sql_type)
    expected = []
    for prev_release, release in pairwise([None, *sorted(schemas)]):
        for column in {*schemas[release], *schemas.get(prev_release, ())}:
            current, previous = (
                schemas.get(r, {}).get(column, {}) for r in (release, prev_release)
            )
            new_types, old_types = (
                ",".join(sorted(set().union(*by_url.values())))
                for by_url in (current, previous)
            )
            cases = {
                "initial": not prev_release,
                "added": not previous,
                "dropped": not current,
            }
            cases |= {"retyped": new_types != old_types, "same": True}
            drift = next(name for name, applies in cases.items() if applies)
            expected.append(
                (release, column, len(current), len(previous), new_types, drift)
            )
    assert_same_rows(result, expected)


@mark_query(queries.stage_release_tables)
def test_staging(result, data_dir):
    archives_by_table = defaultdict(dict)
    for url, archive in plain.archives(data_dir).items():
        if archive.verdict == "ok" and plain.get_stage_name(url):
            archives_by_table[plain.get_stage_name(url)][url] = archive
    expected = []
    for table_name, sources in archives_by_table.items():
        ids = [
            record["id"] for archive in sources.values() for record in archive.records
        ]
        columns = ",".join(
            sorted({column for a in sources.values() for column in a.header})
        )
        expected.append(
            (table_name, len(sources), len(ids), ids.count(None), columns, min(sources))
        )
    assert_same_rows(result, expected)


@mark_query(queries.release_ingest)
def test_ingest(result, data_dir):
    expected = [
        (*source, True, record["id"], *(record[name] for name in MEASURES))
        for *source, records in plain.loads(data_dir)
        for record in records
    ]
    assert_same_rows(result, expected)


@mark_query(queries.release_ingest_new_columns)
def test_ingest_with_new_columns(result, data_dir):
    row_counts, values = Counter(), defaultdict(list)
    for state, release, _, records in plain.loads(data_dir, accept_new=True):
        row_counts[state, release] += len(records)
        for record in records:
            for column in record.keys() - plain.KNOWN_COLUMNS:
                if record[column] is not None:
                    values[state, release, column].append(record[column])
    expected = [
        (*key, len(v), len(set(v)), row_counts[key[:2]]) for key, v in values.items()
    ]
    assert_same_rows(result, expected)


@mark_query(queries.monthly_refresh)
def test_monthly_refresh(result, data_dir, tmp_path):
    rows = plain.build_expected_coverage(
        read_rows(data_dir, "coverage_rows"), plain.loads(data_dir)
    )
    counts_sql = f"""
        SELECT h.partitioned, h.change_from, change_type, change_to, actual, valid_from, valid_to,
               count(*) AS row_count, count(*) FILTER (lte > 0.5 AND NOT isnan(lte)) AS lte_rows
        FROM ({HISTORIZE_BACKFILL}) h JOIN coverage_rows USING (row_id) GROUP BY ALL
    """
    loaded_dir = write_tables(tmp_path, {"coverage_rows": rows})
    assert_matches_sql(result, loaded_dir, counts_sql)


@mark_query(queries.checkpoint_audit)
def test_checkpoint_audit(result, data_dir):
    rows = read_rows(data_dir, "coverage_rows")
    matches = list(plain.matches(data_dir))
    expected = []
    for state in read_rows(data_dir, "state_bridge"):
        state_id, checkpoint = state["kennung"], state["last_upload"]
        loaded = {row["change_from"] for row in rows if row["partitioned"] == state_id}
        available = {
            match[3]
            for match in matches
            if match[1] == state_id and plain.is_valid_month(match[3])
        }
        latest_loaded = max(loaded, default=None)
        if checkpoint == latest_loaded:
            verdict = "ok" if loaded else "never_loaded"
        else:
            verdict = (
                "behind"
                if checkpoint is None or (loaded and checkpoint < latest_loaded)
                else "ahead"
            )
        portal_stats = max(available, default=None), len(available - loaded)
        expected.append((state_id, checkpoint, latest_loaded, *portal_stats, verdict))
    assert_same_rows(result, expected)


@mark_query(queries.archive_link_audit)
def test_link_audit(result, data_dir):
    statuses = {
        row["url"]: row["status"] for row in read_rows(data_dir, "release_archives")
    }
    fetch_times_by_link = defaultdict(list)
    for page in read_rows(data_dir, "portal_pages"):
        for link in plain.offered(page):
            fetch_times_by_link[link].append(page["fetched_at"])
    expected = [
        (url, None, None, statuses[url], "unlinked")
        for url in statuses.keys() - fetch_times_by_link
    ]
    expected += [
        (
            link,
            min(fetch_times),
            max(fetch_times),
            statuses.get(link),
            "failing" if link in statuses else "dead",
        )
        for link, fetch_times in fetch_times_by_link.items()
        if statuses.get(link) != 200
    ]
    assert_same_rows(result, expected)


@mark_query(queries.archive_reconciliation)
def test_reconciliation(result, data_dir):
    sides = plain.build_expected_coverage([], plain.published(data_dir)), read_rows(
        data_dir, "coverage_rows"
    )
    common_deliveries = set.intersection(
        *({(r["partitioned"], r["change_from"]) for r in s} for s in sides)
    )
    levels_by_cell = defaultdict(lambda: ([], []))
    for side, rows in enumerate(sides):
        for row in rows:
            levels_by_cell[row["partitioned"], row["change_from"], row["id"]][
                side
            ].append(plain.get_measure_levels(row))
    expected = [
        (
            *cell,
            (
                "values"
                if source and target
                else "only_archive" if source else "only_table"
            ),
            len(source),
            len(target),
        )
        for cell, (source, target) in levels_by_cell.items()
        if cell[:2] in common_deliveries
        and cell[2] is not None
        and set(source) != set(target)
    ]
    assert_same_rows(result, expected)
