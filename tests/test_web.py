"""Tests for the HTTP fetcher, using stubbed responses instead of real sockets."""

import io
import sys
from datetime import datetime
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

from pyspark import cloudpickle

from gridtally.operators.bounded import create_local_df
from gridtally.sources.files import SharedFolder
from gridtally.sources.web import HttpFetcher
from tests.support import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_HTTP_RESPONSES = {
    "http://h/%C3%A4%20b": b"HTTP/1.0 200 OK\r\n\r\n\xc3\xa4",
    "http://h/latin": b"HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\n\xe4",
    "http://h/gone": b"HTTP/1.0 404 Not Found\r\n\r\ngone",
    "http://h/busy": b"HTTP/1.0 503 Busy\r\n\r\n",
    "http://h/torn": b"HTTP/1.0 200 OK\r\nContent-Length: 9\r\n\r\nhalf",
}


def answer(url, timeout):
    if url not in RAW_HTTP_RESPONSES:
        raise TimeoutError(timeout)
    response = HTTPResponse(
        SimpleNamespace(makefile=lambda mode: io.BytesIO(RAW_HTTP_RESPONSES[url]))
    )
    response.begin()
    if response.status != 200:
        raise HTTPError(
            url, response.status, response.reason, response.headers, response
        )
    return response


def test_returns_one_row_per_distinct_url_including_failures(spark):
    expected = [
        ("http://h/ä b", 200, "ä", None),
        ("http://h/latin", 200, "ä", None),
        ("http://h/gone", 404, "gone", "HTTP 404"),
        ("http://h/slow", None, None, "TimeoutError: 5"),
        ("file:///etc/hostname", None, None, "not an HTTP address"),
    ]
    urls_df = create_local_df(
        spark, [row[:1] for row in expected] * 2 + [(None,)], "url string"
    )
    fetcher = HttpFetcher(
        connections=2, timeout_seconds=5, pause_seconds=0, opener=answer
    )
    pages_df = fetcher.pages(urls_df, datetime(2024, 11, 1))
    assert_same_rows(pages_df.select("url", "status", "html", "error"), expected)


def test_truncated_body_is_reported_as_error(tmp_path):
    for landing in (None, SharedFolder(str(tmp_path))):
        response = HttpFetcher(attempts=1, opener=answer, landing=landing).get(
            "http://h/torn"
        )
        assert response.status is None and response.error.startswith("IncompleteRead")
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_body_cached_in_landing_folder_is_not_refetched(tmp_path):
    landing = SharedFolder(str(tmp_path))
    first_response = HttpFetcher(opener=answer, landing=landing).get("http://h/latin")
    assert (first_response.content, Path(first_response.path).read_bytes()) == (
        None,
        b"\xe4",
    )
    assert (
        HttpFetcher(opener=None, landing=landing).get("http://h/latin")
        == first_response
    )


def test_only_transient_failures_are_retried():
    queued_urls = ["http://h/slow", "http://h/busy", "http://h/gone", "http://h/latin"]
    fetcher = HttpFetcher(
        attempts=9,
        pause_seconds=0,
        opener=lambda _, timeout: answer(queued_urls.pop(0), 1),
    )
    assert fetcher.get("http://h/").status == 404
    assert queued_urls == ["http://h/latin"]
