"""Fetch a DataFrame of URLs over HTTP or replay recorded responses."""

from __future__ import annotations

import io
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from http.client import HTTPException, HTTPResponse, IncompleteRead
from typing import IO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, decode, lit, make_valid_utf8, when, xxhash64

from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.joins import broadcast_if_small
from gridtally.operators.rowwise import expand_rows
from gridtally.sources.files import SharedFolder, StoredFile, url_to_filename
from gridtally.sources.scratch import pin

# Maps distinct `url`s to response rows: url, status, and the body either inline as `content` or in
# a file at `path`. URLs with no available response are omitted.
Fetcher = Callable[[DataFrame], DataFrame]

HTTP_OK = 200

_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_LATIN_CHARSETS = ("iso-8859-1", "latin-1", "latin1", "windows-1252")
_RESPONSE_DDL = (
    "url string, status int, content binary, path string, charset string, error string"
)


def select_response_bodies(responses_df: DataFrame) -> DataFrame:
    """Select (url, content, path), with null `content` and `path` for failed requests."""
    is_success = col("status") == HTTP_OK

    def build_body_column(name: str, data_type: str) -> Column:
        value = col(name) if name in responses_df.columns else lit(None).cast(data_type)
        return when(is_success, value).alias(name)

    return responses_df.select(
        "url",
        build_body_column("content", "binary"),
        build_body_column("path", "string"),
    )


def open_body(content: bytes | None, path: str | None) -> IO[bytes] | None:
    """Open the body of a `select_response_bodies` row inside a task, or return None if absent."""
    if content is not None:
        return io.BytesIO(content)
    return None if path is None else StoredFile(path)


def make_replay_fetcher(responses_df: DataFrame) -> Fetcher:
    """Return a fetcher that replays recorded responses, given one row per URL.

    The join key is two hashes of the URL, which stay broadcastable at much higher row counts than
    the URLs themselves. As long as they are broadcast, no response body is shuffled.
    """
    hash_cols = {"_hash": xxhash64("url"), "_second_hash": xxhash64(lit(1), "url")}

    def fetch(urls_df: DataFrame) -> DataFrame:
        keys_df = broadcast_if_small(urls_df.withColumns(hash_cols).select(*hash_cols))
        return (
            responses_df.withColumns(hash_cols)
            .join(keys_df, [*hash_cols], "left_semi")
            .drop(*hash_cols)
        )

    return fetch


class Response(NamedTuple):
    """The result of one request. `status` is None if no response was received."""

    status: int | None = None
    content: bytes | None = None
    path: str | None = None
    charset: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class HttpFetcher:
    """A fetcher that sends HTTP requests from the executors, at most `connections` at a time.

    A failed request produces a row with an `error` instead of failing the job. Requests are resent
    each time the result is evaluated, so callers should materialize it once. `opener` works like
    `urllib.request.urlopen`; override it to add proxies or credentials.

    If `landing` is set, bodies are streamed to files in that folder instead of returned inline.
    This removes the limit on body size, and URLs that are already downloaded are skipped.
    """

    connections: int = 16
    timeout_seconds: float = 60.0
    attempts: int = 3
    pause_seconds: float = 1.0
    opener: Callable = urlopen
    landing: SharedFolder | None = None

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        partitioned_df = urls_df.select("url").repartition(self.connections, "url")
        responses_df = expand_rows(
            partitioned_df, lambda url: [(url, *self.get(url))], _RESPONSE_DDL
        )
        # Repartition so that all cores read the landed files, not just the few fetch tasks.
        parallelism = urls_df.sparkSession.sparkContext.defaultParallelism
        return (
            responses_df.repartition(parallelism, "url")
            if self.landing
            else responses_df
        )

    def get(self, url: str) -> Response:
        """Fetch one URL, retrying transient failures with exponential backoff."""
        # Links come from untrusted pages and must not be able to access an executor's local files.
        if not url.lower().startswith(("http://", "https://")):
            return Response(error="not an HTTP address")
        if self.landing and self.landing.holds(url_to_filename(url)):
            return Response(HTTP_OK, path=self.landing.path(url_to_filename(url)))
        response = self._get_once(url)
        for retry in range(self.attempts - 1):
            if response.status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.pause_seconds * 2**retry)
            response = self._get_once(url)
        return response

    def pages(self, urls_df: DataFrame, fetched_at: datetime) -> DataFrame:
        """Eagerly fetch each distinct URL and return `portal_pages` rows plus an `error` column."""
        content = col("content")
        html = when(
            col("charset").isin(*_LATIN_CHARSETS), decode(content, "ISO-8859-1")
        )
        inline_fetcher = replace(self, landing=None)
        pages_df = inline_fetcher(urls_df.select("url").dropna().distinct()).select(
            xxhash64("url", timestamp_ntz_literal(fetched_at)).alias("fetch_id"),
            "url",
            "status",
            timestamp_ntz_literal(fetched_at).alias("fetched_at"),
            html.otherwise(make_valid_utf8(content.cast("string"))).alias("html"),
            "error",
        )
        return pin(pages_df)

    def _get_once(self, url: str) -> Response:
        try:
            try:
                http_response = self.opener(
                    quote(url, _URL_SAFE_CHARS), timeout=self.timeout_seconds
                )
            except HTTPError as http_error:
                http_response = http_error
            with http_response:
                return self._receive(url, http_response)
        except (OSError, HTTPException, ValueError) as error:
            return Response(error=f"{type(error).__name__}: {error}")

    def _receive(self, url: str, http_response: HTTPResponse) -> Response:
        if self.landing and http_response.status == HTTP_OK:
            self.landing.save(url_to_filename(url), _LengthCheckedBody(http_response))
            return Response(HTTP_OK, path=self.landing.path(url_to_filename(url)))
        return Response(
            status=http_response.status,
            content=http_response.read(),
            charset=http_response.headers.get_content_charset(),
            error=(
                None
                if http_response.status == HTTP_OK
                else f"HTTP {http_response.status}"
            ),
        )


@dataclass(frozen=True)
class _LengthCheckedBody:
    """A response body that raises on truncation, which `http.client` ignores in partial reads."""

    answer: HTTPResponse

    def read(self, size: int) -> bytes:
        chunk = self.answer.read(size)
        if not chunk and self.answer.length:
            raise IncompleteRead(chunk, self.answer.length)
        return chunk
