"""Download archives and extract their members to a shared landing folder.

Executors write the files under deterministic names derived from the URL, so task retries and
reruns are idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import IO
from urllib.parse import unquote, urlsplit
from zipfile import ZipFile

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from gridtally.operators.bounded import create_local_df
from gridtally.operators.rowwise import expand_rows
from gridtally.sources.files import SharedFolder, url_to_filename
from gridtally.sources.scratch import list_paths, pin
from gridtally.sources.web import HTTP_OK, Fetcher, select_response_bodies, open_body
from gridtally.sources.zips import ARCHIVE_READ_ERRORS, classify_member, verify_member

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DOWNLOAD_DDL = (
    "url string, outcome string, path string, size_bytes bigint, sha256 string"
)
_MEMBER_DDL = "url string, pos int, member string, size_bytes bigint, role string, sha256 string, path string"


def read_landed_archives(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """List the ZIP files under `folder` as response rows, with the file location as `url`.

    Pass `spark.read` as `reader`, or `spark.readStream` to watch for new files. Only file metadata
    is read, so there is no limit on archive size.
    """
    zip_reader = reader.options(pathGlobFilter="*.zip", recursiveFileLookup="true")
    return zip_reader.load(folder, "binaryFile", _BINARY_FILE_DDL).select(
        col("path").alias("url"),
        lit(HTTP_OK).alias("status"),
        col("_metadata.file_path").alias("path"),
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under `folder`, even empty ones, as responses with a relative path `url`."""
    files_df = spark.read.load(
        folder, "binaryFile", _BINARY_FILE_DDL, recursiveFileLookup="true"
    )
    depth = urlsplit(list_paths(spark, folder)[0]).path.rstrip("/").count("/") + 1
    rows = (
        (unquote(urlsplit(uri).path.split("/", depth)[-1]), HTTP_OK, uri)
        for uri in files_df.inputFiles()
    )
    return create_local_df(spark, rows, "url string, status int, path string")


def repartition_by_url(df: DataFrame) -> DataFrame:
    """Repartition by `url` across all cores, since each small row represents a whole file."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "url")


def download(urls_df: DataFrame, fetcher: Fetcher, folder: SharedFolder) -> DataFrame:
    """Download each distinct URL not yet in `folder` and return a manifest of all URLs.

    `outcome` is 'saved', 'failed', or 'missing' if the fetcher returns no response. Size and
    checksum are computed by reading back the stored file.
    """

    def build_manifest_row(
        url: str, default_outcome: str = "missing"
    ) -> Iterator[tuple]:
        filename = url_to_filename(url)
        if folder.holds(filename):
            yield url, "saved", folder.path(filename), *folder.measure(filename)
        else:
            yield url, default_outcome, None, None, None

    def save_response(
        url: str, content: bytes | None, path: str | None
    ) -> Iterator[tuple]:
        if not folder.holds(url_to_filename(url)) and (
            body := open_body(content, path)
        ):
            with body:
                folder.save(url_to_filename(url), body)
        return build_manifest_row(url, "failed")

    manifest_df = pin(
        expand_rows(
            repartition_by_url(urls_df.select("url").distinct()),
            build_manifest_row,
            _DOWNLOAD_DDL,
        )
    )
    responses_df = fetcher(manifest_df.filter(col("outcome") != "saved").select("url"))
    fetched_df = pin(
        expand_rows(select_response_bodies(responses_df), save_response, _DOWNLOAD_DDL)
    )
    return manifest_df.join(fetched_df, "url", "left_anti").unionByName(fetched_df)


def unpack(archives_df: DataFrame, folder: SharedFolder) -> DataFrame:
    """Extract each archive's data members to its own subfolder and list all members.

    Member names are sanitized, never used directly as paths. An archive that cannot be fully read
    leaves no files behind and produces a single row with `role` 'unreadable'.
    """

    def extract_archive(
        url: str, content: bytes | None, path: str | None
    ) -> Iterator[tuple]:
        if body := open_body(content, path):
            try:
                with body, ExitStack() as pending_writes:
                    members = list(_save_members(url, body, folder, pending_writes))
            except _CorruptArchiveError:
                members = [(url, None, None, None, "unreadable", None, None)]
            yield from members

    return pin(
        expand_rows(select_response_bodies(archives_df), extract_archive, _MEMBER_DDL)
    )


class _CorruptArchiveError(Exception):
    """Raised when reading an archive fails, as opposed to writing its members."""


@contextmanager
def _wrap_read_errors() -> Iterator[None]:
    try:
        yield
    except ARCHIVE_READ_ERRORS as error:
        raise _CorruptArchiveError from error


@dataclass(frozen=True)
class _MemberReader:
    stream: IO[bytes]

    def read(self, size: int) -> bytes:
        with _wrap_read_errors():
            return self.stream.read(size)


def _save_members(
    url: str, body: IO[bytes], folder: SharedFolder, pending_writes: ExitStack
) -> Iterator[tuple]:
    """Decompress each member once. Files get their final names when `pending_writes` closes."""
    with _wrap_read_errors():
        archive = ZipFile(body)
    for pos, entry in enumerate(archive.infolist()):
        member_info = (
            url,
            pos,
            entry.filename,
            entry.file_size,
            classify_member(entry.filename),
        )
        if classify_member(entry.filename) == "data":
            name = f"{url_to_filename(url)}/{pos}-{re.sub('[^A-Za-z0-9._-]', '_', entry.filename)[-100:]}"
            with _wrap_read_errors():
                stream = archive.open(entry)
            with stream:
                digest = pending_writes.enter_context(
                    folder.saving(name, _MemberReader(stream))
                )
            yield *member_info, digest, folder.path(name)
        else:
            with _wrap_read_errors():
                verify_member(archive, entry)
            if not entry.filename.endswith("/"):
                yield *member_info, None, None
