"""Decompress ZIP archives into blocks of CSV records.

A deflate stream is not splittable, so each archive is decompressed by a single task. That task
only splits the text on record boundaries; Spark then distributes the blocks across the cluster
for parsing. Memory usage scales with the longest record, not with the size of a member.
"""

from __future__ import annotations

import codecs
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from enum import IntEnum
from functools import partial
from typing import IO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame

from gridtally.operators.rowwise import expand_rows
from gridtally.sources.web import select_response_bodies, open_body

BLOCK_BYTES = 256 << 10

# A record longer than this many blocks is buffered only if a lookahead confirms it is terminated.
_MAX_BUFFERED_BLOCKS = 64

# Exceptions that `zipfile` and its codecs raise on corrupt, encrypted or unsupported archives.
ARCHIVE_READ_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_BLOCK_DDL = (
    "url string, member_no int, block_no int, header binary, text binary, fault int"
)
_FIRST_RECORD = re.compile(rb'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))*')


class Fault(IntEnum):
    """Error codes for archives that cannot be loaded. If several apply, the lowest is reported."""

    HTTP = 1
    ZIP = 2
    NO_CSV = 3
    ENCODING = 4
    HEADER = 5
    FIELDS = 6
    NUMBER = 7


def classify_member(name: str) -> str:
    """Return 'unsafe' for path traversal, 'data' for a non-hidden top-level CSV, else 'ignored'."""
    if name.startswith("/") or ".." in name.split("/"):
        return "unsafe"
    is_data = name.endswith(".csv") and "/" not in name and not name.startswith(".")
    return "data" if is_data else "ignored"


def verify_member(archive: ZipFile, entry: ZipInfo) -> None:
    """Read a member to EOF so that `zipfile` validates its checksum."""
    with archive.open(entry) as stream:
        while stream.read(BLOCK_BYTES):
            pass


def inflate(archives_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Decompress the data members of each response in `archives_df` into blocks of whole records.

    Members are numbered in filename order. Every block carries the first member's `header` line;
    each member's own header remains in its block 0. Every archive produces at least one row, even
    if that row only reports a `fault`.
    """
    return expand_rows(
        select_response_bodies(archives_df),
        partial(_iter_archive_blocks, block_bytes),
        _BLOCK_DDL,
    )


def _iter_archive_blocks(
    block_bytes: int, url: str, content: bytes | None, path: str | None
) -> Iterator[tuple]:
    fault = Fault.HTTP
    if body := open_body(content, path):
        try:
            with body, ZipFile(body) as archive:
                fault = Fault.NO_CSV
                for block in _iter_data_blocks(archive, block_bytes):
                    fault = None
                    yield url, *block
        except ARCHIVE_READ_ERRORS:
            fault = Fault.ZIP
    if fault:
        yield url, None, None, None, None, int(fault)


def _iter_data_blocks(archive: ZipFile, block_bytes: int) -> Iterator[tuple]:
    header, member_no = None, 0
    for entry in sorted(archive.infolist(), key=lambda entry: entry.filename):
        if classify_member(entry.filename) != "data":
            verify_member(archive, entry)
            continue
        blocks = _split_on_record_boundaries(partial(archive.open, entry), block_bytes)
        for block_no, (text, is_complete) in enumerate(blocks):
            if header is None:
                header = _FIRST_RECORD.match(text)[0]
            yield member_no, block_no, header, text, (
                None if is_complete else int(Fault.FIELDS)
            )
        member_no += 1


def _split_on_record_boundaries(
    open_member: Callable[[], IO[bytes]], block_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield at least one block, each with a flag for whether it ends on a record boundary."""
    with open_member() as stream, ExitStack() as stack:
        buffer = stream.read(len(codecs.BOM_UTF8) + block_bytes).removeprefix(
            codecs.BOM_UTF8
        )
        lookahead, is_terminated = None, None
        while chunk := stream.read(max(block_bytes, len(buffer) // 2)):
            if is_terminated is False:
                end = _find_last_char_boundary(buffer)
            elif end := _find_last_record_end(buffer):
                is_terminated = None
            elif (
                is_terminated is None
                and len(buffer) > _MAX_BUFFERED_BLOCKS * block_bytes
            ):
                lookahead = lookahead or stack.enter_context(open_member())
                lookahead.seek(stream.tell() - len(chunk) - len(buffer))
                is_terminated = _is_record_terminated(lookahead)
            if end:
                yield buffer[:end], is_terminated is not False
            buffer = buffer[end:] + chunk
        yield buffer, is_terminated is not False


def _is_record_terminated(stream: IO[bytes]) -> bool:
    """Check whether the record at the current offset ends outside quotes, without buffering it."""
    open_quote = b""
    while chunk := stream.read(BLOCK_BYTES):
        if _find_last_record_end(chunk := open_quote + chunk):
            return True
        open_quote = b'"' * (chunk.count(b'"') % 2)
    return not open_quote


def _find_last_char_boundary(text: bytes) -> int:
    """Return an offset near the end of `text` that does not split a UTF-8 character."""
    return max(len(text) - 4, len(text.rstrip(bytes(range(0x80, 0xC0)))) - 1, 0)


def _find_last_record_end(text: bytes) -> int:
    """Return the offset after the last unquoted line break, or 0 if there is none."""
    end, quote_count = len(text), text.count(b'"')
    while (line_break := text.rfind(b"\n", 0, end)) >= 0:
        quote_count -= text.count(b'"', line_break, end)
        if quote_count % 2 == 0:
            return line_break + 1
        end = line_break
    return 0
