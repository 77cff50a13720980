"""Plain files on shared storage, as tasks read and write them."""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import IO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 256 << 10


class StorageError(Exception):
    """Storage failed. This is no OSError, so that it is never mistaken for a damaged archive."""


class StoredFile(io.RawIOBase):
    """A file given by absolute path or by URI, open for reading at any position."""

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        self._location = location
        self._file = file_system.open_input_file(path)

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(self._location) from error

    def __exit__(self, *_) -> None:
        self._file.close()


def url_to_filename(url: str) -> str:
    """A file name that no other address shares, in one of 256 subfolders."""
    digest = hashlib.sha256(url.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"


@dataclass(frozen=True)
class SharedFolder:
    """A folder that every executor can reach: an absolute path, or an hdfs, s3 or gs address."""

    location: str

    @cached_property
    def _files(self) -> fs.FileSystem:
        file_system, path = _resolve_filesystem(self.location)
        return fs.SubTreeFileSystem(path, file_system)

    def path(self, name: str) -> str:
        """The full location of the file `name`."""
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        """Whether the file `name` has been saved."""
        return self._files.get_file_info(name).is_file

    def save(self, name: str, source: IO[bytes]) -> str:
        """Write `<subfolder>/<file>`, named only once it is complete, and return its SHA-256."""
        with self.saving(name, source) as digest:
            return digest

    @contextmanager
    def saving(self, name: str, source: IO[bytes]) -> Iterator[str]:
        """Like `save`, but the file is named when the block ends, or given up if that fails."""
        subfolder = name.rpartition("/")[0]
        digest = hashlib.sha256()
        partial = f"{subfolder}/.{uuid4().hex}.partial"
        self._files.create_dir(subfolder)
        target = self._files.open_output_stream(partial, compression=None)
        try:
            with target:
                while chunk := source.read(CHUNK_BYTES):
                    digest.update(chunk)
                    target.write(chunk)
            yield digest.hexdigest()
        except BaseException:
            self._files.delete_file(partial)
            raise
        self._files.move(partial, name)

    def mapped(self, name: str) -> pa.Buffer:
        """A saved file's bytes: memory-mapped from a mounted folder, else fetched in one read."""
        file_system, path = _resolve_filesystem(self.path(name))
        mounted = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if mounted else file_system.open_input_file(path)
        ) as file:
            return file.read_buffer()

    def measure(self, name: str) -> tuple[int, str]:
        """A saved file's size and SHA-256 digest."""
        digest = hashlib.sha256()
        with self._files.open_input_file(name) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                digest.update(chunk)
            return stream.tell(), digest.hexdigest()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a location that may be written the way Hadoop does."""
    if not location.startswith("/"):
        location = quote(re.sub(r"\As3[an]:", "s3:", location), safe="%/:@")
    return fs.FileSystem.from_uri(location)
