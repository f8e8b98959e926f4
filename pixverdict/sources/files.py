"""File I/O outside Spark's readers and writers: small metadata files, and objects read and written by tasks."""

from __future__ import annotations

import errno
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

WRITE_BUFFER_BYTES, CHUNK_BYTES = 1 << 16, 1 << 22
PARALLEL_REQUESTS = 16

# Hadoop settings (without the ``fs.s3a.`` prefix) that tasks need to connect to the session's object store.
S3_SETTINGS = (
    "endpoint",
    "endpoint.region",
    "access.key",
    "secret.key",
    "session.token",
    "connection.ssl.enabled",
    "path.style.access",
)
StoreSettings = tuple[tuple[str, str], ...]
# Error codes that indicate an invalid path rather than an I/O failure.
_INVALID_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
    errno.EILSEQ,
)


class Folder:
    """A directory of small metadata files, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def remove(self) -> None:
        """Recursively delete this directory. Only use this on a directory that the caller created."""
        self._fs.delete(self._path, True)

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another run")

    def last_number(self, suffix: str) -> int:
        """Return the highest n among files ``1<suffix>`` to ``n<suffix>``, or 0, without listing the directory."""
        highest, step = 0, 1
        while self.has(f"{highest + step}{suffix}"):
            highest, step = highest + step, step * 2
        while step := step // 2:
            highest += step * self.has(f"{highest + step}{suffix}")
        return highest

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its URI and delete it on exit."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._path_class(self._path, name)


def store_settings(spark: SparkSession) -> StoreSettings:
    """Return the session's global and per-bucket S3A endpoint and credential settings."""
    conf = spark._jsc.hadoopConfiguration().getValByRegex(
        rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join(S3_SETTINGS)})$"
    )
    return tuple(sorted(conf.items()))


def configure_s3_bucket(
    spark: SparkSession,
    location: str,
    endpoint: str | None = None,
    credentials: tuple[str, str] | None = None,
) -> None:
    """Set the endpoint and (access key, secret key) credentials for all access to one ``s3a://`` bucket."""
    for name, value in zip(
        ("endpoint", "access.key", "secret.key"), (endpoint, *(credentials or ()))
    ):
        if value:
            spark._jsc.hadoopConfiguration().set(
                f"fs.s3a.bucket.{_split_uri(location)[1]}.{name}", value
            )


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into its scheme, authority and Arrow file system path, without percent-decoding."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    return (
        scheme,
        authority,
        f"{authority}/{path}" if scheme in ("s3", "s3a", "gs") else f"/{path}",
    )


@cache
def _filesystem(
    scheme: str, authority: str, settings: StoreSettings
) -> arrow_fs.FileSystem:
    if scheme == "file":
        return arrow_fs.LocalFileSystem()
    if scheme not in ("s3", "s3a"):
        return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]
    conf = dict(settings)
    opts = {
        name: conf.get(f"fs.s3a.bucket.{authority}.{name}")
        or conf.get(f"fs.s3a.{name}")
        for name in S3_SETTINGS
    }
    protocol, _, host = (opts["endpoint"] or "").rpartition("://")
    return arrow_fs.S3FileSystem(
        access_key=opts["access.key"],
        secret_key=opts["secret.key"],
        session_token=opts["session.token"],
        region=opts["endpoint.region"]
        or ("us-east-1" if host else arrow_fs.resolve_s3_region(authority)),
        endpoint_override=host or None,
        scheme=protocol
        or ("http" if opts["connection.ssl.enabled"] == "false" else "https"),
        force_virtual_addressing=bool(host) and opts["path.style.access"] != "true",
    )


def _is_key_rejected(error: OSError) -> bool:
    return error.errno in _INVALID_PATH_ERRNOS or "KeyTooLong" in str(error)


class Entry(NamedTuple):
    """A directory entry, with its size and modification time if the listing provides them."""

    name: str
    is_file: bool
    n_bytes: int | None
    modified_at: datetime | None


@dataclass(frozen=True)
class Bucket:
    """Key-based access to the objects under a root directory, for use inside tasks.

    Unlike Spark's file sources, it does not expand glob patterns or skip empty and hidden files.
    """

    uri: str
    settings: StoreSettings = field(default=(), repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Bucket:
        return cls(Folder(spark, location).uri, store_settings(spark))

    @property
    def filesystem(self) -> arrow_fs.FileSystem:
        return _filesystem(*_split_uri(self.uri)[:2], self.settings)

    @property
    def is_mounted(self) -> bool:
        """Whether this is a mounted file system, as opposed to an object store or HDFS."""
        return self.uri.startswith("file:")

    def path(self, key: str) -> str:
        if key.startswith("/") or ".." in key.split("/"):
            raise ValueError(f"key {key!r} points outside {self.uri}")
        return posixpath.join(_split_uri(self.uri)[2], key)

    def can_name(self, key: str) -> bool:
        """Return whether a key is a valid path that cannot escape the root or normalize to another key."""
        return "\0" not in key and {"", ".", ".."}.isdisjoint(key.split("/"))

    def describe(self, key: str) -> arrow_fs.FileInfo:
        """Return the file metadata for a key. Invalid or rejected keys are reported as not found."""
        try:
            if self.can_name(key):
                return self.filesystem.get_file_info(self.path(key))
        except OSError as error:
            if not _is_key_rejected(error):
                raise
        return arrow_fs.FileInfo(key, arrow_fs.FileType.NotFound)

    def has(self, key: str) -> bool:
        return self.describe(key).is_file

    def open(self, key: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self.path(key))

    def read(self, key: str) -> bytes:
        with self.open(key) as source:
            return source.read()

    def get(self, key: str) -> bytes | None:
        """Return the object's content, or None if it does not exist. Other errors fail the task."""
        try:
            return self.read(key) if self.can_name(key) else None
        except OSError:
            if self.has(key):
                raise
            return None

    def create(self, key: str) -> pa.NativeFile:
        self._make_parent(key)
        return self.filesystem.open_output_stream(
            self.path(key), compression=None, buffer_size=WRITE_BUFFER_BYTES
        )

    def chunks(self, key: str, start: int, n_bytes: int) -> Iterator[bytes]:
        """Yield a byte range of an object in chunks of at most ``CHUNK_BYTES``."""
        with self.open(key) as source:
            for offset in range(start, start + n_bytes, CHUNK_BYTES):
                yield source.read_at(min(CHUNK_BYTES, start + n_bytes - offset), offset)

    def update(self, key: str, offset: int) -> BinaryIO:
        """Open or create a file in a mounted bucket for writing at ``offset``, without truncating it."""
        sink = os.fdopen(
            os.open(self.path(key).encode(), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        )
        sink.seek(offset)
        return sink

    def copy_into(self, sink: BinaryIO, key: str, start: int, n_bytes: int) -> None:
        """Copy a byte range of a mounted file into ``sink``, which must be freshly opened by ``update``.

        Uses ``copy_file_range`` where supported, allowing reflinks or a server-side copy.
        """
        offset, copied = sink.tell(), 0
        with open(self.path(key).encode(), "rb") as source, suppress(
            AttributeError, OSError
        ):
            while n := os.copy_file_range(
                source.fileno(),
                sink.fileno(),
                n_bytes - copied,
                start + copied,
                offset + copied,
            ):
                copied += n
        sink.seek(offset + copied)
        sink.writelines(self.chunks(key, start + copied, n_bytes - copied))

    def adopt(self, key: str, staging: Bucket, staged_key: str) -> None:
        """Atomically move a staged file to ``key``, so that readers never see a partial object."""
        self._make_parent(key)
        self.filesystem.move(staging.path(staged_key), self.path(key))

    def put(self, key: str, content: bytes, staging: Bucket) -> None:
        staged_key = uuid.uuid4().hex
        with staging.create(staged_key) as sink:
            sink.write(content)
        self.adopt(key, staging, staged_key)

    def offer(self, key: str, content: bytes, staging: Bucket) -> str | None:
        """Write an object, or return the reason its key was rejected. Other errors fail the task."""
        return self._refusal(key, lambda: self.put(key, content, staging))

    def offer_draft(self, key: str, staging: Bucket, staged_key: str) -> str | None:
        """Move a staged file to ``key``. If the key is rejected, leave the file in staging and return the reason."""
        return self._refusal(key, lambda: self.adopt(key, staging, staged_key))

    def children(self, folder: str) -> Iterator[Entry]:
        """List a directory non-recursively.

        Mounted directories are streamed, since one may hold most of the files. Their listings omit size and time,
        which cost one request per file; callers fetch those with ``size_and_time``.
        """
        if not self.is_mounted:
            for info in self.filesystem.get_file_info(
                arrow_fs.FileSelector(self.path(folder), allow_not_found=True)
            ):
                yield Entry(info.base_name, info.is_file, info.size, info.mtime)
        elif os.path.isdir(self.path(folder)):
            yield from (
                Entry(entry.name, entry.is_file(), None, None)
                for entry in os.scandir(self.path(folder))
            )

    def size_and_time(self, key: str) -> tuple[int, datetime] | None:
        """Return a mounted file's size and modification time, or None if it was deleted after being listed."""
        try:
            status = os.stat(self.path(key))
        except FileNotFoundError:
            return None
        return status.st_size, datetime.fromtimestamp(status.st_mtime, UTC)

    def each(
        self, request: Callable[[tuple], object], rows: Iterator[tuple]
    ) -> Iterator[tuple[tuple, object]]:
        """Yield ``(row, request(row))`` for each row. Requests to a remote store run concurrently to hide latency."""
        if self.is_mounted:
            yield from ((row, request(row)) for row in rows)
            return
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            while batch := list(islice(rows, PARALLEL_REQUESTS)):
                yield from zip(batch, pool.map(request, batch))

    def _refusal(self, key: str, write_fn: Callable[[], None]) -> str | None:
        if not self.can_name(key):
            return "the key is no file path"
        try:
            return write_fn()
        except OSError as error:
            if not _is_key_rejected(error):
                raise
            return os.strerror(error.errno or errno.ENAMETOOLONG)

    def _make_parent(self, key: str) -> None:
        self.filesystem.create_dir(posixpath.dirname(self.path(key)))


@contextmanager
def staging_beside(spark: SparkSession, bucket: Bucket) -> Iterator[Bucket]:
    """Yield a temporary staging bucket next to ``bucket``, so that files can be committed with a rename."""
    with Folder(spark, posixpath.dirname(bucket.uri)).temporary("_staging") as uri:
        yield Bucket(uri, bucket.settings)
