"""Validate and read WARC records (ISO 28500) at a given file offset, either uncompressed or in gzip members."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW_BITS = 31
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
DIGESTS = ("md5", "sha1", "sha256", "sha512")

_RECORD_START = re.compile(b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES))))
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)
_CHUNK_BYTES, _PAGE_BYTES = 1 << 13, 1 << 22


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset fail validation. The message names the failed check."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block with any HTTP headers stripped. Transfer encoding is not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block

    @property
    def stated_digest(self) -> tuple[str, str] | None:
        """The header's block digest as (algorithm, value), or None if it is missing or unsupported."""
        algorithm, _, value = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        return (algorithm, value) if algorithm in DIGESTS else None


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation fails at its start.

    If inner offsets are set, the range is a gzip member and only that part of its decompressed content is lost. The
    last gap of a damaged member has no ``inner_end``, since the amount of missing data is unknown.
    """

    start: int
    end: int
    reason: str | None
    inner_start: int | None = None
    inner_end: int | None = None


# A search result: either a (member offset, record) pair or a gap.
RecordOrGap = tuple[int, Record] | Gap


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position. At EOF, the file is positioned just after it."""

    def __init__(self, source: BinaryIO, stop: int | None = None):
        self._source = source
        self._stop = stop
        self._inflater = zlib.decompressobj(GZIP_WINDOW_BITS)

    @property
    def packed_position(self) -> int:
        """The file offset up to which the member has been decompressed."""
        return self._source.tell() - (
            0 if self._inflater.eof else len(self._inflater.unconsumed_tail)
        )

    def bookmark(self) -> tuple:
        return self._source.tell(), self._inflater.copy()

    def go_to(self, bookmark: tuple) -> None:
        self._source.seek(bookmark[0])
        self._inflater = bookmark[1].copy()

    def page_at(self, bookmark: tuple) -> tuple[bytearray, str | None]:
        """Return the page starting at ``bookmark``, and the failure reason if an error cut it short."""
        self.go_to(bookmark)
        content = bytearray()
        read_size = 8 * _CHUNK_BYTES
        failure_reason = None
        while read_size := min(read_size, _PAGE_BYTES - len(content)):
            retry_bookmark = self.bookmark() if content else bookmark
            try:
                if not (chunk := self.read(read_size)):
                    break
                content += chunk
            except CorruptRecordError as error:
                # A failed read returns no data, so retry with half the size to recover the bytes before the error.
                failure_reason, read_size = str(error), read_size // 2
                self.go_to(retry_bookmark)
        return content, failure_reason

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            read_size = (
                _CHUNK_BYTES
                if self._stop is None
                else min(_CHUNK_BYTES, self._stop - self._source.tell())
            )
            compressed = self._inflater.unconsumed_tail or self._source.read(read_size)
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip_member") from error
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or content):
                raise CorruptRecordError("truncated")
        buffer[: len(content)] = content
        return len(content)


class _SeekableGzipMemberReader(io.RawIOBase):
    """A seekable gzip member reader for searches that backtrack. Validates the member first and caches a few pages.

    If the member is corrupt or does not end before ``stop``, ``damage`` holds the reason and the content ends where
    decompression stopped.
    """

    def __init__(self, source: BinaryIO, stop: int):
        member = _GzipMemberReader(source, stop)
        bookmarks = []
        self._page = lru_cache(3)(
            lambda page_index: member.page_at(bookmarks[page_index])
        )
        self._position = self.size = 0
        while self.size == len(bookmarks) * _PAGE_BYTES:
            bookmarks.append(member.bookmark())
            content, self.damage = self._page(len(bookmarks) - 1)
            self.size += len(content)
        self.packed_end = stop if self.damage == "truncated" else member.packed_position
        if self.is_corrupt:
            # Drop the last byte so the record where decompression fails is never treated as complete.
            self.size = max(self.size - 1, 0)

    @property
    def is_corrupt(self) -> bool:
        """Whether the content may be incorrect, as opposed to intact or only truncated."""
        return self.damage == "bad_gzip_member"

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self.size:
            return 0
        page_index, start = divmod(self._position, _PAGE_BYTES)
        content = self._page(page_index)[0][
            start : start + min(len(buffer), self.size - self._position)
        ]
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no_version_line")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif (field := _FIELD.fullmatch(line)) and not line.endswith(VERSION_LINES):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode(errors="replace")
        else:
            raise CorruptRecordError(
                "bad_header" if line.endswith(b"\n") else "truncated"
            )
    if not (
        MANDATORY_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block and consume its terminator. A wrong length is detected before that much memory is allocated."""
    if stream.seekable() and length > _CHUNK_BYTES:
        start = stream.tell()
        size = stream.seek(0, io.SEEK_END)
        stream.seek(min(start + length, size))
        _read_block(stream, 0)
        stream.seek(start)
    block = bytearray()
    while chunk := stream.read(min(length - len(block), 128 * _CHUNK_BYTES)):
        block += chunk
    if (terminator := stream.read(len(BLANK_LINE))) != BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(terminator) < len(BLANK_LINE) else "wrong_length"
        )
    return bytes(block)


def _read_record(stream: BinaryIO) -> Record:
    fields = _read_fields(stream)
    record = Record(fields, _read_block(stream, int(fields["content-length"])))
    if record.stated_digest:
        algorithm, expected = record.stated_digest
        digest = hashlib.new(algorithm, record.block).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("wrong_digest")
    return record


def read_records_at(source: BinaryIO, offset: int) -> Iterator[Record]:
    """Yield the uncompressed record at ``offset``, or every record in the gzip member at that offset.

    The file is left positioned just after the record or member.
    """
    source.seek(offset)
    is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    source.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(source)) if is_gzip else source
    yield _read_record(stream)
    while is_gzip and stream.peek(1):
        yield _read_record(stream)


def validate_record_at(
    source: BinaryIO, offset: int, needs_digest: bool = False
) -> str | None:
    """Return the reason the bytes at ``offset`` fail validation, or None if they are valid."""
    try:
        for record in read_records_at(source, offset):
            if needs_digest and not record.stated_digest:
                return "no_digest"
    except CorruptRecordError as error:
        return str(error)
    return None


def _find_next_start(source: BinaryIO, offset: int, stop: int) -> int:
    """Return the offset of the next candidate gzip member or version line; at least ``stop`` if none precedes it."""
    for chunk_start in range(offset, stop, _CHUNK_BYTES):
        source.seek(chunk_start)
        if match := _RECORD_START.search(
            source.read(_CHUNK_BYTES + len(VERSION_LINES[0]))
        ):
            return chunk_start + match.start()
    return stop


def sound_runs(
    source: BinaryIO, start: int, stop: int, needs_digest: bool = False
) -> Iterator[tuple[int, int]]:
    """Yield the byte ranges of contiguous valid records that begin between ``start`` and ``stop``.

    After a validation failure, the scan resumes at the invalid record's second byte, as its length cannot be trusted.
    """
    while (start := _find_next_start(source, start, stop)) < stop:
        end = start
        while end < stop and validate_record_at(source, end, needs_digest) is None:
            end = source.tell()
        if end > start:
            yield start, end
        start = end + 1


def read_run(source: BinaryIO, offset: int, end: int) -> Iterator[tuple[int, Record]]:
    """Yield each record in a validated byte range with its offset, or the offset of its gzip member."""
    while offset < end:
        yield from ((offset, record) for record in read_records_at(source, offset))
        offset = source.tell()


def _search_member(
    offset: int, member: _SeekableGzipMemberReader
) -> Generator[RecordOrGap, None, bool]:
    """Yield a member's valid records and gaps. If it has no valid record, yield nothing and return False."""
    content, valid_end = io.BufferedReader(member), 0

    def make_gap(end: int) -> Gap:
        return Gap(
            offset,
            member.packed_end,
            validate_record_at(content, valid_end, member.is_corrupt),
            valid_end,
            end,
        )

    for run_start, run_end in sound_runs(content, 0, member.size, member.is_corrupt):
        if valid_end < run_start:
            yield make_gap(run_start)
        yield from (
            (offset, record) for _, record in read_run(content, run_start, run_end)
        )
        valid_end = run_end
    if valid_end and member.damage:
        yield Gap(offset, member.packed_end, member.damage, valid_end)
    elif 0 < valid_end < member.size:
        yield make_gap(member.size)
    return valid_end > 0


def _search_members(
    source: BinaryIO,
    start: int,
    stop: int,
    damaged: bool,
    between: Callable[[int, int], Iterable[RecordOrGap]],
) -> Iterator[RecordOrGap]:
    """Search either the intact or the ``damaged`` members in a range. Ranges yielding no record go to ``between``."""
    offset = start
    while (offset := _find_next_start(source, offset, stop)) < stop:
        source.seek(offset)
        member = _SeekableGzipMemberReader(source, stop)
        if bool(member.damage) == damaged and (
            yield from _search_member(offset, member)
        ):
            if start < offset:
                yield from between(start, offset)
            start = offset = member.packed_end
        else:
            offset = offset + 1 if member.damage else member.packed_end
    if start < stop:
        yield from between(start, stop)


def search_gap(source: BinaryIO, start: int, stop: int) -> Iterator[RecordOrGap]:
    """Search the gzip members in a range that no valid run covers, yielding recovered records and remaining gaps.

    Intact members are located first, because a damaged member has no reliable end and could overrun them.
    """

    def report_gap(range_start: int, end: int) -> list[RecordOrGap]:
        return [Gap(range_start, end, validate_record_at(source, range_start))]

    def search_damaged_members(range_start: int, end: int) -> Iterator[RecordOrGap]:
        return _search_members(
            source, range_start, end, damaged=True, between=report_gap
        )

    return _search_members(
        source, start, stop, damaged=False, between=search_damaged_members
    )
