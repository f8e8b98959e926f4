"""Stream JSON documents of any size within a task: parse them incrementally, or split them for other tasks."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = re.compile(r"[ \t\r\n]*")
# A number, literal or escape sequence within this many characters of the buffer's end may be truncated.
_MARGIN = 16
# Lookup tables by byte value: whether it is a structural character, and how it changes the nesting depth.
_IS_STRUCTURAL_CHAR = bytes(code in b'"{}[],' for code in range(256))
_DEPTH_DELTA = np.array([(code in b"{[") - (code in b"}]") for code in range(256)])


def split_object(chunks: Iterable[bytes], section_bytes: int) -> Iterator[bytes]:
    """Split a JSON object into smaller objects at member boundaries, without parsing it.

    The input is valid if and only if all sections are, in which case its members and their order are preserved.
    A section's size is roughly the maximum of ``section_bytes``, the chunk size and its largest member's size.
    """
    buffer = bytearray()
    split_threshold = section_bytes
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= split_threshold:
            if comma_index := _find_last_top_level_comma(buffer):
                yield bytes(buffer[:comma_index]) + b"}"
                buffer[: comma_index + 1] = b"{"
            split_threshold = max(section_bytes, 2 * len(buffer))
    yield bytes(buffer)


def _find_last_top_level_comma(text: bytearray) -> int:
    """Return the index of the last top-level comma in a JSON object prefix, or 0 if there is none.

    A quote must occur both before and after the comma. Otherwise, splitting could drop a leading or trailing comma
    and produce a valid empty section from invalid input.
    """
    masked = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_CHAR), bool))
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    n_quotes = np.cumsum(tokens == ord('"'))
    outside_string = n_quotes & 1 == 0
    between_quotes = (n_quotes > 0) & (n_quotes < n_quotes[-1:])
    depth = np.cumsum(_DEPTH_DELTA[tokens] * outside_string)
    return int(
        offsets[
            (tokens == ord(",")) & outside_string & between_quotes & (depth == 1)
        ].max(initial=0)
    )


class JsonStream:
    """Incremental parser for chunked UTF-8 JSON. Raises ``ValueError`` on malformed or unexpected input."""

    def __init__(
        self, chunks: Iterable[bytes], decoder: json.JSONDecoder = json.JSONDecoder()
    ):
        self._chunks = codecs.iterdecode(chunks, "utf-8")
        self._decoder = decoder
        self._text, self._at = "", 0

    def members(self) -> Iterator[str]:
        """Yield the member names of the next object. The caller must consume each member's value."""
        for _ in self._items("{", "}"):
            name, _ = self.value()
            if not isinstance(name, str) or not self._skip(":"):
                raise ValueError("expected a name and a colon")
            yield name

    def elements(self) -> Iterator[tuple[object, str]]:
        """Yield the parsed value and raw text of each element in the next array."""
        return (self.value() for _ in self._items("[", "]"))

    def value(self) -> tuple[object, str]:
        """Parse the next value and return it with its raw text."""
        self._peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.msg.startswith("Unterminated")
                    or len(self._text) - error.pos <= _MARGIN
                )
                if not (maybe_truncated and self._read_on()):
                    raise ValueError(error.msg) from error
            except RecursionError as error:
                raise ValueError("a value nests too deeply") from error
            else:
                if len(self._text) - end > _MARGIN or not self._read_on():
                    start, self._at = self._at, end
                    return value, self._text[start:end]

    def finish(self) -> None:
        if self._peek():
            raise ValueError("text follows the document")

    def _items(self, opening: str, closing: str) -> Iterator[None]:
        if not self._skip(opening):
            raise ValueError(f"expected {opening}")
        has_next = self._peek() != closing
        while has_next:
            yield
            has_next = self._skip(",")
        if not self._skip(closing):
            raise ValueError(f"expected a comma or {closing}")

    def _skip(self, character: str) -> bool:
        matched = self._peek() == character
        self._at += matched
        return matched

    def _peek(self) -> str:
        while True:
            self._at = _SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def _read_on(self) -> bool:
        """Refill the buffer, at least doubling the unread text to limit reparsing. Return False at EOF."""
        new_chunks = []
        chars_needed = len(self._text) - self._at
        while chars_needed >= 0 and (chunk := next(self._chunks, None)):
            new_chunks.append(chunk)
            chars_needed -= len(chunk)
        if new_chunks:
            self._text, self._at = "".join([self._text[self._at :], *new_chunks]), 0
        return bool(new_chunks)
