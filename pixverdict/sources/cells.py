"""Objects stored in Parquet table cells, addressed by location (``place``): a file path and a row index.

Joins carry the location instead of the bytes, which are read only by the task that processes them.
"""

from __future__ import annotations

import posixpath
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import BATCH_BYTES, rows_per_batch
from pixverdict.sources.files import Bucket, StoreSettings

CELL_LOCATION_TYPE = "struct<file:string,row:bigint>"
BATCH_CELLS, BUFFER_BYTES = 64, 1 << 20


def place() -> Column:
    """Return the ``place`` column (file path and row index) for rows read directly from a Parquet scan."""
    return (
        F.struct("_metadata.file_path", "_metadata.row_index")
        .cast(CELL_LOCATION_TYPE)
        .alias("place")
    )


class RowGroup(NamedTuple):
    number: int
    n_rows: int
    n_bytes: int


class CellReader:
    """Reads ``content`` cells inside a task. In-order reads scan only the required row groups, once each."""

    def __init__(self, settings: StoreSettings):
        self._settings, self._name = settings, None

    def group_of(self, file_path: str, row: int) -> RowGroup:
        """Return the row group containing ``row``, using the Parquet footer."""
        if file_path != self._name:
            self._open(file_path)
        return self._groups[bisect_right(self._group_starts, row) - 1]

    def read(self, file_path: str, row: int) -> bytes | None:
        return self._cell(file_path, row).as_py()

    def open(self, file_path: str, row: int) -> pa.NativeFile:
        """Open a binary cell as a zero-copy file. A null cell gives an empty file."""
        return pa.BufferReader(self._cell(file_path, row).as_buffer() or b"")

    def _cell(self, file_path: str, row: int) -> pa.Scalar:
        group = self.group_of(file_path, row)
        if group != self._group or row < self._first:
            self._rewind(group)
        while row >= self._first + len(self._cells):
            self._advance()
        return self._cells[row - self._first]

    def _advance(self) -> None:
        self._first, self._cells = self._first + len(self._cells), ()
        self._cells = next(self._batches).column(0)
        if self._first + len(self._cells) == self._group_starts[self._group.number + 1]:
            # Release the reader: it holds its last page both compressed and decompressed, twice a large cell's size.
            self._batches = iter(())
        if self._cells.nbytes > 4 * BATCH_BYTES:
            pa.default_memory_pool().release_unused()

    def _open(self, file_path: str) -> None:
        folder, name = posixpath.split(unquote(file_path))
        self._file = pq.ParquetFile(
            Bucket(folder, self._settings).open(name), buffer_size=BUFFER_BYTES
        )
        groups = map(self._file.metadata.row_group, range(self._file.num_row_groups))
        self._groups = [
            RowGroup(index, group.num_rows, group.total_byte_size)
            for index, group in enumerate(groups)
        ]
        self._group_starts = list(
            accumulate((group.n_rows for group in self._groups), initial=0)
        )
        self._name, self._group = file_path, None

    def _rewind(self, group: RowGroup) -> None:
        batch_size = rows_per_batch(group.n_rows, group.n_bytes, BATCH_CELLS)
        self._batches: Iterator[pa.RecordBatch] = self._file.iter_batches(
            batch_size, [group.number], ["content"], False
        )
        self._group, self._first, self._cells = (
            group,
            self._group_starts[group.number],
            (),
        )
