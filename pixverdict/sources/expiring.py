"""A log partitioned by expiry time, so that eviction touches only the partitions that are due."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.times import to_micros
from pixverdict.sources.store import (
    PARTITION,
    Store,
    Transaction,
    parse_partition_id,
    count_writes_to_compact,
    write_of,
)

# The time interval covered by one partition.
PARTITION_INTERVAL_US = to_micros(timedelta(hours=3))

# Returns the rows to retain, each with the ``due`` time of its next retention check, in microseconds.
ReviewFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ExpiringLog:
    """An expiring ``table`` in ``store`` whose rows are looked up by ``key``. Times are Unix epoch microseconds."""

    store: Store
    table: str
    key: str

    def read(self, like: DataFrame, due_from: int | None = None) -> DataFrame:
        """Read committed rows with the columns of ``like``. ``due_from`` prunes earlier partitions, not single rows."""
        segments = self.store.writes(self.table)
        selected = (
            segments
            if due_from is None
            else [
                segment for segment in segments if _partition_end_us(segment) > due_from
            ]
        )
        return self._read(selected, like)

    def due_by(self, now: int) -> list[str]:
        """Return the segments of partitions whose interval starts at or before ``now``."""
        return [
            segment
            for segment in self.store.writes(self.table)
            if _partition_end_us(segment) - PARTITION_INTERVAL_US <= now
        ]

    def spoilt_by(self, now: int, retention_fn: ReviewFn) -> list[str]:
        """Return the segments of due partitions from which ``retention_fn`` would drop at least one row."""
        if not (due_segments := self.due_by(now)):
            return []
        df = self.store.read_pieces(self.table, due_segments)
        dropped = df.select(PARTITION).exceptAll(retention_fn(df).select(PARTITION))
        stale_partitions = {
            partition_id for partition_id, in dropped.distinct().collect()
        }
        return [
            segment
            for segment in due_segments
            if parse_partition_id(segment) in stale_partitions
        ]

    def add(
        self,
        tx: Transaction,
        df: DataFrame,
        retention_fn: ReviewFn,
        stale_segments: Sequence[str],
    ) -> None:
        """Write the rows that ``retention_fn`` retains from ``df`` and ``stale_segments``, replacing those segments.

        Recent writes are compacted periodically, so the file count grows slowly with the number of batches.
        """
        segments = self.store.writes(self.table)
        n_appends = tx.marks.get(f"{self.table}_appends", 0) + 1
        recent_writes = list(dict.fromkeys(map(write_of, reversed(segments))))[
            : count_writes_to_compact(n_appends) - 1
        ]
        replaced = sorted(
            {
                *stale_segments,
                *(
                    segment
                    for segment in segments
                    if write_of(segment) in recent_writes
                ),
            }
        )
        retained = retention_fn(self._read(replaced, df).unionByName(df))
        partition_id = F.expr(
            f"(due - pmod(due, {PARTITION_INTERVAL_US})) div {PARTITION_INTERVAL_US}"
        )
        tx.swap(
            self.table,
            replaced,
            retained.withColumn(PARTITION, partition_id).drop("due"),
            self.key,
        )
        tx.marks[f"{self.table}_appends"] = n_appends

    def _read(self, segments: Sequence[str], like: DataFrame) -> DataFrame:
        return (
            self.store.read_pieces(self.table, segments).select(*like.columns)
            if segments
            else like.limit(0)
        )


def _partition_end_us(segment: str) -> int:
    return (parse_partition_id(segment) + 1) * PARTITION_INTERVAL_US
