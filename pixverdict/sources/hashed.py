"""Hash-partitioned tables, where updating or looking up a few keys touches only a few small partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import MAX_PUSHDOWN_KEYS, isin_pushdown
from pixverdict.runtime import get_setting
from pixverdict.sources.store import PARTITION, Store, Transaction, parse_partition_id

# When partitions reach this many rows, the table is rewritten with at least twice as many partitions.
PARTITION_ROWS = 32_768


@dataclass(frozen=True)
class HashPartitionedTable:
    """A table in ``store``, partitioned so that rows with the same ``key_hash`` share a partition."""

    store: Store
    table: str
    key_hash: Column
    sort_by: str

    @property
    def n_partitions(self) -> int:
        return self.store.marks.get(f"{self.table}_partitions", 1)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, pruning partitions and, for small key sets, pages."""
        hashes = [
            value
            for value, in keys_df.select(self.key_hash)
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        if len(hashes) <= MAX_PUSHDOWN_KEYS:
            partition_ids = [value % self.n_partitions for value in hashes]
            predicate = isin_pushdown(self.key_hash, hashes)
        else:
            partition_ids = self._touched(keys_df)[0] if self.n_partitions > 1 else [0]
            predicate = F.lit(True)
        return (
            self.store.read_pieces(self.table, self._pieces(partition_ids))
            .drop(PARTITION)
            .filter(predicate)
        )

    def merge(
        self,
        tx: Transaction,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        overwrite: bool = False,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, df)``. ``overwrite`` drops all existing rows."""
        (partition_ids, n_new), n_partitions = self._touched(df), self.n_partitions
        paths = [] if overwrite else self._pieces(partition_ids)
        all_paths = self.store.writes(self.table)
        n_old = (
            self.store.read_pieces(self.table, paths).count()
            * n_partitions
            // len(partition_ids)
            if paths
            else 0
        )
        min_partitions = -(
            -(n_old + n_new)
            // get_setting(self.store.spark, "partitionRows", PARTITION_ROWS)
        )
        if min_partitions > n_partitions:
            n_partitions = 2 * min_partitions
            paths = [] if overwrite else all_paths
        existing_df = (
            self.store.read_pieces(self.table, paths).drop(PARTITION)
            if paths
            else df.limit(0)
        )
        merged_df = merge_fn(existing_df, df).withColumn(
            PARTITION, F.pmod(self.key_hash, F.lit(n_partitions))
        )
        tx.swap(self.table, all_paths if overwrite else paths, merged_df, self.sort_by)
        tx.marks[f"{self.table}_partitions"] = n_partitions

    def _touched(self, df: DataFrame) -> tuple[list[int], int]:
        """Return the partition IDs that ``df`` maps to and its approximate distinct key count."""
        partition_id = F.pmod(self.key_hash, F.lit(self.n_partitions))
        return df.agg(
            F.collect_set(partition_id), F.approx_count_distinct(self.key_hash)
        ).first()

    def _pieces(self, partition_ids: Collection[int]) -> list[str]:
        selected_ids = set(partition_ids)
        return [
            path
            for path in self.store.writes(self.table)
            if parse_partition_id(path) in selected_ids
        ]
