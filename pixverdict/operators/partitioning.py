"""Partitioning and execution helpers. They affect how work is distributed, not which rows are returned."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixverdict.functions.columns import ColumnOrName, col
from pixverdict.runtime import limit_arrow_batches, ship_package

MIB = 1 << 20
# Target input size per task for images and archives, and the minimum that justifies a task for records.
TASK_BYTES, RECORD_TASK_BYTES = 32 * MIB, 2 * MIB
# Target input size per sort or aggregation task. Records take about 10x their Parquet size in memory.
SORTED_TASK_BYTES = 8 * MIB
MAX_TASKS = 200_000
MAX_PUSHDOWN_KEYS = 64
# Byte and row limits for the input and output batches of a Python task.
BATCH_BYTES = MIB
BATCH_ROWS = 1024

_UNKNOWN_BYTES = 1 << 62


def input_bytes(df: DataFrame) -> int | None:
    """Return the listed size of the files that ``df`` scans, or None if any source's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    try:
        size = sum(
            int(leaves.apply(index).computeStats().sizeInBytes())
            for index in range(leaves.size())
        )
    except (Py4JJavaError, PySparkException):
        return None
    return size if size < _UNKNOWN_BYTES else None


def is_input_smaller_than(df: DataFrame, n_bytes: int) -> bool:
    size = input_bytes(df)
    return size is not None and size < n_bytes


def estimate_task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the number of tasks needed to use every core and keep the input per task small."""
    spark, size = df.sparkSession, input_bytes(df)
    n_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if size is None
        else size // task_bytes
    )
    return max(spark.sparkContext.defaultParallelism, min(n_tasks, MAX_TASKS))


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys so that adaptive query execution (AQE) can split a hot key across tasks.

    AQE only does this if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. Wrapping the join keys in an identity expression stops Spark reusing a partitioning across the join.
    """
    join_keys = [on] if isinstance(on, str) else on
    identity_exprs = {
        key: F.when(F.col(key).isNotNull(), F.col(key)) for key in join_keys
    }
    return skewed_df.join(
        lookup_df.withColumns(identity_exprs), join_keys, how
    ).withColumns(identity_exprs)


def hash_join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Run ``join_skewed`` as a shuffle hash join, which avoids sorting ``skewed_df``.

    ``lookup_df`` should have one small row per key, since each task holds a partition of it in memory.
    """
    return join_skewed(skewed_df, lookup_df.hint("shuffle_hash"), on)


def repartition_if_small(
    df: DataFrame, *keys: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition an input smaller than ``task_bytes`` per core across all cores, before expensive per-row work.

    Larger inputs already have enough splits and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if is_input_smaller_than(df, n_cores * task_bytes)
        else df
    )


def repartition_for_light_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before cheap work, such as encoding records, where the shuffle only pays off on very small inputs."""
    return repartition_if_small(df, *keys, task_bytes=RECORD_TASK_BYTES)


def repartition_work_items(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows that are each expensive to process, such as the names of files to read."""
    return df.repartition(estimate_task_count(df, task_bytes=MIB), *keys)


def isin_pushdown(column: ColumnOrName, values: Iterable) -> Column:
    """Build an ``isin`` equivalent that lets a Parquet scan skip the data between the values."""
    predicates = [col(column) == value for value in values] or [F.lit(False)]
    while len(predicates) > 1:
        predicates = [
            reduce(operator.or_, predicates[start : start + 2])
            for start in range(0, len(predicates), 2)
        ]
    return predicates[0]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows whose ``column`` value occurs in ``keys_df``, pushing small key sets down to the scan."""
    distinct_keys = keys_df.select(column).dropna().distinct()
    key_values = [
        value for value, in distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.where(isin_pushdown(column, key_values))
    return join_skewed(df, distinct_keys, column, "left_semi")


def filter_by_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``column`` in ``keys_df``, so that the scan can skip files."""
    return df.where(
        F.col(column).between(
            keys_df.agg(F.min(column)).scalar(), keys_df.agg(F.max(column)).scalar()
        )
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections reuse them instead of re-evaluating them."""
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline_outer(F.array(row)),
    )


def rows_per_batch(n_rows: int, n_bytes: int, max_rows: int = BATCH_ROWS) -> int:
    """Return the number of rows per batch, given that ``n_rows`` rows take ``n_bytes`` in total."""
    return max(1, min(max_rows, n_rows * BATCH_BYTES // max(n_bytes, 1)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting in chunks because Python objects use several times more memory than Arrow."""
    for batch in batches:
        step = rows_per_batch(batch.num_rows, batch.nbytes)
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def map_rows(
    df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator, for rows that represent a whole file, archive or shard.

    Rows are transferred in size-limited Arrow batches, so a task only holds a few in memory at a time.
    """
    ship_package(df.sparkSession)
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    schema = to_arrow_schema(spark_schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in step(_iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield to_batch(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield to_batch(buffer)
        # Workers are reused across tasks and would otherwise retain the memory allocated for the largest file read.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def run(df: DataFrame) -> None:
    """Force evaluation of ``df`` and discard the output."""
    df.write.format("noop").mode("append").save()


def foreach_partition(df: DataFrame, action: Callable[[Iterator[tuple]], None]) -> None:
    """Call ``action`` on each partition's rows for side effects such as writing files. Task retries call it again."""
    run(map_rows(df, lambda rows: action(rows) or (), "nothing boolean"))
