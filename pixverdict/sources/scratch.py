"""Materialize intermediate tables in the shared folder for reuse across steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pixverdict.runtime import new_scratch_path, get_shared_folder
from pixverdict.sources.files import Folder

WRITE_OPTIONS = {
    # By default, Parquet first checks the row group size after 100 rows, which is too late for multi-megabyte rows.
    "parquet.page.size.row.check.min": "4",
    # _SUCCESS markers are unnecessary because a folder is only exposed to readers once it is complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Scratch:
    """A folder for one job's intermediate tables."""

    spark: SparkSession
    folder: str

    def keep(self, df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result survives executor loss and has a known size."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.options(**WRITE_OPTIONS, **options).partitionBy(*partition_by).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def measure(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Materialize ``df`` with ``keep`` and return it along with the aggregates observed during the write."""
        metrics = Observation()
        return (
            self.keep(
                df.observe(
                    metrics, *(expr.alias(name) for name, expr in aggregates.items())
                )
            ),
            metrics.get,
        )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch folder for intermediate tables and delete it on exit."""
    with Folder(spark, get_shared_folder(spark)).temporary(
        "pixverdict-scratch"
    ) as folder:
        yield Scratch(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that a report remains readable after its job returns."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def create_persistent_scratch(spark: SparkSession) -> Scratch:
    """Create a scratch folder for tables that a report reads after its job has returned."""
    return Scratch(spark, new_scratch_path(spark, "table"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so later joins get accurate size statistics. It remains in the shared folder."""
    return create_persistent_scratch(df.sparkSession).keep(df)
