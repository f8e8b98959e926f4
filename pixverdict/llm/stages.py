"""Run a pipeline of stages over a corpus, resuming an interrupted run after its last completed stage."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.sources.files import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def compute_input_version(tables: Iterable[DataFrame]) -> str:
    """Return a digest of the paths, sizes and modification times of the files containing the tables' rows."""

    def hash_file_metadata(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        return table.select(
            F.xxhash64(
                *(
                    metadata[f"file_{name}"]
                    for name in ("path", "size", "modification_time")
                )
            )
        )

    file_hashes = (
        reduce(DataFrame.union, map(hash_file_metadata, tables)).toDF("file").distinct()
    )
    return str(file_hashes.agg(F.bit_xor("file")).first()[0])


@dataclass(frozen=True)
class StagedRun:
    """A resumable pipeline run that stores stage outputs in ``out_dir`` for one input ``version``.

    Each stage attempt writes a new Parquet directory and commits it with a marker file in ``_finished``, so partial
    output is never read and nothing is overwritten.
    """

    spark: SparkSession
    stages: Sequence[Stage]
    out_dir: str
    version: str

    def result(self, name: str) -> DataFrame | None:
        """Return a stage's output, or None if the stage has not completed or its table no longer exists."""
        folder = Folder(self.spark, self.out_dir)
        marker = self._marker(name)
        if not (attempt := self._finished.last_number(marker)):
            return None
        table = self._finished.read(f"{attempt}{marker}").decode()
        return (
            self.spark.read.parquet(f"{self.out_dir}/{table}")
            if folder.has(table)
            else None
        )

    def run(
        self, docs: DataFrame, data_dir: str, keep_stages: bool = False
    ) -> DataFrame:
        """Run the pending stages and return the final stage's output.

        Unless ``keep_stages`` is set, each intermediate table written by this call is deleted once the next stage
        completes.
        """
        pending_stages = list(self.stages)
        for next_index, (name, _) in enumerate(self.stages, 1):
            if (stage_output := self.result(name)) is not None:
                docs = stage_output
                pending_stages = self.stages[next_index:]
        previous_folder = None
        for name, stage in pending_stages:
            table = f"{name}-{uuid.uuid4().hex}"
            marker = self._marker(name)
            stage(self.spark, docs, data_dir).write.parquet(f"{self.out_dir}/{table}")
            self._finished.create(
                f"{self._finished.last_number(marker) + 1}{marker}", table.encode()
            )
            if previous_folder and not keep_stages:
                previous_folder.remove()
            docs = self.result(name)
            previous_folder = Folder(self.spark, f"{self.out_dir}/{table}")
        return docs

    @property
    def _finished(self) -> Folder:
        return Folder(self.spark, f"{self.out_dir}/_finished")

    def _marker(self, name: str) -> str:
        stage_names = [stage_name for stage_name, _ in self.stages]
        lineage = repr((self.version, stage_names[: stage_names.index(name)]))
        return f".{name}.{hashlib.sha256(lineage.encode()).hexdigest()[:16]}"
