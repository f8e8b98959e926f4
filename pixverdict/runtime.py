"""Spark session setup, shared storage paths, and shipping this package to the executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

PACKAGE_FOLDER = Path(__file__).parent

# A Python worker holds several copies of a batch, so Spark's 64 MiB default is too large for rows containing images.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Rows may contain entire images, so scan batches must be small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_shipped_sessions: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("pixverdict").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return the size setting ``spark.pixverdict.<name>``. These settings are for tuning and never affect results."""
    return int(spark.conf.get(f"spark.pixverdict.{name}", str(default)))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives any of them: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pixverdict-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/pixverdict-{purpose}-{uuid.uuid4().hex}"


def create_artifact_folder() -> Path:
    """Create a folder under the SparkFiles root directory. Spark removes it on exit."""
    folder = Path(SparkFiles.getRootDirectory()) / f"pixverdict-{uuid.uuid4().hex}"
    folder.mkdir(parents=True)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, unless it was already loaded from a zip."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_sessions or not PACKAGE_FOLDER.is_dir():
            return
        folder = create_artifact_folder()
        archive_path = folder / f"{folder.name}.zip"
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in PACKAGE_FOLDER.rglob("*.py"):
                archive.write(module, module.relative_to(PACKAGE_FOLDER.parent))
        sc.addPyFile(str(archive_path))
        _shipped_sessions.add(sc)
