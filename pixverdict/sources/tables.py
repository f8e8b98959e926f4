"""Read input tables from Parquet files, JSON Lines exports or a database."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixverdict.functions.columns import any_null, first_matching_case
from pixverdict.functions.payloads import decode_row
from pixverdict.functions.times import EXACT_TIME_FORMAT
from pixverdict.operators.partitioning import compute_once
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.files import Folder
from pixverdict.sources.store import Store

# Commit metadata key that records which input directory an output directory is derived from.
INPUT_MARK = "input_folder"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def locate(spark: SparkSession, data_dir: str, name: str) -> Store | str:
    """Return the store with the latest version of a table, or the input directory if no job has written it."""
    store = Store(spark, data_dir)
    if name in store:
        return store
    upstream_dir = store.marks.get(INPUT_MARK, data_dir)
    return data_dir if upstream_dir == data_dir else locate(spark, upstream_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    ``data_dir`` may also be the output directory of other jobs, in which case the latest version of the table is read.
    """
    location = locate(spark, data_dir, name)
    if isinstance(location, Store):
        return location.read(name)
    return spark.read.schema(TABLE_SCHEMAS[name].ddl).parquet(
        table_path(location, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    location = locate(spark, data_dir, name)
    return (
        isinstance(location, Store)
        or Folder(spark, table_path(location, name)).exists()
    )


def stream_files(
    spark: SparkSession, pattern: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's existing and new files, reading at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream."""
    location = locate(spark, data_dir, name)
    if isinstance(location, Store):
        raise ValueError(
            f"to stream {name} from {location.root}, use that folder as the output folder"
        )
    # The file stream source only accepts a single file through a glob pattern.
    return stream_files(spark, f"{location}/{{{name}.parquet}}", name, files_per_batch)


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .where(F.lit(False))
        .select(F.from_json(F.lit("{}"), ddl).alias("row"))
        .select("row.*")
    )


def small_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's weights."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def read_database_table(
    spark: SparkSession, name: str, url: str, dbtable: str, **options: str
) -> DataFrame:
    """Read ``dbtable`` over JDBC as table ``name``. Set ``partitionColumn`` in ``options`` to read in parallel."""
    return conform_to_schema(
        spark.read.format("jdbc").options(url=url, dbtable=dbtable, **options).load(),
        name,
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast database rows to the declared schema of table ``name``, parsing struct columns stored as JSON."""
    return df.select(
        [
            (
                F.from_json(column, dtype)
                if dtype.startswith("struct")
                else F.col(column).cast(dtype)
            ).alias(column)
            for column, dtype in TABLE_SCHEMAS[name].fields.items()
        ]
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a table to a new directory as JSON Lines that round-trip through ``read_export``."""
    df.write.json(path, timestampFormat=EXACT_TIME_FORMAT, ignoreNullFields=False)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Parse a JSON Lines export of table ``name``.

    Adds ``problem`` (``unparsable``, ``missing_required`` or null) and ``raw_line``, which is set for invalid rows.
    """
    table_schema = TABLE_SCHEMAS[name]
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    parsed = compute_once(lines, row=decode_row("value", table_schema.fields))
    error_reason = first_matching_case(
        unparsable=F.col("row").isNull(),
        missing_required=any_null(
            *(f"row.{column}" for column in table_schema.required)
        ),
    )
    return parsed.select(
        "row.*",
        error_reason.alias("problem"),
        F.when(error_reason.isNotNull(), F.col("value")).alias("raw_line"),
    )
