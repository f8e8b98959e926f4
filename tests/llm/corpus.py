"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.sources.tables import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba do ki lu me no pa ri su ti"
COMMON_WORDS = "the of and to in"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row score fingerprint first label words spans size weight copies copy pool number doc count n_words kept "
    "digest payload original column_1 utility gains place"
).split()


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return small_table(spark, rows_with_defaults, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CLASHING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit("x"), F.lit(1))})


def generate_prose(
    seed, n_words: int, syllables: str = SYLLABLES, common: str = COMMON_WORDS
) -> str:
    """Generate sentences of synthetic words, with about a third of the words drawn from ``common``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    common_words = common.split()
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllable_list, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_folder(folder, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        cursor = connection.execute(sql)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
