"""Tests that key lookups in packs and indexed tables have low read amplification. All objects are synthetic."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixverdict.plans import scoring, training
from pixverdict.plans.objects import pack_object_store
from pixverdict.sources import packs
from pixverdict.sources.files import Folder
from pixverdict.sources.store import Store
from pixverdict.sources.tables import small_table
from pixverdict.sources.workspace import open_objects
from pixverdict.streaming.workers import score_request_stream
from tests.builders import (
    add_rows,
    at,
    message,
    noise_pixels,
    png,
    prepared_objects,
    tinted_image,
    write_tables,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows

CATALOG = [
    dict(architecture="net", weights=[0.01] * 192 + [0.0] * 192, bias=[0.0, 1.0])
]


def pack_file_mtimes(store_dir) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(store_dir).glob("**/packs/*")
    }


def corrupt_other_row_groups(path: Path, intact_keys=()) -> int:
    """Corrupt row groups containing none of `intact_keys` and return the compressed content size of the rest."""
    parquet_file = pq.ParquetFile(path)
    intact_bytes = 0
    with path.open("r+b") as sink:
        for i in range(parquet_file.num_row_groups):
            chunk = parquet_file.metadata.row_group(i).column(
                parquet_file.schema.names.index("content")
            )
            if set(intact_keys) & set(
                parquet_file.read_row_group(i, ["object_key"])[0].to_pylist()
            ):
                intact_bytes += chunk.total_compressed_size
            else:
                sink.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
                sink.write(bytes(chunk.total_compressed_size))
    return intact_bytes


def fetch_objects(spark, store_dir: str, keys: list[str]) -> dict[str, bytes]:
    keys_df = small_table(spark, list(zip(keys)), "object_key string")
    return dict(open_objects(spark, store_dir, store_dir).fetch(keys_df).collect())


def test_objects_of_any_size_and_key_round_trip_through_small_blocks(
    spark, tmp_path, out_dir, tuned
):
    tuned({"spark.pixverdict.partitionRows": 40})
    rng = random.Random(0)
    sizes = {"": 0, "../a": 1, "A": 9 << 20, "a ": 0, "\u00e9": 5, "e\u0301": 5}
    sizes |= {f"n/{n}": 20_000 for n in range(400)}
    contents = {key: rng.randbytes(size) for key, size in sizes.items()}
    input_dir = write_tables(
        tmp_path / "in",
        image_objects=[dict(object_key=k, content=v) for k, v in contents.items()],
    )
    report = collect_by_key(pack_object_store(spark, input_dir, out_dir), "object_key")
    block_sizes = Counter()
    assert {
        key: (row["n_bytes"], row["sha256"], row["modified_at"])
        for key, row in report.items()
    } == {
        key: (len(content), hashlib.sha256(content).hexdigest(), at())
        for key, content in contents.items()
    }
    for row in report.values():
        block_sizes[row["block_id"]] += row["n_bytes"]
    for row in report.values():
        assert (
            block_sizes[row["block_id"]]
            == row["block_bytes"]
            <= row["n_bytes"] + packs.BLOCK_BYTES
        )
    (pack,), lookup_keys = pack_file_mtimes(out_dir), ["n/7", "n/300", ""]
    assert corrupt_other_row_groups(pack, lookup_keys) < 3.1 * packs.BLOCK_BYTES
    assert fetch_objects(spark, out_dir, [*lookup_keys, "absent", None]) == {
        key: contents[key] for key in lookup_keys
    }
    index = packs.ObjectIndex(Store(spark, out_dir))
    single_key_df = spark.range(1).select(F.lit("n/7").alias("object_key"))
    assert (
        len(index.around(single_key_df).inputFiles())
        == 1
        < len(index.listing().inputFiles()) // 10
    )


def test_incremental_pack_adds_only_new_data_and_failed_run_commits_nothing(
    spark, tmp_path, out_dir, monkeypatch
):
    def simulate_outage(*args):
        raise ConnectionError("made-up outage")

    def write_batch(day: int, *keys: str) -> str:
        rows = [
            dict(object_key=key, content=b"%d" % day, modified_at=at(days=day))
            for key in keys
        ]
        return write_tables(tmp_path / str(day), image_objects=rows)

    day1_dir = write_batch(1, "a", "b")
    day2_dir = write_batch(2, "b", "c")
    pack_object_store(spark, day1_dir, out_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create", simulate_outage)
        pack_object_store(spark, day2_dir, out_dir)
    assert fetch_objects(spark, out_dir, ["a", "b", "c"]) == dict(a=b"1", b=b"1")
    mtimes_before = pack_file_mtimes(out_dir)
    for input_dir in (day2_dir, day2_dir, day1_dir):
        pack_object_store(spark, input_dir, out_dir)
    assert fetch_objects(spark, out_dir, ["a", "b", "c"]) == dict(
        a=b"1", b=b"2", c=b"2"
    )
    assert (
        len(pack_file_mtimes(out_dir).items() - mtimes_before.items()) == 1
        and Store(spark, out_dir).version == 2
    )


def test_scoring_and_training_read_images_from_packs(spark, tmp_path, out_dir):
    tables = dict(
        scoring_tasks=[dict(task_id="t")],
        training_jobs=[dict(training_job_id="j")],
        model_catalog=CATALOG,
    )
    images = [
        *prepared_objects("j", 6),
        dict(
            object_key="tenants/acme/tasks/t/input/a", content=tinted_image("real", 0)
        ),
    ]
    full_input_dir = write_tables(tmp_path / "whole", image_objects=images, **tables)
    no_images_dir = write_tables(tmp_path / "bare", **tables)
    pack_object_store(spark, full_input_dir, f"{out_dir}/a b%20c")
    for job in (scoring.score_stored_inputs, training.train_in_listed_order):
        assert (expected := collect_rows(job(spark, full_input_dir)))
        assert_same_rows(
            job(spark, no_images_dir, objects_dir=f"{out_dir}/a b%20c"), expected
        )


def test_stream_indexes_each_file_once_and_reads_one_block_per_image(
    spark, tmp_path, out_dir
):
    def score_images(*keys: str) -> list[str]:
        add_rows(
            input_dir,
            "topic_messages",
            [message("input-topic-net", int(key), input_key=key) for key in keys],
        )
        return [
            row.status
            for row in score_request_stream(spark, input_dir, out_dir)
            .orderBy("msg_id")
            .collect()
        ]

    images = [
        dict(object_key=str(n), content=png(noise_pixels(180, 180, n)))
        for n in range(200)
    ]
    input_dir = write_tables(
        tmp_path / "a b%20c", image_objects=images, model_catalog=CATALOG
    )
    (table_file,) = Path(input_dir, "image_objects.parquet").iterdir()
    assert pq.read_metadata(table_file).num_row_groups == 1 and score_images("0") == [
        "SUCCESS"
    ]
    # Corrupt the table file so that reading any key or image from it fails the test.
    table_file.write_bytes(bytes(table_file.stat().st_size))
    assert (
        sum(
            corrupt_other_row_groups(pack, ["199"])
            for pack in pack_file_mtimes(out_dir)
        )
        < 1.01 * packs.BLOCK_BYTES
    )
    add_rows(
        input_dir,
        "image_objects",
        [dict(object_key="200", content=tinted_image("real", 0))],
    )
    mtimes_before = pack_file_mtimes(out_dir)
    assert (
        score_images("199", "200", "201") == ["SUCCESS"] * 3 + ["FAILED"]
        and pack_file_mtimes(out_dir) == mtimes_before
    )
