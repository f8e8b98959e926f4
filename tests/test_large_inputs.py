"""Tests that large valid inputs are processed and those over size limits are reported. All inputs are synthetic."""

import io
import json
import struct
import zipfile
import zlib

import numpy as np
from pyspark.sql import functions as F

from pixverdict.functions.payloads import decode_payload
from pixverdict.operators.images import decode_content
from pixverdict.plans import objects, preparation, training
from pixverdict.sources.files import Bucket
from pixverdict.sources.objects import try_write_objects
from pixverdict.sources.tables import small_table
from tests.builders import (
    PNG_SIGNATURE,
    message,
    noise_pixels,
    png,
    png_chunk,
    write_tables,
)
from tests.compare import collect_by_key

JOB = "training_job_id"


def black_png(size: int, n_lines: int | None = None) -> bytes:
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", size, size, 1, 0, 0, 0, 0))
    scanlines = zlib.compress(bytes((n_lines or size) * (1 + -(-size // 8))))
    return (
        PNG_SIGNATURE + header + png_chunk(b"IDAT", scanlines) + png_chunk(b"IEND", b"")
    )


def test_140_mb_request_yields_all_training_items(spark, tmp_path):
    keys = [f"{i:0100d}" for i in range(1_400_000)]
    request = message(
        "train-topic", 1, training_job_id="j", real_keys=keys, fake_keys=[None]
    )
    items_df = training.training_items(
        spark, write_tables(tmp_path, topic_messages=[request])
    )
    assert items_df.agg(F.count("*"), F.max("object_key")).first() == (
        len(keys) + 1,
        keys[-1],
    )


def test_deep_nesting_is_allowed_in_extra_fields_and_never_fails_job(spark):
    def make_nested_array(depth: int) -> str:
        return "[" * depth + "]" * depth

    valid_row = ("t", ["k"])
    deep_array = make_nested_array(200_000)
    expected = {
        **{
            f'{{"extra":{make_nested_array(depth)},"id":"t","keys":["k"]}} ': valid_row
            for depth in (998, 999, 1_100, 200_000)
        },
        f'{{"extra":{deep_array},"id":1,"keys":["k"]}}': (None, ["k"]),
        f'{{"id":{make_nested_array(990)},"keys":["k"]}}': (None, ["k"]),
        **{
            f'{{"id":"t","extra":{deep_array}}}{suffix}': None
            for suffix in ("x", ",{}", "]}", ',"ended":true}')
        },
        f'{{"id":"t","extra":{deep_array[:-1]}}}': None,
        f'{{"id":{deep_array}}}': None,
        f'{{"id":"t","keys":{deep_array}}}': None,
    }
    messages_df = small_table(
        spark, list(enumerate(expected)), "number int, text string"
    )
    decoded = dict(
        messages_df.select(
            "number", decode_payload("text", dict(id="string", keys="array<string>"))
        ).collect()
    )
    assert decoded == dict(enumerate(expected.values()))


def test_archive_with_member_over_1_gib_passes_preparation(spark, tmp_path):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("labels.json", json.dumps({"a.png": "real"}))
        archive.writestr("a.png", png(noise_pixels(4, 4)))
        with archive.open("video.bin", "w") as video:
            for _ in range(1025):
                video.write(bytes(1 << 20))
    uploads = [dict(object_key="z", content=buffer.getvalue())]
    input_dir = write_tables(
        tmp_path, training_jobs=[{JOB: "j", "zip_path": "z"}], zip_archives=uploads
    )
    assert preparation.prepare_datasets(spark, input_dir).select(
        "outcome", "n_real"
    ).first() == ("passed", 1)


def test_large_image_decodes_unless_it_exceeds_row_size_limit(spark):
    contents = dict(
        huge=black_png(13_500),
        beyond=black_png(27_000),
        hollow=black_png(20_000, n_lines=1),
    )
    decoded_df = decode_content(
        small_table(spark, list(contents.items()), "name string, content binary")
    )
    results = collect_by_key(
        decoded_df.select("name", F.length("image.data").alias("n_bytes"), "error"),
        "name",
    )
    assert results["huge"]["n_bytes"] == 3 * 13_500**2
    assert results["beyond"]["error"].startswith("image too large")
    assert results["hollow"]["error"].startswith("cannot decode")


def test_key_length_limit_is_enforced_by_store(spark, tmp_path):
    long_key = "/".join(["m" * 241] * 16)
    too_long_key = "/".join(["n" * 241] * 17)
    objects_df = small_table(
        spark,
        [(key, b"x") for key in (long_key, too_long_key, "a//b")],
        "object_key string, content binary",
    )
    rejected_df = try_write_objects(objects_df, Bucket.at(spark, tmp_path))
    assert dict(rejected_df.collect()) == {
        too_long_key: "File name too long",
        "a//b": "the key is no file path",
    }
    assert len(long_key) == 3_871 and list(
        collect_by_key(objects.ingest_folder(spark, str(tmp_path)), "object_key")
    ) == [long_key]
