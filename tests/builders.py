"""Builders for small test inputs. All images, archives and rows are synthetic, and any corruption is intentional."""

import io
import json
import struct
import time
import uuid
import warnings
import zipfile
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixverdict.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

DEFAULTS = {
    "scoring_tasks": dict(
        tenant_id="acme", model_id="net", num_image=2, status="QUEUED", created_at=START
    ),
    "training_jobs": dict(
        tenant_id="acme",
        status="QUEUED",
        architecture="net",
        epochs=2,
        batch_size=4,
        lr=0.01,
        face_based=False,
    ),
    "api_calls": dict(called_at=START),
    "outbox_events": dict(
        task_id="t", model_id="net", type="inference-request", payload="{}"
    ),
    "topic_messages": dict(published_at=START),
    "inference_results": dict(
        model_name="net", filename="a.png", status="SUCCESS", received_at=START
    ),
    "status_updates": dict(entity="task", changed_at=START),
    "image_objects": dict(content=b"x", modified_at=START),
    "zip_archives": dict(modified_at=START),
    "face_boxes": dict(height=8, width=8),
    "train_steps": dict(training_job_id="j", epoch=0, batch=0),
    "model_catalog": dict(
        config_name="net",
        has_config=True,
        has_model=True,
        supported=True,
        num_classes=2,
    ),
    "embeddings": {},
}


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with column defaults applied. A missing numeric key defaults to the 1-based row number."""
    schema = TABLE_SCHEMAS[name]
    rows_with_defaults = [
        {schema.key: row_number, **DEFAULTS[name], **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(schema.ddl))
    )


def add_rows(folder, name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to a table as a single Parquet file."""
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows) if isinstance(rows, list) else rows,
        path / f"{uuid.uuid4().hex}.parquet",
    )


def add_batches(folder, name: str, batches: list[list[dict]]) -> None:
    """Append one file per batch, with increasing modification times so that a stream reads them in order."""
    for rows in batches:
        time.sleep(0.02)
        add_rows(folder, name, rows)


def write_tables(folder, rows_per_file: int = 10_000, **tables: list[dict]) -> str:
    """Write the given tables to an input directory and return its path. All other tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for start in range(0, max(len(rows), 1), rows_per_file):
            add_rows(folder, name, arrow_table(name, rows).slice(start, rows_per_file))
    return str(folder)


def read_rows(folder, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    samples, colour_type: int = 2, extra_chunks: bytes = b"", bit_depth: int = 8
) -> bytes:
    samples = np.asarray(samples, ">u2" if bit_depth == 16 else np.uint8)
    header = struct.pack(
        ">IIBBBBB", samples.shape[1], samples.shape[0], bit_depth, colour_type, 0, 0, 0
    )
    scanlines = b"".join(b"\0" + line.tobytes() for line in samples)
    chunks = (
        png_chunk(b"IHDR", header)
        + extra_chunks
        + png_chunk(b"IDAT", zlib.compress(scanlines))
        + png_chunk(b"IEND", b"")
    )
    return PNG_SIGNATURE + chunks


def flat_jpeg(levels: tuple[int, ...]) -> bytes:
    """Encode an 8x8 baseline JPEG with a constant level per component. Four components are CMYK, stored inverted."""

    def build_segment(marker: int, data: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    bits = ""
    component_ids = range(1, len(levels) + 1)
    for offset in (level - 128 for level in levels):
        size = offset.bit_length()
        bits += (
            f"{size:04b}"
            + f"{(offset - (offset < 0)) & 0xFFFF:016b}"[16 - size :]
            + "0"
        )
    bits += "1" * (-len(bits) % 8)
    return b"".join(
        [
            b"\xff\xd8",
            build_segment(0xEE, b"Adobe\0\x64" + bytes(5)) if len(levels) == 4 else b"",
            build_segment(0xDB, bytes([0] + [8] * 64)),
            build_segment(
                0xC0,
                bytes([8, 0, 8, 0, 8, len(levels)])
                + b"".join(bytes([n, 0x11, 0]) for n in component_ids),
            ),
            build_segment(
                0xC4,
                bytes(
                    [0x00, 0, 0, 0, 12, *[0] * 12, *range(12), 0x10, 1, *[0] * 15, 0]
                ),
            ),
            build_segment(
                0xDA,
                bytes([len(levels)])
                + b"".join(bytes([n, 0]) for n in component_ids)
                + bytes([0, 63, 0]),
            ),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def noise_pixels(height: int, width: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), np.uint8)


def tinted_image(label: str, seed: int) -> bytes:
    """Return a noisy PNG, tinted red if real and blue if fake."""
    tint = (100, 60, 40) if label == "real" else (40, 60, 100)
    return png(noise_pixels(8, 8, seed) // 2 + np.array(tint, np.uint8))


def prepared_objects(
    job_id: str, count: int, seed: int = 0, tenant: str = "acme"
) -> list[dict]:
    labels = ["real", "fake"] * count
    prefix = f"tenants/{tenant}/training-jobs/{job_id}/cropped"
    return [
        dict(
            object_key=f"{prefix}/{labels[i]}/{i}.png",
            content=tinted_image(labels[i], seed + i),
        )
        for i in range(count)
    ]


def build_zip(*members: tuple[str, bytes | str | dict]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for path, content in members:
            archive.writestr(
                path, json.dumps(content) if isinstance(content, dict) else content
            )
    return buffer.getvalue()


def message(topic: str, msg_id: int, **fields) -> dict:
    return dict(
        topic=topic, msg_id=msg_id, msg_key=str(msg_id), msg_value=json.dumps(fields)
    )


def verdict(label: str = "REAL", logits=(0.0, 0.0), probabilities=(0.5, 0.5)) -> dict:
    return dict(label=label, logits=logits, probabilities=probabilities)


def onnx_channel_means() -> bytes:
    """Build a serialized ONNX model that outputs the mean of each input channel."""

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        value = value.encode() if isinstance(value, str) else value
        return (
            bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
            + value
        )

    nodes = encode_field(
        1,
        encode_field(1, "x")
        + encode_field(2, "m")
        + encode_field(4, "GlobalAveragePool"),
    )
    nodes += encode_field(
        1, encode_field(1, "m") + encode_field(2, "y") + encode_field(4, "Flatten")
    )
    float_type = encode_field(2, encode_field(1, encode_field(1, 1)))
    graph = (
        nodes
        + encode_field(2, "means")
        + encode_field(11, encode_field(1, "x") + float_type)
        + encode_field(12, encode_field(1, "y") + float_type)
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )
