"""Single-machine reference implementations of the jobs, written for clarity and independent of the job code.

Only the library's decoder is reused; the image tests verify it against pixels that they encode themselves.
"""

import io
import json
import zipfile
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pixverdict.operators.images import decode_content
from tests.builders import read_rows
from tests.compare import collect_rows


def decode_all(contents) -> dict[bytes, np.ndarray | None]:
    distinct = list(set(contents))
    table = pa.table(
        {"index": range(len(distinct)), "content": pa.array(distinct, pa.binary())}
    )
    decoded = {}
    for row in collect_rows(
        decode_content(SparkSession.active().createDataFrame(table).repartition(4))
    ):
        image = row["image"]
        pixels = image and np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], 3
        )
        decoded[distinct[row["index"]]] = pixels
    return decoded


@cache
def stored_pixels(data_dir: str) -> dict[str, np.ndarray | None]:
    objects = read_rows(data_dir, "image_objects")
    decoded = decode_all(row["content"] for row in objects)
    return {row["object_key"]: decoded[row["content"]] for row in objects}


def _cubic_kernel(x: float) -> float:
    x = abs(x)
    if x < 1:
        return 1.5 * x**3 - 2.5 * x**2 + 1
    return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0.0


@cache
def _resize_weights(source: int, target: int) -> np.ndarray:
    ratio = source / target
    rows = [
        [
            _cubic_kernel((j + 0.5 - (i + 0.5) * ratio) / max(ratio, 1))
            for j in range(source)
        ]
        for i in range(target)
    ]
    return np.array([np.array(row) / sum(row) for row in rows])


def resize(pixels: np.ndarray, size: int = 256) -> np.ndarray:
    planes = []
    for channel in range(3):
        horizontal_pass = np.floor(
            pixels[:, :, channel] @ _resize_weights(pixels.shape[1], size).T + 0.5
        ).clip(0, 255)
        planes.append(
            np.floor(
                _resize_weights(pixels.shape[0], size) @ horizontal_pass + 0.5
            ).clip(0, 255)
        )
    return np.stack(planes, axis=-1)


def to_tensor(pixels: np.ndarray) -> np.ndarray:
    return np.moveaxis(resize(pixels), 2, 0) / 127.5 - 1


def cell_means(pixels: np.ndarray) -> np.ndarray:
    return to_tensor(pixels).reshape(3, 8, 32, 8, 32).mean(axis=(2, 4)).ravel()


@cache
def stored_features(data_dir: str) -> dict[str, np.ndarray | None]:
    return {
        key: None if pixels is None else cell_means(pixels)
        for key, pixels in stored_pixels(data_dir).items()
    }


def served(data_dir: str) -> dict:
    """Map each served model to a function that computes logits from cell means."""
    return {
        row["architecture"]: lambda x, row=row: np.reshape(row["weights"], (-1, 192))
        @ x
        + row["bias"]
        for row in read_rows(data_dir, "model_catalog")
        if row["weights"] and row["bias"]
    }


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def prepared(data_dir: str) -> dict[str, list[tuple[str, int]]]:
    """Return each job's prepared image keys and class indices, real before fake and then sorted by key."""
    keys = sorted(
        (row["object_key"] for row in read_rows(data_dir, "image_objects")),
        key=str.encode,
    )
    return {
        job["training_job_id"]: [
            (key, class_index)
            for class_index, label in enumerate(("real", "fake"))
            for key in keys
            if key.startswith(
                f"tenants/{job['tenant_id']}/training-jobs/{job['training_job_id']}/cropped/{label}/"
            )
        ]
        for job in read_rows(data_dir, "training_jobs")
    }


def train_with_adam(
    inputs: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    epochs: int,
    batch_size: int,
    lr: float,
):
    """Train a linear classifier with Adam. Return the final weights (bias last) and each epoch's mean batch loss."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights, m, v = np.zeros((3, num_classes, inputs.shape[1]))
    step, epoch_losses = 0, []
    for _ in range(epochs):
        batch_losses = []
        for start in range(0, len(labels), batch_size):
            x = inputs[start : start + batch_size]
            y = np.eye(num_classes)[labels[start : start + batch_size]]
            p = softmax(x @ weights.T)
            batch_losses.append(-np.log((p * y).sum(axis=1)).mean())
            gradient, step = (p - y).T @ x / len(x), step + 1
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            weights = weights - lr * m / (1 - 0.9**step) / (
                np.sqrt(v / (1 - 0.999**step)) + 1e-8
            )
        epoch_losses.append(np.mean(batch_losses))
    return weights, epoch_losses


def members(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        unpacked = {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except zipfile.BadZipFile:
        return None
    return {path: data for path, data in unpacked.items() if not path.endswith("/")}


def base(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def read_labels(files: dict | None) -> dict[str, str] | str:
    """Return the labels keyed by filename, or an error code if they cannot be read."""
    if files is None:
        return "bad_archive"
    if "labels.json" not in files:
        return "no_labels"
    try:
        raw_labels = json.loads(files["labels.json"].decode())
        return {
            name: label if isinstance(label, str) else json.dumps(label)
            for name, label in raw_labels.items()
        }
    except (ValueError, AttributeError):
        return "bad_labels"


def image_paths(files: dict) -> list[str]:
    return [path for path in files if path.endswith((".jpg", ".jpeg", ".png"))]


def items(files: dict | None) -> list[tuple[str, str, str]]:
    """Return the path, label and source path of each labelled image."""
    labels = read_labels(files)
    if isinstance(labels, str):
        return []
    paths = [path for path in image_paths(files) if base(path) in labels]
    source_paths = {base(path): path for path in sorted(paths, key=str.encode)}
    return [(path, labels[base(path)], source_paths[base(path)]) for path in paths]


def cropped(
    pixels: np.ndarray | None, face_based: bool, boxes: list | None
) -> np.ndarray | str:
    """Return the pixels, cropped to the largest face if ``face_based``, or the skip reason."""
    if pixels is None:
        return "bad_image"
    if not face_based:
        return pixels
    valid_boxes = [
        box
        for box in boxes or []
        if box and all(v is not None and np.isfinite(v) for v in box.values())
    ]
    if not valid_boxes:
        return "no_face"
    areas = [(box["x2"] - box["x1"]) * (box["y2"] - box["y1"]) for box in valid_boxes]
    left, top, right, bottom = np.clip(
        list(valid_boxes[np.argmax(areas)].values()), 0, 1e9
    ).astype(int)
    crop = pixels[top:bottom, left:right]
    return crop if crop.size else "empty_crop"


class Preparation:
    def __init__(self, data_dir: str):
        self.archives = {
            row["object_key"]: members(row["content"])
            for row in read_rows(data_dir, "zip_archives")
        }
        self.jobs = {
            row["training_job_id"]: row for row in read_rows(data_dir, "training_jobs")
        }
        self.pixels = decode_all(
            data for files in self.archives.values() for data in (files or {}).values()
        )
        detections = sorted(
            read_rows(data_dir, "face_boxes"), key=lambda row: row["detection_id"]
        )
        self.boxes = {
            (row["training_job_id"], row["filename"]): row["boxes"]
            for row in detections
        }

    def orders(self) -> list[tuple[str, str, bool]]:
        specs = [
            (job_id, job["zip_path"], job["face_based"])
            for job_id, job in self.jobs.items()
        ]
        return [spec for spec in specs if spec[1] in self.archives]

    def crops(self, job_id: str, zip_path: str, face_based: bool) -> list[tuple]:
        """Return the path, label, bytes and crop (or skip reason) of each labelled image."""
        files = self.archives[zip_path]
        return [
            (
                path,
                label,
                data,
                cropped(
                    self.pixels[data], face_based, self.boxes.get((job_id, base(path)))
                ),
            )
            for path, label, data in (
                (path, label, files[source]) for path, label, source in items(files)
            )
        ]

    def kept(self, *spec) -> list[tuple[str, str]]:
        return [
            (label, base(path))
            for path, label, _, crop in self.crops(*spec)
            if not isinstance(crop, str)
        ]

    def summary(self, *spec) -> dict:
        n_total = len(self.crops(*spec))
        accepted_labels = [label for label, _ in self.kept(*spec)]
        outcome = read_labels(self.archives[spec[1]])
        if not isinstance(outcome, str):
            outcome = (
                "too_many_skipped"
                if n_total and 2 * len(accepted_labels) <= n_total
                else "passed"
            )
        n_real = accepted_labels.count("real")
        n_fake = accepted_labels.count("fake")
        return dict(
            outcome=outcome,
            status="RUNNING" if outcome == "passed" else "FAILED",
            n_total=n_total,
            n_real=n_real,
            n_fake=n_fake,
            n_other=len(accepted_labels) - n_real - n_fake,
            n_skipped=n_total - len(accepted_labels),
        )


FIELD_TYPES = dict(
    num_image=(int,),
    epochs=(int,),
    batch_size=(int,),
    lr=(int, float),
    face_based=(bool,),
)
FIELD_TYPES |= dict(real_keys=(list,), fake_keys=(list,))


def parse_typed_fields(text: str | None) -> dict:
    try:
        fields = json.loads(text).items()
    except (TypeError, ValueError, AttributeError):
        return {}
    return {
        name: value
        for name, value in fields
        if type(value) in FIELD_TYPES.get(name, (str,))
    }


def read_requests(data_dir: str, topic_prefix: str) -> dict[int, dict]:
    """Return each request's topic and correctly typed fields, keyed by message ID."""
    return {
        row["msg_id"]: parse_typed_fields(row["msg_value"]) | {"topic": row["topic"]}
        for row in read_rows(data_dir, "topic_messages")
        if row["topic"].startswith(topic_prefix)
    }
