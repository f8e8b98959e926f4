"""Explicit schemas for the service's tables and messages. The library never infers a schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

JOB = "training_job_id"

METRICS_TYPE = "struct<loss:double,accuracy:double,epochs:int>"
VERDICT_TYPE = "struct<label:string,logits:array<double>,probabilities:array<double>>"
BOXES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
# 8-bit RGB pixels in row-major order, starting at the top left.
IMAGE_TYPE = "struct<height:int,width:int,data:binary>"


def to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class RecordSchema:
    """The ordered fields of a table row or message, and which of them are non-nullable."""

    fields: Mapping[str, str]
    required: tuple[str, ...]

    @classmethod
    def of(cls, **fields: str) -> RecordSchema:
        """Build a schema from ``name="type"`` arguments; a trailing ``!`` marks a required field."""
        required = tuple(
            name for name, data_type in fields.items() if data_type.endswith("!")
        )
        return cls(
            {name: data_type.removesuffix("!") for name, data_type in fields.items()},
            required,
        )

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def ddl(self) -> str:
        return to_ddl(self.fields)


TABLE_SCHEMAS = {
    "scoring_tasks": RecordSchema.of(
        task_id="string!",
        tenant_id="string!",
        model_id="string!",
        num_image="int!",
        status="string!",
        result_url="string",
        meta="string",
        created_at="timestamp",
        updated_at="timestamp",
    ),
    "training_jobs": RecordSchema.of(
        training_job_id="string!",
        tenant_id="string!",
        status="string!",
        architecture="string!",
        epochs="int!",
        batch_size="int!",
        lr="double!",
        face_based="boolean!",
        zip_path="string",
        result_url="string",
        metrics=METRICS_TYPE,
        error_msg="string",
        run_id="string",
        created_at="timestamp",
        updated_at="timestamp",
    ),
    "api_calls": RecordSchema.of(
        call_id="bigint!",
        called_at="timestamp!",
        route="string!",
        tenant_id="string",
        task_id="string",
        training_job_id="string",
        model_id="string",
        num_image="int",
        filename="string",
        object_key="string",
        architecture="string",
        epochs="int",
        batch_size="int",
        lr="double",
        face_based="boolean",
    ),
    "outbox_events": RecordSchema.of(
        outbox_id="bigint!",
        task_id="string!",
        model_id="string!",
        type="string!",
        payload="string!",
        created_at="timestamp",
    ),
    "topic_messages": RecordSchema.of(
        msg_id="bigint!",
        topic="string!",
        msg_key="string",
        msg_value="string",
        published_at="timestamp!",
    ),
    "inference_results": RecordSchema.of(
        seq="bigint!",
        task_id="string",
        model_name="string",
        filename="string",
        status="string",
        result=VERDICT_TYPE,
        num_image="int",
        error_msg="string",
        error_stage="string",
        timestamp="double",
        received_at="timestamp!",
    ),
    "status_updates": RecordSchema.of(
        update_id="bigint!",
        entity="string!",
        entity_id="string!",
        status="string!",
        result_url="string",
        metrics=METRICS_TYPE,
        error_msg="string",
        changed_at="timestamp!",
    ),
    "image_objects": RecordSchema.of(
        object_key="string!", content="binary!", modified_at="timestamp!"
    ),
    "zip_archives": RecordSchema.of(
        object_key="string!", content="binary!", modified_at="timestamp!"
    ),
    "face_boxes": RecordSchema.of(
        detection_id="bigint!",
        training_job_id="string!",
        filename="string!",
        height="int!",
        width="int!",
        boxes=BOXES_TYPE,
    ),
    "train_steps": RecordSchema.of(
        step_id="bigint!",
        training_job_id="string!",
        epoch="int!",
        batch="int!",
        logits="array<double>",
        label="bigint",
    ),
    "model_catalog": RecordSchema.of(
        architecture="string!",
        config_name="string",
        has_config="boolean!",
        has_model="boolean!",
        supported="boolean!",
        num_classes="int",
        input_size="int",
        mean="double",
        std="double",
        weights="array<float>",
        bias="array<float>",
    ),
    "embeddings": RecordSchema.of(
        vec_id="bigint!", embedding="array<float>", label="int"
    ),
}

# Schemas of the JSON messages on the request topics, by request type.
REQUEST_SCHEMAS = {
    "inference": RecordSchema.of(
        task_id="string!", input_key="string!", num_image="int!"
    ),
    "preprocess": RecordSchema.of(
        training_job_id="string!",
        zip_path="string!",
        architecture="string!",
        epochs="int!",
        batch_size="int!",
        lr="double!",
        face_based="boolean",
    ),
    "train": RecordSchema.of(
        training_job_id="string!",
        architecture="string!",
        epochs="int!",
        batch_size="int!",
        lr="double!",
        real_keys="array<string>!",
        fake_keys="array<string>!",
    ),
}

# Schema of the JSON record for one scored image, used on the result topic and in manifests.
RESULT_SCHEMA = RecordSchema.of(
    task_id="string",
    model_name="string",
    filename="string",
    status="string",
    result=VERDICT_TYPE,
    num_image="int",
    error_msg="string",
    timestamp="double",
)
