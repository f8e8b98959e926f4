"""Build train requests from preparation results, each listing the sorted keys of all its real and fake images.

Each key list is sorted and encoded in sections across many tasks. A message is a single value, so the encoded
sections are concatenated at the end, and only for requests that have passed the size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.payloads import encode_payload
from pixverdict.operators.messages import TRAIN_TOPIC, to_messages
from pixverdict.operators.objects import LABELS
from pixverdict.operators.ordered import BlockedWindow
from pixverdict.operators.partitioning import MIB, join_skewed
from pixverdict.operators.preparation import PREPARATION_SPEC_COLUMNS
from pixverdict.schemas import REQUEST_SCHEMAS

# The largest value that fits in a row alongside the other message columns. The broker's limit may be lower.
MAX_MESSAGE_BYTES = 2000 * MIB

_SETTING_FIELDS = [
    name for name in REQUEST_SCHEMAS["train"].fields if not name.endswith("_keys")
]


def _build_key_list_entries(staged: DataFrame) -> DataFrame:
    """Return each kept real or fake image with ``text``, a JSON fragment repeating its key ``n_images`` times."""
    json_array = F.to_json(F.array_repeat("object_key", F.col("n_images").cast("int")))
    labelled_images = staged.filter(F.col("kept") & F.col("label").isin(*LABELS))
    return labelled_images.select(
        *PREPARATION_SPEC_COLUMNS,
        "label",
        "object_key",
        F.btrim(json_array, F.lit("[]")).alias("text"),
    )


def _encode_train_request(key_lists: dict[str, Column]) -> Column:
    fields = (
        F.concat_ws("", F.lit(f',"{label}_keys":['), key_lists[label], F.lit("]"))
        for label in LABELS
    )
    return F.concat(
        F.rtrim(encode_payload(*_SETTING_FIELDS), F.lit("}")), *fields, F.lit("}")
    )


def reject_oversized_requests(
    responses: DataFrame, staged: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Mark ``passed`` preparation requests as failed if their train request would exceed ``max_bytes``."""
    list_sizes = (
        _build_key_list_entries(staged)
        .groupBy(*PREPARATION_SPEC_COLUMNS, "label")
        .agg((F.sum(F.octet_length("text") + 1) - 1).alias("n_bytes"))
    )
    total_sizes = list_sizes.groupBy(*PREPARATION_SPEC_COLUMNS).agg(
        F.sum("n_bytes").alias("key_bytes")
    )
    request_bytes = F.octet_length(
        _encode_train_request(dict.fromkeys(LABELS, F.lit("")))
    ) + F.coalesce("key_bytes", F.lit(0))
    rejection_values = {
        "outcome": F.lit("request_too_large"),
        "status": F.lit("FAILED"),
        "error_msg": F.format_string(
            f"the train request would take %d bytes, of {max_bytes} allowed",
            request_bytes,
        ),
    }
    is_rejected = (F.col("outcome") == "passed") & (request_bytes > max_bytes)
    updates = {
        name: F.when(is_rejected, value).otherwise(F.col(name))
        for name, value in rejection_values.items()
    }
    return (
        join_skewed(responses, total_sizes, PREPARATION_SPEC_COLUMNS, "left")
        .withColumns(updates)
        .drop("key_bytes")
    )


def build_train_messages(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Build one train request per passed preparation request, reusing its ``msg_id``."""
    entries = join_skewed(
        _build_key_list_entries(staged),
        requests.select(*PREPARATION_SPEC_COLUMNS).distinct(),
        PREPARATION_SPEC_COLUMNS,
        "left_semi",
    )
    section = BlockedWindow(
        entries, [*PREPARATION_SPEC_COLUMNS, "label"], ["object_key"]
    ).block.alias("section")
    sections = entries.groupBy(*PREPARATION_SPEC_COLUMNS, "label", section).agg(
        F.expr("listagg(text, ',') WITHIN GROUP (ORDER BY object_key)").alias("text")
    )
    agg_exprs = (
        f"listagg(IF(label = '{label}', text, NULL), ',') WITHIN GROUP (ORDER BY section)"
        for label in LABELS
    )
    key_lists = sections.groupBy(*PREPARATION_SPEC_COLUMNS).agg(
        *(F.expr(expr).alias(label) for label, expr in zip(LABELS, agg_exprs))
    )
    payload = _encode_train_request({label: F.col(label) for label in LABELS})
    return to_messages(
        requests.join(key_lists.hint("merge"), PREPARATION_SPEC_COLUMNS, "left"),
        "msg_id",
        F.lit(TRAIN_TOPIC),
        None,
        payload,
    )
