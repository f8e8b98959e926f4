"""Tests for loading manifests from stored JSON alone. All inputs are synthetic; some are intentionally invalid."""

import json
from itertools import batched
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixverdict.plans.tasks import load_manifests, task_progress, write_task_manifests
from pixverdict.sources.files import Bucket
from pixverdict.sources.json_stream import JsonStream
from pixverdict.sources.manifests import resolve_result_url
from pixverdict.sources.store import Store
from tests.builders import write_tables
from tests.compare import collect_by_key

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=5,
)


def parse_in_chunks(json_bytes: bytes, chunk_size: int) -> dict:
    stream = JsonStream(map(bytes, batched(json_bytes, chunk_size)))
    members = {name: stream.value()[0] for name in stream.members()}
    stream.finish()
    return members


@given(
    st.dictionaries(st.text(), VALUES, max_size=4),
    st.integers(1, 40),
    st.booleans(),
    st.data(),
)
def test_json_stream_handles_any_chunk_size_and_rejects_truncated_input(
    members, chunk_size, ensure_ascii, data
):
    json_bytes = json.dumps(
        members, ensure_ascii=ensure_ascii, indent=1 if ensure_ascii else None
    ).encode()
    assert parse_in_chunks(json_bytes, chunk_size) == members
    with pytest.raises(ValueError):
        parse_in_chunks(
            json_bytes[: data.draw(st.integers(0, len(json_bytes) - 1))], chunk_size
        )


def single_line_manifest(task_id: str, n_results: int) -> str:
    results = [
        dict(filename=f"{task_id}{n}", timestamp=float("nan")) for n in range(n_results)
    ]
    return json.dumps(dict(results=results, task_id=task_id, num_image=2))


def multiline_manifest(task_id: str, n_results: int) -> str:
    lines = ",\n".join(
        json.dumps(dict(filename=f"{task_id}{n}")) for n in range(n_results)
    )
    return f'{{"task_id": "{task_id}", "num_image": 2, "results": [\n{lines}\n]}}\n'


def put(store_dir: Path, **documents: str) -> None:
    for task_id, text in documents.items():
        (store_dir / "results" / task_id).mkdir(parents=True, exist_ok=True)
        (store_dir / "results" / task_id / "result.json").write_text(text)


def assert_entries(spark, out_dir: str, **entry_counts: int) -> None:
    entries_df = (
        Store(spark, out_dir)
        .read("manifest_entries")
        .select("task_id", "position", "entry.filename")
        .dropna()
    )
    expected = [
        (task_id, n + 1, f"{task_id}{n}")
        for task_id, count in entry_counts.items()
        for n in range(count)
    ]
    assert sorted(entries_df.collect()) == sorted(expected)


def test_loads_valid_manifests_and_quarantines_invalid_ones(
    spark, tmp_path, out_dir, tuned
):
    tuned({"spark.pixverdict.manifestReadBytes": 211})
    invalid_manifests = dict(
        cut=multiline_manifest("cut", 90)[:-2],
        comma=multiline_manifest("comma", 90).replace("\n]", ",\n]"),
        hole=multiline_manifest("hole", 90).replace('"hole50"', "oops"),
        tail=single_line_manifest("tail", 1) + "x",
        scalar=single_line_manifest("scalar", 0).replace("[]", "[1]"),
        moved=single_line_manifest("short", 1),
        bare="{}",
        blank="",
    )
    valid_manifests = dict(
        short=multiline_manifest("short", 2),
        long=multiline_manifest("long", 90),
        flat=single_line_manifest("flat", 90),
        no=single_line_manifest("no", 0),
    )
    put(tmp_path / "store", **valid_manifests, **invalid_manifests)
    report_df = load_manifests(spark, str(tmp_path / "store"), out_dir)
    entry_counts = dict(short=2, long=90, flat=90, no=0)
    assert dict(report_df.select("task_id", "n_results").collect()) == entry_counts
    assert_entries(spark, out_dir, **entry_counts)
    quarantined = collect_by_key(
        Store(spark, out_dir).read("quarantine/manifest_documents"), "object_key"
    )
    assert set(quarantined) == {
        f"results/{task_id}/result.json" for task_id in invalid_manifests
    }


def test_incremental_load_reads_only_modified_manifests_and_overwrites_by_task(
    spark, tmp_path, out_dir
):
    store_dir = tmp_path / "store"
    initial_documents = {
        task_id: multiline_manifest(task_id, 5)
        for task_id in ("same", "shrunk", "emptied", "spoilt")
    }
    for documents in (
        initial_documents,
        dict(
            shrunk=multiline_manifest("shrunk", 2),
            emptied=single_line_manifest("emptied", 0),
            spoilt="{",
        ),
        {},
    ):
        put(store_dir, **documents)
        load_manifests(spark, str(store_dir), out_dir)
    assert_entries(spark, out_dir, same=5, shrunk=2, spoilt=5)
    assert (
        Store(spark, out_dir).version == 2
        and spark.read.parquet(f"{out_dir}/manifest_entries").count() == 20 + 3
    )


def test_all_result_urls_resolve_and_rejected_keys_are_recorded(
    spark, tmp_path, out_dir
):
    accepted_ids = ["/".join(["x" * 9] * 80), "~home", "result.json"]
    rejected_ids = ["a//b", "y" * 300, "/".join(["z" * 99] * 50)]
    task_rows = [
        dict(task_id=task_id, num_image=1) for task_id in accepted_ids + rejected_ids
    ]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=task_rows, inference_results=task_rows
    )
    write_task_manifests(spark, input_dir, out_dir)
    bucket = Bucket.at(spark, f"{out_dir}/scores")
    for task_id, url in (
        task_progress(spark, input_dir).select("task_id", "result_url").collect()
    ):
        assert (
            json.loads(bucket.read(resolve_result_url(bucket, url)))["task_id"]
            == task_id
        )
        assert task_id in rejected_ids or Path(out_dir, url).is_file()
    assert set(
        collect_by_key(
            Store(spark, out_dir).read("manifests").filter("key_refused"), "task_id"
        )
    ) == set(rejected_ids)
    assert set(collect_by_key(load_manifests(spark, bucket.uri), "task_id")) == {
        *accepted_ids,
        *rejected_ids,
    }
