import inspect
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from pixverdict.cli import find_jobs, main
from pixverdict.runtime import get_shared_folder

SELF_CONTAINED_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if sum(
        parameter.default is parameter.empty
        for parameter in inspect.signature(job).parameters.values()
    )
    == 2
    and name not in ("ingest_folder", "load_exports")
}
ROWS_WITHOUT_INPUT = {"fit_classifier_head": 650, "train_one_large_classifier": 5}


def test_accepts_job_specific_options(spark, data_dir, tmp_path):
    main(
        [
            "next_outbox_batch",
            "--data-dir",
            data_dir,
            "--limit",
            "7",
            "--report",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 7


def test_stream_consumes_upstream_job_output(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "relay_outbox_stream",
            "--data-dir",
            odd_dir,
            "--out-dir",
            str(tmp_path / "a"),
            "--files-per-batch",
            "1",
        ]
    )
    main(
        [
            "validate_messages_stream",
            "--data-dir",
            odd_dir,
            "--follow",
            str(tmp_path / "a"),
        ]
    )
    assert capsys.readouterr().out.count("malformed") == 1


def test_loads_plugin_by_module_and_attribute(spark, odd_dir, capsys):
    main(
        [
            "detect_boxes",
            "--data-dir",
            odd_dir,
            "--detector",
            "pixverdict.models.detectors:warm_region_detector",
        ]
    )
    assert "c.jpeg" in capsys.readouterr().out


def test_build_codec_creates_jar(spark, tmp_path):
    main(["build-codec", str(tmp_path / "codec.jar")])
    assert (
        "pixverdict/ImageCodec$Decode.class"
        in zipfile.ZipFile(tmp_path / "codec.jar").namelist()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("name", SELF_CONTAINED_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(
        SELF_CONTAINED_JOBS[name](spark, empty_dir).collect()
    ) == ROWS_WITHOUT_INPUT.get(name, 0)
