"""Test that physical plans include the optimizations needed for large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pixverdict.operators import tasks as task_operators
from pixverdict.plans import (
    archives,
    intake,
    metrics,
    objects,
    preparation,
    results,
    scoring,
    tasks,
    training,
)
from pixverdict.sources.tables import read_table
from tests.builders import at, write_tables

N_ROWS = 6000


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed input where a single task or job ID accounts for half the rows of each large table."""
    keys = ["hot" if n % 2 else f"id{n}" for n in range(N_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        scoring_tasks=[dict(task_id=key) for key in set(keys)],
        inference_results=[
            dict(task_id=key, received_at=at(seconds=n)) for n, key in enumerate(keys)
        ],
        api_calls=[dict(route="get_task", task_id=key) for key in keys],
        train_steps=[
            dict(training_job_id=key, logits=[0.0, n / 7], label=0)
            for n, key in enumerate(keys)
        ],
        rows_per_file=500,
    )


def manifest_entries(spark, folder):
    tables = (
        read_table(spark, folder, name)
        for name in ("scoring_tasks", "inference_results")
    )
    return task_operators.manifest_entries(*tables)


# Number of joins affected by the hot key in each job. All other joins have one row per key on both sides.
SKEWED_JOINS = {
    intake.lookup_tasks: 1,
    manifest_entries: 1,
    metrics.last_epoch_class_report: 1,
    tasks.orphan_results: 1,
    tasks.task_progress_at_lookup: 3,
    tasks.task_turnaround: 1,
}


@pytest.mark.parametrize("job", SKEWED_JOINS)
def test_skewed_join_partitions_are_split_when_broadcast_is_disabled(
    spark, hot_dir, tuned, capsys, job
):
    tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.pixverdict.blockRows": 20,
        }
    )
    report = job(spark, hot_dir)
    report.collect()
    join_strategy = (
        "ShuffledHashJoin" if job.__name__ == "manifest_entries" else "SortMergeJoin"
    )
    assert (
        capture_plan(report, capsys).count(f"{join_strategy}(skew=true)")
        == SKEWED_JOINS[job]
    )


def test_task_progress_prunes_unused_columns(spark, data_dir, capsys):
    plan = capture_plan(tasks.task_progress(spark, data_dir), capsys)
    assert "struct<task_id:string,status:string,result:struct<label:string>>" in plan


def test_top_images_per_tenant_are_limited_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        capture_plan(results.top_fake_images(spark, data_dir), capsys),
    )


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch):
    """Return a function that runs a job and collects the physical plans of its Parquet writes and its report."""

    def collect_plans(job) -> list:
        dfs, write = [], DataFrameWriter.parquet
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, path: (dfs.append(self._df), write(self, path)),
        )
        dfs.append(job(spark, odd_dir))
        return [df._jdf.queryExecution().executedPlan() for df in dfs]

    return collect_plans


def iter_plan_nodes(plan):
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


@pytest.mark.parametrize(
    "job", [scoring.score_stored_inputs, scoring.evaluate_served_models]
)
def test_images_are_decoded_and_serialized_to_python_once(plans_of, job):
    plan = plans_of(job)[0].toString()
    assert plan.count("pixverdict_decode(") == plan.count("ArrowEvalPython") == 1
    assert (
        "Exchange"
        not in plan[plan.index("ArrowEvalPython") : plan.index("pixverdict_decode(")]
    )


def test_archive_is_extracted_once(plans_of):
    assert (
        sum(
            plan.toString().count("MapInArrow")
            for plan in plans_of(archives.label_archive_images)
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        objects.fetch_request_objects,
        preparation.crop_archive_images,
        scoring.score_stored_inputs,
        scoring.score_uploads_to_manifests,
        training.archives_to_models,
        training.train_prepared_jobs,
    ],
    ids=lambda job: job.__name__,
)
def test_image_bytes_are_not_shuffled_when_broadcast_is_disabled(plans_of, tuned, job):
    tuned({"spark.sql.autoBroadcastJoinThreshold": -1})
    exchanges = [
        node
        for plan in plans_of(job)
        for node in iter_plan_nodes(plan)
        if "Exchange" in node.nodeName()
    ]
    schemas = [exchange.schema().catalogString() for exchange in exchanges]
    assert schemas and not [
        schema for schema in schemas if re.search("(content|data):binary", schema)
    ]
