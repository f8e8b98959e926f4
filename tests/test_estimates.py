"""Check that approximate aggregations match the exact values within their documented error bounds."""

import math
from collections import defaultdict

from pixverdict.plans import results
from tests.builders import read_rows
from tests.compare import collect_by_key


def assert_quantiles(
    report: dict, groups: dict, quantiles: dict, rank_error: float, slack: float = 0.0
) -> None:
    assert set(report) == set(groups)
    for key, values in groups.items():
        values, n = sorted(values), len(values)
        assert report[key]["n_results"] == n
        for name, q in quantiles.items():
            min_rank = max(math.floor((q - rank_error) * n), 1)
            max_rank = min(math.ceil((q + rank_error) * n) + 1, n)
            assert (
                values[min_rank - 1] - slack
                <= report[key][name]
                <= values[max_rank - 1] + slack
            )


def test_delivery_lag_quantiles(spark, any_dir):
    lags = defaultdict(list)
    for row in read_rows(any_dir, "inference_results"):
        if row["timestamp"] is not None and 0 <= row["timestamp"] <= 1e11:
            lags[row["model_name"]].append(
                row["received_at"].timestamp() - row["timestamp"]
            )
    report = collect_by_key(results.approx_delivery_lag(spark, any_dir), "model_name")
    assert_quantiles(
        report, lags, dict(p50=0.5, p90=0.9, p99=0.99, p999=0.999), 0.0005, slack=0.001
    )


def test_daily_fake_score_quantiles(spark, any_dir):
    scores = defaultdict(list)
    for row in read_rows(any_dir, "inference_results"):
        fake_probs = ((row["result"] or {}).get("probabilities") or [])[1:2]
        if (
            row["status"] == "SUCCESS"
            and fake_probs
            and fake_probs[0] is not None
            and 0 <= fake_probs[0] <= 1
        ):
            scores[row["model_name"], row["received_at"].date()] += fake_probs
    report = collect_by_key(
        results.approx_daily_fake_scores(spark, any_dir), "model_name", "result_date"
    )
    assert_quantiles(report, scores, dict(p10=0.1, p50=0.5, p90=0.9), 0.02)


def test_weekly_distinct_images(spark, any_dir):
    tenants = {
        task["task_id"]: task["tenant_id"]
        for task in read_rows(any_dir, "scoring_tasks")
    }
    daily_images = defaultdict(list)
    for row in read_rows(any_dir, "inference_results"):
        if row["task_id"] in tenants and row["filename"] is not None:
            daily_images[
                tenants[row["task_id"]], row["received_at"].toordinal()
            ].append((row["task_id"], row["filename"]))
    report = collect_by_key(
        results.approx_weekly_distinct_images(spark, any_dir),
        "tenant_id",
        "result_date",
    )
    assert {(tenant, day.toordinal()) for tenant, day in report} == set(daily_images)
    for (tenant, day), row in report.items():
        weekly_images = [
            image
            for offset in range(7)
            for image in daily_images.get((tenant, day.toordinal() - offset), ())
        ]
        assert row["n_results"] == len(weekly_images)
        assert abs(row["n_images"] - len(set(weekly_images))) <= max(
            2, 0.05 * len(set(weekly_images))
        )
