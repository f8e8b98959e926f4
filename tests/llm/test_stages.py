from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pixverdict.llm.rows import row_key
from pixverdict.llm.selection import BLOCK_ROWS, take_rows
from pixverdict.llm.stages import StagedRun, compute_input_version
from tests.llm.corpus import physical_plan, with_clashing_columns


def list_tables(out_dir: str) -> list[str]:
    return sorted(path.name.split("-")[0] for path in Path(out_dir).glob("*-*"))


def test_run_resumes_after_failure_and_restarts_on_input_change(
    spark, tmp_path, out_dir
):
    calls, failing_stages, source = [], {"d"}, str(tmp_path / "source")

    def make_stage(name: str):
        def apply(_, docs, data_dir):
            calls.append(name)
            suffix = (
                F.raise_error("made-up crash")
                if name in failing_stages
                else F.lit(name)
            )
            return docs.select(F.concat("text", suffix).alias("text"))

        return name, apply

    def run(names: str = "abcde") -> list[str]:
        calls.clear()
        docs = spark.read.parquet(source)
        staged_run = StagedRun(
            spark, list(map(make_stage, names)), out_dir, compute_input_version([docs])
        )
        return sorted(text for text, in staged_run.run(docs, source).collect())

    spark.sql("SELECT '1' AS text").write.parquet(source)
    with pytest.raises(Exception, match="made-up crash"):
        run()
    assert calls == list("abcd") and set(list_tables(out_dir)) - {"d"} == {"c"}
    existing_tables, failing_stages = list_tables(out_dir), set()
    assert (
        run() == ["1abcde"]
        and calls == list("de")
        and list_tables(out_dir) == [*existing_tables, "e"]
    )
    assert run() == ["1abcde"] and calls == []
    assert run("ace") == ["1ace"] and calls == list("ace")
    spark.sql("SELECT '2' AS text").write.mode("append").parquet(source)
    assert run() == ["1abcde", "2abcde"] and calls == list("abcde")


@pytest.mark.parametrize("is_stored", [True, False])
def test_take_rows_applies_copy_counts_without_shuffling_stored_rows(
    spark, out_dir, is_stored
):
    n_rows = BLOCK_ROWS + 900
    rows = spark.range(n_rows, numPartitions=1).selectExpr(
        "nullif(id, 7) AS doc_id", "string(id) AS text", "1 AS slot"
    )
    table = with_clashing_columns(rows).withColumn("_metadata", F.lit("own"))
    table.write.parquet(out_dir)
    table.limit(50).write.mode("append").parquet(out_dir)
    docs = spark.read.parquet(out_dir)
    decisions = (
        docs.select(row_key(), (F.col("text").cast("long") % 3).alias("copies"))
        .distinct()
        .filter("copies > 0")
    )
    duplicated = docs.withColumn("slot", F.explode(F.array(F.lit(1), F.lit(1))))
    selected = take_rows(docs if is_stored else duplicated, decisions)
    assert (
        selected.columns == docs.columns
        and ("Exchange" not in physical_plan(selected)) == is_stored
    )
    copies = Counter(selected.select("text").toArrow()["text"].to_pylist())
    assert copies == {str(n): n % 3 for n in range(n_rows) if n % 3}
