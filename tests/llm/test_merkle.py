"""All documents in this module are synthetic test data."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from pixverdict.llm.jobs import verify_corpus, write_corpus_manifest
from pixverdict.llm.merkle import FIELDS, Manifest, build_manifest
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_folder,
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, arity))
    root, parent_proofs = reference_tree(
        [digest(*siblings) for siblings in sibling_groups], arity
    )
    return root, [
        [
            dict(
                before="".join(siblings[:index]), after="".join(siblings[index + 1 :])
            ),
            *parent_proof,
        ]
        for siblings, parent_proof in zip(sibling_groups, parent_proofs)
        for index in range(len(siblings))
    ]


def reference_manifest(rows: list[dict], arity: int = 3) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        reference_tree(list(map(plain_leaf, group)), arity) for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        dict(
            doc_id=row["doc_id"],
            source=row["source"],
            leaf=plain_leaf(row),
            subroot=subroot,
            root=root,
            proof=proof + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def edge_case_documents(spark):
    """Build sources of varied sizes up to three tree levels, plus a skewed source, ties, duplicates, nulls and a very long text."""
    size_cases = [
        (-n, f"text {n}", "en", f"s{size}")
        for size in (*range(1, 12), 26, 27, 28, 300)
        for n in range(size)
    ]
    name_cases = [
        (1, "é\n", None, source) for source in (None, "", "+", "Z", "é", "😀", "\uffff")
    ]
    ties = [
        (None, "a", "en", "t"),
        (None, "b", "en", "t"),
        (7, None, "en", "t"),
        (7, "", "en", "t"),
    ] * 8
    return documents(
        spark,
        [
            *size_cases,
            *name_cases,
            *ties,
            (2**62, generate_prose(0, 200_000), "en", None),
        ],
    )


def test_job_matches_reference_manifest(spark, data_dir):
    expected = [
        {name: row[name] for name in ("doc_id", "leaf", "subroot", "root")}
        | {
            "proof_sha256": digest(
                *(step["before"] + step["after"] for step in row["proof"])
            )
        }
        for row in reference_manifest(read_rows(data_dir, "documents"))
    ]
    assert_same_rows(write_corpus_manifest(spark, data_dir), expected)


@pytest.mark.parametrize(("arity", "block_rows"), [(3, 4096), (3, 9), (2, 16), (5, 25)])
def test_edge_cases_match_reference_for_any_block_size(
    spark, out_dir, tuned, arity, block_rows
):
    tuned(
        {
            "spark.pixverdict.merkleBlockRows": block_rows,
            "spark.pixverdict.blockRows": block_rows,
        }
    )
    docs_df = edge_case_documents(spark)
    manifest = build_manifest(with_clashing_columns(docs_df), out_dir, arity=arity)
    expected = reference_manifest(collect_rows(docs_df), arity)
    root = expected[0]["root"]
    assert_same_rows(
        manifest.verify(docs_df),
        [row | dict(folded_root=root, verified=True) for row in expected],
    )
    assert Manifest.load(spark, out_dir).root() == root


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    docs_df = documents(spark, [(1, "ü", None, "web")])
    leaf = digest("1:1", "3:web", "-", "1:1", "2:ü")
    assert build_manifest(docs_df, str(tmp_path / "one")).proofs().collect() == [
        (1, "web", leaf, leaf, leaf, [])
    ]
    assert build_manifest(docs_df.limit(0), str(tmp_path / "none")).root() is None


def test_verify_reports_only_changed_missing_and_added_rows(spark, tmp_path, out_dir):
    before = [(n, f"text {n}") for n in (*range(20), None)] + [(3, "twin")]
    after = [row for row in before if row[0] not in (5, 6) and row[1] != "twin"]
    after += [(5, "text 5 "), (3, "x"), (99, "new")]
    build_manifest(documents(spark, before), out_dir)
    report_df = verify_corpus(
        spark, write_folder(tmp_path, documents=documents(spark, after)), out_dir
    )
    ids_by_problem = dict(
        report_df.groupBy("problem")
        .agg(F.sort_array(F.collect_list("doc_id")))
        .collect()
    )
    assert ids_by_problem == dict(changed=[3, 5], missing=[6], unlisted=[3, 5, 99])


def test_all_levels_of_a_block_share_one_shuffle(spark, out_dir, tuned):
    tuned({"spark.sql.adaptive.enabled": "false"})
    plan = physical_plan(
        build_manifest(documents(spark, [(n, "x") for n in range(9)]), out_dir).proofs()
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("lag(") == plan.count("lead(") == 14
    )
