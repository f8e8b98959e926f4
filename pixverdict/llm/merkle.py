"""Merkle manifest for a corpus: one root digest covering all rows, and a short inclusion proof for each row.

Each source's rows are the leaves of a tree whose root is that source's *subroot*. The subroots are the leaves of a
top-level tree, which yields the corpus *root*. At each level, groups of consecutive nodes are hashed into a parent.

Nodes are numbered, so siblings are at fixed offsets. They are read with ``lag`` and ``lead``, masked by the node's
index in its sibling group and by the group's size. The first child's row computes the parent hash and represents the
parent at the next level. Each window partition is one *block*, a complete subtree of a few thousand rows, whose levels
are all computed after a single shuffle. The block roots form the next *tier*. As a result, no task has to hold an
entire source, and no level needs its own aggregation or join.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixverdict.llm.rows import ensure_min_partitions
from pixverdict.operators.ordered import add_row_numbers
from pixverdict.operators.partitioning import join_skewed, estimate_task_count
from pixverdict.runtime import get_setting
from pixverdict.sources.files import Folder
from pixverdict.sources.scratch import Scratch, scratch_tables, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_ARITY = 3
# Maximum rows per block. Up to this threshold, Spark buffers a window partition in a plain in-memory list.
BLOCK_ROWS = 4096
# Adding a proof makes a row about 30x larger, so keep the input size per task small.
PROOF_TASK_BYTES = 4 << 20
LAYOUT_FILE = "layout.json"

_BLOCK_KEY_COLUMNS = ["tree", "block"]
_PROOF_SCHEMA = "array<struct<before:string,after:string>>"


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _hash(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and the sibling hashes ``before`` and ``after`` it at each level."""
    return F.aggregate(
        proof, leaf, lambda node, step: _hash(step["before"], node, step["after"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, ordered leaf to root and left to right."""
    return _hash(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


@dataclass(frozen=True)
class TreeLayout:
    """Tree configuration: hashed fields, children per node and levels per block. Block size does not affect digests."""

    fields: tuple[str, ...]
    arity: int
    block_levels: int

    @property
    def block_rows(self) -> int:
        return self.arity**self.block_levels

    def levels_for(self, n_nodes: int) -> int:
        """Return the number of levels needed for ``n_nodes`` leaves, capped at ``block_levels``."""
        return next(
            (
                levels
                for levels in range(self.block_levels)
                if self.arity**levels >= n_nodes
            ),
            self.block_levels,
        )

    def climb(self, nodes: DataFrame, n_levels: int) -> DataFrame:
        """Add each row's ``block`` and block-local ``proof``. A block's first row gets the block root as ``top``.

        ``nodes`` contains each ``node`` hash, its ``tree``, its zero-based ``position`` and the tree's ``size``.
        """
        window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("position")
        df = nodes.withColumns(
            {"block": F.expr(f"position div {self.block_rows}"), "top": F.col("node")}
        )
        df = df.repartition(
            estimate_task_count(nodes, PROOF_TASK_BYTES), *_BLOCK_KEY_COLUMNS
        )
        step_cols = [f"step_{level}" for level in range(n_levels)]
        for level, step_col in enumerate(step_cols):
            stride, offsets = self.arity**level, range(1, self.arity)
            index = F.expr(f"position div {stride}")
            n_nodes = F.expr(f"(size + {stride - 1}) div {stride}")
            child_index = index % self.arity
            n_children = F.least(n_nodes - (index - child_index), F.lit(self.arity))
            lags = (
                F.when(
                    child_index >= offset, F.lag("top", offset * stride).over(window)
                )
                for offset in reversed(offsets)
            )
            leads = (
                F.when(
                    child_index + offset < n_children,
                    F.lead("top", offset * stride).over(window),
                )
                for offset in offsets
            )
            siblings = F.struct(
                F.concat_ws("", *lags).alias("before"),
                F.concat_ws("", *leads).alias("after"),
            )
            df = df.withColumn(
                step_col,
                F.when((F.col("position") % stride == 0) & (n_nodes > 1), siblings),
            )
            parent = F.when(n_nodes == 1, F.col("top")).when(
                child_index == 0, _hash("top", f"{step_col}.after")
            )
            df = df.withColumn("top", parent)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled_steps = F.array(
            *(
                F.last(step_col, ignorenulls=True).over(cumulative_window)
                for step_col in step_cols
            )
        )
        return df.withColumn(
            "proof", F.array_compact(filled_steps.cast(_PROOF_SCHEMA))
        ).drop(*step_cols)

    def tops(self, local_proofs: DataFrame) -> DataFrame:
        """Return the block roots as the input nodes of the next tier."""
        block_roots = local_proofs.filter(F.col("position") % self.block_rows == 0)
        n_blocks = f"(size + {self.block_rows - 1}) div {self.block_rows}"
        return block_roots.selectExpr(
            "tree", "block AS position", f"{n_blocks} AS size", "top AS node"
        )

    def paths(
        self, nodes: DataFrame, max_tree_size: int, scratch: Scratch
    ) -> DataFrame:
        """Add each node's full ``proof`` and its tree's root (``top``), for trees of up to ``max_tree_size`` leaves."""
        local_proofs = self.climb(nodes, self.levels_for(max_tree_size))
        if max_tree_size <= self.block_rows:
            return local_proofs.withColumn("top", compute_root_from_proof("node")).drop(
                "block"
            )
        block_proofs = self.paths(
            scratch.keep(self.tops(local_proofs)),
            -(-max_tree_size // self.block_rows),
            scratch,
        )
        return _extend_proofs(
            local_proofs,
            block_proofs.selectExpr("tree", "position AS block", "proof", "top"),
        ).drop("block")


def _extend_proofs(local_proofs: DataFrame, block_proofs: DataFrame) -> DataFrame:
    """Append each block's proof to its rows' proofs. The rows are already partitioned by block and are not shuffled."""
    joined = local_proofs.drop("top").join(
        block_proofs.withColumnRenamed("proof", "onward"), _BLOCK_KEY_COLUMNS
    )
    return joined.withColumn("proof", F.concat("proof", "onward")).drop("onward")


def _number_nodes(
    nodes: DataFrame, order_cols: list[str], tree_sizes: DataFrame
) -> DataFrame:
    numbered = add_row_numbers(nodes, ["tree"], order_cols, "position").withColumn(
        "position", F.col("position") - 1
    )
    return join_skewed(numbered, tree_sizes, "tree")


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest: the numbered ``leaves``, and ``blocks`` with the proof from each block to the root.

    Block-local proofs are not stored, since they are many times larger than the leaves they are computed from.
    """

    layout: TreeLayout
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        layout_config = json.loads(Folder(spark, folder).read(LAYOUT_FILE))
        layout = TreeLayout(
            **layout_config | {"fields": tuple(layout_config["fields"])}
        )
        return cls(
            layout,
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/blocks"),
        )

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        return self.blocks.agg(F.max("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        Rows are matched by a null-safe join on ``doc_id``. If several share an ID, an unchanged row is preferred, then
        the one with the smallest digest. With no match, ``folded_root`` is null. Use ``unlisted`` to find added rows.
        """
        actual = stored(self._leaves_of(docs).distinct())
        min_digests = actual.groupBy("id").agg(F.min("node").alias("least"))
        expected = self.leaves.withColumn("id", F.struct("doc_id"))
        matched = join_skewed(
            expected, actual.withColumn("same", F.col("node")), ["id", "node"], "left"
        )
        resolved = join_skewed(matched, min_digests, "id", "left").withColumn(
            "found", F.coalesce("same", "least")
        )
        proofs = self._with_proofs(
            resolved.select(*self.leaves.columns, "found"), "found"
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("found")
        ).drop("found")
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for the rows in ``docs`` that are not in the manifest (added or changed)."""
        unmatched = join_skewed(
            self._leaves_of(docs),
            self.leaves.select("node").distinct(),
            "node",
            "left_anti",
        )
        return unmatched.selectExpr("id.doc_id", "node AS leaf")

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return _hash_leaves(docs, self.layout.fields).select(
            F.struct("doc_id").alias("id"), "node"
        )

    def _with_proofs(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        proofs = _extend_proofs(
            self.layout.climb(leaves, self.layout.block_levels), self.blocks
        )
        return proofs.selectExpr(
            "doc_id",
            "source",
            "node AS leaf",
            "subroot",
            "root",
            "proof",
            *passthrough_cols,
        )


def _hash_leaves(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    df = ensure_min_partitions(
        docs.select(*dict.fromkeys(("doc_id", "source", *fields)))
    )
    return df.select("doc_id", "source", leaf_digest(fields).alias("node"))


def build_manifest(
    docs: DataFrame,
    folder: str,
    fields: tuple[str, ...] = FIELDS,
    arity: int = DEFAULT_ARITY,
) -> Manifest:
    """Write the manifest of ``docs`` to a new directory. ``Manifest.load`` can only open it once the write completes.

    Leaves are sorted by ``doc_id`` and sources by byte order, both ascending with nulls first. Ties on ID are broken by
    digest, and duplicate rows each get a leaf. The last sibling group is hashed even if it is partial or a single node;
    the root of a single-node tree is that node. Null and empty values hash differently, texts are never truncated,
    other columns are ignored, and empty input produces an empty manifest.
    """
    if arity < 2:
        raise ValueError("a node needs at least two children")
    spark = docs.sparkSession
    block_rows = get_setting(docs.sparkSession, "merkleBlockRows", BLOCK_ROWS)
    layout = TreeLayout(
        fields,
        arity,
        next(levels for levels in range(1, 64) if arity ** (levels + 1) > block_rows),
    )
    # A non-null key that preserves the sort order of the sources.
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    )
    with scratch_tables(spark) as scratch:
        hashed = scratch.keep(
            _hash_leaves(docs, fields).withColumns(
                {"tree": tree_key, "row": F.monotonically_increasing_id()}
            )
        )
        tree_sizes = scratch.keep(
            hashed.groupBy("tree").agg(F.count("*").alias("size"))
        )
        max_tree_size, n_sources = tree_sizes.agg(
            F.coalesce(F.max("size"), F.lit(0)), F.count("*")
        ).first()
        _number_nodes(hashed, ["doc_id", "node", "row"], tree_sizes).drop(
            "row"
        ).write.parquet(f"{folder}/leaves")
        block_roots = layout.tops(
            layout.climb(
                spark.read.parquet(f"{folder}/leaves"), layout.levels_for(max_tree_size)
            )
        )
        blocks = scratch.keep(
            layout.paths(
                scratch.keep(block_roots),
                -(-max_tree_size // layout.block_rows),
                scratch,
            )
        )
        source_proofs = _build_source_proofs(
            blocks.filter(F.col("position") == 0), n_sources, layout, scratch
        )
        columns = [
            "tree",
            "position AS block",
            "concat(proof, onward) AS proof",
            "top AS subroot",
            "root",
        ]
        join_skewed(blocks, source_proofs, "tree").selectExpr(*columns).write.parquet(
            f"{folder}/blocks"
        )
    Folder(spark, folder).create(LAYOUT_FILE, json.dumps(asdict(layout)).encode())
    return Manifest.load(spark, folder)


def _build_source_proofs(
    sources: DataFrame, n_sources: int, layout: TreeLayout, scratch: Scratch
) -> DataFrame:
    """Return each source's ``tree`` key, the proof from its subroot (``onward``) and the corpus ``root``."""
    subroots = sources.selectExpr(
        "tree AS source", "'' AS tree", "top AS node", f"{n_sources}L AS size"
    )
    numbered = add_row_numbers(subroots, ["tree"], ["source"], "position").withColumn(
        "position", F.col("position") - 1
    )
    return layout.paths(numbered, n_sources, scratch).selectExpr(
        "source AS tree", "proof AS onward", "top AS root"
    )
