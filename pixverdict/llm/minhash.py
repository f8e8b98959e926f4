"""Near-duplicate detection using MinHash (Broder, 1997) with tensored LSH banding (Andoni and Indyk, 2006).

Each document gets two small collections of *half keys*, each built from a few minhashes. Every pairing of one half key
from each collection is its key in one hash table, so m * m tables need only 2 * m half keys. Documents that share a key
are candidates, and a candidate pair becomes an edge only if its full shingle sets meet the similarity threshold.

Identical texts are deduplicated into one *node*. Each node is first compared with a single candidate, its *pivot*,
which merges a large set of near duplicates into one *group* in linear time. Nodes with the same pivot, a *pivot
cluster*, are then indexed as a single entry. All pivot clusters in a bucket join the candidate bucket (``crowd``) of
the largest one. Every candidate pair therefore shares a candidate bucket, and the many pairs that only have a passage
in common are compared once instead of in each of hundreds of tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.components import connected_components, compute_star_edges
from pixverdict.llm.crowds import JaccardVerifier
from pixverdict.llm.hashing import chained
from pixverdict.llm.rows import select_texts
from pixverdict.llm.shingle_sets import ShingleSets
from pixverdict.llm.words import slice_text_batches
from pixverdict.operators.partitioning import MIB, join_skewed
from pixverdict.runtime import ship_package
from pixverdict.sources.scratch import Scratch, checkpoint, scratch_tables

SHINGLE_WORDS, MIN_PERCENT = 5, 80
# Bytes of text per batch, sized so that its shingles stay in the CPU cache while all minhashes are computed.
SKETCH_BYTES = MIB
EDGES_PER_TASK = 1 << 20

_SKETCH_SCHEMA = "n_shingles long, halves array<long>, parities binary"


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with two collections of ``halves`` half keys, each key built from ``rows`` minhashes.

    The defaults give 576 tables with 8-minhash keys from only 192 minhashes; independent bands would need 4,608.
    """

    halves: int = 24
    rows: int = 4

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no key: by default 6e-6 at 0.8, dropping quickly above that."""
        collection_miss_rate = (1 - similarity**self.rows) ** self.halves
        return 1 - (1 - collection_miss_rate) ** 2

    def half_keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one row of half keys per set, first collection then second. Each key is salted with its position."""
        positions = np.arange(1, 2 * self.halves + 1, dtype=np.uint64)
        seeds = chained(
            positions, np.arange(self.rows, dtype=np.uint64)[:, None]
        ).ravel()
        minhashes = shingle_sets.minhashes(
            (seeds >> np.uint64(32)).astype(np.uint32) | 1
        )
        return reduce(
            chained,
            minhashes.reshape(self.rows, len(positions), -1),
            positions[:, None],
        ).T.view(np.int64)


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SKETCH_BYTES):
            shingle_sets = ShingleSets.of(batch["text"], shingle_words)
            half_keys = pa.FixedSizeListArray.from_arrays(
                bands.half_keys(shingle_sets).ravel(), 2 * bands.halves
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", shingle_sets.sizes)
                .append_column("halves", half_keys.cast(pa.list_(pa.int64())))
                .append_column(
                    "parities",
                    pa.array(map(bytes, shingle_sets.parities()), pa.binary()),
                )
            )

    ship_package(texts.sparkSession)
    hashed = texts.select("doc_id", _text_digest(), "text")
    return hashed.mapInArrow(
        sketch_batches,
        f"{hashed.drop('text').schema.toNullable().toDDL()}, {_SKETCH_SCHEMA}",
    )


def _find_shared_half_keys(
    nodes: DataFrame, bands: TensoredBands, scratch: Scratch
) -> DataFrame:
    """Return half keys shared by multiple nodes, with the minimum node as ``name``. Only these can form a shared key."""
    half_keys = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    key_counts = half_keys.groupBy("half").agg(
        F.count("*").alias("n"), F.min("node").alias("name")
    )
    shared_half_keys = join_skewed(
        half_keys, scratch.keep(key_counts.filter("n > 1").drop("n")), "half"
    )
    return shared_half_keys.select(
        "node", (F.col("place") < bands.halves).alias("is_first"), "half", "name"
    )


def _group_half_keys(labelled_keys: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each node's ``first`` and ``second`` sets of half-key labels, keeping nodes where both are non-empty.

    Labelling half keys by a representative node can only merge buckets, and avoids repeating the same bucket of near
    duplicates across hundreds of tables.
    """
    first, second = (
        F.collect_set(F.when(side, F.col("name")))
        for side in (F.col("is_first"), ~F.col("is_first"))
    )
    label_sets = labelled_keys.groupBy(*group_cols).agg(
        first.alias("first"), second.alias("second")
    )
    return label_sets.filter((F.size("first") > 0) & (F.size("second") > 0))


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Assign each node to the core of its pivot's candidate bucket, so that it is compared only with the pivot."""
    non_pivots = candidates.filter("pivot < node").selectExpr("pivot AS crowd", "node")
    members = non_pivots.unionByName(
        non_pivots.selectExpr("crowd", "crowd AS node").distinct()
    )
    return members.withColumn("in_core", F.col("node") != F.col("crowd")).join(
        candidates, "node"
    )


def _build_table_keys(
    shared_half_keys: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the hash table keys of each pivot cluster, with its ``pivot`` and ``size``.

    A half key is labelled with the pivot shared by a majority of its nodes, falling back to its minimum node.
    """
    cluster_sizes = candidates.groupBy("pivot").agg(F.count("*").alias("size"))
    node_keys = scratch.keep(
        shared_half_keys.join(
            join_skewed(candidates.select("node", "pivot"), cluster_sizes, "pivot"),
            "node",
        )
    )
    pivot_counts = node_keys.groupBy("half", "name", "pivot").count()
    label = F.when(
        2 * F.max("count") > F.sum("count"), F.max_by("pivot", "count")
    ).otherwise(F.min("name"))
    labelled_keys = join_skewed(
        node_keys.drop("name"),
        pivot_counts.groupBy("half").agg(label.alias("name")),
        "half",
    )
    pairs = _group_half_keys(labelled_keys, "node", "pivot", "size")
    for col_name in ("first", "second"):
        pairs = pairs.withColumn(col_name, F.explode(col_name))
    return pairs.select(
        "pivot", "size", F.xxhash64("first", "second").alias("key")
    ).distinct()


def _build_candidate_buckets(
    table_keys: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of candidate buckets that still span multiple groups, marking the largest as the core."""
    buckets = table_keys.groupBy("key").agg(
        F.max(F.struct("size", "pivot"))["pivot"].alias("crowd")
    )
    bucket_pivots = (
        join_skewed(table_keys, buckets, "key").select("crowd", "pivot").distinct()
    )
    members = scratch.keep(join_skewed(candidates, bucket_pivots, "pivot"))
    group_counts = members.groupBy("crowd", "group").count()
    largest_group = F.max(F.struct("count", "group"))["group"]
    cores = (
        group_counts.groupBy("crowd")
        .agg(largest_group.alias("core"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_skewed(members, cores, "crowd").withColumn(
        "in_core", F.col("group") == F.col("core")
    )


def _lookup_node_texts(
    nodes: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Look up each node's ``text`` by ``doc_id``. The join keys are compact, so small lookups avoid a shuffle."""
    ids = scratch.keep(nodes.select(F.xxhash64("doc_id").alias("id")).distinct())
    matched = join_skewed(
        texts.select(F.xxhash64("doc_id").alias("id"), "text"), ids, "id", "left_semi"
    )
    distinct_texts = matched.select(_text_digest(), "text").dropDuplicates(["digest"])
    return distinct_texts.join(nodes.select("digest", "node"), "digest").drop("digest")


def _to_star_edges(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract the edges in each size-bounded partition into stars, preserving connectivity and saving iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield pa.record_batch(
                list(
                    compute_star_edges(
                        *map(np.asarray, pa.concat_batches(buffered).columns)
                    )
                ),
                ["a", "b"],
            )

    edges, metrics = scratch.measure(edges, n_links=F.count("*"))
    return edges.repartition(
        metrics["n_links"] // EDGES_PER_TASK + 1, "a", "b"
    ).mapInArrow(contract_edges, "a long, b long")


def _cluster_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    shared_half_keys: DataFrame,
    verifier: JaccardVerifier,
    scratch: Scratch,
) -> DataFrame:
    """Return each candidate ``node`` with the minimum ``doc_id`` reachable over verified edges, as ``first``."""

    def merge_groups(candidates: DataFrame, members: DataFrame) -> DataFrame:
        tiles = scratch.keep(verifier.screen(scratch.keep(members)))
        nodes_to_verify = candidates.join(
            tiles.select("node").distinct(), "node", "left_semi"
        )
        edges = verifier.links(
            tiles, _lookup_node_texts(nodes_to_verify, texts, scratch)
        )
        components = connected_components(_to_star_edges(edges, scratch), scratch)
        joined = join_skewed(
            candidates, components.withColumnRenamed("node", "group"), "group", "left"
        )
        return scratch.keep(
            joined.withColumn("group", F.coalesce("leader", "group")).drop("leader")
        )

    pivot = F.coalesce(F.array_min(F.array_intersect("first", "second")), "node").alias(
        "pivot"
    )
    singleton_groups = _group_half_keys(shared_half_keys, "node").select(
        "node", F.col("node").alias("group"), pivot
    )
    candidates = scratch.keep(nodes.drop("halves").join(singleton_groups, "node"))
    candidates = merge_groups(candidates, _group_by_pivot(candidates))
    table_keys = scratch.keep(_build_table_keys(shared_half_keys, candidates, scratch))
    candidates = merge_groups(
        candidates, _build_candidate_buckets(table_keys, candidates, scratch)
    )
    min_doc_ids = candidates.groupBy("group").agg(F.min("doc_id").alias("first"))
    return join_skewed(candidates, min_doc_ids, "group").select("node", "first")


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace with A to Z lowercased, and a text shorter than a shingle counts as one shingle.
    Two texts share an edge if the Jaccard similarity of their shingle sets is at least ``min_percent``; check
    ``bands.miss_rate`` before lowering it. ``component_id`` is the minimum ``doc_id`` in the connected component.

    Null and empty texts have no shingles and match nothing, and long texts are never truncated. Rows with a null ID
    still connect other rows; a component with only null IDs gets a null ``component_id`` and is kept. Sharing an ID
    does not create an edge. Duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    texts = select_texts(docs, "doc_id")
    with scratch_tables(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, shingle_words, bands))
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "halves", "parities")
        )
        deduplicated = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )
        nodes = scratch.keep(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        shared_half_keys = scratch.keep(_find_shared_half_keys(nodes, bands, scratch))
        clustered = _cluster_nodes(
            nodes,
            texts,
            shared_half_keys,
            JaccardVerifier(shingle_words, min_percent),
            scratch,
        )
        min_doc_ids = nodes.join(clustered, "node", "left").select(
            "digest", F.coalesce("first", "doc_id").alias("first")
        )
        component = F.coalesce("first", "doc_id")
        report = join_skewed(sketches, min_doc_ids, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return checkpoint(report)
