"""Mix sources to target weights, sampling each document's copy count with pivotal dependent rounding.

A source with a target of 1.4 times its word count contributes each document once, plus an extra copy with probability
0.4. With independent sampling, the error would grow with the square root of the document count. Pivotal sampling
instead transfers probability mass, measured in words, between two undecided documents until one is decided (Deville and
Tillé, 1998). This preserves each inclusion probability and the total mass, so a source misses its target by at most
half a document.

Documents are hashed into small groups. Each group's remaining undecided document moves up a tree of such groups, so a
task processes only one group at a time, regardless of source size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.rows import (
    ensure_min_partitions,
    repeat_rows,
    row_key,
    sanitize_text,
)
from pixverdict.llm.selection import take_rows
from pixverdict.llm.words import SPACED_WORD
from pixverdict.operators.ordered import add_row_numbers
from pixverdict.operators.partitioning import join_skewed, map_rows
from pixverdict.sources.scratch import Scratch, scratch_tables, stored

GROUP_SIZE = 1024


class MixConfig(NamedTuple):
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` of each document."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0
    # Average number of documents per leaf of the sampling tree, and the fan-in of its internal nodes.
    group_size: int = GROUP_SIZE


class _SamplingUnit(NamedTuple):
    """A document that gets one extra copy with probability ``mass / size``."""

    pool: dict
    node: int
    key: dict
    size: int
    mass: float
    draw: float
    decided: bool


def _pool() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("pool")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "last": F.col("source").isNull()})
    )
    numbered = add_row_numbers(sources, ["all"], ["last", "source"], "place")
    return numbered.select(
        "source",
        F.lit(list(weight_cycle))[(F.col("place") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count column, computed from each source's ``source_size`` and ``weight``.

    The word budget is allocated in proportion to weight. Any excess over a source's ``max_copies`` limit is
    redistributed among the other sources, repeating until no source exceeds its limit.
    """
    limit = config.max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        n_words, capped_words, uncapped_weight = (value or 0 for value in totals)
        if (
            not uncapped_weight
            or (next_rate := (config.volume * n_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit).cast("double")
            )
        words_per_weight = next_rate


def _pivotal_step(
    a: _SamplingUnit, b: _SamplingUnit
) -> tuple[_SamplingUnit, _SamplingUnit]:
    """Randomly transfer mass between two units, preserving both expectations. Return ``(decided, undecided)``."""
    transfer_to_a = min(a.size - a.mass, b.mass)
    transfer_to_b = min(b.size - b.mass, a.mass)
    recipient, donor = (
        (a, b) if b.draw * (transfer_to_a + transfer_to_b) < transfer_to_b else (b, a)
    )
    if (total := a.mass + b.mass) >= recipient.size:
        return recipient._replace(mass=recipient.size, decided=True), donor._replace(
            mass=total - recipient.size
        )
    return donor._replace(mass=0, decided=True), recipient._replace(mass=total)


def _sample_groups(rows: Iterator[tuple]) -> Iterator[_SamplingUnit]:
    for _, group in groupby(
        map(_SamplingUnit._make, rows), lambda unit: (unit.pool, unit.node)
    ):
        pivot = next(group)
        for next_unit in group:
            decided, pivot = _pivotal_step(pivot, next_unit)
            yield decided
        yield pivot


def _sample_hierarchically(
    undecided: DataFrame, n_leaves: int, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return each unit's ``key`` and whether it gets an extra copy. A source's last unit is rounded to nearest."""
    levels: list[DataFrame] = []
    while n_leaves:
        uniform_draw = (
            F.shiftrightunsigned(
                F.xxhash64("key", F.lit(config.seed), F.lit(len(levels))), 11
            )
            / 2.0**53
        )
        units = undecided.withColumns(
            {"draw": uniform_draw, "decided": F.lit(False)}
        ).select(*_SamplingUnit._fields)
        partitioned = units.repartition("pool", "node").sortWithinPartitions(
            "pool", "node", "key.digest", "key"
        )
        sampled = scratch.keep(
            map_rows(partitioned, _sample_groups, units.schema.toNullable().toDDL())
        )
        levels.append(sampled.filter("decided"))
        undecided = sampled.filter("NOT decided").withColumn(
            "node", F.expr(f"node div {config.group_size}")
        )
        n_leaves = -(-n_leaves // config.group_size) if n_leaves > 1 else 0
    has_extra_copy = (2 * F.col("mass") >= F.col("size")).alias("once_more")
    return reduce(
        DataFrame.unionByName,
        (level.select("key", has_extra_copy) for level in [*levels, undecided]),
    )


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample the total ``copies`` of each distinct row across its ``n_rows`` duplicates."""
    if config.group_size < 2:
        raise ValueError("group_size must be at least 2")
    word_count = (
        F.regexp_count(sanitize_text(), F.lit(SPACED_WORD)).cast("long").alias("size")
    )
    with scratch_tables(docs.sparkSession) as scratch:
        doc_sizes = ensure_min_partitions(docs).select(row_key(), _pool(), word_count)
        units = scratch.keep(
            doc_sizes.groupBy("key", "pool", "size").agg(F.count("*").alias("n_rows"))
        )
        n_words = F.sum(F.col("size") * F.col("n_rows"))
        n_leaves = F.ceil(F.count("*") / config.group_size)
        sources = units.groupBy("pool").agg(
            n_words.alias("source_size"), n_leaves.alias("n_leaves")
        )
        weighted_sources = sources.join(
            weights.groupBy(_pool()).agg(F.max("weight").alias("weight")),
            "pool",
            "left",
        )
        weight = F.greatest(
            F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        sources = compute_source_targets(
            scratch.keep(weighted_sources.withColumn("weight", weight)), config
        )

        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        units = join_skewed(units, sources, "pool").withColumn(
            "expected", sampling_rate * F.col("n_rows")
        )
        leaf = F.pmod(F.xxhash64(F.lit(config.seed), "key"), "n_leaves")
        undecided = units.withColumns(
            {"mass": F.col("expected") % 1 * F.col("size"), "node": leaf}
        ).filter("mass > 0")
        rounded = _sample_hierarchically(
            undecided, sources.agg(F.max("n_leaves")).first()[0] or 0, config, scratch
        )
        copies = F.floor("expected") + F.nvl(F.col("once_more").cast("long"), F.lit(0))
        plan = units.join(rounded, "key", "left").withColumn("copies", copies)
        return stored(
            plan.select(
                "key",
                "pool.source",
                "size",
                "source_size",
                "target",
                "n_rows",
                "copies",
            )
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` has columns ``(source, weight)``. Null is treated as a regular source. Sources without a positive weight
    and texts without words get zero copies. Copies are split as evenly as possible among duplicate rows. Sampling uses
    hashes of the rows and the seed, so it is deterministic across reruns, task retries and input partitionings. Other
    columns are only used to distinguish rows, long texts are never split, and empty input gives empty output.
    """
    rows = repeat_rows(_sample_copy_counts(docs, weights, config), "n_rows", "repeat")
    row_copies = F.expr("(copies + repeat) div n_rows").alias("copies")
    return rows.select(
        "key.doc_id", "source", "size", "source_size", "target", row_copies
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, replicating each input row, with all its columns, according to ``plan_mix``."""
    return take_rows(
        docs,
        _sample_copy_counts(docs, weights, config)
        .filter("copies > 0")
        .select("key", "copies"),
    )
