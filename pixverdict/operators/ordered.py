"""Running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails when one task id holds a third of all results. Here large
groups are cut into blocks of consecutive rows. A window runs inside each block, and the aggregate of the blocks
before it is added from a small side table. The result is exactly that of the plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pixverdict.functions.columns import ColumnOrName, col
from pixverdict.functions.times import EXACT_TIME_FORMAT
from pixverdict.operators.partitioning import is_input_smaller_than
from pixverdict.runtime import get_setting

# One row in BLOCK_ROWS starts a new block, up to MAX_CUTS cuts over all groups; beyond that, blocks grow.
BLOCK_ROWS = 25_000
MAX_SPLIT_POINTS = 65_535
# A group that draws fewer cuts than this is small enough to stay whole.
MIN_SPLIT_POINTS = 4
# An input of fewer bytes than this many per block row is one scan task's work, and is not cut at all.
SMALL_BYTES_PER_ROW = 256

WindowFrame = Literal["through", "before", "after"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group up to and including the current one, before it, or after it."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    frame: WindowFrame

    def over_rows(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return self.aggregate(self.value).over(
            self._window(keys, order, inclusive=self.frame == "through")
        )

    def over_other_blocks(self, block_value: str, keys: Sequence[str]) -> Column:
        return self.aggregate(F.col(block_value)).over(
            self._window(keys, ["_block"], inclusive=False)
        )

    def _window(
        self, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        direction = F.desc if self.frame == "after" else F.asc
        in_order = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )


def total(value: ColumnOrName, frame: WindowFrame = "through") -> RunningAggregate:
    """The running sum; null while there is no value."""
    return RunningAggregate(
        F.sum, lambda a, b: F.coalesce(a + b, a, b), col(value), frame
    )


def running_max(
    value: ColumnOrName, frame: WindowFrame = "through"
) -> RunningAggregate:
    """The running maximum. That of a struct which leads with the order is the latest row."""
    return RunningAggregate(F.max, F.greatest, col(value), frame)


def least(value: ColumnOrName, frame: WindowFrame = "through") -> RunningAggregate:
    """The running minimum. That of such a struct over the rows after is the next row."""
    return RunningAggregate(F.min, F.least, col(value), frame)


def rows_per_block(df: DataFrame) -> int:
    return get_setting(df.sparkSession, "blockRows", BLOCK_ROWS)


def _choose_split_points(df: DataFrame, place: Column) -> list[tuple[int, str]]:
    """The group and the place, as JSON, of the rows at which large groups are cut."""
    block_rows = rows_per_block(df)
    if is_input_smaller_than(df, block_rows * SMALL_BYTES_PER_ROW):
        return []
    draw = F.xxhash64("place")
    picked = (
        df.select(place.alias("place"))
        .filter(F.pmod(draw, F.lit(block_rows)) == 0)
        .orderBy(draw)
        .limit(MAX_SPLIT_POINTS)
    )
    cuts = picked.select(
        "place._group", F.to_json("place", {"timestampFormat": EXACT_TIME_FORMAT})
    ).collect()
    drawn = Counter(group for group, _ in cuts)
    return [(group, text) for group, text in cuts if drawn[group] >= MIN_SPLIT_POINTS]


class BlockedWindow:
    """The groups of a table and the order within them, with the cuts that keep each block small.

    ``keys`` must not be null, and ``order`` must be unique within a group. The cuts are rows picked by hash in one
    light pass over ``df``, so blocks hold similar numbers of rows however the values are distributed. ``block`` is
    the expression for a row's block, which never falls as a group's rows go on.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        group = F.xxhash64(*keys)
        place = F.struct(group.alias("_group"), *order)
        picked = _choose_split_points(df, place)
        self.n_cuts, self.block = len(picked), F.lit(0)
        if not picked:
            return
        groups, places = zip(*picked)
        cuts = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(places)}]"),
                ArrayType(df.select(place).schema[0].dataType),
            )
        )
        strides = F.lit([1 << bit for bit in reversed(range(self.n_cuts.bit_length()))])

        def bisect(passed: Column, stride: Column) -> Column:
            return F.when(
                F.get(cuts, passed + stride - 1) <= place, passed + stride
            ).otherwise(passed)

        self._is_cut = group.isin(sorted(set(groups)))
        self.block = F.when(
            self._is_cut, F.aggregate(strides, F.lit(0), bisect)
        ).otherwise(0)

    def running(self, df: DataFrame, **folds: RunningAggregate) -> DataFrame:
        """Add one column per fold to ``df``, which is the table that was cut or any part of it."""
        if not self.n_cuts:
            return df.withColumns(
                {
                    name: fold.over_rows(self.keys, self.order)
                    for name, fold in folds.items()
                }
            )
        by_block = [*self.keys, "_block"]
        rows = df.withColumn("_block", self.block)
        carries = {f"_carry_{name}": fold for name, fold in folds.items()}
        # At most two rows per cut, so both the window over a group's blocks and the broadcast are bounded.
        carried = (
            rows.filter(self._is_cut)
            .groupBy(*by_block)
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in carries.items()
                )
            )
            .withColumns(
                {
                    name: fold.over_other_blocks(name, self.keys)
                    for name, fold in carries.items()
                }
            )
        )
        return (
            rows.withColumns(
                {
                    name: fold.over_rows(by_block, self.order)
                    for name, fold in folds.items()
                }
            )
            .join(F.broadcast(carried), by_block, "left")
            .withColumns(
                {
                    name: fold.combine(F.col(name), F.col(f"_carry_{name}"))
                    for name, fold in folds.items()
                }
            )
            .drop("_block", *carries)
        )


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: RunningAggregate
) -> DataFrame:
    """Add one column per fold."""
    return BlockedWindow(df, keys, order).running(df, **folds)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1."""
    return running(df, keys, order, **{name: total(F.lit(1))})
