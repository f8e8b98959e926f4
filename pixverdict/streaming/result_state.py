"""State management for the result worker, retaining only what active tasks still need.

The clock is the latest arrival time seen. ``open`` sessions are rewritten by every micro-batch. Expired sessions
move to the ``closed`` table, which a batch only reads if it contains late results (older than the clock).

A result is buffered in ``held_results`` for three days, and after that only while its session is active and incomplete.
A complete session is persisted in its manifest, to which later results are added, so state stays bounded even for a
task that never goes idle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions.columns import first_matching_case
from pixverdict.functions.times import to_micros
from pixverdict.operators import sessions as ops
from pixverdict.operators.partitioning import (
    isin_pushdown,
    join_skewed,
    filter_by_range,
)
from pixverdict.operators.sessions import STATE_TTL_US
from pixverdict.operators.tasks import find_orphan_results
from pixverdict.plans.tasks import publish_manifests
from pixverdict.sources.expiring import ExpiringLog
from pixverdict.sources.manifests import entry_bytes
from pixverdict.sources.scratch import Scratch
from pixverdict.sources.store import Store, Transaction
from pixverdict.sources.workspace import Workspace

HELD, ACCOUNT = "held_results", "daily_account"
# Expired results are deleted from disk by the first batch of each interval.
SWEEP_INTERVAL_US = to_micros(timedelta(hours=1))
# Number of oldest sessions per micro-batch whose buffered results are looked up by task ID.
LONG_LISTS = 16
NO_TIME = -(1 << 62)


@dataclass(frozen=True)
class SessionTables:
    """The ``open_<name>`` and ``closed_<name>`` session tables, and their clock in microseconds."""

    store: Store
    name: str

    @property
    def clock(self) -> int:
        return self.store.marks.get(f"{self.name}_clock", NO_TIME)

    def all(self) -> DataFrame:
        closed_sessions = self.store.read(f"closed_{self.name}").drop("expiry")
        return ops.drop_superseded_sessions(
            self.store.read(f"open_{self.name}").unionByName(closed_sessions)
        )

    def within_reach(
        self, new_sessions: DataFrame, earliest_us: int | None
    ) -> DataFrame:
        """Return the open sessions, plus the closed ones that ``new_sessions`` may merge with.

        Closed sessions are flagged with ``was_closed``. Those that expired before ``earliest_us`` are skipped.
        """
        if f"open_{self.name}" not in self.store:
            return new_sessions.limit(0).withColumn("was_closed", F.lit(False))
        open_sessions = self.store.read(f"open_{self.name}").withColumn(
            "was_closed", F.lit(False)
        )
        if earliest_us is None or earliest_us >= self.clock:
            return open_sessions
        closed_sessions = (
            self.store.read(f"closed_{self.name}")
            .filter(F.col("expiry") >= earliest_us)
            .drop("expiry")
        )
        reopened = closed_sessions.join(
            new_sessions.select("task_id"), "task_id", "left_semi"
        ).withColumn("was_closed", F.lit(True))
        return ops.drop_superseded_sessions(open_sessions.unionByName(reopened))

    def save(
        self, tx: Transaction, sessions: DataFrame, now: int, *extra_cols: str
    ) -> None:
        """Save the sessions returned by ``extended``, including ``extra_cols``, and close those that have expired."""
        state_cols = [
            "task_id",
            "session_start",
            "session_end",
            "n_results",
            "n_failed",
            "arrivals",
            *extra_cols,
        ]
        to_close = sessions.filter(
            ops.has_expired(now) & ((F.col("n_new") > 0) | ~F.col("was_closed"))
        )
        tx.replace(
            f"open_{self.name}",
            sessions.filter(~ops.has_expired(now)).select(*state_cols),
        )
        tx.append(
            f"closed_{self.name}",
            to_close.select(*state_cols, ops.expiry().alias("expiry")),
        )
        tx.marks[f"{self.name}_clock"] = now


def extended(
    existing: DataFrame, new_sessions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge ``new_sessions`` into the ``existing`` sessions. ``n_new`` counts the newly added results."""
    combined = existing.withColumn("n_new", F.lit(0)).unionByName(
        new_sessions.withColumn("n_new", F.col("n_results")), True
    )
    return ops.merge_sessions(
        combined,
        F.coalesce(F.bool_or("was_closed"), F.lit(False)).alias("was_closed"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class WorkerBatch:
    """Processes one micro-batch of the result worker.

    ``source`` is the stream's source table, if it is replayable. Results then keep their timestamps even when out of
    order, since evicted results can be reloaded for a manifest. Without a source, a late result's timestamp is clamped
    to the clock, and a result that is already buffered is dropped as a duplicate delivery.
    """

    workspace: Workspace
    tx: Transaction
    scratch: Scratch
    source: DataFrame | None

    @property
    def lists(self) -> SessionTables:
        return SessionTables(self.workspace, "lists")

    @property
    def held(self) -> ExpiringLog:
        return ExpiringLog(self.workspace, HELD, "task_id")

    def take(self, batch: DataFrame) -> None:
        new_results, earliest_us, now = self._admit(batch)
        task_ids = new_results.select("task_id").distinct()
        tasks = self.scratch.keep(
            self.workspace.live_table("scoring_tasks").join(
                task_ids, "task_id", "left_semi"
            )
        )
        self.tx.append(
            "quarantine/tracked_results", find_orphan_results(new_results, tasks)
        )
        manifest_defaults = {
            "num_image": F.lit(None).cast("int"),
            "manifest_bytes": F.lit(None).cast("bigint"),
        }
        new_sessions = ops.build_daily_sessions(
            new_results, F.min("seq").alias("seq")
        ).withColumns({**manifest_defaults, "intact": F.lit(True)})
        existing = self.lists.within_reach(new_sessions, earliest_us)
        sessions, metrics = self.scratch.measure(
            self._planned(existing, new_sessions, tasks),
            n_resumed=F.count_if(
                F.col("plan").isin("write", "extend")
                & (F.col("n_new") < F.col("n_results"))
            ),
            n_restored=F.count_if(F.col("plan") == "restore"),
        )
        changes = ops.compute_task_states(tasks, sessions).select(
            "task_id", "status", "result_url", "updated_at"
        )
        self.workspace.update(self.tx, "scoring_tasks", changes, tasks)
        self._hold(new_results, sessions, now)
        self._account(existing, sessions, now)
        self.lists.save(
            self.tx,
            self._publish(new_results, sessions, **metrics),
            now,
            *manifest_defaults,
            "intact",
        )

    def _admit(self, batch: DataFrame) -> tuple[DataFrame, int | None, int]:
        """Return the batch's results, their earliest arrival time and the updated clock."""
        if self.source is None:
            buffered = filter_by_range(
                self.held.read(like=batch.select("seq")), batch, "seq"
            )
            clamped_time = F.timestamp_micros(
                F.greatest(F.unix_micros("received_at"), F.lit(self.lists.clock))
            )
            batch = (
                batch.dropDuplicates(["seq"])
                .join(buffered, "seq", "anti")
                .withColumn("received_at", clamped_time)
            )
        # Parquet keeps no statistics for Spark's default INT96 timestamps, but does for integer microseconds.
        with_micros = batch.withColumn("received_us", F.unix_micros("received_at"))
        now = F.greatest(F.max("received_us"), F.lit(self.lists.clock))
        new_results, metrics = self.scratch.measure(
            with_micros, earliest=F.min("received_us"), now=now
        )
        return new_results, metrics["earliest"], metrics["now"]

    def _planned(
        self, existing: DataFrame, new_sessions: DataFrame, tasks: DataFrame
    ) -> DataFrame:
        """Merge in the batch's sessions, and set a manifest ``plan`` on each task's last complete session if it grew.

        A session is ``intact`` if each of its results is buffered or in its manifest. ``write`` creates the first
        manifest from buffered results. ``extend`` keeps the existing manifest up to ``since``, where the new results
        begin; later results are recent enough to still be buffered. ``restore`` has to reload evicted results.
        """
        incoming = new_sessions.withColumn(
            "since",
            F.struct(F.unix_micros("session_start").alias("received_us"), "seq"),
        )
        sessions = extended(
            existing,
            incoming,
            F.min("since").alias("since"),
            F.max("num_image").alias("announced"),
            F.max("manifest_bytes").alias("manifest_bytes"),
            F.bool_and("intact").alias("intact"),
        ).join(tasks.select("task_id", "num_image"), "task_id", "left")
        sessions = sessions.withColumns(
            {
                "num_image": F.coalesce("num_image", "announced"),
                "intact": F.col("intact") & ~F.col("was_closed"),
            }
        )
        last_complete_start = F.max(
            F.when(ops.is_complete(), F.col("session_start"))
        ).over(Window.partitionBy("task_id"))
        is_within_ttl = F.col("since.received_us") >= self.lists.clock - STATE_TTL_US
        plan = first_matching_case(
            write=F.col("intact") & F.col("manifest_bytes").isNull(),
            extend=F.col("intact")
            & is_within_ttl
            & (F.col("announced") == F.col("num_image")),
        )
        should_publish = (F.col("session_start") == last_complete_start) & (
            F.col("n_new") > 0
        )
        return sessions.withColumn(
            "plan", F.when(should_publish, plan.otherwise("restore"))
        ).drop("announced")

    def _hold(self, new_results: DataFrame, sessions: DataFrame, now: int) -> None:
        """Buffer the batch's results, and evict expired ones unless an incomplete session still needs them."""
        active_sessions = sessions.filter(~ops.has_expired(now)).withColumn(
            "is_complete", ops.is_complete()
        )
        expiry_us = F.when(
            F.col("is_complete"), F.col("received_us") + STATE_TTL_US
        ).otherwise(ops.expiry())
        to_sweep = (
            self.held.due_by(now)
            if now // SWEEP_INTERVAL_US > self.lists.clock // SWEEP_INTERVAL_US
            else []
        )
        self.held.add(
            self.tx,
            new_results,
            lambda df: ops.results_in(df, active_sessions, due=expiry_us).filter(
                f"due >= {now}"
            ),
            to_sweep,
        )

    def _account(self, before: DataFrame, after: DataFrame, now: int) -> None:
        """Update the daily counts, replacing the sessions' previous contributions with their current ones."""
        deltas = ops.compute_daily_count_deltas(after, now)
        if ACCOUNT in self.workspace:
            stored = self.workspace.read(ACCOUNT).select(*deltas.columns)
            deltas = deltas.unionByName(stored).unionByName(
                ops.compute_daily_count_deltas(before, self.lists.clock, sign=-1)
            )
        self.tx.replace(ACCOUNT, ops.daily_account(deltas))

    def _publish(
        self,
        new_results: DataFrame,
        sessions: DataFrame,
        n_resumed: int,
        n_restored: int,
    ) -> DataFrame:
        """Write the planned manifests, and return the sessions with ``intact`` and ``manifest_bytes`` updated."""
        due = sessions.filter(F.col("plan").isNotNull()).withColumnRenamed(
            "num_image", "announced"
        )
        entries = self._at_hand(
            new_results, due.filter(F.col("plan") != "restore"), n_resumed
        )
        if n_restored:
            entries = entries.unionByName(
                self._restored(new_results, due.filter(F.col("plan") == "restore")),
                True,
            )
        manifests = publish_manifests(
            self.workspace, self.tx, self.scratch, entries, ["received_at", "seq"]
        )
        sessions = sessions.join(
            manifests.select("task_id", "n_bytes"), "task_id", "left"
        )
        has_plan = F.col("plan").isNotNull()
        if n_resumed or n_restored:
            failed = sessions.filter(has_plan & F.col("n_bytes").isNull())
            self.tx.append(
                "quarantine/unpublished_lists",
                failed.select("task_id", "session_start", "session_end"),
            )
        is_in_sync = F.col("n_bytes").isNotNull()
        if n_restored:
            # The source may contain results that the stream has not delivered yet.
            entry_counts = entries.groupBy("task_id").agg(
                F.max("n_results").alias("n_entries")
            )
            sessions = sessions.join(entry_counts, "task_id", "left")
            is_in_sync &= (F.col("plan") != "restore") | (
                F.col("n_entries") == F.col("n_results")
            )
        is_still_intact = F.col("intact") & (
            F.col("manifest_bytes").isNull() | (F.col("n_new") == 0)
        )
        manifest_bytes = F.when(has_plan, F.col("n_bytes")).otherwise(
            F.col("manifest_bytes")
        )
        return sessions.withColumns(
            {
                "intact": F.when(has_plan, is_in_sync).otherwise(is_still_intact),
                "manifest_bytes": manifest_bytes,
            }
        )

    def _at_hand(
        self, new_results: DataFrame, due: DataFrame, n_resumed: int
    ) -> DataFrame:
        """Return manifest entries for ``write`` and ``extend`` plans: new results plus the required buffered ones."""
        get_entries = partial(ops.results_in, announced=F.col("announced"))
        if not n_resumed:
            return get_entries(new_results, due, n_results=F.col("n_new"))
        is_extended = F.col("plan") == "extend"
        start = F.struct(
            F.unix_micros("session_start").alias("received_us"),
            F.lit(None).cast("bigint").alias("seq"),
        )
        since = F.when(is_extended, F.col("since")).otherwise(start).alias("since")
        buffered = self._held_since(
            due.filter(F.col("n_new") < F.col("n_results")).select("task_id", since),
            new_results,
        )
        rewrite_stats = buffered.groupBy("task_id").agg(
            F.count("*").alias("n_redone"), F.sum(entry_bytes()).alias("cut_bytes")
        )
        with_stats = due.join(rewrite_stats, "task_id", "left").fillna(
            0, ["n_redone", "cut_bytes"]
        )
        n_entries = F.col("n_new") + F.col("n_redone")
        base_bytes = F.when(
            is_extended & (n_entries < F.col("n_results")),
            F.col("manifest_bytes") - F.col("cut_bytes"),
        )
        return get_entries(
            new_results.unionByName(buffered),
            with_stats,
            n_results=n_entries,
            base_bytes=base_bytes,
        )

    def _held_since(self, lower_bounds: DataFrame, template: DataFrame) -> DataFrame:
        """Return each given task's buffered results at or after its ``since`` bound (arrival time and ``seq``).

        A few old sessions would widen the scanned time range for all tasks, so the oldest are looked up by task ID.
        """
        oldest = (
            lower_bounds.select("task_id", "since.received_us")
            .orderBy("received_us")
            .limit(LONG_LISTS + 1)
            .collect()
        )
        predicate = isin_pushdown(
            "task_id", (task_id for task_id, _ in oldest[:LONG_LISTS])
        )
        if len(oldest) > LONG_LISTS:
            predicate |= F.col("received_us") >= oldest[-1].received_us
        earliest_us = oldest[0].received_us
        buffered = self.held.read(template, due_from=earliest_us + STATE_TTL_US).filter(
            predicate & (F.col("received_us") >= earliest_us)
        )
        matched = join_skewed(buffered, lower_bounds, "task_id").filter(
            F.struct("received_us", "seq") >= F.col("since")
        )
        return self.scratch.keep(matched.select(*template.columns))

    def _restored(self, new_results: DataFrame, due: DataFrame) -> DataFrame:
        """Reload manifest entries from the source, skipping sessions whose results are no longer all available."""
        source = (
            self.held.read(new_results).unionByName(new_results)
            if self.source is None
            else self.source
        )
        reloaded = self.scratch.keep(
            ops.results_in(
                source, due, announced=F.col("announced"), needed=F.col("n_results")
            )
        )
        counts = reloaded.groupBy("task_id").agg(F.count("*").alias("n_results"))
        return (
            join_skewed(reloaded, counts, "task_id")
            .filter("n_results >= needed")
            .drop("needed")
        )
