"""Detect training documents that overlap with a benchmark, to keep evaluation data out of the training set."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.columns import let
from pixverdict.llm.positional_index import PositionalIndex
from pixverdict.llm.rows import pack_rows_with_key, row_key, sanitize_text
from pixverdict.llm.words import PLAIN_WORD, find_words
from pixverdict.operators.partitioning import join_skewed
from pixverdict.sources.scratch import checkpoint, scratch_tables, stored

WINDOW_WORDS = 10


def extract_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each ``item_id`` (as a string) with each ``window``-word ``phrase``. A shorter item yields one phrase."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.when(
            F.size(words) > 0,
            F.transform(
                starts, lambda pos: F.array_join(F.slice(words, pos, window), " ")
            ),
        )

    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    phrase = F.explode(let(find_words(lowercased, PLAIN_WORD), build_ngrams))
    return benchmark.select(
        F.col("item_id").cast("string"), phrase.alias("phrase")
    ).distinct()


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def make_state(n_covered: Column, max_end: Column) -> Column:
        return F.struct(
            n_covered.cast("long").alias("n"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["n"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "n"
    ]


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``items`` for each indexed row.

    ``n_hit`` counts the words covered by a match of any benchmark window, and ``items`` lists the ids of the matching
    items, sorted as strings. ``slop`` allows up to that many inserted words within a match.
    Items without words match nothing. Items with a null id count towards ``n_hit`` but are not listed, and duplicate
    ids are listed once.
    """
    with scratch_tables(benchmark.sparkSession) as scratch:
        windows = scratch.keep(extract_benchmark_windows(benchmark, window))
        matches = index.find(windows, scratch, slop)
        hits = matches.groupBy("number").agg(
            _count_covered_positions(F.collect_list(F.struct("start", "end"))).alias(
                "n_hit"
            )
        )
        item_matches = join_skewed(
            matches.select("number", "phrase").distinct(), windows, "phrase"
        )
        items = item_matches.groupBy("number").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        report = (
            index.documents().join(hits, "number", "left").join(items, "number", "left")
        )
        filled_columns = {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "items": F.coalesce("items", F.array()),
        }
        return checkpoint(report.withColumns(filled_columns).drop("number"))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search_benchmark`` against it.

    Null or empty texts have no words and no hits. Duplicate rows and rows with a null id each get their own output row,
    and matches never span documents. Very long texts are indexed in full, within one segment. An empty ``docs`` yields
    no rows, and an empty benchmark yields no hits.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        return search_benchmark(
            PositionalIndex.build(docs, f"{scratch.folder}/index"),
            benchmark,
            window,
            slop,
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns.

    Clean rows and their duplicates are kept, even if a contaminated row shares their id. Null and empty texts are clean.
    """
    report = measure_contamination(
        docs.select(row_key().alias("doc_id"), "text"), benchmark, window, slop
    )
    contaminated_keys = stored(
        report.filter(F.col("n_hit") > 0)
        .select(F.col("doc_id").alias("key"))
        .distinct()
    )
    return join_skewed(
        pack_rows_with_key(docs), contaminated_keys, "key", "left_anti"
    ).select("row.*")
