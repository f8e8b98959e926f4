"""Collocation extraction: find the phrases in each language whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.llm.rows import select_texts
from pixverdict.llm.suffix_forest import find_frequent_phrases
from pixverdict.operators.partitioning import join_skewed, estimate_task_count
from pixverdict.sources.scratch import checkpoint, scratch_tables

MAX_WORDS, MIN_COUNT, TOP = 4, 30, 2000
# A phrase is treated as a fragment if a longer phrase accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 80
# The Dice coefficient is reported in millionths.
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Maximum number of salt buckets for the first pass of the per-language top-k.
MAX_SALT_BUCKETS = 512

_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


def _subphrase(start: Column | int, n_words: Column | int) -> Column:
    return F.array_join(F.slice("words", start, n_words), " ")


def _drop_fragments(candidates: DataFrame, max_words: int, percent: int) -> DataFrame:
    parts = [
        F.when(
            F.size("words") >= max(start + length - 1, length + 1),
            _subphrase(start, length),
        )
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    subphrases = candidates.select(
        "lang",
        F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *parts))),
        "a",
    )
    parent_counts = (
        subphrases.toDF(*_PHRASE_KEY_COLUMNS, "a")
        .groupBy(*_PHRASE_KEY_COLUMNS)
        .agg(F.max("a").alias("longer"))
    )
    is_fragment = 100 * F.col("longer").cast("decimal(20, 0)") >= percent * F.col(
        "a"
    ).cast("decimal(20, 0)")
    return (
        candidates.join(parent_counts, _PHRASE_KEY_COLUMNS, "left")
        .filter(F.col("longer").isNull() | ~is_fragment)
        .drop("longer")
    )


def _min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the ``score`` and the part counts ``l`` and ``r`` of its lowest-scoring split."""
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    for side, part in {
        "l": _subphrase(1, F.col("k")),
        "r": _subphrase(F.col("k") + 1, F.size("words")),
    }.items():
        splits = join_skewed(
            splits.withColumn("part", part),
            counts.toDF("lang", "part", side),
            ["lang", "part"],
        )
    score = F.expr(
        f"CAST(a AS DECIMAL(20, 0)) * {2 * SCORE_SCALE} div (CAST(l AS DECIMAL(20, 0)) + r)"
    )
    min_split = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return (
        splits.groupBy(*_PHRASE_KEY_COLUMNS, "a")
        .agg(min_split.alias("cut"))
        .select(*_PHRASE_KEY_COLUMNS, "a", "cut.*")
    )


def _top_phrases_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language.

    The data may be skewed towards one language, so phrases are ranked within salt buckets first. Only each bucket's
    top rows are shuffled to that language's single final task.
    """

    def take_top_k(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= top_k)

    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(min(estimate_task_count(scored), MAX_SALT_BUCKETS))
    )
    return take_top_k(take_top_k(scored, "lang", salt), "lang").withColumn(
        "rank", F.col("rank").cast("long")
    )


def rank_collocations(
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    top_k: int = TOP,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Build the ``find_collocations`` report from the output of ``find_frequent_phrases``."""
    phrases = counts.select(
        *_PHRASE_KEY_COLUMNS,
        F.col("occurrences").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    candidates = _drop_fragments(
        phrases.filter(F.col("phrase").contains(" ")), max_words, fragment_percent
    )
    totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("occurrences").alias("n")
    )
    ranked = _top_phrases_per_language(
        _min_score_splits(candidates, counts), top_k
    ).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top_k: int = TOP,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Return each language's ``top_k`` phrases of two to ``max_words`` words that occur at least ``min_count`` times.

    Phrases are lowercased (ASCII only) and never span punctuation or line breaks. ``a`` is the phrase count and ``n``
    is the language's total word count. ``score`` is the minimum Dice coefficient over all two-way splits, in integer
    millionths, and ``l`` and ``r`` are the counts of that split's left and right parts. Ties resolve to the first
    split. A phrase is dropped if a longer phrase containing it accounts for at least ``fragment_percent`` percent of
    its occurrences. ``rank`` orders by descending score, then descending ``a``, then the phrase's byte order.

    A null ``lang`` becomes ``und``, and null or empty texts have no words. A long text is counted in full by one task.
    Duplicate rows are each counted, IDs and other columns are ignored, and empty input produces empty output.
    """
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    with scratch_tables(docs.sparkSession) as scratch:
        counts = scratch.keep(
            find_frequent_phrases(select_texts(docs, lang), max_words, min_count)
        )
        return checkpoint(rank_collocations(counts, max_words, top_k, fragment_percent))
