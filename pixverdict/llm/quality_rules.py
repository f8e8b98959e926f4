"""Quality rules in built-in Spark expressions: length, repetition, and divergence from per-language distributions.

Each document is reduced to a compact single-row profile, and the profiles are aggregated into one reference per
language. A document must be close to one of the references, measured by the Jensen-Shannon distance on two histograms:
character classes and the language's most common words.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions.columns import let
from pixverdict.llm.rows import collect_languages, select_texts
from pixverdict.llm.words import SPACED_WORD, find_words
from pixverdict.operators.partitioning import compute_once
from pixverdict.sources.scratch import stored

SYMBOL_PATTERN = r"[#*$%&|<>]"
# The character classes are these patterns, plus ASCII whitespace and a catch-all class.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"¿¡…、。，\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
)
N_CHAR_CLASSES = len(RARE_CHAR_CLASSES) + 3
# Listed explicitly because Java regex matches a character list with one table lookup but checks ranges sequentially.
_COMMON_CHARS = string.ascii_lowercase + string.whitespace
# Wide enough for any array index.
_POSITION_BITS = 31
UNKNOWN_LANGUAGE = "und"
# A histogram of n samples over k bins diverges from its source distribution by about (k - 1) / (8 n ln 2) bits.
NOISE_PER_BIN = 1 / (8 * math.log(2))
# The ISO 639 code for multiple languages.
POOLED_LANGUAGES = "mul"


@dataclass(frozen=True)
class QualityRules:
    # Base rules: reject documents with too few words or too high a percentage of words in repeated windows.
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    # Maximum distances from the nearest reference, before adding a sampling noise allowance for short texts.
    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    common_words: int = 20
    # Minimum sample sizes for applying the common-word test and for building a language reference.
    min_words_for_word_test: int = 50
    min_reference_documents: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common ``words``. The last word bin covers all others."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def js_distance(counts: Column, total: Column, distribution: Column) -> Column:
    """Compute the Jensen-Shannon distance (0 to 1) between a histogram that sums to ``total`` and a distribution."""

    def overlap(p: Column, q: Column) -> Column:
        return F.when(p * q > 0, p * F.log1p(q / p) + q * F.log1p(p / q)).otherwise(0.0)

    total_overlap = _array_sum(
        F.zip_with(
            F.transform(counts, lambda count: count / total), distribution, overlap
        )
    )
    return F.sqrt(F.greatest(1 - total_overlap / math.log(4), F.lit(0.0)))


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window so that equal windows get equal hashes. Each pass doubles the words a hash covers."""

    def combine_at_stride(hashes: Column, stride: int) -> Column:
        def mix_hashes(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(F.shiftleft(right, 4 * stride % 29))

        return let(
            hashes,
            lambda values: F.zip_with(
                values, F.slice(values, stride + 1, F.size(values)), mix_hashes
            ),
        )

    strides = (1 << level for level in range(width.bit_length() - 1))
    return F.slice(
        reduce(combine_at_stride, strides, F.transform(words, F.crc32)),
        1,
        F.size(words) - width + 1,
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries whose ``key`` occurs more than once. Entries must sort primarily by that key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), select_duplicates)


def count_words_in_repeated_windows(words: Column, width: int) -> Column:
    """Count the words covered by any window of ``width`` words that occurs more than once.

    Hashes only rule out unique windows, which are the majority. The remaining candidates are compared by their words.
    """

    def extract_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, width), " ").alias("text"),
            start.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        # Pack each hash and its position into one long, since longs sort several times faster than structs.
        packed = F.transform(
            hashes,
            lambda window_hash, start: F.shiftleft(
                window_hash, _POSITION_BITS
            ).bitwiseOR(start),
        )
        candidates = _find_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, _POSITION_BITS)
        )
        repeated = _find_duplicate_entries(
            F.transform(candidates, extract_window), lambda entry: entry["text"]
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            let(F.sort_array(repeated["at"]), count_covered_words)
        )

    return (
        F.when(
            F.size(words) > width,
            let(_window_hashes(words, width), count_repeated_words),
        )
        .otherwise(0)
        .cast("long")
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct array value to its count."""

    def count_runs(sorted_values: Column) -> Column:
        ends = F.transform(
            sorted_values,
            lambda value, i: F.when(
                ~value.eqNullSafe(F.get(sorted_values, i + 1)), i + 1
            ),
        )

        def build_entries(ends: Column) -> Column:
            starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.struct(sorted_values[start], end - start),
            )

        return F.map_from_entries(let(F.array_compact(ends), build_entries))

    return let(F.sort_array(values), count_runs)


def _language() -> Column:
    return F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def common_words(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, list[str]]:
    """Return each language's top alphabetic words by document frequency, without normalising their spelling."""
    doc_words = select_texts(docs, _language()).select(
        "lang", F.explode(F.array_distinct(find_words("text"))).alias("word")
    )
    # Inside the aggregate, the regex runs once per distinct word. As a filter, it would run once per occurrence.
    doc_frequency = F.when(F.col("word").rlike(r"\A[\pL\pM]{1,30}\z"), F.count("*"))
    is_candidate = F.ascii(F.right("word", F.lit(1))) >= ord("A")
    counts = (
        doc_words.filter(is_candidate)
        .groupBy("lang", "word")
        .agg(doc_frequency.alias("count"))
        .dropna()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("place", rank).filter(
        F.col("place") <= rules.common_words
    )
    return dict(
        collect_languages(
            top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word")))
        )
    )


def profile_documents(
    docs: DataFrame, vocabulary: set[str], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute per-row counts, ``base_failed``, and histograms of characters (``classes``) and ``vocabulary`` (``tally``)."""

    # Compute all word statistics in one expression, since a word array column would be copied from row to row.
    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            count_words_in_repeated_windows(words, rules.window_words).alias(
                "n_repeat_words"
            ),
            _value_counts(
                F.filter(words, lambda word: word.isin(sorted(vocabulary)))
            ).alias("tally"),
        )

    text, rare_chars, n_words, word_chars = map(
        F.col, ("text", "rare", "n_words", "word_chars")
    )
    text_stats = compute_once(
        select_texts(docs, "doc_id", _language()),
        n_chars=F.length(text).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        words=let(find_words(text), compute_word_stats),
        rare=F.regexp_replace(
            F.regexp_replace(text, f"[{_COMMON_CHARS}]+", ""), f"[{PLAIN_LETTERS}]+", ""
        ),
    )
    with_char_counts = compute_once(
        text_stats.select(
            "doc_id", "lang", "n_chars", "n_dup_lines", "words.*", "rare"
        ),
        n_symbols=F.regexp_count(rare_chars, F.lit(SYMBOL_PATTERN)).cast("long"),
        classes=F.array(
            [
                F.length(F.regexp_replace(rare_chars, f"[^{char_class}]+", ""))
                for char_class in RARE_CHAR_CLASSES
            ]
        ),
    )
    n_plain_letters = word_chars - F.length(rare_chars)
    n_whitespace = F.col("n_chars") - word_chars
    remaining_class_counts = F.array(
        n_plain_letters,
        n_whitespace,
        F.length(rare_chars) - _array_sum(F.col("classes")),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    derived_columns = {
        "classes": F.concat("classes", remaining_class_counts),
        "base_failed": (n_words < rules.min_words) | too_repetitive,
    }
    return with_char_counts.withColumns(derived_columns).drop("rare")


def build_language_references(
    profiles: DataFrame,
    words_by_lang: dict[str, list[str]],
    rules: QualityRules = QualityRules(),
) -> list[LanguageReference]:
    """Build each language's reference distributions from its documents that pass the base rules.

    Class shares are exact medians, to four decimal places, so they are robust to a large minority of low-quality
    documents. If no language has enough documents, all are pooled into one reference so that small corpora can still
    be evaluated.
    """
    valid_profiles = profiles.filter(~F.col("base_failed") & (F.col("n_words") > 0))
    medians = F.array(
        [
            F.median(F.round(F.col("classes")[k] / F.col("n_chars"), 4))
            for k in range(N_CHAR_CLASSES)
        ]
    )
    totals = collect_languages(
        valid_profiles.groupBy("lang").agg(F.count("*"), F.sum("n_words"), medians)
    )
    word_totals = (
        valid_profiles.select("lang", F.explode("tally").alias("word", "n"))
        .groupBy("lang", "word")
        .agg(F.sum("n"))
    )
    lang_words = F.from_json(
        F.lit(json.dumps(words_by_lang)), "map<string,array<string>>"
    )[F.col("lang")]
    word_counts = {
        (lang, word): n
        for lang, word, n in word_totals.filter(
            F.array_contains(lang_words, F.col("word"))
        ).collect()
    }
    references = []
    for lang, n_documents, n_words, class_shares in totals:
        if n_documents >= rules.min_reference_documents and sum(class_shares):
            counts = [
                word_counts.get((lang, word), 0) for word in words_by_lang.get(lang, [])
            ]
            word_shares = [
                count / n_words for count in (*counts, n_words - sum(counts))
            ]
            references.append(
                LanguageReference(
                    lang,
                    [x / sum(class_shares) for x in class_shares],
                    words_by_lang.get(lang, []),
                    word_shares,
                )
            )
    if references or not totals or rules.min_reference_documents <= 1:
        return references
    pooled_counts = sum(
        (Counter({word: n}) for (_, word), n in sorted(word_counts.items())), Counter()
    )
    pooled_words = {
        POOLED_LANGUAGES: sorted(
            word for word, _ in pooled_counts.most_common(rules.common_words)
        )
    }
    pooled_profiles = profiles.withColumn("lang", F.lit(POOLED_LANGUAGES))
    return build_language_references(
        pooled_profiles, pooled_words, replace(rules, min_reference_documents=1)
    )


def evaluate_profiles(
    profiles: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Replace the histograms with the nearest ``reference``, both distances to it and the ``kept`` flag."""
    n_words = F.col("n_words")

    def compare_to_reference(reference: Column) -> Column:
        counts = F.transform(
            reference["words"],
            lambda word: F.nvl(F.col("tally")[word], F.lit(0)).cast("double"),
        )
        histogram = let(
            counts, lambda common: F.array_append(common, n_words - _array_sum(common))
        )
        distances = F.array(
            js_distance(F.col("classes"), F.col("n_chars"), reference["class_shares"]),
            js_distance(histogram, n_words, reference["word_shares"]),
        )
        lang = reference["lang"].alias("lang")
        return let(
            distances,
            lambda values: F.struct(
                _array_sum(values), lang, values.alias("distances")
            ),
        )

    def exceeds_threshold(distance_col: str, threshold: float, n_bins: int) -> Column:
        noise = F.try_divide(F.lit(NOISE_PER_BIN * (n_bins - 1)), n_words)
        return F.nvl(F.col(distance_col) ** 2 > threshold**2 + noise, F.lit(False))

    ddl = "array<struct<lang:string, class_shares:array<double>, words:array<string>, word_shares:array<double>>>"
    reference_array = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])), ddl
    )
    matched = compute_once(
        profiles,
        nearest=F.when(
            n_words > 0, F.array_min(F.transform(reference_array, compare_to_reference))
        ),
    )
    with_distances = matched.withColumns(
        {
            "reference": F.col("nearest.lang"),
            "character_distance": F.col("nearest.distances")[0],
            "word_distance": F.when(
                n_words >= rules.min_words_for_word_test, F.col("nearest.distances")[1]
            ),
        }
    )
    is_char_outlier = exceeds_threshold(
        "character_distance", rules.max_character_distance, N_CHAR_CLASSES
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1
    )
    passes_rules = ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    return with_distances.withColumn("kept", passes_rules).drop(
        "lang", "n_chars", "tally", "classes", "nearest"
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each ``(doc_id, text, lang)`` row against language references built from the whole input.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words``, ``base_failed``, ``reference``, both distances and ``kept``.

    ``lang`` is only used to group documents into references, with null treated as ``und``. Each document is compared
    with the nearest reference (ties broken by name), so a wrong language label does not penalise it. Null or empty
    text has zero counts and fails the base rules. A distance is null when its minimum sample size is not met, and never
    causes a rejection. Duplicate rows and rows with a null id are preserved, long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    words_by_lang = common_words(docs, rules)
    profiles = stored(
        profile_documents(
            docs,
            {word for lang_words in words_by_lang.values() for word in lang_words},
            rules,
        )
    )
    return evaluate_profiles(
        profiles, build_language_references(profiles, words_by_lang, rules), rules
    )
