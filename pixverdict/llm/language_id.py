"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is scored by the
mean log frequency of its character n-grams, at the longest length with any match. Frequencies are stored as *gains*:
the margin over the penalty for a feature unseen in a language, in integer thousandths so that sums are exact.

The model tables cover the full training vocabulary. The most frequent words are broadcast, up to a fixed size limit,
and the rest are looked up with joins, so the limit does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixverdict.llm.rows import collect_languages, select_texts
from pixverdict.llm.words import tokenize_letters, lookup_indices, slice_text_batches
from pixverdict.operators.partitioning import compute_once, join_skewed
from pixverdict.runtime import get_setting, ship_package
from pixverdict.sources.scratch import Scratch, checkpoint, scratch_tables

UNKNOWN_LANGUAGE = "und"
NGRAM_LENGTHS = (4, 3, 2, 1)
GAIN_SCALE = 1000
# Smoothing: a feature unseen in a language counts as this fraction of one occurrence in the largest language.
UNSEEN_PSEUDOCOUNT = 0.1
# Broadcast limits: the maximum number of (word, language) pairs and the maximum word length in bytes.
BROADCAST_CELLS = 2_000_000
BROADCAST_WORD_BYTES = 48


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending word count, and persisted ``(feature, lang, n, gain)`` tables for words and n-grams."""

    languages: list[str]
    words: DataFrame
    grams: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LanguageModel:
        words, ngrams = (
            spark.read.parquet(f"{path}/{name}") for name in ("words", "grams")
        )
        word_counts = dict(collect_languages(words.groupBy("lang").agg(F.sum("n"))))
        return cls(
            sorted(word_counts, key=word_counts.get, reverse=True), words, ngrams
        )


def _char_ngrams(word_col: str, length: int) -> Column:
    """Extract the n-grams of a space-padded word. Unigrams are not padded, since a lone space is uninformative."""
    padded = (
        F.concat(F.lit(" "), word_col, F.lit(" ")) if length > 1 else F.col(word_col)
    )
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))."), 1)


def _with_gains(counts: DataFrame, kind: Column) -> DataFrame:
    """Add each feature's ``gain`` within its kind. The broadcast totals have only one row per language and kind."""
    counts = counts.withColumn("kind", kind)
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"))
    totals = totals.join(
        totals.groupBy("kind").agg(F.max("total").alias("largest")), "kind"
    )
    gain = F.round(
        GAIN_SCALE
        * F.log(F.col("n") / F.col("total") * F.col("largest") / UNSEEN_PSEUDOCOUNT)
    ).cast("long")
    return counts.join(F.broadcast(totals), ["kind", "lang"]).select(
        "feature", "lang", "n", gain.alias("gain")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = tokenize_letters(batch["text"])
        langs = batch["lang"].dictionary_encode()
        keys = langs.indices.to_numpy().astype(np.int64)[words.owners] << 32 | words.ids
        keys, counts = np.unique(keys, return_counts=True)
        lang_ids, word_ids = np.divmod(keys, 1 << 32)
        columns = [
            words.vocabulary.take(word_ids),
            langs.dictionary.take(lang_ids),
            counts,
        ]
        yield pa.record_batch(columns, ["feature", "lang", "n"])


def fit_language_model(docs: DataFrame, path: str) -> LanguageModel:
    """Fit word and n-gram frequencies on all ``(text, lang)`` rows and write them to the new directory ``path``.

    Rows with a null ``lang`` are ignored. A language is included in the model if it has at least one word.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return scratch.keep(
            counts.groupBy("feature", "lang").agg(F.sum("n").alias("n"))
        )

    with scratch_tables(spark) as scratch:
        labelled = select_texts(
            docs.filter(F.col("lang").isNotNull()), F.col("lang").cast("string")
        )
        word_counts = aggregate_counts(
            labelled.mapInArrow(_count_words, "feature string, lang string, n long")
        )
        collect_languages(word_counts.select("lang").distinct())
        all_ngrams = F.explode(
            F.concat(*(_char_ngrams("feature", length) for length in NGRAM_LENGTHS))
        )
        ngram_counts = aggregate_counts(
            word_counts.select(all_ngrams.alias("feature"), "lang", "n")
        )
        _with_gains(word_counts, F.col("feature").isNotNull()).write.parquet(
            f"{path}/words"
        )
        _with_gains(ngram_counts, F.length("feature")).write.parquet(f"{path}/grams")
    return LanguageModel.open(spark, path)


def _collect_frequent_words(model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Collect the words to broadcast and their per-language gains, with a trailing zero column for all other words."""
    budget = get_setting(
        model.words.sparkSession, "languageCells", BROADCAST_CELLS
    ) // max(len(model.languages), 1)
    short_words = model.words.filter(F.octet_length("feature") <= BROADCAST_WORD_BYTES)
    frequency_bucket = F.floor(F.log2("n"))
    min_bucket = None
    for bucket, n_entries in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (budget := budget - n_entries) >= 0:
            min_bucket = bucket
    frequent_words = short_words.filter(frequency_bucket >= F.lit(min_bucket)).select(
        "feature"
    )
    entries = (
        short_words.join(frequent_words, "feature", "left_semi")
        .select("feature", "lang", "gain")
        .toArrow()
    )
    words = entries["feature"].combine_chunks().dictionary_encode()
    gains = np.zeros((len(model.languages), len(words.dictionary) + 1), np.int32)
    lang_ids = lookup_indices(entries["lang"], pa.array(model.languages, pa.string()))
    gains[lang_ids, words.indices.to_numpy()] = entries["gain"].to_numpy()
    return words.dictionary, gains


def _score_frequent_words(
    docs: DataFrame, model: LanguageModel, scratch: Scratch
) -> DataFrame:
    """Return each row's ID (``number``), ``n_words``, per-language ``gains`` from frequent words, and ``other_words``."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, gains = broadcast_lookup.value
        for batch in slice_text_batches(batches):
            words, n_rows = tokenize_letters(batch["text"]), len(batch)
            indices = lookup_indices(words.vocabulary, frequent_words)[words.ids]
            sums = np.array(
                [
                    np.bincount(words.owners, lang_gains[indices], n_rows)
                    for lang_gains in gains
                ],
                np.int64,
            )
            unmatched = np.flatnonzero(indices < 0)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": pc.if_else(
                    pc.match_substring_regex(batch["text"], r"\pL"), words.lengths, 0
                ),
                "gains": pa.ListArray.from_arrays(
                    np.arange(n_rows + 1) * len(gains), sums.T.ravel()
                ),
                "other_words": pa.ListArray.from_arrays(
                    np.searchsorted(unmatched, words.bounds),
                    words.vocabulary.take(words.ids[unmatched]),
                ),
            }
            yield pa.record_batch(columns)

    texts = select_texts(docs, "doc_id")
    score_fields = StructType.fromDDL(
        "n_words long, gains array<long>, other_words array<string>"
    )
    scored = texts.mapInArrow(
        score_batches, StructType([texts.schema.toNullable()["doc_id"], *score_fields])
    )
    scored_with_ids = scratch.keep(
        scored.withColumn("number", F.monotonically_increasing_id())
    )
    broadcast_lookup.destroy()
    return scored_with_ids


def _backoff_gains(
    oov_words: DataFrame, model: LanguageModel, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield ``(word, lang, gain)`` for each n-gram length, longest first, for the words that are still unmatched."""
    # Key the n-grams by a surrogate ID, since the word itself may be as long as an entire document.
    oov_words = scratch.keep(
        oov_words.select("word", F.monotonically_increasing_id().alias("number"))
    )
    for length in NGRAM_LENGTHS:
        if oov_words.isEmpty():
            return
        ngrams = compute_once(oov_words, grams=_char_ngrams("word", length))
        ngrams = ngrams.select("number", F.size("grams").alias("n_grams"), "grams")
        ngrams = ngrams.select("number", "n_grams", F.explode("grams").alias("feature"))
        matched = join_skewed(
            ngrams, model.grams.filter(F.length("feature") == length), "feature"
        )
        mean_gains = scratch.keep(
            matched.groupBy("number", "lang").agg(
                F.expr("sum(gain) div max(n_grams) AS gain")
            )
        )
        yield oov_words.join(mean_gains, "number").drop("number")
        oov_words = scratch.keep(
            oov_words.join(
                mean_gains.select("number").distinct(), "number", "left_anti"
            )
        )


def compute_word_gains(
    words: DataFrame, model: LanguageModel, scratch: Scratch
) -> DataFrame:
    """Return ``(word, lang, gain)`` for each distinct ``word``. OOV words back off to their longest known n-grams."""
    vocabulary = model.words.select(F.col("feature").alias("word"), "lang", "gain")
    joined = scratch.keep(
        words.select("word").distinct().join(vocabulary, "word", "left")
    )
    is_oov = F.isnull("lang")
    estimates = _backoff_gains(joined.filter(is_oov), model, scratch)
    return reduce(DataFrame.unionByName, estimates, joined.filter(~is_oov))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    ``score`` is the predicted language's softmax probability, with gains divided by the square root of the word count.
    Ties, such as for text in an unknown script, go to the language with more training words. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Duplicate rows and rows with a null
    ID are preserved, other columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    languages = F.lit(model.languages).cast("array<string>")
    gain = F.col("gain")
    with scratch_tables(docs.sparkSession) as scratch:
        partial_scores = _score_frequent_words(docs, model, scratch)
        rare_words = partial_scores.select(
            "number", F.explode("other_words").alias("word")
        )
        grouped = join_skewed(
            rare_words, compute_word_gains(rare_words, model, scratch), "word"
        ).groupBy("number", "lang")
        gain_by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "gain")))
        rare_word_gains = (
            grouped.agg(F.sum(gain).alias("gain"))
            .groupBy("number")
            .agg(gain_by_lang.alias("more"))
        )
        gains = F.zip_with(
            "gains",
            languages,
            lambda lang_gain, lang: lang_gain + F.nvl(F.col("more")[lang], F.lit(0)),
        )
        totals = compute_once(
            partial_scores.drop("other_words").join(rare_word_gains, "number", "left"),
            gains=gains,
        )
        totals = compute_once(totals, gain=F.array_max("gains"))
        odds = F.transform(
            "gains",
            lambda lang_gain: F.exp(
                (lang_gain - gain) / GAIN_SCALE / F.sqrt("n_words")
            ),
        )
        has_prediction = (F.col("n_words") > 0) & gain.isNotNull()
        predicted_lang = languages[F.array_position("gains", gain) - 1]
        report = totals.select(
            "doc_id",
            F.when(has_prediction, predicted_lang)
            .otherwise(UNKNOWN_LANGUAGE)
            .alias("lang_pred"),
            F.when(
                has_prediction,
                1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x),
            )
            .otherwise(0.0)
            .alias("score"),
        )
        return checkpoint(report)
