"""Language identification using character language models, with calibrated rejection.

Spark counts the n-grams of all labelled texts. Each text is assigned the language whose model has the lowest
cross-entropy in bits per character. For rejection, each short segment is scored with its own best model, so that
a mix of known languages is not mistaken for an unknown one. Logistic regression maps that cross-entropy to the
probability that the text is in known languages. It is fitted on the 10% of labelled texts held out from the
counts. Scoring these texts normally gives the positive examples. Scoring them without their own language's
model, or reversed, gives negative examples that simulate an unknown language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    crc32,
    desc,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.kneser_ney import KneserNey, ngrams
from fieldtally.llm.steps import broadcast_model, store
from fieldtally.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Number of characters a task converts to n-grams at a time. Longer texts are chunked, not truncated.
_CHUNK_CHARS = 1_000_000

# Symbols per segment, roughly one sentence.
_SEGMENT_LENGTH = 64

# Matches keys, addresses and similar tokens: runs of visible ASCII characters containing a digit or an at sign.
_CODE_TOKEN_PATTERN = r"[!-~]*[0-9@][!-~]*"


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _iter_chunks(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield size-bounded batches of row indices and text chunks, skipping texts with no letters."""
    row_ids, chunks, num_chars = [], [], 0
    for row_id, text in enumerate(texts):
        if _has_letter(text):
            for start in range(0, len(text), _CHUNK_CHARS):
                row_ids.append(row_id)
                chunks.append(text[start : start + _CHUNK_CHARS])
                num_chars += len(chunks[-1])
                if num_chars >= _CHUNK_CHARS:
                    yield row_ids, chunks
                    row_ids, chunks, num_chars = [], [], 0
    if row_ids:
        yield row_ids, chunks


def _strip_code_tokens(texts: pa.Array) -> Iterator[str | None]:
    """Strip code tokens, which belong to no language, from each text unless that would leave no letters."""
    for original, stripped in zip(
        texts, pc.replace_substring_regex(texts, _CODE_TOKEN_PATTERN, " ")
    ):
        yield cleaned if _has_letter(cleaned := stripped.as_py()) else original.as_py()


def _calibration_features(
    excess_bits: np.ndarray, num_symbols: np.ndarray
) -> np.ndarray:
    """Build the calibration feature matrix. It includes length because the mean over a short text is noisy."""
    noise = np.sqrt(_SEGMENT_LENGTH / np.maximum(num_symbols, 1))
    return np.column_stack(
        [np.ones_like(noise), excess_bits, noise, excess_bits * noise]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class TextScores(NamedTuple):
    """Per-text best model index, bits per symbol under that model and under each segment's best, and symbol count."""

    model: np.ndarray
    bits: np.ndarray
    stretch_bits: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, each model's baseline bits per symbol, and the calibration coefficients."""

    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    usual_bits: np.ndarray
    curve: np.ndarray

    def read(self, texts: Iterable[str | None], model_mask: np.ndarray) -> TextScores:
        """Compute cross-entropies for ``texts``. ``model_mask`` marks the models (columns) each text (row) may use."""
        bits = np.zeros(model_mask.shape)
        best_segment_bits = np.zeros(len(model_mask))
        num_symbols = np.zeros(len(model_mask), np.int64)
        for row_ids, chunks in _iter_chunks(texts):
            grams, lengths = ngrams(chunks)
            codes, uniques = pd.factorize(grams)
            starts = [
                np.arange(end - length, end, _SEGMENT_LENGTH)
                for end, length in zip(np.cumsum(lengths), lengths)
            ]
            segment_row_ids, starts = np.repeat(
                row_ids, [len(offsets) for offsets in starts]
            ), np.concatenate(starts)
            segment_bits = np.column_stack(
                [np.add.reduceat(lm.bits(uniques)[codes], starts) for lm in self.models]
            )
            segment_bits[~model_mask[segment_row_ids]] = np.inf
            np.add.at(bits, segment_row_ids, segment_bits)
            np.add.at(best_segment_bits, segment_row_ids, segment_bits.min(axis=1))
            np.add.at(num_symbols, row_ids, lengths)
        divisor = np.maximum(num_symbols, 1)
        return TextScores(
            bits.argmin(axis=1),
            bits.min(axis=1) / divisor,
            best_segment_bits / divisor,
            num_symbols,
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``bits_per_char`` for each text."""
        if not self.models:
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_char": 0.0}]
                * len(texts)
            )
        scores = self.read(
            _strip_code_tokens(texts), np.ones((len(texts), len(self.models)), bool)
        )
        labels = np.where(
            scores.symbols > 0,
            np.array(self.languages, object)[scores.model],
            UNDETERMINED,
        )
        probs = _logistic(
            _calibration_features(
                scores.stretch_bits - self.usual_bits[scores.model], scores.symbols
            )
            @ self.curve
        )
        fields = [
            pa.array(labels, pa.string()),
            np.where(scores.symbols > 0, probs, 0.0),
            scores.bits,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_char"]
        )


def train_language_models(
    labelled: DataFrame, max_ngrams: int = 2_000_000
) -> LanguageModels:
    """Train and calibrate one model per language on the rows with non-null ``text`` and ``lang``.

    ``max_ngrams`` is split equally among the languages and bounds the size of the broadcast model. A language
    over its limit keeps its most frequent n-grams and backs off to lower orders for the rest.
    """
    labelled = labelled.select("text", "lang").dropna()
    is_held_out = pmod(xxhash64("text"), lit(10)) == 0
    lang_rows = (
        labelled.groupBy("lang")
        .agg(bool_and(is_held_out))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # If a language has so few texts that all would be held out, train on them instead.
    is_held_out &= ~col("lang").isin(
        [language for language, all_held_out in lang_rows if all_held_out]
    )

    with scratch_scope():
        counts = labelled.where(~is_held_out).mapInArrow(
            _count_ngrams, "lang string, gram long, count long"
        )
        counts = store(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        top_ngrams = (
            _select_top_ngrams(counts, max_ngrams // max(len(lang_rows), 1))
            .toArrow()
            .to_pandas()
        )
    models = {
        language: KneserNey.from_counts(
            group["gram"].to_numpy().view(np.uint64), group["count"].to_numpy()
        )
        for language, group in top_ngrams.groupby("lang")
    }
    uncalibrated = LanguageModels(
        tuple(models), tuple(models.values()), np.zeros(len(models)), np.zeros(4)
    )
    return _calibrate(
        uncalibrated, labelled.where(is_held_out & col("lang").isin(list(models)))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, chunks in _iter_chunks(
                _strip_code_tokens(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
            ):
                grams, counts = np.unique(ngrams(chunks)[0], return_counts=True)
                columns = {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams.view(np.int64),
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _select_top_ngrams(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Keep up to ``max_per_language`` most frequent n-grams per language, using a histogram cutoff to avoid a sort."""
    binned = counts.withColumn(
        "level", floor(log2("count") * 4) * 64 + pmod(xxhash64("gram"), lit(64))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("level"))
    )
    histogram = binned.groupBy("lang", "level").count()
    top_bins = histogram.withColumn("kept", cumulative_count).where(
        col("kept") <= max_per_language
    )
    # Small enough to broadcast: one row per language.
    cutoffs = broadcast(top_bins.groupBy("lang").agg(F.min("level").alias("cut")))
    return (
        binned.join(cutoffs, "lang")
        .where("level >= cut")
        .select("lang", "gram", "count")
    )


def _calibrate(models: LanguageModels, held_out_df: DataFrame) -> LanguageModels:
    """Fit the calibration curve on a histogram of all held-out scores, whose size is independent of the row count."""
    models_broadcast = broadcast_model(held_out_df.sparkSession, models)

    def score_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_models = models_broadcast.value
        for batch in batches:
            label_mask = np.array(batch["lang"].to_pylist(), object)[
                :, None
            ] == np.array(local_models.languages, object)
            texts, full_mask = batch["text"], np.ones_like(label_mask)
            for is_positive, scores in (
                (True, local_models.read(_strip_code_tokens(texts), full_mask)),
                (False, local_models.read(_strip_code_tokens(texts), ~label_mask)),
                (
                    False,
                    local_models.read(
                        (text[::-1] for text in _strip_code_tokens(texts)), full_mask
                    ),
                ),
            ):
                columns = {
                    "model": scores.model,
                    "bits": scores.stretch_bits,
                    "symbols": scores.symbols,
                }
                examples = pa.record_batch(
                    {**columns, "genuine": np.full(len(batch), is_positive)}
                )
                yield examples.filter(
                    (scores.symbols > 0) & np.isfinite(scores.stretch_bits)
                )

    bins = (
        F.round("bits", 1).alias("bits"),
        F.pow(2, F.round(log2("symbols"))).alias("symbols"),
    )
    scored_df = held_out_df.mapInArrow(
        score_examples, "model long, bits double, symbols long, genuine boolean"
    )
    histogram = scored_df.groupBy("model", "genuine", *bins).count().toArrow()
    if not len(histogram):
        return models
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    model_idx, is_positive, bits, num_symbols, counts = (
        column.to_numpy() for column in histogram.columns
    )

    # Smooth each language with one pseudo-observation of the global mean, which also covers languages with no examples.
    weights = counts * is_positive
    num_langs = len(models.languages)
    prior = np.average(bits, weights=weights)
    baseline = (np.bincount(model_idx, weights * bits, num_langs) + prior) / (
        np.bincount(model_idx, weights, num_langs) + 1
    )
    return replace(
        models,
        usual_bits=baseline,
        curve=_fit_calibration_curve(
            _calibration_features(bits - baseline[model_idx], num_symbols),
            is_positive,
            counts,
        ),
    )


def _fit_calibration_curve(
    features: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method, with balanced class weights."""
    weights = counts * np.where(
        is_positive, 1, counts[is_positive].sum() / counts[~is_positive].sum()
    )
    coefs = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _logistic(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 0.1 * np.eye(len(coefs))
        coefs += np.linalg.solve(
            hessian, features.T @ (weights * (is_positive - probs)) - 0.1 * coefs
        )
    return coefs


def detect_language(
    spark: SparkSession, text: Column, models: LanguageModels, min_score: float = 0.5
) -> Column:
    """Return a struct column of ``lang_pred``, its probability ``score``, ``bits_per_char`` and ``rejected``.

    A text is rejected if its score is below ``min_score``; ``lang_pred`` still holds the closest language,
    with ties broken alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if no models were trained. If there was no calibration data, all other texts score 0.5.
    Texts are never truncated, and each row is scored independently.
    """
    models_broadcast = broadcast_model(spark, models)

    @arrow_udf("lang_pred string, score double, bits_per_char double")
    def identify(texts: pa.Array) -> pa.Array:
        return models_broadcast.value.identify(texts)

    prediction = identify(text)
    return prediction.withField("rejected", prediction["score"] < min_score)


def drop_unknown_languages(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``detect_language`` rejects, leaving the rest unchanged."""
    return docs.where(
        ~detect_language(docs.sparkSession, col("text"), models, min_score)["rejected"]
    )


def drop_language_outliers(
    docs: DataFrame, min_score: float = 0.5, min_split_rows: int = 20
) -> DataFrame:
    """Keep the rows whose text matches one of the languages in the corpus's own ``lang`` column.

    A model memorizes noise in its training data, so each of two folds is scored by models trained on the other.
    Languages with fewer than ``min_split_rows`` rows are too small to split and are included in both training sets.
    """
    counts = docs.select("lang").dropna().groupBy("lang").count()
    rare_langs = [
        row.lang
        for row in counts.where(col("count") < min_split_rows)
        .limit(MAX_LANGUAGES)
        .collect()
    ]
    in_first_fold = xxhash64(lit("half"), "text") < 0
    first_fold, second_fold = (
        drop_unknown_languages(
            docs.where(in_fold),
            train_language_models(docs.where(~in_fold | col("lang").isin(rare_langs))),
            min_score,
        )
        for in_fold in (in_first_fold, ~in_first_fold)
    )
    return first_fold.union(second_fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% marked ``held_out`` are excluded from training to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    language = detect_language(
        spark, col("text"), train_language_models(docs.where(~is_held_out))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")
