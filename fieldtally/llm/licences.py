"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as a licence
family, licence text from no known family (``unknown``), or ordinary text. It is trained on noisy copies of the
templates embedded in paragraphs sampled from the corpus. Probabilities are calibrated by temperature scaling
(Guo, Pleiss, Sun and Weinberger, 2017), and each predicted family is verified against its templates.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    greatest,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.licence_notices import (
    ORDINARY_SENTENCES,
    TEMPLATES,
    UNKNOWN_LICENCE_FRAMES,
)
from fieldtally.llm.steps import bounded_sample

UNKNOWN = "unknown"
_ORDINARY = "ordinary"

# A newline ends a paragraph only after a sentence or before a blank line. Other newlines are line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"

# Sampled paragraphs matching these terms may be notices, so they are excluded from the negative examples.
_LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights\W+reserved|permission|redistribut|public\W+domain|proprietary"

_EXAMPLES_PER_FAMILY = 240


@dataclass(frozen=True)
class LicenceClassifier:
    """The fitted model, its ``classes`` in label order, and each template's word bigrams keyed by family."""

    classes: tuple[str, ...]
    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    temperature: float
    template_bigrams: Mapping[str, list[list[str]]]


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph_no", "paragraph"),
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add ``bigrams`` and ``ngrams`` columns. Numbers are ignored because a family covers all licence versions."""
    words = col("words")
    leading_words = F.slice(words, 1, greatest(size(words) - 1, lit(0)))
    normalized = replace(lower("paragraph"), lit("licenc"), lit("licens"))
    return (
        paragraphs.withColumn(
            "words", regexp_extract_all(normalized, lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        )
        .withColumn(
            "bigrams",
            transform(
                leading_words, lambda word, i: concat_ws(" ", word, words[i + 1])
            ),
        )
        .withColumn("ngrams", concat(words, "bigrams"))
    )


def _with_features(
    paragraphs: DataFrame, vocabulary: CountVectorizerModel
) -> DataFrame:
    """Add ``features``, L2-normalized over in-vocabulary n-grams only so long paragraphs do not dilute a notice."""
    vectorized = vocabulary.transform(_with_ngrams(paragraphs))
    return Normalizer(inputCol="present", outputCol="features").transform(vectorized)


def _generate_examples(
    templates: Mapping[str, Sequence[str]], negatives: Sequence[str], seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (class, paragraph) examples. Notices get random word drops and swaps, and usually surrounding text."""
    rng = random.Random(seed)
    filler_words = [word for text in negatives for word in text.split()[:20]]

    def add_noise(notice: str) -> str:
        retained_words = (word for word in notice.split() if rng.random() > 0.02)
        words = [
            rng.choice(filler_words) if rng.random() < 0.02 else word
            for word in retained_words
        ]
        prefix, suffix = (
            rng.choice(negatives) if rng.random() < 0.4 else "" for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    for family, notices in templates.items():
        for i in range(_EXAMPLES_PER_FAMILY):
            yield family, add_noise(notices[i % len(notices)])
    for _ in range(2 * _EXAMPLES_PER_FAMILY):
        yield UNKNOWN, add_noise(
            rng.choice(UNKNOWN_LICENCE_FRAMES).format(
                " ".join(rng.sample(filler_words, 2))
            )
        )
        yield _ORDINARY, add_noise(rng.choice(ORDINARY_SENTENCES))
        yield _ORDINARY, " ".join(rng.sample(filler_words, rng.randrange(4)))
    yield from ((_ORDINARY, text) for text in negatives)


def _examples_to_df(
    spark: SparkSession, examples: Sequence[tuple[str, str]]
) -> DataFrame:
    class_names, paragraphs = zip(*examples)
    # A dataset this small trains fastest with few partitions.
    return spark.createDataFrame(
        pa.table({"name": class_names, "paragraph": paragraphs})
    ).coalesce(2)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes the negative log-likelihood of the true labels."""

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        ).mean()

    return float(min(np.geomspace(0.1, 10, 101), key=log_loss))


def train_licence_classifier(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_size: int = 2_000,
    seed: int = 0,
) -> LicenceClassifier:
    """Train on each family's ``templates`` and up to ``sample_size`` ordinary paragraphs from ``docs``.

    Only paragraphs of up to 2,000 characters are sampled. A quarter of the examples are held out for calibration.
    """
    spark = docs.sparkSession
    classes = (_ORDINARY, UNKNOWN, *templates)
    sample = bounded_sample(
        _split_paragraphs(docs).filter(length("paragraph").between(1, 2_000)),
        sample_size,
    )
    negatives = sorted(
        row.paragraph
        for row in sample.filter(~col("paragraph").rlike(_LEGAL_WORDS)).collect()
    )

    notices = [
        (family, notice)
        for family, variants in templates.items()
        for notice in variants
    ]
    template_rows = _with_ngrams(_examples_to_df(spark, notices)).collect()
    template_ngrams = sorted({ngram for row in template_rows for ngram in row.ngrams})
    vocabulary = CountVectorizerModel.from_vocabulary(
        template_ngrams, "ngrams", "present", binary=True
    )

    examples = _examples_to_df(
        spark,
        list(_generate_examples(templates, [*negatives, *ORDINARY_SENTENCES], seed)),
    )
    examples = _with_features(examples, vocabulary).withColumn(
        "label", array_position(lit(list(classes)), col("name")) - 1
    )
    is_holdout = pmod(xxhash64("paragraph"), lit(4)) == 0
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    regression = estimator.fit(examples.filter(~is_holdout))
    logits, labels = zip(
        *regression.transform(examples.filter(is_holdout))
        .select(vector_to_array("rawPrediction"), "label")
        .collect()
    )
    bigrams = {
        family: [
            sorted(set(row.bigrams)) for row in template_rows if row.name == family
        ]
        for family in templates
    }
    temperature = _fit_temperature(np.array(logits), np.array(labels))
    return LicenceClassifier(classes, vocabulary, regression, temperature, bigrams)


def _template_match(
    classifier: LicenceClassifier, spark: SparkSession
) -> tuple[DataFrame, Column]:
    """Return the templates by family, and a column for the highest fraction of a template's bigrams in a paragraph."""
    data = {
        "family": list(classifier.template_bigrams),
        "templates": list(classifier.template_bigrams.values()),
    }
    match_ratios = transform(
        "templates", lambda t: try_divide(size(array_intersect("bigrams", t)), size(t))
    )
    return spark.createDataFrame(pa.table(data)), array_max(match_ratios)


def find_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    min_probability: float = 0.6,
    min_match: float = 0.6,
) -> DataFrame:
    """Return one row per paragraph whose probability of being a licence notice exceeds 0.5.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``family``, its calibrated ``probability``,
    ``template_match``, ``confirmed`` and ``paragraph``. If no family reaches ``min_probability``, the family is
    ``unknown`` and the probability is that of being any kind of notice. A family is confirmed if the paragraph
    contains at least a ``min_match`` fraction of the bigrams in one of its templates; ``unknown`` is never confirmed.

    Null and empty texts produce no rows, and duplicate input rows are not deduplicated. Paragraphs are never
    truncated. Each is assigned its most probable family, with ties broken by template order.
    """
    scored = classifier.regression.transform(
        _with_features(_split_paragraphs(docs), classifier.vocabulary)
    )
    odds = transform(
        vector_to_array("rawPrediction"),
        lambda logit: exp(logit / classifier.temperature),
    )
    total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    family_odds = F.slice("odds", 3, len(classifier.classes) - 2)
    max_odds = array_max(family_odds)
    notice_probability = 1 - col("odds")[0] / total_odds
    top_family = element_at(
        lit(list(classifier.classes[2:])),
        array_position(family_odds, max_odds).cast("int"),
    )
    is_known = max_odds / total_odds >= min_probability
    templates, match_ratio = _template_match(classifier, docs.sparkSession)
    return (
        # The explode blocks predicate pushdown, which would otherwise compute the features twice.
        scored.select(
            "doc_id",
            "paragraph_no",
            "paragraph",
            "bigrams",
            explode(array(odds)).alias("odds"),
        )
        .filter(notice_probability > 0.5)
        .withColumn("family", when(is_known, top_family).otherwise(UNKNOWN))
        .withColumn(
            "probability",
            when(is_known, max_odds / total_odds).otherwise(notice_probability),
        )
        # Safe to broadcast: the lookup table has one row per family.
        .join(broadcast(templates), "family", "left")
        .withColumn("template_match", coalesce(match_ratio, lit(0.0)))
        .withColumn(
            "confirmed",
            (col("family") != UNKNOWN) & (col("template_match") >= min_match),
        )
        .select(
            "doc_id",
            "paragraph_no",
            "family",
            "probability",
            "template_match",
            "confirmed",
            "paragraph",
        )
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus and return the licence notices found in all documents."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_licences(docs, train_licence_classifier(docs))
