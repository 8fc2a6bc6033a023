import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.kneser_ney import KneserNey, ngrams
from fieldtally.llm.language_id import (
    document_languages,
    drop_unknown_languages,
    detect_language,
    train_language_models,
)
from tests.llm.support import TEXT_SCHEMA, table, with_clashes, words
from tests.support import read_table_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def without_german(session, sample_dir):
    return train_language_models(
        read_corpus(session, sample_dir, "documents").filter(
            "lang != 'de' AND doc_id % 2 = 0"
        )
    )


def identify_languages(session, models, texts):
    docs = table(session, TEXT_SCHEMA, enumerate(texts))
    return [
        row[1]
        for row in sorted(
            docs.select(
                "doc_id", detect_language(session, col("text"), models)
            ).collect()
        )
    ]


def reference_probability(counts, gram):
    if not gram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_kneser_ney_matches_reference_formula_and_sums_to_one():
    def to_char_ngrams(text):
        return [f"^^ {text} "[start : start + 4] for start in range(len(text) + 1)]

    training_texts = ["the cat sat on the mat", "that hat", "a"]
    model = KneserNey.from_counts(
        *np.unique(ngrams(training_texts)[0], return_counts=True)
    )
    counts = Counter(gram for text in training_texts for gram in to_char_ngrams(text))
    grams, _ = ngrams(["The  hat, 42 zats!"])
    expected = [
        -math.log2(reference_probability(counts, gram))
        for gram in to_char_ngrams("the hat zats")
    ]
    assert model.bits(grams) == pytest.approx(expected, rel=1e-5)

    all_continuations = grams[3] & np.uint64(2**48 - 1) | np.arange(
        2**16, dtype=np.uint64
    ) << np.uint64(48)
    assert (2.0 ** -model.bits(all_continuations)).sum() == pytest.approx(1, rel=1e-5)


def test_held_out_accuracy(session, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = document_languages(session, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        >= 0.98
    )


def test_drops_unknown_language_and_keeps_known_languages(
    session, sample_dir, without_german
):
    held_out_docs = with_clashes(
        read_corpus(session, sample_dir, "documents").filter("doc_id % 2 = 1")
    )
    filtered_docs = drop_unknown_languages(held_out_docs, without_german)
    before, after = (
        Counter(row.lang == "de" for row in docs.collect())
        for docs in (held_out_docs, filtered_docs)
    )
    assert filtered_docs.columns == held_out_docs.columns
    assert after[True] <= 0.02 * before[True]
    assert after[False] >= 0.99 * before[False]


def test_accepts_texts_mixing_two_known_languages(session, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    english, spanish = (
        [row["text"][:800] for row in rows if row["lang"] == lang]
        for lang in ("en", "es")
    )
    mixed = [f"{en_text} {es_text}" for en_text, es_text in zip(english, spanish)]
    labelled = [(row["text"], row["lang"]) for row in rows] + [
        (text, "en") for text in mixed[:30]
    ]
    models = train_language_models(table(session, LABELLED_SCHEMA, labelled))
    assert not any(
        row.rejected for row in identify_languages(session, models, mixed[30:])
    )


def test_ignores_credentials_and_email_addresses_in_short_text(
    session, sample_dir, without_german
):
    english = next(
        row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if row["lang"] == "en"
    )
    sentence = " ".join(english.split()[:8])
    # These credentials and addresses are synthetic test data.
    identifiers = [
        "key=0fbc9dfe1cbbdf7e",
        "QXZV7KWPJ4GDKZLV",
        "zqxv.kw@mail.example.com",
    ]
    texts = [
        sentence,
        *(f"{sentence} {identifier}" for identifier in identifiers),
        identifiers[0],
    ]
    baseline, *with_identifiers, identifier_only = identify_languages(
        session, without_german, texts
    )
    assert not baseline.rejected and with_identifiers == [baseline] * len(identifiers)
    assert (
        identifier_only.rejected
        and identifier_only.lang_pred in without_german.languages
    )


def test_handles_edge_case_texts(session, sample_dir, without_german):
    text_by_lang = {
        row["lang"]: row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if len(row["text"]) > 2_000
    }
    mostly_french = (text_by_lang["en"] * 600)[:1_100_000] + (
        text_by_lang["fr"] * 2_000
    )[:3_500_000]
    noise = " ".join(words(random.Random(0), 80))
    texts = [None, "", "12 + 3!", "\N{COMBINING ACUTE ACCENT}"]
    texts += [mostly_french, text_by_lang["es"], text_by_lang["es"], noise, "слово 𐐀"]
    *non_alphabetic, french, spanish, spanish_duplicate, random_letters, cyrillic = (
        identify_languages(session, without_german, texts)
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in non_alphabetic} == {
        ("und", 0.0, True)
    }
    assert french.lang_pred == "fr"
    assert spanish == spanish_duplicate and (spanish.lang_pred, spanish.rejected) == (
        "es",
        False,
    )
    assert all(
        row.rejected and row.lang_pred in without_german.languages
        for row in (random_letters, cyrillic)
    )


def test_handles_empty_or_minimal_training_data(session):
    empty_models = train_language_models(
        table(session, LABELLED_SCHEMA, [(None, "en"), ("text", None), ("123", "fr")])
    )
    assert [
        row.lang_pred for row in identify_languages(session, empty_models, ["text"])
    ] == ["und"]
    assert (
        identify_languages(
            session, train_language_models(table(session, LABELLED_SCHEMA, [])), []
        )
        == []
    )

    tied_models = train_language_models(
        table(session, LABELLED_SCHEMA, [("same words", "yy"), ("same words", "xx")])
    )
    [prediction] = identify_languages(session, tied_models, ["same"])
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "xx",
        0.5,
        False,
    )


def test_model_size_is_bounded(session, sample_dir):
    models = train_language_models(
        read_corpus(session, sample_dir, "documents"), max_ngrams=2_000
    )
    assert all(400 < len(model.orders[-1][0].hashes) <= 500 for model in models.models)
