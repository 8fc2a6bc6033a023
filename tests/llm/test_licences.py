import random

import pytest

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.licences import find_licences, train_licence_classifier
from tests.llm.support import TEXT_SCHEMA, table, with_clashes, words
from tests.support import read_table_rows

# Synthetic licence notices, none of which appears in the training templates.
REWORDED_LICENCES = {
    "Copyright 2021 Someone. This tool is licenced under the Apache Licence (version 2).": "Apache",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this library and\n"
    "# associated documentation files, to deal in the library without restriction": "MIT",
    "Widget is free software: you may redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 2 or later.": "GPL",
    "The bindings are licensed under the GNU Lesser General Public License v3.": "LGPL",
    "OUR SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photo by a visitor, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "These notes are licensed under CC BY 2.5": "CC-BY",
    "This article is licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "(c) 1999 A Company Ltd, all rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def classifier(session, sample_dir):
    return train_licence_classifier(read_corpus(session, sample_dir, "documents"))


def scanned(session, classifier, docs):
    matches = find_licences(
        with_clashes(table(session, TEXT_SCHEMA, docs)), classifier
    ).collect()
    assert all(0.5 <= row.probability <= 1 for row in matches)
    return sorted(
        ((row.doc_id, row.paragraph_no, row.family, row.confirmed) for row in matches),
        key=str,
    )


def test_confirms_all_sample_notices_without_false_positives(
    session, sample_dir, classifier
):
    family_by_keyword = {"apache": "Apache", "mit license": "MIT", "gnu general": "GPL"}
    family_by_keyword |= {"by-nc": "CC-BY-NC", "reserved": "Proprietary"}
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for keyword, family in family_by_keyword.items()
        if keyword in text
    }
    matches = (
        find_licences(read_corpus(session, sample_dir, "documents"), classifier)
        .filter("confirmed")
        .collect()
    )
    assert expected and expected <= {(row.doc_id, row.family) for row in matches}
    assert all(
        "licens" in row.paragraph.lower() or "reserved" in row.paragraph.lower()
        for row in matches
    )


def test_classifies_reworded_notices_by_family(session, classifier):
    expected = [
        (doc_id, 0, family, True)
        for doc_id, family in enumerate(REWORDED_LICENCES.values())
    ]
    assert scanned(session, classifier, enumerate(REWORDED_LICENCES)) == expected


def test_reports_unknown_licences_and_ignores_ordinary_text(session, classifier):
    texts = [
        "Licensed under the Zebra Community License.",
        "She studied at MIT for a year.",
        "We reserved a table.",
    ]
    assert scanned(session, classifier, enumerate(texts)) == [(0, 0, "unknown", False)]


def test_handles_edge_case_rows(session, classifier):
    long_text = (
        " ".join(words(random.Random(0), 100_000)) + " Released under the MIT License."
    )
    two_notices = "Intro.\nAll rights reserved.\nLicensed under the ISC License."
    docs = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (5, two_notices),
        (5, two_notices),
        (None, "All rights reserved."),
    ]
    expected = [(5, 1, "Proprietary", True), (5, 2, "ISC", True)] * 2
    expected += [(4, 0, "MIT", True), (None, 0, "Proprietary", True)]
    assert scanned(session, classifier, docs) == sorted(expected, key=str)


def test_empty_table(session):
    template_only_classifier = train_licence_classifier(table(session, TEXT_SCHEMA, []))
    assert scanned(session, template_only_classifier, []) == []
    assert scanned(
        session, template_only_classifier, [(1, "Released under the MIT License.")]
    ) == [(1, 0, "MIT", True)]
