"""All credentials in this module are fake test data."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import col, lit

from fieldtally.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    find_secrets,
    train_secret_forest,
)
from tests.llm.support import PlanRecorder, table, with_clashes, words

FILE_SCHEMA = "doc_id long, text string, file string"
FAKE_SECRET = "q7Zt0VbN3kLx9RwA2mYc8HdJ"


def make_snippets(seed, count):
    """Yield snippets with secrets at even IDs and hard negatives at odd IDs.

    Each type of negative differs from a secret in a single feature group.
    """
    rng = random.Random(seed)
    for doc_id in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        name = rng.choice(["token", "api_key", "password"])
        file_path = rng.choice(["src/app.py", "prod.env", None])
        if doc_id % 8 == 1:
            name = rng.choice(["checksum", "request_id"])
        elif doc_id % 8 == 3:
            file_path = "tests/test_app.py"
        elif doc_id % 8 == 5:
            value = "".join(word.title() for word in rng.sample(DICTIONARY, 5))
        elif doc_id % 8 == 7:
            value = "x" * len(value)
        yield doc_id, f'{" ".join(words(rng, 3))} {name} = "{value}" {words(rng, 1)[0]}', file_path


@pytest.fixture(scope="module")
def forest(session):
    candidates_df = find_candidates(
        table(session, FILE_SCHEMA, make_snippets(0, 1_200)), "file"
    )
    return train_secret_forest(
        candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0),
        sample_findings=1_000,
    )


def test_held_out_precision_and_recall_without_python_udfs(
    session, forest, monkeypatch
):
    plan_recorder = PlanRecorder(monkeypatch)
    secrets_df = find_secrets(
        table(session, FILE_SCHEMA, make_snippets(1, 800)), forest, "file"
    )
    is_true_positive = [row.doc_id % 2 == 0 for row in secrets_df.collect()]
    assert sum(is_true_positive) >= 0.98 * 400 and sum(is_true_positive) >= 0.98 * len(
        is_true_positive
    )
    plan_recorder.assert_built_in_only(secrets_df)


def test_find_candidates_returns_values_offsets_and_context(session):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_SECRET}\n{FAKE_SECRET}==\n-----END RSA PRIVATE KEY-----"
    text = "é😀 pwd: hunter2!x\nsee https://example.org/a and db://me:s3cr3tpw@host, "
    text += f"{FAKE_SECRET} or {FAKE_SECRET}.\n{pem_block} short=1"
    candidates = sorted(
        find_candidates(table(session, FILE_SCHEMA, [(1, text, None)])).collect(),
        key=lambda row: row.start,
    )
    assert [row.value for row in candidates] == [
        "hunter2!x",
        "s3cr3tpw",
        FAKE_SECRET,
        FAKE_SECRET,
        pem_block,
    ]
    assert len({row.start for row in candidates}) == 5
    for row in candidates:
        assert text[row.start - len(row.before) :].startswith(
            row.before + row.value + row.after
        )


def test_edge_case_rows(session, forest):
    line = f'token = "{FAKE_SECRET}"'
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, line, None),
        (3, line, None),
        (None, line, "a"),
    ]
    rows += [(4, "some words\n" * 100_000 + line, "a"), (5, "x" * 300_000, "a")]
    findings = find_secrets(
        with_clashes(table(session, FILE_SCHEMA, rows)), forest, "file"
    ).collect()
    assert sorted(
        ((row.doc_id, row.path, row.start, row.end) for row in findings), key=str
    ) == [
        (3, "", 9, 33),
        (4, "a", 1_100_009, 1_100_033),
        (None, "a", 9, 33),
    ]
    assert {row.fingerprint for row in findings} == {
        hashlib.sha256(FAKE_SECRET.encode()).hexdigest()
    }
    assert find_secrets(table(session, FILE_SCHEMA, []), forest).isEmpty()


@pytest.mark.parametrize("label, kept", [(None, 8), (True, 8), (False, 0)])
def test_training_on_unlabelled_or_single_class_findings(session, label, kept):
    docs_df = table(session, FILE_SCHEMA, make_snippets(2, 8))
    forest = train_secret_forest(
        find_candidates(docs_df).withColumn("is_secret", lit(label).cast("boolean")),
        trees=2,
    )
    assert find_secrets(docs_df, forest).count() == kept
