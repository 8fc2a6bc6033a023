import math
import random
from collections import Counter, defaultdict

import pytest

from fieldtally.llm.mixing import MixingPolicy, mix_documents, mixing_schedule
from tests.llm.support import CONFLICTING_COLUMNS, PlanRecorder, table, with_clashes

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_corpus():
    rng = random.Random(10)
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 60 + ["code"] * 30
    return [
        (doc_id, "w " * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]


def expected_weights(sizes, exponent):
    return [
        size**exponent / sum(other_size**exponent for other_size in sizes)
        for size in sizes
    ]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    sizes = [9_000, 500, 500, 100]
    uncapped_weights = expected_weights(
        sizes, MixingPolicy(target_entropy=0.9, max_epochs=100).exponent(Counter(sizes))
    )
    assert -sum(
        weight * math.log(weight) for weight in uncapped_weights
    ) == pytest.approx(0.9 * math.log(4))
    capped_weights = expected_weights(
        sizes, MixingPolicy(target_entropy=0.9, max_epochs=3).exponent(Counter(sizes))
    )
    assert capped_weights[-1] * sum(sizes) / 100 == pytest.approx(3)
    assert (
        MixingPolicy(target_entropy=0.1).exponent(Counter(sizes))
        == MixingPolicy().exponent({7: 3})
        == 1
    )
    with pytest.raises(ValueError, match="cannot fill"):
        MixingPolicy(token_budget=50_000).exponent(Counter(sizes))


def test_fills_token_budgets_by_epoch_without_python_udfs(
    session, wide_session, monkeypatch
):
    docs = make_corpus()
    policy = MixingPolicy(block_tokens=100)
    plan_recorder = PlanRecorder(monkeypatch)
    schedule_df = mixing_schedule(
        with_clashes(table(wide_session, DOCUMENT_SCHEMA, docs)), policy
    )
    plan_recorder.assert_built_in_only(schedule_df)
    tokens_by_source = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        tokens_by_source[source] += len(text.split())
    for row in sorted(schedule_df.collect(), key=lambda row: row.token_offset):
        rows_by_source[row.source].append(row)

    for source, weight in zip(
        tokens_by_source,
        expected_weights(tokens_by_source.values(), rows_by_source["web"][0].exponent),
    ):
        rows, doc_ids = rows_by_source[source], sorted(
            doc_id for doc_id, _, doc_source in docs if doc_source == source
        )
        assert rows[0].weight == pytest.approx(weight)
        assert (
            0
            <= round(weight * tokens_by_source.total())
            - sum(row.tokens for row in rows)
            < 20
        )
        assert [row.token_offset for row in rows] == [
            0,
            *(row.token_offset + row.tokens for row in rows[:-1]),
        ]
        *full_epochs, last_epoch = (
            [row.doc_id for row in rows if row.epoch == epoch]
            for epoch in range(rows[-1].epoch + 1)
        )
        assert all(sorted(epoch) == doc_ids for epoch in full_epochs) and len(
            set(last_epoch)
        ) == len(last_epoch)
        assert len(set(map(tuple, full_epochs))) == len(full_epochs) < policy.max_epochs
    assert rows_by_source["code"][-1].epoch == 3 and len(rows_by_source["web"]) < 900
    assert set(
        mixing_schedule(table(session, DOCUMENT_SCHEMA, docs[::-1]), policy).collect()
    ) == set(schedule_df.collect())


def test_edge_case_rows_and_conflicting_column_names(session):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c d", "s"),
        (None, "e " * 300_000, "s"),
    ]
    rows += [(3, None, "s"), (4, " ", "t")]
    mixed_df = mix_documents(
        with_clashes(table(session, DOCUMENT_SCHEMA, rows)).selectExpr(
            "*", "'own' AS epoch"
        )
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "epoch",
        "progress",
    ]
    row_counts = Counter(
        (row.doc_id, len(row.text), row.tokens, row.epoch) for row in mixed_df.collect()
    )
    assert row_counts == {
        (1, 3, "own tokens", 0): 2,
        (None, 600_000, "own tokens", 0): 1,
    }


def test_empty_table(session):
    assert mix_documents(table(session, DOCUMENT_SCHEMA, [])).isEmpty()
