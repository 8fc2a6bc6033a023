import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from fieldtally.llm.decontamination import (
    SpacedSeeds,
    benchmark_contamination,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    PlanRecorder,
    apply_random_edits,
    table,
    with_clashes,
    words,
)
from tests.support import assert_rows_equal, read_table_rows

ITEM_SCHEMA = "item_id long, text string"


def overlapping_tokens(docs, items):
    """Return each document's token positions that fall in a window matching a benchmark item.

    Windows are indexed by three disjoint segments, since two substitutions leave at least one intact.
    """

    def iter_windows(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        for start in range(len(tokens) - 12):
            window = tuple(tokens[start : start + 13])
            yield start, window, [
                (offset, window[offset : offset + 4]) for offset in (0, 4, 8)
            ]

    windows_by_segment = defaultdict(set)
    positions_by_doc = defaultdict(set)
    for _, text in items:
        for _, window, segments in iter_windows(text):
            for segment in segments:
                windows_by_segment[segment].add(window)
    for doc_id, text in docs:
        for start, window, segments in iter_windows(text):
            candidates = (
                candidate
                for segment in segments
                for candidate in windows_by_segment.get(segment, ())
            )
            if any(
                sum(a != b for a, b in zip(window, candidate)) <= 2
                for candidate in candidates
            ):
                positions_by_doc[doc_id].update(range(start, start + 13))
    return positions_by_doc


def test_sample_matches_reference_implementation(session, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = overlapping_tokens(docs, items)
    assert expected
    report = benchmark_contamination(session, sample_dir).drop("passages")
    assert_rows_equal(
        report,
        [
            (doc_id, doc_id in expected, len(expected.get(doc_id, ())))
            for doc_id, _ in docs
        ],
    )


def test_multi_pass_search_tolerates_any_two_substitutions_without_python_udfs(
    wide_session, monkeypatch
):
    rng = random.Random(11)
    single_window = words(rng, 13)
    long_item = words(rng, 60)
    items = [
        (1, " ".join(single_window)),
        (2, " ".join(long_item)),
        (2, " ".join(long_item)),
        (3, None),
        (4, ""),
    ]
    token_lists = [
        [
            word if position not in replaced else "other"
            for position, word in enumerate(single_window)
        ]
        for count in (0, 1, 2, 3)
        for replaced in combinations(range(13), count)
    ]
    token_lists += [
        words(rng, 9)
        + apply_random_edits(rng, long_item, rng.randint(0, 20))[rng.randrange(30) :]
        + single_window
        for _ in range(60)
    ]
    token_lists += [
        single_window[:12],
        single_window[1:],
        words(rng, 100_000) + long_item,
    ]
    docs = [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)]

    recorder = PlanRecorder(monkeypatch)
    input_dfs = table(wide_session, TEXT_SCHEMA, docs), table(
        wide_session, ITEM_SCHEMA, items
    )
    result = find_overlaps(*map(with_clashes, input_dfs), seeds_per_pass=50)
    recorder.assert_built_in_only(result)
    actual = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.start):
        actual[row.doc_id] += range(row.start, row.end)
    assert actual == {
        doc_id: sorted(positions)
        for doc_id, positions in overlapping_tokens(docs, items).items()
    }


def test_handles_short_items_formatting_and_edge_case_rows(session):
    items = table(
        session,
        ITEM_SCHEMA,
        [(7, "What is the capital of the land of Oz?"), (8, "Too short to tell.")],
    )
    leaked_text = "Quiz:\nWHAT is the capital -- of the land of oz"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (1, "What is the capital of the land of Ev?"),
        (2, None),
        (3, ""),
    ]
    docs = with_clashes(table(session, TEXT_SCHEMA, [*rows, (4, "Too short to tell.")]))

    passages = [{"start": 1, "end": 10, "item_ids": [7], "substitutions": 0}]
    expected = [(doc_id, True, 9, passages) for doc_id in (1, 1, None)]
    expected += [(doc_id, False, 0, None) for doc_id in (1, 2, 3, 4)]
    assert_rows_equal(build_contamination_report(docs, items), expected)
    assert_rows_equal(
        drop_contaminated(docs, items),
        [tuple(row) for row in docs.collect() if row.text != leaked_text],
    )


def test_empty_tables(session):
    text = " ".join(words(random.Random(0), 20))
    assert build_contamination_report(
        table(session, TEXT_SCHEMA, []), table(session, ITEM_SCHEMA, [(1, text)])
    ).isEmpty()
    assert (
        drop_contaminated(
            table(session, TEXT_SCHEMA, [(1, text)]), table(session, ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("########",))
