import random
import re
import string

from fieldtally.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_documents,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    connected_component_ids,
    similar_pairs,
    table,
    with_clashes,
    words,
)
from tests.support import assert_rows_equal, read_table_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(docs):
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    component_ids = connected_component_ids(
        shingle_sets, similar_pairs(shingle_sets, 75)
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    ]


def test_sample_matches_brute_force(session, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(near_duplicate_documents(session, sample_dir), brute_force(docs))


def test_edge_case_texts_and_large_groups_match_brute_force(wide_session):
    rng = random.Random(3)
    base_words = words(rng, 120)
    shared_prefix = words(rng, 60)
    long_doc_words = words(rng, 60_000)
    sliding_window_words = words(rng, 400)
    texts = [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "b a",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 5)))
        for _ in range(120)
    ]
    texts += [
        " ".join(shared_prefix + words(rng, rng.randint(5, 60))) for _ in range(120)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:50_000] + words(rng, 30_000)),
        " ".join(words(rng, 5_000) + long_doc_words),
    ]
    texts += ["p q r s t u v", "p q r s t u v w", "p q r s t u"]
    texts += ["the very same text in many rows"] * 150
    docs = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    docs += docs[:20]
    result_df = group_near_duplicates(
        with_clashes(table(wide_session, TEXT_SCHEMA, docs))
    )
    assert_rows_equal(result_df.drop("text_hash"), brute_force(docs))


def test_drop_near_duplicates_keeps_one_full_row_per_component(session):
    text = " ".join(words(random.Random(4), 50))
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (None, text),
        (5, "another text"),
        (7, None),
        (None, "no id"),
    ]
    result_df = drop_near_duplicates(with_clashes(table(session, TEXT_SCHEMA, rows)))
    expected_df = with_clashes(
        table(session, TEXT_SCHEMA, [(5, text), (5, "another text"), (7, None)])
    )
    assert result_df.columns == expected_df.columns
    assert_rows_equal(result_df, map(tuple, expected_df.collect()))


def test_empty_table(session):
    assert group_near_duplicates(table(session, TEXT_SCHEMA, [])).isEmpty()


def test_default_recall_at_threshold():
    assert TensoredMinHash().recall(0.75) > 0.9999
