import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr

from fieldtally.llm import steps
from fieldtally.llm.line_arrays import ArrayLineMinHash
from fieldtally.llm.line_dedup import LineMinHash, dedup_lines, drop_repeated_lines
from tests.llm.support import (
    TEXT_SCHEMA,
    PlanRecorder,
    apply_random_edits,
    connected_component_ids,
    similar_pairs,
    table,
    with_clashes,
    words,
)
from tests.support import assert_rows_equal

both_schemes = pytest.mark.parametrize(
    "scheme", [LineMinHash(), ArrayLineMinHash()], ids=["built-in", "arrays"]
)


def shingles(line):
    padded = "\n" * 6 + line.strip(" \t\r") + "\n" * 6
    return {padded[start : start + 7] for start in range(len(padded) - 6)}


def brute_force(docs):
    lines = {
        (doc_id, line_number): line
        for doc_id, text in docs
        for line_number, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        line_key: shingles(line)
        for line_key, line in lines.items()
        if line.strip(" \t\r")
    }
    component_ids = connected_component_ids(
        shingle_sets, similar_pairs(shingle_sets, 80)
    )
    for doc_id, text in docs:
        line_keys = [line_key for line_key in lines if line_key[0] == doc_id]
        deduped_text = "\n".join(
            lines[line_key]
            for line_key in line_keys
            if component_ids.get(line_key, line_key) == line_key
        )
        counts = sum(line_key in shingle_sets for line_key in line_keys), sum(
            component_ids.get(line_key) == line_key for line_key in line_keys
        )
        yield doc_id, None if text is None else deduped_text, *counts


@both_schemes
def test_edge_case_lines_and_large_groups_match_brute_force(
    wide_session, monkeypatch, scheme
):
    rng = random.Random(5)
    base_words = words(rng, 60)
    shared_prefix = words(rng, 30)
    long_line_words = words(rng, 20_000)
    line_factories = [
        lambda: " ".join(
            apply_random_edits(rng, base_words, rng.choice([0, 1, 2, 12]))
        ),
        lambda: " ".join(shared_prefix + words(rng, 15)),
        lambda: " ".join(words(rng, rng.randint(1, 20))),
        lambda: rng.choice(
            [
                "Accept all cookies",
                "  Accept all cookies\r",
                "",
                " \t",
                "x",
                "=" * 40,
                "=" * 90,
            ]
        ),
    ]
    texts = [
        "\n".join(rng.choice(line_factories)() for _ in range(rng.randint(1, 8)))
        for _ in range(130)
    ]
    multibyte_text = "".join(
        map(chr, [*range(0x4E00, 0x4E60), *range(0x1F600, 0x1F640)])
    )
    texts += [
        None,
        "",
        "\n\n",
        " ".join(long_line_words),
        " ".join(apply_random_edits(rng, long_line_words, 50)),
        " ".join(long_line_words[:9_000]),
    ]
    texts += [
        multibyte_text,
        multibyte_text[:70] + "e" + multibyte_text[71:],
        "so it goes, " * 30,
        "so it goes, " * 200,
    ]
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    docs += docs[:5]

    plan_recorder = PlanRecorder(monkeypatch)
    result_df = dedup_lines(
        with_clashes(table(wide_session, TEXT_SCHEMA, docs)), scheme
    )
    assert_rows_equal(result_df, brute_force(docs))
    if not isinstance(scheme, ArrayLineMinHash):
        plan_recorder.assert_built_in_only(result_df)


@both_schemes
def test_lsh_bands_reach_expected_recall_at_threshold(session, scheme):
    rng, pairs = random.Random(6), []
    while len(pairs) < 1_500:
        original = words(rng, rng.randint(12, 80))
        pair = " ".join(original), " ".join(
            apply_random_edits(rng, original, len(original) // 16 + rng.randint(0, 1))
        )
        left_shingles, right_shingles = map(shingles, pair)
        if (
            0.8
            <= len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
            <= 0.82
        ):
            pairs.append(pair)
    lines_df = table(
        session,
        "number long, line string",
        enumerate(line for pair in pairs for line in pair),
    )
    buckets_by_line = defaultdict(set)
    for row in scheme.sign(lines_df).collect():
        buckets_by_line[row.number].add(row.bucket)
    matched_count = sum(
        bool(buckets_by_line[2 * i] & buckets_by_line[2 * i + 1])
        for i in range(len(pairs))
    )
    assert matched_count / len(pairs) >= scheme.recall(0.8) - 0.005


@both_schemes
def test_unrelated_short_lines_get_unique_bucket_per_line_and_band(session, scheme):
    rng = random.Random(7)
    lines_df = table(
        session, "line string", [(" ".join(words(rng, 4)),) for _ in range(300)]
    )
    assert (
        len({row.bucket for row in scheme.sign(lines_df).collect()})
        == 300 * scheme.bands
    )


@pytest.mark.parametrize(
    "scheme",
    [LineMinHash(), LineMinHash(shingle_chars=1)],
    ids=["default", "tiny sets"],
)
def test_bucket_key_uses_nearest_distinct_hashes_before_band_boundary(session, scheme):
    rng = random.Random(8)
    texts = [
        "x",
        "=" * 90,
        *(
            " ".join(words(rng, rng.randint(1, 40)) * rng.randint(1, 3))
            for _ in range(200)
        ),
    ]
    lines_df = table(session, "number long, line string", enumerate(texts))
    nearest_hashes = []
    for line_number, hashes in lines_df.select(
        "number", scheme.shingles(col("line"))
    ).collect():
        for band in range(scheme.bands):
            boundary = (band + 1) * 2**64 // scheme.bands - 2**63 - 1
            hashes_by_distance = sorted(
                set(hashes), key=lambda value: (boundary - value) % 2**64
            )
            nearest_hashes.append((line_number, band, (hashes_by_distance * 5)[:5]))
    key_expr = "aggregate(slice(hashes, 2, 4), xxhash64(band, hashes[0]), (key, value) -> xxhash64(key, value))"
    expected_df = table(
        session, "number long, band int, hashes array<long>", nearest_hashes
    ).selectExpr("number", "band", key_expr)
    assert_rows_equal(scheme.sign(lines_df), map(tuple, expected_df.collect()))


def test_signature_hashing_uses_codegen_within_jit_method_size_limit(session, capsys):
    LineMinHash().sign(session.range(3).selectExpr("string(id) AS line")).explain(
        "codegen"
    )
    generated_code = capsys.readouterr().out
    assert generated_code.count("XXH64.hashUnsafeBytes") >= 512
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


def test_hash_ring_includes_all_shingles_across_block_boundaries(session):
    rng, scheme = random.Random(9), LineMinHash()
    texts = [
        "".join(rng.choices("abcdef\u00e9\u4e00\U0001f600", k=length))
        for length in [*range(1, 650), 5_000]
    ]
    padded_texts = ["\n" * 6 + text + "\n" * 6 for text in texts]
    rows = [
        (text, [padded[start : start + 7] for start in range(len(text) + 6)])
        for text, padded in zip(texts, padded_texts)
    ]
    lines_df = table(session, "line string, pieces array<string>", rows).select(
        "line",
        expr("transform(pieces, piece -> xxhash64(encode(piece, 'UTF-32')))").alias(
            "expected"
        ),
        scheme.shingles(col("line")).alias("hashes"),
    )
    ring_rows = scheme._rings(lines_df).collect()
    assert len(ring_rows) == len(texts)
    for row in ring_rows:
        assert row.hashes == row.expected
        assert row.ring == sorted(row.expected)


def test_unrelated_lines_are_not_materialised_per_band(session, monkeypatch):
    rng = random.Random(10)
    row_counts = []
    original_write = steps._write
    docs = [
        (doc_id, "\n".join(" ".join(words(rng, 8)) for _ in range(5)))
        for doc_id in range(20)
    ]

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(steps, "_write", write_and_count)
    assert_rows_equal(
        dedup_lines(table(session, TEXT_SCHEMA, docs)), [(*doc, 5, 5) for doc in docs]
    )
    assert max(row_counts) == 100
    assert session.conf.get("parquet.enable.dictionary", None) is None


def test_drop_repeated_lines_preserves_other_columns_and_removes_empty_documents(
    session,
):
    rows = [
        (2, "menu\nsecond"),
        (1, "menu\nfirst\nfirst"),
        (3, "menu\n"),
        (4, None),
        (None, "first\nnameless"),
    ]
    result_df = drop_repeated_lines(with_clashes(table(session, TEXT_SCHEMA, rows)))
    expected_df = with_clashes(
        table(
            session,
            TEXT_SCHEMA,
            [(None, "first\nnameless"), (1, "menu"), (2, "second")],
        )
    )
    assert result_df.columns == expected_df.columns
    assert_rows_equal(result_df, map(tuple, expected_df.collect()))


@both_schemes
def test_empty_table(session, scheme):
    assert dedup_lines(table(session, TEXT_SCHEMA, []), scheme).isEmpty()
