import random
from collections import Counter

import corpus_pipeline
from fieldtally.llm.steps import store
from tests.llm.support import table, with_clashes, words
from tests.support import read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_expected_documents(session, sample_dir):
    rng = random.Random(12)
    english_words = " ".join(
        row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if row["lang"] == "en"
    ).split()
    benchmark_text = max(
        (row["text"] for row in read_table_rows(sample_dir, "benchmark")), key=len
    )

    def make_text(word_count):
        return " ".join(rng.choices(english_words, k=word_count))

    clean_texts = {doc_id: make_text(150) for doc_id in range(120)} | {
        120: make_text(30_000)
    }
    tokens = clean_texts[0].split()
    dirty_texts = {
        201: " ".join(words(rng, 100)),
        202: None,
        203: "",
        204: clean_texts[1],
        205: "\n".join(
            " ".join(tokens[start : start + 30]) for start in range(0, 150, 30)
        ),
        206: f"{make_text(400)} {benchmark_text}",
        207: f"{clean_texts[2]}\n{make_text(40)}",
    }
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 10 else None,
            "rare" if doc_id < 25 else None,
            None,
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = with_clashes(table(session, DOCUMENT_SCHEMA, [*rows, rows[3]]))
    columns = docs_df.columns
    remaining_ids = {*clean_texts, *dirty_texts}

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{201, 202, 203}, {204}, {205}, {206}]
    ):
        docs_df, remaining_ids = (
            store(stage(session, docs_df, sample_dir)),
            remaining_ids - removed_ids,
        )
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    expected_texts = clean_texts | {207: dirty_texts[207].split("\n")[1]}
    assert sorted((row.doc_id, row.text, row.n_chars) for row in docs_df.collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]

    sample_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mix_sources(session, docs_df, sample_dir).collect()
    )
    assert set(sample_counts) < remaining_ids and all(
        sample_counts[doc_id] > 1 for doc_id in range(25)
    )


def test_pipeline_runs_end_to_end_on_sample(session, sample_dir):
    mixed_rows = corpus_pipeline.run(session, sample_dir).filter("epoch = 0").collect()
    lines = [
        line.strip()
        for row in mixed_rows
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert 0.7 < len(mixed_rows) / len(read_table_rows(sample_dir, "documents")) < 1


def test_all_stages_handle_empty_table(session, sample_dir):
    docs_df = table(session, DOCUMENT_SCHEMA, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(session, docs_df, sample_dir))
    assert docs_df.isEmpty()
