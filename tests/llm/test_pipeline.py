"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from stationlake.llm.frames import materialize
from stationlake.llm.tables import read_documents
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    line,
    generate_text,
    write_corpus,
)

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_removes_expected_documents_and_lines(spark, tmp_path):
    footer = line("footer", 12)
    question = line("question", 30)
    article = generate_text("article", 5000)
    clean_texts = {n: generate_text(n, 200) for n in range(40)}
    injected_texts = {
        40: "too short",
        41: generate_text(41, 200).replace(" ", "$$$ "),
        42: article,
        # Collapse to a single line so that line deduplication leaves this near duplicate intact.
        43: replace_random_words(" ".join(article.split()), 1),
        44: f"{generate_text(44, 100)} {question}",
    }
    texts = (
        clean_texts
        | {n: f"{clean_texts[n]}\n{footer}" for n in range(6)}
        | injected_texts
    )
    data_dir = write_corpus(
        tmp_path,
        make_documents(texts.items()),
        [(1, question)],
        [(n, 1, 0) for n in range(0, 40, 2)],
    )
    docs, dropped_ids_by_stage = read_documents(spark, data_dir), {}
    for name, stage in FILTERS.items():
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids_by_stage[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert list(dropped_ids_by_stage.values()) == [{40, 41}, set(), {43}, {44}]
    expected = {
        (n, text, len(text))
        for n, text in (clean_texts | {5: texts[5], 42: article}).items()
    }
    assert {(row.doc_id, row.text, row.n_chars) for row in docs.collect()} == expected
    mixed = [
        (row.doc_id, row.text, row.n_chars)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert set(mixed) < expected and len(mixed) > len(set(mixed)) > 15


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    input_rows = set(docs.drop("text", "n_chars").collect())
    for stage in FILTERS.values():
        filtered_docs = stage(spark, docs, odd_dir)
        output_rows = set(filtered_docs.drop("text", "n_chars").collect())
        assert (
            filtered_docs.dtypes == docs.dtypes
            and output_rows <= input_rows
            and len(output_rows) > len(input_rows) / 3
        )


def test_near_dedup_stage_requires_only_id_and_text_columns(spark, odd_dir):
    docs = read_documents(spark, odd_dir).select("doc_id", "text")
    assert (
        materialize(
            corpus_pipeline.remove_near_duplicates(spark, docs, odd_dir)
        ).columns
        == docs.columns
    )


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).collect() == []
