"""Test the corpus queries on sample, edge-case and empty tables."""

import pytest

from stationlake.llm import queries
from tests.compare import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import read_rows

REFERENCE_IMPLEMENTATIONS = {
    queries.line_dedup: brute_force.line_dedup,
    queries.quality_rules: brute_force.quality_measures,
    queries.simhash_near_dedup: brute_force.simhash_groups,
    queries.suffix_array_dedup: brute_force.substring_dedup,
    queries.secret_scan: brute_force.shaped_secrets,
}
MODEL_BASED_QUERIES = (queries.lm_scoring, queries.language_id, queries.license_scan)
NATIVE_QUERIES = (
    queries.line_dedup,
    queries.quality_rules,
    queries.secret_scan,
    queries.source_mix,
    queries.license_scan,
)


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference(spark, corpus_dir, query):
    expected = list(
        REFERENCE_IMPLEMENTATIONS[query](
            read_rows(corpus_dir, "documents", "doc_id", "text")
        )
    )
    result = query(spark, corpus_dir)
    assert_same_rows(result.select(result.columns[: len(expected[0])]), expected)


def test_decontamination_matches_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    benchmark_items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = list(brute_force.compute_contamination(docs, benchmark_items))
    assert {(row[2] > 0, row[-1]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    assert_same_rows(queries.benchmark_decontamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("query", MODEL_BASED_QUERIES)
def test_every_edge_case_row_has_result_without_nulls_or_nans(spark, odd_dir, query):
    result = query(spark, odd_dir).collect()
    assert_same_rows(
        [row[:1] for row in result], read_rows(odd_dir, "documents", "doc_id")
    )
    assert all(
        value is not None and value == value for row in result for value in row[1:]
    )


@pytest.mark.parametrize(
    "query",
    [
        *REFERENCE_IMPLEMENTATIONS,
        *MODEL_BASED_QUERIES,
        queries.source_mix,
        queries.benchmark_decontamination,
    ],
)
def test_empty_tables_return_no_rows(spark, no_corpus_dir, query):
    result = query(spark, no_corpus_dir)
    assert result.columns[0] == "doc_id" and result.collect() == []
    if query in NATIVE_QUERIES:
        assert not any(
            keyword in get_query_plan(result)
            for keyword in ("Python", "Pandas", "Arrow")
        )
