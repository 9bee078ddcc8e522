"""Test line deduplication, quality rules, decontamination and mixing against hand-computed results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stationlake.llm import decontamination, lines, mixing, quality, queries
from stationlake.llm.expressions import running_totals
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_documents,
    create_dataframe,
    line,
    generate_text,
)


def test_running_totals_for_various_array_lengths(spark):
    arrays = [list(range(3, 3 + n)) for n in (0, 1, 2, 3, 4, 8, 9, 10, 1000)]
    totals = spark.createDataFrame([(a,) for a in arrays], "a array<int>").select(
        running_totals(col("a"))
    )
    assert [row[0] for row in totals.collect()] == [
        [sum(a[: n + 1]) for n in range(len(a))] for a in arrays
    ]


def test_line_dedup_requires_40_code_points_and_5_distinct_ids(spark):
    long_line = "é" * 39 + "a"
    short_line = "é" * 39
    rare_line = "r" * 40
    texts = [
        (n, f"{short_line}\n {long_line}\t\nown {n}\n{long_line[:-1]}A")
        for n in (1, 2, 30, 4, 5, None)
    ]
    texts += [(n, rare_line) for n in (11, 12, 13, 14, 14, None)] + [(20, None)]
    result = lines.deduplicate_lines(create_dataframe(spark, make_documents(texts)))
    expected = [(n, 4, 2, f"{short_line}\nown {n}") for n in (1, 2, 4, 5, None)]
    expected += [(30, 4, 0, texts[2][1]), (20, 1, 0, None)]
    assert to_sorted_rows(result) == to_sorted_rows(
        expected + [(n, 1, 0, rare_line) for n in (11, 12, 13, 14, 14, None)]
    )


def test_base_quality_rules_at_thresholds(spark):
    def make_unique_words(n):
        return " ".join(f"w{k}" for k in range(n))

    texts = [
        make_unique_words(9),
        make_unique_words(10),
        f"a b c d e {make_unique_words(40)} a b c d e",
        f"a b c d e {make_unique_words(39)} a b c d e",
    ]
    result = quality.assess_quality(
        create_dataframe(spark, make_documents(texts)), [0.0]
    ).select("doc_id", "n_repeat_words", "kept")
    assert to_sorted_rows(result) == [
        (0, 0, False),
        (1, 0, True),
        (2, 10, True),
        (3, 10, False),
    ]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    trusted = create_dataframe(spark, make_documents(["a b"]))
    corpus = create_dataframe(spark, make_documents(["a b", "a c", None]))
    log_ratios = quality.fit_log_ratios(trusted, corpus, prior=1)
    # Scaled to the trusted text's size, corpus counts are 1 for "a" and its bigram, and 0.5 for "b", "c" and their bigrams.
    expected = [math.log(2 / 1.5) / 2, math.log(1 / 1.5) / 2, 0]
    assert [
        row.log_ratio for row in quality.assess_quality(corpus, log_ratios).collect()
    ] == pytest.approx(expected, abs=1e-4)
    assert set(quality.fit_log_ratios(trusted.limit(0), corpus)) == {0}


def test_quality_filter_matches_held_out_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(
        docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"), docs
    )
    predictions = (
        quality.assess_quality(docs, log_ratios)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    confusion_counts = Counter((row.quality, row.kept) for row in predictions.collect())
    assert (
        set(confusion_counts) == {(1, True), (0, False)}
        and min(confusion_counts.values()) > 5
    )


def test_contamination_requires_complete_ordered_ngram_in_one_document(spark):
    words = [f"w{n}" for n in range(13)]
    benchmark = create_dataframe(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
    filler = "x " * 247
    texts = [
        words[:6],
        words[6:],
        words[::-1],
        [*words[:12], "other"],
        [filler, *words],
        [filler, "x", *words],
    ]
    docs = create_dataframe(spark, make_documents(map(" ".join, texts)))
    matched_docs = decontamination.detect_contamination(docs, benchmark).filter(
        "n_hit > 0"
    )
    assert to_sorted_rows(
        matched_docs.select("doc_id", "item_ids", "spans.start", "contaminated")
    ) == [
        (4, [7], [247], True),
        (5, [7], [248], False),
    ]
    # The window with a different last word still matches 9 of 10 shingles, which meets the containment threshold.
    decontaminated = decontamination.drop_contaminated(
        docs, benchmark, min_containment=0.9
    )
    assert decontaminated.columns == docs.columns and sorted(
        row.doc_id for row in decontaminated.collect()
    ) == [0, 1, 2, 5]


def test_empty_benchmark_flags_no_contamination(spark):
    result = decontamination.detect_contamination(
        create_dataframe(spark, make_documents([generate_text(1, 30), None])),
        create_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert to_sorted_rows(result) == [
        (0, 30, 0, [], [], False),
        (1, 0, 0, [], [], False),
    ]


def test_copy_counts_are_poisson_distributed_and_match_source_weights(spark):
    docs = spark.range(20_010).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "CASE WHEN id < 12000 THEN 'web' WHEN id >= 20000 THEN 'spam' END AS source",
    )
    rates = mixing.repetition_rates(docs, {"web": 1, None: 3, "absent": 5})
    mixed = mixing.mix(docs, rates).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    for sample in (mixed, mixed[:2000]):
        source_fractions = {
            source: n / len(sample)
            for source, n in Counter(row.source for row in sample).items()
        }
        assert source_fractions == pytest.approx({"web": 0.25, None: 0.75}, abs=0.03)
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source is None).values()
    )
    rate = 0.75 * 20_010 / 8000
    for n in range(1, 6):
        assert copy_histogram[n] / 8000 == pytest.approx(
            math.exp(-rate) * rate**n / math.factorial(n), abs=0.015
        )
    assert (
        mixing.mix(docs.repartition(7), rates).collect()
        == mixed
        != mixing.mix(docs, rates, seed=1).collect()
    )


def test_small_source_can_be_upsampled_thousands_of_times(spark):
    docs = create_dataframe(
        spark, [(n, line(n, 3), None, "rare", None) for n in range(40)]
    )
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, epochs=2500))
    counts = mixed.groupBy("doc_id", "n_copies").agg(
        expr("count(*) n"), expr("count(DISTINCT copy_no) named")
    )
    mean, stddev, counts_match = counts.selectExpr(
        "avg(n)", "stddev(n)", "every(n = n_copies AND n = named)"
    ).first()
    assert (
        counts_match
        and mean == pytest.approx(2500, abs=25)
        and stddev == pytest.approx(50, abs=20)
    )


def test_temperature_sampling_upweights_small_sources(spark):
    docs = create_dataframe(
        spark,
        [
            (1, "x" * 899, None, "large"),
            (2, "x" * 98, None, None),
            (3, None, None, None),
        ],
    )
    rates = mixing.repetition_rates(docs).select(
        "source", "target_share", F.round("rate", 3)
    )
    assert to_sorted_rows(rates) == to_sorted_rows(
        [("large", 0.75, 0.833), (None, 0.25, 2.5)]
    )


def test_source_mix_passes_edge_case_rows_through_unchanged(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").drop(
        "n_copies", "shuffle_key"
    )
    mixed = queries.source_mix(spark, odd_dir)
    assert mixed.columns == [*docs.columns, "n_copies", "copy_no", "shuffle_key"]
    rows = [row[:-3] for row in mixed.collect()]
    assert set(rows) <= set(map(tuple, docs.collect())) and {
        row[3] for row in rows
    } == {"web", "books", None}
