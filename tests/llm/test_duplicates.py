"""Test near-duplicate and substring deduplication against brute force, with blocks and buckets small enough to overflow."""

import random
from os.path import commonprefix

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from stationlake.llm import simhash, substrings
from stationlake.llm.buffers import HASH_BASE
from stationlake.llm.suffix_sort import suffix_array
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    create_dataframe,
    line,
    generate_text,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 8192), (4, 3), (1, 2), (7, 200)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), {0, -1}

    def flip_bits(value, positions):
        return to_signed_int64(value ^ sum(1 << position for position in positions))

    for _ in range(300):
        base_fingerprint = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {
            base_fingerprint,
            flip_bits(
                base_fingerprint, rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    fingerprints |= {
        flip_bits(-1, rng.sample(range(0, 64, 2), rng.randint(1, 8)))
        for _ in range(300)
    }
    fingerprints |= {
        flip_bits(0, rng.sample(range(42, 64), rng.randint(8, 14))) for _ in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    components = {value: {value} for value in fingerprints}
    for src, dst in simhash.find_spanning_edges(
        fingerprints_df, distance, block_size
    ).collect():
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert components == brute_force.find_connected_components(fingerprints, distance)


def test_dense_cluster_yields_spanning_forests_instead_of_all_pairs(spark):
    fingerprints = [
        (to_signed_int64(1 << high_bit | 1 << low_bit),)
        for high_bit in range(64)
        for low_bit in range(high_bit)
    ]
    n_pairs = len(fingerprints) * (len(fingerprints) - 1) // 2
    assert (
        simhash.find_spanning_edges(
            spark.createDataFrame(fingerprints, "fingerprint long")
        ).count()
        < n_pairs / 100
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    article = generate_text(1, 5000)
    note = generate_text(2, 40)
    null_id_text = generate_text(3, 40)
    texts = [
        (9, article),
        (4, replace_random_words(article, 1)),
        (None, article),
        (7, note),
        (7, note),
        (7, generate_text(4, 40)),
    ]
    docs = create_dataframe(
        spark,
        make_documents(
            [*texts, (None, null_id_text), (None, null_id_text), (21, ""), (20, None)]
        ),
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [texts[1], texts[3], texts[5], (None, null_id_text), (20, None)],
    )


@hypothesis.settings(deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60),
    st.integers(1, 60),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffix_array_is_sorted_despite_hash_collisions(byte_values, group_size, base):
    # Base 1 forces collisions: all permutations of the same bytes have the same hash.
    text = bytes(byte_values)
    starts = np.arange(len(byte_values))
    ends = np.full_like(starts, len(text))
    order, lcp = suffix_array(
        np.array(byte_values, np.uint8), starts, ends, starts // group_size, base
    )
    expected = sorted(starts, key=lambda start: (start // group_size, text[start:]))
    assert list(order) == expected
    suffixes = [text[start:] for start in expected]
    expected_lcp = [
        len(commonprefix(suffixes[n - 1 : n + 1])) if n % group_size else -1
        for n in starts
    ]
    assert list(lcp) == expected_lcp


def assert_repeats_are_removed(
    spark, texts, min_length, max_bucket=substrings.MAX_BUCKET
):
    docs = make_documents(texts)
    result = substrings.remove_repeats(
        create_dataframe(spark, docs), min_length, max_bucket
    ).collect()
    expected = brute_force.remove_repeated_substrings(
        [row[:2] for row in docs], min_length
    )
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
            for row in result
        ],
        list(expected),
    )


@pytest.mark.parametrize(("min_length", "max_bucket"), [(16, 10_000), (16, 3), (2, 4)])
def test_removes_repeats_from_random_text_with_small_alphabet(
    spark, settings, min_length, max_bucket
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(min_length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(40)]
    assert_repeats_are_removed(
        spark, [*texts, "z", "ééé", (3, texts[3]), None], min_length, max_bucket
    )


def test_removes_repeats_at_min_length_boundary_and_in_oversized_buckets(spark):
    passage = line("passage", 90, "south")
    texts = [
        f"{generate_text(n, 30)}{passage[n % 7 : 330 + n]}{generate_text(-n, 30)}"
        for n in range(1, 40)
    ] + [passage] * 10
    for length in (199, 200, 201):
        shared_substring = line(length, 80)[:length]
        texts += [
            f"{generate_text(length + 10, 40)}<{shared_substring}>",
            f"[{shared_substring}]{generate_text(length + 20, 40)}",
        ]
    assert_repeats_are_removed(spark, texts, 200, max_bucket=5)


def test_removes_repeats_across_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SLICE_BYTES", 150)
    text = line(1, 900)
    assert_repeats_are_removed(
        spark, [text, text[2040:2240], f"{line(2, 20)}{text[290:700]}", text[:199]], 200
    )


def test_removes_repeats_from_periodic_texts(spark):
    texts = [
        "a" * 500_000,
        "start " + "ab" * 5000 + " end",
        "<" + "ba" * 100 + ">",
        "xyz" * 67,
        "uvw" * 68,
    ]
    assert_repeats_are_removed(spark, [*texts, line(1, 30) * 9], 200)
