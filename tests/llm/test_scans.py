"""Tests for secret and licence scanning. All credentials are synthetic."""

import math
import random
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from stationlake.llm import licenses, queries, secrets
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    make_documents,
    create_dataframe,
    generate_text,
    write_corpus,
)


def collect_detected_secrets(spark, texts, **options):
    rows = (
        secrets.find_secrets(create_dataframe(spark, make_documents(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.secrets]
        for text, row in zip(texts, rows)
    ]


@pytest.mark.parametrize(
    "characters", secrets.CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, window = random.Random(1), characters.window

    def entropy(text):
        return -sum(n / window * math.log2(n / window) for n in Counter(text).values())

    texts = [
        "".join(rng.choices(characters.alphabet[-rng.randint(1, 70) :], k=n))
        for n in range(window - 1, 90)
    ]
    peaks_df = create_dataframe(spark, make_documents(texts)).select(
        secrets.peak_entropy(col("text"), characters.alphabet, window)
    )
    expected = [
        max(
            (entropy(t[n : n + window]) for n in range(len(t) - window + 1)),
            default=None,
        )
        for t in texts
    ]
    assert [row[0] for row in peaks_df.collect()] == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    key = "q8Zr2LxW0vN5tYb7KdP1mHs9GcJ4"
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "usr/share/java/quickly-moving_boxes",
        "3f9a1c7e-52bd-4e08-a6c1-9d0b7e4f2a85",
        f"{key}EXAMPLE",
        f"sha256-{key}",
        "31415926535897932384626433832795",
        generate_text(1, 2000),
    ]
    padded = "x" * 200 + key + "x" * 200
    detected = collect_detected_secrets(spark, [f"é😀 {key}.", padded, *non_secrets])
    assert detected[:2] == [[("entropy_base64", key)], [("entropy_base64", padded)]]
    assert not any(
        kind.startswith("entropy") for spans in detected[2:] for kind, _ in spans
    )
    assert all(
        collect_detected_secrets(
            spark, [non_secrets[0], *non_secrets[3:5]], allow_list=()
        )
    )


def test_detects_full_random_keys_with_high_recall(spark):
    # The keys are synthetic.
    rng, n_keys = random.Random(1), 500
    cases = [
        (letters + digits, n)
        for letters in (ascii_lowercase, ascii_letters)
        for n in (16, 20, 23, 24, 32, 40)
    ]
    cases.append((ascii_uppercase + "234567", 20))
    keys = [
        (case, "".join(rng.choices(case[0], k=case[1])))
        for case in cases
        for _ in range(n_keys)
    ]
    detected = collect_detected_secrets(spark, [f"é use {key}." for _, key in keys])
    hits = Counter(
        case
        for (case, key), spans in zip(keys, detected)
        if key in dict(spans).values()
    )
    assert min(hits[case] for case in cases) >= 0.97 * n_keys


def test_locates_short_key_span_within_token(spark):
    # The keys are synthetic.
    lowercase_key = "k3x9q7w2m5z8r4t6"
    mixed_case_key = "q8Zr2LxW0vN5tYb7"
    detected = collect_detected_secrets(
        spark, [f"é sk_{lowercase_key} internationalisation {mixed_case_key}"]
    )
    assert detected == [
        [("entropy_base36", lowercase_key), ("entropy_base62", mixed_case_key)]
    ]


def test_allow_list_does_not_suppress_known_secret_patterns(spark):
    key = "AKIA" + "X" * 9 + "EXAMPLE"
    assert collect_detected_secrets(spark, [f"token: '{key}'", None]) == [
        [("assign", key), ("access", key)],
        [],
    ]


def test_secret_scan_assignment_span_starts_at_keyword(spark, tmp_path):
    # The credentials are synthetic. The last value is below the minimum length, regardless of the full match length.
    text = f"é😀 Token = '{'a' * 24}' password=12345"
    expected_spans = "assign:3:36,hex:12:36"
    result_df = queries.secret_scan(
        spark, write_corpus(tmp_path, make_documents([text]))
    )
    assert result_df.collect() == [(0, 1, 0, 1, sha256(expected_spans), expected_spans)]


def test_span_offsets_are_correct_in_large_documents(spark):
    values = [f"{n:06d}" for n in range(20_000)]
    blob = "".join(
        random.Random(1).choices(
            "GHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0189+/", k=100_000
        )
    )
    detected = collect_detected_secrets(
        spark,
        [" é ".join(f"secret={value}" for value in values), blob, "Word" * 25_000],
    )
    assert detected == [
        [("assign", value) for value in values],
        [("entropy_base64", blob)],
        [],
    ]


BSD = """
 * Copyright (c) 2020 Made Up Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT = " * 3. Our name may not be used to endorse or promote products\n * derived from this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""

EXPECTED_LICENSES = {
    BSD: ("BSD-2-Clause", "permissive"),
    BSD + NO_ENDORSEMENT: ("BSD-3-Clause", "permissive"),
    MIT_GRANT + MIT_NOTICE + 'THE SOFTWARE IS PROVIDED "AS IS".': ("MIT", "permissive"),
    MIT_GRANT + 'THE SOFTWARE IS PROVIDED "AS IS".': ("MIT-0", "permissive"),
    MIT_GRANT + "One. Two. " + MIT_NOTICE: ("MIT", "permissive"),
    MIT_GRANT + "One. Two. Three. " + MIT_NOTICE: ("unknown", "unknown"),
    MIT_NOTICE + MIT_GRANT: ("unknown", "unknown"),
    GPL: ("GPL-2.0-or-later", "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1-only\nint main() {}": (
        "LGPL-2.1",
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
        "MPL-2.0",
        "copyleft",
    ),
    f"{generate_text(1, 5000)}\nLICENCED under the Apache Licence, Version 2.0\n{generate_text(2, 50)}": (
        "Apache-2.0",
        "permissive",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "Released under the MIT License. Photos are licensed under CC BY-NC-SA 4.0.": (
        "CC-BY-NC-SA-4.0",
        "restricted",
    ),
    "Published under CC BY.": ("CC-BY", "permissive"),
    "It is subject to GPLv3.": ("GPL-3.0", "copyleft"),
    "This is free and unencumbered software released into the public domain.": (
        "Unlicense",
        "public_domain",
    ),
    "© 2020. All Rights\nReserved": ("All-Rights-Reserved", "proprietary"),
    "This is not licensed under the MIT License.": ("unknown", "unknown"),
    "He studied at MIT under a permissive teacher.": ("none", "none"),
    "": ("none", "none"),
    None: ("none", "none"),
}


def test_classifies_licenses_by_ordered_sentence_matches(spark):
    rows = (
        licenses.scan_licenses(
            create_dataframe(spark, make_documents(EXPECTED_LICENSES))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.category) for row in rows] == list(
        EXPECTED_LICENSES.values()
    )
    assert rows[1].licenses == ["BSD-3-Clause", "All-Rights-Reserved"]
    assert rows[1].sentences == [
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
    ]
