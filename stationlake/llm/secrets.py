"""Detect credentials in text using known patterns and character entropy."""

import math
import operator
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    instr,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from stationlake.llm.expressions import (
    expand_struct,
    let,
    extract_matches,
    running_totals,
    text_or_empty,
)


class SecretPattern(NamedTuple):
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A rule that flags a run of ``alphabet`` characters if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


def _calibrate_class(kind: str, alphabet: str, window: int) -> CharacterClass:
    """Build a class with a threshold 0.6 bits below the mean entropy of random windows, which over 99% of them reach."""
    char_prob = 1 / len(alphabet)
    binomial_pmf = {
        n: math.comb(window, n) * char_prob**n * (1 - char_prob) ** (window - n)
        for n in range(1, window + 1)
    }
    mean_entropy = len(alphabet) * sum(
        prob * n / window * math.log2(window / n) for n, prob in binomial_pmf.items()
    )
    return CharacterClass(kind, alphabet, window, mean_entropy - 0.6)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    _calibrate_class("entropy_base32", string.ascii_uppercase + "234567", 20),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# Fallback classes for whole alphanumeric runs that are too short or too low in entropy for those above.
ALPHANUMERIC_CLASSES = (
    _calibrate_class("entropy_base36", string.ascii_lowercase + string.digits, 16),
    _calibrate_class("entropy_base62", string.ascii_letters + string.digits, 16),
)
# Known false positives: strings that can have high entropy but are not credentials.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]*+)++[0-9]*$",  # words, paths and identifiers
    r"^[A-Z_]+$",  # constants
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|dummy|abcdefgh|0123456789",  # placeholders and sequential characters
)

_UNITS_PER_BIT = 10**9


def _find_match_spans(
    text: Column, pattern: str, group: int = 0, whole_match: bool = False
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of ``group`` for every match. The group must end the match.

    If ``whole_match`` is set, ``start`` is the start of the full match instead.
    Spark does not report match offsets, so they are computed as cumulative sums of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        span_text = match["whole" if whole_match else "value"]
        return struct(
            match["value"].alias("value"),
            (end - length(span_text)).alias("start"),
            end.alias("end"),
        )

    def build_match(full_match: Column, value: Column) -> Column:
        return struct(full_match.alias("whole"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = extract_matches(text, pattern, group) if group else matches
        spans = zip_with(zip_with(matches, values, build_match), ends, build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(extract_matches(text, pattern), locate_matches)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of any window in bits per character, or null if the string is too short.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Sliding the window decrements one count and increments another, so only those two terms of the sum
    are updated. The sum uses fixed-point integers to avoid floating-point drift.
    """
    terms = [
        0,
        *(
            round(count * math.log2(count) * _UNITS_PER_BIT)
            for count in range(1, window + 1)
        ),
    ]
    term_lookup = lit(terms).cast("array<long>")

    def build_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"),
            current_sum.alias("current"),
            min_sum.alias("lowest"),
        )

    def update_count(state: Column, char_idx: Column, delta: int) -> Column:
        counts = state["counts"]
        count = element_at(counts, char_idx)
        head = F.slice(counts, 1, char_idx - 1)
        tail = F.slice(counts, char_idx + 1, len(alphabet))
        current_sum = state["current"] + term_lookup[count + delta] - term_lookup[count]
        return build_state(
            concat(head, array(count + delta), tail), current_sum, state["lowest"]
        )

    def find_min_sum(char_indices: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            def update_min(state: Column) -> Column:
                min_sum = least(
                    state["lowest"], when(position >= window - 1, state["current"])
                )
                return build_state(state["counts"], state["current"], min_sum)

            after_eviction = when(
                position >= window,
                update_count(acc, char_indices[position - window], -1),
            ).otherwise(acc)
            return let(
                let(
                    after_eviction,
                    lambda state: update_count(state, char_indices[position], 1),
                ),
                update_min,
            )

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(None).cast("long"),
        )
        return aggregate(
            sequence(lit(0), size(char_indices) - 1), initial_state, slide_window
        )["lowest"]

    char_indices = transform(
        extract_matches(candidate, "."), lambda char: instr(lit(alphabet), char)
    )
    entropy = math.log2(window) - let(char_indices, find_min_sum) / (
        window * _UNITS_PER_BIT
    )
    return when(length(candidate) >= window, entropy)


def _find_pattern_secrets(
    text: Column, secret_pattern: SecretPattern, whole_match: bool
) -> Column:
    spans = _find_match_spans(
        text, secret_pattern.pattern, secret_pattern.group, whole_match
    )
    return F.filter(
        spans, lambda span: length(span["value"]) >= secret_pattern.min_length
    )


def _find_high_entropy_secrets(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    charset = "".join(
        char if char.isalnum() else f"\\{char}" for char in char_class.alphabet
    )

    def is_secret(span: Column) -> Column:
        is_high_entropy = (
            peak_entropy(span["value"], char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )
        return reduce(
            operator.and_,
            [
                *(~span["value"].rlike(pattern) for pattern in allow_list),
                is_high_entropy,
            ],
        )

    return F.filter(
        _find_match_spans(text, f"(?<![{charset}])[{charset}]{{{char_class.window},}}"),
        is_secret,
    )


def _first_matching_class(value: Column, classes: Sequence[CharacterClass]) -> Column:
    """Return the kind of the first class whose alphabet and entropy threshold the value satisfies, or null."""

    def match_class(char_class: CharacterClass) -> Column:
        is_high_entropy = (
            peak_entropy(value, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )
        return when(
            (translate(value, char_class.alphabet, "") == "") & is_high_entropy,
            char_class.kind,
        )

    return coalesce(*map(match_class, classes), lit(None).cast("string"))


def _find_alphanumeric_secrets(
    text: Column,
    classes: Sequence[CharacterClass],
    primary_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each high-entropy alphanumeric run.

    A run is skipped if it or its enclosing token (joined by ``+/_-``) matches ``allow_list`` or ``primary_classes``.
    """
    min_window = min(char_class.window for char_class in classes)

    def find_candidates(search_text: Column, charset: str) -> Column:
        def is_candidate(span: Column) -> Column:
            is_unmatched = _first_matching_class(
                span["value"], primary_classes
            ).isNull()
            return reduce(
                operator.and_,
                [
                    *(~span["value"].rlike(pattern) for pattern in allow_list),
                    is_unmatched,
                ],
            )

        return F.filter(
            _find_match_spans(
                search_text, f"(?<![{charset}])[{charset}]{{{min_window},}}"
            ),
            is_candidate,
        )

    def scan_token(token: Column) -> Column:
        def classify_run(run: Column) -> Column:
            offsets = [
                (token["start"] + run[name]).alias(name) for name in ("start", "end")
            ]
            return struct(
                _first_matching_class(run["value"], classes).alias("kind"), *offsets
            )

        return transform(find_candidates(token["value"], "A-Za-z0-9"), classify_run)

    return F.filter(
        flatten(transform(find_candidates(text, "A-Za-z0-9+/_-"), scan_token)),
        lambda run: run["kind"].isNotNull(),
    )


def _fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def find_secrets(
    docs: DataFrame,
    secret_patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    alphanumeric_classes: Sequence[CharacterClass] = ALPHANUMERIC_CLASSES,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` structs, without a shuffle.

    Offsets are zero-based code points, and ``end`` is exclusive. Each kind is searched independently,
    so spans may overlap. Spans are sorted by start, then by the order in which the kinds are listed.

    ``allow_list`` suppresses entropy-based matches only, never ``secret_patterns`` matches.
    ``alphanumeric_classes`` are applied last and report only alphanumeric runs that no other class covers.
    A pattern's span covers the secret value or, with ``whole_matches``, the full match, such as an
    assignment including its keyword. Null text yields an empty array.
    """
    text = text_or_empty()
    spans_by_kind = {
        secret_pattern.kind: _find_pattern_secrets(text, secret_pattern, whole_matches)
        for secret_pattern in secret_patterns
    }
    spans_by_kind |= {
        char_class.kind: _find_high_entropy_secrets(text, char_class, allow_list)
        for char_class in character_classes
    }

    def rank_spans(rank: int, kind: str) -> Column:
        labels = lit(rank).alias("rank"), lit(kind).alias("kind")
        return transform(
            spans_by_kind[kind],
            lambda span: struct(
                *_fields(span, "start"), *labels, *_fields(span, "end")
            ),
        )

    def assign_last_rank(span: Column) -> Column:
        return struct(
            *_fields(span, "start"),
            lit(len(spans_by_kind)).alias("rank"),
            *_fields(span, "kind", "end"),
        )

    spans = [rank_spans(rank, kind) for rank, kind in enumerate(spans_by_kind)]
    if alphanumeric_classes:
        spans.append(
            transform(
                _find_alphanumeric_secrets(
                    text, alphanumeric_classes, character_classes, allow_list
                ),
                assign_last_rank,
            )
        )
    sorted_spans = sort_array(concat(*spans))
    secrets = transform(
        sorted_spans, lambda span: struct(*_fields(span, "kind", "start", "end"))
    )
    return docs.select("doc_id", "text").select(
        "doc_id", expand_struct(struct(secrets.alias("secrets")))
    )
