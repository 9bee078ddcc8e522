"""Rule-based license detection (German, Manabe and Inoue, "A sentence-matching method...", 2010).

Each text is split into sentences, which are normalized and mapped to the IDs of the known license
sentences they contain. Rules are then matched in order against the resulting sequence of IDs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from stationlake.llm.expressions import expand_struct, let, text_or_empty
from stationlake.llm.license_rules import (
    CATEGORIES,
    LICENSE_WORD,
    RULES,
    SENTENCES,
    TRIGGERS,
    LicenseRule,
)

# Maximum number of unknown sentences allowed between consecutive sentences of a rule.
MAX_GAP = 2

# Sentence-ending punctuation (except "v." before a version), or a line with only whitespace or comment markers.
_SENTENCE_END = r"(?<!\b[vV])[.!?]\s|\n[ \t\r*#/]*\n"
_PUNCTUATION = r"[^a-z0-9.]+|(?<![0-9])\.|\.(?![0-9])"
_OTHER, _UNRECOGNISED = "other", "unrecognised"


def _split_sentences(text: Column) -> Column:
    def normalize(sentence: Column) -> Column:
        cleaned = regexp_replace(
            regexp_replace(lower(sentence), _PUNCTUATION, " "), " +", " "
        )
        return replace(trim(cleaned), lit("licenc"), lit("licens"))

    return F.filter(
        transform(split(text, _SENTENCE_END), normalize),
        lambda sentence: sentence.rlike("[a-z]"),
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of matching patterns, ordered by position. Unpunctuated lines merge, so several may match."""
    positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*positions), lambda entry: entry["place"] > 0)
    )["name"]
    fallback_id = when(sentence.rlike(LICENSE_WORD), _UNRECOGNISED).otherwise(_OTHER)
    return when(
        sentence.rlike(rf"(?<![^ ])(?:{'|'.join(patterns.values())})\b"), matched_ids
    ).otherwise(array(fallback_id))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return ``strictness``, ``license`` and ``category`` for the matching rules, in rule order."""

    def compile_rule(rule: LicenseRule) -> Column:
        id_patterns = [rf"<\Q{name}\E>" for name in rule.sentences.split()]
        outcome = {
            "strictness": CATEGORIES.index(rule.category),
            "license": rule.license,
            "category": rule.category,
        }
        return struct(
            lit(f"<{rule.sentences.split()[0]}>").alias("opening"),
            lit(
                f"(?:<(?:{_OTHER}|{_UNRECOGNISED})>){{0,{MAX_GAP}}}".join(id_patterns)
            ).alias("pattern"),
            struct(*(lit(value).alias(name) for name, value in outcome.items())).alias(
                "outcome"
            ),
        )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("unused"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = acc["unused"]
        pattern = rule["pattern"]
        updated = make_state(
            regexp_replace(remaining, pattern, "<>"),
            array_append(acc["matched"], rule["outcome"]),
        )
        return when(
            remaining.contains(rule["opening"]) & rlike(remaining, pattern), updated
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    no_matches = array().cast(
        "array<struct<strictness: int, license: string, category: string>>"
    )
    return array_distinct(
        aggregate(
            array(*map(compile_rule, rules)),
            make_state(sequence, no_matches),
            apply_rule,
        )["matched"]
    )


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    triggers: Sequence[str] = TRIGGERS,
) -> DataFrame:
    """Return ``doc_id``, the effective ``license`` and ``category``, and all matched ``licenses`` and ``sentences``.

    The most restrictive license takes precedence, with ties going to the name that sorts last. "All
    rights reserved" applies only if no other license matches, since open licenses often begin with it.
    If no rule matches, license and category are ``unknown`` when a sentence mentions licensing and
    ``none`` otherwise, including for null texts. Only texts matching one of the ``triggers`` are split
    into sentences, so every rule must be covered by a trigger. No shuffle is required.
    """

    def detect_licenses(sentence_ids: Column) -> Column:
        return struct(
            sentence_ids.alias("identifiers"),
            _match_rules(sentence_ids, rules).alias("matched"),
        )

    sentence_ids = flatten(
        transform(
            _split_sentences(text_or_empty()),
            lambda sentence: _match_sentence_ids(sentence, sentences),
        )
    )
    prefiltered_ids = when(
        text_or_empty().rlike(f"(?i){'|'.join(triggers)}"), sentence_ids
    ).otherwise(array())
    non_proprietary = F.filter(
        "matched", lambda rule: rule["category"] != CATEGORIES[-1]
    )
    effective_license = coalesce(array_max(non_proprietary), array_max("matched"))
    indicator_ids = lit(
        [_UNRECOGNISED, *sorted({rule.sentences.split()[0] for rule in rules})]
    )
    fallback = when(arrays_overlap("identifiers", indicator_ids), "unknown").otherwise(
        "none"
    )
    return (
        docs.select("doc_id", "text")
        .select("doc_id", expand_struct(let(prefiltered_ids, detect_licenses)))
        .select(
            "doc_id",
            coalesce(effective_license["license"], fallback).alias("license"),
            coalesce(effective_license["category"], fallback).alias("category"),
            col("matched.license").alias("licenses"),
            F.filter(
                "identifiers", lambda name: ~name.isin(_OTHER, _UNRECOGNISED)
            ).alias("sentences"),
        )
    )
