"""Test language identification and cross-entropy scoring against reference formulas and on held-out documents."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from stationlake.llm import cross_entropy, language, parcels, ppm, queries
from tests.llm.brute_force import lower, split_words
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    create_dataframe,
    generate_text,
    read_rows,
    write_corpus,
)


def compute_ppm_bits(training_texts, text, order):
    """Compute the PPM code length of a text in bits, one symbol at a time, with symbol exclusion."""
    counts_by_context = {}
    for padded in (b" " * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                counts_by_context.setdefault(padded[pos - depth : pos], Counter())[
                    padded[pos]
                ] += 1
    padded, bits = b" " * order + text.encode(), 0
    for pos in range(order, len(padded)):
        excluded = set()
        for symbol_counts in filter(
            None,
            (
                counts_by_context.get(padded[pos - depth : pos])
                for depth in range(order, -1, -1)
            ),
        ):
            total = len(symbol_counts) + sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            )
            bits += math.log2(
                total / symbol_counts.get(padded[pos], len(symbol_counts))
            )
            if padded[pos] in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_ppm_code_lengths_match_reference(spark, order):
    training = {
        lang: [generate_text(n, 200, lang) for n in range(3)] for lang in SYLLABLES
    }
    rows = [
        (1, text, lang, None, None)
        for lang, texts in training.items()
        for text in (*texts, None, "")
    ]
    models = language.fit_languages(
        create_dataframe(spark, [*rows, (2, "unlabelled", None, None, None)]), order
    )
    texts = [*(generate_text(9, 25, lang) for lang in SYLLABLES), "Q", "Жук \x00 th"]
    for row in language.identify_languages(
        create_dataframe(spark, make_documents(texts)), models
    ).collect():
        code_lengths = {
            lang: compute_ppm_bits(training[lang], texts[row.doc_id], order)
            for lang in sorted(training)
        }
        assert row.lang_pred == min(code_lengths, key=code_lengths.get)
        assert row.bits == pytest.approx(min(code_lengths.values()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.bits - bits) for bits in code_lengths.values())
        )


@pytest.mark.parametrize(
    ("n_words", "order", "max_grams"),
    [(130_000, 3, language.MAX_GRAMS), (600, 3, 500), (600, 0, 0), (600, 6, 500)],
)
def test_rare_ngrams_are_retained_regardless_of_model_size(
    spark, n_words, order, max_grams
):
    training = {
        lang: [generate_text(1, n_words, lang), f"Quixotic {lang} Жук"]
        for lang in SYLLABLES
    }
    rows = [
        (1, text, lang, None, None)
        for lang, texts in training.items()
        for text in texts
    ]
    models = language.fit_languages(create_dataframe(spark, rows), order, max_grams)
    texts = [
        f"{generate_text(9, 40, 'south')} Quixotic \x00",
        "Quixotic Жук",
        None,
        "",
        "12 ?!",
    ]
    predictions = (
        language.identify_languages(
            create_dataframe(spark, make_documents(texts)), models
        )
        .orderBy("doc_id")
        .collect()
    )
    for row in predictions[:2]:
        code_lengths = {
            lang: compute_ppm_bits(training[lang], texts[row.doc_id], order)
            for lang in sorted(training)
        }
        assert row.lang_pred == min(code_lengths, key=code_lengths.get)
        assert row.bits == pytest.approx(min(code_lengths.values()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.bits - bits) for bits in code_lengths.values())
        )
    assert [row[1:] for row in predictions[2:]] == [("und", 0, 0)] * 3


def test_probabilities_sum_to_one_in_each_context():
    rng = np.random.default_rng(1)
    ngrams, counts = np.unique(
        rng.integers(0, 6, (300, 3)) @ [65536, 256, 1], return_counts=True
    )
    tree = ppm.build_context_tree(ngrams, counts, 2)
    for context in (0x0102, 0x0902, 0x0909):
        assert np.exp2(
            -ppm.code_lengths(tree, context * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_language_is_undetermined_without_letters_or_models(spark):
    identical_models = language.fit_languages(
        create_dataframe(spark, [(1, "same", lang, None, None) for lang in ("b", "a")])
    )
    docs = create_dataframe(spark, make_documents([None, "", "12 ?! ½ 😀", "same"]))
    assert [
        row[1:3]
        for row in language.identify_languages(docs, identical_models).collect()
    ] == [("und", 0)] * 3 + [("a", 0.5)]
    assert {
        row.lang_pred for row in language.identify_languages(docs, {}).collect()
    } == {"und"}


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert (
        len(held_out) > 100
        and np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # The split uses the id's checksum: id 3 has a nonzero remainder (training), id 6 has remainder zero (held out).
    rows = [
        (3, generate_text(1, 99), "north"),
        (6, generate_text(2, 99, "east"), "east"),
        (None, generate_text(3, 99, "south"), "south"),
    ]
    result = queries.language_id(
        spark, write_corpus(tmp_path, [(*row, None, None) for row in rows])
    )
    assert [row[:3] for row in result.collect()] == [
        (3, False, "north"),
        (6, True, "north"),
        (None, False, "north"),
    ]


def count_bigrams(texts, vocabulary):
    tokenized_texts = (
        [word if word in vocabulary else "<?>" for word in split_words(lower(text))]
        for text in texts
    )
    return Counter(
        bigram
        for tokens in tokenized_texts
        for bigram in pairwise(["<s>", *tokens, "<s>"])
    )


def compute_bigram_loss(counts, sample_size, text, vocabulary):
    """Compute a text's cross-entropy using the expected counts in a random sample of `sample_size` bigrams."""
    sample_fraction = sample_size / counts.total()
    totals = Counter()
    distinct_successors = Counter()
    discounted_counts = Counter()
    for bigram, n in counts.items():
        for k in range(1, n + 1):
            binomial_prob = (
                math.comb(n, k) * sample_fraction**k * (1 - sample_fraction) ** (n - k)
            )
            totals[bigram[0]] += binomial_prob * k
            distinct_successors[bigram[0]] += binomial_prob
            discounted_counts[bigram] += binomial_prob * (k - 1)

    def probability(prev_word, word):
        unigram_prob = (totals[word] + 1) / (sample_size + len(vocabulary) + 2)
        return (
            discounted_counts[prev_word, word]
            + (distinct_successors[prev_word] + 1) * unigram_prob
        ) / (totals[prev_word] + 1)

    assert sum(
        probability("<s>", word) for word in (*vocabulary, "<s>", "<?>")
    ) == pytest.approx(1)
    return np.mean(
        [
            -math.log2(probability(*bigram))
            for bigram in count_bigrams([text], vocabulary).elements()
        ]
    )


def test_losses_match_reference_for_any_broadcast_share(spark):
    target = [generate_text(n, 300) for n in range(6)]
    corpus = [
        *target[:2],
        generate_text(7, 200),
        generate_text(8, 200, "east"),
        None,
        " \t",
        "One\x0bTH\x0cer\x1cx ",
        target[0],
    ]
    docs = create_dataframe(spark, make_documents(corpus))
    models = cross_entropy.fit_models(
        create_dataframe(spark, make_documents(target)), docs
    )
    word_counts = [
        Counter(word for text in texts for word in split_words(lower(text)))
        for texts in (target, corpus)
    ]
    vocabulary = {
        word for counter in word_counts for word, n in counter.items() if n > 1
    }
    bigram_counts = count_bigrams(target, vocabulary), count_bigrams(corpus, vocabulary)
    sample_size = min(counts.total() for counts in bigram_counts)
    expected = [
        [
            compute_bigram_loss(counts, sample_size, text, vocabulary)
            for counts in bigram_counts
        ]
        for text in corpus
    ]
    for share in (0, 0.002, 1):
        scored = cross_entropy.score(docs, models, share).orderBy("doc_id").collect()
        assert np.allclose(
            [row[2:] for row in scored],
            [(*bits, bits[0] - bits[1]) for bits in expected],
            atol=1e-5,
        )
        assert [row.n_tokens for row in scored] == [
            len(split_words(text)) + 1 for text in corpus
        ]


@pytest.mark.parametrize("share", [0.002, 1])
def test_unseen_text_losses_match_reference_for_any_vocabulary_broadcast_share(
    spark, share
):
    training_sets = [generate_text(n, 300) for n in range(3)], [
        generate_text(1, 300),
        None,
        generate_text(7, 200),
        generate_text(8, 200, "east"),
    ]
    texts = [
        generate_text(9, 200),
        "",
        f"novel {generate_text(8, 50, 'east')} novel",
        training_sets[1][0],
    ]
    models = cross_entropy.fit_models(
        *(create_dataframe(spark, make_documents(corpus)) for corpus in training_sets),
        share,
    )
    word_counts = [
        Counter(word for text in corpus for word in split_words(lower(text)))
        for corpus in training_sets
    ]
    vocabulary = {
        word for counter in word_counts for word, n in counter.items() if n > 1
    }
    bigram_counts = [count_bigrams(corpus, vocabulary) for corpus in training_sets]
    sample_size = min(counts.total() for counts in bigram_counts)
    expected = [
        [
            compute_bigram_loss(counts, sample_size, text, vocabulary)
            for counts in bigram_counts
        ]
        for text in texts
    ]
    scored = (
        cross_entropy.score(
            create_dataframe(spark, make_documents(texts)), models, share
        )
        .orderBy("doc_id")
        .collect()
    )
    assert np.allclose([row[2:4] for row in scored], expected, atol=1e-5)


def test_word_seen_twice_is_in_vocabulary_regardless_of_corpus_size(spark):
    docs = create_dataframe(
        spark, make_documents(["common " * 250_000, "twice", "twice", "once"])
    )
    eval_docs = create_dataframe(spark, make_documents(["twice", "once", "never"]))
    seen_twice, seen_once, unseen = (
        cross_entropy.score(eval_docs, cross_entropy.fit_models(docs, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        seen_twice.background_bits < seen_once.background_bits == unseen.background_bits
    )


def test_unseen_in_domain_texts_score_lowest(spark):
    docs = create_dataframe(
        spark,
        make_documents(
            [generate_text(n, 300, lang) for lang in SYLLABLES for n in range(20)]
        ),
    )
    target = create_dataframe(
        spark, make_documents([generate_text(n, 300) for n in range(100, 160)])
    )
    ranked = cross_entropy.score(docs, cross_entropy.fit_models(target, docs)).orderBy(
        "score"
    )
    assert {row.doc_id for row in ranked.take(20)} == set(range(20))
    assert (
        cross_entropy.score(docs, cross_entropy.fit_models(target.limit(0), docs))
        .dropna()
        .count()
        == 60
    )


def test_target_model_trains_on_all_trusted_documents(spark, tmp_path):
    # Each text has a unique word, so only a text missing from the target set can get a different score.
    texts = [f"word{n} word{n} word{n}" for n in range(20_500)]
    labels = [(n, int(n > 0), 0) for n in range(len(texts))]
    scored = queries.lm_scoring(
        spark, write_corpus(tmp_path, make_documents(texts), labels=labels)
    )
    low_quality_bits, *trusted_bits = (
        row.target_bits for row in scored.orderBy("doc_id").collect()
    )
    assert (
        len(trusted_bits) == len(texts) - 1
        and min(trusted_bits) == max(trusted_bits) < low_quality_bits
    )


def test_losses_match_reference_with_target_ids_and_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ENTRIES_PER_BUCKET", 4)
    corpus = [
        generate_text(1, 300),
        generate_text(2, 300),
        None,
        generate_text(1, 300),
        generate_text(8, 200, "east"),
        "ha " * 50,
    ]
    docs = create_dataframe(spark, make_documents(corpus))
    models = cross_entropy.fit_models(
        spark.createDataFrame([(0,), (1,), (1,), (2,), (99,)], "doc_id long"), docs
    )
    word_counts = Counter(word for text in corpus for word in split_words(lower(text)))
    vocabulary = {word for word, n in word_counts.items() if n > 1}
    bigram_counts = count_bigrams(corpus[:3], vocabulary), count_bigrams(
        corpus, vocabulary
    )
    expected = [
        [
            compute_bigram_loss(counts, bigram_counts[0].total(), text, vocabulary)
            for counts in bigram_counts
        ]
        for text in corpus
    ]
    scored = cross_entropy.score(docs, models, 0.01).orderBy("doc_id").collect()
    assert np.allclose([row[2:4] for row in scored], expected, atol=1e-5)
